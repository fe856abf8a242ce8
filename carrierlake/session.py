"""Session settings and the shared work folder of a job.

Jobs write their tables and checkpoints below the shared folder that the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting (a test or a laptop run) gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects; ``recommended_conf`` documents them
# for cluster submission, ``local_session`` applies them for local runs.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is missing.

    A session on a cluster must name ``spark.checkpoint.dir``.  A local session
    without one gets a fresh folder, as tests do.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        root = tempfile.mkdtemp(prefix="carrierlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/carrierlake/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "carrierlake", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster jobs, without the web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
