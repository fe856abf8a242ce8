"""Continuous loads with Structured Streaming.

Each stream reads newly landed Parquet files of a table, and a
``foreachBatch`` function applies the same batch job as the scheduled loads.
The stream position lives in the checkpoint, so a restart reads only files not
yet consumed, and a trigger without new files runs nothing.  Every micro-batch
publishes under a tag made of its checkpoint and batch id, so a micro-batch
that is run again after a failure finds its own commit and does not publish
twice.  There is no event-time state: the newest valid row per key
wins whatever the arrival order, so no watermark is needed.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carrierlake.plans import pipeline as P
from carrierlake.schemas import POLICY_FILE_SCHEMA, RAW_CLAIM_SCHEMA, RAW_POLICY_SCHEMA
from carrierlake.sources.raw_layer import raw_policy_layer

POLICY_TRIGGER = {"processingTime": "5 minutes"}
CLAIM_TRIGGER = {"processingTime": "1 minute"}
CURATED_TRIGGER = {"processingTime": "1 minute"}


# Most files one micro-batch takes, so a large backlog (a first run over years
# of landed files) is worked off in bounded batches instead of one huge one.
MAX_FILES_PER_TRIGGER = 1000


def _file_stream(spark: SparkSession, schema, path: str, pattern: str | None) -> DataFrame:
    """Stream of the Parquet files below ``path`` (only names matching ``pattern``)."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.option("recursiveFileLookup", True).parquet(path)


def _start(stream: DataFrame, apply, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_policy_loads(spark: SparkSession, raw_path: str, root: str, checkpoint: str,
                        trigger: dict | None = None, pattern: str | None = None) -> StreamingQuery:
    """Validate and upsert newly landed raw policy rows into the validated layer."""
    stream = _file_stream(spark, RAW_POLICY_SCHEMA, raw_path, pattern)

    def apply(batch: DataFrame, batch_id: int) -> None:
        P.load_policies(spark, root, batch, tag=f"{checkpoint}#{batch_id}")

    return _start(stream, apply, checkpoint, trigger, "policy_loads")


def stream_claim_loads(spark: SparkSession, raw_path: str, root: str, checkpoint: str,
                       trigger: dict | None = None, pattern: str | None = None) -> StreamingQuery:
    """Validate newly landed claim lines against the policies known at their load.

    Claims whose policy is unknown go to the quarantine; the policy stream
    admits those that only came before their policy.  Run both streams in one
    application, as both write the claim layer.
    """
    stream = _file_stream(spark, RAW_CLAIM_SCHEMA, raw_path, pattern)

    def apply(batch: DataFrame, batch_id: int) -> None:
        P.load_claims(spark, root, batch, tag=f"{checkpoint}#{batch_id}")

    return _start(stream, apply, checkpoint, trigger, "claim_loads")


def stream_curated_refresh(spark: SparkSession, change_log_path: str, root: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Refresh the whole star whenever the validated change feed has new entries."""
    stream = _file_stream(spark, P.CHANGE_SCHEMA, change_log_path, None)

    def apply(batch: DataFrame, batch_id: int) -> None:
        P.refresh_curated(spark, root, datetime.now().replace(microsecond=0), tag=f"{checkpoint}#{batch_id}")

    return _start(stream, apply, checkpoint, trigger, "curated_refresh")


def stream_policy_csv_files(spark: SparkSession, files_path: str, raw_root: str, checkpoint: str,
                            trigger: dict | None = None, pattern: str | None = None) -> StreamingQuery:
    """Parse newly arrived policy CSV files and append their records to the raw layer.

    ``files_path`` is read as a stream of ``(file_name, modified_at, content)``
    rows, one per file.  Each micro-batch writes its records under a ``batch=``
    folder named by its checkpoint and number (rewritten whole on a retry) and
    records the file names it took; files already taken are skipped.
    """
    stream = _file_stream(spark, POLICY_FILE_SCHEMA, files_path, pattern)
    stream_name = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def apply(batch: DataFrame, batch_id: int) -> None:
        raw_policy_layer(spark, raw_root).ingest(batch, datetime.now().replace(microsecond=0), f"{stream_name}-{batch_id}")

    return _start(stream, apply, checkpoint, trigger, "policy_csv_files")
