"""The raw layer: landed rows of each feed, appended load by load.

Every load writes one folder and then notes the files it took; only noted
folders count, so a run that failed before it was done leaves nothing behind
and its files are taken by the next one.  The notes also hold each folder's
load time, so readers that ask for some loads list only their folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrierlake.functions.parse import ntz_literal
from carrierlake.schemas import RAW_CLAIM_SCHEMA, RAW_POLICY_SCHEMA
from carrierlake.sources.claims import split_claim_files
from carrierlake.sources.layers import COMPRESSION, AppendLog
from carrierlake.sources.policy_csv import parse_policy_files

_LANDED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("load_timestamp", T.TimestampNTZType()),
    T.StructField("batch", T.StringType()),
])


class RawLayer:
    """Rows of one feed below ``{root}/{name}``; ``parse(files, load_time)`` makes them from landed files."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType,
                 parse: Callable[[DataFrame, datetime], DataFrame]):
        self.spark, self.schema, self.parse = spark, schema, parse
        self.path = f"{root.rstrip('/')}/{name}"
        self.landed = AppendLog(spark, f"{root.rstrip('/')}/_landed_files/{name}", _LANDED_SCHEMA)

    def ingest(self, files: DataFrame, load_time: datetime, batch: str | None = None) -> None:
        """Append the rows of all ``files`` not taken before, stamped with ``load_time``.

        ``batch`` names a load that can be retried: it replaces what an earlier
        attempt wrote.
        """
        batch = batch or f"files-{uuid.uuid4().hex}"
        before = self.landed.read().where(F.col("batch") != batch).select("file_name")
        new = files.join(before, "file_name", "left_anti")
        if new.isEmpty():
            return
        new = new.dropDuplicates(["file_name"])
        self.parse(new, load_time).write.mode("overwrite").parquet(f"{self.path}/batch={batch}", compression=COMPRESSION)
        self.landed.write_part(new.select("file_name", ntz_literal(load_time).alias("load_timestamp"), F.lit(batch).alias("batch")), batch)

    def append(self, rows: DataFrame, batch: str) -> None:
        """Append rows that were landed elsewhere, with the lineage they have, as the load ``batch``."""
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/batch={batch}", compression=COMPRESSION)
        files = self.read_batch(batch).select("file_name", "load_timestamp").distinct()
        self.landed.write_part(files.withColumn("batch", F.lit(batch)), batch)

    def batches(self, after=None, up_to=None) -> list[str]:
        """The loads with rows in the given span of load times, oldest first."""
        times = self.landed.read().groupBy("batch").agg(F.min("load_timestamp").alias("first"), F.max("load_timestamp").alias("last"))
        if after is not None:
            times = times.where(F.col("last") > ntz_literal(after))
        if up_to is not None:
            times = times.where(F.col("first") <= ntz_literal(up_to))
        return [r["batch"] for r in times.orderBy("first", "last", "batch").collect()]

    def read_batch(self, *batches: str) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", True).parquet(
            *[f"{self.path}/batch={b}" for b in batches])

    def read(self, after=None, up_to=None) -> DataFrame:
        """The rows loaded after ``after`` and up to ``up_to``; all if both are None.  Other loads are not listed."""
        rows = self.read_batch(*self.batches(after, up_to))
        if after is not None:
            rows = rows.where(F.col("load_timestamp") > ntz_literal(after))
        return rows if up_to is None else rows.where(F.col("load_timestamp") <= ntz_literal(up_to))


def raw_policy_layer(spark: SparkSession, root: str) -> RawLayer:
    return RawLayer(spark, root, "raw_policies", RAW_POLICY_SCHEMA, parse_policy_files)


def raw_claim_layer(spark: SparkSession, root: str) -> RawLayer:
    return RawLayer(spark, root, "raw_claims", RAW_CLAIM_SCHEMA, split_claim_files)
