"""Tables with one row per key that are updated in place, range by range.

A table is cut into ranges of its keys' hashes.  A merge reads and writes only
the ranges that its new rows fall into, so a small load costs in proportion to
its own size.  Stored rows of these ranges whose key a merge does not name are copied
where they lie, without a shuffle.  Every merge writes a new folder and then commits which folder
holds each range; readers take the newest commit and never see half a merge.
Two writers that build on the same commit cannot both succeed: the second finds
the version taken and fails.

The number of ranges doubles as the table grows.  Folders that no commit needs
any more are left in place for readers that still use them.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrierlake.sources.layers import COMPRESSION, empty_frame, read_or_none

# Rows that a range holds on average when a table is cut anew; it may grow to twice as many.
RANGE_ROWS = 1_000_000
# Each range is written in so many slices, by different tasks; a power of two.
SLICES = 16
# Up to so many key hashes (some 200 MB) are sent to every executor, so that stored rows of other keys can stay in place.
MOST_KEYS_TO_SEND = 4_000_000
# Rows that stay in place keep their files; a range with more files than this is dealt into slices again.
MOST_FILES = 4 * SLICES

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()), T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("tag", T.StringType()), T.StructField("rows", T.LongType()),
    # The version that holds each range; 0 for a range without rows.
    T.StructField("places", T.ArrayType(T.LongType())),
])


class RangedTable:
    """The table of ``schema`` below ``path``, one row per ``key``.

    ``views`` names selections of its columns that readers may ask for.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str,
                 views: dict[str, list[str]] | None = None, range_rows: int | None = None):
        self.spark, self.path, self.schema, self.key = spark, path, schema, key
        self.views = views or {}
        self.range_rows = range_rows or RANGE_ROWS

    def _commits(self) -> DataFrame | None:
        return read_or_none(self.spark, f"{self.path}/_commits", _COMMIT_SCHEMA)

    def state(self) -> Row | None:
        """The newest commit; None before the first."""
        commits = self._commits()
        return None if commits is None else commits.orderBy(F.desc("version")).first()

    def current_version(self) -> int | None:
        state = self.state()
        return None if state is None else state["version"]

    def holds(self, tag: str) -> bool:
        """Whether the load named ``tag`` has been merged."""
        commits = self._commits()
        return commits is not None and not commits.where(F.col("tag") == tag).isEmpty()

    def range_of(self, ranges: int) -> Column:
        """The range of a row's key, by the highest bits of its hash; ``ranges`` is a power of two."""
        bits = ranges.bit_length() - 1
        return F.shiftrightunsigned(F.xxhash64(self.key), 64 - bits).cast("int") if bits else F.lit(0)

    def place(self, ranges: int) -> dict[str, Column]:
        """The columns that say where a row is written: its range, and its slice, which lies within one range."""
        return {"range": self.range_of(ranges), "slice": self.range_of(ranges * SLICES)}

    def _read(self, state: Row | None, ranges: list[int] | None = None) -> DataFrame:
        places = [] if state is None else state["places"]
        held = [(places[r], r) for r in (range(len(places)) if ranges is None else ranges) if places[r]]
        if not held:
            return empty_frame(self.spark, self.schema)
        paths = [f"{self.path}/v={version}/range={number}" for version, number in held]
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", True).parquet(*paths)

    def read(self, view: str | None = None) -> DataFrame:
        """The committed rows; empty before the first merge."""
        rows = self._read(self.state())
        return rows.select(*self.views[view]) if view else rows

    def merge(self, delta: DataFrame, combine: Callable[[DataFrame | None, DataFrame, dict[str, Column]], DataFrame], tag: str) -> None:
        """Replace the ranges that ``delta`` falls into by ``combine(stored rows of these ranges, delta, place)``.

        ``combine`` returns its rows with the columns of ``place``, partitioned
        by slice.  So it can group rows by place and key where they are written,
        and whole rows move only once.  Stored rows whose key ``delta`` does not
        hold may be kept from ``combine`` and stay as they are.

        ``delta`` holds the key column and is read twice, so it should be a
        stored table.  A ``tag`` that was merged before changes nothing.
        """
        if self.holds(tag):
            return
        state, others = self.state(), None
        if state is None or state["rows"] > 2 * self.range_rows * len(state["places"]):
            stored = None if state is None else self._read(state)
            most = delta.count() + (0 if state is None else state["rows"])
            ranges = 1
            while ranges * self.range_rows < most:
                ranges *= 2
            places, touched, kept = [0] * ranges, list(range(ranges)), 0
        else:
            ranges, places = len(state["places"]), list(state["places"])
            touched = sorted(r[0] for r in delta.select(self.range_of(ranges)).distinct().collect())
            stored = self._read(state, touched)
            kept = state["rows"] - (stored.count() if len(touched) < ranges else state["rows"])
            if len(stored.inputFiles()) <= MOST_FILES * len(touched) and delta.count() <= MOST_KEYS_TO_SEND:
                stored, others = self._apart(stored, delta)
        version = (0 if state is None else state["version"]) + 1
        folder = f"{self.path}/v={version}"
        if touched:
            rows = combine(stored, delta, self.place(ranges)).select(*self.schema.fieldNames(), "range")
            if others is not None:
                rows = rows.unionByName(others.withColumn("range", self.range_of(ranges)))
            rows.write.mode("overwrite").partitionBy("range").parquet(folder, compression=COMPRESSION)
            written = self._written(folder)
            for number in touched:
                places[number] = version if number in written else 0
            kept += sum(written.values())
        commit = self.spark.createDataFrame([(version, datetime.now().replace(microsecond=0), tag, kept, places)], _COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/_commits/v={version}")

    def _apart(self, stored: DataFrame, delta: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The stored rows that may share a key with ``delta``, by the key's hash, and all others."""
        named = F.broadcast(delta.select(F.xxhash64(self.key).alias("_hash")))
        hashed = stored.withColumn("_hash", F.xxhash64(self.key))
        return tuple(hashed.join(named, "_hash", how).drop("_hash") for how in ("left_semi", "left_anti"))

    def _written(self, folder: str) -> dict[int, int]:
        """Rows per range in a folder, counted without reading any column."""
        rows = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("range", T.IntegerType())])).parquet(folder)
        return {r["range"]: r["count"] for r in rows.groupBy("range").count().collect()}
