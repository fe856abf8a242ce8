"""Published tables on plain Parquet: versioned layers and append-only logs.

A ``Layer`` is a group of tables published together.  Each publish writes
every table of the group to a new version folder and only then appends one
row to the group's commit log; readers take the newest committed version, so
they never see a half-written group, and a publish that dies part-way leaves
the previous version in force.  Re-running a publish of the same version
rewrites that version's folders, which no reader of the committed state uses.

An ``AppendLog`` only ever adds rows: every load writes a part of its own,
which only a retry of the same load replaces.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("tag", T.StringType()),
])


# Stored tables are read about as often as they are written, so small files are worth their CPU time.
COMPRESSION = "zstd"


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A frame that Spark knows to be empty when it plans, so that joins with it move no rows."""
    return spark.createDataFrame([], schema).limit(0)


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet files below ``path``; None if there are none."""
    reader = spark.read.option("recursiveFileLookup", True)
    reader = reader if schema is None else reader.schema(schema)
    try:
        df = reader.parquet(path)
        df.schema  # resolve now so a missing path fails here
        return df
    except AnalysisException:
        return None


class Layer:
    """Tables ``schemas`` published together under ``{root}/{name}``."""

    def __init__(self, spark: SparkSession, root: str, name: str, schemas: dict[str, T.StructType]):
        self.spark = spark
        self.base = f"{root.rstrip('/')}/{name}"
        self.schemas = dict(schemas)

    def table_path(self, table: str, version: int) -> str:
        return f"{self.base}/{table}/v={version}"

    def current_version(self) -> int | None:
        commits = read_or_none(self.spark, f"{self.base}/_commits", _COMMIT_SCHEMA)
        if commits is None:
            return None
        return commits.agg(F.max("version")).first()[0]

    def version_of(self, tag: str) -> int | None:
        """The committed version published under ``tag`` (a micro-batch id), if any."""
        commits = read_or_none(self.spark, f"{self.base}/_commits", _COMMIT_SCHEMA)
        if commits is None:
            return None
        return commits.where(F.col("tag") == tag).agg(F.max("version")).first()[0]

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """The committed state of ``table`` (an empty frame before the first publish)."""
        version = self.current_version() if version is None else version
        schema = self.schemas[table]
        if version is None:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.table_path(table, version))

    def read_all(self, version: int | None = None) -> dict[str, DataFrame] | None:
        version = self.current_version() if version is None else version
        if version is None:
            return None
        return {t: self.read(t, version) for t in self.schemas}

    def next_version(self) -> int:
        return (self.current_version() or 0) + 1

    def write_table(self, table: str, df: DataFrame, version: int) -> DataFrame:
        """Write one table of an uncommitted version and return it read back.

        Later tables of the same version can be computed from the read-back
        frame, so shared inputs are computed once.  Readers do not see the
        version until ``commit``.
        """
        df.select(*self.schemas[table].fieldNames()).write.mode("overwrite").parquet(
            self.table_path(table, version), compression=COMPRESSION)
        return self.spark.read.schema(self.schemas[table]).parquet(self.table_path(table, version))

    def publish(self, frames: dict[str, DataFrame], version: int | None = None, tag: str | None = None) -> int:
        """Write every table, then commit the version; returns the version."""
        if set(frames) != set(self.schemas):
            raise ValueError(f"publish needs exactly the tables {sorted(self.schemas)}")
        if version is None:
            version = self.next_version()
        for table in self.schemas:
            self.write_table(table, frames[table], version)
        return self.commit(version, tag)

    def commit(self, version: int, tag: str | None = None) -> int:
        """Make ``version`` the committed state; every table must be written."""
        commit = self.spark.createDataFrame(
            [(int(version), datetime.now().replace(microsecond=0), tag)], _COMMIT_SCHEMA
        )
        # Of two writers that build on the same version, the second fails here.
        commit.coalesce(1).write.mode("errorifexists").parquet(f"{self.base}/_commits/v={version}")
        return version

    def row_counts(self, tables: list[str] | None = None) -> DataFrame:
        """``(table_name, row_count)`` of ``tables`` (all if None) in the committed version."""
        version = self.current_version()
        counts = [(t, self.read(t, version).count()) for t in tables or self.schemas]
        return self.spark.createDataFrame(counts, "table_name string, row_count bigint")


class AppendLog:
    """An append-only Parquet dataset, written in parts.

    Every load writes its entries as the part named by its tag.  A load that is
    run again replaces its own part, so nothing is repeated and nothing is lost,
    whatever the entries hold.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def part_path(self, tag: str) -> str:
        return f"{self.path}/part={hashlib.sha256(tag.encode()).hexdigest()[:32]}"

    def read(self) -> DataFrame:
        df = read_or_none(self.spark, self.path, self.schema)
        return df if df is not None else empty_frame(self.spark, self.schema)

    def holds(self, tag: str) -> bool:
        """Whether the load named ``tag`` has written its part, to the end."""
        mark = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.part_path(tag)}/_SUCCESS")
        return mark.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(mark)

    def write_part(self, entries: DataFrame, tag: str) -> DataFrame:
        """Write all entries of the load ``tag``, in place of those an earlier attempt wrote; returns them read back."""
        entries.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.part_path(tag), compression=COMPRESSION)
        return self.spark.read.schema(self.schema).parquet(self.part_path(tag))


class SortedLog(AppendLog):
    """An append-only dataset whose rows lie in folders by the column ``kind``, so that readers list only what they need."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, kind: str):
        super().__init__(spark, path, schema)
        self.kind = kind

    def _rows(self, path: str) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(path).select(*self.schema.fieldNames())
        except AnalysisException:
            return empty_frame(self.spark, self.schema)

    def read(self) -> DataFrame:
        return self._rows(self.path)

    def read_part(self, tag: str) -> DataFrame:
        return self._rows(self.part_path(tag))

    def write_part(self, entries: DataFrame, tag: str) -> DataFrame:
        entries.select(*self.schema.fieldNames()).write.mode("overwrite").partitionBy(self.kind).parquet(
            self.part_path(tag), compression=COMPRESSION)
        return self.read_part(tag)
