"""Surrogate keys that never change once given.

New business keys are numbered after the largest stored key.  Numbering is
distributed: the new keys are checkpointed once so their partitioning is
fixed, every row gets its position within its partition, and the partition
offsets come from a table with one row per partition (its size is bounded by
the partition count, not by the data), which is broadcast back.  No step puts
all keys into one task.  Rows of a stored table are numbered by their place in
its files, which takes no checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from carrierlake.session import checkpoint_root

_PARTITION_BITS = 33


def number_rows(df: DataFrame, start_after: int = 0, name: str = "row_number") -> DataFrame:
    """Add 1-based consecutive numbers (plus ``start_after``) to every row of ``df``.

    The frame is checkpointed to the session's checkpoint folder first, so the
    numbering is stable when the result is read more than once.
    """
    checkpoint_root(df.sparkSession)
    fixed = df.checkpoint(eager=True)
    with_id = fixed.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), _PARTITION_BITS)
    counts = with_id.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    position = F.col("_mid") - F.shiftleft(F.col("_part"), _PARTITION_BITS)
    numbered = (
        with_id.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + position + 1 + F.lit(int(start_after))).cast("bigint"))
    )
    return numbered.drop("_mid", "_part", "_offset")


def number_stored_rows(stored: DataFrame, name: str) -> DataFrame:
    """Add 1-based consecutive numbers to the rows of a stored Parquet table, by file and place in the file.

    ``stored`` may be a selection of the table's columns, but holds each of its
    rows once.  The files never change, so every reading gives the same numbers
    and nothing is written to keep them.  Only one row per file is broadcast.
    """
    if not stored.inputFiles():
        return stored.withColumn(name, F.lit(None).cast("bigint"))    # no rows
    placed = stored.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_n")).select(
        "_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return placed.join(F.broadcast(offsets), "_file").withColumn(name, F.col("_offset") + F.col("_at") + 1).drop("_file", "_at", "_offset")


def with_surrogate_keys(rows: DataFrame, known: DataFrame | None, key: str, surrogate: str) -> DataFrame:
    """Add ``surrogate`` to ``rows``, which hold one row per ``key``.

    ``known`` holds every key numbered before with its surrogate key; its other
    columns come along and are NULL for new keys.  Only rows with a new key are
    numbered, after the largest known number.  Without ``known``, rows that
    bring numbers of their own keep them.
    """
    if known is None:
        return rows if surrogate in rows.columns else number_rows(rows, 0, surrogate)
    top = known.agg(F.max(surrogate)).first()[0] or 0
    # Only the keys themselves are looked up and numbered first; whole rows are joined once.
    new = number_rows(rows.select(key).join(known.select(key), key, "left_anti"), int(top), surrogate)
    return rows.join(known.unionByName(new, allowMissingColumns=True), key)
