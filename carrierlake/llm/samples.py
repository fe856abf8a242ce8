"""Bounded samples of labelled texts for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from carrierlake.session import checkpoint_root

# Bits that a hash is shifted by to get its range; each label has 65,536 ranges.
RANGE_SHIFT = 48


def distinct_texts(labelled: DataFrame, texts: DataFrame, count: int) -> list[Row]:
    """``(label, text)``: at most ``count`` different texts of every label, those with the smallest hashes, in order.

    ``labelled`` holds ``label`` and ``hash``, the ``xxhash64`` of a text;
    ``texts`` holds ``text``.  Copies count once, however many there are, and
    the order of the rows does not matter.  Only hashes are shuffled and
    ranked.  Before the ranking, counts per range of hashes leave little more
    than the rows that are kept, however large the table is.
    """
    checkpoint_root(labelled.sparkSession)
    hashes = labelled.select("label", "hash", F.shiftright("hash", RANGE_SHIFT).alias("range")).distinct().checkpoint()
    lower = Window.partitionBy("label").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (hashes.groupBy("label", "range").count()
              .withColumn("before", F.coalesce(F.sum("count").over(lower), F.lit(0))).where(F.col("before") < count))
    ranked = Window.partitionBy("label").orderBy("hash")
    chosen = (hashes.join(ranges.select("label", "range"), ["label", "range"])
              .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count).drop("range"))
    found = (texts.select("text", F.xxhash64("text").alias("hash")).join(F.broadcast(chosen), "hash")
             .select("label", "rank", "text").distinct())
    return found.orderBy("label", "rank", "text").collect()
