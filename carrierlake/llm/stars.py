"""Connected components of a graph given as links between integer ids.

Alternates two steps that replace links by links to a node's smallest
neighbour (the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond").  The links shrink to one star per
component in a number of rounds that grows with the logarithm of the longest
chain.  Each step is one aggregation and one join, so a node with very many
links is no group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierlake.session import checkpoint_root


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour or itself."""
    both = links.union(links.select("v", "u"))
    smallest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", "m")).where("u <> v").distinct()


def smallest_in_component(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(id, component)`` for every id in ``links``: the smallest id that links lead to.

    ``a`` and ``b`` name integer columns.  Links with a null end are left out;
    an id that is only linked to itself is its own component; ids in no link
    are not returned.
    """
    checkpoint_root(links.sparkSession)
    ends = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v"))
    every = ends.checkpoint(eager=True)
    current, seen = every.where("u <> v").distinct(), None
    while True:
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    ids = every.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    return ids.join(current.withColumnRenamed("u", "id"), "id", "left").select(
        "id", F.coalesce("v", "id").alias("component"))
