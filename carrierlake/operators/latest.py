"""Keep the newest row per business key.

Implemented as an aggregation of ``max(struct(order..., rest...))`` rather than
a ``row_number`` window: the aggregation combines map-side, so a key that holds
a large share of all rows is reduced in every map task before the shuffle
instead of landing whole in one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``: the row greatest by ``order``.

    Rows tied on every ``order`` column are told apart by the remaining
    columns, so the pick is deterministic whatever the partitioning.  NULL keys
    form their own group; filter them first if they must not.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(packed)
        .select(*[F.col(k) for k in keys], *[F.col(f"_latest.{c}").alias(c) for c in order + rest])
        .select(*df.columns)
    )


def first_per_key(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """Smallest ``value`` per key, e.g. the first load in which a key was valid."""
    return df.groupBy(*keys).agg(F.min(value).alias(alias))


def merge_latest(stored: DataFrame | None, delta: DataFrame, keys: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Upsert ``delta`` into ``stored`` keeping the greatest row by ``order`` per key.

    Only keys that occur in the delta are re-aggregated: stored rows of other
    keys pass through an anti join against the delta's keys, which adaptive
    execution broadcasts when the delta is small, so a small micro-batch does
    not shuffle the whole stored table.  Because the greatest row wins, the
    result does not depend on the order in which deltas are applied.
    """
    keys, order = list(keys), list(order)
    latest = latest_per_key(delta, keys, order)
    if stored is None:
        return latest
    stored = stored.select(*delta.columns)
    delta_keys = latest.select(*keys)
    untouched = stored.join(delta_keys, keys, "left_anti")
    touched = stored.join(delta_keys, keys, "left_semi")
    return untouched.unionByName(latest_per_key(touched.unionByName(latest), keys, order))
