"""Mergeable approximate aggregates for dashboards over very large facts.

Both aggregates are sketches that combine map-side and merge across
partitions, so a group holding a large share of the rows never has to meet in
one task as raw values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch size: 2^14 buckets give about 0.8% relative error,
# and small sets are counted from the sketch's exact list of hashes.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch: 1 / 10000 of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct(c: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Approximate distinct count from an HLL sketch; exact for small sets."""
    col = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_quantiles(df: DataFrame, group: Sequence[str], value: str, qs: Sequence[float],
                     names: Sequence[str], count_name: str) -> DataFrame:
    """Exact group count and approximate quantiles (actual values, never interpolated)."""
    sketch = F.percentile_approx(value, list(qs), QUANTILE_ACCURACY)
    out = df.groupBy(*group).agg(F.count(F.lit(1)).alias(count_name), sketch.alias("_q"))
    return out.select(*group, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
