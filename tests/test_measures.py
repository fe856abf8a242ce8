"""Groups ordered by their exact mean."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from carrierlake.functions.measures import mean_sort_key


def test_means_that_differ_by_very_little_keep_their_order(spark):
    n = 10**12
    rows = [("a", n + 1, n), ("b", n + 2, n + 1), ("c", 1, 1), ("d", 5, 5), ("e", 0, 3), ("f", 10**17, 1)]
    table = spark.createDataFrame(rows, "name string, total long, count long")
    ranks = table.select("name", F.rank().over(Window.orderBy(F.desc(mean_sort_key("total", "count")))).alias("rank"))
    assert dict(map(tuple, ranks.collect())) == {"f": 1, "a": 2, "b": 3, "c": 4, "d": 4, "e": 6}
