"""Centroid clustering that rules centroids out by Ptolemy's inequality.

For any four points, the products of opposite distances obey
``|xp * cq - xq * cp| <= xc * pq``.  With fixed pivots ``p`` and ``q`` this
bounds the distance from a vector ``x`` to a centroid ``c`` from below.  The
distances from vectors to pivots are computed once and stored; a round only
measures the few distances from centroids to pivots.  A vector is compared
exactly with the centroid of the smallest bound first and then only with
those whose bound does not exceed the best distance so far.  Bounds are
rounded down, so no centroid is ruled out that is as near.

Vectors and centroids hold integers, so results do not depend on the order in
which sums are taken.  A task returns one sum per centroid, never its vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierlake.session import run_folder

PIVOTS = 4
ROWS_AT_ONCE = 4096
# Components beyond this could overflow a sum of squares.
LARGEST = 1 << 26
# Share by which a bound is lowered; rounding errors of its terms are far smaller.
SLACK = 1e-9


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of two integer matrices of the same shape."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def choose_pivots(points: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` different points, each the farthest from those chosen before."""
    chosen = points[:1]
    while len(chosen) < PIVOTS:
        nearest = np.min([squared_distances(points, np.broadcast_to(c, points.shape)) for c in chosen], axis=0)
        if not nearest.max():
            break
        chosen = np.concatenate([chosen, points[[nearest.argmax()]]])
    return chosen


def pivot_distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances from every row to every pivot."""
    return np.sqrt(np.array([squared_distances(rows, np.broadcast_to(p, rows.shape)) for p in pivots], np.float64).T)


class Bounds:
    """Lower bounds of the distances from vectors to centroids."""

    def __init__(self, pivots: np.ndarray, centroids: np.ndarray):
        self.from_centroids = pivot_distances(centroids, pivots)
        between = pivot_distances(pivots, pivots)
        self.pairs = [(p, q, between[p, q]) for p, q in combinations(range(len(pivots)), 2)]

    def below(self, cached: np.ndarray) -> np.ndarray:
        """``vectors x centroids``, from the stored distances of the vectors to the pivots."""
        best = np.zeros((len(cached), len(self.from_centroids)))
        for p, q, between in self.pairs:
            one = cached[:, p, None] * self.from_centroids[None, :, q]
            other = cached[:, q, None] * self.from_centroids[None, :, p]
            # Each product is off by a tiny share of itself, so that share of both comes off the difference.
            np.maximum(best, (np.abs(one - other) - SLACK * (one + other)) / (between * (1 + SLACK)), out=best)
        return best


def nearest_centroids(rows: np.ndarray, cached: np.ndarray, centroids: np.ndarray,
                      bounds: Bounds) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every row, the smaller number on ties, and its squared distance."""
    below = bounds.below(cached)
    cluster = below.argmin(axis=1)
    distance = squared_distances(rows, centroids[cluster])
    squares = below ** 2 * (1 - SLACK)
    for number, centroid in enumerate(centroids):
        at = np.flatnonzero((squares[:, number] <= distance) & (cluster != number))
        if len(at):
            exact = squared_distances(rows[at], centroid[None, :])
            nearer = (exact < distance[at]) | ((exact == distance[at]) & (number < cluster[at]))
            cluster[at[nearer]], distance[at[nearer]] = number, exact[nearer]
    return cluster, distance


def _integers(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _moved(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: every one that has vectors moves to their mean, rounded down."""
    count, size = centroids.shape
    bounds = Bounds(pivots, centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, size + 1), np.int64)
        for part in _parts(batches):
            rows = _integers(part.column("vector"))
            cluster, _ = nearest_centroids(rows, _integers(part.column("to_pivots")), centroids, bounds)
            for number in np.unique(cluster):
                here = cluster == number
                sums[number] += np.r_[rows[here].sum(axis=0), here.sum()]
        held = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(held, size + 1)), pa.array(np.tile(np.arange(size + 1), len(held))),
                                          pa.array(sums[held].ravel())], names=["cluster", "place", "total"])

    totals = (vectors.select("vector", "to_pivots").mapInArrow(add, "cluster long, place long, total long")
              .groupBy("cluster", "place").agg(F.sum("total").alias("total")))
    sums = np.zeros((count, size + 1), np.int64)
    for row in totals.collect():
        sums[row["cluster"], row["place"]] = row["total"]
    moved = centroids.copy()
    held = sums[:, -1] > 0
    moved[held] = sums[held, :-1] // sums[held, -1:]
    return moved


def cluster_vectors(rows: DataFrame, seeds: DataFrame, rounds: int = 3, id_column: str = "vec_id",
                    vector_column: str = "vector") -> tuple[DataFrame, np.ndarray]:
    """``(id_column, cluster int, distance long)`` for every usable row, and the final centroids.

    ``seeds`` holds the first centroids in order, in ``vector_column``; their
    number bounds what the driver and every task hold.  Each round assigns
    every vector to its nearest centroid, by squared distance and then by the
    smaller number, and moves the centroids; at the end all are assigned again.

    Vectors hold integers.  Those that are null, hold nulls, differ in length
    from the first seed or have components beyond ``LARGEST`` are left out.
    Repeated rows count each time and come back each time.  Other columns are
    not read.  Without seeds or rows the result is empty.
    """
    spark = rows.sparkSession
    first = [r[0] for r in seeds.select(F.col(vector_column).cast("array<long>")).collect()]
    schema = f"`{id_column}` {rows.schema[id_column].dataType.simpleString()}, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], schema), np.zeros((0, 0), np.int64)
    centroids = np.array(first, np.int64)
    pivots = choose_pivots(centroids)
    vector = F.col(vector_column).cast("array<long>")
    usable = (F.size(vector) == centroids.shape[1]) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            cached = pivot_distances(_integers(part.column("vector")), pivots)
            offsets = pa.array(np.arange(len(cached) + 1, dtype=np.int32) * len(pivots))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.ListArray.from_arrays(offsets, pa.array(cached.ravel()))], names=[*part.schema.names, "to_pivots"])

    source = rows.select(F.col(id_column).alias("id"), vector.alias("vector")).where(usable)
    folder = run_folder(spark, "clusters")
    id_type = source.schema["id"].dataType.simpleString()
    source.mapInArrow(measure, f"id {id_type}, vector array<long>, to_pivots array<double>").write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    for _ in range(rounds):
        centroids = _moved(vectors, centroids, pivots)
    bounds = Bounds(pivots, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            cluster, distance = nearest_centroids(
                _integers(part.column("vector")), _integers(part.column("to_pivots")), centroids, bounds)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             names=[id_column, "cluster", "distance"])

    return vectors.mapInArrow(assign, schema), centroids
