"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table of the index cuts space by a few random projections into slots of
equal width; a vector's bucket is its tuple of slots.  Near vectors often fall
into a neighbouring slot, so a query visits further buckets, in the order of
the estimated chance that a near vector lies there, until the chances add up
to a target.  The candidates of all visited buckets get their exact distance,
and each query keeps its nearest.

The width is fitted on a bounded sample; every row is indexed.  Rows and
queries meet bucket by bucket, crowded buckets are split among tasks, and each
task returns only the nearest of a query, never all candidates.

Queries in sparse regions have their neighbours farther away than the width
was fitted for.  Those that found too few rows, or only farther ones, search
again with wider slots; the last few are compared with all rows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrierlake.session import run_folder

TABLES = 5
PROJECTIONS = 6
# Chance, per table, that a query visits the bucket of a vector at the fitted distance.
TABLE_SUCCESS = 0.6
# Rows that the distance is fitted on, and slot width in units of that distance.
SAMPLE_ROWS = 2000
WIDTH = 2.0
# Rows of a bucket that one task compares, and entries that one group of buckets should hold.
BUCKET_ROWS = 20_000
GROUP_ENTRIES = 50_000
# Times that the slots are doubled for queries whose neighbours lie far, and queries few enough to meet all rows.
WIDENINGS = 3
FEW_QUERIES = 10_000

# The standard normal distribution function, read off a fine grid.
_GRID = np.linspace(-8, 8, 4001)
_NORMAL = np.array([0.5 * math.erfc(-x / math.sqrt(2)) for x in _GRID])
# Steps to neighbouring slots: every combination of -1, 0 and 1.
_STEPS = np.array(list(itertools.product((0, 1, 2), repeat=PROJECTIONS)))


@dataclass
class Index:
    """Random projections in slots, for vectors whose neighbours lie within ``distance``."""

    directions: np.ndarray  # tables x projections x dimensions
    shifts: np.ndarray
    width: float
    distance: float

    @classmethod
    def fit(cls, sample: np.ndarray, neighbours: int, seed: int = 7) -> Index:
        squares = (sample ** 2).sum(1)
        apart = np.sqrt((squares[:, None] + squares[None, :] - 2 * sample @ sample.T).clip(0))
        nearest = np.partition(apart, min(neighbours, len(sample) - 1), axis=1)[:, min(neighbours, len(sample) - 1)]
        distance = float(np.quantile(nearest, 0.9)) or 1.0
        random = np.random.default_rng(seed)
        width = WIDTH * distance
        return cls(random.normal(size=(TABLES, PROJECTIONS, sample.shape[1])),
                   random.uniform(0, width, (TABLES, PROJECTIONS)), width, distance)

    def widened(self) -> Index:
        """The same projections for neighbours twice as far."""
        return Index(self.directions, 2 * self.shifts, 2 * self.width, 2 * self.distance)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Tables x vectors x projections, in units of a slot."""
        return (np.einsum("tpd,nd->tnp", self.directions, vectors) + self.shifts[:, None, :]) / self.width

    @staticmethod
    def bucket(table: int, slots: np.ndarray) -> np.ndarray:
        """One number per tuple of slots."""
        mixed = np.full(slots.shape[:-1], table + 1, np.uint64)
        for i in range(slots.shape[-1]):
            mixed = (mixed ^ slots[..., i].astype(np.int64).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed.astype(np.int64)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of every vector in every table."""
        return np.array([self.bucket(t, np.floor(p)) for t, p in enumerate(self.places(vectors))])

    def visits(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per table: query numbers and the buckets they visit, most promising first."""
        spread = self.distance / self.width
        for table, place in enumerate(self.places(vectors)):
            slot = np.floor(place)
            edges = (np.arange(-1, 3)[None, None, :] - (place - slot)[:, :, None]) / spread
            chances = np.diff(np.interp(edges, _GRID, _NORMAL), axis=2)
            joint = np.ones((len(vectors), len(_STEPS)))
            for i in range(PROJECTIONS):
                joint *= chances[:, i, _STEPS[:, i]]
            order = np.argsort(-joint, axis=1)
            reached = np.cumsum(np.take_along_axis(joint, order, 1), axis=1)
            visited = np.concatenate([np.ones((len(vectors), 1), bool), reached[:, :-1] < TABLE_SUCCESS], axis=1)
            query, rank = np.nonzero(visited)
            yield query, self.bucket(table, slot[query] + _STEPS[order[query, rank]] - 1)


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: finite components only, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _stack(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _nearest(group: pa.Table, neighbours: int) -> pa.Table:
    """The nearest rows of every query within some buckets, by exact distance."""
    bucket = group["bucket"].to_numpy()
    is_query = group["is_query"].to_numpy(zero_copy_only=False)
    ids = group["id"].to_numpy()
    vectors = _stack(group["vector"].combine_chunks())
    order = np.lexsort((is_query, bucket))
    found = []
    for rows in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        queries, members = rows[is_query[rows]], rows[~is_query[rows]]
        if not len(queries) or not len(members):
            continue
        base, squares = vectors[members], (vectors[members] ** 2).sum(1)
        for some in np.array_split(queries, len(queries) * len(members) // 4_000_000 + 1):
            about = squares[None, :] - 2 * vectors[some] @ base.T
            last = min(neighbours, len(members) - 1)
            limit = np.partition(about, last, axis=1)[:, last] + 1e-9 * squares.max()
            q, m = np.nonzero(about <= limit[:, None])
            score = np.sqrt(((vectors[some[q]] - base[m]) ** 2).sum(1))
            found.append(pd.DataFrame({"query_id": ids[some[q]], "id": ids[members[m]], "score": score}))
    if not found:
        return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    best = pd.concat(found).drop_duplicates(["query_id", "id"])
    best = best[best["query_id"] != best["id"]].sort_values(["query_id", "score", "id"])
    return pa.Table.from_pandas(best.groupby("query_id").head(neighbours), preserve_index=False)


def nearest_neighbours(rows: DataFrame, queries: DataFrame, neighbours: int = 10, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, id_column, score)``: the nearest rows found for every query, nearest first.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id, and a query is no neighbour of itself.  Vectors that are null,
    zero or not finite take no part, nor do vectors of another length than most
    rows have.  Ids are integers.  A query gets fewer rows only if there
    are no more.
    """
    def read(table: DataFrame) -> DataFrame:
        return table.select(F.col(id_column).cast("long").alias("id"),
                            F.col(vector_column).cast("array<double>").alias("vector")).where(usable(F.col("vector")))

    # Of equal vectors only the smallest ids can be among the nearest, so no group of copies grows large.
    copies = Window.partitionBy("vector").orderBy("id")
    base = read(rows).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= neighbours + 1).drop("copy")
    asked = read(queries)
    lengths = read(rows).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return rows.sparkSession.createDataFrame([], f"query_id long, rank int, `{id_column}` long, score double")
    size = lengths["size"]
    sample = read(rows).where(F.size("vector") == size).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect()
    index = Index.fit(np.array([r["vector"] for r in sample]), neighbours)
    base, asked = base.where(F.size("vector") == size), asked.where(F.size("vector") == size)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for buckets in index.buckets(_stack(batch.column("vector"))):
                yield pa.RecordBatch.from_arrays([pa.array(buckets), *batch.columns], names=["bucket", "id", "vector"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                for query, buckets in index.visits(_stack(part.column("vector"))):
                    yield pa.RecordBatch.from_arrays([pa.array(buckets), *part.take(pa.array(query)).columns],
                                                     names=["bucket", "id", "vector"])

    schema = "bucket long, id long, vector array<double>"
    folder = run_folder(rows.sparkSession, "neighbours")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return rows.sparkSession.read.parquet(f"{folder}/{name}")

    results = []
    for turn in range(WIDENINGS + 1):
        met = _compare(base.mapInArrow(enter, schema), asked.mapInArrow(visit, schema), neighbours)
        results.append(stored(met, f"found-{turn}"))
        reached = results[-1].groupBy(F.col("query_id").alias("id")).agg(
            F.count("*").alias("found"), F.max("score").alias("farthest"))
        settled = reached.where((F.col("found") >= neighbours) & (F.col("farthest") <= index.distance))
        asked = stored(asked.join(settled, "id", "left_anti"), f"open-{turn}")
        left = asked.count()
        if left <= FEW_QUERIES:
            break
        index = index.widened()
    if left:
        # Every row meets every query that is still open, in blocks of queries.
        blocks = -(-left // FEW_QUERIES)
        every = base.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("bucket"), "id", "vector")
        results.append(_compare(every, asked.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("bucket"), "id", "vector"), neighbours))
    return _best(reduce(DataFrame.unionByName, results), neighbours).withColumnRenamed("id", id_column)


def _best(found: DataFrame, neighbours: int) -> DataFrame:
    """``(query_id, rank, id, score)``: the nearest of the rows found for every query."""
    best = F.slice(F.sort_array(F.collect_set(F.struct("score", "id"))), 1, neighbours)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "near")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "near.id", "near.score")


def _compare(entries: DataFrame, visits: DataFrame, neighbours: int) -> DataFrame:
    """``(query_id, rank, id, score)``: the nearest rows among those that share a bucket with a query."""
    sizes = entries.groupBy("bucket").count()
    crowded = sizes.where(F.col("count") > BUCKET_ROWS).select(
        "bucket", F.ceil(F.col("count") / BUCKET_ROWS).cast("int").alias("parts"))
    groups = max(1, (sizes.agg(F.sum("count")).first()[0] or 0) // GROUP_ENTRIES)
    parts = F.coalesce("parts", F.lit(1))
    met = (entries.join(crowded, "bucket", "left").withColumns({
               "part": F.pmod(F.xxhash64("id"), parts), "is_query": F.lit(False)})
           .unionByName(visits.join(crowded, "bucket", "left").withColumns({
               "part": F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1)), "is_query": F.lit(True)}))
           .withColumn("group", F.pmod(F.xxhash64("bucket", "part"), F.lit(groups)))
           .withColumn("bucket", F.xxhash64("bucket", "part")))

    def compare(group: pa.Table) -> pa.Table:
        return _nearest(group, neighbours)

    found = (met.select("group", "bucket", "id", "vector", "is_query").groupBy("group")
             .applyInArrow(compare, "query_id long, id long, score double"))
    return _best(found, neighbours)
