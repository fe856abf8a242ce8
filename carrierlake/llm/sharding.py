"""Shards of nearly equal bytes by histogram sort.

Rows are ordered by the hash of their text, then by id.  To find the keys that
cut this order into equal parts, every partition counts the exact bytes below
a set of candidate keys; the counts are summed, and the next candidates lie
between the two that enclose each target.  A few rounds over three numbers per
row bring every splitter within tolerance.  Only then do the rows move, once.

Equal texts are neighbours in this order, so they share a shard unless their
group is larger than the tolerance and a boundary has to cut it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrierlake.session import run_folder

# Deviation of a splitter from its target, as a share of the bytes of a shard.
TOLERANCE = 0.002
# Candidate keys per splitter and round.
PROBES = 32
# Bytes that one task sorts after the exchange, and the most such pieces per shard.
PIECE_BYTES = 64 << 20
MOST_PIECES = 256
# Bytes that a row counts besides its text.
ROW_BYTES = 8
LOWEST, BEYOND = -(1 << 63), 1 << 63


@dataclass
class Splitter:
    """A boundary that is known to lie between the keys ``low`` and ``high``.

    ``rows_*`` and ``bytes_*`` count what lies below either key.
    """

    target: int
    rows_high: int
    bytes_high: int
    low: int = LOWEST
    high: int = BEYOND
    rows_low: int = 0
    bytes_low: int = 0

    def error(self) -> int:
        return min(self.target - self.bytes_low, self.bytes_high - self.target)

    def settled(self, tolerance: float) -> bool:
        return self.error() <= tolerance or self.rows_high - self.rows_low <= 1 or self.high - self.low <= 1

    def probes(self) -> set[int]:
        width = self.high - self.low
        return {self.low + width * i // (PROBES + 1) for i in range(1, PROBES + 1)} - {self.low}

    def narrow(self, keys: list[int], rows: np.ndarray, size: np.ndarray) -> None:
        """Take the closest candidates on either side of the target."""
        for key, rows_below, bytes_below in zip(keys, rows.tolist(), size.tolist()):
            if self.low < key < self.high:
                if bytes_below <= self.target:
                    self.low, self.rows_low, self.bytes_low = key, rows_below, bytes_below
                else:
                    self.high, self.rows_high, self.bytes_high = key, rows_below, bytes_below

    def boundary(self) -> tuple[int, int]:
        """The nearer end: its key and the rows below it."""
        if self.target - self.bytes_low <= self.bytes_high - self.target:
            return self.low, self.rows_low
        return self.high, self.rows_high


def count_below(rows: DataFrame, key: str, probes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Exact rows and bytes with a key below each probe; tasks send one small row per non-empty bin."""
    edges = np.array(probes, np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(edges) + 1, np.int64)
        size = np.zeros(len(edges) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(edges, batch.column(0).to_numpy(), side="right")
            n += np.bincount(at, minlength=len(n))
            np.add.at(size, at, batch.column(1).to_numpy())
        full = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(n[full]), pa.array(size[full])],
                                         names=["bin", "n", "bytes"])

    found = (rows.select(key, "size").mapInArrow(count, "bin long, n long, bytes long")
             .groupBy("bin").agg(F.sum("n"), F.sum("bytes")).collect())
    n = np.zeros(len(edges) + 1, np.int64)
    size = np.zeros(len(edges) + 1, np.int64)
    for place, rows_in, bytes_in in found:
        n[place], size[place] = rows_in, bytes_in
    return np.cumsum(n)[:-1], np.cumsum(size)[:-1]


def refine(rows: DataFrame, key: str, splitters: list[Splitter], tolerance: float) -> None:
    """Narrow all splitters, with one count over the rows per round, until each is settled."""
    while unsettled := [s for s in splitters if not s.settled(tolerance)]:
        probes = sorted(set().union(*(s.probes() for s in unsettled)))
        counts = count_below(rows, key, probes)
        for splitter in unsettled:
            splitter.narrow(probes, *counts)


def find_boundaries(rows: DataFrame, parts: int, tolerance: float) -> list[tuple[int, int, int]]:
    """``parts - 1`` boundaries ``(hash, id, rows below)`` that cut ``rows`` into parts of equal bytes.

    A hash whose rows alone exceed the tolerance is cut between ids.
    """
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    splitters = [Splitter(total * i // parts, n, total) for i in range(1, parts)]
    refine(rows, "hash", splitters, tolerance)
    found: dict[int, tuple[int, int, int]] = {}
    within: dict[int, list[int]] = {}
    for i, s in enumerate(splitters):
        if s.error() > tolerance and s.high - s.low <= 1 and s.rows_high - s.rows_low > 1:
            within.setdefault(s.low, []).append(i)
        else:
            key, below = s.boundary()
            found[i] = (key, LOWEST, below)
    for hot, numbers in within.items():
        outer = [splitters[i] for i in numbers]
        inner = [Splitter(s.target - s.bytes_low, s.rows_high - s.rows_low, s.bytes_high - s.bytes_low) for s in outer]
        refine(rows.where(F.col("hash") == hot), "id", inner, tolerance)
        for i, s, cut in zip(numbers, outer, inner):
            key, below = cut.boundary()
            found[i] = (hot, key, s.rows_low + below) if key < BEYOND else (hot + 1, LOWEST, s.rows_high)
    return [found[i] for i in range(parts - 1)]


def shard_documents(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text",
                    tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` with ``size``, ``shard`` and ``slot``; the sizes of the shards are nearly equal.

    ``size`` is the UTF-8 length of the text plus ``ROW_BYTES``; a null text
    has none.  ``slot`` numbers the rows of a shard from 0 without gaps, in
    the order of text hash and id.  ``id_column`` holds integers.  Columns of
    ``docs`` with one of the three names are replaced, all others are kept.
    An empty table gives an empty table; shards can stay empty if there are
    fewer rows than shards.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("size", "shard", "slot")]
    # The row travels as one value, so that none of its columns clashes with the keys.
    keyed = docs.select(
        F.struct(*kept).alias("row"),
        (F.octet_length(text).cast("long") + ROW_BYTES).alias("size"),
        F.xxhash64(text).alias("hash"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(0)).alias("id"),
    )
    keys = f"{run_folder(spark, 'sharding')}/keys"
    keyed.select("hash", "id", "size").write.parquet(keys)
    rows = spark.read.parquet(keys)

    total = rows.agg(F.sum("size")).first()[0] or 0
    pieces = min(MOST_PIECES, max(1, -(-total // (shards * PIECE_BYTES))))
    cuts = find_boundaries(rows, shards * pieces, tolerance * total / shards)
    hashes = np.array([min(h, BEYOND - 1) for h, _, _ in cuts], np.int64)
    ids = np.array([i for _, i, _ in cuts], np.int64)
    # Rows of the shard that lie in earlier pieces.
    starts = [0, *(below for _, _, below in cuts)]
    earlier = [start - starts[p - p % pieces] for p, start in enumerate(starts)]

    @F.pandas_udf("int")
    def piece_of(hash: pd.Series, id: pd.Series) -> pd.Series:
        first = np.searchsorted(hashes, hash, side="left")
        last = np.searchsorted(hashes, hash, side="right")
        for cut in np.unique(first[last > first]):
            at = np.flatnonzero((first == cut) & (last > first))
            first[at] += np.searchsorted(ids[cut:last[at[0]]], id.to_numpy()[at], side="right")
        return pd.Series(first.astype(np.int32))

    dealt = keyed.withColumn("piece", piece_of("hash", "id")).repartition(shards * pieces, "piece")
    order = Window.partitionBy("piece").orderBy("hash", "id")
    return dealt.select(
        "row.*", "size",
        F.floor(F.col("piece") / pieces).cast("int").alias("shard"),
        (F.get(F.lit(np.array(earlier, np.int64)), F.col("piece")) + F.row_number().over(order) - 1).alias("slot"))
