"""Mixing sources to target weights by Pfair scheduling.

The rows of every source are cut into blocks of equal bytes.  The output is a
row of time slots, one block each.  Block ``i`` of a source with weight ``w``
is released at slot ``floor(i / w)`` and due by ``ceil((i + 1) / w)``; the
released block with the earliest deadline gets the slot.  So at every point of
the output each source is less than one block away from its share.

The schedule follows the exact weights over its whole length, in whole-number
arithmetic.  It is worked out once, for blocks only; the rows find their slots
in it in parallel.  When a source runs out, its share goes to the others in
proportion and a new phase begins.  Every row appears exactly once.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrierlake.session import run_folder

BLOCK_BYTES = 256 << 10
# Blocks in the schedule of a table, about; a larger table gets larger blocks, so that the schedule fits into memory.
MOST_BLOCKS = 1 << 20
# Deadlines of sources with a tiny weight can lie beyond what a column holds.
LATEST = 1 << 62
# Ranges into which the rows of a source are numbered, so that a large source is no single group.
RANGES = 256


def tempered_weights(sizes: dict[str, int], exponent: float = 0.5) -> dict[str, float]:
    """Weights that grow with a power of a source's size: 1 keeps proportions, 0 makes all equal."""
    raw = {s: max(n, 1) ** exponent for s, n in sizes.items()}
    total = sum(raw.values())
    return {s: w / total for s, w in raw.items()}


def whole_shares(weights: dict[str, float]) -> dict[str, int]:
    """Whole numbers in exactly the proportions of the weights."""
    exact = {s: Fraction(w) for s, w in weights.items()}
    common = math.lcm(*(w.denominator for w in exact.values()))
    return {s: int(w * common) for s, w in exact.items()}


@dataclass
class Phase:
    """A stretch of the output in which the same sources take part with fixed shares."""

    start: int
    shares: dict[str, int]
    first_block: dict[str, int]
    blocks: dict[str, np.ndarray]  # release, deadline and slot of each source's blocks, from the phase's start


def earliest_deadline_first(shares: dict[str, int], left: dict[str, int]) -> tuple[dict[str, np.ndarray], int]:
    """Release, deadline and slot of every source's blocks until a source has none left, and the number of slots."""
    total = sum(shares.values())
    released = [(0, s, 0) for s in sorted(shares)]
    due: list[tuple[int, str, int]] = []
    placed: dict[str, list[tuple[int, int, int]]] = {s: [] for s in shares}
    now = 0
    while True:
        while released and released[0][0] <= now:
            _, source, i = heapq.heappop(released)
            heapq.heappush(due, (-(-(i + 1) * total // shares[source]), source, i))
        deadline, source, i = heapq.heappop(due)
        if i == left[source]:
            return {s: np.array(p, np.int64).reshape(-1, 3).T for s, p in placed.items()}, now
        placed[source].append((i * total // shares[source], min(deadline, LATEST), now))
        heapq.heappush(released, ((i + 1) * total // shares[source], source, i + 1))
        now += 1


def plan_phases(blocks: dict[str, int], weights: dict[str, float]) -> list[Phase]:
    """Phases until every source has placed all its blocks; each ends when a source runs out."""
    placed = dict.fromkeys(blocks, 0)
    start, phases = 0, []
    while active := {s: weights[s] for s in blocks if placed[s] < blocks[s]}:
        shares = whole_shares(active)
        found, slots = earliest_deadline_first(shares, {s: blocks[s] - placed[s] for s in active})
        phases.append(Phase(start, shares, {s: placed[s] for s in active}, found))
        for s in active:
            placed[s] += found[s].shape[1]
        start += slots
    return phases


def place_blocks(phases: list[Phase], source: str, blocks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Phase, release, deadline and slot of some blocks of a source."""
    own = [(n, p) for n, p in enumerate(phases) if source in p.shares]
    at = np.searchsorted([p.first_block[source] for _, p in own], blocks, side="right") - 1
    found = np.zeros((4, len(blocks)), np.int64)
    for k in np.unique(at):
        number, phase = own[k]
        here = at == k
        found[0, here] = number
        found[1:, here] = phase.start + phase.blocks[source][:, blocks[here] - phase.first_block[source]]
    return tuple(found)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, id_column: str = "doc_id",
                source_column: str = "source", text_column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``mix struct<phase, block, release, deadline, slot, start>``, all rows once.

    Reading the rows by ``mix.slot``, then ``mix.start`` (the place in the
    source's bytes), gives the mixture.  ``phase`` is 0 while all sources take
    part at their target weights.  ``weights`` names a positive weight for
    sources by name, a null source being ``""``; sources it leaves out, or all
    if it is None, are weighted by the square root of their size.  The number
    of sources is taken to be small (thousands).  A row belongs to the block
    in which it starts, so a very long text takes the time of several blocks.
    A column of ``docs`` named ``mix`` is replaced, all others are kept.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "mix"]
    # The row travels as one value, so that none of its columns clashes with those of the schedule.
    keyed = docs.select(
        F.struct(*kept).alias("row"),
        F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"),
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.col(id_column).alias("id"),
        F.xxhash64(F.col(id_column)).alias("hash"),
    ).withColumn("range", F.pmod(F.shiftright("hash", 32), F.lit(RANGES)))

    folder = f"{run_folder(spark, 'mixing')}/ranges"
    keyed.groupBy("source", "range").agg(F.sum("size").alias("bytes")).write.parquet(folder)
    ranges = spark.read.parquet(folder)
    sizes = {s: n for s, n in ranges.groupBy("source").agg(F.sum("bytes")).collect()}
    given = weights or {}
    target = {s: given.get(s, w) for s, w in tempered_weights(sizes).items()}
    block_bytes = max(block_bytes, -(-sum(sizes.values()) // MOST_BLOCKS))
    schedule = spark.sparkContext.broadcast(plan_phases({s: -(-n // block_bytes) for s, n in sizes.items()}, target))

    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("source", "range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("offset"))
    within = (Window.partitionBy("source", "range").orderBy("hash", "id")
              .rowsBetween(Window.unboundedPreceding, -1))

    @F.pandas_udf("phase int, block long, release long, deadline long, slot long, start long")
    def place(source: pd.Series, start: pd.Series) -> pd.DataFrame:
        block = start.to_numpy() // block_bytes
        found = np.zeros((4, len(block)), np.int64)
        for name, rows in source.groupby(source).indices.items():
            found[:, rows] = place_blocks(schedule.value, name, block[rows])
        return pd.DataFrame({"phase": found[0].astype(np.int32), "block": block, "release": found[1],
                             "deadline": found[2], "slot": found[3], "start": start})

    numbered = keyed.join(offsets, ["source", "range"]).withColumn(
        "start", F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0)))
    return numbered.select("row.*", place("source", "start").alias("mix"))


def in_mixed_order(docs: DataFrame, place_column: str | None = None, **options) -> DataFrame:
    """The rows of ``docs`` in the order of the mixture: partitions, and rows within them, follow the slots.

    Files are not read back in the order they were written in.  With
    ``place_column`` the rows also carry their place, ``struct<slot, start>``;
    sorting by it restores the mixture.
    """
    mixed = mix_sources(docs, **options)
    ordered = mixed.repartitionByRange("mix.slot", "mix.start").sortWithinPartitions("mix.slot", "mix.start")
    if place_column is None:
        return ordered.select(*docs.columns)
    kept = [c for c in docs.columns if c != place_column]
    return ordered.select(*kept, F.struct("mix.slot", "mix.start").alias(place_column))
