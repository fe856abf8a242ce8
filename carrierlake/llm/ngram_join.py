"""Similarity join on word n-grams with a vertically partitioned n-gram order.

A document is the set of its distinct word n-grams.  All n-grams have one
global order, that of their 64-bit hashes, and the order is cut into
fragments.  Two documents link when the Jaccard similarity of their sets
reaches a threshold.

Candidates: similar sets differ in few n-grams.  With more fragments than
differences allowed, at least one fragment holds the same n-grams in both
sets, so documents that agree in no fragment need no comparison.  The number
of fragments depends on the sizes that can be similar, and common passages do
no harm, as a fragment only agrees if all of its n-grams do.

Counting: for candidate pairs the overlap is counted separately in every
fragment and summed per pair.

Large groups of near copies are not expanded into all pairs.  First each
document is compared with the most connected document of its group.  For
documents that agree in a fragment and are still apart, outlines decide: a
short row of parities that never differs in more places than the sets do, so
outlines too far apart rule a link out.  What they leave is compared in
blocks, which return only links that join two components, so none is lost.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from carrierlake.llm.batches import SLICE_BYTES, free_worker, text_buffers, text_slices
from carrierlake.llm.stars import smallest_in_component
from carrierlake.session import run_folder

# Fragments in which overlaps are counted.
COUNT_FRAGMENTS = 8
LONGEST_SET = 1 << 40
# Text bytes that are hashed at once; the arrays of their words take about thirty times as much memory.
HASH_BYTES = 1 << 20
# Size of either side of a block comparison: n-grams, and so many more for every set, as
# the table of all its pairs has to fit into memory too.  Then the columns of its matrices.
BLOCK_GRAMS = 1_200_000
SET_GRAMS = 400
GRAMS_AT_ONCE = 4096
# Sets (24 bytes each) whose texts are found by sending their ids to every task; beyond that, the texts are shuffled.
MOST_SENT = 1_000_000
# Number of a set's outline among its pieces, and the most outlines on either side of one comparison.
OUTLINE = -1
BLOCK_OUTLINES = 4096

# Fixed random numbers of the hashes; the same on every machine.
_NUMBERS = np.random.default_rng(20240229).integers(1, 1 << 63, 512, dtype=np.uint64) | np.uint64(1)
_BYTE = _NUMBERS[:256]
_PLACE = _NUMBERS[256:]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 4096

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True


def _powers(base: int, count: int, step: int = 1) -> np.ndarray:
    out = np.full(count, pow(base, step, 1 << 64), np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_FORWARD, _BACK = _powers(_BASE, _STEP), _powers(_INVERSE, _STEP)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, and the number of words of each text.

    Words are runs of bytes other than space and ``\\t\\n\\v\\f\\r``, compared
    after lower-casing A-Z.  ``ends`` holds the offsets of the texts in ``data``.
    """
    space = _IS_SPACE[data]
    edges = ends[(ends > 0) & (ends < len(data))]
    begins, stops = ~space, ~space
    begins[1:] &= space[:-1]
    begins[edges] = ~space[edges]
    stops[:-1] &= space[1:]
    stops[edges - 1] = ~space[edges - 1]
    starts, last = np.flatnonzero(begins), np.flatnonzero(stops)

    # Polynomial hashes of many words at once, from one running sum over their bytes.
    words = np.zeros(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(data) + SLICE_BYTES, SLICE_BYTES))
    for low, high in zip(cuts[:-1], cuts[1:]):
        if low == high:
            continue
        first = starts[low]
        part = data[first:last[high - 1] + 1]
        blocks = len(part) // _STEP + 1
        forward = (_powers(_BASE, blocks, _STEP)[:, None] * _FORWARD[None, :]).ravel()[:len(part)]
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[_LOWER[part]] * forward, dtype=np.uint64)])
        begin, end = starts[low:high] - first, last[low:high] - first + 1
        back = _powers(_INVERSE, blocks, _STEP)[begin // _STEP] * _BACK[begin % _STEP]
        words[low:high] = _mix((running[end] - running[begin]) * back)
    return words, np.diff(np.searchsorted(starts, ends))


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of every text; a text with fewer words is one n-gram, without words none."""
    hashes, counts = word_hashes(*text_buffers(column))
    stops = np.cumsum(counts)
    grams = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        grams += hashes[i:len(grams) + i] * _PLACE[i]
    grams = _mix(grams)
    for stop, n in zip(stops.tolist(), counts.tolist()):
        if n >= words:
            yield np.unique(grams[stop - n:stop - words + 1])
        elif n:
            short = (hashes[stop - n:stop] * _PLACE[:n]).sum(dtype=np.uint64, keepdims=True)
            yield _mix(short + _PLACE[32 + n])
        else:
            yield grams[:0]


class Fragments:
    """How many fragments the order is cut into for sets of a given size.

    Sizes fall into classes whose bounds grow by the threshold, so a similar
    set is in the same class or the next.  A set signs for its own class and,
    as the smaller partner, for the next one.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.bounds = [1]
        while self.bounds[-1] < LONGEST_SET:
            self.bounds.append(self.bounds[-1] * 100 // percent + 1)
        self.counts = [self._count(c) for c in range(len(self.bounds) - 1)]

    def _count(self, size_class: int) -> tuple[int, int]:
        """Fragments for a class and the differences allowed between two similar sets of it."""
        largest = self.bounds[size_class + 1] - 1
        smallest = max(1, -(-self.bounds[size_class] * self.percent // 100))
        allowed = 2 * largest * (100 - self.percent) // (100 + self.percent)
        if not allowed:
            return 0, 0
        # Fragments without any n-gram say nothing; have some to spare for them.
        count = allowed + 1
        for _ in range(4):
            empty = count * math.exp(-smallest / count)
            count = allowed + 1 + math.ceil(empty + 3 * math.sqrt(empty))
        return count, allowed

    def signatures(self, grams: np.ndarray) -> np.ndarray:
        """One number per fragment; equal numbers mean equal n-grams there."""
        own = bisect_right(self.bounds, len(grams)) - 1
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(grams + _PLACE[64]), dtype=np.uint64)])
        signed = []
        for size_class in (own, own + 1):
            count, allowed = self.counts[size_class]
            if not count:
                continue
            place = ((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            held = np.bincount(place.astype(np.int64), minlength=count)
            stops = np.cumsum(held)
            content = total[stops] - total[stops - held]
            names = (np.arange(count, dtype=np.uint64) + np.uint64(size_class << 40)) * _PLACE[65]
            signs = _mix(content + names)
            # Empty fragments count only if so many are empty that no other need agree.
            signed.append(signs if (held == 0).sum() > count - allowed - 1 else signs[held > 0])
        return np.concatenate(signed) if signed else grams[:0]


def sign_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``(id, text_hash, n, set_key, signatures)`` per row; equal sets of a batch sign once."""
    fragments = Fragments(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in batches:
            seen: set[int] = set()
            for part in text_slices(batch, "text", HASH_BYTES):
                sizes, keys, signatures = [], [], []
                for grams in shingle_sets(part.column("text"), words):
                    key = int((_mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))).astype(np.int64))
                    sizes.append(len(grams))
                    keys.append(key)
                    signatures.append(fragments.signatures(grams) if len(grams) and key not in seen else grams[:0])
                    seen.add(key)
                offsets = np.cumsum([0, *map(len, signatures)]).astype(np.int32)
                values = np.concatenate(signatures).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                    names=["id", "text_hash", "n", "set_key", "signatures"])

    return docs.mapInArrow(sign, "id long, text_hash long, n long, set_key long, signatures array<long>")


def shared_signatures(signed: DataFrame) -> DataFrame:
    """``(signature, set_key)`` for the signatures that more than one set has."""
    def keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive sorted; the last one waits for its successor.
        held = np.zeros((2, 0), np.int64)
        held_shared = False
        for batch in batches:
            rows = np.concatenate([held, np.array([batch.column(0).to_numpy(), batch.column(1).to_numpy()])], axis=1)
            if not rows.shape[1]:
                continue
            new = np.ones(rows.shape[1], bool)
            new[1:] = (np.diff(rows) != 0).any(axis=0)
            rows = rows[:, new]
            same = np.diff(rows[0]) == 0
            shared = np.concatenate([[held_shared], same]) | np.concatenate([same, [False]])
            held, held_shared = rows[:, -1:], bool(shared[-1])
            out = rows[:, :-1][:, shared[:-1]]
            yield pa.RecordBatch.from_arrays([pa.array(out[0]), pa.array(out[1])], names=["signature", "set_key"])
        if held_shared:
            yield pa.RecordBatch.from_arrays([pa.array(held[0]), pa.array(held[1])], names=["signature", "set_key"])

    rows = signed.select(F.explode("signatures").alias("signature"), "set_key")
    return (rows.repartition("signature").sortWithinPartitions("signature", "set_key")
            .mapInArrow(keep_shared, "signature long, set_key long"))


def outline(grams: np.ndarray) -> np.ndarray:
    """For each of two to four places per n-gram, whether an odd number of n-grams falls there, as bits."""
    places = 1 << max(6, (2 * len(grams) - 1).bit_length())
    held = np.bincount((grams & np.uint64(places - 1)).astype(np.int64), minlength=places)
    return np.packbits((held & 1).astype(bool), bitorder="little").view(np.uint64)


def narrowed(bits: np.ndarray, size: int) -> np.ndarray:
    """The outline that the same set has with fewer places."""
    return np.bitwise_xor.reduce(bits.reshape(-1, size), axis=0)


def cut_sets(docs: DataFrame, words: int) -> DataFrame:
    """``(set_key, fragment, grams binary)``: every document's n-grams, cut into the counting fragments.

    One more row per document, with fragment ``OUTLINE``, holds its outline.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.arange(1, COUNT_FRAGMENTS, dtype=np.uint64) * np.uint64((1 << 64) // COUNT_FRAGMENTS)
        for batch in batches:
            for part in text_slices(batch, "text", HASH_BYTES):
                keys, numbers, pieces = [], [], []
                for key, grams in zip(part.column("set_key").to_pylist(), shingle_sets(part.column("text"), words)):
                    for number, piece in enumerate(np.split(grams, np.searchsorted(grams, edges))):
                        keys.append(key)
                        numbers.append(number)
                        pieces.append(piece.tobytes())
                    keys.append(key)
                    numbers.append(OUTLINE)
                    pieces.append(outline(grams).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(numbers, pa.int32()), pa.array(pieces, pa.binary())],
                    names=["set_key", "fragment", "grams"])

    return docs.mapInArrow(cut, "set_key long, fragment int, grams binary")


@F.pandas_udf(LongType())
def common_grams(a: pd.Series, b: pd.Series) -> pd.Series:
    """Size of the intersection of two sorted pieces."""
    return pd.Series([
        len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
        for x, y in zip(a, b)], dtype="int64")


@F.pandas_udf(LongType())
def outlines_apart(a: pd.Series, b: pd.Series) -> pd.Series:
    """In how many places two outlines differ, both brought to the shorter length."""
    apart = []
    for x, y in zip(a, b):
        one, other = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        size = min(len(one), len(other))
        apart.append(int(np.bitwise_count(narrowed(one, size) ^ narrowed(other, size)).sum()))
    return pd.Series(apart, dtype="int64")


def possible_pairs(pairs: DataFrame, sets: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """The ``(a, b)`` of ``pairs`` whose outlines do not rule a link out; outlines are far smaller than n-grams."""
    lines = outlines.join(sets.select("set_key", "n"), "set_key").select("set_key", "n", "grams")
    both = pairs.join(lines.toDF("a", "na", "outline_a"), "a").join(lines.toDF("b", "nb", "outline_b"), "b")
    similar_size = both.where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
    apart = similar_size.select("a", "b", (F.col("na") + F.col("nb")).alias("n"), outlines_apart("outline_a", "outline_b").alias("apart"))
    return apart.where((100 + percent) * F.col("apart") <= (100 - percent) * F.col("n")).select("a", "b")


def linked_pairs(pairs: DataFrame, sets: DataFrame, pieces: DataFrame, percent: int) -> DataFrame:
    """The ``(a, b)`` of ``pairs`` that reach the threshold, overlaps counted per fragment and summed."""
    sizes = sets.select("set_key", "n")
    sized = (pairs.join(sizes.toDF("a", "na"), "a").join(sizes.toDF("b", "nb"), "b")
             .where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")))
    overlaps = (sized.join(pieces.toDF("a", "fragment", "grams_a"), "a")
                .join(pieces.toDF("b", "fragment", "grams_b"), ["b", "fragment"])
                .groupBy("a", "b", "na", "nb").agg(F.sum(common_grams("grams_a", "grams_b")).alias("common")))
    return overlaps.where(100 * F.col("common") >= percent * (F.col("na") + F.col("nb") - F.col("common"))).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``(id_column, n_shingles, component_id)``: one row per row of ``docs``.

    ``component_id`` is the smallest id that links lead to; two documents link
    when ``100 * intersection >= percent * union``.  A document without words
    (null, empty, only white space) has no n-grams and links with nothing.
    ``id_column`` holds integers; other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_hash"),
                        F.col(text_column).alias("text"))
    signatures = stored(sign_documents(texts, words, percent), "signatures")
    signed = stored(signatures.drop("signatures"), "signed")
    sets = stored(signed.where("n > 0").groupBy("set_key").agg(
        F.max("n").alias("n"), F.min(F.struct("id", "text_hash")).alias("first")).select("set_key", "n", "first.*"), "sets")
    shared = stored(shared_signatures(signatures), "shared")
    # The signatures have served their purpose and are the largest table of this run.
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/signatures")
    done.getFileSystem(spark._jsc.hadoopConfiguration()).delete(done, True)

    involved = stored(shared.select("set_key").distinct().join(sets, "set_key").select("set_key", "id", "text_hash"), "involved")
    if involved.count() <= MOST_SENT:
        involved = F.broadcast(involved)
    # Rows may repeat an id and its text, and a set that is cut twice would count its overlaps twice.
    # Ids and hashes tell which; only the texts of those rows are shuffled.
    repeated = signed.groupBy("id", "text_hash").count().where("count > 1").join(involved, ["id", "text_hash"]).select(
        "set_key", "id", "text_hash").checkpoint(eager=True)
    once = texts.join(involved, ["id", "text_hash"]).select("set_key", "text")
    if not repeated.isEmpty():
        single = once.join(repeated.select("set_key"), "set_key", "left_anti")
        once = single.unionByName(texts.join(repeated, ["id", "text_hash"]).dropDuplicates(["set_key"]).select("set_key", "text"))
    pieces = stored(cut_sets(once, words), "pieces")

    links = _link_components(shared, sets, pieces.where(F.col("fragment") != OUTLINE),
                             pieces.where(F.col("fragment") == OUTLINE), percent, stored)
    found = smallest_in_component(
        links.join(sets.select(F.col("set_key").alias("a"), F.col("id").alias("x")), "a")
        .join(sets.select(F.col("set_key").alias("b"), F.col("id").alias("y")), "b"), "x", "y")
    components = sets.join(found, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    return signed.select("id", "n", F.when(F.col("n") > 0, F.col("set_key")).alias("set_key")).join(
        components, "set_key", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """``docs`` with one document of every linked group, the one with the smallest id; columns unchanged."""
    found = near_duplicates(docs, words, percent, id_column, text_column)
    dropped = found.where(F.col("component_id") != F.col(id_column)).select(id_column)
    return docs.join(dropped, id_column, "left_anti").select(*docs.columns)


def _link_components(shared: DataFrame, sets: DataFrame, pieces: DataFrame, outlines: DataFrame, percent: int,
                     stored) -> DataFrame:
    """Links that connect the same sets as all links would."""
    # The most connected set of a signature: the one whose signatures the most others share.
    crowd = shared.groupBy("signature").agg(F.count("*").alias("crowd"))
    weight = shared.join(crowd, "signature").groupBy("set_key").agg(F.sum("crowd").alias("weight"))
    centre = (shared.join(weight, "set_key").groupBy("signature")
              .agg(F.max(F.struct("weight", "set_key"))["set_key"].alias("a")))
    pairs = stored(shared.join(centre, "signature").where("a <> set_key")
                   .select("a", F.col("set_key").alias("b")).distinct(), "pairs")
    possible = stored(possible_pairs(pairs, sets, outlines, percent), "possible")
    links = stored(linked_pairs(possible, sets, pieces, percent), "links-centre")
    component = stored(smallest_in_component(links, "a", "b").toDF("set_key", "component"), "components-centre")
    near = stored(_near_outlines(shared, component, sets, outlines, percent), "near")
    return links.union(stored(_links_between(near.union(links), component, sets, pieces, percent), "links-between"))


def _near_outlines(shared: DataFrame, component: DataFrame, sets: DataFrame, outlines: DataFrame,
                   percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that connect all sets which share a signature, lie in different components and may be similar.

    Within a signature the sets outside its largest component are compared
    with all of its sets, in blocks of at most ``BLOCK_OUTLINES`` a side.
    """
    members = shared.join(component, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    parts = members.groupBy("signature", "component").agg(
        F.count("*").alias("sets"), F.bit_xor(F.xxhash64("set_key")).alias("content"))
    mixed = parts.groupBy("signature").agg(
        F.max(F.struct("sets", "component")).alias("largest"), F.sum("sets").alias("sets"),
        F.bit_xor("content").alias("content"), F.count("*").alias("parts")).where("parts > 1")
    # Signatures with the same sets need one comparison.
    groups = mixed.groupBy("sets", "content").agg(F.min(F.struct("signature", "largest")).alias("one")).select(
        "one.signature", F.col("one.largest.component").alias("largest"),
        F.ceil((F.col("sets") - F.col("one.largest.sets")) / BLOCK_OUTLINES).cast("int").alias("rows"),
        F.ceil(F.col("sets") / BLOCK_OUTLINES).cast("int").alias("columns"))
    sides = _in_blocks(members.join(groups, "signature"))
    cell = ["signature", "row", "column"]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows arrive sorted by cell; the last cell of a frame may go on in the next one.
        held = None
        for frame in frames:
            held = frame if held is None else pd.concat([held, frame], ignore_index=True)
            last = (held[cell] == held[cell].iloc[-1]).all(axis=1).to_numpy()
            yield _near_in_cells(held[~last], cell, percent)
            held = held[last]
        if held is not None:
            yield _near_in_cells(held, cell, percent)

    return (sides.join(sets.select("set_key", "n"), "set_key")
            .join(outlines.select("set_key", F.col("grams").alias("outline")), "set_key")
            .select(*cell, "outside", "set_key", "component", "n", "outline")
            .repartition(*cell).sortWithinPartitions(*cell)
            .mapInPandas(compare, "a long, b long").distinct())


def _near_in_cells(rows: pd.DataFrame, cell: list[str], percent: int) -> pd.DataFrame:
    """Pairs of sets with near outlines, one for each join of two components in a cell."""
    a, b = [], []
    keys, components, sizes = (rows[c].to_numpy() for c in ("set_key", "component", "n"))
    outside = rows["outside"].to_numpy(bool)
    bits = [np.frombuffer(o, np.uint64) for o in rows["outline"]]
    places = rows[cell].to_numpy()
    starts = np.flatnonzero(np.r_[True, (np.diff(places, axis=0) != 0).any(axis=1)]) if len(rows) else []
    for start, stop in zip(starts, [*starts[1:], len(rows)]):
        size = min(map(len, bits[start:stop]))
        outlines = np.stack([narrowed(o, size) for o in bits[start:stop]])
        here = np.arange(start, stop)
        others = here[~outside[start:stop]]
        against = outlines[others - start]
        joined = Joined()
        for i in here[outside[start:stop]]:
            apart = np.bitwise_count(against ^ outlines[i - start]).sum(axis=1, dtype=np.int64)
            near = others[((100 + percent) * apart <= (100 - percent) * (sizes[others] + sizes[i]))
                          & (components[others] != components[i])]
            for component, first in zip(*np.unique(components[near], return_index=True)):
                if joined.join(int(components[i]), int(component)):
                    a.append(keys[i])
                    b.append(keys[near[first]])
    return pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})


class Joined:
    """Which components have been joined so far."""

    def __init__(self):
        self.leader: dict[int, int] = {}

    def find(self, component: int) -> int:
        while (above := self.leader.get(component, component)) != component:
            component = above
        return component

    def join(self, a: int, b: int) -> bool:
        """Join two components; false if they were joined before."""
        x, y = self.find(a), self.find(b)
        if x != y:
            self.leader[max(x, y)] = min(x, y)
        return x != y


def _in_blocks(members: DataFrame) -> DataFrame:
    """Deal ``members`` to the cells of a grid: ``outside`` the largest component by row, all of them by column."""
    place = F.hash("set_key")
    outside = members.where("component <> largest").withColumns({
        "outside": F.lit(True), "row": F.pmod(place, F.col("rows")), "column": F.expr("explode(sequence(0, columns - 1))")})
    every = members.withColumns({
        "outside": F.lit(False), "column": F.pmod(place, F.col("columns")), "row": F.expr("explode(sequence(0, rows - 1))")})
    return outside.unionByName(every)


def _links_between(pairs: DataFrame, component: DataFrame, sets: DataFrame, pieces: DataFrame, percent: int) -> DataFrame:
    """Links that join components within the clusters that ``pairs`` connect.

    The sets outside a cluster's largest component are compared with all of
    the cluster, block by block, so no pair is ever a row of its own.
    """
    cluster = smallest_in_component(pairs, "a", "b").toDF("set_key", "cluster")
    members = (cluster.join(component, "set_key", "left").join(sets.select("set_key", "n"), "set_key")
               .withColumn("component", F.coalesce("component", "set_key")))
    parts = members.groupBy("cluster", "component").agg(F.sum(F.col("n") + SET_GRAMS).alias("grams"))
    blocks = parts.groupBy("cluster").agg(
        F.max(F.struct("grams", "component")).alias("largest"), F.sum("grams").alias("grams"), F.count("*").alias("parts"),
    ).where("parts > 1").select(
        "cluster", F.col("largest.component").alias("largest"),
        F.ceil((F.col("grams") - F.col("largest.grams")) / BLOCK_GRAMS).cast("int").alias("rows"),
        F.ceil(F.col("grams") / BLOCK_GRAMS).cast("int").alias("columns"))
    def compare(table: pa.Table) -> pa.Table:
        return _join_blocks(table.to_pandas(), percent)

    return (_in_blocks(members.join(blocks, "cluster")).join(pieces, "set_key")
            .select("cluster", "row", "column", "outside", "set_key", "component", "n", "fragment", "grams")
            .groupBy("cluster", "row", "column").applyInArrow(compare, "a long, b long"))


def _join_blocks(rows: pd.DataFrame, percent: int) -> pa.Table:
    """Links between two blocks of sets that join components, one link for each join.

    The overlaps of all pairs are counted fragment by fragment, as products of
    incidence matrices over a bounded number of n-grams, and summed.
    """
    sides = [rows[rows["outside"]], rows[~rows["outside"]]]
    heads = [side.drop_duplicates("set_key").reset_index(drop=True) for side in sides]
    common = np.zeros((len(heads[0]), len(heads[1])), np.float32)
    for fragment in range(COUNT_FRAGMENTS):
        grams, owners = [], []
        for side, head in zip(sides, heads):
            held = side[side["fragment"] == fragment]
            values = [np.frombuffer(g, np.uint64) for g in held["grams"]]
            number = pd.Index(head["set_key"]).get_indexer(held["set_key"])
            owners.append(np.repeat(number, [len(v) for v in values]))
            grams.append(np.concatenate(values) if values else np.zeros(0, np.uint64))
        shared = np.intersect1d(*map(np.unique, grams), assume_unique=True)
        for start in range(0, len(shared), GRAMS_AT_ONCE):
            some = shared[start:start + GRAMS_AT_ONCE]
            matrices = []
            for values, owner, head in zip(grams, owners, heads):
                at = np.searchsorted(some, values).clip(max=len(some) - 1)
                here = some[at] == values
                matrix = np.zeros((len(head), len(some)), np.float32)
                matrix[owner[here], at[here]] = 1
                matrices.append(matrix)
            common += matrices[0] @ matrices[1].T
    # 100 * common >= percent * (n + m - common), row by row to save memory.
    sizes = [head["n"].to_numpy() for head in heads]
    linked = np.zeros(common.shape, bool)
    for i, n in enumerate(sizes[0]):
        linked[i] = (100 + percent) * common[i].astype(np.int64) >= percent * (n + sizes[1])

    joined = Joined()
    keys, components = [h["set_key"].tolist() for h in heads], [h["component"].tolist() for h in heads]
    a, b = [], []
    for i, j in zip(*np.nonzero(linked)):
        if joined.join(components[0][i], components[1][j]):
            a.append(keys[0][i])
            b.append(keys[1][j])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
