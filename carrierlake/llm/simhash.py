"""Near-duplicate texts by SimHash fingerprints and fuzzy hashing with the Golay code.

A text's fingerprint has one bit per bit of its shingles' hashes: 1 where more
than half of the hashes have a 1.  Similar texts get fingerprints that differ
in few bits, and texts link when at most four bits differ.

Candidates: a fingerprint is cut into three segments.  Four differing bits
leave either one segment equal, or two segments with at most one difference
each.  The perfect Golay code of 23 bits decodes every segment to its nearest
codeword.  A segment has the codewords of itself and of all segments one bit
away as keys, six at most, so two segments that differ in one bit share one.
Keys of two segments together, and equal segments, bring all links together.

Equal fingerprints are one entry, however many texts have them.  Within a key
only links that connect are returned, never all pairs, and a crowded key is cut
into blocks that meet each other in tasks of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierlake.llm.batches import text_slices
from carrierlake.llm.stars import smallest_in_component
from carrierlake.session import run_folder

HASH_SEED = 42
# The most differing bits that three segments can promise to find.
MOST_BITS = 4
# Lowest bit and length of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Fingerprints under one key that one task compares, and how many are compared without a search.
CROWD = 20_000
FEW = 8
# Text bytes that are split into words at once.
RUN_BYTES = 1 << 20

_SPACE = re.compile(rb"[ \t-\r]")

# The binary Golay code of length 23: 12 data bits above 11 check bits, the remainder by this polynomial.
_GOLAY = 0b110001110101


def _remainder(words: np.ndarray) -> np.ndarray:
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ (_GOLAY << (bit - 11)), words)
    return words


_CHECK = _remainder(np.arange(1 << 12) << 11)
# Every remainder belongs to exactly one pattern of at most three wrong bits.
_PATTERNS = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
_WRONG = np.zeros(1 << 11, np.int64)
_WRONG[_remainder(_PATTERNS)] = _PATTERNS


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """The number, from 0 to 4095, of the codeword nearest to each 23-bit word."""
    return (words ^ _WRONG[_CHECK[words >> 11] ^ (words & 0x7FF)]) >> 11


def word_runs(text: bytes, words: int) -> Iterator[list[bytes]]:
    """The words of a text in runs of bounded size; a run repeats the last ``words - 1`` words before it."""
    held: list[bytes] = []
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + RUN_BYTES)
        stop = space.start() if space else len(text)
        run = held + text[start:stop].lower().split()
        yield run
        held = run[max(0, len(run) - words + 1):]
        start = stop


def fingerprint(text: bytes, words: int = 4) -> int:
    """The 64-bit fingerprint of a UTF-8 text; 0 for a text without words.

    Words are runs of bytes other than space and ``\\t\\n\\v\\f\\r``, compared
    after lower-casing A-Z.  A text of fewer than ``words`` words is one shingle.
    """
    ones, total, run = np.zeros(64, np.int64), 0, []
    for run in word_runs(text, words):
        count = max(0, len(run) - words + 1)
        shingles = map(b" ".join, zip(*(islice(run, i, None) for i in range(words))))
        ones += _count_ones(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count))
        total += count
    if not total and run:
        ones, total = _count_ones(np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED)], np.uint64)), 1
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _count_ones(hashes: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little")
    return bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)


def fingerprint_documents(docs: DataFrame, words: int) -> DataFrame:
    """``(id, fingerprint long)`` for every row of ``docs``, which holds ``id`` and ``text``."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", RUN_BYTES):
                texts = part.column("text").fill_null("").cast(pa.binary()).to_pylist()
                signed = np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(signed)], names=["id", "fingerprint"])

    return docs.mapInArrow(sign, "id long, fingerprint long")


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)``: keys such that fingerprints at most four bits apart have one in common."""
    fingerprints = fingerprints.astype(np.uint64)
    parts = [(fingerprints >> np.uint64(low) & np.uint64((1 << size) - 1)).astype(np.int64) for low, size in SEGMENTS]
    codes = [nearest_codeword(p) for p in parts]
    near = []
    for part, (_, size) in zip(parts, SEGMENTS):
        around = np.sort(nearest_codeword(part[:, None] ^ np.r_[0, 1 << np.arange(size)]), axis=1)
        new = np.ones(around.shape, bool)
        new[:, 1:] = np.diff(around, axis=1) != 0
        row, column = np.nonzero(new)
        near.append((row, around[row, column]))
    every = np.arange(len(fingerprints))
    rows, keys = [], []
    for kind, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        # One fingerprint shows all its keys of the one segment, its partner all those of the other.
        for row, first, second in ((near[i][0], near[i][1], codes[j][near[i][0]]),
                                   (near[j][0], codes[i][near[j][0]], near[j][1])):
            rows.append(row)
            keys.append(kind << 24 | first << 12 | second)
    for i, part in enumerate(parts):
        rows.append(every)
        keys.append((3 + i) << 24 | part)
    return np.concatenate(rows), np.concatenate(keys)


def key_entries(distinct: DataFrame) -> DataFrame:
    """``(key, fingerprint, id)``: an entry for every key of every fingerprint."""
    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, ids = batch.column("fingerprint").to_numpy(), batch.column("id")
            row, key = fuzzy_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(values[row]), ids.take(pa.array(row))], names=["key", "fingerprint", "id"])

    return distinct.select("fingerprint", "id").mapInArrow(enter, "key long, fingerprint long, id long")


def connecting_links(values: np.ndarray, bits: int) -> tuple[list[int], list[int]]:
    """Pairs of places that connect all values linked directly or through others, one pair for each value joined."""
    a: list[int] = []
    b: list[int] = []
    left = np.arange(len(values))
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            at = waiting.pop()
            near = np.bitwise_count(values[left] ^ values[at]) <= bits
            if near.any():
                found = left[near].tolist()
                a += [int(at)] * len(found)
                b += found
                waiting += found
                left = left[~near]
    return a, b


def _links_of_groups(groups: np.ndarray, values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked values within runs of equal ``groups``."""
    starts = np.flatnonzero(np.r_[True, np.diff(groups) != 0]) if len(groups) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[starts, len(groups)])
    small = np.repeat(sizes <= FEW, sizes)
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, FEW):
        here = small[:-step] & (groups[step:] == groups[:-step])
        here &= np.bitwise_count(values[step:] ^ values[:-step]) <= bits
        at = np.flatnonzero(here)
        a.append(at)
        b.append(at + step)
    for start, size in zip(starts[sizes > FEW].tolist(), sizes[sizes > FEW].tolist()):
        x, y = connecting_links(values[start:start + size], bits)
        a.append(np.array(x, np.int64) + start)
        b.append(np.array(y, np.int64) + start)
    return np.concatenate(a), np.concatenate(b)


def near_fingerprints(entries: DataFrame, bits: int) -> DataFrame:
    """``(a, b)``: ids whose links connect all fingerprints at most ``bits`` bits apart that share a key."""
    crowded = entries.groupBy("key").agg(F.count("*").alias("entries")).where(F.col("entries") > CROWD).select(
        "key", F.ceil(F.col("entries") / CROWD).cast("int").alias("blocks"))
    crowded = crowded.checkpoint(eager=True)
    met = entries
    if not crowded.isEmpty():
        # Every two blocks of a crowded key meet in one cell.
        block, other = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")), F.col("other")
        calm = entries.join(crowded, "key", "left_anti")
        cells = (entries.join(crowded, "key").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                 .withColumn("key", F.xxhash64("key", F.least(block, other), F.greatest(block, other))))
        met = calm.unionByName(cells.select(*entries.columns))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive sorted by key; the last key of a batch may go on in the next one.
        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([held, np.array([c.to_numpy() for c in batch.columns])], axis=1)
            last = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            yield linked(rows[:, :last])
            held = rows[:, last:]
        yield linked(held)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        a, b = _links_of_groups(rows[0], rows[1].view(np.uint64), bits)
        return pa.RecordBatch.from_arrays([pa.array(rows[2][a]), pa.array(rows[2][b])], names=["a", "b"])

    return (met.select("key", "fingerprint", "id").repartition("key").sortWithinPartitions("key")
            .mapInArrow(compare, "a long, b long").distinct())


def near_copies(docs: DataFrame, words: int = 4, bits: int = 4, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """``(id_column, fingerprint, component_id)``: one row per row of ``docs``, repeated rows included.

    ``fingerprint`` has 16 lowercase hexadecimal digits; ``component_id`` is
    the smallest id that links lead to, the row's own included.  Null and empty
    texts and texts without words have fingerprint 0 and link like any other.
    ``id_column`` holds integers; rows without an id belong to the component of
    their fingerprint.  Other columns are not read, so their names cannot
    clash, and an empty table gives an empty result.
    """
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"links may differ in 0 to {MOST_BITS} bits")
    spark = docs.sparkSession
    folder = run_folder(spark, "fingerprints")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(fingerprint_documents(texts, words), "signed")
    distinct = stored(signed.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct")
    links = near_fingerprints(key_entries(distinct.where("id is not null")), bits)
    found = smallest_in_component(links, "a", "b")
    components = distinct.join(found, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return signed.join(components, "fingerprint", "left").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
