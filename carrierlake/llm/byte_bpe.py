"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

Encoding works on many documents at once: the distinct pieces of their texts
are laid out side by side, an inverted index maps the rank of every adjacent
token pair to the positions where the pair stands, and the merges are replayed
from the lowest rank up, those of frequent pairs at all their positions
together.  A merge touches only its two neighbours, whose new pairs enter the
index.  The ids equal those of encoding each piece alone.

Nothing is shuffled: each task encodes the documents of its own partition and
keeps what it learned about frequent pieces for the next batch.
"""

from __future__ import annotations

import base64
import heapq
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from carrierlake.llm.batches import gather_runs, once_per_worker, text_slices

# Where a text is cut into pieces before merging: contractions, words, numbers,
# other symbols and white space, each with at most one leading space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for texts of ASCII characters only, which a simpler engine splits in half the time.
ASCII_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+"
                 r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")

# Pairs of the lowest ranks are so frequent that all their places in pieces of up to so many bytes merge together.
FREQUENT_RANKS = 1500
SHORT_PIECE = 64
# Pieces held in a worker's memory, merged in one replay, and looked up in one step.
KNOWN_PIECES = 600_000
REPLAY_PIECES = 100_000
STEP_PIECES = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


class Merges:
    """Which two tokens merge into which; a token's id is the rank of its merge."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.table: dict[int, int] = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.table[left << 32 | right] = rank
        pairs = np.array([(-1, -1), *self.table.items()], np.int64)
        self.pairs, self.ranks = pairs[np.argsort(pairs[:, 0])].T.copy()

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of every pair, -1 for pairs that never merge."""
        wanted = left << 32 | right
        at = np.searchsorted(self.pairs, wanted).clip(max=len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], -1)


def _index(ranks: np.ndarray, places: np.ndarray) -> dict[int, np.ndarray]:
    """The inverted index: the places of every rank."""
    order = np.argsort(ranks, kind="stable")
    present, starts = np.unique(ranks[order], return_index=True)
    return dict(zip(present.tolist(), np.split(places[order], starts[1:])))


def replay_merges(pieces: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces in one array, and the number of ids of each piece.

    All merges are applied in rank order over all pieces at once.  A pair
    formed by a merge can have a lower rank than the merge itself.  The rest of
    that piece then waits until the lower rank is done, as it would if the
    piece were encoded alone.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(sizes)
    piece_of = np.repeat(np.arange(len(pieces)), sizes)
    tokens = merges.single[data]
    after = np.arange(1, len(data) + 1)
    after[ends[sizes > 0] - 1] = -1
    before = np.arange(-1, len(data) - 1)
    before[(ends - sizes)[sizes > 0]] = -1
    pairs = np.full(len(data), -1, np.int64)
    inside = np.flatnonzero(after >= 0)
    pairs[inside] = merges.look_up(tokens[inside], tokens[inside + 1])
    _merge_frequent(tokens, after, before, pairs, piece_of, np.repeat(sizes <= SHORT_PIECE, sizes), merges)
    tokens = _merge_rest(tokens, after, before, pairs, piece_of, merges)
    left = tokens >= 0
    return tokens[left], np.bincount(piece_of[left], minlength=len(pieces))


def _merge_frequent(tokens: np.ndarray, after: np.ndarray, before: np.ndarray, pairs: np.ndarray, piece_of: np.ndarray,
                    short: np.ndarray, merges: Merges) -> None:
    """Apply the merges of the lowest ranks to short pieces, all places of a rank together."""
    start = np.flatnonzero((pairs >= 0) & (pairs < FREQUENT_RANKS) & short)
    index = {rank: [places] for rank, places in _index(pairs[start], start).items()}
    waiting = list(index)
    heapq.heapify(waiting)
    while waiting:
        rank = heapq.heappop(waiting)
        places = index.pop(rank)
        places = np.sort(places[0]) if len(places) == 1 else np.unique(np.concatenate(places))
        places = places[pairs[places] == rank]
        # One place of a piece at a time: the next one waits, as a merge may form a pair of lower rank.
        first = np.diff(piece_of[places], prepend=-1) != 0
        entered = {rank: places[~first]} if not first.all() else {}
        places = places[first]
        gone = after[places]
        tokens[places], tokens[gone], pairs[gone] = rank, -1, -1
        following, left = after[gone], before[places]
        after[places] = following
        held, led = following >= 0, left >= 0
        before[following[held]] = places[held]
        changed = np.concatenate([places[held], left[led]])
        pairs[places] = -1
        pairs[changed] = merges.look_up(tokens[changed], tokens[after[changed]])
        new = changed[(pairs[changed] >= 0) & (pairs[changed] < FREQUENT_RANKS)]
        for entries in (entered, _index(pairs[new], new)):
            for number, where in entries.items():
                if number in index:
                    index[number].append(where)
                else:
                    index[number] = [where]
                    heapq.heappush(waiting, number)


def _merge_rest(tokens: np.ndarray, after: np.ndarray, before: np.ndarray, pairs: np.ndarray, piece_of: np.ndarray,
                merges: Merges) -> np.ndarray:
    """Apply all merges that are left, place by place; returns the tokens, -1 where one was merged into another."""
    start = np.flatnonzero(pairs >= 0)
    index = {rank: places.tolist() for rank, places in _index(pairs[start], start).items()}
    waiting = sorted(index)
    tokens, after, before, pair_rank, piece_of = (a.tolist() for a in (tokens, after, before, pairs, piece_of))
    rank_of = merges.table.get

    while waiting:
        rank = heapq.heappop(waiting)
        places = index.pop(rank, None)
        if places is None:
            continue
        if len(places) > 1:
            places.sort()
        held = -1
        for at in places:
            if pair_rank[at] != rank:
                continue
            if piece_of[at] == held:
                _enter(index, waiting, rank, at)
                continue
            gone = after[at]
            tokens[at], tokens[gone] = rank, -1
            pair_rank[gone] = -1
            pair_rank[at] = -1
            following = after[at] = after[gone]
            if following >= 0:
                before[following] = at
                new = rank_of(rank << 32 | tokens[following])
                if new is not None:
                    pair_rank[at] = new
                    _enter(index, waiting, new, at)
                    if new < rank:
                        held = piece_of[at]
            left = before[at]
            if left >= 0:
                new = rank_of(tokens[left] << 32 | rank)
                pair_rank[left] = -1 if new is None else new
                if new is not None:
                    _enter(index, waiting, new, left)
                    if new < rank:
                        held = piece_of[at]
    return np.array(tokens, np.int64)


def _enter(index: dict[int, list[int]], waiting: list[int], rank: int, at: int) -> None:
    places = index.get(rank)
    if places is None:
        index[rank] = [at]
        heapq.heappush(waiting, rank)
    else:
        places.append(at)


class Encoder:
    """Encodes texts and remembers the ids of pieces seen before."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.merges = Merges(ranks)
        self.pattern = regex.compile(pattern)
        self.ascii_pattern = re.compile(ASCII_PATTERN) if pattern == SPLIT_PATTERN else self.pattern
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Merge the pieces that are not known yet, all in one replay."""
        for start in range(0, len(pieces), REPLAY_PIECES):
            part = pieces[start:start + REPLAY_PIECES]
            encoded = [p.encode() for p in part]
            whole = np.fromiter((self.ranks.get(p, -1) for p in encoded), np.int64, len(part))
            rest = np.flatnonzero(whole < 0)
            ids, counts = replay_merges([encoded[i] for i in rest.tolist()], self.merges)
            # A piece that is a token needs no merges; its id comes before those of the others.
            lengths, starts = np.ones(len(part), np.int64), np.cumsum(whole >= 0) - 1
            lengths[rest] = counts
            starts[rest] = len(part) - len(rest) + np.cumsum(counts) - counts
            self.known.update(zip(part, range(len(self.known), len(self.known) + len(part))))
            self.starts = np.concatenate([self.starts, len(self.ids) + starts])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, whole[whole >= 0].astype(np.int32), ids.astype(np.int32)])

    def _lookup(self, pieces: list[str]) -> np.ndarray:
        new = set(pieces).difference(self.known)
        if new and len(self.known) + len(new) > KNOWN_PIECES:
            self._forget()
            new = set(pieces)
        self._learn(sorted(new))
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        ids, counts, pieces, sizes = [], [], [], []

        def flush() -> None:
            at = self._lookup(pieces)
            lengths = self.lengths[at]
            ids.append(gather_runs(self.ids, self.starts[at], lengths))
            ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])]
            counts.append(np.diff(ends))
            pieces.clear()
            sizes.clear()

        for text in texts:
            text = text or ""
            pattern = self.ascii_pattern if text.isascii() else self.pattern
            if len(text) <= 4 * STEP_PIECES:
                part = pattern.findall(text)
                if len(pieces) + len(part) > STEP_PIECES and sizes:
                    flush()
                pieces += part
                sizes.append(len(part))
                continue
            # A very long text passes in steps whose counts are summed.
            if sizes:
                flush()
            total, found = 0, pattern.finditer(text)
            while part := [m[0] for m in islice(found, STEP_PIECES)]:
                pieces += part
                sizes.append(len(part))
                flush()
                total += int(counts.pop().sum())
            counts.append(np.array([total]))
        if sizes:
            flush()
        none = np.zeros(0, np.int64)
        return np.concatenate([none.astype(np.int32), *ids]), np.concatenate([none, *counts])


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id",
                     text_column: str = "text", pattern: str = SPLIT_PATTERN, carried: tuple[str, ...] = ()) -> DataFrame:
    """``(id_column, *carried, token_ids array<int>)``: one row for every row of ``docs``, repeats included.

    Null and empty texts give an empty array.  ``carried`` names columns to
    pass on; others of ``docs`` are not read, so their names cannot clash.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)
    key = uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker(key, lambda: Encoder(vocabulary.value, pattern))
        for batch in batches:
            for part in text_slices(batch, text_column):
                ids, counts = encoder.encode(part.column(text_column).to_pylist())
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, passed), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))],
                    names=[*passed, "token_ids"])

    passed = [id_column, *carried]
    source = docs.select(*passed, text_column)
    schema = StructType([*(source.schema[c] for c in passed), StructField("token_ids", ArrayType(IntegerType()))])
    return source.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], ids_column: str = "token_ids") -> DataFrame:
    """Add ``decoded binary``, the bytes that the ids stand for; a null or empty array gives no bytes.

    A column already named ``decoded`` is replaced.  Ids outside the
    vocabulary raise an error.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(ranks)
    source = encoded.drop("decoded")
    schema = StructType([*source.schema.fields, StructField("decoded", BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = dict(zip(vocabulary.value.values(), vocabulary.value))
        tokens = [by_id.get(i) for i in range(max(by_id, default=-1) + 1)]
        lengths = np.array([-1 if t is None else len(t) for t in tokens], np.int64)
        starts = np.cumsum(lengths.clip(0)) - lengths.clip(0)
        blob = np.frombuffer(b"".join(t or b"" for t in tokens), np.uint8)
        for batch in batches:
            step = max(1, batch.num_rows // 16)
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                column = part.column(ids_column)
                ids = column.flatten().to_numpy(zero_copy_only=False)
                counts = np.array([n or 0 for n in column.value_lengths().to_pylist()], np.int64)
                if len(ids) and (ids.min() < 0 or ids.max() >= len(tokens) or lengths[ids].min() < 0):
                    raise ValueError("token id outside the vocabulary")
                sizes = lengths[ids]
                data = gather_runs(blob, starts[ids], sizes)
                ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
                decoded = pa.Array.from_buffers(pa.large_binary(), part.num_rows,
                                                [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns, decoded.cast(pa.binary())], names=schema.names)

    return source.mapInArrow(decode, schema)
