"""Toxicity scores from a bidirectional gated recurrent network, in numpy.

A text is read as overlapping windows of words.  A word enters the network as
an embedding of itself and embeddings of its character n-grams, so inflected
and unseen forms share what was learned.  Two gated recurrent layers, one per
direction, read the window; attention pools their states into one score.  The
score of a text is that of its most toxic window.

Labels hold for whole texts, so training picks its windows itself: at first
all windows of a toxic text count as toxic, later only those that score
highest.  Training reads a bounded number of labelled texts
(``SAMPLE_TEXTS``), each as a whole; scoring reads every window of every text in one pass.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierlake.llm.batches import once_per_worker, text_slices
from carrierlake.llm.samples import distinct_texts

# Labelled texts per class that training reads, and the windows it takes from each.
SAMPLE_TEXTS = 800
SAMPLE_WINDOWS = 10
# Words in a window, and words from one window to the next.
SPAN, STRIDE = 32, 24
FEATURES, WIDTH, HIDDEN = 1 << 15, 16, 12
BATCH, PASSES, RATE = 128, 4, 0.02
# Words that a worker remembers.
KNOWN_WORDS = 200_000
WINDOWS_AT_ONCE = 1024

# Longer runs of letters, as in scripts without spaces, are read as overlapping pieces, each a word of its own.
LONGEST_WORD = 40
PIECE, PIECE_STEP = 12, 8

_WORD = re.compile(r"[^\W\d_]+")


def read_words(text: str | None) -> list[str]:
    """The words of a text in lower case."""
    words = _WORD.findall((text or "").lower())
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [piece for word in words for piece in (
        [word] if len(word) <= LONGEST_WORD else
        [word[i:i + PIECE] for i in range(0, len(word) - PIECE + PIECE_STEP, PIECE_STEP)])]


def word_features(word: str) -> list[int]:
    """Rows of the embedding table for a word: itself and its character n-grams."""
    framed = f"<{word}>"
    grams = {framed[i:i + n] for n in (3, 5) for i in range(len(framed) - n + 1)}
    return [zlib.crc32(g.encode()) % FEATURES for g in ["=" + word, *sorted(grams)]]


def sum_rows(values: np.ndarray, at: np.ndarray, count: int) -> np.ndarray:
    """Sum the rows of ``values`` that share a place; ``count`` places."""
    out = np.zeros((count, values.shape[1]), np.float32)
    order = np.argsort(at, kind="stable")
    places, first = np.unique(at[order], return_index=True)
    if len(places):
        out[places] = np.add.reduceat(values[order], first)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Embeddings, two gated recurrent layers, attention and a logistic output."""

    def __init__(self, seed: int = 11):
        random = np.random.default_rng(seed)
        scale = lambda *shape: (random.normal(size=shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.weights = {
            "table": (random.normal(size=(FEATURES, WIDTH)) * 0.3).astype(np.float32),
            "enter": scale(2, WIDTH, 3 * HIDDEN), "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
            "carry": scale(2, HIDDEN, 3 * HIDDEN),
            "look": scale(2 * HIDDEN, 1), "out": scale(2 * HIDDEN, 1), "offset": np.zeros(1, np.float32),
        }

    def inputs(self, words: np.ndarray) -> np.ndarray:
        """What every word adds to the gates of both layers: ``2 x words x 3 gates``."""
        return words @ self.weights["enter"] + self.weights["bias"]

    def forward(self, inputs: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """One score per window; ``windows`` holds word numbers, -1 where it has no word."""
        w, n, h = self.weights, len(windows), HIDDEN
        states = np.zeros((SPAN, n, 2 * h), np.float32)
        for side in (0, 1):
            state = np.zeros((n, h), np.float32)
            for t in range(SPAN) if side == 0 else range(SPAN - 1, -1, -1):
                here = (windows[:, t] >= 0)[:, None]
                told, held = inputs[side][windows[:, t]], state @ w["carry"][side]
                gates = _sigmoid(told[:, :2 * h] + held[:, :2 * h])
                update, reset = gates[:, :h], gates[:, h:]
                new = np.tanh(told[:, 2 * h:] + reset * held[:, 2 * h:])
                after = np.where(here, new + update * (state - new), state)
                if keep is not None:
                    keep[side, t] = state, held, update, reset, new, here
                state = after
                states[t, :, side * h:(side + 1) * h] = state
        weight = (states @ w["look"])[:, :, 0]
        weight = np.where(windows.T >= 0, weight, -1e9)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if keep is not None:
            keep["pool"] = states, weight, pooled
        return (pooled @ w["out"])[:, 0] + w["offset"][0]

    def gradients(self, words: np.ndarray, windows: np.ndarray, labels: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean logistic loss for all weights but the table, and for ``words``."""
        w, h, keep = self.weights, HIDDEN, {}
        inputs = self.inputs(words)
        error = ((_sigmoid(self.forward(inputs, windows, keep)) - labels) / len(labels)).astype(np.float32)[:, None]
        states, weight, pooled = keep["pool"]
        grads = {k: np.zeros_like(v) for k, v in w.items() if k != "table"}
        grads["out"], grads["offset"] = pooled.T @ error, error.sum(0)
        to_pool = error @ w["out"].T
        to_weight = weight * (np.einsum("tnh,nh->tn", states, to_pool) - (pooled * to_pool).sum(1))
        grads["look"] = np.einsum("tnh,tn->h", states, to_weight)[:, None]
        to_states = weight[:, :, None] * to_pool + to_weight[:, :, None] * w["look"][:, 0]
        to_inputs = np.zeros_like(inputs)
        for side in (0, 1):
            back = np.zeros((len(windows), h), np.float32)
            told_all = np.zeros((SPAN, len(windows), 3 * h), np.float32)
            for t in range(SPAN - 1, -1, -1) if side == 0 else range(SPAN):
                state, held, update, reset, new, here = keep[side, t]
                back = back + to_states[t, :, side * h:(side + 1) * h]
                step = np.where(here, back, 0)
                to_new = step * (1 - update) * (1 - new ** 2)
                to_update = step * (state - new) * update * (1 - update)
                to_reset = to_new * held[:, 2 * h:] * reset * (1 - reset)
                told = np.concatenate([to_update, to_reset, to_new], axis=1)
                carried = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
                grads["carry"][side] += state.T @ carried
                told_all[t] = told
                back = np.where(here, step * update, back) + carried @ w["carry"][side].T
            # A place without a word got no gradient; it counts for word 0, adding nothing.
            to_inputs[side] = sum_rows(told_all.reshape(-1, 3 * h), windows.T.ravel().clip(0), len(words))
        grads["enter"] = np.einsum("we,swg->seg", words, to_inputs)
        grads["bias"] = to_inputs.sum(1, keepdims=True)
        return grads, np.einsum("swg,seg->we", to_inputs, w["enter"])


class Words:
    """Numbers for words, with their rows of the embedding table laid end to end."""

    def __init__(self):
        self.known: dict[str, int] = {}
        self.rows: list[int] = []
        self.stops: list[int] = [0]

    def forget_features(self) -> None:
        """Keep the numbers; the features of words that are worked into the inputs are not needed again."""
        self.rows, self.stops = [], [0]

    def number(self, words: list[str]) -> np.ndarray:
        for word in set(words).difference(self.known):
            self.known[word] = len(self.known)
            self.rows += word_features(word)
            self.stops.append(len(self.rows))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


def cut_windows(numbers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows of some texts, and the text each belongs to; an empty text has none."""
    each = np.where(counts > 0, np.maximum(0, -(-(counts - SPAN) // STRIDE)) + 1, 0)
    text = np.repeat(np.arange(len(counts)), each)
    ends = np.cumsum(counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    place = ((ends - counts)[text] + within * STRIDE)[:, None] + np.arange(SPAN)
    return np.where(place < ends[text][:, None], numbers[place.clip(max=max(len(numbers) - 1, 0))], -1), text


def train(texts: list[str], toxic: np.ndarray, seed: int = 5) -> Network:
    """Fit a network to labelled texts; its offset is set so that a score of 0.5 divides the classes best."""
    network, random, words = Network(), np.random.default_rng(seed), Words()
    if not len(texts) or toxic.min() == toxic.max():
        # Nothing to tell apart: every text gets the share of the only class.
        network.weights["out"][:] = 0
        network.weights["offset"][:] = 4 if len(texts) and toxic.min() else -4
        return network
    found = [read_words(t) for t in texts]
    numbers = words.number([w for f in found for w in f])
    windows, text = cut_windows(numbers, np.array([len(f) for f in found]))
    rows, stops = np.array(words.rows), np.array(words.stops)
    lengths = np.diff(stops)
    label = toxic[text].astype(np.float32)
    moments: dict[str, np.ndarray] = {}

    def step(name: str, gradient: np.ndarray, rate: float, at=slice(None)) -> None:
        seen = moments.setdefault(name, np.full_like(network.weights[name], 1e-6))
        seen[at] += gradient ** 2
        network.weights[name][at] -= rate * gradient / np.sqrt(seen[at])

    scores = random.normal(size=len(windows))
    for turn in range(PASSES):
        # The windows that stand for their text: the highest scores of toxic ones, high and random ones of the rest.
        order = np.lexsort((-(scores + random.gumbel(size=len(scores)) * np.where(label, 0.3, 2)), text))
        rank = np.arange(len(order)) - np.searchsorted(text[order], text[order])
        share = 1.0 if turn == 0 else 0.3 if turn == 1 else 0.15
        many = np.bincount(text, minlength=len(texts))[text[order]]
        limit = np.where(label[order] > 0, np.ceil(share * many), many)
        chosen = random.permutation(order[rank < np.minimum(limit, SAMPLE_WINDOWS)])
        balance = max(1.0, (label[chosen] == 0).sum() / max(1, (label[chosen] > 0).sum()) / 2)
        extra = np.repeat(chosen[label[chosen] > 0], int(balance) - 1) if balance >= 2 else chosen[:0]
        chosen = random.permutation(np.concatenate([chosen, extra]))
        for start in range(0, len(chosen), BATCH):
            some = chosen[start:start + BATCH]
            held, place = np.unique(windows[some], return_inverse=True)
            skip = int(held[0] < 0)
            held = held[skip:]
            features = np.concatenate([rows[stops[k]:stops[k + 1]] for k in held])
            first = np.cumsum(lengths[held]) - lengths[held]
            vectors = np.add.reduceat(network.weights["table"][features], first) / np.sqrt(lengths[held])[:, None]
            grads, to_words = network.gradients(vectors.astype(np.float32), place.reshape(len(some), SPAN) - skip, label[some])
            used, where = np.unique(features, return_inverse=True)
            each = np.repeat(to_words / np.sqrt(lengths[held])[:, None], lengths[held], axis=0)
            to_table = sum_rows(each.astype(np.float32), where, len(used))
            step("table", to_table, 5 * RATE, used)
            for name, gradient in grads.items():
                step(name, gradient, RATE)
        scores = Scorer(network).score_windows(windows, words)
    best = np.full(len(texts), -20.0)
    np.maximum.at(best, text, scores)
    order = np.argsort(best)
    clean_below = np.cumsum(~toxic[order]) / max(1, (~toxic).sum())
    toxic_below = np.cumsum(toxic[order]) / max(1, toxic.sum())
    cut = int(np.argmax(3 * clean_below - toxic_below))
    border = (best[order[cut]] + best[order[min(cut + 1, len(order) - 1)]]) / 2
    network.weights["offset"] -= np.float32(border)
    return network


class Scorer:
    """Scores texts and remembers what frequent words add to the gates."""

    def __init__(self, network: Network):
        self.network = network
        self._forget()

    def _forget(self) -> None:
        self.words = Words()
        self.inputs = np.zeros((2, 0, 3 * HIDDEN), np.float32)

    def _learn(self, words: Words) -> np.ndarray:
        stops = np.array(words.stops)
        if len(stops) < 2:
            return np.zeros((2, 0, 3 * HIDDEN), np.float32)
        lengths = np.diff(stops)
        vectors = np.add.reduceat(self.network.weights["table"][np.array(words.rows)], stops[:-1])
        return self.network.inputs((vectors / np.sqrt(lengths)[:, None]).astype(np.float32))

    def score_windows(self, windows: np.ndarray, words: Words | None = None) -> np.ndarray:
        inputs = self.inputs if words is None else self._learn(words)
        parts = [self.network.forward(inputs, windows[i:i + WINDOWS_AT_ONCE])
                 for i in range(0, len(windows), WINDOWS_AT_ONCE)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """From 0 to 1 per text; 0 for a text without words."""
        found = [read_words(t) for t in texts]
        if len(self.words.known) > KNOWN_WORDS:
            self._forget()
        numbers = self.words.number([w for f in found for w in f])
        self.inputs = np.concatenate([self.inputs, self._learn(self.words)], axis=1)
        self.words.forget_features()
        windows, text = cut_windows(numbers, np.array([len(f) for f in found]))
        best = np.full(len(texts), -np.inf)
        np.maximum.at(best, text, self.score_windows(windows))
        return _sigmoid(best)


def train_on(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             toxic_column: str = "toxic") -> Network:
    """Fit a network to a bounded sample of the documents that ``labels`` mark, ``SAMPLE_TEXTS`` different texts of either class.

    Null texts, ids and labels are left out; without any labelled text every
    score is low.  The sample is taken by the hash of the text, whatever the
    order of the rows, and only the chosen texts leave their files.
    """
    texts = docs.where(F.col(text_column).isNotNull())
    marks = labels.select(id_column, (F.col(toxic_column) > 0).alias("label")).dropna()
    hashed = texts.select(id_column, F.xxhash64(text_column).alias("hash")).join(marks, id_column)
    rows = distinct_texts(hashed, texts.select(F.col(text_column).alias("text")), SAMPLE_TEXTS)
    return train([r["text"] for r in rows], np.array([r["label"] for r in rows], bool))


def score_documents(docs: DataFrame, network: Network, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, score double)`` for every row of ``docs``, repeated rows included.

    Null and empty texts and texts without letters score 0.  Other columns are
    not read, so their names cannot clash; an empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(network)
    key = uuid.uuid4().hex

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = once_per_worker(key, lambda: Scorer(model.value))
        for batch in batches:
            for part in text_slices(batch, text_column, 1 << 20):
                scores = scorer.score(part.column(text_column).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(id_column), pa.array(scores)], names=[id_column, "score"])

    source = docs.select(id_column, text_column)
    return source.mapInArrow(score, f"`{id_column}` {source.schema[id_column].dataType.simpleString()}, score double")
