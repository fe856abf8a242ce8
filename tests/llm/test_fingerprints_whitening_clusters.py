"""Fingerprint links, whitening and clustering against plain versions on small tables made up here."""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from carrierlake.llm import centroids, queries, simhash, whitening


def plain_fingerprint(text: str | None, words: int = 4) -> int:
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i:i + words]) for i in range(len(found) - words + 1)] or ([b" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values: dict[int, int], bits: int = 4) -> dict[int, int]:
    component = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(values, 2):
            if (values[a] ^ values[b]).bit_count() <= bits and component[a] != component[b]:
                component[a] = component[b] = min(component[a], component[b])
                changed = True
    return component


# --- fingerprints --------------------------------------------------------------------

def test_every_word_lies_within_three_bits_of_its_codeword():
    code = (np.arange(4096) << 11) | simhash._CHECK
    assert min((int(c)).bit_count() for c in code[1:]) == 7
    words = np.random.default_rng(1).integers(0, 1 << 23, 20_000)
    assert max(int(x).bit_count() for x in words ^ code[simhash.nearest_codeword(words)]) == 3


def test_fingerprints_four_bits_apart_share_a_key():
    random = np.random.default_rng(2)
    a = random.integers(0, 1 << 63, 5000, dtype=np.uint64) * np.uint64(2) + random.integers(0, 2, 5000, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in random.choice(64, random.integers(0, 5), replace=False)) for _ in a]
    b = a ^ np.array(flips, np.uint64)
    keys = [set(zip(*(x.tolist() for x in simhash.fuzzy_keys(v)))) for v in (a, b)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(len(a)))


def test_a_long_text_is_hashed_in_runs(monkeypatch):
    text = " ".join(f"Word{i % 97} x{i}" for i in range(3000))
    monkeypatch.setattr(simhash, "RUN_BYTES", 50)
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(3)
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "Two words"), (4, "two  WORDS"), (4, "two  WORDS"), (5, "één twee drie vier vijf")]
    for group in range(12):
        words = [f"w{random.integers(0, 5000)}" for _ in range(200)]
        for copy in range(8):
            changed = list(words)
            for at in random.integers(0, 200, copy):
                changed[at] = f"n{random.integers(0, 5000)}"
            rows.append((200 - group * 8 - copy, " ".join(changed)))
    return rows


@pytest.mark.parametrize("crowd", [simhash.CROWD, 3])
def test_near_copies_equal_all_pairs(spark, texts, crowd, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, fingerprint string, component_id int")
    found = simhash.near_copies(docs).collect()
    values = {i: plain_fingerprint(t) for i, t in texts}
    components = plain_components(values)
    assert sorted(tuple(r) for r in found) == sorted((i, f"{values[i]:016x}", components[i]) for i, _ in texts)
    assert len(set(components.values())) < len(values)


def test_near_copies_of_nothing_and_rows_without_an_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_copies(empty).count() == 0
    rows = spark.createDataFrame([(None, "one two three four"), (7, "one two three four"), (None, "alone")], "doc_id long, text string")
    assert sorted((r[0] or 0, r[2] or 0) for r in simhash.near_copies(rows).collect()) == [(0, 0), (0, 7), (7, 7)]


def test_connecting_links_connect_all_and_no_more():
    values = np.random.default_rng(4).integers(0, 1 << 12, 300, dtype=np.uint64)
    a, b = simhash.connecting_links(values, 1)
    expected = plain_components(dict(enumerate(values.tolist())), 1)
    assert len(a) == len(values) - len(set(expected.values()))
    assert all((int(values[x]) ^ int(values[y])).bit_count() <= 1 for x, y in zip(a, b))


# --- whitening ------------------------------------------------------------------------

def test_refined_eigenvectors_are_right_to_double_precision():
    random = np.random.default_rng(5)
    turn = np.linalg.qr(random.normal(size=(40, 40)))[0]
    # Clusters: three values that single precision cannot tell apart, and two that are equal.
    values = np.r_[1000.0, 10 + np.array([0, 1e-9, 3e-9]), 5.0, 5.0, np.linspace(0.01, 3, 34)]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    assert np.all(np.diff(found) <= 0)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-11
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11


def test_whitened_embeddings_equal_exact_fractions(spark, tmp_path):
    random = np.random.default_rng(6)
    good = [(i, [float(np.float32(x)) for x in random.normal(size=5) @ np.diag([3, 2, 1, 0.5, 0.1]) + 0.7]) for i in range(60)]
    bad = [(100, None), (101, [1.0, None, 0.0, 0.0, 0.0]), (102, [float("nan")] * 5), (103, [float("inf")] * 5)]
    rows = good + [good[0]] + bad
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, str(tmp_path)).collect()

    kept = good + [good[0]]
    x = [[math.floor(1024 * c) + 100000 for c in v] for _, v in kept]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    covariance = np.array([[float(sum(Fraction(n * r[i] - sums[i], n) * Fraction(n * r[j] - sums[j], n) for r in x) / n)
                            for j in range(5)] for i in range(5)])
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == n * 5 and {r["n"] for r in found} == {n}
    deviation = {i: sum((n * c - s) ** 2 for c, s in zip(v, sums)) for (i, _), v in zip(kept, x)}
    vector_of = {i: np.array([float(Fraction(n * c - s, n)) for c, s in zip(v, sums)]) for (i, _), v in zip(kept, x)}
    sign: dict[int, float] = {}
    for r in found:
        k = r["component"] - 1
        expected = float(vector_of[r["vec_id"]] @ vectors[:, k] / np.sqrt(values[k]))
        sign.setdefault(k, np.sign(expected * r["whitened"]))
        assert r["whitened"] == pytest.approx(sign[k] * expected, abs=1e-9)
        assert r["deviation"] == deviation[r["vec_id"]]
        assert r["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-10)
        assert r["identity_error"] < 1e-10


def test_whitening_keeps_other_columns_and_leaves_out_flat_directions(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], "a"), (2, [3.0, 2.0], "b"), (3, [1.0], "c")], "id int, embedding array<double>, whitened string")
    done, fitted = whitening.whiten(rows)
    assert [(r["id"], len(r["whitened"]), abs(r["whitened"][0])) for r in done.orderBy("id").collect()] == [(1, 1, 1.0), (2, 1, 1.0)]
    assert len(fitted.variances) == 1
    none, fitted = whitening.whiten(rows.where("id > 9"))
    assert none.count() == 0 and fitted is None


# --- clusters ---------------------------------------------------------------------------

def plain_clusters(vectors: list[list[int]], seeds: list[list[int]], rounds: int):
    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(middle))

    middle = [list(s) for s in seeds]
    for _ in range(rounds):
        groups: dict[int, list] = {}
        for v in vectors:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, held in groups.items():
            middle[k] = [sum(c) // len(held) for c in zip(*held)]
    return [nearest(v) for v in vectors], middle


def test_clustered_embeddings_equal_plain_rounds(spark, tmp_path):
    random = np.random.default_rng(8)
    centres = random.normal(size=(6, 64))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 6] + random.normal(size=64) * 0.4]) for i in range(150)]
    rows += [(150, rows[0][1]), (3, rows[3][1])]
    odd = [(200, None), (201, [1.0] * 63), (202, [float("nan")] * 64), (203, [None] * 64)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.clustered_embeddings(spark, str(tmp_path)).collect()

    scaled = [[math.floor(64 * x) for x in v] for _, v in rows]
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest(), rows[i][0], scaled[i]))
    placed, middle = plain_clusters(scaled, [scaled[i] for i in order[:16]], 3)
    per = {k: sum(d for d, c in placed if c == k) for _, k in placed}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    expected = [(i, k, d, per[k], sum(per.values()), digest[k]) for (i, _), (d, k) in zip(rows, placed)]
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_bounds_never_exceed_the_distance_and_rule_centroids_out():
    random = np.random.default_rng(9)
    points = (random.integers(0, 8, (3000, 1)) * 200 + random.integers(-9, 9, (3000, 16))).astype(np.int64)
    middle = points[:8]
    pivots = centroids.choose_pivots(middle)
    below = centroids.Bounds(pivots, middle).below(centroids.pivot_distances(points, pivots))
    exact = np.sqrt(((points[:, None, :] - middle[None, :, :]) ** 2).sum(2))
    assert (below <= exact).all()
    assert (below > exact.min(axis=1)[:, None]).mean() > 0.3


def test_clusters_of_nothing_and_of_equal_vectors(spark):
    rows = spark.createDataFrame([(1, [2, 2]), (2, [2, 2]), (3, None)], "vec_id long, vector array<long>")
    found, _ = centroids.cluster_vectors(rows, rows.where("vec_id < 3"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 0, 0), (2, 0, 0)]
    found, _ = centroids.cluster_vectors(rows, rows.where(F.lit(False)))
    assert found.count() == 0
