"""The corpus operators against brute force, round trips and held-out labels, on small made-up texts."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from carrierlake.llm import (
    byte_bpe,
    chat,
    exact_dedup,
    language,
    mixing,
    neighbours,
    ngram_join,
    pseudonyms,
    sharding,
    toxicity,
)
from carrierlake.llm.samples import distinct_texts

LONG = "word and other " * 30_000
# Made up for the tests: nulls, empty and very long texts, repeated rows, signs of several scripts.
ODD_TEXTS = [None, "", " \n\t ", "One", "one", "ONE two", LONG, "naïve ÉCOLE 漢字 😀 ½²", "a" * 5000, None, "ONE two"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rnd = random.Random(3)
    words = ["".join(rnd.choice("aeioulmnrst") for _ in range(rnd.randint(2, 9))) for _ in range(400)]
    made = [" ".join(rnd.choices(words, k=rnd.randint(1, 120))) for _ in range(150)]
    near = []
    for text in made[:30]:
        for _ in range(3):
            parts = text.split(" ")
            parts[rnd.randrange(len(parts))] = "changed"
            near.append(" ".join(parts))
    return ODD_TEXTS + made + near + made[:20]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns have names that the operators use themselves.
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, 0, "x", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, slot int, hash string, score double").repartition(4)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def test_encoding_equals_the_library_and_decodes_to_the_text(docs, texts):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["token_ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text


def test_ascii_texts_are_split_alike_by_both_patterns():
    rnd = random.Random(12)
    every = [chr(c) for c in range(128)]
    texts = ["".join(rnd.choices(every, k=300)) for _ in range(300)] + ["".join(rnd.choices("a1' \n\tst-", k=200)) for _ in range(300)]
    usual, simple = regex.compile(byte_bpe.SPLIT_PATTERN), re.compile(byte_bpe.ASCII_PATTERN)
    assert all(usual.findall(t) == simple.findall(t) for t in texts)


def test_exact_copies_equal_grouping_in_memory(docs, texts, nothing):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    groups = collections.defaultdict(list)
    for i, text in enumerate(texts):
        groups[(text or "").translate(lower)].append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_dedup.group_copies(docs).collect()} == expected
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.group_copies(nothing).count() == 0


def test_directory_doubles_only_where_buckets_are_overfull(spark):
    # All keys share their first bit, so one half of the directory stays a single bucket.
    keys = spark.range(64).select((F.col("id") * (1 << 57)).alias("key"), F.lit(10).cast("long").alias("bytes"))
    buckets = exact_dedup.build_directory(keys, bucket_bytes=160)
    assert len(buckets) >= 8 and len(set(buckets)) < len(buckets)


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, texts, words, percent):
    sets = []
    for text in texts:
        said = ["".join(c.lower() if c.isascii() else c for c in w) for w in (text or "").split()]
        sets.append({tuple(said[i:i + words]) for i in range(max(1, len(said) - words + 1))} if said else set())
    leader = list(range(len(texts)))
    for _ in range(len(texts)):
        before = list(leader)
        for i, a in enumerate(sets):
            for j in range(i):
                both = len(a & sets[j])
                if a and sets[j] and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                    leader[i] = leader[j] = min(leader[i], leader[j])
        if leader == before:
            break
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(docs, words, percent).collect()}
    assert found == {i: (len(s), leader[i]) for i, s in enumerate(sets)}


def test_a_repeated_row_links_nothing_and_stays_once(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(0, 40, 2):
        said = [f"w{rnd.randrange(10 ** 6)}" for _ in range(40)]
        # The second text shares about half of the n-grams, far from the threshold.
        rows += 3 * [(i, " ".join(said))] + [(i + 1, " ".join(said[:26] + [w + "x" for w in said[26:]]))]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert all(r["component_id"] == r["doc_id"] for r in ngram_join.near_duplicates(table).collect())
    assert sorted(r["doc_id"] for r in exact_dedup.drop_copies(table).collect()) == list(range(40))


def test_shards_are_even_and_slots_have_no_gaps(docs, texts, nothing):
    rows = sharding.shard_documents(docs.where("length(text) < 4000 or text is null"), 5).collect()
    size, slots = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 8
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) <= 2 * max(r["size"] for r in rows)
    assert sharding.shard_documents(nothing, 5).count() == 0


def test_every_prefix_of_the_mixture_is_less_than_a_block_off():
    weights = {"a": 0.61, "b": 0.3, "c": 0.09}
    phases = mixing.plan_phases({"a": 900, "b": 700, "c": 55}, weights)
    placed = {s: mixing.place_blocks(phases, s, np.arange(n)) for s, n in {"a": 900, "b": 700, "c": 55}.items()}
    assert sorted(np.concatenate([p[3] for p in placed.values()])) == list(range(1655))
    first_end = phases[1].start
    for source, (phase, release, due, slot) in placed.items():
        assert (slot >= release).all() and (slot < due).all()
        share = phases[0].shares[source] / sum(phases[0].shares.values())
        for end in range(first_end):
            assert abs((slot < end).sum() - share * end) < 1


def test_the_mixture_follows_the_given_weights_over_its_whole_length():
    # A third for one source, one far below a thousandth, and the rest for 18 others.
    weights = {"large": 1 / 3, "tiny": 0.0002} | {f"s{i}": (2 / 3 - 0.0002) / 18 for i in range(18)}
    blocks = {s: int(w * 60_000) + 1 for s, w in weights.items()}
    phases = mixing.plan_phases(blocks, weights)
    end = phases[1].start
    assert end > 50_000
    for source, n in blocks.items():
        slot = mixing.place_blocks(phases, source, np.arange(n))[3]
        placed = np.searchsorted(slot, np.arange(end + 1))
        assert np.abs(placed - weights[source] * np.arange(end + 1)).max() < 1


def test_mixing_keeps_every_row_once(docs, nothing):
    mixed = mixing.in_mixed_order(docs, block_bytes=500)
    assert mixed.columns == docs.columns
    assert sorted(r["doc_id"] for r in mixed.collect()) == sorted(r["doc_id"] for r in docs.collect())
    assert mixing.mix_sources(nothing).count() == 0


def test_tokens_keep_their_place_in_the_mixture(spark, docs):
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    places = {r["doc_id"]: (r["mix"]["slot"], r["mix"]["start"]) for r in mixing.mix_sources(docs).collect()}
    # The rows arrive in another order, as they may when they are read from several files.
    encoded = corpus_pipeline.encode(spark, mixed.repartition(3, "doc_id"), "")
    order = [r["doc_id"] for r in encoded.orderBy("place").collect()]
    assert order == sorted(places, key=places.get) and len(set(places.values())) == len(places)


def test_chat_examples_read_back(spark):
    # Made-up turns that contain control strings, one already escaped.
    said = [(1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<|x|> <\\|y"), (1, 3, None, None),
            (2, 1, "assistant", "a\nb"), (2, 2, "assistant", "")]
    table = spark.createDataFrame(said, "conv_id long, turn int, role string, text string")
    rows = chat.expand_replies(table).select(
        "*", chat.read_turns(F.col("text")).alias("turns"),
        chat.target_text(F.col("text"), F.col("target_start"), F.col("target_chars")).alias("reply")).collect()
    found = {(r["conv_id"], r["example"]): ([tuple(t) for t in r["turns"]], r["reply"]) for r in rows}
    turn = [(r or "", t or "") for _, _, r, t in said]
    assert found == {(1, 0): (turn[:2], "<|x|> <\\|y"), (1, 1): (turn[:3], ""), (2, 0): (turn[3:4], "a\nb"), (2, 1): (turn[3:], "")}


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rnd = np.random.default_rng(5)
    vectors = rnd.normal(size=(1500, 24))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1500, None), (1501, [0.0] * 24), (1502, [float("nan")] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    hits = 0
    for query in range(0, 1500, 50):
        apart = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        apart[query] = np.inf
        hits += len(set(np.lexsort((np.arange(1500), apart))[:10]) & set(found[query]))
    assert set(found) == set(range(0, 1500, 50)) and hits >= 0.9 * 300
    assert found[100] == list(range(101, 111))


@pytest.mark.parametrize("few", [10_000, 3])
def test_queries_in_sparse_regions_find_their_neighbours(spark, monkeypatch, few):
    monkeypatch.setattr(neighbours, "FEW_QUERIES", few)
    rnd = np.random.default_rng(8)
    vectors = np.concatenate([rnd.normal(size=(1400, 12)), 40 * rnd.normal(size=(60, 12))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in neighbours.nearest_neighbours(table, table.where("vec_id >= 1440")).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    for query in range(1440, 1460):
        apart = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        apart[query] = np.inf
        assert found[query] == list(np.argsort(apart)[:10])


def test_one_vector_of_odd_length_does_not_hide_the_others(spark):
    first = spark.range(60).orderBy(F.xxhash64("id")).first()["id"]
    rows = [(i, [1.0] if i == first else [float(i), 1.0]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert neighbours.nearest_neighbours(table, table).select("query_id").distinct().count() == 59


def test_pseudonyms_keep_format_and_link_equal_values():
    names = pseudonyms.Pseudonyms(b"made up for the test")
    # Invented values; the second card number fails its check and stays.
    text = "card 4111111111111111 or 4111111111111112, +1 (212) 555-0134, 2024-02-29, 10.0.0.255, ann.5@example.com v1.2.3"
    new, kinds = pseudonyms.pseudonymise_text(text, names)
    assert kinds == ["card", "phone", "day", "address", "email"]
    assert "4111111111111112" in new and "4111111111111111" not in new and new.endswith("@example.com v1.2.3")
    card = new.split()[1]
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert pseudonyms.pseudonymise_text(text, names)[0] == new
    assert sorted(names.permute(i, 1000, "x") for i in range(1000)) == list(range(1000))


@pytest.mark.parametrize("text, kinds", [
    # Invented values: valid numbers next to words and numbers that could belong to them.
    ("4111 1111 1111 1111 12/26", ["card"]),
    ("4111-1111-1111-1111 737 ok", ["card"]),
    ("no 12 4111 1111 1111 1111", ["card"]),
    ("4111111111111111-12345", ["card"]),
    ("4111 1111 1111 1111 212 555-0134", ["card", "phone"]),
    ("AT61 1904 3002 3457 3201 BANK", ["iban"]),
    ("to AT611904300234573201 2024 ok", ["iban"]),
    ("to DE89370400440532013000", ["iban"]),
    ("AB13 CDEF GHIJ 4111 1111 1111 1111", ["card"]),
    ("1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18 19 20", []),
    ("1990 1991 1992 1993 1994 1995 1996 1997 1998 1999 2000 2001 2002", []),
])
def test_numbers_are_found_next_to_others(text, kinds):
    new, found = pseudonyms.pseudonymise_text(text, pseudonyms.Pseudonyms(b"made up for the test"))
    assert found == kinds
    assert not any(number in new for number in ("1111 1111", "1111-1111", "11111111", "3002", "0440532"))
    assert re.sub(r"\w", "", new) == re.sub(r"\w", "", text) and (kinds or new == text)


def test_languages_are_told_apart(spark):
    english, german = "the of and with this from that there", "der die und mit nicht eine von auch"
    rnd = random.Random(1)
    rows = [(i, " ".join(rnd.choices((english if i % 2 else german).split(), k=40)), "en" if i % 2 else "de") for i in range(200)]
    rows += [(200, None, "en"), (201, "123 !?", "de"), (202, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = language.fit_dictionaries(table.where("doc_id < 100"))
    found = {r[0]: r[1] for r in table.select("doc_id", language.identify_language(F.col("text"), known)["language"]).collect()}
    assert all(found[i] == lang for i, _, lang in rows[100:200]) and {found[i] for i in (200, 201, 202)} == {"und"}


def test_training_judges_whole_texts_as_scoring_does():
    rnd = random.Random(6)
    words = ["".join(rnd.choice("aeioulmnrst") for _ in range(6)) for _ in range(200)]
    # Toxic texts say nothing toxic in their first 2100 words.
    texts = [" ".join(rnd.choices(words, k=2100) + rnd.choices(words + ["badword"] * 200 * (i % 2), k=900)) for i in range(60)]
    labels = np.array([i % 2 == 1 for i in range(60)])
    scores = toxicity.Scorer(toxicity.train(texts, labels)).score(texts)
    assert ((scores >= 0.5) == labels).mean() >= 0.95


def test_copies_do_not_crowd_other_texts_out_of_the_training_sample(spark, monkeypatch):
    table = spark.createDataFrame([(f"{'abcdefghij'[i % 10] * 3} {'klmnopqrst'[i // 10] * 3}", "en", 1) for i in range(100)],
                                  "text string, lang string, toxic int")
    first = table.orderBy(F.xxhash64("text")).limit(1)
    copied = table.union(first.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(900)))).drop("n"))
    texts = sorted(r["text"] for r in table.collect())
    pieces = language.fit_dictionaries(copied)["en"].decode().strip().split("  ")
    assert sorted(pieces) == texts
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic: texts)
    numbered = copied.withColumn("doc_id", F.monotonically_increasing_id()).cache()
    assert sorted(toxicity.train_on(numbered.select("doc_id", "text"), numbered.select("doc_id", "toxic"))) == texts


def test_a_sample_holds_the_lowest_hashes_of_every_label(spark):
    table = spark.range(3000).select(F.concat(F.lit("text "), F.col("id") % 1000).alias("text"), (F.col("id") % 1000 % 2).alias("label"))
    hashed = table.select("label", F.xxhash64("text").alias("hash"))
    found = [(r["label"], r["text"]) for r in distinct_texts(hashed, table.select("text"), 7)]
    rows = sorted({(r["label"], r["hash"], r["text"]) for r in table.withColumn("hash", F.xxhash64("text")).collect()})
    assert found == [(label, text) for n in (0, 1) for label, _, text in [r for r in rows if r[0] == n][:7]]


def test_the_end_of_a_sentence_without_spaces_is_read():
    beginning = "abcdefghij" * 8
    one, other = (toxicity.read_words(beginning + end) for end in ("klmnopqrst", "uvwxyzklmn"))
    assert one[:9] == other[:9] and one != other and "".join(w[:8] for w in one).startswith(beginning)
    assert toxicity.read_words("Two WORDS, 3") == ["two", "words"]


def test_columns_named_like_working_columns_come_back_unchanged(spark):
    names = ["_hash", "_id", "_piece", "_size", "_digest", "_source", "_range", "hash", "id", "piece", "row", "range", "digest", "start"]
    rows = [(i, f"text {i % 3}", "s", *range(i, i + len(names))) for i in (1, 2, 3, 4, 4)]
    table = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    for result in (sharding.shard_documents(table, 2), mixing.mix_sources(table)):
        assert sorted(tuple(r) for r in result.select(table.columns).collect()) == sorted(rows)
    assert sorted(tuple(r) for r in exact_dedup.drop_copies(table).collect()) == sorted(rows[1:4])


def test_toxic_words_are_learned_and_found_anywhere_in_a_text():
    rnd = random.Random(2)
    words = ["".join(rnd.choice("aeioulmnrst") for _ in range(6)) for _ in range(300)]

    def text(toxic: bool) -> str:
        said = rnd.choices(words, k=rnd.randint(20, 150))
        for _ in range(4 * toxic):
            said.insert(rnd.randrange(len(said)), rnd.choice(["badword", "badwords", "foulterm"]))
        return " ".join(said)

    labels = np.array([i % 4 == 0 for i in range(400)])
    network = toxicity.train([text(bool(t)) for t in labels[:300]], labels[:300])
    scores = toxicity.Scorer(network).score([text(bool(t)) for t in labels[300:]] + [None, ""])
    assert ((scores[:100] >= 0.5) == labels[300:]).mean() >= 0.9 and (scores[100:] == 0).all()
