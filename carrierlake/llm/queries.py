"""Jobs that apply the corpus operators to the tables of a folder.

Each function takes ``(spark, folder)`` and returns one row per record of its
table, with digests derived from the operator's own output.  ``folder`` holds
``documents``, ``labels``, ``embeddings`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

import hashlib
import os
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierlake.llm import byte_bpe, centroids, chat, exact_dedup, language, mixing, neighbours, ngram_join
from carrierlake.llm import pseudonyms, sharding, simhash, toxicity, whitening
from carrierlake.sources.raw import read_table


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests.

    ``n_tokens``, the SHA-256 of the decimal ids joined by commas, and the
    SHA-256 of the decoded bytes.
    """
    ranks = byte_bpe.read_ranks(vocabulary_path())
    encoded = byte_bpe.encode_documents(read_table(spark, folder, "documents"), ranks)
    decoded = byte_bpe.decode_documents(encoded, ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def held_out(folds: int, remainder: int) -> Column:
    """Whether a document belongs to the fold kept out of training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == remainder


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled documents of three folds out of four."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    kept_out = held_out(4, 2)
    found = language.identify_language(F.col("text"), language.fit_dictionaries(docs.where(~kept_out)))
    return docs.select("doc_id", kept_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.decided")


def copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which document of its group of equal texts stays, and the size of the group."""
    return exact_dedup.group_copies(read_table(spark, folder, "documents"))


def shards_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents").select("doc_id", "text"), 24)
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mixture_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's slot in a mixture where large sources weigh less than their size."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "mix.*")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Training examples of every conversation, read back into digests of its turns and its trained text."""
    examples = chat.expand_replies(conversations)
    reply = chat.target_text(F.col("text"), F.col("target_start"), F.col("target_chars"))
    read = examples.withColumn("reply", reply).groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))), lambda r: r["reply"]),
                     "").alias("trained"),
        F.sum(F.length("text")).alias("formatted_chars"))
    turns = F.col("turns")
    return read.withColumn("turns", chat.read_turns(F.col("longest"))).select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
               256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 90 % or more on three-word shingles."""
    return ngram_join.near_duplicates(read_table(spark, folder, "documents"), words=3, percent=90)


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled documents of four folds out of five."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    kept_out = held_out(5, 0)
    network = toxicity.train_on(docs, labels.where(~kept_out))
    return toxicity.score_documents(docs, network).select(
        "doc_id", kept_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def neighbours_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows found for every hundredth embedding."""
    rows = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(rows, rows.where(F.col("vec_id") % 100 == 0))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms for its personal data, and the kinds of data replaced.

    PSEUDONYM_KEY holds the secret key; without it each run draws a new one.
    """
    key = os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)
    done = read_table(spark, folder, "documents").select(
        "doc_id", pseudonyms.pseudonymise(F.col("text"), key).alias("done"))
    return done.select("doc_id", "done.text", "done.kinds")


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint of four-word shingles, and the group it is linked to by at most four bits."""
    return simhash.near_copies(read_table(spark, folder, "documents"), words=4, bits=4)


def whole_numbers(vector: Column, scale: Callable[[Column], Column]) -> Column:
    """Every component of a vector scaled to a whole number; NULL for a vector with missing or infinite components."""
    return F.when(whitening.usable(vector), F.transform(vector, lambda c: scale(c.cast("double"))))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to eight whitened components of every embedding, one row each, fitted to all embeddings.

    Components are scaled to whole numbers first, so that every sum is exact.
    ``deviation`` is the squared distance from the mean times the squared
    number of embeddings, NULL where that exceeds a long.
    """
    scaled = whole_numbers(F.col("embedding"), lambda c: F.floor(1024 * c) + 100000)
    done, fitted = whitening.whiten(read_table(spark, folder, "embeddings").select("vec_id", scaled.alias("vector")), 8, "vector")
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    n, sums = fitted.moments.count, F.lit([int(s) for s in fitted.moments.sums])
    squares = F.zip_with("vector", sums, lambda x, s: F.try_multiply(n * x - s, n * x - s))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), F.try_add)
    error = whitening.identity_error(done.select("whitened"), len(fitted.variances))
    return (done.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.lit(fitted.explained.tolist()), F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding of 64 components after three rounds from 16 seeds, and how tight the clusters are.

    Components are scaled to whole numbers.  The seeds are the embeddings whose
    ids hash lowest.
    """
    scaled = whole_numbers(F.col("embedding"), lambda c: F.floor(64 * c))
    vectors = read_table(spark, folder, "embeddings").select("vec_id", scaled.alias("vector")).where(F.size("vector") == 64)
    place = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    seeds = vectors.where("vec_id is not null").orderBy(place, "vec_id", "vector").limit(16)
    found, final = centroids.cluster_vectors(vectors, seeds)
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    facts = [(number, total, sum(sums.values()), hashlib.sha256(",".join(map(str, final[number].tolist())).encode()).hexdigest())
             for number, total in sums.items()]
    # One row per cluster, 16 at most.
    clusters = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
