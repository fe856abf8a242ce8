"""Exact duplicates through an extendible-hash index on shared files.

The index maps the hash of a text to the texts that have it.  Its directory
starts small and doubles wherever a bucket holds more bytes than its capacity,
so every bucket is a range of hash keys of bounded size.  The task that owns a
bucket compares the bytes of all texts with the same key; texts that only
share the key are chained as entries of their own.

Copies within one batch of rows are combined before they travel, so a text
that makes up a third of the table reaches its owner as one row per batch.
The index is written below the session's shared checkpoint folder, so a lost
executor costs only the tasks it ran.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrierlake.session import run_folder

# Text bytes in a bucket, and the most buckets a directory starts with; a
# larger table gets larger buckets, which keeps the directory small.
BUCKET_BYTES = 16 << 20
MOST_BUCKETS = 4096
# A directory stops doubling so many levels below its first size: a bucket that
# is overfull still holds one enormous text, which no split can divide.
MOST_DOUBLINGS = 6


def normalised(text: Column) -> Column:
    """The text that is compared: A-Z in lower case, nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _slot(key: Column, depth: int) -> Column:
    """The directory slot of a key: its ``depth`` highest bits."""
    return F.shiftrightunsigned(key, 64 - depth).cast("int") if depth else F.lit(0)


def build_directory(keys: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> list[int]:
    """The bucket of every slot, for a directory of ``2 ** depth`` slots.

    ``keys`` holds one row per hash key with the ``bytes`` of its text.  The
    directory doubles until no bucket is overfull; a bucket that fits keeps
    its number in all the slots it covers.
    """
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    capacity = max(bucket_bytes, total // MOST_BUCKETS)
    depth = max(0, math.ceil(math.log2(max(1, total / capacity))))
    last = depth + MOST_DOUBLINGS
    overfull = [True]
    buckets = [0]
    start = depth
    while True:
        sizes = dict(keys.groupBy(_slot(F.col("key"), depth).alias("slot")).agg(F.sum("bytes")).collect())
        if depth == start:
            buckets = list(range(1 << depth))
            overfull = [sizes.get(s, 0) > capacity for s in range(1 << depth)]
        else:
            # Each slot became two; only those of overfull buckets get buckets of their own.
            split = [buckets[s >> 1] if not overfull[s >> 1] else (buckets[s >> 1], s & 1) for s in range(1 << depth)]
            number = {b: n for n, b in enumerate(dict.fromkeys(split))}
            overfull = [overfull[s >> 1] and sizes.get(s, 0) > capacity for s in range(1 << depth)]
            buckets = [number[b] for b in split]
        if not any(overfull) or depth == last:
            return buckets
        depth += 1


def _combine_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of a batch, with its largest id and its number of rows."""
    for batch in batches:
        keys = batch.column("key").to_numpy()
        order = np.argsort(keys, kind="stable")
        same = np.flatnonzero(np.diff(keys[order]) == 0)
        if not len(same):
            yield batch
            continue
        repeated = np.zeros(len(keys), bool)
        repeated[order[same]] = repeated[order[same + 1]] = True
        yield batch.filter(pa.array(~repeated))
        copies = pa.Table.from_batches([batch.filter(pa.array(repeated))])
        copies = copies.group_by(["slot", "key", "text"]).aggregate([("keep_id", "max"), ("group_size", "sum")])
        copies = copies.rename_columns(["slot", "key", "text", "keep_id", "group_size"])
        yield from copies.select(batch.schema.names).cast(batch.schema).combine_chunks().to_batches()


def group_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty, so all null and empty texts are one group.  The largest id of a
    group stays.  Rows that repeat an id and its text share one verdict.
    Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "text-index")
    rows = docs.select(F.col(id_column).alias("id"), normalised(F.col(text_column)).alias("text"))
    rows.select("id", F.xxhash64("text").alias("key"), F.octet_length("text").cast("long").alias("bytes"),
                F.sha2("text", 256).alias("digest")).write.parquet(f"{folder}/rows")
    entries = spark.read.parquet(f"{folder}/rows")

    buckets = build_directory(entries.groupBy("key").agg(F.max("bytes").alias("bytes")))
    depth = len(buckets).bit_length() - 1
    texts = rows.withColumn("key", F.xxhash64("text")).select(
        F.get(F.lit(np.array(buckets, np.int32)), _slot(F.col("key"), depth)).alias("slot"),
        "key", "text", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    owned = texts.mapInArrow(_combine_copies, texts.schema).repartition(max(buckets) + 1, "slot")
    # Grouping by key and text compares bytes; each distinct text of a key is one link of its chain.
    (owned.groupBy("slot", "key", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
     .select("key", F.sha2("text", 256).alias("digest"), "keep_id", "group_size")
     .where("group_size > 1").write.parquet(f"{folder}/index"))

    index = spark.read.parquet(f"{folder}/index")
    found = entries.join(index, ["key", "digest"], "left")
    return found.select(
        F.col("id").alias(id_column),
        F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce("keep_id", "id") == F.col("id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of every group of equal texts, also if rows repeat an id; columns unchanged."""
    spark = docs.sparkSession
    folder = run_folder(spark, "text-copies")
    found = group_copies(docs, id_column, text_column)
    found.groupBy(id_column).agg(F.count("*").alias("times"), F.bool_and("kept").alias("kept")).where(
        "times > 1 or not kept").write.parquet(f"{folder}/ids")
    ids = spark.read.parquet(f"{folder}/ids")
    single = docs.join(ids.select(id_column), id_column, "left_anti").select(*docs.columns)
    repeated = ids.where("times > 1").select(id_column)
    if repeated.isEmpty():
        return single
    # The id does not tell these rows apart, so they are judged by id and text.
    kept = found.where("kept").select(F.col(id_column).alias("id"), F.col("text_sha256").alias("digest"))
    rows = docs.join(repeated, id_column, "left_semi").select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_column).alias("id"),
        F.sha2(normalised(F.col(text_column)), 256).alias("digest"))
    return single.unionByName(rows.join(kept, ["id", "digest"], "left_semi").dropDuplicates(["id", "digest"]).select("row.*"))
