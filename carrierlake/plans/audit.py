"""Audit trail of the loads: batch stamps, per-load counts and the change feed.

A load is one distinct ``load_timestamp``.  Whether a key was inserted or
updated by a load depends only on the first load in which it had a valid row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrierlake.schemas import POLICY_FIELDS
from carrierlake.sources.claims import classify_lines

# Up to so many load numbers (a few MB) are sent to every executor; more are joined by shuffle.
MOST_LOADS_TO_SEND = 100_000


def record_hash() -> Column:
    """SHA-256 (64 lowercase hex) of the 22 policy fields, NULL-aware.

    Fields are encoded as a JSON object that omits NULL fields, so NULL, the
    empty string and the text NULL all hash differently; file and load time
    play no part.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in POLICY_FIELDS])), 256)


def stamp_batch_hash(raw: DataFrame) -> DataFrame:
    """Add ``batch_id`` (1 + loads before this one) and a SHA-256 record hash.

    The hash covers the 22 policy fields only, encoded as a JSON object that
    omits NULL fields, so NULL, the empty string and the text NULL all hash
    differently.  The load numbering works on the distinct load times, one
    row per load, whose count grows with the number of loads, not with rows.
    """
    loads = raw.select("load_timestamp").distinct()
    numbered = loads.select(
        "load_timestamp", F.row_number().over(Window.orderBy("load_timestamp")).cast("bigint").alias("batch_id")
    )
    if loads.count() <= MOST_LOADS_TO_SEND:
        # Few loads hold all rows, which a shuffle by load would put into few tasks.
        numbered = F.broadcast(numbered)
    return raw.join(numbered, "load_timestamp").select(*raw.columns, "batch_id", record_hash().alias("record_hash"))


def load_audit(judged: DataFrame, rejected: Column, entries: DataFrame, inserted: DataFrame) -> DataFrame:
    """One row per load time of a load's judged rows: files, rows read, blank and rejected, keys inserted and updated.

    ``judged`` is what the load has just written, of which only the lineage is
    read.  ``entries`` holds the ``load_timestamp`` of every key that a load time
    touched, ``inserted`` that of every key it brought first.  Blank rows are
    those without a verdict.
    """
    read = judged.groupBy("load_timestamp").agg(
        F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(F.col("failed_rules").isNull(), 1)).alias("blank_rows"),
        F.count(F.when(rejected, 1)).alias("rows_rejected"))
    keys = entries.select("load_timestamp", F.lit(0).alias("new")).unionByName(
        inserted.select("load_timestamp", F.lit(1).alias("new"))).groupBy("load_timestamp").agg(
        F.sum("new").alias("keys_inserted"), F.sum(1 - 2 * F.col("new")).alias("keys_updated"))
    return read.join(keys, "load_timestamp", "left").fillna(0, ["keys_inserted", "keys_updated"])


def claim_file_profile(raw: DataFrame) -> DataFrame:
    """Per landed claim file: lines, blank and malformed lines, address variants, claim ids.

    Key presence (a key holding JSON null still counts as present) and the
    JSON type of ``claim_id`` are read from a VARIANT of the line.
    """
    lines = classify_lines(raw).withColumn("v", F.try_parse_json("raw_data"))
    is_obj = ~F.col("is_blank") & ~F.col("is_malformed")
    has_address = F.try_variant_get("v", "$.address", "variant").isNotNull()
    has_alt = F.try_variant_get("v", "$.structured_address", "variant").isNotNull()
    claim_id = F.try_variant_get("v", "$.claim_id", "variant")
    string_id = F.when(
        is_obj & (F.schema_of_variant(claim_id) == "STRING"), F.try_variant_get("v", "$.claim_id", "string")
    )
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("is_blank"), 1)).alias("blank_lines"),
        F.count(F.when(F.col("is_malformed"), 1)).alias("malformed_lines"),
        F.count(F.when(is_obj & has_alt & ~has_address, 1)).alias("alt_address_lines"),
        F.count(F.when(is_obj & ~has_alt & ~has_address, 1)).alias("no_address_lines"),
        F.count_distinct(string_id).alias("distinct_claim_ids"),
    )
