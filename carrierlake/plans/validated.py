"""The validated layer: typed, rule-checked, one current row per business key.

A validated table equals "apply every load in load-time order, replacing a
stored row with the newest valid row of its key".  Because the newest valid
row always wins, this is the same as taking, per key, the greatest valid row
by ``(load_timestamp, source file)`` over everything seen so far.  That makes
the upsert an associative merge: replaying a load changes nothing, and a
stream of micro-batches ends in the same table as one batch run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierlake.functions.parse import ntz_literal, parse_date, parse_money
from carrierlake.functions.rules import all_pass, claim_rules, failed_rule_names, policy_rules
from carrierlake.operators.latest import latest_per_key, merge_latest
from carrierlake.schemas import CLAIM_COLUMNS, POLICY_FIELDS, RAW_POLICY_SCHEMA, VALIDATED_POLICY_COLUMNS
from carrierlake.sources.claims import classify_lines, claim_fields
from carrierlake.sources.raw import type_policies

POLICY_ORDER = ["load_timestamp", "source_file"]
CLAIM_ORDER = ["load_timestamp", "source_file"]


def _up_to(df: DataFrame, as_of) -> DataFrame:
    return df if as_of is None else df.where(F.col("load_timestamp") <= ntz_literal(as_of))


# --- policies -----------------------------------------------------------------

def valid_policy_rows(raw: DataFrame) -> DataFrame:
    """Typed raw rows that pass every policy rule, with ``source_file`` lineage."""
    typed = type_policies(raw)
    return typed.where(all_pass(policy_rules())).select(
        *POLICY_FIELDS, F.col("file_name").alias("source_file"), "load_timestamp"
    )


def merge_validated_policies(stored: DataFrame | None, valid_rows: DataFrame) -> DataFrame:
    """Upsert valid policy rows into a stored validated table on policy_number."""
    return merge_latest(stored, valid_rows.select(*VALIDATED_POLICY_COLUMNS), ["policy_number"], POLICY_ORDER)


def validated_policies(raw: DataFrame, as_of=None) -> DataFrame:
    """The validated policy table after every load up to ``as_of`` (all if None)."""
    return merge_validated_policies(None, valid_policy_rows(_up_to(raw, as_of)))


def first_valid_policy_loads(raw: DataFrame) -> DataFrame:
    """``(policy_number, first_valid_policy_load)``: the first load with a valid row."""
    return (
        valid_policy_rows(raw)
        .groupBy("policy_number")
        .agg(F.min("load_timestamp").alias("first_valid_policy_load"))
    )


_TYPED = {"effective_date": "_effective", "expiration_date": "_expiration", "annual_premium": "_premium"}


def checked_policy_rows(raw: DataFrame) -> DataFrame:
    """Raw policy rows with their parsed values and ``failed_rules``.

    Parsing happens once here; ``valid_from_checked`` and
    ``rejected_from_checked`` split the result without parsing again.
    """
    parsed = raw.select(
        *RAW_POLICY_SCHEMA.fieldNames(),
        parse_date("effective_date").alias("_effective"),
        parse_date("expiration_date").alias("_expiration"),
        parse_money("annual_premium").alias("_premium"),
    )
    rules = policy_rules("_premium", "_effective", "_expiration")
    return parsed.withColumn("failed_rules", failed_rule_names(rules))


def valid_from_checked(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("failed_rules") == 0).select(
        *[F.col(_TYPED[c]).alias(c) if c in _TYPED else F.col(c) for c in POLICY_FIELDS],
        F.col("file_name").alias("source_file"), "load_timestamp",
    )


def rejected_from_checked(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("failed_rules") > 0).select(*RAW_POLICY_SCHEMA.fieldNames(), "failed_rules")


def rejected_policy_rows(raw: DataFrame) -> DataFrame:
    """Raw policy rows that fail validation, with the names of every failed rule."""
    return rejected_from_checked(checked_policy_rows(raw))


# --- claims -------------------------------------------------------------------

def flat_claim_lines(raw_claims: DataFrame) -> DataFrame:
    """Every claim line with its flattened fields, ``is_blank`` and ``is_malformed``; each line is parsed once."""
    fields = claim_fields(F.col("doc"))
    fields["claim_id"] = F.when(~F.col("is_malformed"), fields["claim_id"])
    return classify_lines(raw_claims).select(
        "raw_data", "file_name", "is_blank", "is_malformed",
        *[fields[c].alias(c) for c in CLAIM_COLUMNS if c in fields],
        F.col("file_name").alias("source_file"), "load_timestamp",
    )


def judge_claim_lines(flat: DataFrame, first_valid: DataFrame) -> DataFrame:
    """Add ``failed_rules`` and ``is_valid`` to flattened lines.

    ``failed_rules`` is ``[malformed]`` alone for a line that is not one JSON
    object, and NULL for a blank one, which is neither valid nor rejected.
    """
    # Lines without a policy number cannot match; keeping them out of the
    # join stops a flood of NULL keys from landing in one shuffle partition.
    keyed = flat.where(F.col("policy_number").isNotNull()).join(first_valid, "policy_number", "left")
    unkeyed = flat.where(F.col("policy_number").isNull()).withColumn(
        "first_valid_policy_load", F.lit(None).cast("timestamp_ntz"))
    return _with_verdicts(keyed.unionByName(unkeyed))


def _with_verdicts(lines: DataFrame) -> DataFrame:
    failed = (F.when(F.col("is_blank"), F.lit(None)).when(F.col("is_malformed"), F.array(F.lit("malformed")))
              .otherwise(failed_rule_names(claim_rules())))
    return lines.withColumn("failed_rules", failed).withColumn(
        "is_valid", F.coalesce(F.size("failed_rules") == 0, F.lit(False)))


def late_policies(flat: DataFrame, first_valid: DataFrame) -> DataFrame:
    """The policies in ``flat`` that were not valid yet at the earliest line naming them, with their first valid load, if any.

    Only policy numbers and load times are looked up, never whole lines.
    """
    named = flat.where(F.col("policy_number").isNotNull()).groupBy("policy_number").agg(F.min("load_timestamp").alias("_earliest"))
    first = F.col("first_valid_policy_load")
    return (named.join(first_valid, "policy_number", "left").where(first.isNull() | (first > F.col("_earliest")))
            .select("policy_number", "first_valid_policy_load", F.lit(True).alias("_late")))


def judge_against_late(flat: DataFrame, late: DataFrame) -> DataFrame:
    """What ``judge_claim_lines`` gives, from ``late_policies`` alone: every other policy was valid at all its lines."""
    first = F.when(F.col("_late"), F.col("first_valid_policy_load")).otherwise(F.col("load_timestamp"))
    return _with_verdicts(flat.join(late, "policy_number", "left").withColumn("first_valid_policy_load", first).drop("_late"))


def checked_claim_lines(raw_claims: DataFrame, first_valid: DataFrame) -> DataFrame:
    """Every non-blank claim line with its flattened fields and rule verdicts."""
    return judge_claim_lines(flat_claim_lines(raw_claims).where(~F.col("is_blank")), first_valid)


def valid_claim_rows(raw_claims: DataFrame, raw_policies: DataFrame) -> DataFrame:
    checked = checked_claim_lines(raw_claims, first_valid_policy_loads(raw_policies))
    return checked.where("is_valid").select(*CLAIM_COLUMNS)


def merge_validated_claims(stored: DataFrame | None, valid_rows: DataFrame) -> DataFrame:
    """Upsert valid claim rows into a stored validated table on claim_id."""
    return merge_latest(stored, valid_rows.select(*CLAIM_COLUMNS), ["claim_id"], CLAIM_ORDER)


def validated_claims(raw_claims: DataFrame, raw_policies: DataFrame, as_of=None) -> DataFrame:
    """The validated claim table after every claim load up to ``as_of``.

    A claim is checked against the policies validated from loads at or before
    its own load, so policy loads after ``as_of`` play no part.
    """
    claims = _up_to(raw_claims, as_of)
    policies = _up_to(raw_policies, as_of)
    return merge_validated_claims(None, valid_claim_rows(claims, policies))


def rejected_claims_from_checked(checked: DataFrame) -> DataFrame:
    return checked.where(~F.col("is_valid")).select(
        "raw_data", "file_name", "load_timestamp",
        "claim_id", "failed_rules",
    )


def rejected_claim_rows(raw_claims: DataFrame, raw_policies: DataFrame) -> DataFrame:
    """Non-blank claim lines that are malformed or invalid, with failed rule names."""
    return rejected_claims_from_checked(checked_claim_lines(raw_claims, first_valid_policy_loads(raw_policies)))


def newer_claims(lines: DataFrame, claims: DataFrame) -> DataFrame:
    """The newest of some claim ``lines`` per claim_id, unless ``claims`` holds the claim from the same or a later load."""
    newest = latest_per_key(lines.select(*CLAIM_COLUMNS), ["claim_id"], CLAIM_ORDER)
    stored = claims.select("claim_id", F.col("load_timestamp").alias("_stored_load"))
    return (
        newest.join(stored, "claim_id", "left")
        .where(F.col("_stored_load").isNull() | (F.col("_stored_load") < F.col("load_timestamp")))
        .select(*CLAIM_COLUMNS)
    )


def latest_claim_lines(flat: DataFrame) -> DataFrame:
    """Newest flattened line per non-NULL claim_id, valid or not."""
    return latest_per_key(flat.where(F.col("claim_id").isNotNull()), ["claim_id"], CLAIM_ORDER)
