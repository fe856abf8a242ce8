"""Loading jobs that move data between the stored layers.

``root`` is the folder that holds the layers of one deployment.  Every load has
a tag that names it.  A load judges its rows once and keeps them with their
verdicts; from these it updates the validated table, range by range, and
writes its change entries and its audit rows, each as a part of its own.  A load
that is run again, whole or after a failure, finds what it has done and repeats
nothing.

The quarantines are the rows that their loads rejected.  Claims that lack
nothing but a policy wait in folders by policy number, so a policy load reads
only the claims that may wait for its policies.
"""

from __future__ import annotations

import threading
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrierlake.operators.keys import number_stored_rows
from carrierlake.plans import audit as A
from carrierlake.plans import validated as V
from carrierlake.plans.curated import refresh_star
from carrierlake.schemas import CLAIM_COLUMNS, CLAIM_SCHEMA, RAW_POLICY_SCHEMA, RETIRED_KEY_SCHEMA, STAR_SCHEMAS
from carrierlake.schemas import VALIDATED_POLICY_COLUMNS, VALIDATED_POLICY_SCHEMA
from carrierlake.session import run_folder
from carrierlake.sources.layers import COMPRESSION, AppendLog, Layer, SortedLog
from carrierlake.sources.ranges import RangedTable

# Folders of a load's judged rows.  Claims that wait for a policy have one by a hash of its number, from 0 on.
VALID, REJECTED, BLANK = -1, -2, -3
WAITING_FOLDERS = 64
# Up to so many policies (some 100 MB) are sent to every executor; more are joined by shuffle.
MOST_POLICIES_TO_SEND = 2_000_000


def _fields(*specs: tuple[str, T.DataType]) -> list[T.StructField]:
    return [T.StructField(name, kind) for name, kind in specs]


_RULES = T.ArrayType(T.StringType(), False)
JUDGED_POLICY_SCHEMA = T.StructType([*RAW_POLICY_SCHEMA.fields, *_fields(
    ("_effective", T.DateType()), ("_expiration", T.DateType()), ("_premium", T.DecimalType(12, 2)),
    ("failed_rules", _RULES), ("folder", T.IntegerType()))])
JUDGED_CLAIM_SCHEMA = T.StructType([*_fields(("raw_data", T.StringType()), ("file_name", T.StringType())), *CLAIM_SCHEMA.fields,
                                    *_fields(("failed_rules", _RULES), ("folder", T.IntegerType()))])
REJECTED_CLAIM_COLUMNS = ["raw_data", "file_name", "load_timestamp", "claim_id", "failed_rules"]
CHANGE_SCHEMA = T.StructType(_fields(
    ("feed", T.StringType()), ("business_key", T.StringType()), ("load_timestamp", T.TimestampNTZType())))
RESOLVED_SCHEMA = T.StructType(_fields(
    ("file_name", T.StringType()), ("load_timestamp", T.TimestampNTZType()), ("line_hash", T.StringType())))
WITHDRAWN_SCHEMA = T.StructType(_fields(("file_name", T.StringType())))
# The earliest load at which a stored policy or claim was valid.
FIRST_POLICY_LOAD, FIRST_CLAIM_LOAD = "first_valid_policy_load", "first_valid_load"

# The claim table is written by claim loads and, for claims that came before
# their policy, by policy loads.  They take turns, so run both in one application.
_CLAIM_WRITER = threading.Lock()

_COUNT = T.LongType()
POLICY_AUDIT_SCHEMA = T.StructType(_fields(
    ("load_timestamp", T.TimestampNTZType()), ("files", _COUNT), ("rows_read", _COUNT), ("rows_rejected", _COUNT),
    ("keys_inserted", _COUNT), ("keys_updated", _COUNT)))
CLAIM_AUDIT_SCHEMA = T.StructType(_fields(
    ("load_timestamp", T.TimestampNTZType()), ("files", _COUNT), ("rows_read", _COUNT), ("blank_rows", _COUNT),
    ("rows_rejected", _COUNT), ("keys_inserted", _COUNT), ("keys_updated", _COUNT)))


# --- stored tables ------------------------------------------------------------------

def policy_layer(spark: SparkSession, root: str) -> RangedTable:
    """Validated policies, each with the first load at which it was valid."""
    schema = T.StructType([*VALIDATED_POLICY_SCHEMA.fields, T.StructField(FIRST_POLICY_LOAD, T.TimestampNTZType())])
    return RangedTable(spark, f"{root}/validated_policies", schema, "policy_number", {
        "validated_policies": VALIDATED_POLICY_COLUMNS, "policy_first_valid": ["policy_number", FIRST_POLICY_LOAD]})


def claim_layer(spark: SparkSession, root: str) -> RangedTable:
    """Validated claims, each with the first load at which it was valid."""
    schema = T.StructType([*CLAIM_SCHEMA.fields, T.StructField(FIRST_CLAIM_LOAD, T.TimestampNTZType())])
    return RangedTable(spark, f"{root}/validated_claims", schema, "claim_id", {
        "validated_claims": CLAIM_COLUMNS, "claim_first_valid": ["claim_id", FIRST_CLAIM_LOAD]})


def star_layer(spark: SparkSession, root: str) -> Layer:
    return Layer(spark, root, "star", STAR_SCHEMAS | {"retired_keys": RETIRED_KEY_SCHEMA})


def policy_audit_log(spark: SparkSession, root: str) -> AppendLog:
    """Append-only audit of policy loads, one row per load time."""
    return AppendLog(spark, f"{root}/audit/policy_loads", POLICY_AUDIT_SCHEMA)


def claim_audit_log(spark: SparkSession, root: str) -> AppendLog:
    """Append-only audit of claim loads, one row per load time."""
    return AppendLog(spark, f"{root}/audit/claim_loads", CLAIM_AUDIT_SCHEMA)


def judged_policies(spark: SparkSession, root: str) -> SortedLog:
    """Every loaded policy row with its parsed values and the rules it failed."""
    return SortedLog(spark, f"{root}/judged_policies", JUDGED_POLICY_SCHEMA, "folder")


class JudgedClaims(SortedLog):
    """Every loaded claim line, flattened, with the rules it failed; and which rejected lines were admitted since."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, f"{root}/judged_claims", JUDGED_CLAIM_SCHEMA, "folder")
        self.resolved = AppendLog(spark, f"{root}/resolved_claim_lines", RESOLVED_SCHEMA)

    def rejected(self, folders: Column) -> DataFrame:
        """The rejected lines of some folders, without those admitted since."""
        lines = self.read().where(folders).withColumn("line_hash", F.sha2("raw_data", 256))
        return lines.join(self.resolved.read(), ["file_name", "load_timestamp", "line_hash"], "left_anti").drop("line_hash")

    def resolve(self, lines: DataFrame, tag: str) -> None:
        """Take rejected ``lines`` out of the quarantine."""
        self.resolved.write_part(lines.select("file_name", "load_timestamp", F.sha2("raw_data", 256).alias("line_hash")).distinct(), tag)


class Quarantine:
    """The rows that the loads of one feed rejected."""

    def __init__(self, rows):
        self._rows = rows

    def read(self) -> DataFrame:
        return self._rows()


def policy_quarantine(spark: SparkSession, root: str) -> Quarantine:
    """Rejected policy rows as they were landed, with the rules they failed."""
    columns = [*RAW_POLICY_SCHEMA.fieldNames(), "failed_rules"]
    return Quarantine(lambda: judged_policies(spark, root).read().where(F.col("folder") == REJECTED).join(
        withdrawn_files(spark, root).read(), "file_name", "left_anti").select(*columns))


def claim_quarantine(spark: SparkSession, root: str) -> Quarantine:
    """Rejected claim lines as they were landed, with the rules they failed; admitted ones have left."""
    rejected = (F.col("folder") >= 0) | (F.col("folder") == REJECTED)
    return Quarantine(lambda: JudgedClaims(spark, root).rejected(rejected).select(*REJECTED_CLAIM_COLUMNS))


class ChangeLog(AppendLog):
    """Append-only feed of validated inserts and updates: one entry per feed, key and load.

    Loads can arrive in any order, so entries hold no label.  The earliest load
    of a key is its INSERT, all others are UPDATEs, as the log stands when read.
    """

    def read(self) -> DataFrame:
        loads = super().read().groupBy("feed", "business_key").agg(F.sort_array(F.collect_set("load_timestamp")).alias("loads"))
        return loads.select("feed", "business_key", F.posexplode("loads").alias("at", "load_timestamp")).select(
            "feed", "business_key", "load_timestamp", F.when(F.col("at") == 0, "INSERT").otherwise("UPDATE").alias("change_type"))

    def record(self, feed: str, valid: DataFrame, key: str, tag: str) -> DataFrame:
        """Add the entries of a load's valid rows; returns them as ``(key, load_timestamp)``."""
        entries = valid.select(F.lit(feed).alias("feed"), F.col(key).alias("business_key"), "load_timestamp").distinct()
        return self.write_part(entries, f"{feed}:{tag}").select(F.col("business_key").alias(key), "load_timestamp")


def change_log(spark: SparkSession, root: str) -> ChangeLog:
    return ChangeLog(spark, f"{root}/validated_change_log", CHANGE_SCHEMA)


def file_quarantine(spark: SparkSession, root: str) -> AppendLog:
    """Records of landed policy files that do not fit their header."""
    return AppendLog(spark, f"{root}/quarantine/policy_file_records", T.StructType(_fields(
        ("file_name", T.StringType()), ("line_number", _COUNT), ("reason", T.StringType()), ("record_text", T.StringType()))))


def withdrawn_files(spark: SparkSession, root: str) -> AppendLog:
    """Names of policy files that were withdrawn; their rows count as never loaded."""
    return AppendLog(spark, f"{root}/withdrawn_policy_files", WITHDRAWN_SCHEMA)


# --- loads ----------------------------------------------------------------------------

def newest_rows(stored: DataFrame | None, valid: DataFrame, place: dict[str, Column]) -> DataFrame:
    """One row per key from stored and new rows: the newest, with the earliest load of them all.

    The first column is the key and the last the earliest load.  The rows come
    with the columns of ``place``, which the key decides, and partitioned by slice.
    """
    key, *values, first = valid.columns
    rows = valid if stored is None else stored.unionByName(valid)
    order = [*V.POLICY_ORDER, *[c for c in values if c not in V.POLICY_ORDER]]
    latest = rows.withColumns(place).repartition("slice").groupBy(*place, key).agg(
        F.max(F.struct(*order)).alias("latest"), F.min(first).alias(first))
    return latest.select(key, "latest.*", first, *place)


def valid_policies(judged: DataFrame) -> DataFrame:
    """The valid ones of some judged rows, as rows of the validated table."""
    return V.valid_from_checked(judged.where(F.col("folder") == VALID)).withColumn(FIRST_POLICY_LOAD, F.col("load_timestamp"))


def as_claims(lines: DataFrame) -> DataFrame:
    """Flattened claim lines as rows of the validated table."""
    return lines.select(*CLAIM_COLUMNS, F.col("load_timestamp").alias(FIRST_CLAIM_LOAD))


def _inserted(entries: DataFrame, table: RangedTable, view: str) -> DataFrame:
    """``load_timestamp`` of the change entries of one load that are the first valid load of their key."""
    first = table.read(view)
    key, load = first.columns
    if table.current_version() == 1:
        # The table holds this load alone, so every key's first valid load is one of the entries.
        return first.select(F.col(load).alias("load_timestamp"))
    return entries.join(first, key).where(F.col("load_timestamp") == F.col(load)).select("load_timestamp")


def load_policies(spark: SparkSession, root: str, raw_delta: DataFrame, tag: str) -> None:
    """Validate new raw policy rows and upsert them into the validated table.

    The newest valid row per policy wins whatever the order of the loads.  Rows
    of withdrawn files are left out.  Claims that came before their policy are
    admitted last.  ``tag`` names the load; one that is complete changes nothing.
    """
    audit = policy_audit_log(spark, root)
    if audit.holds(tag):
        return
    rows = V.checked_policy_rows(raw_delta.join(withdrawn_files(spark, root).read(), "file_name", "left_anti"))
    judged = judged_policies(spark, root).write_part(
        rows.withColumn("folder", F.when(F.size("failed_rules") == 0, VALID).otherwise(REJECTED)), tag)
    valid = valid_policies(judged)
    table = policy_layer(spark, root)
    table.merge(valid, newest_rows, tag)
    entries = change_log(spark, root).record("POLICY", valid, "policy_number", tag)
    with _CLAIM_WRITER:
        _admit_waiting_claims(spark, root, valid, tag)
    audit.write_part(A.load_audit(judged, F.col("folder") == REJECTED, entries, _inserted(entries, table, "policy_first_valid")), tag)


def load_claims(spark: SparkSession, root: str, raw_delta: DataFrame, tag: str) -> None:
    """Validate new raw claim lines against the policies known at their load.

    Valid claims are upserted into the validated claim table; malformed and
    invalid lines, including claims whose policy was not yet known, go to the
    claim quarantine.  Claims may be loaded before the policies of the same
    load time: the policy load admits them.  ``tag`` works as for ``load_policies``.
    """
    audit = claim_audit_log(spark, root)
    if audit.holds(tag):
        return
    with _CLAIM_WRITER:
        log = JudgedClaims(spark, root)
        # A retry keeps the verdicts of the first attempt, though more policies may be known by now.
        judged = log.read_part(tag) if log.holds(tag) else log.write_part(_judge_claims(spark, root, raw_delta), tag)
        valid = as_claims(judged.where(F.col("folder") == VALID))
        table = claim_layer(spark, root)
        table.merge(valid, newest_rows, tag)
        entries = change_log(spark, root).record("CLAIM", valid, "claim_id", tag)
        rejected = (F.col("folder") >= 0) | (F.col("folder") == REJECTED)
        audit.write_part(A.load_audit(judged, rejected, entries, _inserted(entries, table, "claim_first_valid")), tag)


def _judge_claims(spark: SparkSession, root: str, raw_delta: DataFrame) -> DataFrame:
    """Claim lines with their verdicts, checked against the policies that they name.

    The policy numbers are read from the lines first, on their own; that costs
    less than storing every parsed line once more.
    """
    path = run_folder(spark, "claim-lines")
    flat = V.flat_claim_lines(raw_delta)
    first = policy_layer(spark, root).read("policy_first_valid")
    V.late_policies(flat, first).write.parquet(f"{path}/late", compression=COMPRESSION)
    late = spark.read.parquet(f"{path}/late")
    if late.count() <= MOST_POLICIES_TO_SEND:
        checked = V.judge_against_late(flat, F.broadcast(late))    # whole claim lines stay where they are
    else:
        checked = V.judge_claim_lines(flat, first)
    waits = F.col("failed_rules") == F.array(F.lit("unknown_policy"))
    return checked.withColumn("folder", F.when(F.col("is_blank"), BLANK).when(F.col("is_valid"), VALID)
                              .when(waits, _waiting_folder()).otherwise(REJECTED))


def _waiting_folder() -> Column:
    return F.pmod(F.xxhash64("policy_number"), F.lit(WAITING_FOLDERS)).cast("int")


def return_to_waiting(spark: SparkSession, root: str, lines: DataFrame, tag: str) -> None:
    """Put claim ``lines`` whose policy is no longer known into the quarantine, where they wait for it."""
    rules = F.array(F.lit("unknown_policy")).cast(_RULES)
    JudgedClaims(spark, root).write_part(lines.withColumns({"failed_rules": rules, "folder": _waiting_folder()}), tag)


def _admit(spark: SparkSession, root: str, lines: DataFrame, tag: str) -> None:
    """Upsert quarantined ``lines``, a stored table, and take them out of the quarantine."""
    claims = as_claims(lines)
    claim_layer(spark, root).merge(claims, newest_rows, tag)
    change_log(spark, root).record("CLAIM", claims, "claim_id", tag)
    JudgedClaims(spark, root).resolve(lines, tag)


def _admit_waiting_claims(spark: SparkSession, root: str, policies: DataFrame, tag: str) -> None:
    """Admit waiting claims whose policy proves valid at their load, as it was only loaded after them.

    Claims older than their policy's first valid load stay.
    """
    if claim_layer(spark, root).state() is None:
        return    # no claims were loaded yet
    folders = [r[0] for r in policies.select(_waiting_folder()).distinct().collect()]
    waiting = JudgedClaims(spark, root).rejected(F.col("folder").isin(folders))
    first = policy_layer(spark, root).read("policy_first_valid").join(policies.select("policy_number").distinct(), "policy_number", "left_semi")
    lines = waiting.join(first, "policy_number").where(F.col(FIRST_POLICY_LOAD) <= F.col("load_timestamp"))
    path = run_folder(spark, "admitted")
    lines.select(*JUDGED_CLAIM_SCHEMA.fieldNames()).write.parquet(path)
    admitted = spark.read.schema(JUDGED_CLAIM_SCHEMA).parquet(path)
    if not admitted.isEmpty():
        _admit(spark, root, admitted, f"{tag}/waiting")


def resubmit_orphan_claims(spark: SparkSession, root: str) -> DataFrame:
    """Admit quarantined claims that failed only for a policy not yet known, if it is known by now.

    Of several lines of a claim the newest counts, unless the table holds the
    claim from the same or a later load.  All lines whose policy is known leave
    the quarantine.  Returns the claims that were upserted.
    """
    with _CLAIM_WRITER:
        waiting = JudgedClaims(spark, root).rejected(F.col("folder") >= 0)
        known = waiting.join(policy_layer(spark, root).read("policy_first_valid"), "policy_number", "left_semi")
        path = run_folder(spark, "resubmitted")
        known.select(*JUDGED_CLAIM_SCHEMA.fieldNames()).write.parquet(f"{path}/lines")
        lines = spark.read.schema(JUDGED_CLAIM_SCHEMA).parquet(f"{path}/lines")
        V.newer_claims(lines, claim_layer(spark, root).read("validated_claims")).write.parquet(f"{path}/claims")
        claims = spark.read.schema(CLAIM_SCHEMA).parquet(f"{path}/claims")
        tag = f"resubmitted:{path.rsplit('/', 1)[-1]}"
        claim_layer(spark, root).merge(as_claims(claims), newest_rows, tag)
        change_log(spark, root).record("CLAIM", claims, "claim_id", tag)
        JudgedClaims(spark, root).resolve(lines, tag)
        return claims


def refresh_curated(spark: SparkSession, root: str, run_ts: datetime | None = None,
                    tag: str | None = None) -> None:
    """Refresh the whole star from the validated tables and publish it; once for each ``tag``."""
    star = star_layer(spark, root)
    if tag and star.version_of(tag) is not None:
        return
    policies = policy_layer(spark, root).read("validated_policies")
    claims = claim_layer(spark, root).read("validated_claims")
    version, stored = star.next_version(), star.read_all()
    if stored is None:
        policies, claims = number_stored_rows(policies, "policy_key"), number_stored_rows(claims, "claim_fact_key")
    refresh_star(policies, claims, stored, run_ts,
                 materialize=lambda name, frame: star.write_table(name, frame, version))
    star.commit(version, tag)


def backfill(spark: SparkSession, root: str, raw_policies: DataFrame, raw_claims: DataFrame,
             run_ts: datetime | None = None) -> None:
    """Build validated tables, quarantines and star from the whole raw layer.

    Claims are checked against the first valid load of their policy, which
    equals loading policies and claims load by load in time order.
    """
    load_policies(spark, root, raw_policies, "backfill")
    load_claims(spark, root, raw_claims, "backfill")
    refresh_curated(spark, root, run_ts)
