"""Incremental runs over a lasting deployment: new files in, all layers brought up to date.

A run first lands the files in the raw layer, then loads every landed batch
that the validated tables have not had, policies before claims, and refreshes
the star if they changed.  Each step sees what is done already, so a run that
failed is repeated by running it again, and a run without new files changes
nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierlake.plans import pipeline as P
from carrierlake.schemas import STAR_TABLES
from carrierlake.sources.raw_layer import raw_claim_layer, raw_policy_layer


def land_tables(spark: SparkSession, root: str, raw_policies: DataFrame, raw_claims: DataFrame, batch: str = "backfill") -> None:
    """Append raw rows that were landed elsewhere, with their lineage, as one batch of each feed."""
    raw_policy_layer(spark, root).append(raw_policies, batch)
    raw_claim_layer(spark, root).append(raw_claims, batch)


def load_landed(spark: SparkSession, root: str, run_ts: datetime | None = None) -> None:
    """Load every landed batch that is not loaded yet, then refresh the star if a validated table changed."""
    feeds = ((raw_policy_layer(spark, root), P.policy_audit_log(spark, root), P.load_policies),
             (raw_claim_layer(spark, root), P.claim_audit_log(spark, root), P.load_claims))
    for raw, audit, load in feeds:
        for batch in raw.batches():
            if not audit.holds(batch):
                load(spark, root, raw.read_batch(batch), batch)
    versions = [table.current_version() for table in (P.policy_layer(spark, root), P.claim_layer(spark, root))]
    P.refresh_curated(spark, root, run_ts, tag=f"validated:{versions}")


def row_counts(spark: SparkSession, root: str) -> dict[str, int]:
    """Rows of the raw layer, the validated tables, both quarantines and the star."""
    star = P.star_layer(spark, root)
    tables = {
        "raw_policies": raw_policy_layer(spark, root).read(),
        "raw_claims": raw_claim_layer(spark, root).read(),
        "validated_policies": P.policy_layer(spark, root).read(),
        "validated_claims": P.claim_layer(spark, root).read(),
        "rejected_policy_rows": P.policy_quarantine(spark, root).read(),
        "rejected_claim_rows": P.claim_quarantine(spark, root).read(),
        **{t: star.read(t) for t in STAR_TABLES},
    }
    return {name: table.count() for name, table in tables.items()}


def load_files(spark: SparkSession, root: str, policy_files: DataFrame, claim_files: DataFrame, load_time: datetime) -> DataFrame:
    """Take pending files into all layers of ``root``; returns each table's growth.

    ``(table_name, rows_before, rows_after, keys_updated)``: the last counts the
    stored policies and claims that have a valid row in this load, and is NULL
    for the other tables.
    """
    before = row_counts(spark, root)
    raw_policy_layer(spark, root).ingest(policy_files, load_time)
    raw_claim_layer(spark, root).ingest(claim_files, load_time)
    load_landed(spark, root, load_time)
    after = row_counts(spark, root)
    updated = {}
    for table, audit in (("validated_policies", P.policy_audit_log), ("validated_claims", P.claim_audit_log)):
        this_load = audit(spark, root).read().where(F.col("load_timestamp") == F.lit(str(load_time)).cast("timestamp_ntz"))
        updated[table] = this_load.agg(F.coalesce(F.sum("keys_updated"), F.lit(0))).first()[0]
    return spark.createDataFrame([(t, before[t], after[t], updated.get(t)) for t in before],
                                 "table_name string, rows_before bigint, rows_after bigint, keys_updated bigint")
