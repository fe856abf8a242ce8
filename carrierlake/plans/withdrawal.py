"""Withdrawal of a policy file that should never have been delivered.

Only the policies with a valid row in the file, and the claims that name them,
are looked at again: their newest remaining valid row comes back, from the rows
that earlier loads judged, and those without one leave the tables.  The file's
name is noted first, so later loads leave its rows out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierlake.plans import pipeline as P
from carrierlake.session import run_folder
from carrierlake.sources.ranges import RangedTable


def _replace(table: RangedTable, keys: DataFrame, remaining: DataFrame, tag: str, feed: str) -> DataFrame:
    """Put the newest of the ``remaining`` rows in place of the stored rows of ``keys``; returns what changed."""
    key = table.key
    lineage = [key, "source_file", "load_timestamp"]
    before = table.read().join(keys, key, "left_semi").select(*lineage)

    def combine(stored: DataFrame | None, touched: DataFrame, place: dict[str, Column]) -> DataFrame:
        newest = P.newest_rows(None, remaining, place)
        if stored is None:
            return newest
        return stored.join(touched, key, "left_anti").withColumns(place).unionByName(newest).repartition("slice")

    table.merge(keys, combine, tag)
    after = table.read().join(keys, key, "left_semi").select(key, F.struct("source_file", "load_timestamp").alias("now"))
    changed = before.join(after, key, "left").where(~F.struct("source_file", "load_timestamp").eqNullSafe(F.col("now")))
    return changed.select(
        F.lit(feed).alias("feed"), F.col(key).alias("business_key"),
        F.when(F.col("now").isNull(), "REMOVED").otherwise("RESTORED").alias("outcome"), "now.source_file", "now.load_timestamp")


def withdraw_policy_file(spark: SparkSession, root: str, file_name: str) -> DataFrame:
    """Make the validated tables as if ``file_name`` had never been loaded, in whatever load it came.

    Returns ``(feed, business_key, outcome, source_file, load_timestamp)`` for
    every policy and claim that changed: RESTORED with the lineage of the row
    that stands now, or REMOVED.  A file that was never loaded changes nothing,
    and neither does a second withdrawal.  Refresh the star afterwards.
    """
    tag, work = f"withdrawn:{file_name}", run_folder(spark, "withdrawal")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    gone = P.withdrawn_files(spark, root)
    gone.write_part(spark.createDataFrame([(file_name,)], P.WITHDRAWN_SCHEMA), tag)
    policies = P.valid_policies(P.judged_policies(spark, root).read())
    touched = stored(policies.where(F.col("source_file") == file_name).select("policy_number").distinct(), "policies")
    remaining = policies.join(touched, "policy_number", "left_semi").join(
        gone.read().toDF("source_file"), "source_file", "left_anti").select(policies.columns)
    policy_table = P.policy_layer(spark, root)
    changed = _replace(policy_table, touched, remaining, tag, "POLICY")

    # Claims stand while their policy was valid at their load; of those that name a touched policy, find out again.
    lines = P.JudgedClaims(spark, root).read().where((F.col("folder") == P.VALID) | (F.col("folder") >= 0))
    claims = stored(lines.join(touched, "policy_number", "left_semi").select("claim_id").distinct(), "claims")
    first = policy_table.read("policy_first_valid")
    again = stored(lines.join(claims, "claim_id", "left_semi").join(first, "policy_number", "left")
                   .withColumn("known", F.coalesce(F.col(P.FIRST_POLICY_LOAD) <= F.col("load_timestamp"), F.lit(False))), "lines")
    changed_claims = _replace(P.claim_layer(spark, root), claims, P.as_claims(again.where("known")), tag, "CLAIM")
    P.return_to_waiting(spark, root, again.where((F.col("folder") == P.VALID) & ~F.col("known")), tag)
    return changed.unionByName(changed_claims)
