"""Checks of the declared key, not-null and reference constraints.

Parquet enforces none of them, so each is measured as a count of offending
keys or rows; every check is one aggregation and the results are unioned into
one small table, always one row per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _check(name: str, offending: DataFrame) -> DataFrame:
    return offending.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(name).alias("check_name"), F.col("violations").cast("bigint")
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def missing_parent(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key has no parent row."""
    return child.join(parent.select(key), key, "left_anti")


def star_constraint_violations(policies: DataFrame, claims: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Violations of the seven constraints of the validated tables and the star."""
    fact = star["fact_policy"]
    fact_missing = (
        fact.select("customer_key", "agent_key", "policy_key")
        .join(star["dim_customer"].select("customer_key", F.lit(1).alias("_c")), "customer_key", "left")
        .join(star["dim_agent"].select("agent_key", F.lit(1).alias("_a")), "agent_key", "left")
        .join(star["dim_policy"].select("policy_key", F.lit(1).alias("_p")), "policy_key", "left")
        .where(F.col("_c").isNull() | F.col("_a").isNull() | F.col("_p").isNull())
    )
    checks = [
        _check("validated_policies_duplicate_key", duplicate_keys(policies, "policy_number")),
        _check("validated_policies_null_customer", policies.where(F.col("customer_id").isNull())),
        _check("validated_claims_duplicate_key", duplicate_keys(claims, "claim_id")),
        _check("validated_claims_orphan_policy", missing_parent(claims, policies, "policy_number")),
        _check("policies_missing_agent", policies.where(F.col("agent_id").isNull())),
        _check("fact_policy_missing_dimension", fact_missing),
        _check("fact_claim_missing_policy", star["fact_claim"].where(F.col("policy_key").isNull())),
    ]
    return reduce(DataFrame.unionByName, checks)
