"""Results stay exact when one customer and one agent hold a third of all rows.

The hot tables are derived from the landed sf0.01 tables; adaptive skew-join
thresholds are lowered so that skewed partitions really are split.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carrierlake import jobs
from carrierlake.plans.checks_sql import ORACLE_SQL
from carrierlake.session import run_folder
from tests.helpers import assert_same_rows, rows_of_spark, rows_of_sql

HOT = ["load_validated_claims", "agent_contact_quality", "policy_validation_by_state", "cross_sell_by_region",
       "concurrent_cross_sell", "onboarding_attachment_rate", "customer_segments", "customer_identity_conflicts",
       "source_quality_by_agent", "claim_linkage_status"]
SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def hot_folder(spark, sf001):
    folder = run_folder(spark, "hot-tables")
    hot = F.abs(F.hash("policy_number")) % 3 == 0
    policies = spark.read.parquet(f"{sf001}/raw_policies.parquet")
    policies.withColumn("customer_id", F.when(hot, F.lit("CUS_HOT")).otherwise(F.col("customer_id"))) \
        .withColumn("agent_id", F.when(hot, F.lit("AG_HOT")).otherwise(F.col("agent_id"))) \
        .write.parquet(f"{folder}/raw_policies.parquet")
    spark.read.parquet(f"{sf001}/raw_claims.parquet").write.parquet(f"{folder}/raw_claims.parquet")
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield folder
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", HOT)
def test_hot_keys(spark, hot_folder, name):
    actual = rows_of_spark(getattr(jobs, name)(spark, hot_folder))
    assert_same_rows(actual, rows_of_sql(hot_folder, ORACLE_SQL[name]))
