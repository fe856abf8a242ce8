"""The star's tables against DuckDB statements, with surrogate keys mapped back."""

from __future__ import annotations

import pytest

from carrierlake.plans import checks_sql as SQL
from carrierlake.plans import pipeline as P
from carrierlake.session import run_folder
from carrierlake.sources.raw import raw_claims, raw_policies
from tests.helpers import assert_same_rows, rows_of_spark, rows_of_sql


@pytest.fixture(scope="module")
def built(spark, sf001):
    root = run_folder(spark, "star-attributes")
    P.backfill(spark, root, raw_policies(spark, sf001), raw_claims(spark, sf001))
    return P.star_layer(spark, root).read_all()


def test_dim_customer(built, sf001):
    actual = rows_of_spark(built["dim_customer"].drop("customer_key", "created_at", "updated_at"))
    assert_same_rows(actual, rows_of_sql(sf001, SQL.DIM_CUSTOMER_ATTRIBUTES_SQL))


def test_dim_agent(built, sf001):
    actual = rows_of_spark(built["dim_agent"].drop("agent_key", "created_at", "updated_at"))
    assert_same_rows(actual, rows_of_sql(sf001, SQL.DIM_AGENT_ATTRIBUTES_SQL))


def test_dim_policy(built, sf001):
    actual = rows_of_spark(built["dim_policy"].drop("policy_key", "created_at", "updated_at"))
    assert_same_rows(actual, rows_of_sql(sf001, SQL.DIM_POLICY_ATTRIBUTES_SQL))


def test_fact_policy(built, sf001):
    fact = (built["fact_policy"]
            .join(built["dim_customer"].select("customer_key", "customer_id"), "customer_key")
            .join(built["dim_agent"].select("agent_key", "agent_id"), "agent_key")
            .select("policy_number", "customer_id", "agent_id", "annual_premium", "effective_date",
                    "expiration_date", "active_flag", "invalid_contact_flag", "premium_anomaly_flag",
                    "invalid_term_flag"))
    assert_same_rows(rows_of_spark(fact), rows_of_sql(sf001, SQL.FACT_POLICY_ATTRIBUTES_SQL))
    keys = [r.policy_fact_key for r in built["fact_policy"].select("policy_fact_key").collect()]
    assert len(keys) == len(set(keys)) and min(keys) >= 1


def test_fact_claim(built, sf001):
    fact = (built["fact_claim"]
            .join(built["dim_customer"].select("customer_key", "customer_id"), "customer_key", "left")
            .select("claim_id", "policy_number", "customer_id", "claim_type", "incident_date", "fnol_datetime",
                    "claim_status", "report_channel", "city", "state", "zip", "total_incurred", "total_paid",
                    "claim_severity", "closed_claim_flag", "source_file", "load_timestamp"))
    assert_same_rows(rows_of_spark(fact), rows_of_sql(sf001, SQL.FACT_CLAIM_ATTRIBUTES_SQL))
    assert built["fact_claim"].where("policy_key IS NULL").count() == 0
