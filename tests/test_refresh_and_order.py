"""Refreshed stars against rebuilt ones, claims that come before their policies, and reports after new data.

All people, policies and claims are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

from carrierlake import jobs
from carrierlake.plans import pipeline as P
from carrierlake.schemas import POLICY_FIELDS, RAW_CLAIM_SCHEMA, RAW_POLICY_SCHEMA
from carrierlake.session import run_folder
from carrierlake.sources.raw import raw_claims, raw_policies
from tests.test_golden_scenario import claim, policy


def held_by(number: str, customer: str, agent: str | None, load: int) -> tuple:
    row = dict(zip([*POLICY_FIELDS, "file_name", "load_timestamp"], policy(
        number, customer, "a@example.com", "555-0101", "Austin", "tx", "auto", "2026-01-01", "2027-01-01", "500",
        "Active", "AG1", 1)))
    row |= {"agent_id": agent, "file_name": f"p{load}.csv", "load_timestamp": datetime(2026, 2, load)}
    return tuple(row.values())


def without_keys(star: dict) -> dict:
    """Rows of the star with surrogate keys replaced by business keys."""
    customers = {r.customer_key: r.customer_id for r in star["dim_customer"].collect()}
    agents = {r.agent_key: r.agent_id for r in star["dim_agent"].collect()}
    facts = {table: sorted((r[key], customers.get(r.customer_key), agents.get(r.asDict().get("agent_key")))
                           for r in star[table].collect())
             for table, key in (("fact_policy", "policy_number"), ("fact_claim", "claim_id"))}
    return facts | {"customers": sorted(customers.values()), "agents": sorted(agents.values()),
                    "policies": sorted(r.policy_number for r in star["dim_policy"].collect())}


def test_refreshed_star_equals_a_rebuilt_one(spark):
    loads = [
        [held_by("P1", "C1", "AG1", 1), held_by("P2", "C2", "AG2", 1), held_by("P3", "C3", "AG1", 1)],
        # P2 loses its agent and P3 moves to another customer: AG2 and C3 leave.
        [held_by("P2", "C2", None, 2), held_by("P3", "C1", "AG1", 2)],
        [held_by("P4", "C3", "AG2", 3), held_by("P5", "C5", "AG5", 3)],
    ]
    claims = spark.createDataFrame([claim("K1", "P3", "C3", "Austin", "tx", "Closed", "10", 1, 1)], RAW_CLAIM_SCHEMA)
    root, landed, keys = run_folder(spark, "refreshed"), [], []
    for day, rows in enumerate(loads, 1):
        landed += rows
        P.load_policies(spark, root, spark.createDataFrame(rows, RAW_POLICY_SCHEMA), f"day {day}")
        P.load_claims(spark, root, claims, f"day {day}")
        P.refresh_curated(spark, root, datetime(2026, 3, day))
        rebuilt = run_folder(spark, "rebuilt")
        P.backfill(spark, rebuilt, spark.createDataFrame(landed, RAW_POLICY_SCHEMA), claims)
        star = P.star_layer(spark, root).read_all()
        assert without_keys(star) == without_keys(P.star_layer(spark, rebuilt).read_all())
        keys.append({r.customer_id: (r.customer_key, r.created_at) for r in star["dim_customer"].collect()}
                    | {r.agent_id: (r.agent_key, r.created_at) for r in star["dim_agent"].collect()})
    assert "C3" not in keys[1] and "AG2" not in keys[1]
    assert all(keys[2][k] == keys[0][k] for k in ("C1", "C2", "C3", "AG1", "AG2"))
    assert len({keys[2][c][0] for c in ("C1", "C2", "C3", "C5")}) == 4


def test_claims_before_their_policies_end_like_policies_first(spark, sf0001):
    policies, claims = raw_policies(spark, sf0001), raw_claims(spark, sf0001)
    usual, early = run_folder(spark, "usual"), run_folder(spark, "early")
    P.load_policies(spark, usual, policies, "policies#0")
    P.load_claims(spark, usual, claims, "claims#0")
    P.load_claims(spark, early, claims, tag="claims#0")
    assert P.claim_layer(spark, early).read("validated_claims").count() == 0
    P.load_policies(spark, early, policies, "policies#0")
    P.load_claims(spark, early, claims, tag="claims#0")     # the first micro-batch run again
    for read in (lambda root: P.claim_layer(spark, root).read("validated_claims"),
                 # A line with other faults keeps the verdict of its load, unknown policy included.
                 lambda root: P.claim_quarantine(spark, root).read().drop("failed_rules"),
                 lambda root: P.change_log(spark, root).read()):
        rows = [sorted(map(repr, read(root).collect())) for root in (usual, early)]
        assert rows[0] == rows[1] != []


def test_reports_follow_newly_landed_data(spark):
    folder = run_folder(spark, "landed")
    spark.createDataFrame([held_by("P1", "C1", "AG1", 1)], RAW_POLICY_SCHEMA).write.parquet(f"{folder}/raw_policies.parquet")
    spark.createDataFrame([], RAW_CLAIM_SCHEMA).write.parquet(f"{folder}/raw_claims.parquet")
    assert jobs.claim_matching_coverage(spark, folder).first()[0] == 1
    spark.createDataFrame([held_by("P2", "C1", "AG1", 2)], RAW_POLICY_SCHEMA).write.mode("append").parquet(
        f"{folder}/raw_policies.parquet")
    assert jobs.claim_matching_coverage(spark, folder).first()[0] == 2
