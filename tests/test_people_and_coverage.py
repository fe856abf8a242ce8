"""Merged customers, repeated losses, uncovered claims, portfolio and feed changes against rows worked out by hand.

All people, policies and claims are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal as D

from carrierlake import jobs
from carrierlake.plans import history as H
from carrierlake.plans import people
from carrierlake.schemas import CLAIM_SCHEMA, VALIDATED_POLICY_SCHEMA


def table(spark, schema, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def clusters(spark, pairs: dict[str, str]):
    return spark.createDataFrame(list(pairs.items()), "customer_id string, cluster_id string")


def test_a_person_gets_the_newest_usable_contact_data(spark):
    def policy(number: str, customer: str, day: int, **fields) -> dict:
        return {"policy_number": number, "customer_id": customer, "load_timestamp": datetime(2026, 1, day), **fields}

    home = {"address": " 1 Elm St", "city": "Troy ", "state": "ny", "zip": "12180"}
    policies = table(spark, VALIDATED_POLICY_SCHEMA, [
        policy("P1", "c2", 1, first_name="Ann", last_name="Lee", ssn="900-00-0001", email="old@example.com", **home),
        policy("P2", "c1", 2, first_name="Anna", last_name=" ", ssn="900-00", email=" ", phone="(555) 010", address="2 Oak St", city="Troy", state="NY"),
        policy("P3", "c1", 2, email="New@Example.com ", phone="n/a"),       # same load: the greater number is newer
        policy("P4", "c9", 1, first_name="Bo"),
    ])
    claims = table(spark, CLAIM_SCHEMA, [{"claim_id": k, "customer_id": c} for k, c in (("K1", "c1"), ("K2", "c2"), ("K3", "c2"), ("K4", "c3"))])
    found = people.merge_customer_records(policies, claims, clusters(spark, {"c1": "c1", "c2": "c1", "c9": "c9"}))
    assert found.columns == ["cluster_id", "customer_ids", "first_name", "last_name", "ssn", "email", "phone", "address", "city", "state", "zip",
                             "policies", "claims"]
    assert sorted(map(tuple, found.collect())) == [
        ("c1", ["c1", "c2"], "Ann", "Lee", "900-00-0001", "new@example.com", "555010", "1 Elm St", "Troy", "NY", "12180", 3, 3),
        ("c9", ["c9"], *[None] * 9, 1, 0)]


def test_merged_customers_keep_every_policy(spark, sf001):
    policies, claims = jobs.validated_tables(spark, sf001)
    merged = jobs.merge_customer_records(spark, sf001).collect()
    ids = [c for r in merged for c in r.customer_ids]
    assert sorted(ids) == sorted(r[0] for r in policies.select("customer_id").distinct().collect())
    assert sum(r.policies for r in merged) == policies.count()
    assert sum(r.claims for r in merged) == claims.join(policies.select("customer_id").distinct(), "customer_id").count()


def repeated_pairs(claims, person: dict[str, str], days: int) -> list[tuple]:
    """All pairs compared one by one."""
    found = []
    for a in claims:
        for b in claims:
            same = a.claim_type and b.claim_type and a.claim_type.strip(" ").upper() == b.claim_type.strip(" ").upper()
            who = person.get(a.customer_id, a.customer_id)
            apart = abs((a.incident_date - b.incident_date).days)
            if a.claim_id < b.claim_id and same and who == person.get(b.customer_id, b.customer_id) and apart <= days:
                found.append((a.claim_id, b.claim_id, who, apart, a.policy_number == b.policy_number, a.total_paid + b.total_paid))
    return sorted(found)


def test_repeated_losses_match_comparing_all_pairs(spark):
    kinds = ["AUTO", " auto ", "HOME", None]
    rows = table(spark, CLAIM_SCHEMA, [
        {"claim_id": f"K{i * 37 % 101:03}", "customer_id": f"c{i % 4}", "policy_number": f"P{i % 3}", "claim_type": kinds[i * 7 % 4 if i % 5 else 0],
         "incident_date": date(1969, 12, 20) + timedelta(days=i * 13 % 29), "total_paid": D(i)} for i in range(101)])
    person = {"c0": "c0", "c1": "c0", "c2": "c2"}      # c3 has no policy, so it is in no cluster
    for days in (0, 3):
        found = people.repeated_loss_claims(rows, clusters(spark, person), days)
        expected = repeated_pairs(rows.collect(), person, days)
        assert expected and sorted(map(tuple, found.collect())) == expected


def test_claims_are_judged_by_the_policy_as_known_that_day(spark):
    def version(number: str, load: datetime, start: date, end: date, status: str | None) -> dict:
        return {"policy_number": number, "load_timestamp": load, "effective_date": start, "expiration_date": end, "policy_status": status, "source_file": "a"}

    def claim(number: str, policy: str, day: date) -> dict:
        return {"claim_id": number, "policy_number": policy, "incident_date": day, "total_paid": D(1)}

    year = date(2026, 1, 1), date(2027, 1, 1)
    policies = table(spark, VALIDATED_POLICY_SCHEMA, [
        version("P1", datetime(2026, 2, 1, 9), *year, "lapsed"),
        version("P1", datetime(2026, 2, 1, 18), *year, " active"),        # a second load on the first day
        version("P1", datetime(2026, 3, 1), *year, None),
        version("P1", datetime(2026, 4, 1), date(2026, 4, 10), date(2026, 5, 1), "ACTIVE"),
    ])
    claims = table(spark, CLAIM_SCHEMA, [
        claim("K1", "P1", date(2026, 1, 15)),      # before any load: the status is not held against it
        claim("K2", "P1", date(2025, 12, 31)), claim("K3", "P1", date(2026, 2, 1)), claim("K4", "P1", date(2026, 3, 1)),
        claim("K5", "P1", date(2026, 4, 9)), claim("K6", "P1", date(2026, 4, 10)), claim("K7", "P1", date(2026, 5, 1)),
    ])
    found = {r.claim_id: (r.reason, r.policy_status) for r in H.uncovered_claims(claims, policies).collect()}
    assert found == {"K2": ("BEFORE_TERM", "LAPSED"), "K4": ("NOT_ACTIVE", None), "K5": ("BEFORE_TERM", "ACTIVE"), "K7": ("AFTER_TERM", "ACTIVE")}


def test_quiet_months_keep_their_policies(spark):
    facts = spark.createDataFrame(
        [(1, 1, D("10.00"), date(2026, 1, 31), date(2026, 4, 1)), (1, 2, D("5.00"), date(2026, 1, 1), date(2026, 1, 2)),
         (1, 3, D("7.00"), date(2026, 6, 1), date(2027, 6, 1)), (1, 4, D("9.00"), date(2026, 7, 1), date(2027, 7, 1))],
        "agent_key long, policy_key long, annual_premium decimal(12,2), effective_date date, expiration_date date")
    lines = spark.createDataFrame([(k, None) for k in (1, 2, 3, 4)], "policy_key long, policy_type string")
    agents = spark.createDataFrame([(1, "WEST")], "agent_key long, agency_region string")
    found = sorted(tuple(r)[2:] for r in H.portfolio_movement_by_month(facts, lines, agents, "2026-07-31").collect())
    assert found == [
        (date(2026, 1, 1), 0, 2, 1, 1, D(0), D(15), D(5), D(10)), (date(2026, 2, 1), 1, 0, 0, 1, D(10), D(0), D(0), D(10)),
        (date(2026, 3, 1), 1, 0, 0, 1, D(10), D(0), D(0), D(10)), (date(2026, 4, 1), 1, 0, 1, 0, D(10), D(0), D(10), D(0)),
        (date(2026, 6, 1), 0, 1, 0, 1, D(0), D(7), D(0), D(7))]
