"""A small two-batch scenario run through validation, the star and all reports.

Every person, address, e-mail and number here is made up for the test.  The
expected report rows were computed by hand from the rules.
"""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest

from carrierlake.plans import pipeline as P
from carrierlake.plans import reports as R
from carrierlake.schemas import POLICY_FIELDS, RAW_CLAIM_SCHEMA, RAW_POLICY_SCHEMA
from carrierlake.session import run_folder

B1 = datetime(2026, 2, 1)
B2 = datetime(2026, 2, 15)
AGENTS = {"AG1": ("Agency 1", "east"), "AG2": ("Agency 2", "west")}


def policy(pol, cus, email, phone, city, state, ptype, eff, exp, prem, status, agent, batch):
    name, region = AGENTS[agent]
    values = {
        "policy_number": pol, "customer_id": cus, "first_name": "Ann", "last_name": "Lee",
        "ssn": "900-12-3456", "email": email, "phone": phone, "address": "1 Main St", "city": city,
        "state": state, "zip": "00501", "policy_type": ptype, "effective_date": eff,
        "expiration_date": exp, "annual_premium": prem, "payment_frequency": "Monthly",
        "renewal_flag": "Y", "policy_status": status, "marital_status": "Single", "agent_id": agent,
        "agency_name": name, "agency_region": region,
    }
    ts = B1 if batch == 1 else B2
    return tuple(values[f] for f in POLICY_FIELDS) + (f"pol_{batch}.csv", ts)


POLICIES = [
    policy("POL1", "CUS1", "a@example.com", "555-0101", "Austin", "tx", "auto", "2026-01-01", "2027-01-01", "1,200.50", "Active", "AG1", 1),
    policy("POL2", "CUS1", "a@example.com", "555-0101", "Austin", "tx", "home", "2026-01-31", "2027-01-31", "800", "Active", "AG1", 1),
    policy("POL3", "CUS2", None, "555-0102", "Dallas", "TX", "auto", "2026-01-01", "2027-01-01", "150000", "Active", "AG2", 1),
    policy("POL4", "CUS2", "b@example.com", "555-0102", "Dallas", "TX", "home", "2026-02-01", "2027-02-01", "100000", "Expired", "AG1", 1),
    policy("POL5", "CUS3", "c@example.com", None, "Reno", "nv", "life", "2026-01-01", "2027-01-01", "500", "Active", "AG2", 1),
    policy("POL6", "CUS4", "not-an-email", "555-0104", "Reno", "nv", "auto", "2026-01-01", "2027-01-01", "500", "Active", "AG2", 1),
    policy("POL7", "CUS4", "d@example.com", "555-0104", "Reno", "nv", "auto", "2026-01-01", "2026-01-01", "500", "Active", "AG2", 1),
    policy("POL2", "CUS1", "a@example.com", "555-0101", "Austin", "tx", "home", "2026-01-31", "2027-01-31", "900", "Active", "AG1", 2),
    policy("POL5", "CUS3", "c@example.com", "555-0103", "Reno", "nv", "life", "2026-01-01", "2027-01-01", "0", "Active", "AG2", 2),
]


def claim(cid, pol, cus, city, state, status, incurred, paid, batch):
    doc = {
        "claim_id": cid, "policy_number": pol, "customer_id": cus,
        "address": {"city": city, "state": state, "zip": "00501"}, "claim_type": "collision",
        "incident_date": "2026-03-01", "fnol_datetime": "2026-03-02T09:30:00", "status": status,
        "report_channel": "web", "total_incurred": incurred, "total_paid": paid,
    }
    return (json.dumps(doc), f"clm_{batch}.ndjson", datetime(2026, 2, 1, 3) if batch == 1 else datetime(2026, 2, 15, 3))


CLAIMS = [
    claim("CLM1", "POL1", "CUS1", "Austin", "tx", "Closed", "1,000", 900, 1),
    claim("CLM2", "POL1", "CUS1", "Austin", "TX", "settled", "3000", "3000", 1),
    claim("CLM3", "POL3", "CUS9", "Dallas", "TX", "Paid", "5000", 0, 1),
    claim("CLM4", "POL4", "CUS2", "Dallas", "TX", "Open", "9000", 0, 2),
    claim("CLM5", "POL6", "CUS4", "Reno", "NV", "Closed", "100", "100", 2),
    claim("CLM6", "POL5", "CUS3", "Reno", "NV", "Closed", "-5", 0, 2),
]

D = Decimal
EXPECTED = {
    "agent_contact_quality": [("AG1", "Agency 1", "EAST", 3, 0, D("0.00")), ("AG2", "Agency 2", "WEST", 2, 2, D("100.00"))],
    "policy_validation_by_state": [("NV", 1, 0, 0, 0, D("0.00")), ("TX", 4, 1, 0, 1, D("25.00"))],
    "claim_matching_coverage": [(4, 2, D("50.00"))],
    "city_premium_benchmark": [
        ("NV", "Reno", D("500.00"), D("500.00"), D("0.00"), "EQUAL_STATE_AVG"),
        ("TX", "Austin", D("1050.25"), D("63025.13"), D("-61974.88"), "BELOW_STATE_AVG"),
        ("TX", "Dallas", D("125000.00"), D("63025.13"), D("61974.88"), "ABOVE_STATE_AVG"),
    ],
    "top_cities_by_severity": [("TX", "Austin", D("2000.00"), 2), ("TX", "Dallas", D("5000.00"), 1)],
    "cross_sell_by_region": [("EAST", 2, 1, D("50.00")), ("WEST", 2, 0, D("0.00"))],
    "onboarding_attachment_rate": [(3, 1, D("33.33"))],
    "customer_segments": [("BOTH_POLICY_AND_CLAIM", 2), ("POLICY_ONLY", 1)],
}


@pytest.fixture(scope="module")
def layers(spark):
    root = run_folder(spark, "golden")
    raw_p = spark.createDataFrame(POLICIES, RAW_POLICY_SCHEMA)
    raw_c = spark.createDataFrame(CLAIMS, RAW_CLAIM_SCHEMA)
    # Load batch by batch, policies before the claims of the same day.
    for ts in (B1, B2):
        P.load_policies(spark, root, raw_p.where(raw_p.load_timestamp == ts), str(ts))
        P.load_claims(spark, root, raw_c.where(raw_c.load_timestamp.cast("date") == ts.date()), str(ts))
    P.refresh_curated(spark, root, datetime(2026, 2, 16))
    return root


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report(spark, layers, name):
    star = P.star_layer(spark, layers).read_all()
    rows = sorted(tuple(r) for r in R.all_reports(star)[name].collect())
    assert rows == sorted(EXPECTED[name])


def test_validated_outcomes(spark, layers):
    pol = {r.policy_number: r for r in P.policy_layer(spark, layers).read("validated_policies").collect()}
    assert sorted(pol) == ["POL1", "POL2", "POL3", "POL4", "POL5"]
    assert pol["POL2"].annual_premium == Decimal("900.00")
    assert pol["POL5"].phone is None  # the batch-2 row has premium 0 and is rejected
    assert pol["POL1"].annual_premium == Decimal("1200.50")
    claims = sorted(r.claim_id for r in P.claim_layer(spark, layers).read("validated_claims").collect())
    assert claims == ["CLM1", "CLM2", "CLM3", "CLM4"]


def test_quarantine_rules(spark, layers):
    rejected = {(r.policy_number, r.load_timestamp): r.failed_rules
                for r in P.policy_quarantine(spark, layers).read().collect()}
    assert rejected[("POL6", B1)] == ["bad_email"]
    assert rejected[("POL7", B1)] == ["bad_term"]
    assert rejected[("POL5", B2)] == ["bad_premium"]
    claims = {r.claim_id: r.failed_rules for r in P.claim_quarantine(spark, layers).read().collect()}
    assert claims == {"CLM5": ["unknown_policy"], "CLM6": ["bad_total_incurred"]}


def test_claim_without_known_customer_has_no_key(spark, layers):
    fact = {r.claim_id: r for r in P.star_layer(spark, layers).read("fact_claim").collect()}
    assert fact["CLM3"].customer_key is None
    assert fact["CLM1"].closed_claim_flag == 1 and fact["CLM4"].closed_claim_flag == 0


def test_refresh_keeps_keys_and_replay_changes_nothing(spark, layers):
    star = P.star_layer(spark, layers)
    before = {t: sorted(tuple(r) for r in star.read(t).drop("updated_at").collect()) for t in star.schemas}
    raw_p = spark.createDataFrame(POLICIES, RAW_POLICY_SCHEMA)
    P.load_policies(spark, layers, raw_p.where(raw_p.load_timestamp == B1), "again")  # replay an old load
    P.refresh_curated(spark, layers, datetime(2026, 2, 17))
    after = {t: sorted(tuple(r) for r in star.read(t).drop("updated_at").collect()) for t in star.schemas}
    assert after == before
    keys = [r.customer_key for r in star.read("dim_customer").collect()]
    assert len(keys) == len(set(keys)) and min(keys) >= 1


def test_concurrent_cross_sell_against_pairs(spark):
    # Made-up policies of three customers, one of them in a region that is NULL.
    from carrierlake.plans.reports import concurrent_cross_sell
    from datetime import date

    fact = spark.createDataFrame([
        (1, 10, 100, date(2026, 1, 1), date(2026, 6, 1)),   # AUTO
        (1, 10, 101, date(2026, 6, 1), date(2027, 1, 1)),   # HOME starting on the AUTO end: no overlap
        (2, 10, 102, date(2026, 1, 1), date(2026, 6, 1)),   # AUTO
        (2, 10, 103, date(2025, 1, 1), date(2026, 1, 2)),   # HOME ending a day after the AUTO start
        (3, 11, 104, date(2026, 1, 1), date(2026, 3, 1)),   # AUTO, agent without a region
        (3, 11, 105, date(2026, 2, 1), date(2026, 2, 2)),   # HOME inside it
    ], "customer_key long, agent_key long, policy_key long, effective_date date, expiration_date date")
    policies = spark.createDataFrame([(100, "AUTO"), (101, "HOME"), (102, "AUTO"), (103, "HOME"), (104, "AUTO"),
                                      (105, "HOME")], "policy_key long, policy_type string")
    agents = spark.createDataFrame([(10, "EAST"), (11, None)], "agent_key long, agency_region string")
    rows = sorted((r.agency_region or "", r.total_customers, r.auto_home_cross_sell_customers)
                  for r in concurrent_cross_sell(fact, policies, agents).collect())
    assert rows == [("", 1, 1), ("EAST", 2, 1)]
