"""Role matrix, masks and the access review against per-reader brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carrierlake import jobs
from carrierlake.functions.masks import mask_phone, mask_ssn
from carrierlake.plans import governance as G
from carrierlake.plans import reports as R


def test_ssn_and_phone_masks(spark):
    # Made-up identifiers.
    rows = spark.createDataFrame([("900-12-3456",), ("12",), ("---",), (None,)], "v string")
    out = [tuple(r) for r in rows.select(mask_ssn("v"), mask_phone("v")).collect()]
    assert out == [("XXX-XX-3456", "***-***-3456"), ("XXX-XX-12", "***-***-12"), ("XXX-XX-", "***-***-"),
                   (None, None)]


@pytest.fixture(scope="module")
def star(spark, sf001):
    return jobs.star(spark, sf001)


def _brute_visible(spark, folder, star, user):
    grants = jobs.read_table(spark, folder, "role_grants").collect()
    regions = jobs.read_table(spark, folder, "user_regions").collect()
    roles = {g.role_name for g in grants if g.user_name.lower() == user.lower()}
    agents = {r.agent_key: r.agency_region for r in star["dim_agent"].collect()}
    facts = star["fact_policy"].select("policy_number", "agent_key").collect()
    if roles & {"R_ADMIN", "R_ANALYTICS"}:
        return {f.policy_number for f in facts}
    if "R_REGIONAL_ANALYST" not in roles:
        return set()
    mine = {r.agency_region.upper() for r in regions
            if r.user_name.lower() == user.lower() and r.agency_region is not None}
    return {f.policy_number for f in facts if agents[f.agent_key] is not None and agents[f.agent_key].upper() in mine}


@pytest.mark.parametrize("user", ["ra_multi_900", "RA_EAST_000", "analyst_north_201", "ra_nullregion_901",
                                  "ra_nomap_950", "guest_951", "analytics_user_1", "nobody"])
def test_secure_fact_policy_matches_brute_force(spark, sf001, star, user):
    got = [r.policy_number for r in jobs.secure_fact_policy(spark, sf001, user).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _brute_visible(spark, sf001, star, user)


def test_access_review_matches_secure_views(spark, sf001):
    review = {r.user_name: r for r in jobs.access_review_by_user(spark, sf001).collect()}
    for user in ["ra_multi_900", "ra_north_200", "admin_user_0", "guest_951", "reg_west_702"]:
        row = review[user.lower()]
        assert row.visible_policies == jobs.secure_fact_policy(spark, sf001, user).count()
        assert row.visible_claims == jobs.secure_fact_claim(spark, sf001, user).count()
        assert row.roles == sorted(row.roles) and row.regions == sorted(row.regions)


def test_masking_keeps_reports(spark, sf001):
    rows = jobs.masking_kpi_invariance(spark, sf001).collect()
    assert sorted(r.report_name for r in rows) == sorted(R.REPORT_NAMES)
    assert all(r.unchanged for r in rows)


def test_admin_sees_unmasked(spark, sf001, star):
    plain = star["dim_customer"].orderBy("customer_id").limit(20).collect()
    masked = G.masked_customers(star["dim_customer"], {"R_ADMIN"}).orderBy("customer_id").limit(20).collect()
    assert plain == masked
    other = G.masked_customers(star["dim_customer"], {"R_ANALYTICS"}).where(F.col("email").isNotNull()).first()
    assert other.email == "***MASKED***"


def test_regional_quality_restricts_rows(spark, sf001):
    full = jobs.regional_agent_contact_quality(spark, sf001, "admin_user_0")
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, jobs.agent_contact_quality(spark, sf001).collect()))
    assert jobs.regional_agent_contact_quality(spark, sf001, "guest_951").count() == 0
