"""Plan shape of every job: no Python evaluation, no cartesian or nested-loop
joins, and scans that read only the columns a job needs."""

from __future__ import annotations

import contextlib
import io

import pytest

from carrierlake import jobs

JOBS = [
    "typed_raw_policies", "flattened_raw_claims", "validated_policies_as_of", "validated_claims_as_of",
    "stamp_batch_hash", "load_audit_policies", "load_audit_claims", "pending_raw_changes",
    "raw_duplicate_summary", "claim_file_profile", "list_pending_policy_files", "policy_file_header_check",
    "agent_contact_quality", "policy_validation_by_state", "claim_matching_coverage",
    "city_premium_benchmark", "top_cities_by_severity", "cross_sell_by_region", "onboarding_attachment_rate",
    "customer_segments", "concurrent_cross_sell", "new_customer_attachment", "approx_customers_by_region",
    "premium_quantiles_by_state", "claim_severity_quantiles_by_state", "source_quality_by_agent",
    "source_quality_by_state", "source_customer_segments", "customer_identity_conflicts",
    "claim_linkage_status", "secure_fact_policy", "secure_fact_claim", "masked_dim_customer",
    "masked_validated_policies", "access_review_by_user", "regional_agent_contact_quality",
    "masking_kpi_invariance", "constraint_violations", "resubmit_orphan_claims",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_slow_operators(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_report_scans_are_pruned(spark, sf0001):
    text = plan_text(jobs.agent_contact_quality(spark, sf0001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("annual_premium" not in s and "source_file" not in s for s in schemas)


def test_filters_reach_the_scan(spark, sf0001):
    text = plan_text(jobs.pending_raw_changes(spark, sf0001))
    assert "PushedFilters: [IsNotNull(load_timestamp), GreaterThan(load_timestamp" in text
