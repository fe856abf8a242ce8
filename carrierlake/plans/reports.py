"""Business reports over the curated star.

Every report aggregates the large fact first (map-side partial aggregation,
so a hot agent or customer is reduced before the shuffle) and joins small
aggregates or dimensions afterwards.  Percentages and means are exact and
rounded half away from zero (``carrierlake.functions.measures``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrierlake.functions.measures import (
    cents, diff_of_means, mean_from_cents, mean_sort_key, pct, pct_of_amounts, sign_of_diff,
)


def agent_contact_quality(fact_policy: DataFrame, dim_agent: DataFrame) -> DataFrame:
    """Per agent, the share of policies whose customer contact data is missing or blank."""
    per_agent = fact_policy.groupBy("agent_key").agg(
        F.count(F.lit(1)).alias("total_policies"),
        F.sum("invalid_contact_flag").cast("bigint").alias("invalid_policies"),
    )
    return per_agent.join(dim_agent, "agent_key").select(
        "agent_id", "agency_name", "agency_region", "total_policies", "invalid_policies",
        pct("invalid_policies", "total_policies").alias("invalid_policy_pct"),
    )


def policy_validation_by_state(fact_policy: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer state, the share of policies with a premium anomaly or an invalid term."""
    per_customer = fact_policy.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("premium_anomaly_flag").alias("anomalies"),
        F.sum("invalid_term_flag").alias("bad_terms"),
        F.sum(F.greatest("premium_anomaly_flag", "invalid_term_flag")).alias("invalid"),
    )
    by_state = (
        per_customer.join(dim_customer.select("customer_key", "state"), "customer_key")
        .groupBy("state")
        .agg(
            F.sum("n").cast("bigint").alias("total_policies"),
            F.sum("anomalies").cast("bigint").alias("premium_anomaly_count"),
            F.sum("bad_terms").cast("bigint").alias("invalid_term_count"),
            F.sum("invalid").cast("bigint").alias("invalid_policy_count"),
        )
    )
    return by_state.withColumn("invalid_policy_pct", pct("invalid_policy_count", "total_policies"))


def claim_matching_coverage(fact_policy: DataFrame, fact_claim: DataFrame) -> DataFrame:
    """One row: active policies, those with at least one claim, and the share."""
    active = fact_policy.where(F.col("active_flag") == 1).select("policy_number")
    claimed = fact_claim.select("policy_number").distinct().withColumn("_claimed", F.lit(1))
    counted = active.join(claimed, "policy_number", "left").agg(
        F.count(F.lit(1)).alias("total_active_policies"),
        F.count("_claimed").alias("active_policies_with_claim"),
    )
    return counted.withColumn(
        "matching_coverage_pct", pct("active_policies_with_claim", "total_active_policies")
    )


def city_premium_benchmark(fact_policy: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """City mean premium against its state mean (weighted by policies)."""
    per_customer = fact_policy.groupBy("customer_key").agg(
        F.sum(cents("annual_premium")).alias("s"), F.count(F.lit(1)).alias("n")
    )
    per_city = (
        per_customer.join(dim_customer.select("customer_key", "state", "city"), "customer_key")
        .where(F.col("state").isNotNull())
        .groupBy("state", "city")
        .agg(F.sum("s").alias("city_s"), F.sum("n").alias("city_n"))
    )
    state = Window.partitionBy("state")
    with_state = per_city.withColumn("state_s", F.sum("city_s").over(state)).withColumn(
        "state_n", F.sum("city_n").over(state)
    )
    city_s, city_n, state_s, state_n = (F.col(c) for c in ["city_s", "city_n", "state_s", "state_n"])
    sign = sign_of_diff(city_s, city_n, state_s, state_n)
    return with_state.select(
        "state", "city",
        mean_from_cents(city_s, city_n).alias("city_avg_premium"),
        mean_from_cents(state_s, state_n).alias("state_avg_premium"),
        diff_of_means(city_s, city_n, state_s, state_n).alias("premium_diff_from_state_avg"),
        F.when(sign > 0, "ABOVE_STATE_AVG").when(sign < 0, "BELOW_STATE_AVG")
        .otherwise("EQUAL_STATE_AVG").alias("comparison_to_state_avg"),
    )


def top_cities_by_severity(fact_claim: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` cities per state by mean severity of closed claims (claim address)."""
    closed = fact_claim.where(
        (F.col("closed_claim_flag") == 1) & F.col("state").isNotNull() & F.col("city").isNotNull()
    )
    per_city = closed.groupBy("state", "city").agg(
        F.sum(cents("claim_severity")).alias("s"), F.count(F.lit(1)).alias("n")
    )
    rank = F.row_number().over(
        Window.partitionBy("state").orderBy(F.desc(mean_sort_key("s", "n")), F.asc("city"))
    )
    return (
        per_city.withColumn("city_rank", rank)
        .where(F.col("city_rank") <= k)
        .select("state", "city", mean_from_cents("s", "n").alias("avg_closed_claim_severity"),
                F.col("city_rank").cast("int"))
    )


def _policy_region_type(fact_policy: DataFrame, dim_policy: DataFrame, dim_agent: DataFrame) -> DataFrame:
    return (
        fact_policy.select("customer_key", "agent_key", "policy_key", "effective_date", "expiration_date")
        .join(dim_agent.select("agent_key", "agency_region"), "agent_key")
        .join(dim_policy.select("policy_key", "policy_type"), "policy_key")
    )


def _share_by_region(per_customer: DataFrame) -> DataFrame:
    by_region = per_customer.groupBy("agency_region").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("both").cast("bigint").alias("auto_home_cross_sell_customers"),
    )
    return by_region.withColumn(
        "auto_home_cross_sell_pct", pct("auto_home_cross_sell_customers", "total_customers")
    )


def cross_sell_by_region(fact_policy: DataFrame, dim_policy: DataFrame, dim_agent: DataFrame) -> DataFrame:
    """Per agency region, the share of customers holding both AUTO and HOME there."""
    rows = _policy_region_type(fact_policy, dim_policy, dim_agent)
    per_customer = rows.groupBy("customer_key", "agency_region").agg(
        F.max(F.when(F.col("policy_type") == "AUTO", 1).otherwise(0)).alias("auto"),
        F.max(F.when(F.col("policy_type") == "HOME", 1).otherwise(0)).alias("home"),
    ).withColumn("both", F.col("auto") * F.col("home"))
    return _share_by_region(per_customer)


def concurrent_cross_sell(fact_policy: DataFrame, dim_policy: DataFrame, dim_agent: DataFrame) -> DataFrame:
    """Per agency region, the share of customers with an AUTO and a HOME term overlapping.

    Terms overlap when some AUTO policy A and HOME policy H satisfy
    ``A.start < H.end and H.start < A.end``.  For an AUTO term that is the
    same as: the latest end among HOME terms starting before ``A.end`` lies
    after ``A.start``.  So instead of pairing policies, HOME terms are reduced
    to one row per customer, region and start day (the latest end), a running
    maximum over earlier days is taken per customer and region, and each AUTO
    term looks up that maximum on its end day.  The running maximum works on
    distinct days, so its window holds at most one row per calendar day for a
    customer and region however many policies they hold; the reductions are
    aggregations that combine map-side.
    """
    rows = _policy_region_type(fact_policy, dim_policy, dim_agent)
    group = ["customer_key", "agency_region"]
    home_days = (
        rows.where((F.col("policy_type") == "HOME") & F.col("effective_date").isNotNull())
        .groupBy(*group, F.col("effective_date").alias("day"))
        .agg(F.max("expiration_date").alias("home_end"))
    )
    autos = rows.where((F.col("policy_type") == "AUTO") & F.col("expiration_date").isNotNull()).select(
        *group, F.col("expiration_date").alias("day"), F.col("effective_date").alias("auto_start"))
    probe_days = autos.select(*group, "day").distinct().withColumn("home_end", F.lit(None).cast("date"))
    days = home_days.unionByName(probe_days).groupBy(*group, "day").agg(F.max("home_end").alias("home_end"))
    earlier = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    reach = days.withColumn("home_end_before", F.max("home_end").over(earlier)).select(*group, "day", "home_end_before")
    on = (
        (F.col("a.customer_key") == F.col("r.customer_key"))
        & F.col("a.agency_region").eqNullSafe(F.col("r.agency_region"))
        & (F.col("a.day") == F.col("r.day"))
    )
    hits = (
        autos.alias("a").join(reach.alias("r"), on)
        .where(F.col("r.home_end_before") > F.col("a.auto_start"))
        .select("a.customer_key", "a.agency_region").distinct().withColumn("both", F.lit(1))
    )
    customers = rows.select(*group).distinct()
    # NULL regions must still match their own row, so join null-safely.
    per_customer = customers.alias("c").join(
        hits.alias("h"),
        (F.col("c.customer_key") == F.col("h.customer_key"))
        & F.col("c.agency_region").eqNullSafe(F.col("h.agency_region")),
        "left",
    ).select("c.customer_key", "c.agency_region", F.coalesce("h.both", F.lit(0)).alias("both"))
    return _share_by_region(per_customer)


def onboarding_attachment_rate(fact_policy: DataFrame, days: int = 30) -> DataFrame:
    """One row: customers, those starting another policy within ``days`` of their first."""
    first = fact_policy.groupBy("customer_key").agg(F.min("effective_date").alias("first"))
    starts = fact_policy.select("customer_key", "effective_date").join(first, "customer_key")
    attached = starts.where(
        (F.col("effective_date") > F.col("first"))
        & (F.col("effective_date") <= F.date_add("first", days))
    ).select("customer_key").distinct().withColumn("_attached", F.lit(1))
    counted = first.join(attached, "customer_key", "left").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum(F.coalesce("_attached", F.lit(0))).cast("bigint").alias(f"customers_attached_within_{days}_days"),
    )
    return counted.withColumn(
        f"attachment_rate_{days}_days_pct",
        pct(f"customers_attached_within_{days}_days", "total_customers"),
    )


def customer_segments(fact_policy: DataFrame, fact_claim: DataFrame) -> DataFrame:
    """Customers with policies and claims, only policies, or only claims."""
    p = fact_policy.select("customer_key").distinct().withColumn("_p", F.lit(True))
    c = (fact_claim.select("customer_key").where(F.col("customer_key").isNotNull())
         .distinct().withColumn("_c", F.lit(True)))
    both = p.join(c, "customer_key", "full")
    segment = (
        F.when(F.col("_p") & F.col("_c"), "BOTH_POLICY_AND_CLAIM")
        .when(F.col("_p"), "POLICY_ONLY")
        .otherwise("CLAIM_ONLY")
    )
    return both.groupBy(segment.alias("customer_segment")).agg(F.count(F.lit(1)).alias("customer_count"))


def new_customer_attachment(fact_policy: DataFrame, dim_policy: DataFrame,
                            as_of: str = "2026-07-01", days: int = 30) -> DataFrame:
    """Of customers whose first policy started in the six months up to ``as_of``,
    the share adding a different line of business within ``days``."""
    rows = fact_policy.select("customer_key", "policy_key", "effective_date").join(
        dim_policy.select("policy_key", "policy_type"), "policy_key"
    )
    as_of_date = F.lit(as_of).cast("date")
    first = (
        rows.groupBy("customer_key").agg(F.min("effective_date").alias("first"))
        .where((F.col("first") >= F.add_months(as_of_date, -6)) & (F.col("first") <= as_of_date))
    )
    with_first = rows.join(first, "customer_key")
    first_types = (
        with_first.where(F.col("effective_date") == F.col("first"))
        .select("customer_key", F.col("policy_type").alias("first_type")).distinct()
    )
    later = with_first.where(
        (F.col("effective_date") > F.col("first"))
        & (F.col("effective_date") <= F.date_add("first", days))
    ).select("customer_key", "policy_type")
    other_line = later.join(
        first_types,
        (later["customer_key"] == first_types["customer_key"])
        & later["policy_type"].eqNullSafe(first_types["first_type"]),
        "left_anti",
    ).select("customer_key").distinct().withColumn("_attached", F.lit(1))
    counted = first.join(other_line, "customer_key", "left").agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.coalesce(F.sum("_attached"), F.lit(0)).cast("bigint").alias("attached_customers"),
    )
    return counted.withColumn("attachment_pct", pct("attached_customers", "new_customers"))


def claim_payment_ratio_by_type(fact_claim: DataFrame) -> DataFrame:
    """Per claim type, closed claims, their incurred and paid totals and the paid share.

    Paid may exceed incurred, so the share can pass 100.  A NULL claim type
    forms its own row.
    """
    closed = fact_claim.where(F.col("closed_claim_flag") == 1)
    per_type = closed.groupBy("claim_type").agg(
        F.count(F.lit(1)).alias("closed_claims"),
        F.sum(cents("total_incurred")).alias("_incurred"),
        F.sum(cents("total_paid")).alias("_paid"),
    )
    return per_type.select(
        "claim_type", "closed_claims",
        (F.col("_incurred") / 100).cast("decimal(18,2)").alias("total_incurred"),
        (F.col("_paid") / 100).cast("decimal(18,2)").alias("total_paid"),
        pct_of_amounts("_paid", "_incurred").alias("paid_ratio_pct"),
    )


REPORT_NAMES = [
    "agent_contact_quality", "policy_validation_by_state", "claim_matching_coverage",
    "city_premium_benchmark", "top_cities_by_severity", "cross_sell_by_region",
    "onboarding_attachment_rate", "customer_segments",
]


def all_reports(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight standard reports over one star."""
    fp, fc = star["fact_policy"], star["fact_claim"]
    dc, da, dp = star["dim_customer"], star["dim_agent"], star["dim_policy"]
    return {
        "agent_contact_quality": agent_contact_quality(fp, da),
        "policy_validation_by_state": policy_validation_by_state(fp, dc),
        "claim_matching_coverage": claim_matching_coverage(fp, fc),
        "city_premium_benchmark": city_premium_benchmark(fp, dc),
        "top_cities_by_severity": top_cities_by_severity(fc, 5),
        "cross_sell_by_region": cross_sell_by_region(fp, dp, da),
        "onboarding_attachment_rate": onboarding_attachment_rate(fp, 30),
        "customer_segments": customer_segments(fp, fc),
    }


def compare_reports(left: dict[str, DataFrame], right: dict[str, DataFrame]) -> DataFrame:
    """``(report_name, unchanged)``: TRUE when both sides hold the same multiset of rows.

    Rows count +1 on one side and -1 on the other; equal sides cancel out.
    Each report is computed once.
    """
    rows = []
    for name in left:
        sides = left[name].withColumn("_side", F.lit(1)).unionByName(right[name].withColumn("_side", F.lit(-1)))
        surplus = sides.groupBy(*left[name].columns).agg(F.sum("_side").alias("_surplus")).where("_surplus <> 0")
        rows.append(surplus.agg((F.count(F.lit(1)) == 0).alias("unchanged")).select(F.lit(name).alias("report_name"), "unchanged"))
    return reduce(DataFrame.unionByName, rows)
