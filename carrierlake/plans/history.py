"""How policies, claims and their amounts developed from load to load.

Earlier versions of a record are turned into changes: what a load added to the
state before it, and what it took away.  Sums of changes then give the state at
any time, so no record is copied into every month it stays in force.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrierlake.functions.measures import cents, mean_from_cents, pct_of_amounts, rounded_quotient
from carrierlake.functions.text import upper_trimmed

_AMOUNT = "decimal(22,2)"


def _month(moment: Column | str) -> Column:
    return F.trunc(moment, "month")


def premium_change_history(valid_rows: DataFrame) -> DataFrame:
    """Per policy, its first version and every later one with another premium or status, with what it was before.

    ``valid_rows`` are typed valid policy rows of all loads.  A load gives a
    policy one version: the row of the greatest file, then the highest premium.
    """
    version = F.max(F.struct("source_file", "annual_premium", upper_trimmed("policy_status").alias("policy_status"))).alias("v")
    versions = valid_rows.groupBy("policy_number", "load_timestamp").agg(version).select("policy_number", "load_timestamp", "v.*")
    loads = Window.partitionBy("policy_number").orderBy("load_timestamp")
    compared = versions.withColumns({
        "number": F.row_number().over(loads),
        "previous_premium": F.lag("annual_premium").over(loads), "previous_status": F.lag("policy_status").over(loads)})
    same = F.col("annual_premium").eqNullSafe(F.col("previous_premium")) & F.col("policy_status").eqNullSafe(F.col("previous_status"))
    return compared.where((F.col("number") == 1) | ~same).select(
        "policy_number", "load_timestamp", F.row_number().over(loads).cast("int").alias("change_number"),
        "annual_premium", "policy_status", "previous_premium", "previous_status",
        (F.col("annual_premium") - F.col("previous_premium")).cast("decimal(12,2)").alias("premium_change"))


def claim_changes(valid_rows: DataFrame) -> DataFrame:
    """``(month, incident_date, claims, incurred, paid)``: what each load month added to all claims, or took away.

    Of a claim's valid rows in one month the last one counts.  It adds the
    claim with its new values and takes away the version before it, so the
    changes up to a month sum up to the state of all claims in that month.
    Amounts are in cents.
    """
    order = ["load_timestamp", "source_file", "total_incurred", "total_paid", "incident_date"]
    versions = valid_rows.groupBy("claim_id", _month("load_timestamp").alias("month")).agg(F.max(F.struct(*order)).alias("v")).select(
        "claim_id", "month", F.struct("v.incident_date", F.lit(1).cast("long").alias("claims"), cents("v.total_incurred").alias("incurred"),
                                      cents("v.total_paid").alias("paid")).alias("new"))
    old = F.lag("new").over(Window.partitionBy("claim_id").orderBy("month"))
    undone = F.when(F.col("old").isNotNull(), F.struct(
        F.col("old.incident_date"), (-F.col("old.claims")).alias("claims"), (-F.col("old.incurred")).cast("decimal(30,0)").alias("incurred"),
        (-F.col("old.paid")).cast("decimal(30,0)").alias("paid")))
    return versions.withColumn("old", old).select(
        "month", F.explode(F.array_compact(F.array("new", undone))).alias("change")).select("month", "change.*")


def states_by_month(changes: DataFrame, group: str, months: list[date]) -> DataFrame:
    """``(group, month, claims, incurred, paid)`` in every valuation month in which the group has claims.

    ``months`` are the valuation months: calendar months, so there are few.
    """
    sums = [F.sum(c).alias(c) for c in ("claims", "incurred", "paid")]
    moved = changes.groupBy(group, "month").agg(*sums)
    nothing = [F.lit(0).cast(moved.schema[c].dataType).alias(c) for c in ("claims", "incurred", "paid")]
    every = moved.select(group).distinct().select(group, F.explode(F.lit(months).cast("array<date>")).alias("month"), *nothing)
    so_far = Window.partitionBy(group).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (moved.unionByName(every).groupBy(group, "month").agg(*sums)
            .select(group, "month", *[F.sum(c).over(so_far).alias(c) for c in ("claims", "incurred", "paid")]).where("claims > 0"))


def valuation_months(raw_claims: DataFrame) -> list[date]:
    """The calendar months with any claim load."""
    return sorted(r[0] for r in raw_claims.select(_month("load_timestamp")).distinct().collect())


def _amount(total_cents: str) -> Column:
    return (F.col(total_cents) / 100).cast(_AMOUNT)


def claim_development_by_year(valid_rows: DataFrame, months: list[date]) -> DataFrame:
    """Per accident year and valuation month, the claims known by then with their newest amounts."""
    changes = claim_changes(valid_rows).withColumn("incident_year", F.year("incident_date"))
    return states_by_month(changes, "incident_year", months).select(
        "incident_year", F.col("month").alias("valuation_month"), "claims",
        _amount("incurred").alias("total_incurred"), _amount("paid").alias("total_paid"))


def claim_reserve_estimate(valid_rows: DataFrame, months: list[date]) -> DataFrame:
    """Per accident month, what its claims cost so far and are expected to cost in the end.

    Chain ladder: from one month of age to the next, all accident months
    together grew by a factor; an accident month is expected to grow by all
    factors that still lie before it.
    """
    changes = claim_changes(valid_rows).withColumn("incident_month", _month("incident_date"))
    known = F.lit(months).cast("array<date>")
    states = states_by_month(changes, "incident_month", months)
    age = F.months_between("month", "incident_month").cast("int")
    aged = states.where("incident_month <= month").select(
        "incident_month", "month", age.alias("age"), F.col("incurred").cast("double").alias("cost"))
    following = aged.select("incident_month", (F.col("age") - 1).alias("age"), F.col("cost").alias("next_cost"))
    # A month without claims costs nothing, but its successor may; both months must be valuation months.
    pairs = (aged.join(following, ["incident_month", "age"], "full")
             .withColumn("month", F.add_months("incident_month", F.col("age")))
             .where(F.array_contains(known, F.col("month")) & F.array_contains(known, F.add_months("month", 1))))
    factors = pairs.groupBy("age").agg(F.coalesce(F.sum("next_cost"), F.lit(0.0)).alias("above"), F.coalesce(F.sum("cost"), F.lit(0.0)).alias("below"))
    factor = {r["age"]: r["above"] / r["below"] if r["below"] else 1.0 for r in factors.collect()}
    # What is still to come from each age on; there are as many ages as months.
    ahead, growth = {}, 1.0
    for a in range(max(factor, default=-1), -1, -1):
        growth *= factor.get(a, 1.0)
        ahead[a] = growth
    to_come = F.get(F.lit([ahead[a] for a in range(len(ahead))] or [1.0]), F.col("age"))
    last = states.where((F.col("month") == F.lit(max(months, default=None)).cast("date")) & (F.col("incident_month") <= F.col("month")))
    ultimate = F.col("incurred").cast("double") / 100 * F.coalesce(to_come, F.lit(1.0))
    return last.withColumn("age", age).select(
        "incident_month", "claims", _amount("incurred").alias("total_incurred"), _amount("paid").alias("total_paid"),
        ultimate.alias("expected_ultimate"), (ultimate - F.col("paid").cast("double") / 100).alias("expected_reserve"))


def loss_ratio_by_line(policies: DataFrame, claims: DataFrame, as_of: str) -> DataFrame:
    """Per policy line and calendar year, incurred claims against the premium earned before ``as_of``.

    A term is split at the turns of the year and earns 1/365 of its premium a
    day.  Earnings are summed as whole cents times days and rounded once.
    """
    end = F.lit(as_of).cast("date")
    line = upper_trimmed("policy_type").alias("policy_type")
    until = F.least("expiration_date", end)
    terms = policies.select(line, "annual_premium", "effective_date", until.alias("until")).where("effective_date < until")
    years = terms.withColumn("year", F.explode(F.sequence(F.year("effective_date"), F.year(F.date_sub("until", 1)))))
    days = F.datediff(F.least("until", F.make_date(F.col("year") + 1, F.lit(1), F.lit(1))),
                      F.greatest("effective_date", F.make_date("year", F.lit(1), F.lit(1))))
    none = F.lit(0).cast("decimal(30,0)")
    earned = years.select("policy_type", "year", (cents("annual_premium") * days).cast("decimal(30,0)").alias("cent_days"),
                          F.lit(0).cast("long").alias("claims"), none.alias("incurred"))
    incurred = claims.where(F.col("incident_date") < end).join(policies.select("policy_number", line), "policy_number").select(
        "policy_type", F.year("incident_date").alias("year"), none.alias("cent_days"), F.lit(1).cast("long").alias("claims"),
        cents("total_incurred").alias("incurred"))
    sums = [F.sum(c).cast(kind).alias(c) for c, kind in (("cent_days", "decimal(30,0)"), ("claims", "long"), ("incurred", "decimal(30,0)"))]
    total = earned.groupBy("policy_type", "year").agg(*sums).unionByName(
        incurred.groupBy("policy_type", "year").agg(*sums)).groupBy("policy_type", "year").agg(*sums)
    return total.select(
        "policy_type", "year",
        (rounded_quotient(F.col("cent_days"), F.lit(365)) / 100).cast(_AMOUNT).alias("earned_premium"),
        "claims", _amount("incurred").alias("total_incurred"),
        pct_of_amounts(F.col("incurred") * 365, "cent_days", _AMOUNT).alias("loss_ratio_pct"))


def claim_severity_by_channel(fact_claim: DataFrame) -> DataFrame:
    """Per report channel and month of first notice, closed claims and their mean severity."""
    closed = fact_claim.where(F.col("closed_claim_flag") == 1)
    return closed.groupBy("report_channel", _month("fnol_datetime").alias("fnol_month")).agg(
        F.count(F.lit(1)).alias("closed_claims"), F.sum(cents("claim_severity")).alias("total")).select(
        "report_channel", "fnol_month", "closed_claims", mean_from_cents("total", "closed_claims").alias("avg_closed_claim_severity"))


def uncovered_claims(claims: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Claims for losses that the policy did not cover, as it was known on the day of the incident.

    ``valid_rows`` are typed valid policy rows of all loads.  A version counts
    from the day of its load until the day of the next; the first one also
    stands for all days before it, when its status was not known yet.  So each
    claim meets one version of its policy, however many there are.
    """
    terms = F.max(F.struct("source_file", "expiration_date", "effective_date", upper_trimmed("policy_status").alias("policy_status")))
    versions = valid_rows.groupBy("policy_number", "load_timestamp").agg(terms.alias("terms"))
    loads = Window.partitionBy("policy_number").orderBy("load_timestamp")
    day, always = F.to_date("load_timestamp"), F.lit(None).cast("date")
    spans = versions.withColumns({"day": day, "next_day": F.lead(day).over(loads), "number": F.row_number().over(loads)})
    known = F.struct(F.col("day").alias("since"), F.col("next_day").alias("until"), F.lit(True).alias("status_known"))
    before = F.when(F.col("number") == 1, F.struct(always.alias("since"), F.col("day").alias("until"), F.lit(False).alias("status_known")))
    spans = spans.select("policy_number", "terms.*", F.explode(F.array_compact(F.array(known, before))).alias("span")).select(
        "policy_number", "effective_date", "expiration_date", "policy_status", "span.*").where("since IS NULL OR until IS NULL OR since < until")
    incident = F.col("incident_date")
    judged = claims.select("claim_id", "policy_number", "incident_date", "total_paid").join(spans, "policy_number").where(
        (F.col("since").isNull() | (F.col("since") <= incident)) & (F.col("until").isNull() | (incident < F.col("until"))))
    reason = (F.when(incident < F.col("effective_date"), "BEFORE_TERM").when(incident >= F.col("expiration_date"), "AFTER_TERM")
              .when(F.col("status_known") & ~F.col("policy_status").eqNullSafe("ACTIVE"), "NOT_ACTIVE"))
    return judged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "claim_id", "policy_number", "incident_date", "effective_date", "expiration_date", "policy_status", "reason", "total_paid")


def portfolio_movement_by_month(fact_policy: DataFrame, dim_policy: DataFrame, dim_agent: DataFrame, as_of: str) -> DataFrame:
    """Per agency region, policy line and month before ``as_of``, policies and premium in force, started and ended.

    A policy counts in the month it starts and in the month it ends; running
    sums give what is in force.  Months in which nothing moved are filled in
    from the month before them, after the policies have been summed up.
    """
    group = ["agency_region", "policy_type"]
    policies = (fact_policy.select("agent_key", "policy_key", "annual_premium", "effective_date", "expiration_date")
                .join(dim_policy.select("policy_key", "policy_type"), "policy_key")
                .join(dim_agent.select("agent_key", "agency_region"), "agent_key"))
    moves = F.array(F.struct(_month("effective_date").alias("month"), F.lit(True).alias("starts")),
                    F.struct(_month("expiration_date").alias("month"), F.lit(False).alias("starts")))
    one = {"policies": F.lit(1), "premium": F.col("annual_premium")}
    kinds = {"policies": "long", "premium": _AMOUNT}
    last = F.add_months(_month(F.lit(as_of).cast("date")), -1)
    moved = (policies.select(*group, "annual_premium", F.explode(moves).alias("move")).select(*group, "annual_premium", "move.*")
             .where(F.col("month") <= last).groupBy(*group, "month")
             .agg(*[F.sum(F.when(F.col("starts") == starts, one[what]).otherwise(0)).cast(kinds[what]).alias(f"{name}_{what}")
                    for name, starts in (("started", True), ("ended", False)) for what in one]))
    months = Window.partitionBy(*group).orderBy("month")
    so_far = months.rowsBetween(Window.unboundedPreceding, 0)
    states = moved.withColumns({
        **{f"closing_{what}": F.sum(F.col(f"started_{what}") - F.col(f"ended_{what}")).over(so_far).cast(kinds[what]) for what in one},
        "quiet_until": F.coalesce(F.add_months(F.lead("month").over(months), -1), last)})
    until = F.when(F.col("closing_policies") > 0, F.col("quiet_until")).otherwise(F.col("month"))
    filled = states.withColumn("moved", F.col("month")).withColumn("month", F.explode(F.sequence("moved", until, F.expr("INTERVAL 1 MONTH"))))
    quiet = F.col("month") > F.col("moved")
    counts = {f"{name}_{what}": F.when(quiet, F.lit(0)).otherwise(F.col(f"{name}_{what}")).cast(kinds[what])
              for what in one for name in ("started", "ended")}
    filled = filled.withColumns(counts).withColumns({
        f"opening_{what}": (F.col(f"closing_{what}") - F.col(f"started_{what}") + F.col(f"ended_{what}")).cast(kinds[what]) for what in one})
    return filled.select(*group, "month", *[f"{name}_{what}" for what in one for name in ("opening", "started", "ended", "closing")])
