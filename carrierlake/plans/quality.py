"""Data-quality views of the landed feeds and the validated layer.

These measure what validation removes or cannot see: contact and premium
problems before the gate, disagreeing identities, claims that do not link to
their policy, and repeated records in landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrierlake.functions.measures import pct
from carrierlake.functions.parse import ntz_literal, parse_date, parse_money
from carrierlake.functions.rules import email_ok, invalid_contact, ssn_ok
from carrierlake.functions.text import digits_only, is_blank, upper_trimmed
from carrierlake.operators.latest import latest_per_key
from carrierlake.schemas import POLICY_FIELDS


def latest_raw_policies(raw: DataFrame) -> DataFrame:
    """Newest raw row per non-NULL policy_number, unvalidated."""
    rows = raw.where(F.col("policy_number").isNotNull())
    return latest_per_key(rows, ["policy_number"], ["load_timestamp", "file_name"])


def source_quality_by_agent(raw: DataFrame) -> DataFrame:
    """Agent contact quality on the newest source record of each policy."""
    latest = latest_raw_policies(raw)
    bad = (
        is_blank("email") | ~email_ok("email") | invalid_contact("email", "phone", "zip") | ~ssn_ok("ssn")
    )
    per_agent = latest.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("total_policies"),
        F.count(F.when(bad, 1)).alias("invalid_contact_policies"),
    )
    return per_agent.withColumn("invalid_contact_pct", pct("invalid_contact_policies", "total_policies"))


def source_quality_by_state(raw: DataFrame) -> DataFrame:
    """Premium and term problems per state on the newest source record of each policy."""
    latest = latest_raw_policies(raw)
    premium = parse_money("annual_premium")
    eff, exp = parse_date("effective_date"), parse_date("expiration_date")
    anomaly = F.coalesce((premium <= 0) | (premium > 100000), F.lit(True))
    bad_term = F.coalesce(eff >= exp, F.lit(True))
    per_state = latest.groupBy(upper_trimmed("state").alias("state")).agg(
        F.count(F.lit(1)).alias("total_policies"),
        F.count(F.when(anomaly, 1)).alias("premium_anomaly_count"),
        F.count(F.when(bad_term, 1)).alias("invalid_term_count"),
        F.count(F.when(anomaly | bad_term, 1)).alias("invalid_policy_count"),
    )
    return per_state.withColumn("invalid_policy_pct", pct("invalid_policy_count", "total_policies"))


def customer_identity_conflicts(policies: DataFrame) -> DataFrame:
    """Customer ids whose validated policies disagree on holder name or SSN digits.

    Distinct variants are counted by a two-level aggregation (distinct
    ``(customer, variant)`` pairs, then a count per customer), which combines
    map-side instead of collecting a set per customer.
    """
    names = policies.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()).select(
        "customer_id", F.lit("n").alias("kind"),
        F.concat_ws("\u0000", upper_trimmed("first_name"), upper_trimmed("last_name")).alias("variant"),
    )
    ssns = policies.where(F.col("ssn").isNotNull()).select(
        "customer_id", F.lit("s").alias("kind"), digits_only("ssn").alias("variant")
    ).where(F.col("variant") != "")
    variants = (
        names.unionByName(ssns).distinct()
        .groupBy("customer_id")
        .agg(
            F.count(F.when(F.col("kind") == "n", 1)).alias("name_variants"),
            F.count(F.when(F.col("kind") == "s", 1)).alias("ssn_variants"),
        )
    )
    counts = policies.groupBy("customer_id").agg(F.count(F.lit(1)).alias("policy_count"))
    return (
        variants.where((F.col("name_variants") > 1) | (F.col("ssn_variants") > 1))
        .join(counts, "customer_id")
        .select("customer_id", "policy_count", "name_variants", "ssn_variants")
    )


def claim_linkage_status(latest_claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Classify each claim's newest line by whether it links to its policy's holder."""
    holders = policies.select("policy_number", F.col("customer_id").alias("policy_customer_id"),
                              F.lit(True).alias("_known"))
    joined = latest_claims.select("claim_id", "policy_number", "customer_id").join(
        holders, "policy_number", "left"
    )
    status = (
        F.when(F.col("policy_number").isNull(), "NO_POLICY_NUMBER")
        .when(F.col("_known").isNull(), "POLICY_NOT_FOUND")
        .when(F.col("customer_id").isNull() | (F.col("customer_id") != F.col("policy_customer_id")),
              "CUSTOMER_MISMATCH")
        .otherwise("LINKED")
    )
    return joined.select("claim_id", "policy_number", "customer_id", "policy_customer_id",
                         status.alias("linkage_status"))


def source_customer_segments(raw_policies: DataFrame, flat_claims: DataFrame) -> DataFrame:
    """Customer ids seen in both feeds, only in policy files or only in claim files."""
    p = raw_policies.select("customer_id").where(F.col("customer_id").isNotNull()).distinct() \
        .withColumn("_p", F.lit(True))
    c = flat_claims.select("customer_id").where(F.col("customer_id").isNotNull()).distinct() \
        .withColumn("_c", F.lit(True))
    segment = (
        F.when(F.col("_p") & F.col("_c"), "BOTH_POLICY_AND_CLAIM")
        .when(F.col("_p"), "POLICY_ONLY").otherwise("CLAIM_ONLY")
    )
    return p.join(c, "customer_id", "full").groupBy(segment.alias("customer_segment")).agg(
        F.count(F.lit(1)).alias("customer_count")
    )


def raw_duplicate_summary(raw: DataFrame) -> DataFrame:
    """Per landed policy file: rows, repeated records, repeated keys and loads.

    Records are compared through their SHA-256 record hash (NULL-aware, see
    ``stamp_batch_hash``), so the shuffle carries 64 characters per record
    instead of all 22 fields.
    """
    from carrierlake.plans.audit import record_hash

    combos = raw.groupBy("file_name", record_hash().alias("h")).agg(F.count(F.lit(1)).alias("n"))
    per_file = combos.groupBy("file_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
    )
    keys = (
        raw.where(F.col("policy_number").isNotNull())
        .groupBy("file_name", "policy_number").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("file_name").agg(F.count(F.when(F.col("n") > 1, 1)).alias("repeated_keys"))
    )
    loads = raw.select("file_name", "load_timestamp").distinct().groupBy("file_name").agg(
        F.count(F.lit(1)).alias("load_count")
    )
    return (
        per_file.join(keys, "file_name", "left").join(loads, "file_name")
        .select("file_name", "rows", "duplicate_rows",
                F.coalesce("repeated_keys", F.lit(0)).cast("bigint").alias("repeated_keys"), "load_count")
    )


def pending_raw_changes(raw: DataFrame, after) -> DataFrame:
    """Raw rows landed strictly after ``after``, read without consuming anything."""
    return raw.where(F.col("load_timestamp") > ntz_literal(after))


def identity_tokens(policies: DataFrame) -> DataFrame:
    """``(customer_id, token)`` for every nine-digit SSN and non-empty e-mail on a policy."""
    ssn = digits_only("ssn")
    email = F.lower(F.trim("email"))
    by_ssn = policies.where(F.length(ssn) == 9).select("customer_id", F.concat(F.lit("ssn:"), ssn).alias("token"))
    by_email = policies.where(email != "").select("customer_id", F.concat(F.lit("email:"), email).alias("token"))
    return by_ssn.unionByName(by_email)


def customer_identity_clusters(policies: DataFrame, components) -> DataFrame:
    """Customer ids grouped transitively through shared SSNs or e-mails.

    ``components`` computes connected components of the customer-token graph
    (``carrierlake.operators.components.connected_components``).
    """
    comp = components(identity_tokens(policies), "customer_id", "token")
    nodes = policies.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    labeled = nodes.join(comp, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("cluster_id")
    )
    sizes = labeled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labeled.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")


def late_arriving_policies(valid_rows: DataFrame, days: int = 90) -> DataFrame:
    """Per policy load, the valid rows whose term started more than ``days`` before the load.

    Late rows change history that reports may already have shown (backdated
    policies and corrections), so as-of replays and restarts must expect them.
    ``valid_rows`` are typed valid policy rows with their ``load_timestamp``.
    """
    lag = F.datediff(F.to_date("load_timestamp"), F.col("effective_date"))
    return valid_rows.groupBy("load_timestamp").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count(F.when(lag > days, 1)).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def policy_feed_drift(raw: DataFrame) -> DataFrame:
    """Per policy load and field, missing values against all earlier loads, and values never seen before.

    Missing values are counted for all fields in one pass, so only one row per
    load is compared with those before it.  A value is new in its earliest load.
    """
    counts = raw.groupBy("load_timestamp").agg(
        F.count(F.lit(1)).alias("row_count"), *[F.count(F.when(is_blank(f), 1)).alias(f) for f in POLICY_FIELDS])
    counts = counts.unpivot(["load_timestamp", "row_count"], list(POLICY_FIELDS), "field", "missing_count")
    values = raw.select("load_timestamp", *[upper_trimmed(f).alias(f) for f in POLICY_FIELDS]).unpivot(
        "load_timestamp", list(POLICY_FIELDS), "field", "value").where("value != ''")
    new = (values.groupBy("field", "value").agg(F.min("load_timestamp").alias("load_timestamp"))
           .groupBy("load_timestamp", "field").agg(F.count(F.lit(1)).alias("new_values")))
    before = Window.partitionBy("field").orderBy("load_timestamp").rowsBetween(Window.unboundedPreceding, -1)
    compared = counts.withColumns({
        "missing_pct": pct("missing_count", "row_count"),
        "earlier_missing_pct": pct(F.sum("missing_count").over(before), F.sum("row_count").over(before))})
    return compared.join(new, ["load_timestamp", "field"], "left").select(
        "load_timestamp", "field", "row_count", "missing_count", "missing_pct", "earlier_missing_pct",
        F.coalesce("new_values", F.lit(0)).cast("long").alias("new_values"))
