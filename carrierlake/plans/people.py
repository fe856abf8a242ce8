"""People behind customer ids: one record per person, and losses claimed twice.

``clusters`` holds ``(customer_id, cluster_id)``: ids with one cluster id are
taken for one person (``quality.customer_identity_clusters``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrierlake.functions.text import digits_only, upper_trimmed
from carrierlake.plans.curated import contact_fields

# Contact fields that are only taken together, so that no name or address is put together from two.
_TOGETHER = {
    "name": ["first_name", "last_name"], "ssn": ["ssn"], "email": ["email"], "phone": ["phone"],
    "place": ["address", "city", "state", "zip"],
}


def _newest_usable(fields: list[str], usable: Column) -> Column:
    """The ``fields`` of the newest policy on which they are usable; combines before the shuffle."""
    return F.max(F.when(usable, F.struct("load_timestamp", "policy_number", *fields)))


def merge_customer_records(policies: DataFrame, claims: DataFrame, clusters: DataFrame) -> DataFrame:
    """One record per person: all customer ids, the newest usable contact data, and counts of policies and claims.

    A value is usable when it is not empty, an SSN when it has nine digits.
    Names need both parts and addresses all four.
    """
    person = clusters.select("customer_id", "cluster_id")
    rows = policies.select("customer_id", "load_timestamp", "policy_number", *contact_fields()).join(person, "customer_id")
    usable = {group: F.lit(True) for group in _TOGETHER}
    for group, fields in _TOGETHER.items():
        for field in fields:
            usable[group] &= F.col(field) != ""
    usable["ssn"] = F.length(digits_only("ssn")) == 9
    records = rows.groupBy("cluster_id").agg(
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"), F.count(F.lit(1)).alias("policies"),
        *[_newest_usable(fields, usable[group]).alias(group) for group, fields in _TOGETHER.items()])
    claimed = (claims.groupBy("customer_id").agg(F.count(F.lit(1)).alias("claims")).join(person, "customer_id")
               .groupBy("cluster_id").agg(F.sum("claims").alias("claims")))
    return records.join(claimed, "cluster_id", "left").select(
        "cluster_id", "customer_ids",
        *[F.col(f"{group}.{field}").alias(field) for group, fields in _TOGETHER.items() for field in fields],
        "policies", F.coalesce("claims", F.lit(0)).cast("long").alias("claims"))


def repeated_loss_claims(claims: DataFrame, clusters: DataFrame, days: int = 3) -> DataFrame:
    """Pairs of claims of one person and type whose incidents lie at most ``days`` apart.

    Time is cut into bands one day longer than ``days``, so the later claim of a
    pair lies in the band of the earlier one or in the next.  Claims are joined
    by person, type and band: a person's claims of other years are never compared.
    """
    person = clusters.select("customer_id", "cluster_id")
    band = F.floor(F.datediff("incident_date", F.lit("1970-01-01").cast("date")) / F.lit(days + 1))
    rows = claims.join(person, "customer_id", "left").select(
        F.coalesce("cluster_id", "customer_id").alias("person_id"), upper_trimmed("claim_type").alias("claim_type"), band.alias("band"),
        F.struct("incident_date", "claim_id", "policy_number", "total_paid").alias("claim")).where(F.col("claim_type").isNotNull())
    earlier = rows.withColumn("band", F.explode(F.array("band", F.col("band") + 1))).withColumnRenamed("claim", "earlier")
    later = rows.withColumnRenamed("claim", "later")
    apart = F.datediff("later.incident_date", "earlier.incident_date")
    pairs = earlier.join(later, ["person_id", "claim_type", "band"]).where(
        (F.struct("earlier.incident_date", "earlier.claim_id") < F.struct("later.incident_date", "later.claim_id")) & (apart <= days))
    return pairs.select(
        F.least("earlier.claim_id", "later.claim_id").alias("claim_id"), F.greatest("earlier.claim_id", "later.claim_id").alias("other_claim_id"),
        "person_id", apart.alias("days_apart"),
        F.coalesce(F.col("earlier.policy_number") == F.col("later.policy_number"), F.lit(False)).alias("same_policy"),
        (F.col("earlier.total_paid") + F.col("later.total_paid")).cast("decimal(13,2)").alias("total_paid"))
