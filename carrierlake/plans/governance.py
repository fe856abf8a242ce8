"""Role-aware masking and regional row filtering of curated data.

A reader is identified by a user name; the reader's roles come from the role
grants (user names compare ignoring letter case, role names exactly) and the
regions from the user-region map.  Administrators see everything unmasked;
administrators and analysts see all rows; regional analysts see the rows of
their mapped agency regions; anyone else sees no rows.

These shape what a reader is given; they are not a security boundary for
someone who can read the underlying files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierlake.functions.masks import mask_address, mask_email, mask_phone, mask_ssn

ADMIN = "R_ADMIN"
ANALYTICS = "R_ANALYTICS"
REGIONAL = "R_REGIONAL_ANALYST"
FULL_ACCESS = (ADMIN, ANALYTICS)


def reader_roles(role_grants: DataFrame, user: str) -> set[str]:
    """The distinct roles granted to ``user``; a handful of names per reader."""
    rows = (
        role_grants.where(F.lower("user_name") == F.lower(F.lit(user)))
        .select("role_name").distinct().collect()
    )
    return {r[0] for r in rows}


def reader_regions(user_regions: DataFrame, user: str) -> DataFrame:
    """Upper-cased, untrimmed regions mapped to ``user``; NULL regions match nothing."""
    return (
        user_regions.where((F.lower("user_name") == F.lower(F.lit(user))) & F.col("agency_region").isNotNull())
        .select(F.upper("agency_region").alias("agency_region")).distinct()
    )


def secure_fact_policy(fact_policy: DataFrame, dim_agent: DataFrame, user_regions: DataFrame,
                       roles: set[str], user: str) -> DataFrame:
    """The policy fact rows visible to ``user`` holding ``roles``."""
    if roles & set(FULL_ACCESS):
        return fact_policy
    if REGIONAL not in roles:
        return fact_policy.where(F.lit(False))
    agents = dim_agent.join(reader_regions(user_regions, user), "agency_region", "left_semi")
    return fact_policy.join(agents.select("agent_key"), "agent_key", "left_semi").select(*fact_policy.columns)


def secure_fact_claim(fact_claim: DataFrame, visible_policies: DataFrame, roles: set[str]) -> DataFrame:
    """The claim fact rows whose policy is visible to the reader."""
    if roles & set(FULL_ACCESS):
        return fact_claim
    return fact_claim.join(visible_policies.select("policy_number"), "policy_number", "left_semi") \
        .select(*fact_claim.columns)


def masked_customers(dim_customer: DataFrame, roles: set[str]) -> DataFrame:
    """The customer dimension with SSN, e-mail, address and phone masked for non-administrators."""
    if ADMIN in roles:
        return dim_customer
    return dim_customer.withColumns({
        "ssn": mask_ssn("ssn"), "email": mask_email("email"),
        "address": mask_address("address"), "phone": mask_phone("phone"),
    })


def masked_policies(policies: DataFrame, roles: set[str]) -> DataFrame:
    """Validated policies with SSN, e-mail and address masked for non-administrators."""
    if ADMIN in roles:
        return policies
    return policies.withColumns({
        "ssn": mask_ssn("ssn"), "email": mask_email("email"), "address": mask_address("address"),
    })


def access_review(role_grants: DataFrame, user_regions: DataFrame, fact_policy: DataFrame,
                  dim_agent: DataFrame, fact_claim: DataFrame) -> DataFrame:
    """Per known reader: roles, mapped regions, and how many policies and claims they see.

    Computed for all readers at once: visible counts per agency region are
    aggregated from the facts once, and each reader's grants (one "all rows"
    grant for full-access roles, else one grant per mapped region for
    regional analysts) are joined to those counts.
    """
    grants = role_grants.select(F.lower("user_name").alias("user_name"), "role_name")
    mapped = user_regions.select(F.lower("user_name").alias("user_name"), "agency_region")
    users = grants.select("user_name").unionByName(mapped.select("user_name")).distinct()

    roles = grants.groupBy("user_name").agg(
        F.array_sort(F.collect_set("role_name")).alias("roles"),
        F.max(F.col("role_name").isin(*FULL_ACCESS)).alias("full"),
        F.max(F.col("role_name") == REGIONAL).alias("regional"),
    )
    regions = (
        mapped.where(F.col("agency_region").isNotNull())
        .select("user_name", F.upper("agency_region").alias("agency_region")).distinct()
    )
    region_lists = regions.groupBy("user_name").agg(F.array_sort(F.collect_list("agency_region")).alias("regions"))

    policy_region = fact_policy.select("policy_number", "agent_key").join(
        dim_agent.select("agent_key", "agency_region"), "agent_key"
    )
    policies_per_region = policy_region.groupBy("agency_region").agg(F.count(F.lit(1)).alias("policies"))
    claims_per_region = (
        fact_claim.select("policy_number")
        .join(policy_region.select("policy_number", "agency_region"), "policy_number")
        .groupBy("agency_region").agg(F.count(F.lit(1)).alias("claims"))
    )
    per_region = policies_per_region.join(claims_per_region, "agency_region", "left").fillna(0, ["claims"])
    totals = (
        fact_policy.select(F.lit(1).alias("p"), F.lit(0).alias("c"))
        .unionByName(fact_claim.select(F.lit(0).alias("p"), F.lit(1).alias("c")))
        .agg(F.sum("p").alias("policies"), F.sum("c").alias("claims"))
        .select(F.lit(True).alias("all_rows"), F.lit(None).cast("string").alias("agency_region"),
                F.coalesce("policies", F.lit(0)).alias("policies"), F.coalesce("claims", F.lit(0)).alias("claims"))
    )
    visible_counts = per_region.select(F.lit(False).alias("all_rows"), "agency_region", "policies", "claims") \
        .unionByName(totals)

    flags = roles.select("user_name", "full", "regional")
    full_grants = flags.where("full").select("user_name", F.lit(True).alias("all_rows"),
                                             F.lit(None).cast("string").alias("agency_region"))
    regional_grants = (
        flags.where(~F.col("full") & F.col("regional")).select("user_name")
        .join(regions, "user_name")
        .select("user_name", F.lit(False).alias("all_rows"), "agency_region")
    )
    visible = (
        full_grants.unionByName(regional_grants).alias("g")
        .join(visible_counts.alias("c"),
              (F.col("g.all_rows") == F.col("c.all_rows"))
              & F.col("g.agency_region").eqNullSafe(F.col("c.agency_region")))
        .groupBy(F.col("g.user_name").alias("user_name"))
        .agg(F.sum("c.policies").alias("visible_policies"), F.sum("c.claims").alias("visible_claims"))
    )
    empty = F.array().cast("array<string>")
    return (
        users.join(roles.select("user_name", "roles"), "user_name", "left")
        .join(region_lists, "user_name", "left")
        .join(visible, "user_name", "left")
        .select(
            "user_name",
            F.coalesce("roles", empty).alias("roles"),
            F.coalesce("regions", empty).alias("regions"),
            F.coalesce("visible_policies", F.lit(0)).cast("bigint").alias("visible_policies"),
            F.coalesce("visible_claims", F.lit(0)).cast("bigint").alias("visible_claims"),
        )
    )
