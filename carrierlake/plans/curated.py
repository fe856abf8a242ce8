"""The curated star schema: three type-1 dimensions and two facts.

Every refresh reads the whole validated tables and publishes exactly the rows
they support, as a rebuild would; it keeps stored surrogate keys and numbers
only new business keys.  A customer or agent that no validated policy names any
more leaves its dimension, and its key is kept in ``retired_keys`` in case it
returns.  ``created_at`` marks the first insert and ``updated_at`` the last
write, which is every refresh.

Scale notes: the agent dimension is small and is broadcast by adaptive
execution once its size is measured; the customer and policy dimensions grow
with the data and join by shuffle, with skewed keys split by adaptive skew
join.  The policy fact reuses the policy dimension's key as its own key (both
are one row per policy), which saves a second numbering pass.  In a first build
the place of a policy or claim in its stored table is its key, so policies need
no lookup of their own key and no copy is written to number them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrierlake.functions.parse import ntz_literal
from carrierlake.functions.rules import CLOSED_STATUSES, flag, invalid_contact, invalid_term, premium_anomaly
from carrierlake.functions.text import digits_only, lower_trimmed, trim_spaces, upper_trimmed
from carrierlake.operators.keys import with_surrogate_keys
from carrierlake.operators.latest import latest_per_key
from carrierlake.schemas import FACT_CLAIM_SCHEMA, RETIRED_KEY_SCHEMA, STAR_SCHEMAS, STAR_TABLES

_DIM_ORDER = ["load_timestamp", "policy_number"]
# Business key and surrogate key of each dimension.
_DIM_KEYS = {
    "dim_customer": ("customer_id", "customer_key"),
    "dim_agent": ("agent_id", "agent_key"),
    "dim_policy": ("policy_number", "policy_key"),
}


def _ts(run_ts) -> Column:
    if isinstance(run_ts, Column):
        return run_ts.cast("timestamp_ntz")
    return ntz_literal(run_ts or datetime.now().replace(microsecond=0))


def _latest_policy_per(validated: DataFrame, key: str, fields: list[Column]) -> DataFrame:
    """``key`` and ``fields`` of each key's latest policy; no other column is moved."""
    return latest_per_key(validated.where(F.col(key).isNotNull()).select(key, *_DIM_ORDER, *fields), [key], _DIM_ORDER).drop(*_DIM_ORDER)


def contact_fields() -> list[Column]:
    """A policy's customer fields, standardised as the customer dimension holds them."""
    return [
        trim_spaces("first_name").alias("first_name"),
        trim_spaces("last_name").alias("last_name"),
        F.col("ssn"),
        lower_trimmed("email").alias("email"),
        digits_only("phone").alias("phone"),
        trim_spaces("address").alias("address"),
        trim_spaces("city").alias("city"),
        upper_trimmed("state").alias("state"),
        trim_spaces("zip").alias("zip"),
    ]


def customer_rows(validated: DataFrame) -> DataFrame:
    """Latest validated policy per customer, contact fields standardised."""
    return _latest_policy_per(validated, "customer_id", contact_fields())


def agent_rows(validated: DataFrame) -> DataFrame:
    """Latest validated policy per non-NULL agent, agency name and region standardised."""
    return _latest_policy_per(validated, "agent_id", [
        trim_spaces("agency_name").alias("agency_name"),
        upper_trimmed("agency_region").alias("agency_region"),
    ])


def _own_key(rows: DataFrame, surrogate: str) -> list[str]:
    """``surrogate`` if ``rows`` come with it, as in a first build."""
    return [surrogate] if surrogate in rows.columns else []


def policy_rows(validated: DataFrame) -> DataFrame:
    """One row per validated policy with codes trimmed and upper-cased."""
    return validated.select(
        "policy_number", *_own_key(validated, "policy_key"),
        *[upper_trimmed(c).alias(c) for c in
          ["policy_type", "payment_frequency", "renewal_flag", "policy_status", "marital_status"]],
        "effective_date", "expiration_date",
    )


def known_keys(name: str, stored: dict[str, DataFrame]) -> DataFrame | None:
    """Every key that dimension ``name`` ever gave, with its ``created_at``; None before the first build."""
    if name not in stored:
        return None
    key, surrogate = _DIM_KEYS[name]
    retired = stored["retired_keys"].where(F.col("dimension") == name).select(
        F.col("business_key").alias(key), F.col("surrogate_key").alias(surrogate), "created_at")
    return stored[name].select(key, surrogate, "created_at").unionByName(retired)


def keyed_dimension(name: str, rows: DataFrame, known: DataFrame | None, run_ts) -> DataFrame:
    """Dimension ``name`` holding exactly ``rows``; known keys keep their number and ``created_at``."""
    now = _ts(run_ts)
    keyed = with_surrogate_keys(rows, known, *_DIM_KEYS[name])
    created = now if known is None else F.coalesce("created_at", now)
    return keyed.withColumns({"created_at": created, "updated_at": now}).select(*STAR_SCHEMAS[name].fieldNames())


def retired_keys(name: str, known: DataFrame, dimension: DataFrame) -> DataFrame:
    """The known keys that ``dimension`` no longer holds."""
    key, surrogate = _DIM_KEYS[name]
    return known.join(dimension.select(key), key, "left_anti").select(
        F.lit(name).alias("dimension"), F.col(key).alias("business_key"), F.col(surrogate).alias("surrogate_key"),
        "created_at")


def fact_policy_rows(validated: DataFrame, dim_customer: DataFrame, dim_agent: DataFrame,
                     dim_policy: DataFrame) -> DataFrame:
    """One fact row per validated policy with an agent, keys looked up by business key.

    Policies that come with their ``policy_key`` keep it without a lookup.
    """
    # The flags are set before the joins, which then need not move the fields behind them.
    with_agent = validated.where(F.col("agent_id").isNotNull()).select(
        "policy_number", *_own_key(validated, "policy_key"), "customer_id", "agent_id",
        "annual_premium", "effective_date", "expiration_date",
        flag(upper_trimmed("policy_status") == "ACTIVE").alias("active_flag"),
        flag(invalid_contact("email", "phone", "zip")).alias("invalid_contact_flag"),
        flag(premium_anomaly("annual_premium")).alias("premium_anomaly_flag"),
        flag(invalid_term("effective_date", "expiration_date")).alias("invalid_term_flag"),
        "source_file", "load_timestamp",
    )
    joined = (
        with_agent
        .join(dim_agent.select("agent_id", "agent_key"), "agent_id")
        .join(dim_customer.select("customer_id", "customer_key"), "customer_id")
    )
    if "policy_key" not in joined.columns:
        joined = joined.join(dim_policy.select("policy_number", "policy_key"), "policy_number")
    return joined.select(
        F.col("policy_key").alias("policy_fact_key"),
        "policy_number", "customer_key", "agent_key", "policy_key",
        "annual_premium", "effective_date", "expiration_date",
        "active_flag", "invalid_contact_flag", "premium_anomaly_flag", "invalid_term_flag",
        "source_file", "load_timestamp",
    )


def fact_claim_rows(claims: DataFrame, dim_customer: DataFrame, dim_policy: DataFrame) -> DataFrame:
    """One row per validated claim with optional customer and policy keys."""
    joined = (
        claims
        .join(dim_customer.select("customer_id", "customer_key"), "customer_id", "left")
        .join(dim_policy.select("policy_number", "policy_key"), "policy_number", "left")
    )
    status = upper_trimmed("claim_status")
    return joined.select(
        *_own_key(claims, "claim_fact_key"), "claim_id", "policy_number", "customer_key", "policy_key",
        upper_trimmed("claim_type").alias("claim_type"),
        "incident_date", "fnol_datetime",
        status.alias("claim_status"),
        upper_trimmed("report_channel").alias("report_channel"),
        trim_spaces("city").alias("city"),
        upper_trimmed("state").alias("state"),
        trim_spaces("zip").alias("zip"),
        "total_incurred", "total_paid",
        F.col("total_incurred").alias("claim_severity"),
        flag(status.isin(*CLOSED_STATUSES)).alias("closed_claim_flag"),
        "source_file", "load_timestamp",
    )


def refresh_star(policies: DataFrame, claims: DataFrame,
                 stored: dict[str, DataFrame] | None = None, run_ts=None,
                 materialize=None) -> dict[str, DataFrame]:
    """Refresh all five star tables, and the retired keys, from the whole validated tables.

    Dimensions come first so that the facts look up settled keys.  ``stored``
    maps table names to the currently published star (None for a first
    build).  ``materialize(name, frame)``, when given, stores a finished
    table and returns it read back, so the facts are computed from stored
    dimensions instead of recomputing them.  For a first build, ``policies`` may
    hold their ``policy_key`` and ``claims`` their ``claim_fact_key``.  Returns
    the new state of every table.
    """
    stored = stored or {}
    now = _ts(run_ts)
    keep = materialize or (lambda name, frame: frame)
    rows = {"dim_customer": customer_rows(policies), "dim_agent": agent_rows(policies),
            "dim_policy": policy_rows(policies)}
    star, retired = {}, policies.sparkSession.createDataFrame([], RETIRED_KEY_SCHEMA)
    for name in rows:
        known = known_keys(name, stored)
        star[name] = keep(name, keyed_dimension(name, rows[name], known, now))
        if known is not None:
            retired = retired.unionByName(retired_keys(name, known, star[name]))
    star["fact_policy"] = keep("fact_policy", fact_policy_rows(
        policies, star["dim_customer"], star["dim_agent"], star["dim_policy"]))
    numbered = stored["fact_claim"].select("claim_id", "claim_fact_key") if stored else None
    star["fact_claim"] = keep("fact_claim", with_surrogate_keys(
        fact_claim_rows(claims, star["dim_customer"], star["dim_policy"]), numbered, "claim_id", "claim_fact_key",
    ).select(*FACT_CLAIM_SCHEMA.fieldNames()))
    return {name: star[name] for name in STAR_TABLES} | {"retired_keys": keep("retired_keys", retired)}
