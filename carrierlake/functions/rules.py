"""Validation rules of the policy and claim feeds as named Column predicates.

Each rule is a never-NULL boolean, so a row is valid exactly when every rule is
TRUE, and the list of failed rule names is never empty for a rejected row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carrierlake.functions.text import col_, is_blank

# The accepted e-mail shape; the dot before the top-level domain is literal.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
# An SSN may hold only digits and dashes.
SSN_PATTERN = r"^[0-9-]+\z"

PREMIUM_ANOMALY_LIMIT = 100000
CLOSED_STATUSES = ["CLOSED", "SETTLED", "PAID"]


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def email_ok(email: Column | str) -> Column:
    e = col_(email)
    return _true(e.isNull() | e.rlike(EMAIL_PATTERN))


def ssn_ok(ssn: Column | str) -> Column:
    s = col_(ssn)
    return _true(s.isNull() | s.rlike(SSN_PATTERN))


def premium_ok(premium: Column | str) -> Column:
    """The parsed premium exists and is above zero."""
    return _true(col_(premium) > 0)


def term_ok(effective: Column | str, expiration: Column | str) -> Column:
    """Both parsed dates exist and the term starts before it ends."""
    return _true(col_(effective) < col_(expiration))


def amount_ok(amount: Column | str) -> Column:
    return _true(col_(amount) >= 0)


def policy_rules(premium: Column | str = "annual_premium",
                 effective: Column | str = "effective_date",
                 expiration: Column | str = "expiration_date") -> list[tuple[str, Column]]:
    """Rules of a policy row, in reporting order, each named after its failure.

    They read the raw text of the keys, e-mail and SSN and the parsed premium
    and dates given as arguments.
    """
    return [
        ("missing_policy_number", F.col("policy_number").isNotNull()),
        ("missing_customer_id", F.col("customer_id").isNotNull()),
        ("bad_email", email_ok("email")),
        ("bad_ssn", ssn_ok("ssn")),
        ("bad_premium", premium_ok(premium)),
        ("bad_term", term_ok(effective, expiration)),
    ]


def claim_rules(first_valid_policy_load: Column | str = "first_valid_policy_load") -> list[tuple[str, Column]]:
    """Rules of a flattened claim row, in reporting order.

    ``first_valid_policy_load`` is the earliest load holding a valid row of the
    claim's policy (NULL when there is none); the policy must have been known
    at or before the claim's own load.
    """
    first = col_(first_valid_policy_load)
    return [
        ("missing_claim_id", F.col("claim_id").isNotNull()),
        ("missing_policy_number", F.col("policy_number").isNotNull()),
        ("missing_customer_id", F.col("customer_id").isNotNull()),
        ("unknown_policy", F.col("policy_number").isNull() | (first <= F.col("load_timestamp"))),
        ("bad_incident_date", F.col("incident_date").isNotNull()),
        ("bad_fnol_datetime", F.col("fnol_datetime").isNotNull()),
        ("bad_total_incurred", amount_ok("total_incurred")),
        ("bad_total_paid", amount_ok("total_paid")),
    ]


def all_pass(rules: list[tuple[str, Column]]) -> Column:
    out = F.lit(True)
    for _, rule in rules:
        out = out & _true(rule)
    return out


def failed_rule_names(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules a row fails, in rule order."""
    return F.array_compact(
        F.array(*[F.when(~_true(rule), F.lit(name)) for name, rule in rules])
    )


def flag(c: Column) -> Column:
    """0/1 integer flag from a predicate; NULL counts as 0."""
    return F.when(_true(c), F.lit(1)).otherwise(F.lit(0)).cast("int")


def invalid_contact(email: Column | str, phone: Column | str, zip_: Column | str) -> Column:
    return is_blank(email) | is_blank(phone) | is_blank(zip_)


def premium_anomaly(premium: Column | str) -> Column:
    p = col_(premium)
    return (p < 0) | (p > PREMIUM_ANOMALY_LIMIT)


def invalid_term(effective: Column | str, expiration: Column | str) -> Column:
    e, x = col_(effective), col_(expiration)
    return e.isNull() | x.isNull() | (e >= x)
