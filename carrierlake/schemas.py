"""Column lists and Spark schemas of every layer.

Raw tables hold text exactly as received, plus lineage.  The validated layer
holds one typed row per business key.  The curated layer is a star schema with
three type-1 dimensions and two facts keyed by surrogate integers.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
PCT = T.DecimalType(5, 2)

# The 22 fields of a policy record, in file order.
POLICY_FIELDS: list[str] = [
    "policy_number", "customer_id", "first_name", "last_name", "ssn", "email",
    "phone", "address", "city", "state", "zip", "policy_type", "effective_date",
    "expiration_date", "annual_premium", "payment_frequency", "renewal_flag",
    "policy_status", "marital_status", "agent_id", "agency_name", "agency_region",
]

LINEAGE = ["file_name", "load_timestamp"]


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


RAW_POLICY_SCHEMA = _struct(
    [(f, T.StringType()) for f in POLICY_FIELDS]
    + [("file_name", T.StringType()), ("load_timestamp", T.TimestampNTZType())]
)

RAW_CLAIM_SCHEMA = _struct(
    [("raw_data", T.StringType()), ("file_name", T.StringType()),
     ("load_timestamp", T.TimestampNTZType())]
)

POLICY_FILE_SCHEMA = _struct(
    [("file_name", T.StringType()), ("modified_at", T.TimestampNTZType()),
     ("content", T.StringType())]
)

_TYPED_POLICY = {
    "effective_date": T.DateType(),
    "expiration_date": T.DateType(),
    "annual_premium": MONEY,
}

TYPED_POLICY_SCHEMA = _struct(
    [(f, _TYPED_POLICY.get(f, T.StringType())) for f in POLICY_FIELDS]
    + [("file_name", T.StringType()), ("load_timestamp", T.TimestampNTZType())]
)

VALIDATED_POLICY_SCHEMA = _struct(
    [(f, _TYPED_POLICY.get(f, T.StringType())) for f in POLICY_FIELDS]
    + [("source_file", T.StringType()), ("load_timestamp", T.TimestampNTZType())]
)
VALIDATED_POLICY_COLUMNS = VALIDATED_POLICY_SCHEMA.fieldNames()

CLAIM_SCHEMA = _struct([
    ("claim_id", T.StringType()), ("policy_number", T.StringType()),
    ("customer_id", T.StringType()), ("incident_date", T.DateType()),
    ("fnol_datetime", T.TimestampNTZType()), ("claim_status", T.StringType()),
    ("report_channel", T.StringType()), ("total_incurred", MONEY),
    ("total_paid", MONEY), ("city", T.StringType()), ("state", T.StringType()),
    ("zip", T.StringType()), ("claim_type", T.StringType()),
    ("source_file", T.StringType()), ("load_timestamp", T.TimestampNTZType()),
])
CLAIM_COLUMNS = CLAIM_SCHEMA.fieldNames()

DIM_CUSTOMER_SCHEMA = _struct([
    ("customer_key", T.LongType()), ("customer_id", T.StringType()),
    ("first_name", T.StringType()), ("last_name", T.StringType()),
    ("ssn", T.StringType()), ("email", T.StringType()), ("phone", T.StringType()),
    ("address", T.StringType()), ("city", T.StringType()), ("state", T.StringType()),
    ("zip", T.StringType()), ("created_at", T.TimestampNTZType()),
    ("updated_at", T.TimestampNTZType()),
])

DIM_AGENT_SCHEMA = _struct([
    ("agent_key", T.LongType()), ("agent_id", T.StringType()),
    ("agency_name", T.StringType()), ("agency_region", T.StringType()),
    ("created_at", T.TimestampNTZType()), ("updated_at", T.TimestampNTZType()),
])

DIM_POLICY_SCHEMA = _struct([
    ("policy_key", T.LongType()), ("policy_number", T.StringType()),
    ("policy_type", T.StringType()), ("payment_frequency", T.StringType()),
    ("renewal_flag", T.StringType()), ("policy_status", T.StringType()),
    ("marital_status", T.StringType()), ("effective_date", T.DateType()),
    ("expiration_date", T.DateType()), ("created_at", T.TimestampNTZType()),
    ("updated_at", T.TimestampNTZType()),
])

FACT_POLICY_SCHEMA = _struct([
    ("policy_fact_key", T.LongType()), ("policy_number", T.StringType()),
    ("customer_key", T.LongType()), ("agent_key", T.LongType()),
    ("policy_key", T.LongType()), ("annual_premium", MONEY),
    ("effective_date", T.DateType()), ("expiration_date", T.DateType()),
    ("active_flag", T.IntegerType()), ("invalid_contact_flag", T.IntegerType()),
    ("premium_anomaly_flag", T.IntegerType()), ("invalid_term_flag", T.IntegerType()),
    ("source_file", T.StringType()), ("load_timestamp", T.TimestampNTZType()),
])

FACT_CLAIM_SCHEMA = _struct([
    ("claim_fact_key", T.LongType()), ("claim_id", T.StringType()),
    ("policy_number", T.StringType()), ("customer_key", T.LongType()),
    ("policy_key", T.LongType()), ("claim_type", T.StringType()),
    ("incident_date", T.DateType()), ("fnol_datetime", T.TimestampNTZType()),
    ("claim_status", T.StringType()), ("report_channel", T.StringType()),
    ("city", T.StringType()), ("state", T.StringType()), ("zip", T.StringType()),
    ("total_incurred", MONEY), ("total_paid", MONEY), ("claim_severity", MONEY),
    ("closed_claim_flag", T.IntegerType()), ("source_file", T.StringType()),
    ("load_timestamp", T.TimestampNTZType()),
])

STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": DIM_CUSTOMER_SCHEMA,
    "dim_agent": DIM_AGENT_SCHEMA,
    "dim_policy": DIM_POLICY_SCHEMA,
    "fact_policy": FACT_POLICY_SCHEMA,
    "fact_claim": FACT_CLAIM_SCHEMA,
}
STAR_TABLES = list(STAR_SCHEMAS)
# Surrogate keys of dimension rows that have left the star.
RETIRED_KEY_SCHEMA = _struct([
    ("dimension", T.StringType()), ("business_key", T.StringType()), ("surrogate_key", T.LongType()),
    ("created_at", T.TimestampNTZType()),
])

USER_REGION_SCHEMA = _struct([("user_name", T.StringType()), ("agency_region", T.StringType())])
ROLE_GRANT_SCHEMA = _struct([("user_name", T.StringType()), ("role_name", T.StringType())])
