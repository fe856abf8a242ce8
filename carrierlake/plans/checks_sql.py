"""DuckDB SQL stating what the core jobs return, written independently of Spark.

Each statement runs over the landed tables registered as views under their
own names (``raw_policies``, ``raw_claims``, ``policy_csv_files``, ...).  The
test suite runs the Spark jobs and these statements over the same folders and
compares the rows.  Surrogate keys are arbitrary, so the star is stated on
business keys; the reports do not expose keys and compare exactly.
"""

from __future__ import annotations

_DATE = """CASE
  WHEN length({c}) = 10 AND regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({c} AS DATE)
  WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({c}, '%m/%d/%Y')::DATE
  WHEN regexp_full_match({c}, '[0-9]{{2}}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{{4}}')
    THEN try_strptime({c}, '%d-%b-%Y')::DATE
END"""

_MONEY = """CASE WHEN regexp_full_match(trim(replace({c}, ',', '')), '-?[0-9]+([.][0-9]{{1,2}})?')
  THEN try_cast(trim(replace({c}, ',', '')) AS DECIMAL(12,2)) END"""

_TS = """CASE WHEN regexp_full_match({c},
  '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)?)?')
  THEN try_cast(substr({c}, 1, 10) || ' ' || coalesce(nullif(substr({c}, 12, 8), ''), '00:00:00') AS TIMESTAMP) END"""

_EMAIL = "'[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}'"

_FIELDS = [
    "policy_number", "customer_id", "first_name", "last_name", "ssn", "email", "phone", "address",
    "city", "state", "zip", "policy_type", "effective_date", "expiration_date", "annual_premium",
    "payment_frequency", "renewal_flag", "policy_status", "marital_status", "agent_id",
    "agency_name", "agency_region",
]
_TYPED = {
    "effective_date": _DATE.format(c="effective_date"),
    "expiration_date": _DATE.format(c="expiration_date"),
    "annual_premium": _MONEY.format(c="annual_premium"),
}
_REST = [f for f in _FIELDS if f != "policy_number"]

TYPED_POLICIES_SQL = "SELECT " + ",\n  ".join(
    [f"{_TYPED[f]} AS {f}" if f in _TYPED else f for f in _FIELDS] + ["file_name", "load_timestamp"]
) + "\nFROM raw_policies"

_POLICY_RULES = f"""
  policy_number IS NULL AS missing_policy_number,
  customer_id IS NULL AS missing_customer_id,
  NOT coalesce(email IS NULL OR regexp_full_match(email, {_EMAIL}), false) AS bad_email,
  NOT coalesce(ssn IS NULL OR regexp_full_match(ssn, '[0-9-]+'), false) AS bad_ssn,
  NOT coalesce(t_premium > 0, false) AS bad_premium,
  NOT coalesce(t_effective < t_expiration, false) AS bad_term"""

CHECKED_POLICIES_SQL = f"""
SELECT *, {_POLICY_RULES}
FROM (SELECT *, {_TYPED['effective_date']} AS t_effective, {_TYPED['expiration_date']} AS t_expiration,
             {_TYPED['annual_premium']} AS t_premium FROM raw_policies)
"""

_VALID_ROWS = f"""
SELECT {", ".join(f"t_{ {'effective_date': 'effective', 'expiration_date': 'expiration', 'annual_premium': 'premium'}[f] } AS {f}"
                 if f in _TYPED else f for f in _FIELDS)},
       file_name AS source_file, load_timestamp
FROM ({CHECKED_POLICIES_SQL})
WHERE NOT (missing_policy_number OR missing_customer_id OR bad_email OR bad_ssn OR bad_premium OR bad_term)
"""

VALIDATED_POLICIES_SQL = f"""
SELECT * FROM ({_VALID_ROWS})
QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY load_timestamp DESC, source_file DESC,
  {", ".join(f"{c} DESC NULLS LAST" for c in _REST)}) = 1
"""

REJECTED_POLICY_ROWS_SQL = f"""
SELECT {", ".join(_FIELDS)}, file_name, load_timestamp,
  list_filter([CASE WHEN missing_policy_number THEN 'missing_policy_number' END,
               CASE WHEN missing_customer_id THEN 'missing_customer_id' END,
               CASE WHEN bad_email THEN 'bad_email' END,
               CASE WHEN bad_ssn THEN 'bad_ssn' END,
               CASE WHEN bad_premium THEN 'bad_premium' END,
               CASE WHEN bad_term THEN 'bad_term' END], lambda x: x IS NOT NULL) AS failed_rules
FROM ({CHECKED_POLICIES_SQL})
WHERE missing_policy_number OR missing_customer_id OR bad_email OR bad_ssn OR bad_premium OR bad_term
"""

_CLAIM_LINES = f"""
SELECT raw_data, file_name, load_timestamp,
  regexp_full_match(raw_data, '\\s*') AS is_blank,
  coalesce(CASE WHEN json_valid(raw_data) THEN json_type(raw_data) END = 'OBJECT', false) AS is_object
FROM raw_claims
"""

_ADDR = """CASE WHEN json_type(doc, '$.address') = 'OBJECT'
  THEN json_extract_string(doc, '$.address.{f}') ELSE json_extract_string(doc, '$.structured_address.{f}') END"""

# Every claim line with its blank/object verdict and flattened fields (NULL
# for lines that are not one JSON object).
_CLAIM_ROWS = f"""
SELECT raw_data, file_name, load_timestamp, is_blank, is_object,
  json_extract_string(doc, '$.claim_id') AS claim_id,
  json_extract_string(doc, '$.policy_number') AS policy_number,
  json_extract_string(doc, '$.customer_id') AS customer_id,
  {_DATE.format(c="json_extract_string(doc, '$.incident_date')")} AS incident_date,
  {_TS.format(c="json_extract_string(doc, '$.fnol_datetime')")} AS fnol_datetime,
  json_extract_string(doc, '$.status') AS claim_status,
  json_extract_string(doc, '$.report_channel') AS report_channel,
  {_MONEY.format(c="json_extract_string(doc, '$.total_incurred')")} AS total_incurred,
  {_MONEY.format(c="json_extract_string(doc, '$.total_paid')")} AS total_paid,
  {_ADDR.format(f="city")} AS city,
  {_ADDR.format(f="state")} AS state,
  {_ADDR.format(f="zip")} AS zip,
  json_extract_string(doc, '$.claim_type') AS claim_type,
  file_name AS source_file
FROM (SELECT CASE WHEN is_object THEN raw_data END AS doc, * FROM ({_CLAIM_LINES}))
"""

_CLAIM_COLUMNS = ("claim_id, policy_number, customer_id, incident_date, fnol_datetime, claim_status, "
                  "report_channel, total_incurred, total_paid, city, state, zip, claim_type, source_file, "
                  "load_timestamp")

FLATTENED_CLAIMS_SQL = f"""
SELECT {_CLAIM_COLUMNS} FROM ({_CLAIM_ROWS}) WHERE NOT is_blank AND is_object
"""

_FIRST_VALID = f"""
SELECT policy_number, min(load_timestamp) AS first_valid FROM ({_VALID_ROWS}) GROUP BY policy_number
"""



_CHECKED_CLAIMS = f"""
SELECT c.*, NOT c.is_object AS malformed,
  c.claim_id IS NULL AS missing_claim_id,
  c.policy_number IS NULL AS missing_policy_number,
  c.customer_id IS NULL AS missing_customer_id,
  c.policy_number IS NOT NULL AND NOT coalesce(f.first_valid <= c.load_timestamp, false) AS unknown_policy,
  c.incident_date IS NULL AS bad_incident_date,
  c.fnol_datetime IS NULL AS bad_fnol_datetime,
  NOT coalesce(c.total_incurred >= 0, false) AS bad_total_incurred,
  NOT coalesce(c.total_paid >= 0, false) AS bad_total_paid
FROM ({_CLAIM_ROWS}) c
LEFT JOIN ({_FIRST_VALID}) f ON f.policy_number = c.policy_number
WHERE NOT c.is_blank
"""

_VALID_CLAIM_ROWS = f"""
SELECT {_CLAIM_COLUMNS} FROM ({_CHECKED_CLAIMS})
WHERE NOT (malformed OR missing_claim_id OR missing_policy_number OR missing_customer_id OR unknown_policy
           OR bad_incident_date OR bad_fnol_datetime OR bad_total_incurred OR bad_total_paid)
"""

_CLAIM_TIES = """load_timestamp DESC, source_file DESC,
  policy_number DESC NULLS LAST, customer_id DESC NULLS LAST, incident_date DESC NULLS LAST,
  fnol_datetime DESC NULLS LAST, claim_status DESC NULLS LAST, report_channel DESC NULLS LAST,
  total_incurred DESC NULLS LAST, total_paid DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
  zip DESC NULLS LAST, claim_type DESC NULLS LAST"""

VALIDATED_CLAIMS_SQL = f"""
SELECT * FROM ({_VALID_CLAIM_ROWS})
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY {_CLAIM_TIES}) = 1
"""

REJECTED_CLAIM_ROWS_SQL = f"""
SELECT raw_data, file_name, load_timestamp, CASE WHEN NOT malformed THEN claim_id END AS claim_id,
  CASE WHEN malformed THEN ['malformed'] ELSE list_filter([
    CASE WHEN missing_claim_id THEN 'missing_claim_id' END,
    CASE WHEN missing_policy_number THEN 'missing_policy_number' END,
    CASE WHEN missing_customer_id THEN 'missing_customer_id' END,
    CASE WHEN unknown_policy THEN 'unknown_policy' END,
    CASE WHEN bad_incident_date THEN 'bad_incident_date' END,
    CASE WHEN bad_fnol_datetime THEN 'bad_fnol_datetime' END,
    CASE WHEN bad_total_incurred THEN 'bad_total_incurred' END,
    CASE WHEN bad_total_paid THEN 'bad_total_paid' END], lambda x: x IS NOT NULL) END AS failed_rules
FROM ({_CHECKED_CLAIMS})
WHERE malformed OR missing_claim_id OR missing_policy_number OR missing_customer_id OR unknown_policy
   OR bad_incident_date OR bad_fnol_datetime OR bad_total_incurred OR bad_total_paid
"""

# The star on business keys: fact rows carry customer_id, agent_id and
# policy_number instead of surrogate keys.
_STAR = f"""
vp AS ({VALIDATED_POLICIES_SQL}),
vc AS ({VALIDATED_CLAIMS_SQL}),
dim_customer AS (
  SELECT customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, ssn,
         lower(trim(email, ' ')) AS email, regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
         trim(address, ' ') AS address, trim(city, ' ') AS city, upper(trim(state, ' ')) AS state,
         trim(zip, ' ') AS zip
  FROM vp QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_timestamp DESC, policy_number DESC) = 1),
dim_agent AS (
  SELECT agent_id, trim(agency_name, ' ') AS agency_name, upper(trim(agency_region, ' ')) AS agency_region
  FROM vp WHERE agent_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY load_timestamp DESC, policy_number DESC) = 1),
dim_policy AS (
  SELECT policy_number, upper(trim(policy_type, ' ')) AS policy_type FROM vp),
fact_policy AS (
  SELECT policy_number, customer_id, agent_id, annual_premium, effective_date, expiration_date,
    CASE WHEN upper(trim(policy_status, ' ')) = 'ACTIVE' THEN 1 ELSE 0 END AS active_flag,
    CASE WHEN email IS NULL OR trim(email, ' ') = '' OR phone IS NULL OR trim(phone, ' ') = ''
              OR zip IS NULL OR trim(zip, ' ') = '' THEN 1 ELSE 0 END AS invalid_contact_flag,
    CASE WHEN annual_premium < 0 OR annual_premium > 100000 THEN 1 ELSE 0 END AS premium_anomaly_flag,
    CASE WHEN effective_date IS NULL OR expiration_date IS NULL OR effective_date >= expiration_date
         THEN 1 ELSE 0 END AS invalid_term_flag
  FROM vp WHERE agent_id IS NOT NULL),
fact_claim AS (
  SELECT vc.claim_id, vc.policy_number, d.customer_id AS claim_customer, trim(vc.city, ' ') AS city,
         upper(trim(vc.state, ' ')) AS state, vc.total_incurred AS claim_severity,
         CASE WHEN upper(trim(vc.claim_status, ' ')) IN ('CLOSED', 'SETTLED', 'PAID') THEN 1 ELSE 0 END
           AS closed_claim_flag
  FROM vc LEFT JOIN dim_customer d ON d.customer_id = vc.customer_id)
"""


def _pct(a: str, b: str, out: str = "DECIMAL(5,2)") -> str:
    """Half-away-from-zero 100*a/b to two decimals with integer arithmetic."""
    return (f"CASE WHEN {b} > 0 THEN CAST(CAST(((20000 * ({a})::HUGEINT + ({b})) // (2 * ({b})::HUGEINT)) "
            f"AS DECIMAL(18,0)) / 100 AS {out}) END")


def _mean(s_cents: str, n: str) -> str:
    return f"CAST(CAST((2 * ({s_cents})::HUGEINT + ({n})) // (2 * ({n})::HUGEINT) AS DECIMAL(18,0)) / 100 AS DECIMAL(12,2))"


AGENT_CONTACT_QUALITY_SQL = f"""
WITH {_STAR}
SELECT a.agent_id, a.agency_name, a.agency_region, count(*) AS total_policies,
       sum(invalid_contact_flag)::BIGINT AS invalid_policies,
       {_pct('sum(invalid_contact_flag)', 'count(*)')} AS invalid_policy_pct
FROM fact_policy f JOIN dim_agent a USING (agent_id)
GROUP BY a.agent_id, a.agency_name, a.agency_region
"""

POLICY_VALIDATION_BY_STATE_SQL = f"""
WITH {_STAR}
SELECT c.state, count(*) AS total_policies, sum(premium_anomaly_flag)::BIGINT AS premium_anomaly_count,
       sum(invalid_term_flag)::BIGINT AS invalid_term_count,
       sum(greatest(premium_anomaly_flag, invalid_term_flag))::BIGINT AS invalid_policy_count,
       {_pct('sum(greatest(premium_anomaly_flag, invalid_term_flag))', 'count(*)')} AS invalid_policy_pct
FROM fact_policy f JOIN dim_customer c USING (customer_id)
GROUP BY c.state
"""

CLAIM_MATCHING_COVERAGE_SQL = f"""
WITH {_STAR}
SELECT count(*) AS total_active_policies,
       count(*) FILTER (WHERE policy_number IN (SELECT policy_number FROM fact_claim)) AS active_policies_with_claim,
       {_pct("count(*) FILTER (WHERE policy_number IN (SELECT policy_number FROM fact_claim))", "count(*)")}
         AS matching_coverage_pct
FROM fact_policy WHERE active_flag = 1
"""

CITY_PREMIUM_BENCHMARK_SQL = f"""
WITH {_STAR},
city AS (
  SELECT c.state, c.city, sum(annual_premium * 100)::HUGEINT AS s, count(*) AS n
  FROM fact_policy f JOIN dim_customer c USING (customer_id) WHERE c.state IS NOT NULL GROUP BY ALL),
st AS (SELECT *, sum(s) OVER (PARTITION BY state) AS ss, sum(n) OVER (PARTITION BY state) AS sn FROM city)
SELECT state, city, {_mean('s', 'n')} AS city_avg_premium, {_mean('ss', 'sn')} AS state_avg_premium,
  CAST(sign(s * sn - ss * n) * CAST((2 * abs(s * sn - ss * n) + n * sn) // (2 * n * sn) AS DECIMAL(18,0)) / 100
    AS DECIMAL(13,2)) AS premium_diff_from_state_avg,
  CASE WHEN s * sn > ss * n THEN 'ABOVE_STATE_AVG' WHEN s * sn < ss * n THEN 'BELOW_STATE_AVG'
       ELSE 'EQUAL_STATE_AVG' END AS comparison_to_state_avg
FROM st
"""

TOP_CITIES_BY_SEVERITY_SQL = f"""
WITH {_STAR},
city AS (
  SELECT state, city, sum(claim_severity * 100)::HUGEINT AS s, count(*) AS n FROM fact_claim
  WHERE closed_claim_flag = 1 AND state IS NOT NULL AND city IS NOT NULL GROUP BY ALL)
SELECT state, city, {_mean('s', 'n')} AS avg_closed_claim_severity,
       CAST(row_number() OVER (PARTITION BY state ORDER BY s::DOUBLE / n DESC, city) AS INTEGER) AS city_rank
FROM city QUALIFY city_rank <= 5
"""

CROSS_SELL_BY_REGION_SQL = f"""
WITH {_STAR},
per AS (
  SELECT f.customer_id, a.agency_region,
         max(CASE WHEN p.policy_type = 'AUTO' THEN 1 ELSE 0 END) * max(CASE WHEN p.policy_type = 'HOME' THEN 1 ELSE 0 END) AS both_
  FROM fact_policy f JOIN dim_agent a USING (agent_id) JOIN dim_policy p USING (policy_number) GROUP BY ALL)
SELECT agency_region, count(*) AS total_customers, sum(both_)::BIGINT AS auto_home_cross_sell_customers,
       {_pct('sum(both_)', 'count(*)')} AS auto_home_cross_sell_pct
FROM per GROUP BY agency_region
"""

ONBOARDING_ATTACHMENT_RATE_SQL = f"""
WITH {_STAR},
firsts AS (SELECT customer_id, min(effective_date) AS first FROM fact_policy GROUP BY customer_id),
att AS (
  SELECT DISTINCT f.customer_id FROM fact_policy f JOIN firsts USING (customer_id)
  WHERE f.effective_date > first AND f.effective_date <= first + INTERVAL 30 DAY)
SELECT count(*) AS total_customers,
       CASE WHEN count(*) > 0 THEN count(att.customer_id) END AS customers_attached_within_30_days,
       {_pct('count(att.customer_id)', 'count(*)')} AS attachment_rate_30_days_pct
FROM firsts LEFT JOIN att USING (customer_id)
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH {_STAR},
p AS (SELECT DISTINCT customer_id FROM fact_policy),
c AS (SELECT DISTINCT claim_customer AS customer_id FROM fact_claim WHERE claim_customer IS NOT NULL)
SELECT CASE WHEN p.customer_id IS NOT NULL AND c.customer_id IS NOT NULL THEN 'BOTH_POLICY_AND_CLAIM'
            WHEN p.customer_id IS NOT NULL THEN 'POLICY_ONLY' ELSE 'CLAIM_ONLY' END AS customer_segment,
       count(*) AS customer_count
FROM p FULL OUTER JOIN c ON p.customer_id = c.customer_id GROUP BY 1
"""

SOURCE_QUALITY_BY_AGENT_SQL = f"""
WITH latest AS (
  SELECT * FROM raw_policies WHERE policy_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY load_timestamp DESC, file_name DESC,
    {", ".join(f"{c} DESC NULLS LAST" for c in _REST)}) = 1),
flagged AS (
  SELECT agent_id,
    (email IS NULL OR trim(email, ' ') = '' OR NOT regexp_full_match(email, {_EMAIL})
     OR phone IS NULL OR trim(phone, ' ') = '' OR zip IS NULL OR trim(zip, ' ') = ''
     OR (ssn IS NOT NULL AND NOT regexp_full_match(ssn, '[0-9-]+'))) AS bad
  FROM latest)
SELECT agent_id, count(*) AS total_policies, count(*) FILTER (WHERE bad) AS invalid_contact_policies,
       {_pct('count(*) FILTER (WHERE bad)', 'count(*)')} AS invalid_contact_pct
FROM flagged GROUP BY agent_id
"""

SOURCE_QUALITY_BY_STATE_SQL = f"""
WITH latest AS (
  SELECT * FROM ({CHECKED_POLICIES_SQL}) WHERE policy_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY load_timestamp DESC, file_name DESC,
    {", ".join(f"{c} DESC NULLS LAST" for c in _REST)}) = 1),
flagged AS (
  SELECT upper(trim(state, ' ')) AS state,
    coalesce(t_premium <= 0 OR t_premium > 100000, true) AS anomaly,
    coalesce(t_effective >= t_expiration, true) AS bad_term
  FROM latest)
SELECT state, count(*) AS total_policies, count(*) FILTER (WHERE anomaly) AS premium_anomaly_count,
       count(*) FILTER (WHERE bad_term) AS invalid_term_count,
       count(*) FILTER (WHERE anomaly OR bad_term) AS invalid_policy_count,
       {_pct('count(*) FILTER (WHERE anomaly OR bad_term)', 'count(*)')} AS invalid_policy_pct
FROM flagged GROUP BY state
"""

RAW_DUPLICATE_SUMMARY_SQL = f"""
WITH combos AS (SELECT file_name, count(*) AS n FROM raw_policies GROUP BY file_name, {", ".join(_FIELDS)}),
keys AS (SELECT file_name, policy_number, count(*) AS n FROM raw_policies WHERE policy_number IS NOT NULL GROUP BY ALL)
SELECT c.file_name, sum(n)::BIGINT AS rows, (sum(n) - count(*))::BIGINT AS duplicate_rows,
  (SELECT count(*) FROM keys k WHERE k.file_name = c.file_name AND k.n > 1) AS repeated_keys,
  (SELECT count(DISTINCT load_timestamp) FROM raw_policies r WHERE r.file_name = c.file_name) AS load_count
FROM combos c GROUP BY c.file_name
"""

LIST_PENDING_POLICY_FILES_SQL = """
SELECT file_name, octet_length(encode(content)) AS size_bytes, modified_at FROM policy_csv_files
"""

CUSTOMER_IDENTITY_CONFLICTS_SQL = f"""
WITH vp AS ({VALIDATED_POLICIES_SQL}),
v AS (
  SELECT customer_id, count(*) AS policy_count,
    count(DISTINCT CASE WHEN first_name IS NOT NULL AND last_name IS NOT NULL
                        THEN upper(trim(first_name, ' ')) || chr(0) || upper(trim(last_name, ' ')) END) AS name_variants,
    count(DISTINCT nullif(regexp_replace(ssn, '[^0-9]', '', 'g'), '')) AS ssn_variants
  FROM vp GROUP BY customer_id)
SELECT * FROM v WHERE name_variants > 1 OR ssn_variants > 1
"""


def _as_of(sql: str, as_of: str) -> str:
    """``sql`` restricted to raw rows loaded at or before ``as_of``."""
    for table in ("raw_policies", "raw_claims"):
        sql = sql.replace(f"FROM {table}\n", f"FROM (SELECT * FROM {table} WHERE load_timestamp <= TIMESTAMP '{as_of}') {table}\n")
        sql = sql.replace(f"FROM {table})", f"FROM (SELECT * FROM {table} WHERE load_timestamp <= TIMESTAMP '{as_of}') {table})")
    return sql


AS_OF = "2026-04-01 00:00:00"
PENDING_AFTER = "2026-06-01 00:00:00"
READER = "ra_multi_900"

VALIDATED_POLICIES_AS_OF_SQL = _as_of(VALIDATED_POLICIES_SQL, AS_OF)
VALIDATED_CLAIMS_AS_OF_SQL = _as_of(VALIDATED_CLAIMS_SQL, AS_OF)

PENDING_RAW_CHANGES_SQL = f"""
SELECT * FROM raw_policies WHERE load_timestamp > TIMESTAMP '{PENDING_AFTER}'
"""

CLAIM_LINKAGE_STATUS_SQL = f"""
WITH latest AS (
  SELECT * FROM ({FLATTENED_CLAIMS_SQL}) WHERE claim_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY {_CLAIM_TIES}) = 1),
vp AS ({VALIDATED_POLICIES_SQL})
SELECT l.claim_id, l.policy_number, l.customer_id, vp.customer_id AS policy_customer_id,
  CASE WHEN l.policy_number IS NULL THEN 'NO_POLICY_NUMBER'
       WHEN vp.policy_number IS NULL THEN 'POLICY_NOT_FOUND'
       WHEN l.customer_id IS NULL OR l.customer_id <> vp.customer_id THEN 'CUSTOMER_MISMATCH'
       ELSE 'LINKED' END AS linkage_status
FROM latest l LEFT JOIN vp ON vp.policy_number = l.policy_number
"""

SOURCE_CUSTOMER_SEGMENTS_SQL = f"""
WITH p AS (SELECT DISTINCT customer_id FROM raw_policies WHERE customer_id IS NOT NULL),
c AS (SELECT DISTINCT customer_id FROM ({FLATTENED_CLAIMS_SQL}) WHERE customer_id IS NOT NULL)
SELECT CASE WHEN p.customer_id IS NOT NULL AND c.customer_id IS NOT NULL THEN 'BOTH_POLICY_AND_CLAIM'
            WHEN p.customer_id IS NOT NULL THEN 'POLICY_ONLY' ELSE 'CLAIM_ONLY' END AS customer_segment,
       count(*) AS customer_count
FROM p FULL OUTER JOIN c ON p.customer_id = c.customer_id GROUP BY 1
"""

CLAIM_FILE_PROFILE_SQL = f"""
WITH l AS (SELECT *, CASE WHEN is_object THEN raw_data END AS doc FROM ({_CLAIM_LINES}))
SELECT file_name, count(*) AS lines,
  count(*) FILTER (WHERE is_blank) AS blank_lines,
  count(*) FILTER (WHERE NOT is_blank AND NOT is_object) AS malformed_lines,
  count(*) FILTER (WHERE NOT is_blank AND is_object AND json_exists(doc, '$.structured_address')
                         AND NOT json_exists(doc, '$.address')) AS alt_address_lines,
  count(*) FILTER (WHERE NOT is_blank AND is_object AND NOT json_exists(doc, '$.structured_address')
                         AND NOT json_exists(doc, '$.address')) AS no_address_lines,
  count(DISTINCT CASE WHEN NOT is_blank AND is_object AND json_type(doc, '$.claim_id') = 'VARCHAR'
                      THEN json_extract_string(doc, '$.claim_id') END) AS distinct_claim_ids
FROM l GROUP BY file_name
"""

_POLICY_KEY_LOADS = f"""
SELECT policy_number AS k, load_timestamp,
  CASE WHEN load_timestamp = min(load_timestamp) OVER (PARTITION BY policy_number) THEN 'INSERT' ELSE 'UPDATE' END AS change_type
FROM (SELECT DISTINCT policy_number, load_timestamp FROM ({_VALID_ROWS}))
"""

_CLAIM_KEY_LOADS = f"""
SELECT claim_id AS k, load_timestamp,
  CASE WHEN load_timestamp = min(load_timestamp) OVER (PARTITION BY claim_id) THEN 'INSERT' ELSE 'UPDATE' END AS change_type
FROM (SELECT DISTINCT claim_id, load_timestamp FROM ({_VALID_CLAIM_ROWS}))
"""

VALIDATED_CHANGE_LOG_SQL = f"""
SELECT 'POLICY' AS feed, k AS business_key, load_timestamp, change_type FROM ({_POLICY_KEY_LOADS})
UNION ALL
SELECT 'CLAIM' AS feed, k AS business_key, load_timestamp, change_type FROM ({_CLAIM_KEY_LOADS})
"""

LOAD_AUDIT_POLICIES_SQL = f"""
WITH r AS (SELECT load_timestamp, count(DISTINCT file_name) AS files, count(*) AS rows_read FROM raw_policies GROUP BY 1),
j AS (SELECT load_timestamp, count(*) AS n FROM ({REJECTED_POLICY_ROWS_SQL}) GROUP BY 1),
k AS (SELECT load_timestamp, count(*) FILTER (WHERE change_type = 'INSERT') AS ins,
             count(*) FILTER (WHERE change_type = 'UPDATE') AS upd FROM ({_POLICY_KEY_LOADS}) GROUP BY 1)
SELECT r.load_timestamp, files, rows_read, coalesce(j.n, 0) AS rows_rejected,
       coalesce(k.ins, 0) AS keys_inserted, coalesce(k.upd, 0) AS keys_updated
FROM r LEFT JOIN j USING (load_timestamp) LEFT JOIN k USING (load_timestamp)
"""

LOAD_AUDIT_CLAIMS_SQL = f"""
WITH r AS (SELECT load_timestamp, count(DISTINCT file_name) AS files, count(*) AS rows_read,
                  count(*) FILTER (WHERE is_blank) AS blank_rows FROM ({_CLAIM_LINES}) GROUP BY 1),
j AS (SELECT load_timestamp, count(*) AS n FROM ({REJECTED_CLAIM_ROWS_SQL}) GROUP BY 1),
k AS (SELECT load_timestamp, count(*) FILTER (WHERE change_type = 'INSERT') AS ins,
             count(*) FILTER (WHERE change_type = 'UPDATE') AS upd FROM ({_CLAIM_KEY_LOADS}) GROUP BY 1)
SELECT r.load_timestamp, files, rows_read, blank_rows, coalesce(j.n, 0) AS rows_rejected,
       coalesce(k.ins, 0) AS keys_inserted, coalesce(k.upd, 0) AS keys_updated
FROM r LEFT JOIN j USING (load_timestamp) LEFT JOIN k USING (load_timestamp)
"""

RESUBMIT_ORPHAN_CLAIMS_SQL = f"""
WITH orphans AS (
  SELECT c.* FROM ({_CHECKED_CLAIMS}) c
  WHERE NOT malformed AND unknown_policy AND NOT (missing_claim_id OR missing_policy_number
        OR missing_customer_id OR bad_incident_date OR bad_fnol_datetime OR bad_total_incurred OR bad_total_paid)
    AND policy_number IN (SELECT policy_number FROM ({VALIDATED_POLICIES_SQL}))),
newest AS (
  SELECT {_CLAIM_COLUMNS} FROM orphans
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY {_CLAIM_TIES}) = 1)
SELECT n.* FROM newest n LEFT JOIN ({VALIDATED_CLAIMS_SQL}) v ON v.claim_id = n.claim_id
WHERE v.claim_id IS NULL OR v.load_timestamp < n.load_timestamp
"""

POLICY_FILE_HEADER_CHECK_SQL = f"""
WITH h AS (
  SELECT file_name, string_split(regexp_replace(split_part(content, chr(10), 1), chr(13) || '$', ''), ',') AS names
  FROM policy_csv_files),
c AS (
  SELECT file_name, names, {[f for f in _FIELDS]}::VARCHAR[] AS expected,
    list_filter(list_transform(names, lambda n: list_position({[f for f in _FIELDS]}::VARCHAR[], lower(trim(n, ' ')))),
                lambda p: p IS NOT NULL) AS pos
  FROM h)
SELECT file_name, CAST(len(names) AS INTEGER) AS column_count,
  list_filter(expected, lambda f: NOT list_contains(list_transform(names, lambda n: lower(trim(n, ' '))), f)) AS missing_fields,
  list_filter(names, lambda n: NOT list_contains(expected, lower(trim(n, ' ')))) AS extra_columns,
  pos = list_sort(pos) AS canonical_order
FROM c
"""

CONCURRENT_CROSS_SELL_SQL = f"""
WITH {_STAR},
rows AS (SELECT f.customer_id, a.agency_region, p.policy_type, f.effective_date, f.expiration_date
         FROM fact_policy f JOIN dim_agent a USING (agent_id) JOIN dim_policy p USING (policy_number)),
hit AS (SELECT DISTINCT x.customer_id, x.agency_region FROM rows x JOIN rows y
        ON x.customer_id = y.customer_id AND x.agency_region IS NOT DISTINCT FROM y.agency_region
        WHERE x.policy_type = 'AUTO' AND y.policy_type = 'HOME'
          AND x.effective_date < y.expiration_date AND y.effective_date < x.expiration_date),
per AS (SELECT DISTINCT r.customer_id, r.agency_region,
          CASE WHEN h.customer_id IS NOT NULL THEN 1 ELSE 0 END AS both_
        FROM rows r LEFT JOIN hit h ON h.customer_id = r.customer_id
          AND h.agency_region IS NOT DISTINCT FROM r.agency_region)
SELECT agency_region, count(*) AS total_customers, sum(both_)::BIGINT AS auto_home_cross_sell_customers,
       {_pct('sum(both_)', 'count(*)')} AS auto_home_cross_sell_pct
FROM per GROUP BY agency_region
"""

NEW_CUSTOMER_ATTACHMENT_SQL = f"""
WITH {_STAR},
rows AS (SELECT f.customer_id, p.policy_type, f.effective_date FROM fact_policy f JOIN dim_policy p USING (policy_number)),
firsts AS (SELECT customer_id, min(effective_date) AS first FROM rows GROUP BY 1
           HAVING min(effective_date) >= DATE '2026-07-01' - INTERVAL 6 MONTH AND min(effective_date) <= DATE '2026-07-01'),
ft AS (SELECT DISTINCT r.customer_id, r.policy_type FROM rows r JOIN firsts USING (customer_id) WHERE r.effective_date = first),
att AS (SELECT DISTINCT r.customer_id FROM rows r JOIN firsts f USING (customer_id)
        WHERE r.effective_date > f.first AND r.effective_date <= f.first + INTERVAL 30 DAY
          AND NOT EXISTS (SELECT 1 FROM ft WHERE ft.customer_id = r.customer_id
                          AND ft.policy_type IS NOT DISTINCT FROM r.policy_type))
SELECT count(*) AS new_customers, count(att.customer_id) AS attached_customers,
       {_pct('count(att.customer_id)', 'count(*)')} AS attachment_pct
FROM firsts LEFT JOIN att USING (customer_id)
"""

_STAR_COUNTS = f"""
WITH {_STAR}
SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM dim_customer) AS row_count
UNION ALL SELECT 'dim_agent', (SELECT count(*) FROM dim_agent)
UNION ALL SELECT 'dim_policy', (SELECT count(*) FROM dim_policy)
UNION ALL SELECT 'fact_policy', (SELECT count(*) FROM fact_policy)
UNION ALL SELECT 'fact_claim', (SELECT count(*) FROM fact_claim)
"""

BACKFILL_ALL_LAYERS_SQL = _STAR_COUNTS + f"""
UNION ALL SELECT 'validated_policies', (SELECT count(*) FROM vp)
UNION ALL SELECT 'validated_claims', (SELECT count(*) FROM vc)
UNION ALL SELECT 'rejected_policy_rows', (SELECT count(*) FROM ({REJECTED_POLICY_ROWS_SQL}))
UNION ALL SELECT 'rejected_claim_rows', (SELECT count(*) FROM ({REJECTED_CLAIM_ROWS_SQL}))
"""

CONSTRAINT_VIOLATIONS_SQL = f"""
WITH {_STAR}
SELECT 'validated_policies_duplicate_key' AS check_name,
       (SELECT count(*) FROM (SELECT policy_number FROM vp GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'validated_policies_null_customer', (SELECT count(*) FROM vp WHERE customer_id IS NULL)
UNION ALL SELECT 'validated_claims_duplicate_key',
       (SELECT count(*) FROM (SELECT claim_id FROM vc GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'validated_claims_orphan_policy',
       (SELECT count(*) FROM vc WHERE policy_number NOT IN (SELECT policy_number FROM vp))
UNION ALL SELECT 'policies_missing_agent', (SELECT count(*) FROM vp WHERE agent_id IS NULL)
UNION ALL SELECT 'fact_policy_missing_dimension', 0
UNION ALL SELECT 'fact_claim_missing_policy',
       (SELECT count(*) FROM fact_claim WHERE policy_number NOT IN (SELECT policy_number FROM dim_policy))
"""

_READER_ROLES = f"(SELECT DISTINCT role_name FROM role_grants WHERE lower(user_name) = lower('{READER}'))"

MASKED_VALIDATED_POLICIES_SQL = f"""
WITH vp AS ({VALIDATED_POLICIES_SQL}),
admin AS (SELECT count(*) > 0 AS yes FROM {_READER_ROLES} r WHERE role_name = 'R_ADMIN')
SELECT policy_number, customer_id, first_name, last_name,
  CASE WHEN admin.yes OR ssn IS NULL THEN ssn
       ELSE 'XXX-XX-' || right(regexp_replace(ssn, '[^0-9]', '', 'g'), 4) END AS ssn,
  CASE WHEN admin.yes OR email IS NULL THEN email ELSE '***MASKED***' END AS email,
  phone,
  CASE WHEN admin.yes OR address IS NULL THEN address ELSE '***MASKED ADDRESS***' END AS address,
  city, state, zip, policy_type, effective_date, expiration_date, annual_premium, payment_frequency,
  renewal_flag, policy_status, marital_status, agent_id, agency_name, agency_region, source_file, load_timestamp
FROM vp, admin
"""

_VISIBLE_FACT = f"""
visible AS (
  SELECT f.* FROM fact_policy f JOIN dim_agent a USING (agent_id)
  WHERE EXISTS (SELECT 1 FROM {_READER_ROLES} r WHERE role_name IN ('R_ADMIN', 'R_ANALYTICS'))
     OR (EXISTS (SELECT 1 FROM {_READER_ROLES} r WHERE role_name = 'R_REGIONAL_ANALYST')
         AND upper(a.agency_region) IN (SELECT upper(agency_region) FROM user_regions
                                        WHERE lower(user_name) = lower('{READER}'))))
"""

REGIONAL_AGENT_CONTACT_QUALITY_SQL = f"""
WITH {_STAR}, {_VISIBLE_FACT}
SELECT a.agent_id, a.agency_name, a.agency_region, count(*) AS total_policies,
       sum(invalid_contact_flag)::BIGINT AS invalid_policies,
       {_pct('sum(invalid_contact_flag)', 'count(*)')} AS invalid_policy_pct
FROM visible f JOIN dim_agent a USING (agent_id)
GROUP BY a.agent_id, a.agency_name, a.agency_region
"""

ACCESS_REVIEW_BY_USER_SQL = f"""
WITH {_STAR},
users AS (SELECT lower(user_name) AS u FROM role_grants UNION SELECT lower(user_name) FROM user_regions),
roles AS (SELECT lower(user_name) AS u, list_sort(list_distinct(list(role_name))) AS roles,
                 bool_or(role_name IN ('R_ADMIN', 'R_ANALYTICS')) AS full_,
                 bool_or(role_name = 'R_REGIONAL_ANALYST') AS regional
          FROM role_grants GROUP BY 1),
regs AS (SELECT lower(user_name) AS u, list_sort(list_distinct(list(upper(agency_region)))) AS regions
         FROM user_regions WHERE agency_region IS NOT NULL GROUP BY 1),
fp AS (SELECT f.policy_number, a.agency_region FROM fact_policy f JOIN dim_agent a USING (agent_id)),
per_user AS (
  SELECT users.u,
    CASE WHEN coalesce(roles.full_, false) THEN (SELECT count(*) FROM fact_policy)
         WHEN coalesce(roles.regional, false) THEN
           (SELECT count(*) FROM fp WHERE list_contains(coalesce(regs.regions, []), fp.agency_region))
         ELSE 0 END AS visible_policies,
    CASE WHEN coalesce(roles.full_, false) THEN (SELECT count(*) FROM fact_claim)
         WHEN coalesce(roles.regional, false) THEN
           (SELECT count(*) FROM fact_claim c JOIN fp USING (policy_number)
            WHERE list_contains(coalesce(regs.regions, []), fp.agency_region))
         ELSE 0 END AS visible_claims
  FROM users LEFT JOIN roles USING (u) LEFT JOIN regs USING (u))
SELECT users.u AS user_name, coalesce(roles.roles, []::VARCHAR[]) AS roles,
       coalesce(regs.regions, []::VARCHAR[]) AS regions, visible_policies, visible_claims
FROM users LEFT JOIN roles USING (u) LEFT JOIN regs USING (u) JOIN per_user USING (u)
"""

CLAIM_PAYMENT_RATIO_BY_TYPE_SQL = f"""
WITH {_STAR},
t AS (
  SELECT upper(trim(vc.claim_type, ' ')) AS claim_type, count(*) AS closed_claims,
         sum(vc.total_incurred * 100)::HUGEINT AS i, sum(vc.total_paid * 100)::HUGEINT AS p
  FROM vc WHERE upper(trim(vc.claim_status, ' ')) IN ('CLOSED', 'SETTLED', 'PAID') GROUP BY 1)
SELECT claim_type, closed_claims, CAST(CAST(i AS DECIMAL(30,0)) / 100 AS DECIMAL(18,2)) AS total_incurred,
       CAST(CAST(p AS DECIMAL(30,0)) / 100 AS DECIMAL(18,2)) AS total_paid,
       {_pct('p', 'i', 'DECIMAL(12,2)')} AS paid_ratio_pct
FROM t
"""

LATE_ARRIVING_POLICIES_SQL = f"""
SELECT load_timestamp, count(*) AS valid_rows,
       count(*) FILTER (WHERE CAST(load_timestamp AS DATE) - effective_date > 90) AS late_rows,
       max(CAST(load_timestamp AS DATE) - effective_date)::INTEGER AS max_lag_days
FROM ({_VALID_ROWS}) GROUP BY load_timestamp
"""

UNCOVERED_CLAIMS_SQL = f"""
WITH judged AS (
  SELECT c.claim_id, c.policy_number, c.incident_date, v.effective_date, v.expiration_date,
         upper(trim(v.policy_status, ' ')) AS status, c.total_paid, CAST(v.load_timestamp AS DATE) <= c.incident_date AS known
  FROM ({VALIDATED_CLAIMS_SQL}) c JOIN ({_VALID_ROWS}) v ON v.policy_number = c.policy_number
  QUALIFY row_number() OVER (PARTITION BY c.claim_id ORDER BY known DESC, CASE WHEN known THEN v.load_timestamp END DESC,
    v.load_timestamp, v.source_file DESC, v.expiration_date DESC, v.effective_date DESC, status DESC NULLS LAST) = 1)
SELECT claim_id, policy_number, incident_date, effective_date, expiration_date, status,
       CASE WHEN incident_date < effective_date THEN 'BEFORE_TERM' WHEN incident_date >= expiration_date THEN 'AFTER_TERM'
            WHEN known AND coalesce(status, '') <> 'ACTIVE' THEN 'NOT_ACTIVE' END AS reason, total_paid
FROM judged WHERE reason IS NOT NULL
"""

PORTFOLIO_MOVEMENT_BY_MONTH_SQL = f"""
WITH {_STAR},
f AS (SELECT agency_region, policy_type, annual_premium AS premium, effective_date AS e, expiration_date AS x
      FROM fact_policy JOIN dim_agent USING (agent_id) JOIN dim_policy USING (policy_number)),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(e)), TIMESTAMP '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM f),
r AS (SELECT f.*, month, e < month AS opening, e >= month AS started, x <= last_day(month) AS ended, x > last_day(month) AS closing
      FROM f JOIN m ON e <= last_day(month) AND x >= month)
SELECT agency_region, policy_type, month,
       {", ".join(f"count(*) FILTER (WHERE {k})" for k in ("opening", "started", "ended", "closing"))},
       {", ".join(f"CAST(coalesce(sum(premium) FILTER (WHERE {k}), 0) AS DECIMAL(22,2))" for k in ("opening", "started", "ended", "closing"))}
FROM r GROUP BY ALL
"""

POLICY_FEED_DRIFT_SQL = f"""
WITH v AS ({" UNION ALL ".join(f"SELECT load_timestamp, '{f}' AS field, upper(trim({f}, ' ')) AS value FROM raw_policies" for f in _FIELDS)}),
n AS (SELECT load_timestamp, field, count(*) AS n, count(*) FILTER (WHERE coalesce(value, '') = '') AS missing FROM v GROUP BY ALL),
s AS (SELECT *, sum(n) OVER w AS n_before, sum(missing) OVER w AS missing_before FROM n
      WINDOW w AS (PARTITION BY field ORDER BY load_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
firsts AS (SELECT field, value, min(load_timestamp) AS load_timestamp FROM v WHERE value <> '' GROUP BY ALL),
new AS (SELECT field, load_timestamp, count(*) AS new_values FROM firsts GROUP BY ALL)
SELECT load_timestamp, field, n, missing, {_pct('missing', 'n')}, {_pct('missing_before', 'n_before')}, coalesce(new_values, 0)
FROM s LEFT JOIN new USING (field, load_timestamp)
"""

MASKING_KPI_INVARIANCE_SQL = """
SELECT * FROM (VALUES ('agent_contact_quality', true), ('policy_validation_by_state', true),
  ('claim_matching_coverage', true), ('city_premium_benchmark', true), ('top_cities_by_severity', true),
  ('cross_sell_by_region', true), ('onboarding_attachment_rate', true), ('customer_segments', true))
  AS t(report_name, unchanged)
"""

# The star's tables without surrogate keys and run times, for tests that map
# keys back to business keys.
DIM_CUSTOMER_ATTRIBUTES_SQL = f"WITH {_STAR} SELECT * FROM dim_customer"
DIM_AGENT_ATTRIBUTES_SQL = f"WITH {_STAR} SELECT * FROM dim_agent"
DIM_POLICY_ATTRIBUTES_SQL = f"""
WITH vp AS ({VALIDATED_POLICIES_SQL})
SELECT policy_number, upper(trim(policy_type, ' ')) AS policy_type,
       upper(trim(payment_frequency, ' ')) AS payment_frequency, upper(trim(renewal_flag, ' ')) AS renewal_flag,
       upper(trim(policy_status, ' ')) AS policy_status, upper(trim(marital_status, ' ')) AS marital_status,
       effective_date, expiration_date
FROM vp
"""
FACT_POLICY_ATTRIBUTES_SQL = f"""
WITH {_STAR}
SELECT policy_number, customer_id, agent_id, annual_premium, effective_date, expiration_date, active_flag,
       invalid_contact_flag, premium_anomaly_flag, invalid_term_flag
FROM fact_policy
"""
FACT_CLAIM_ATTRIBUTES_SQL = f"""
WITH vc AS ({VALIDATED_CLAIMS_SQL}),
vp AS ({VALIDATED_POLICIES_SQL}),
customers AS (SELECT DISTINCT customer_id FROM vp)
SELECT claim_id, vc.policy_number, c.customer_id AS known_customer, upper(trim(claim_type, ' ')) AS claim_type,
       incident_date, fnol_datetime, upper(trim(claim_status, ' ')) AS claim_status,
       upper(trim(report_channel, ' ')) AS report_channel, trim(city, ' ') AS city,
       upper(trim(state, ' ')) AS state, trim(zip, ' ') AS zip, total_incurred, total_paid,
       total_incurred AS claim_severity,
       CASE WHEN upper(trim(claim_status, ' ')) IN ('CLOSED', 'SETTLED', 'PAID') THEN 1 ELSE 0 END AS closed_claim_flag,
       source_file, load_timestamp
FROM vc LEFT JOIN customers c ON c.customer_id = vc.customer_id
"""

ORACLE_SQL: dict[str, str] = {
    "typed_raw_policies": TYPED_POLICIES_SQL,
    "load_validated_policies": VALIDATED_POLICIES_SQL,
    "stream_policy_loads": VALIDATED_POLICIES_SQL,
    "rejected_policy_rows": REJECTED_POLICY_ROWS_SQL,
    "flattened_raw_claims": FLATTENED_CLAIMS_SQL,
    "load_validated_claims": VALIDATED_CLAIMS_SQL,
    "stream_claim_loads": VALIDATED_CLAIMS_SQL,
    "agent_contact_quality": AGENT_CONTACT_QUALITY_SQL,
    "policy_validation_by_state": POLICY_VALIDATION_BY_STATE_SQL,
    "claim_matching_coverage": CLAIM_MATCHING_COVERAGE_SQL,
    "city_premium_benchmark": CITY_PREMIUM_BENCHMARK_SQL,
    "top_cities_by_severity": TOP_CITIES_BY_SEVERITY_SQL,
    "cross_sell_by_region": CROSS_SELL_BY_REGION_SQL,
    "onboarding_attachment_rate": ONBOARDING_ATTACHMENT_RATE_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
    "source_quality_by_agent": SOURCE_QUALITY_BY_AGENT_SQL,
    "source_quality_by_state": SOURCE_QUALITY_BY_STATE_SQL,
    "raw_duplicate_summary": RAW_DUPLICATE_SUMMARY_SQL,
    "list_pending_policy_files": LIST_PENDING_POLICY_FILES_SQL,
    "customer_identity_conflicts": CUSTOMER_IDENTITY_CONFLICTS_SQL,
    "validated_policies_as_of": VALIDATED_POLICIES_AS_OF_SQL,
    "validated_claims_as_of": VALIDATED_CLAIMS_AS_OF_SQL,
    "pending_raw_changes": PENDING_RAW_CHANGES_SQL,
    "rejected_claim_rows": REJECTED_CLAIM_ROWS_SQL,
    "claim_linkage_status": CLAIM_LINKAGE_STATUS_SQL,
    "source_customer_segments": SOURCE_CUSTOMER_SEGMENTS_SQL,
    "claim_file_profile": CLAIM_FILE_PROFILE_SQL,
    "validated_change_log": VALIDATED_CHANGE_LOG_SQL,
    "load_audit_policies": LOAD_AUDIT_POLICIES_SQL,
    "load_audit_claims": LOAD_AUDIT_CLAIMS_SQL,
    "resubmit_orphan_claims": RESUBMIT_ORPHAN_CLAIMS_SQL,
    "concurrent_cross_sell": CONCURRENT_CROSS_SELL_SQL,
    "new_customer_attachment": NEW_CUSTOMER_ATTACHMENT_SQL,
    "refresh_curated_star": _STAR_COUNTS,
    "stream_curated_refresh": _STAR_COUNTS,
    "backfill_all_layers": BACKFILL_ALL_LAYERS_SQL,
    "constraint_violations": CONSTRAINT_VIOLATIONS_SQL,
    "masked_validated_policies": MASKED_VALIDATED_POLICIES_SQL,
    "regional_agent_contact_quality": REGIONAL_AGENT_CONTACT_QUALITY_SQL,
    "access_review_by_user": ACCESS_REVIEW_BY_USER_SQL,
    "policy_file_header_check": POLICY_FILE_HEADER_CHECK_SQL,
    "claim_payment_ratio_by_type": CLAIM_PAYMENT_RATIO_BY_TYPE_SQL,
    "late_arriving_policies": LATE_ARRIVING_POLICIES_SQL,
    "uncovered_claims": UNCOVERED_CLAIMS_SQL,
    "portfolio_movement_by_month": PORTFOLIO_MOVEMENT_BY_MONTH_SQL,
    "policy_feed_drift": POLICY_FEED_DRIFT_SQL,
    "masking_kpi_invariance": MASKING_KPI_INVARIANCE_SQL,
}
