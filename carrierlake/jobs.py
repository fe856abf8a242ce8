"""Entry points: one function per job, each taking ``(spark, folder)``.

``folder`` holds the landed tables as Parquet (``raw_policies``,
``raw_claims``, ``policy_csv_files``, ``user_regions``, ``role_grants``).
Jobs that build layers write them below the session's checkpoint folder in a
fresh run folder and return what they wrote, read back from storage.

Reports read the curated star built from ``folder``; within one session the
star of a folder is built once and then read by every report, the way report
views read a published curated layer.  It is built again once the landed tables
have changed.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierlake.operators.components import connected_components
from carrierlake.operators.sketches import approx_distinct, approx_quantiles
from carrierlake.plans import audit as A
from carrierlake.plans import governance as G
from carrierlake.plans import history as H
from carrierlake.plans import incremental as I
from carrierlake.plans import people
from carrierlake.plans import pipeline as P
from carrierlake.plans import quality as Q
from carrierlake.plans import reports as R
from carrierlake.plans import validated as V
from carrierlake.plans import withdrawal as W
from carrierlake.schemas import STAR_TABLES
from carrierlake.session import run_folder
from carrierlake.sources import policy_csv as CSV
from carrierlake.sources.claims import flatten_claims
from carrierlake.sources.raw_layer import raw_claim_layer, raw_policy_layer
from carrierlake.sources.raw import raw_claims, raw_policies, read_table, type_policies
from carrierlake.streaming import loads as S

# Defaults of the parameterised jobs.
DEFAULT_READER = "ra_multi_900"
DEFAULT_AS_OF = "2026-04-01 00:00:00"
DEFAULT_PENDING_AFTER = "2026-06-01 00:00:00"
DEFAULT_ATTACHMENT_AS_OF = "2026-07-01"

# The layers built in this session, with the state of the landed tables they were built from.
_BUILT: dict[tuple[str, str], tuple[list, str]] = {}


def _landed_state(spark: SparkSession, folder: str) -> list[tuple[int, int, int]]:
    """Size, number of files and modification time of the landed tables that layers are built from."""
    state = []
    for name in ("raw_policies", "raw_claims"):
        place = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
        system = place.getFileSystem(spark._jsc.hadoopConfiguration())
        content = system.getContentSummary(place)
        state.append((content.getLength(), content.getFileCount(), system.getFileStatus(place).getModificationTime()))
    return state


def _curated_root(spark: SparkSession, folder: str) -> str:
    """Folder of the layers built from ``folder`` in this session, built on first use and after new data landed."""
    key = (spark.sparkContext.applicationId, folder.rstrip("/"))
    landed = _landed_state(spark, folder)
    built_from, root = _BUILT.get(key, (None, None))
    if built_from != landed or P.star_layer(spark, root).current_version() is None:
        root = run_folder(spark, "layers")
        P.backfill(spark, root, raw_policies(spark, folder), raw_claims(spark, folder),
                   datetime.now().replace(microsecond=0))
        _BUILT[key] = landed, root
    return root


def star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The published star built from the landed tables of ``folder``."""
    return P.star_layer(spark, _curated_root(spark, folder)).read_all()


def validated_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The published validated policy and claim tables built from ``folder``."""
    root = _curated_root(spark, folder)
    return (P.policy_layer(spark, root).read("validated_policies"),
            P.claim_layer(spark, root).read("validated_claims"))


# --- raw and validated layers ---------------------------------------------------

def typed_raw_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw policy row with both dates and the premium parsed (NULL where parsing fails); other columns unchanged."""
    return type_policies(raw_policies(spark, folder))


def flattened_raw_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed claim line that holds one JSON object, flattened to typed claim columns with lineage."""
    return flatten_claims(raw_claims(spark, folder))


def load_validated_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all raw policy loads and upsert them into a new validated table."""
    root = run_folder(spark, "validated")
    P.load_policies(spark, root, raw_policies(spark, folder), "backfill")
    return P.policy_layer(spark, root).read("validated_policies")


def load_validated_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Load policies, then validate all raw claim loads against them and upsert."""
    root = run_folder(spark, "validated")
    P.load_policies(spark, root, raw_policies(spark, folder), "backfill")
    P.load_claims(spark, root, raw_claims(spark, folder), "backfill")
    return P.claim_layer(spark, root).read("validated_claims")


def validated_policies_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The validated policy table as it stood after the loads up to ``as_of``."""
    return V.validated_policies(raw_policies(spark, folder), as_of)


def validated_claims_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The validated claim table as it stood after the loads up to ``as_of``."""
    return V.validated_claims(raw_claims(spark, folder), raw_policies(spark, folder), as_of)


def rejected_policy_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of a full load: raw policy rows failing validation, with their rules."""
    root = run_folder(spark, "quarantine")
    P.load_policies(spark, root, raw_policies(spark, folder), "backfill")
    return P.policy_quarantine(spark, root).read()


def rejected_claim_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of a full load: malformed or invalid claim lines, with their rules."""
    root = run_folder(spark, "quarantine")
    P.load_policies(spark, root, raw_policies(spark, folder), "backfill")
    P.load_claims(spark, root, raw_claims(spark, folder), "backfill")
    return P.claim_quarantine(spark, root).read()


def resubmit_orphan_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined claims whose policy has arrived since, upserted again.

    Runs the loads into a new run folder, then resubmits: the returned claims
    are upserted into that folder's validated claims and leave its quarantine.
    """
    root = run_folder(spark, "resubmit")
    P.load_policies(spark, root, raw_policies(spark, folder), "backfill")
    P.load_claims(spark, root, raw_claims(spark, folder), "backfill")
    return P.resubmit_orphan_claims(spark, root)


def validated_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed written by a full load: INSERT or UPDATE per key and load."""
    return P.change_log(spark, _curated_root(spark, folder)).read()


def stamp_batch_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Raw policy rows with a load number and a SHA-256 hash of their 22 fields."""
    return A.stamp_batch_hash(raw_policies(spark, folder))


def load_audit_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Per policy load: files, rows read and rejected, policies inserted and updated, as the loads wrote them."""
    return P.policy_audit_log(spark, _curated_root(spark, folder)).read()


def load_audit_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Per claim load: files, lines read, blank and rejected lines, claims inserted and updated, as the loads wrote them."""
    return P.claim_audit_log(spark, _curated_root(spark, folder)).read()


def pending_raw_changes(spark: SparkSession, folder: str, after: str = DEFAULT_PENDING_AFTER) -> DataFrame:
    """Raw policy rows landed after ``after``, read without consuming them."""
    return Q.pending_raw_changes(raw_policies(spark, folder), after)


def raw_duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed policy file: rows, repeated records, repeated keys and how often it was loaded."""
    return Q.raw_duplicate_summary(raw_policies(spark, folder))


def claim_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed claim file: lines, blank and malformed lines, address variants and distinct claim ids."""
    return A.claim_file_profile(raw_claims(spark, folder))


# --- landing area ---------------------------------------------------------------

def _policy_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "policy_csv_files")


def list_pending_policy_files(spark: SparkSession, folder: str) -> DataFrame:
    """Pending policy files with their size in bytes and modification time."""
    return CSV.list_files(_policy_files(spark, folder))


def policy_file_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each pending policy file's header against the 22 fields: missing, unknown and reordered columns."""
    return CSV.header_check(_policy_files(spark, folder))


def ingest_policy_csv_files(spark: SparkSession, folder: str, load_time: datetime | None = None) -> DataFrame:
    """Parse every pending policy file once and append the records to a raw layer."""
    raw = raw_policy_layer(spark, run_folder(spark, "raw"))
    raw.ingest(_policy_files(spark, folder), load_time or datetime.now().replace(microsecond=0))
    return raw.read()


def ingest_claim_files(spark: SparkSession, folder: str, load_time: datetime | None = None) -> DataFrame:
    """Append every line of the pending claim files to a raw layer, as written, each file once."""
    raw = raw_claim_layer(spark, run_folder(spark, "raw"))
    raw.ingest(read_table(spark, folder, "claim_json_files"), load_time or datetime.now().replace(microsecond=0))
    return raw.read()


def load_pending_files(spark: SparkSession, folder: str, load_time: datetime | None = None) -> DataFrame:
    """Rows per table before and after all pending files are taken into layers built from the landed tables.

    The files land one second after the last stored load unless ``load_time``
    is given.  The layers are built in a new folder first, as a deployment
    that has been running would have them.
    """
    root = run_folder(spark, "deployment")
    stored = {"raw_policies": raw_policies(spark, folder), "raw_claims": raw_claims(spark, folder)}
    if load_time is None:
        last = [rows.agg(F.max("load_timestamp")).first()[0] for rows in stored.values()]
        load_time = max((t for t in last if t), default=datetime.now().replace(microsecond=0)) + timedelta(seconds=1)
    I.land_tables(spark, root, **stored)
    I.load_landed(spark, root)
    return I.load_files(spark, root, _policy_files(spark, folder), read_table(spark, folder, "claim_json_files"), load_time)


def policy_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records of pending and partner policy files that do not fit their header, as written to the ingest quarantine."""
    files = _policy_files(spark, folder).unionByName(read_table(spark, folder, "partner_csv_files"))
    return P.file_quarantine(spark, run_folder(spark, "raw")).write_part(CSV.rejected_records(files), "pending")


def withdraw_policy_file(spark: SparkSession, folder: str, file_name: str | None = None) -> DataFrame:
    """Policies and claims that change when a policy file is withdrawn, by default the last one loaded.

    The layers are built in a new folder first; there the file's rows leave the
    validated tables and the star.
    """
    if file_name is None:
        last = raw_policies(spark, folder).agg(F.max(F.struct("load_timestamp", "file_name"))["file_name"]).first()[0]
        file_name = last or ""
    root, _ = _fresh_star(spark, folder)
    changed = W.withdraw_policy_file(spark, root, file_name)
    P.refresh_curated(spark, root)
    return changed


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of part files, on any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def _stream_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where a file stream finds a table: its own folder, or the folder its single file lies in."""
    path = f"{folder}/{name}.parquet"
    return path if _is_directory(spark, path) else folder


def _name_filter(spark: SparkSession, folder: str, name: str) -> str | None:
    """The file name a stream over the parent folder is held to; None for a table with its own folder."""
    return None if _is_directory(spark, f"{folder}/{name}.parquet") else f"{name}.parquet"


def stream_policy_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Take every file arrived so far with one availableNow run of the file stream."""
    raw_root = run_folder(spark, "raw")
    query = S.stream_policy_csv_files(spark, _stream_path(spark, folder, "policy_csv_files"), raw_root, f"{raw_root}/_checkpoint",
                                      pattern=_name_filter(spark, folder, "policy_csv_files"))
    query.awaitTermination()
    return raw_policy_layer(spark, raw_root).read()


# --- streaming loads -----------------------------------------------------------

def stream_policy_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The validated policy table after a file stream over the raw policies has taken every row."""
    root = run_folder(spark, "stream")
    S.stream_policy_loads(spark, _stream_path(spark, folder, "raw_policies"), root, f"{root}/_cp_policies",
                          pattern=_name_filter(spark, folder, "raw_policies")).awaitTermination()
    return P.policy_layer(spark, root).read("validated_policies")


def stream_claim_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The validated claim table after the policy stream and then the claim stream have run."""
    root = run_folder(spark, "stream")
    S.stream_policy_loads(spark, _stream_path(spark, folder, "raw_policies"), root, f"{root}/_cp_policies",
                          pattern=_name_filter(spark, folder, "raw_policies")).awaitTermination()
    S.stream_claim_loads(spark, _stream_path(spark, folder, "raw_claims"), root, f"{root}/_cp_claims",
                         pattern=_name_filter(spark, folder, "raw_claims")).awaitTermination()
    return P.claim_layer(spark, root).read("validated_claims")


def stream_curated_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per star table after the curated stream has consumed the whole change feed."""
    root = run_folder(spark, "stream")
    S.stream_policy_loads(spark, _stream_path(spark, folder, "raw_policies"), root, f"{root}/_cp_policies",
                          pattern=_name_filter(spark, folder, "raw_policies")).awaitTermination()
    S.stream_claim_loads(spark, _stream_path(spark, folder, "raw_claims"), root, f"{root}/_cp_claims",
                         pattern=_name_filter(spark, folder, "raw_claims")).awaitTermination()
    S.stream_curated_refresh(spark, P.change_log(spark, root).path, root, f"{root}/_cp_curated").awaitTermination()
    return P.star_layer(spark, root).row_counts(STAR_TABLES)


# --- curated layer --------------------------------------------------------------

def _fresh_star(spark: SparkSession, folder: str) -> tuple[str, dict[str, DataFrame]]:
    """Build every layer from the raw tables in a new run folder; returns it and the star."""
    root = run_folder(spark, "curated")
    P.backfill(spark, root, raw_policies(spark, folder), raw_claims(spark, folder),
               datetime.now().replace(microsecond=0))
    return root, P.star_layer(spark, root).read_all()


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension of a star built from the raw tables."""
    return _fresh_star(spark, folder)[1]["dim_customer"]


def build_dim_agent(spark: SparkSession, folder: str) -> DataFrame:
    """The agent dimension of a star built from the raw tables."""
    return _fresh_star(spark, folder)[1]["dim_agent"]


def build_dim_policy(spark: SparkSession, folder: str) -> DataFrame:
    """The policy dimension of a star built from the raw tables."""
    return _fresh_star(spark, folder)[1]["dim_policy"]


def build_fact_policy(spark: SparkSession, folder: str) -> DataFrame:
    """The policy fact of a star built from the raw tables."""
    return _fresh_star(spark, folder)[1]["fact_policy"]


def build_fact_claim(spark: SparkSession, folder: str) -> DataFrame:
    """The claim fact of a star built from the raw tables."""
    return _fresh_star(spark, folder)[1]["fact_claim"]


def refresh_curated_star(spark: SparkSession, folder: str) -> DataFrame:
    """Build the validated layers, refresh the star from them, report rows per table."""
    root, _ = _fresh_star(spark, folder)
    return P.star_layer(spark, root).row_counts(STAR_TABLES)


def backfill_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every layer from the whole raw layer and report rows per written table."""
    root, star_tables = _fresh_star(spark, folder)
    tables = {
        "validated_policies": P.policy_layer(spark, root).read("validated_policies"),
        "validated_claims": P.claim_layer(spark, root).read("validated_claims"),
        "rejected_policy_rows": P.policy_quarantine(spark, root).read(),
        "rejected_claim_rows": P.claim_quarantine(spark, root).read(),
        **{t: star_tables[t] for t in STAR_TABLES},
    }
    counts = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the key, not-null and reference constraints of the validated tables and the star."""
    from carrierlake.operators.constraints import star_constraint_violations

    policies, claims = validated_tables(spark, folder)
    return star_constraint_violations(policies, claims, star(spark, folder))


# --- reports --------------------------------------------------------------------

def agent_contact_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per agent, the share of policies whose customer's e-mail, phone or ZIP is missing or blank."""
    s = star(spark, folder)
    return R.agent_contact_quality(s["fact_policy"], s["dim_agent"])


def policy_validation_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer state, the share of policies with a premium anomaly or an invalid term."""
    s = star(spark, folder)
    return R.policy_validation_by_state(s["fact_policy"], s["dim_customer"])


def claim_matching_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """The share of active policies with at least one claim of any status."""
    s = star(spark, folder)
    return R.claim_matching_coverage(s["fact_policy"], s["fact_claim"])


def city_premium_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Mean premium per city against its state's mean, with the difference and a label."""
    s = star(spark, folder)
    return R.city_premium_benchmark(s["fact_policy"], s["dim_customer"])


def top_cities_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """The five cities per state with the highest mean severity of closed claims."""
    return R.top_cities_by_severity(star(spark, folder)["fact_claim"], 5)


def cross_sell_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per agency region, the share of customers holding both AUTO and HOME policies there."""
    s = star(spark, folder)
    return R.cross_sell_by_region(s["fact_policy"], s["dim_policy"], s["dim_agent"])


def onboarding_attachment_rate(spark: SparkSession, folder: str) -> DataFrame:
    """The share of customers starting another policy within 30 days of their first."""
    return R.onboarding_attachment_rate(star(spark, folder)["fact_policy"], 30)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with both policies and claims, only policies, or only claims in the star."""
    s = star(spark, folder)
    return R.customer_segments(s["fact_policy"], s["fact_claim"])


def concurrent_cross_sell(spark: SparkSession, folder: str) -> DataFrame:
    """Per agency region, the share of customers whose AUTO and HOME terms overlap."""
    s = star(spark, folder)
    return R.concurrent_cross_sell(s["fact_policy"], s["dim_policy"], s["dim_agent"])


def new_customer_attachment(spark: SparkSession, folder: str,
                            as_of: str = DEFAULT_ATTACHMENT_AS_OF) -> DataFrame:
    """Of customers who started in the six months to ``as_of``, the share adding another line within 30 days."""
    s = star(spark, folder)
    return R.new_customer_attachment(s["fact_policy"], s["dim_policy"], as_of, 30)


def approx_customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per agency region, policies and an HLL estimate of distinct customers."""
    s = star(spark, folder)
    rows = s["fact_policy"].select("agent_key", "customer_key").join(
        s["dim_agent"].select("agent_key", "agency_region"), "agent_key")
    return rows.groupBy("agency_region").agg(
        F.count(F.lit(1)).alias("policies"), approx_distinct("customer_key").alias("approx_customers"))


def premium_quantiles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer state, policies and approximate premium quantiles (50, 90, 99)."""
    s = star(spark, folder)
    rows = s["fact_policy"].select("customer_key", "annual_premium").join(
        s["dim_customer"].select("customer_key", "state"), "customer_key")
    return approx_quantiles(rows, ["state"], "annual_premium", [0.5, 0.9, 0.99],
                            ["p50", "p90", "p99"], "policies")


def claim_severity_quantiles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per claim state, closed claims and approximate severity quantiles (50, 90, 99)."""
    closed = star(spark, folder)["fact_claim"].where(
        (F.col("closed_claim_flag") == 1) & F.col("state").isNotNull())
    return approx_quantiles(closed, ["state"], "claim_severity", [0.5, 0.9, 0.99],
                            ["p50", "p90", "p99"], "closed_claims")


def claim_payment_ratio_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per claim type, closed claims, incurred and paid totals and the paid share."""
    return R.claim_payment_ratio_by_type(star(spark, folder)["fact_claim"])


# --- history ---------------------------------------------------------------------

def premium_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per policy, each change of premium or status from load to load."""
    return H.premium_change_history(V.valid_policy_rows(raw_policies(spark, folder)))


def claim_development_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per accident year, claims and their amounts as known in each month of claim loads."""
    claims = raw_claims(spark, folder)
    return H.claim_development_by_year(V.valid_claim_rows(claims, raw_policies(spark, folder)), H.valuation_months(claims))


def claim_reserve_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Per accident month, the expected final cost of its claims and what is still to be paid."""
    claims = raw_claims(spark, folder)
    return H.claim_reserve_estimate(V.valid_claim_rows(claims, raw_policies(spark, folder)), H.valuation_months(claims))


def loss_ratio_by_line(spark: SparkSession, folder: str, as_of: str = DEFAULT_ATTACHMENT_AS_OF) -> DataFrame:
    """Per policy line and year, incurred claims against premium earned before ``as_of``."""
    return H.loss_ratio_by_line(*validated_tables(spark, folder), as_of)


def claim_severity_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Per report channel and month of first notice, closed claims and their mean severity."""
    return H.claim_severity_by_channel(star(spark, folder)["fact_claim"])


def uncovered_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claims for losses outside the policy's term, or while it was not active, as known on the day of the incident."""
    return H.uncovered_claims(validated_tables(spark, folder)[1], V.valid_policy_rows(raw_policies(spark, folder)))


def portfolio_movement_by_month(spark: SparkSession, folder: str, as_of: str = DEFAULT_ATTACHMENT_AS_OF) -> DataFrame:
    """Per agency region, policy line and month before ``as_of``, policies and premium in force, started and ended."""
    s = star(spark, folder)
    return H.portfolio_movement_by_month(s["fact_policy"], s["dim_policy"], s["dim_agent"], as_of)


# --- quality ---------------------------------------------------------------------

def policy_feed_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per policy load and field, missing and never-seen values against all earlier loads."""
    return Q.policy_feed_drift(raw_policies(spark, folder))


def late_arriving_policies(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    """Per policy load, valid rows whose term began more than ``days`` before the load."""
    return Q.late_arriving_policies(V.valid_policy_rows(raw_policies(spark, folder)), days)


def source_quality_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Agent contact quality on the newest source record of each policy, before validation."""
    return Q.source_quality_by_agent(raw_policies(spark, folder))


def source_quality_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Premium and term problems per state on the newest source record of each policy."""
    return Q.source_quality_by_state(raw_policies(spark, folder))


def source_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids found in both source feeds, only in policy files or only in claim files."""
    return Q.source_customer_segments(raw_policies(spark, folder), flatten_claims(raw_claims(spark, folder)))


def customer_identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids whose validated policies disagree on the holder's name or SSN."""
    return Q.customer_identity_conflicts(validated_tables(spark, folder)[0])


def claim_linkage_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each claim's newest line classified by whether its policy is known and held by the claimant."""
    latest = V.latest_claim_lines(flatten_claims(raw_claims(spark, folder)))
    return Q.claim_linkage_status(latest, validated_tables(spark, folder)[0])


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids grouped transitively through shared SSNs or e-mails."""
    return Q.customer_identity_clusters(validated_tables(spark, folder)[0], connected_components)


def merge_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    """One record per person with all their customer ids, the newest usable contact data and counts."""
    return people.merge_customer_records(*validated_tables(spark, folder), customer_identity_clusters(spark, folder))


def repeated_loss_claims(spark: SparkSession, folder: str, days: int = 3) -> DataFrame:
    """Pairs of claims in which one person may have claimed the same loss twice."""
    return people.repeated_loss_claims(validated_tables(spark, folder)[1], customer_identity_clusters(spark, folder), days)


# --- governance -------------------------------------------------------------------

def _access(spark: SparkSession, folder: str):
    return read_table(spark, folder, "role_grants"), read_table(spark, folder, "user_regions")


def secure_fact_policy(spark: SparkSession, folder: str, user: str = DEFAULT_READER) -> DataFrame:
    """The policy fact rows ``user`` may see."""
    grants, regions = _access(spark, folder)
    s = star(spark, folder)
    return G.secure_fact_policy(s["fact_policy"], s["dim_agent"], regions, G.reader_roles(grants, user), user)


def secure_fact_claim(spark: SparkSession, folder: str, user: str = DEFAULT_READER) -> DataFrame:
    """The claim fact rows ``user`` may see, by the region of each claim's policy."""
    grants, regions = _access(spark, folder)
    s = star(spark, folder)
    roles = G.reader_roles(grants, user)
    visible = G.secure_fact_policy(s["fact_policy"], s["dim_agent"], regions, roles, user)
    return G.secure_fact_claim(s["fact_claim"], visible, roles)


def masked_dim_customer(spark: SparkSession, folder: str, user: str = DEFAULT_READER) -> DataFrame:
    """The customer dimension as ``user`` sees it: personal fields masked unless an administrator."""
    grants, _ = _access(spark, folder)
    return G.masked_customers(star(spark, folder)["dim_customer"], G.reader_roles(grants, user))


def masked_validated_policies(spark: SparkSession, folder: str, user: str = DEFAULT_READER) -> DataFrame:
    """Validated policies as ``user`` sees them: SSN, e-mail and address masked unless an administrator."""
    grants, _ = _access(spark, folder)
    policies, _ = validated_tables(spark, folder)
    return G.masked_policies(policies, G.reader_roles(grants, user))


def access_review_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per known reader: roles, mapped regions, and the policies and claims they can see."""
    grants, regions = _access(spark, folder)
    s = star(spark, folder)
    return G.access_review(grants, regions, s["fact_policy"], s["dim_agent"], s["fact_claim"])


def regional_agent_contact_quality(spark: SparkSession, folder: str, user: str = DEFAULT_READER) -> DataFrame:
    """Agent contact quality over the policy rows ``user`` may see."""
    return R.agent_contact_quality(secure_fact_policy(spark, folder, user), star(spark, folder)["dim_agent"])


def masking_kpi_invariance(spark: SparkSession, folder: str, user: str = DEFAULT_READER) -> DataFrame:
    """Per standard report, whether masking the customer dimension leaves its rows unchanged."""
    grants, _ = _access(spark, folder)
    s = star(spark, folder)
    masked = dict(s, dim_customer=G.masked_customers(s["dim_customer"], G.reader_roles(grants, user)))
    return R.compare_reports(R.all_reports(s), R.all_reports(masked))
