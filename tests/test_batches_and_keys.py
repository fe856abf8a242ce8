"""Record hashes, batch numbers, re-runs of the ingest, and surrogate keys across refreshes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from carrierlake.plans import pipeline as P
from carrierlake.plans.audit import stamp_batch_hash
from carrierlake.schemas import POLICY_FIELDS, RAW_POLICY_SCHEMA
from carrierlake.session import run_folder
from carrierlake.sources import policy_csv as CSV
from carrierlake.sources.raw import raw_claims, raw_policies
from carrierlake.sources.raw_layer import raw_policy_layer
from carrierlake.streaming import loads as S


def _raw(values: dict, ts: datetime, file_name: str = "f.csv") -> tuple:
    return tuple(values.get(f) for f in POLICY_FIELDS) + (file_name, ts)


def test_record_hash_tells_null_empty_and_text_null_apart(spark):
    t1, t2 = datetime(2026, 1, 5), datetime(2026, 1, 6)
    rows = [
        _raw({"policy_number": "P1", "email": None}, t1),
        _raw({"policy_number": "P1", "email": ""}, t1),
        _raw({"policy_number": "P1", "email": "NULL"}, t2, "g.csv"),
        _raw({"policy_number": "P1", "email": None}, t2, "g.csv"),
    ]
    out = stamp_batch_hash(spark.createDataFrame(rows, RAW_POLICY_SCHEMA)).collect()
    hashes = [r.record_hash for r in out]
    assert all(len(h) == 64 and h == h.lower() for h in hashes)
    by_email = {}
    for r in out:
        by_email.setdefault(r.email, set()).add(r.record_hash)
    assert len(by_email[None]) == 1  # same fields, different file and load: same hash
    assert len({next(iter(v)) for v in by_email.values()}) == 3
    assert sorted({(r.load_timestamp, r.batch_id) for r in out}) == [(t1, 1), (t2, 2)]


def test_ingest_rerun_adds_nothing_and_stream_restart_takes_new_files(spark, sf001):
    files = spark.read.parquet(f"{sf001}/policy_csv_files.parquet")
    names = sorted(r.file_name for r in files.select("file_name").collect())
    land = run_folder(spark, "landing")
    raw_root = run_folder(spark, "raw")
    files.where(F.col("file_name") == names[0]).write.parquet(f"{land}/part=1")
    S.stream_policy_csv_files(spark, land, raw_root, f"{raw_root}/_cp").awaitTermination()
    first = spark.read.parquet(f"{raw_root}/raw_policies").count()
    files.where(F.col("file_name") != names[0]).write.parquet(f"{land}/part=2")
    S.stream_policy_csv_files(spark, land, raw_root, f"{raw_root}/_cp").awaitTermination()
    S.stream_policy_csv_files(spark, land, raw_root, f"{raw_root}/_cp").awaitTermination()
    landed = spark.read.parquet(f"{raw_root}/raw_policies").drop("batch")
    expected = CSV.parse_policy_files(files, datetime(2026, 7, 1)).drop("load_timestamp")
    assert landed.count() == expected.count() > first > 0
    assert sorted(map(tuple, landed.drop("load_timestamp").collect()), key=repr) == \
        sorted(map(tuple, expected.collect()), key=repr)
    per_file = landed.groupBy("file_name").agg(F.count_distinct("load_timestamp").alias("n")).collect()
    assert all(r.n == 1 for r in per_file)


def test_keys_survive_a_refresh_with_new_data(spark, sf0001):
    root = run_folder(spark, "keys")
    raw = raw_policies(spark, sf0001)
    claims = raw_claims(spark, sf0001)
    cut = F.col("load_timestamp") <= F.lit("2026-03-01 00:00:00").cast("timestamp_ntz")
    P.load_policies(spark, root, raw.where(cut), "early")
    P.load_claims(spark, root, claims.where(cut), "early")
    P.refresh_curated(spark, root, datetime(2026, 3, 1, 5))
    star = P.star_layer(spark, root)
    before = {t: star.read(t).collect() for t in star.schemas}
    P.load_policies(spark, root, raw.where(~cut), "late")
    P.load_claims(spark, root, claims.where(~cut), "late")
    P.refresh_curated(spark, root, datetime(2026, 7, 2, 5))
    after = {t: star.read(t).collect() for t in star.schemas}
    for table, key, sk in [("dim_customer", "customer_id", "customer_key"), ("dim_agent", "agent_id", "agent_key"),
                           ("dim_policy", "policy_number", "policy_key"), ("fact_claim", "claim_id", "claim_fact_key")]:
        old = {getattr(r, key): getattr(r, sk) for r in before[table]}
        new = {getattr(r, key): getattr(r, sk) for r in after[table]}
        assert all(new[k] == v for k, v in old.items()), table
        assert len(set(new.values())) == len(new) and min(new.values()) >= 1
        added = [v for k, v in new.items() if k not in old]
        assert not added or min(added) > max(old.values())
    created = {r.customer_id: r.created_at for r in after["dim_customer"]}
    assert all(created[r.customer_id] == datetime(2026, 3, 1, 5) for r in before["dim_customer"])
    assert all(r.updated_at == datetime(2026, 7, 2, 5) for r in after["dim_customer"])


def test_batch_ingest_twice_adds_nothing(spark, sf001):
    files = spark.read.parquet(f"{sf001}/policy_csv_files.parquet")
    raw_root = run_folder(spark, "raw")
    raw_policy_layer(spark, raw_root).ingest(files, datetime(2026, 7, 1, 2))
    once = raw_policy_layer(spark, raw_root).read().count()
    raw_policy_layer(spark, raw_root).ingest(files, datetime(2026, 7, 2, 2))
    landed = raw_policy_layer(spark, raw_root).read()
    assert landed.count() == once > 0
    assert {r.load_timestamp for r in landed.select("load_timestamp").distinct().collect()} == {datetime(2026, 7, 1, 2)}


def test_stream_after_batch_ingest_keeps_its_records(spark, sf001):
    files = spark.read.parquet(f"{sf001}/policy_csv_files.parquet")
    names = sorted(r.file_name for r in files.select("file_name").collect())
    raw_root, landing = run_folder(spark, "raw"), run_folder(spark, "landing")
    files.write.parquet(landing)
    raw_policy_layer(spark, raw_root).ingest(files.where(F.col("file_name") == names[0]), datetime(2026, 7, 1, 2))
    S.stream_policy_csv_files(spark, landing, raw_root, f"{raw_root}/_cp").awaitTermination()
    alone = run_folder(spark, "raw")
    raw_policy_layer(spark, alone).ingest(files, datetime(2026, 7, 1, 2))
    rows = [sorted(map(repr, raw_policy_layer(spark, r).read().drop("load_timestamp").collect())) for r in (raw_root, alone)]
    assert rows[0] == rows[1]


def test_rejected_rows_survive_a_file_arriving_in_parts(spark, sf0001):
    raw, claims = raw_policies(spark, sf0001), raw_claims(spark, sf0001)
    whole, parts = run_folder(spark, "whole"), run_folder(spark, "parts")
    P.load_policies(spark, whole, raw, "all")
    P.load_claims(spark, whole, claims, "all")
    # The second part of each is run twice, as after a failure.
    for number in (0, 1, 1):
        P.load_policies(spark, parts, raw.where(F.abs(F.xxhash64(*raw.columns) % 2) == number), tag=f"cp#{number}")
    for number in (0, 1, 1):
        P.load_claims(spark, parts, claims.where(F.abs(F.xxhash64("raw_data") % 2) == number), tag=f"cp#{number}")
    for log in (P.policy_quarantine, P.claim_quarantine):
        rows = [sorted(map(repr, log(spark, root).read().collect())) for root in (whole, parts)]
        assert rows[0] == rows[1] != []


def test_retried_micro_batch_publishes_once(spark, sf0001):
    root = run_folder(spark, "retry")
    raw = raw_policies(spark, sf0001)
    claims = raw_claims(spark, sf0001)
    P.load_policies(spark, root, raw, tag="cp#0")
    P.load_claims(spark, root, claims, tag="cp#0")
    layers = [P.policy_layer(spark, root), P.claim_layer(spark, root)]
    versions = [layer.current_version() for layer in layers]
    tables = [sorted(map(tuple, P.policy_layer(spark, root).read("validated_policies").collect())),
              sorted(map(tuple, P.claim_layer(spark, root).read("validated_claims").collect()))]
    logs = [P.change_log(spark, root).read().count(), P.policy_quarantine(spark, root).read().count(),
            P.claim_quarantine(spark, root).read().count()]
    P.load_policies(spark, root, raw, tag="cp#0")   # the same micro-batch run again
    P.load_claims(spark, root, claims, tag="cp#0")
    assert [layer.current_version() for layer in layers] == versions
    assert tables == [sorted(map(tuple, P.policy_layer(spark, root).read("validated_policies").collect())),
                      sorted(map(tuple, P.claim_layer(spark, root).read("validated_claims").collect()))]
    assert logs == [P.change_log(spark, root).read().count(), P.policy_quarantine(spark, root).read().count(),
                    P.claim_quarantine(spark, root).read().count()]


def test_resubmission_upserts_and_clears_the_quarantine(spark, sf001):
    root = run_folder(spark, "resubmit-test")
    P.load_policies(spark, root, raw_policies(spark, sf001), "all")
    P.load_claims(spark, root, raw_claims(spark, sf001), "all")
    before = P.claim_quarantine(spark, root).read().count()
    claims_before = P.claim_layer(spark, root).read("validated_claims").count()
    sent = P.resubmit_orphan_claims(spark, root)
    ids = {r.claim_id for r in sent.collect()}
    assert ids
    validated = {r.claim_id: r for r in P.claim_layer(spark, root).read("validated_claims").collect()}
    assert ids <= set(validated)
    assert len(validated) >= claims_before
    left = P.claim_quarantine(spark, root).read()
    assert left.count() < before
    assert left.where(F.col("failed_rules") == F.array(F.lit("unknown_policy"))).join(
        sent.select("claim_id"), "claim_id", "left_semi").count() == 0
    # A second run finds nothing left to resubmit.
    assert P.resubmit_orphan_claims(spark, root).count() == 0
