"""Loads into a lasting deployment: small deltas, repeated and failed runs, late loads, and withdrawn files.

All people, policies, claims and files are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from carrierlake import jobs
from carrierlake.plans import incremental as I
from carrierlake.plans import pipeline as P
from carrierlake.plans import withdrawal as W
from carrierlake.schemas import POLICY_FIELDS, RAW_CLAIM_SCHEMA, RAW_POLICY_SCHEMA
from carrierlake.session import run_folder
from carrierlake.sources import ranges
from carrierlake.sources.claims import split_claim_files
from carrierlake.sources.policy_csv import parse_policy_files
from carrierlake.sources.raw import raw_claims, raw_policies, read_table
from carrierlake.sources.raw_layer import raw_claim_layer, raw_policy_layer

LATER = datetime(2026, 7, 9)


def rows_of(frame) -> list:
    return sorted(map(repr, frame.collect()))


def state(spark, root: str) -> dict[str, list]:
    """All tables of a deployment that do not depend on how loads were cut."""
    star = P.star_layer(spark, root)
    return {
        "policies": rows_of(P.policy_layer(spark, root).read()), "claims": rows_of(P.claim_layer(spark, root).read()),
        "rejected policies": rows_of(P.policy_quarantine(spark, root).read()),
        "rejected claims": rows_of(P.claim_quarantine(spark, root).read()),
        "changes": rows_of(P.change_log(spark, root).read()),
        "policy audit": rows_of(P.policy_audit_log(spark, root).read()),
        "claim audit": rows_of(P.claim_audit_log(spark, root).read()),
        "customers": rows_of(star.read("dim_customer").select("customer_id", "email", "city")),
        "facts": rows_of(star.read("fact_claim").select("claim_id", "total_paid", "load_timestamp")),
    }


def policy(number: str, load: int, file: str = "p", **values) -> tuple:
    row = dict.fromkeys(POLICY_FIELDS) | {
        "policy_number": number, "customer_id": "C1", "effective_date": "2026-01-01", "expiration_date": "2027-01-01",
        "annual_premium": "500", "agent_id": "AG1"} | values
    return (*row.values(), f"{file}{load}.csv", datetime(2026, 2, load))


def claim(number: str, named: str, load: int, amount: str = "10") -> tuple:
    return (f'{{"claim_id": "{number}", "policy_number": {named}, "customer_id": "C1", "incident_date": "2026-01-05", '
            f'"fnol_datetime": "2026-01-06", "total_incurred": {amount}, "total_paid": 0}}', f"c{load}.ndjson", datetime(2026, 2, load, 3))


def test_pending_files_end_in_the_tables_of_a_backfill_and_a_rerun_changes_nothing(spark, sf0001):
    root, rebuilt = run_folder(spark, "deployment"), run_folder(spark, "rebuilt")
    policies, claims = raw_policies(spark, sf0001), raw_claims(spark, sf0001)
    files = read_table(spark, sf0001, "policy_csv_files"), read_table(spark, sf0001, "claim_json_files")
    I.land_tables(spark, root, policies, claims)
    I.load_landed(spark, root)
    keys = {r.customer_id: r.customer_key for r in P.star_layer(spark, root).read("dim_customer").collect()}
    grown = {r.table_name: r for r in I.load_files(spark, root, *files, LATER).collect()}
    after = state(spark, root)

    P.backfill(spark, rebuilt, policies.unionByName(parse_policy_files(files[0], LATER)), claims.unionByName(split_claim_files(files[1], LATER)))
    assert after == state(spark, rebuilt)
    assert len(grown) == 11 and grown["raw_claims"].rows_after > grown["raw_claims"].rows_before > 0
    stored = policies.select("policy_number").distinct()
    assert 0 < grown["validated_policies"].keys_updated <= P.policy_layer(spark, root).read("validated_policies").where(
        F.col("load_timestamp") == F.lit(str(LATER)).cast("timestamp_ntz")).join(stored, "policy_number", "left_semi").count()
    assert all(r.customer_key == keys[r.customer_id] for r in P.star_layer(spark, root).read("dim_customer").collect() if r.customer_id in keys)

    versions = [P.policy_layer(spark, root).current_version(), P.star_layer(spark, root).current_version()]
    again = {r.table_name: r for r in I.load_files(spark, root, *files, datetime(2026, 7, 10)).collect()}
    assert all(r.rows_before == r.rows_after == grown[t].rows_after for t, r in again.items())
    assert versions == [P.policy_layer(spark, root).current_version(), P.star_layer(spark, root).current_version()]
    assert state(spark, root) == after


def test_a_run_that_failed_between_landing_and_loading_is_completed_by_the_next(spark, sf0001, monkeypatch):
    root = run_folder(spark, "failed")
    files = read_table(spark, sf0001, "policy_csv_files"), read_table(spark, sf0001, "claim_json_files")

    def fail(*_):
        raise RuntimeError("executor lost")

    with monkeypatch.context() as broken:
        broken.setattr(P.ChangeLog, "record", fail)
        with pytest.raises(RuntimeError):
            I.load_files(spark, root, *files, LATER)
    I.load_files(spark, root, *files, datetime(2026, 7, 10))
    whole = run_folder(spark, "whole")
    I.load_files(spark, whole, *files, LATER)
    assert state(spark, root) == state(spark, whole)


def test_a_small_load_rewrites_only_the_ranges_it_touches(spark, monkeypatch):
    monkeypatch.setattr(ranges, "RANGE_ROWS", 20)
    root = run_folder(spark, "ranges")
    P.load_policies(spark, root, spark.createDataFrame([policy(f"P{i}", 1) for i in range(600)], RAW_POLICY_SCHEMA), "first")
    before = P.policy_layer(spark, root).state()
    P.load_policies(spark, root, spark.createDataFrame([policy("P7", 2, annual_premium="9"), policy("P7", 1)], RAW_POLICY_SCHEMA), "second")
    table = P.policy_layer(spark, root)
    after = table.state()
    assert len(before["places"]) == 32 and sum(a != b for a, b in zip(before["places"], after["places"])) == 1
    assert spark.read.parquet(f"{table.path}/v={after['version']}").count() < 60
    found = {r.policy_number: r.annual_premium for r in table.read("validated_policies").collect()}
    assert len(found) == after["rows"] == 600 and found["P7"] == 9 and found["P8"] == 500
    # The table is cut anew once its ranges hold more than twice as much.
    P.load_policies(spark, root, spark.createDataFrame([policy(f"Q{i}", 3) for i in range(900)], RAW_POLICY_SCHEMA), "third")
    P.load_policies(spark, root, spark.createDataFrame([policy("Q1", 4)], RAW_POLICY_SCHEMA), "fourth")
    assert len(table.state()["places"]) == 128 and table.read().count() == table.state()["rows"] == 1500


def test_two_writers_cannot_publish_the_same_version(spark):
    root = run_folder(spark, "writers")
    table = P.policy_layer(spark, root)
    P.load_policies(spark, root, spark.createDataFrame([policy("P1", 1)], RAW_POLICY_SCHEMA), "one")
    old = table.state()
    P.load_policies(spark, root, spark.createDataFrame([policy("P2", 1)], RAW_POLICY_SCHEMA), "two")
    table.state = lambda: old    # a writer that does not know of the second load
    valid = P.valid_policies(P.judged_policies(spark, root).read())
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        table.merge(valid, P.newest_rows, "three")
    assert P.policy_layer(spark, root).read().count() == 2


def test_rejected_rows_of_two_loads_of_one_file_are_both_kept(spark):
    root = run_folder(spark, "rejects")
    for number in ("1", "2"):
        P.load_policies(spark, root, spark.createDataFrame([policy(number, 1), policy(number, 1, ssn="x")], RAW_POLICY_SCHEMA), number)
    assert sorted(r.policy_number for r in P.policy_quarantine(spark, root).read().collect()) == ["1", "2"]


def test_an_older_load_that_comes_second_takes_over_the_insert(spark):
    root = run_folder(spark, "labels")
    for day in (5, 3):
        P.load_policies(spark, root, spark.createDataFrame([policy("P1", day)], RAW_POLICY_SCHEMA), str(day))
    assert {r.load_timestamp.day: r.change_type for r in P.change_log(spark, root).read().collect()} == {3: "INSERT", 5: "UPDATE"}


def test_policy_numbers_written_as_json_numbers_find_their_policy(spark):
    root = run_folder(spark, "numbers")
    P.load_policies(spark, root, spark.createDataFrame([policy("12345678.90", 1)], RAW_POLICY_SCHEMA), "p")
    P.load_claims(spark, root, spark.createDataFrame([claim("K1", "12345678.90", 1)], RAW_CLAIM_SCHEMA), "c")
    assert [r.policy_number for r in P.claim_layer(spark, root).read().collect()] == ["12345678.90"]


def test_claim_files_are_split_at_line_feeds_only(spark):
    contents = ['{"a": 1.50}\r\n\n  x\ry \n', "", "\n", "last\r", "one\r\r\ntwo"]
    files = spark.createDataFrame([(f"f{i}", None, c) for i, c in enumerate(contents)], "file_name string, modified_at timestamp_ntz, content string")
    root = run_folder(spark, "claim-files")
    raw = raw_claim_layer(spark, root)
    for day in (1, 2):
        raw.ingest(files, datetime(2026, 3, day))
    assert sorted((r.file_name, r.raw_data, r.load_timestamp.day) for r in raw.read().collect()) == sorted([
        ("f0", '{"a": 1.50}', 1), ("f0", "", 1), ("f0", "  x\ry ", 1), ("f2", "", 1), ("f3", "last\r", 1), ("f4", "one\r", 1), ("f4", "two", 1)])


def test_readers_of_some_loads_list_only_their_folders(spark):
    raw = raw_policy_layer(spark, run_folder(spark, "by-load"))
    for day in (1, 2, 3):
        raw.append(spark.createDataFrame([policy("P1", day)], RAW_POLICY_SCHEMA), f"day{day}")
    pending = raw.read(after=datetime(2026, 2, 1))
    assert pending.count() == 2 and {path.split("batch=")[1].split("/")[0] for path in pending.inputFiles()} == {"day2", "day3"}
    assert raw.read(up_to=datetime(2026, 2, 1)).count() == 1


def test_a_withdrawn_file_leaves_the_tables_as_if_never_loaded(spark):
    bad = "bad2.csv"
    policies = [policy("P1", 1), policy("P1", 2, "bad", annual_premium="9"), policy("P2", 2, "bad"), policy("P3", 2, "bad"), policy("P3", 4),
                policy("P4", 1), policy("P5", 2, "bad", ssn="x")]
    claims = [claim("K1", '"P1"', 2), claim("K2", '"P2"', 3), claim("K3", '"P3"', 3), claim("K3", '"P3"', 5, "12"), claim("K4", '"P3"', 3),
              claim("K5", '"P4"', 2), claim("K5", '"P2"', 3)]
    root, never = run_folder(spark, "withdrawn"), run_folder(spark, "never")
    raw, lines = spark.createDataFrame(policies, RAW_POLICY_SCHEMA), spark.createDataFrame(claims, RAW_CLAIM_SCHEMA)
    P.backfill(spark, root, raw, lines)
    changed = {(r.feed, r.business_key): (r.outcome, r.source_file) for r in W.withdraw_policy_file(spark, root, bad).collect()}
    assert changed == {("POLICY", "P1"): ("RESTORED", "p1.csv"), ("POLICY", "P2"): ("REMOVED", None), ("CLAIM", "K2"): ("REMOVED", None),
                       ("CLAIM", "K4"): ("REMOVED", None), ("CLAIM", "K5"): ("RESTORED", "c2.ndjson")}
    P.backfill(spark, never, raw.where(F.col("file_name") != bad), lines)
    for read in (lambda r: P.policy_layer(spark, r).read(), lambda r: P.claim_layer(spark, r).read(),
                 lambda r: P.policy_quarantine(spark, r).read(), lambda r: P.claim_quarantine(spark, r).read()):
        assert rows_of(read(root)) == rows_of(read(never))
    # Loading the file again does not bring it back, and a second withdrawal finds nothing.
    P.load_policies(spark, root, raw.where(F.col("file_name") == bad), "again")
    assert rows_of(P.policy_layer(spark, root).read()) == rows_of(P.policy_layer(spark, never).read())
    assert W.withdraw_policy_file(spark, root, bad).count() == 0 == W.withdraw_policy_file(spark, root, "unknown.csv").count()


def test_the_last_loaded_file_is_withdrawn_by_default(spark, sf0001):
    raw = raw_policies(spark, sf0001)
    last = raw.agg(F.max(F.struct("load_timestamp", "file_name"))["file_name"]).first()[0]
    from carrierlake.plans.validated import validated_policies
    before, after = ({r.policy_number: (r.source_file, r.load_timestamp) for r in validated_policies(rows).collect()}
                     for rows in (raw, raw.where(F.col("file_name") != last)))
    found = {r.business_key: (r.source_file, r.load_timestamp) for r in jobs.withdraw_policy_file(spark, sf0001).where("feed = 'POLICY'").collect()}
    assert found == {k: after.get(k, (None, None)) for k, v in before.items() if after.get(k) != v} != {}
