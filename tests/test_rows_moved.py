"""Whole rows move between tasks only where a step needs them to."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from carrierlake.operators.components import connected_components
from carrierlake.plans import curated as C
from carrierlake.plans import pipeline as P
from carrierlake.plans import validated as V
from carrierlake.schemas import VALIDATED_POLICY_SCHEMA
from carrierlake.session import run_folder
from carrierlake.sources import ranges
from carrierlake.sources.raw import raw_claims, raw_policies
from carrierlake.sources.raw_layer import raw_policy_layer
from tests.test_plans import plan_text


def _final_plan(frame) -> str:
    """The physical plan as text, without the optimised logical one."""
    return plan_text(frame).split("\n\n")[0]


def _stored_policies(spark):
    path = run_folder(spark, "policies")
    spark.createDataFrame([], VALIDATED_POLICY_SCHEMA).write.parquet(path)
    return spark.read.schema(VALIDATED_POLICY_SCHEMA).parquet(path)


def test_a_log_without_entries_moves_no_rows(spark, sf0001):
    root = run_folder(spark, "no-log")
    rows = raw_policies(spark, sf0001).join(P.withdrawn_files(spark, root).read(), "file_name", "left_anti")
    assert "Exchange" not in _final_plan(rows) and "Join" not in _final_plan(rows)


def test_a_merge_moves_rows_once_and_fills_every_range(spark, sf0001):
    table = P.policy_layer(spark, run_folder(spark, "ranges"))
    table.range_rows = 50
    valid = V.valid_policy_rows(raw_policies(spark, sf0001)).withColumn(P.FIRST_POLICY_LOAD, F.col("load_timestamp"))
    plans = []

    def combine(stored, delta, place):
        rows = P.newest_rows(stored, delta, place)
        plans.append(_final_plan(rows))
        return rows

    table.merge(valid, combine, "one")
    assert plans[0].count("Exchange") == 1
    assert sum(p > 0 for p in table.state()["places"]) > 4
    expected = V.validated_policies(raw_policies(spark, sf0001))
    assert sorted(map(repr, table.read("validated_policies").collect())) == sorted(map(repr, expected.select(*table.views["validated_policies"]).collect()))


def test_a_merge_leaves_stored_rows_of_other_keys_in_place(spark, sf0001):
    table = P.policy_layer(spark, run_folder(spark, "in-place"))
    table.range_rows = 50
    valid = V.valid_policy_rows(raw_policies(spark, sf0001)).withColumn(P.FIRST_POLICY_LOAD, F.col("load_timestamp"))
    table.merge(valid, P.newest_rows, "one")
    before = {r["policy_number"]: r for r in table.read().collect()}
    again = valid.where(F.col("policy_number").isin(sorted(before)[::9]))
    later = again.withColumns({"load_timestamp": F.lit("2031-01-01 00:00:00").cast("timestamp_ntz"), "city": F.lit("Later")})
    shuffled = []

    def combine(stored, delta, place):
        shuffled.extend(r[0] for r in stored.select("policy_number").collect())
        return P.newest_rows(stored, delta, place)

    table.merge(later, combine, "two")
    assert sorted(shuffled) == sorted(before)[::9]
    after = {r["policy_number"]: r for r in table.read().collect()}
    assert table.read().count() == len(before) == table.state()["rows"] and set(after) == set(before)
    assert all(after[k]["city"] == "Later" if k in shuffled else after[k] == before[k] for k in before)


def test_a_merge_deals_out_ranges_of_many_files_again(spark, sf0001, monkeypatch):
    monkeypatch.setattr(ranges, "MOST_FILES", 0)
    table = P.policy_layer(spark, run_folder(spark, "many-files"))
    valid = V.valid_policy_rows(raw_policies(spark, sf0001)).withColumn(P.FIRST_POLICY_LOAD, F.col("load_timestamp"))
    table.merge(valid, P.newest_rows, "one")
    before, seen = sorted(map(repr, table.read().collect())), []
    table.merge(valid.limit(1), lambda stored, delta, place: seen.append(stored.count()) or P.newest_rows(stored, delta, place), "two")
    assert seen == [len(before)] and sorted(map(repr, table.read().collect())) == before


def test_landed_rows_are_stored_as_compactly_as_the_other_layers(spark, sf0001):
    layer = raw_policy_layer(spark, run_folder(spark, "landed"))
    layer.append(raw_policies(spark, sf0001), "one")
    assert all(name.endswith(".zstd.parquet") for name in layer.read().inputFiles())


def test_a_claim_load_stores_its_lines_only_with_their_verdicts(spark, sf0001, monkeypatch):
    root, work = run_folder(spark, "claims"), run_folder(spark, "work")
    monkeypatch.setattr(P, "run_folder", lambda spark, name: work)
    judged = P._judge_claims(spark, root, raw_claims(spark, sf0001))
    assert judged.count() == raw_claims(spark, sf0001).count()
    stored = {c for part in Path(work).iterdir() for c in spark.read.parquet(str(part)).columns}
    assert "policy_number" in stored and "raw_data" not in stored


def test_customers_are_found_without_moving_other_fields(spark):
    scans = [line for line in plan_text(C.customer_rows(_stored_policies(spark))).splitlines() if line.startswith("ReadSchema")]
    assert scans and all("email" in s and "annual_premium" not in s and "source_file" not in s for s in scans)


def test_policy_fact_joins_move_flags_not_contact_fields(spark):
    policies = _stored_policies(spark)
    keyed = {name: spark.createDataFrame([], f"{key} string, {number} bigint") for name, (key, number) in C._DIM_KEYS.items()}
    steps = plan_text(C.fact_policy_rows(policies, **keyed)).split("\n\n")
    moved = [step for step in steps if "Exchange" in step.split("\n")[0] and "Input [" in step]
    assert moved and not any("email" in step for step in moved)


def test_late_policies_give_the_verdicts_of_the_whole_policy_table(spark, sf001):
    flat_path = run_folder(spark, "flat")
    V.flat_claim_lines(raw_claims(spark, sf001)).write.parquet(flat_path)
    flat = spark.read.parquet(flat_path)
    # Made up for the test: lines without a policy number, and one whose policy nobody knows.
    odd = flat.limit(3).withColumn("policy_number", F.lit(None).cast("string")).unionByName(
        flat.limit(1).withColumn("policy_number", F.lit("POL-NOT-KNOWN")))
    flat = flat.unionByName(odd.withColumn("load_timestamp", F.lit(str(datetime(2026, 1, 5))).cast("timestamp_ntz")))
    first = V.first_valid_policy_loads(raw_policies(spark, sf001))
    columns = ["raw_data", "load_timestamp", "policy_number", "failed_rules", "is_valid"]
    verdicts = [sorted(map(repr, lines.select(*columns).collect())) for lines in (
        V.judge_claim_lines(flat, first), V.judge_against_late(flat, V.late_policies(flat, first)))]
    assert verdicts[0] == verdicts[1] and any("unknown_policy" in row for row in verdicts[0])


def test_tokens_of_one_entity_stay_out_of_the_rounds(spark, monkeypatch):
    edges = [(f"c{i:02d}", f"own{i}") for i in range(40)] + [("c05", "x"), ("c03", "x"), ("c03", "y"), ("c09", "y")]
    sizes, checkpoint = [], type(spark.range(1)).checkpoint

    def counted(frame, eager=True):
        stored = checkpoint(frame, eager)
        sizes.append(stored.count())
        return stored

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", counted)
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "c string, t string"), "c", "t").collect()))
    assert found == {f"c{i:02d}": "c03" if i in (3, 5, 9) else f"c{i:02d}" for i in range(40)}
    assert sizes[0] == 44 and max(sizes[1:]) == 4


def test_a_first_build_numbers_policies_and_claims_where_they_are_stored(spark, sf0001, monkeypatch):
    copied, checkpoint = set(), type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda frame, eager=True: copied.update(frame.columns) or checkpoint(frame, eager))
    root = run_folder(spark, "numbered")
    monkeypatch.setattr(ranges, "RANGE_ROWS", 50)    # so that the tables have many files
    P.backfill(spark, root, raw_policies(spark, sf0001), raw_claims(spark, sf0001))
    assert "customer_id" in copied and not copied & {"policy_number", "claim_id"}
    star = P.star_layer(spark, root)
    keys = {r["policy_number"]: r["policy_key"] for r in star.read("dim_policy").collect()}
    assert len(P.policy_layer(spark, root).read().inputFiles()) > 4
    assert sorted(keys.values()) == list(range(1, len(keys) + 1))
    assert all(keys[r["policy_number"]] == r["policy_key"] == r["policy_fact_key"] for r in star.read("fact_policy").collect())
    claims = star.read("fact_claim").collect()
    assert sorted(r["claim_fact_key"] for r in claims) == list(range(1, len(claims) + 1))
    assert all(r["policy_key"] == keys[r["policy_number"]] for r in claims)


def test_a_first_load_counts_its_keys_without_a_lookup(spark, sf0001):
    root = run_folder(spark, "counted")
    P.load_policies(spark, root, raw_policies(spark, sf0001), "one")
    table, entries = P.policy_layer(spark, root), P.change_log(spark, root).read()
    inserted = P._inserted(entries.withColumnRenamed("business_key", "policy_number"), table, "policy_first_valid")
    assert "Join" not in _final_plan(inserted) and "Exchange" not in _final_plan(inserted)
    counted = {r["load_timestamp"]: (r["keys_inserted"], r["keys_updated"]) for r in P.policy_audit_log(spark, root).read().collect()}
    changes = {(r["load_timestamp"], r["change_type"]): r["count"] for r in entries.groupBy("load_timestamp", "change_type").count().collect()}
    assert counted == {load: (changes.get((load, "INSERT"), 0), changes.get((load, "UPDATE"), 0)) for load in counted}
