"""Claim lines whose numbers and documents need care, read as they were written."""

from __future__ import annotations

from decimal import Decimal

from carrierlake import jobs
from carrierlake.operators.components import connected_components
from carrierlake.sources.claims import classify_lines, flatten_claims


def _lines(spark, texts):
    return spark.createDataFrame([(t, "f", None) for t in texts], "raw_data string, file_name string, load_timestamp timestamp_ntz")


def test_amounts_are_read_as_written(spark):
    # Made-up amounts: only plain decimals with at most two places are money.
    amounts = {"12345678.90": Decimal("12345678.90"), "1e3": None, "12.500": None, "70": Decimal("70.00"), '"1,250.5"': Decimal("1250.50")}
    lines = [f'{{"claim_id": "{i}", "adjuster_notes": "paid 5, \\"-7\\"", "total_incurred": {a}}}' for i, a in enumerate(amounts)]
    found = {r["claim_id"]: r["total_incurred"] for r in flatten_claims(_lines(spark, lines)).collect()}
    assert found == {str(i): v for i, v in enumerate(amounts.values())}


def test_only_one_complete_object_is_well_formed(spark):
    # Made-up broken lines.
    broken = ['{"claim_id": 1} {"claim_id": 2}', '{"claim_id": 1} xx}', "{'claim_id': 1}", '{"claim_id": NaN}', '{"claim_id": 1']
    rows = classify_lines(_lines(spark, ['{"claim_id": 1}', *broken])).collect()
    assert {r["raw_data"] for r in rows if not r["is_malformed"]} == {'{"claim_id": 1}'}


def test_a_long_chain_is_one_component(spark):
    links = spark.range(200).selectExpr("id", "explode(array(id, id + 1)) as token")
    assert {r["component"] for r in connected_components(links, "id", "token").collect()} == {0}


def test_streams_read_tables_that_are_folders(spark, sf0001, tmp_path):
    for name in ("raw_policies", "raw_claims"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.stream_policy_loads(spark, str(tmp_path)).count() == jobs.load_validated_policies(spark, sf0001).count() > 0
