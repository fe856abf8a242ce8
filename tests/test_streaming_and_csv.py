"""Streaming loads against batch loads, restarts, and CSV parsing against Python's csv."""

from __future__ import annotations

import csv
import io

from pyspark.sql import functions as F

from carrierlake.plans import pipeline as P
from carrierlake.plans import validated as V
from carrierlake.schemas import POLICY_FIELDS
from carrierlake.session import run_folder
from carrierlake.sources import policy_csv as CSV
from carrierlake.sources.raw import raw_claims, raw_policies
from carrierlake.streaming import loads as S


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_with_restart_equals_batch(spark, sf0001):
    raw = raw_policies(spark, sf0001)
    claims = raw_claims(spark, sf0001)
    land = run_folder(spark, "landing")
    root = run_folder(spark, "stream")
    cutoff = "2026-03-15 00:00:00"
    early = F.col("load_timestamp") <= F.lit(cutoff).cast("timestamp_ntz")
    raw.where(early).write.parquet(f"{land}/policies/part=1")
    claims.where(early).write.parquet(f"{land}/claims/part=1")
    S.stream_policy_loads(spark, f"{land}/policies", root, f"{root}/cp_p").awaitTermination()
    S.stream_claim_loads(spark, f"{land}/claims", root, f"{root}/cp_c").awaitTermination()
    # More files land; the restarted streams must take only the new ones.
    raw.where(~early).write.parquet(f"{land}/policies/part=2")
    claims.where(~early).write.parquet(f"{land}/claims/part=2")
    S.stream_policy_loads(spark, f"{land}/policies", root, f"{root}/cp_p").awaitTermination()
    S.stream_claim_loads(spark, f"{land}/claims", root, f"{root}/cp_c").awaitTermination()
    # A trigger with nothing new changes nothing.
    version = P.policy_layer(spark, root).current_version()
    S.stream_policy_loads(spark, f"{land}/policies", root, f"{root}/cp_p").awaitTermination()
    assert P.policy_layer(spark, root).current_version() == version

    assert _rows(P.policy_layer(spark, root).read("validated_policies")) == _rows(V.validated_policies(raw))
    assert _rows(P.claim_layer(spark, root).read("validated_claims")) == _rows(V.validated_claims(claims, raw))
    rejected = P.claim_quarantine(spark, root).read()
    assert rejected.count() == V.rejected_claim_rows(claims, raw).count()


def test_change_log_and_curated_stream(spark, sf0001):
    root = run_folder(spark, "changes")
    raw = raw_policies(spark, sf0001)
    P.load_policies(spark, root, raw, "all")
    P.load_claims(spark, root, raw_claims(spark, sf0001), "all")
    log = P.change_log(spark, root).read()
    assert log.groupBy("feed", "business_key", "load_timestamp").count().where("count > 1").count() == 0
    inserts = log.where("feed = 'POLICY' AND change_type = 'INSERT'").count()
    assert inserts == V.validated_policies(raw).count()
    S.stream_curated_refresh(spark, P.change_log(spark, root).path, root, f"{root}/cp").awaitTermination()
    counts = {r.table_name: r.row_count for r in P.star_layer(spark, root).row_counts().collect()}
    policies = P.policy_layer(spark, root).read("validated_policies")
    assert counts["dim_policy"] == policies.count()
    assert counts["fact_policy"] == policies.where("agent_id IS NOT NULL").count()
    assert counts["dim_customer"] == policies.select("customer_id").distinct().count()


# Made-up policy files with reordered, missing and extra columns, quotes,
# doubled quotes, quoted line breaks, CRLF endings and null tokens.
FILES = {
    "a.csv": 'Policy_Number , CUSTOMER_ID,first_name,note,agency_region\r\n'
             '"P1", C1 ,"Ann, ""Jr""",x,east\r\n'
             'P2,NULL,"two\r\nlines  ",,null\r\n'
             '\r\n'
             '  P3  ,null,"",  , West \n',
    "b.csv": 'customer_id,policy_number,email\nC9,P9,a@example.com\nC9,P9,a@example.com\n',
}


def test_csv_binding_by_header(spark):
    files = spark.createDataFrame(list(FILES.items()), "file_name string, content string")
    got = CSV.parse_policy_files(files, "2026-07-01 00:00:00").collect()
    by_number = sorted((r.file_name, r.policy_number, r.customer_id, r.first_name, r.email, r.agency_region)
                       for r in got)
    assert by_number == sorted([
        ("a.csv", "P1", "C1", 'Ann, "Jr"', None, "east"),
        ("a.csv", "P2", None, "two\nlines  ", None, None),
        ("a.csv", "P3", None, None, None, "West"),
        ("b.csv", "P9", "C9", None, "a@example.com", None),
        ("b.csv", "P9", "C9", None, "a@example.com", None),
    ])
    assert all(r.load_timestamp is not None for r in got)


def test_stray_quotes_and_tabs_are_text(spark):
    # Made-up damaged values: quotes inside a value, quotes never closed, tabs around text.
    content = ('policy_number,customer_id,city\n'
               'P1,C"1,Austin\n'
               'P2,"C2,Reno\n'
               'P3,\tC3\t,"a ""b"", c"\n'
               ',C4,"two\nlines" \n'
               'P5,C5')
    files = spark.createDataFrame([("x.csv", content)], "file_name string, content string")
    got = [(r.policy_number, r.customer_id, r.city) for r in CSV.parse_policy_files(files, "2026-07-01 00:00:00").collect()]
    assert got == [("P1", 'C"1', "Austin"), ("P2", '"C2', "Reno"), ("P3", "\tC3\t", 'a "b", c'),
                   (None, "C4", "two\nlines"), ("P5", "C5", None)]


def test_header_check(spark):
    files = spark.createDataFrame(list(FILES.items()), "file_name string, content string")
    rows = {r.file_name: r for r in CSV.header_check(files).collect()}
    assert rows["a.csv"].column_count == 5
    assert rows["a.csv"].extra_columns == ["note"]
    assert rows["a.csv"].canonical_order is True
    assert rows["b.csv"].canonical_order is False
    assert rows["b.csv"].missing_fields == [f for f in POLICY_FIELDS
                                            if f not in ("customer_id", "policy_number", "email")]


def test_csv_matches_python_reader_on_landed_files(spark, sf001):
    files = spark.read.parquet(f"{sf001}/policy_csv_files.parquet")
    got = CSV.parse_policy_files(files, "2026-07-01 00:00:00")
    for f in files.collect():
        reader = csv.reader(io.StringIO(f.content.replace("\r\n", "\n")), skipinitialspace=True)
        rows = [r for r in reader if r]
        header = [h.strip().lower() for h in rows[0]]
        expected = []
        for r in rows[1:]:
            vals = [v.strip() if v is not None else None for v in r]
            rec = []
            for field in POLICY_FIELDS:
                v = vals[header.index(field)] if field in header and header.index(field) < len(vals) else None
                rec.append(None if v in ("", "NULL", "null") else v)
            expected.append(tuple(rec))
        actual = [tuple(getattr(r, c) for c in POLICY_FIELDS) for r in got.where(F.col("file_name") == f.file_name).collect()]
        # Python's reader keeps spaces around values inside quotes only when
        # quoted; stripping both sides compares the unquoted parse.
        norm = lambda rows: sorted(tuple(None if v is None else v.strip() for v in r) for r in rows)
        assert norm(actual) == norm(expected)
