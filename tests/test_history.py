"""History reports and file rejects against rows worked out by hand.

All policies, claims and files are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from carrierlake.plans import history as H
from carrierlake.schemas import CLAIM_SCHEMA, FACT_CLAIM_SCHEMA, VALIDATED_POLICY_SCHEMA
from carrierlake.sources.policy_csv import rejected_records


def table(spark, schema, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def version(number: str, day: int, premium: str, status: str | None, file: str = "a") -> dict:
    return {"policy_number": number, "annual_premium": D(premium), "policy_status": status, "source_file": file,
            "load_timestamp": datetime(2026, 1, day)}


def test_premium_changes_compare_with_the_version_just_before(spark):
    rows = table(spark, VALIDATED_POLICY_SCHEMA, [
        version("P1", 1, "100", " active "), version("P1", 1, "90", "Active"),      # one load: the higher premium counts
        version("P1", 2, "100", "ACTIVE"),                                          # nothing changed
        version("P1", 3, "100", None), version("P1", 4, "100", None),               # two NULL statuses are equal
        version("P1", 5, "80", None), version("P1", 5, "200", None, "b"),           # the greater file counts
        version("P1", 6, "100", "x"), version("P1", 6, "100", None),                # NULL comes last
        version("p1", 1, "1", "a"),
    ])
    found = sorted(tuple(r) for r in H.premium_change_history(rows).collect())
    assert found == [
        ("P1", datetime(2026, 1, 1), 1, D("100.00"), "ACTIVE", None, None, None),
        ("P1", datetime(2026, 1, 3), 2, D("100.00"), None, D("100.00"), "ACTIVE", D("0.00")),
        ("P1", datetime(2026, 1, 5), 3, D("200.00"), None, D("100.00"), None, D("100.00")),
        ("P1", datetime(2026, 1, 6), 4, D("100.00"), "X", D("200.00"), None, D("-100.00")),
        ("p1", datetime(2026, 1, 1), 1, D("1.00"), "A", None, None, None),
    ]


def claim(number: str, load: tuple[int, int], incident: date, incurred: str, paid: str = "0", file: str = "a", policy: str = "P1") -> dict:
    return {"claim_id": number, "incident_date": incident, "total_incurred": D(incurred), "total_paid": D(paid), "source_file": file,
            "load_timestamp": datetime(2026, *load), "policy_number": policy}


MONTHS = [date(2026, 1, 1), date(2026, 2, 1), date(2026, 4, 1)]


def test_claims_stay_in_later_months_and_move_between_years(spark):
    rows = table(spark, CLAIM_SCHEMA, [
        claim("K1", (1, 5), date(2024, 5, 1), "100", "10"), claim("K1", (1, 9), date(2024, 5, 1), "150", "20"),
        claim("K1", (4, 1), date(2025, 5, 1), "120", "30"),     # found to have happened a year later
        claim("K2", (2, 1), date(2025, 6, 1), "7"), claim("K2", (2, 1), date(2025, 6, 1), "8"),   # a tie: the greater amount
        claim("K3", (1, 1), date(2024, 1, 1), "0.01"),
    ])
    found = sorted(tuple(r) for r in H.claim_development_by_year(rows, MONTHS).collect())
    assert found == [
        (2024, MONTHS[0], 2, D("150.01"), D("20.00")), (2024, MONTHS[1], 2, D("150.01"), D("20.00")), (2024, MONTHS[2], 1, D("0.01"), D("0.00")),
        (2025, MONTHS[1], 1, D("8.00"), D("0.00")), (2025, MONTHS[2], 2, D("128.00"), D("30.00")),
    ]


def test_reserves_follow_how_earlier_months_grew(spark):
    months = [date(2026, m, 1) for m in (1, 2, 3)]
    rows = table(spark, CLAIM_SCHEMA, [
        claim("K1", (1, 5), date(2026, 1, 2), "100"), claim("K1", (2, 5), date(2026, 1, 2), "150"), claim("K1", (3, 5), date(2026, 1, 2), "180", "50"),
        claim("K2", (2, 5), date(2026, 2, 2), "50"), claim("K2", (3, 5), date(2026, 2, 2), "90"),
        claim("K3", (3, 5), date(2026, 3, 2), "10", "4"),
    ])
    # From age 0 to 1 both months together grew from 150 to 240, from 1 to 2 January grew from 150 to 180.
    found = {r.incident_month.month: r for r in H.claim_reserve_estimate(rows, months).collect()}
    assert [found[m].expected_ultimate for m in (1, 2, 3)] == pytest.approx([180, 90 * 1.2, 10 * 1.6 * 1.2])
    assert [found[m].expected_reserve for m in (1, 2, 3)] == pytest.approx([130, 108, 15.2])
    assert H.claim_reserve_estimate(rows.limit(0), []).count() == 0


def test_loss_ratio_splits_terms_at_the_turn_of_the_year(spark):
    def policy(number: str, kind: str | None, start: date, end: date, premium: str) -> dict:
        return {"policy_number": number, "policy_type": kind, "effective_date": start, "expiration_date": end, "annual_premium": D(premium)}

    policies = table(spark, VALIDATED_POLICY_SCHEMA, [
        policy("P1", " auto", date(2025, 12, 30), date(2026, 12, 30), "365"),      # 2 days in 2025, 181 until July 2026
        policy("P2", "AUTO", date(2025, 12, 31), date(2026, 1, 1), "1"),           # one day, a third of a cent
        policy("P3", None, date(2026, 7, 1), date(2027, 7, 1), "500"),             # starts too late to earn
    ])
    claims = table(spark, CLAIM_SCHEMA, [
        claim("K1", (1, 1), date(2026, 6, 30), "90.50"), claim("K2", (1, 1), date(2026, 7, 1), "1"),
        claim("K3", (1, 1), date(2020, 1, 1), "5", policy="P3"),
    ])
    found = {(r.policy_type, r.year): tuple(r)[2:] for r in H.loss_ratio_by_line(policies, claims, "2026-07-01").collect()}
    assert found == {
        ("AUTO", 2025): (D("2.00"), 0, D("0.00"), D("0.00")), ("AUTO", 2026): (D("181.00"), 1, D("90.50"), D("50.00")),
        (None, 2020): (D("0.00"), 1, D("5.00"), None)}


def test_severity_by_channel_counts_closed_claims_only(spark):
    def fact(channel: str | None, day: date, severity: str, closed: int) -> dict:
        return {"report_channel": channel, "fnol_datetime": datetime(day.year, day.month, day.day, 23), "claim_severity": D(severity), "closed_claim_flag": closed}

    facts = table(spark, FACT_CLAIM_SCHEMA, [
        fact("WEB", date(2026, 1, 31), "1.00", 1), fact("WEB", date(2026, 1, 1), "1.01", 1), fact("WEB", date(2026, 2, 1), "9", 0), fact(None, date(2026, 2, 1), "3", 1)])
    assert sorted(map(tuple, H.claim_severity_by_channel(facts).collect()), key=str) == [
        ("WEB", date(2026, 1, 1), 2, D("1.01")), (None, date(2026, 2, 1), 1, D("3.00"))]


def test_records_that_do_not_fit_their_header(spark):
    # Deliberately broken records: quotes over lines, text after a closing quote, quotes never closed, too many values.
    one = ('a,b,c\r\n'
           '1,"x, ""y""\r\nz" ,3\r\n'          # a quoted value over two lines
           '1,2,3,4\r\n'                        # line 4
           '\r\n'
           '1, "x" y,3\r\n'                     # line 6
           '1,x"y"z,"2"\n'
           '"never, closed\n'                   # line 8: the quote encloses nothing
           '1,2\n'
           '1,2,3,"open')                       # line 10, both faults
    two = 'a\nb,"c\nd"\n'
    files = spark.createDataFrame([("f", one), ("f", two), ("g", "a,b"), ("h", "")], "file_name string, content string")
    assert sorted(tuple(r) for r in rejected_records(files).collect()) == sorted([
        ("f", 4, "too_many_values", "1,2,3,4"), ("f", 6, "unterminated_quote", '1, "x" y,3'), ("f", 8, "unterminated_quote", '"never, closed'),
        ("f", 10, "unterminated_quote", '1,2,3,"open'), ("f", 2, "too_many_values", 'b,"c\nd"')])
