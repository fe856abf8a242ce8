"""The Spark parsers against straightforward Python parsers on generated text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carrierlake.functions.parse import parse_date, parse_money, parse_timestamp

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def py_date(s):
    if s is None:
        return None
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
            return dt.date(int(s[:4]), int(s[5:7]), int(s[8:10]))
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", s)
        if m:
            return dt.date(int(m[3]), int(m[1]), int(m[2]))
        m = re.fullmatch(r"([0-9]{2})-([A-Z][a-z]{2})-([0-9]{4})", s)
        if m and m[2] in MONTHS:
            return dt.date(int(m[3]), MONTHS.index(m[2]) + 1, int(m[1]))
    except ValueError:
        return None
    return None


def py_money(s):
    if s is None:
        return None
    t = s.replace(",", "").strip(" ")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", t):
        return None
    v = Decimal(t)
    return v.quantize(Decimal("0.01")) if abs(v) < Decimal(10) ** 10 else None


def py_timestamp(s):
    if s is None:
        return None
    m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?", s)
    if not m:
        return None
    try:
        day = dt.date.fromisoformat(m[1])
        if m[2] is None:
            return dt.datetime(day.year, day.month, day.day)
        return dt.datetime(day.year, day.month, day.day, int(m[2]), int(m[3]), int(m[4]))
    except ValueError:
        return None


digits = st.text("0123456789", min_size=1, max_size=5)
dates = st.one_of(
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.text("0123456789", min_size=4, max_size=4),
              st.text("0123456789", min_size=2, max_size=2), st.text("0123456789", min_size=2, max_size=2)),
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", digits, digits, st.text("0123456789", min_size=2, max_size=5)),
    st.builds(lambda d, m, y: f"{d}-{m}-{y}", st.text("0123456789", min_size=1, max_size=3),
              st.sampled_from(MONTHS + ["jan", "JAN", "Foo"]), st.text("0123456789", min_size=4, max_size=4)),
    st.sampled_from(["2026-02-30", "2024-02-29", "2026", "not-a-date", "31/12/2025", "", " 2026-01-01", "2/5/2026"]),
)
money = st.one_of(
    st.builds(lambda sign, a, b, c: f"{sign}{a}{c}{b}", st.sampled_from(["", "-", "+", "$"]),
              st.text("0123456789,", min_size=1, max_size=13), st.text("0123456789", max_size=3),
              st.sampled_from(["", "."])),
    st.sampled_from(["0.40", "$5", "n/a", "1.2e3", "12345678901", "100000.01", " 1,250.00 ", "-0", "9999999999.99"]),
)
stamps = st.one_of(
    st.builds(lambda d, sep, t, off: f"{d}{sep}{t}{off}",
              st.sampled_from(["2026-03-01", "2024-02-29", "2026-02-30"]), st.sampled_from(["T", " ", "t"]),
              st.sampled_from(["09:30:00", "24:00:00", "23:59:59", "9:30:00", "12:60:00"]),
              st.sampled_from(["", "Z", "+05:30", "-0500", "+05", ".123"])),
    st.sampled_from(["2026-03-01", "soon", "", "2026-03-01T"]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(dates, min_size=300, max_size=300), st.lists(money, min_size=300, max_size=300),
       st.lists(stamps, min_size=300, max_size=300))
def test_parsers_match_python(spark, ds, ms, ts):
    rows = list(zip(ds, ms, ts)) + [(None, None, None)]
    df = spark.createDataFrame(rows, "d string, m string, t string")
    out = df.select("d", "m", "t", parse_date("d").alias("pd"), parse_money("m").alias("pm"),
                    parse_timestamp("t").alias("pt")).collect()
    for r in out:
        assert r.pd == py_date(r.d), r.d
        assert r.pm == py_money(r.m), r.m
        assert r.pt == py_timestamp(r.t), r.t
