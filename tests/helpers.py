"""Row normalisation and comparison shared by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ["raw_policies", "raw_claims", "policy_csv_files", "user_regions", "role_grants"]


def norm(value):
    if isinstance(value, (Decimal, float)):
        return f"{Decimal(str(value)):.2f}"
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(microsecond=0)
    return value


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.is_dir():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/*.parquet')")
        elif path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"
    actual_set, expected_set = set(actual), set(expected)
    missing = [r for r in expected if r not in actual_set]
    extra = [r for r in actual if r not in expected_set]
    assert not missing and not extra, f"missing {missing[:3]} extra {extra[:3]}"
