"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb


def duck_rows(sql: str, data_dir: str, tables=("case_metadata", "feed_courts")) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, tuple) else repr(v)) for v in row)


def spark_rows(df) -> list[tuple]:
    return [norm(tuple(r)) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    actual = [norm(tuple(r)) for r in actual]
    expected = [norm(tuple(r)) for r in expected]
    if not ordered:
        actual = sorted(actual, key=key)
        expected = sorted(expected, key=key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"row {a} != expected {e}"
