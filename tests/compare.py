"""Comparison of a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, base: str, sql: str) -> None:
    """Assert that ``df`` and ``sql`` give the same columns and the same bag of rows."""
    con = duck(base)
    rel = con.sql(sql)
    expected_cols = [c.lower() for c in rel.columns]
    expected = bag(rel.fetchall())
    got_cols = [c.lower() for c in df.columns]
    got = bag(tuple(r) for r in df.collect())
    assert got_cols == expected_cols, (got_cols, expected_cols)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra;"
        f" missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
    assert sum(expected.values()) > 0 or sum(got.values()) == 0
