"""Compare a Spark result with a DuckDB result of reference SQL, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from souk.catalog import RAW_TABLES


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, con, sql: str) -> None:
    expected_rel = con.sql(sql)
    expected_cols = [c.lower() for c in expected_rel.columns]
    actual_cols = [c.lower() for c in spark_df.columns]
    assert actual_cols == expected_cols, f"columns differ: {actual_cols} vs {expected_cols}"
    actual = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    expected = sorted((tuple(_norm(v) for v in r) for r in expected_rel.fetchall()), key=_key)
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    for a, e in zip(actual, expected):
        bad = [(c, x, y) for c, x, y in zip(actual_cols, a, e) if not _close(x, y)]
        assert not bad, f"row differs: {bad[:5]}\n spark={a}\n duckdb={e}"
