"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{sf_dir}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    return v


def canonical(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df, columns=None):
    if columns:
        df = df.select(*columns)
    return [tuple(r) for r in df.collect()]


def assert_matches(df, sql: str, sf_dir: str, digits: int = 9, columns=None) -> None:
    con = duck(sf_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = canonical(rel.fetchall(), digits)
    cols = columns or names
    got = canonical(spark_rows(df, cols), digits)
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs duckdb {len(expected)}"
    if got != expected:
        diff = [(g, e) for g, e in zip(got, expected) if g != e][:5]
        raise AssertionError(f"rows differ, first mismatches (spark, duckdb): {diff}")
