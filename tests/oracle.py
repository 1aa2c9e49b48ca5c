"""Comparing a Spark result with a DuckDB reference statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def normalized(rows, digits: int = 9) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in r) for r in rows]


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(spark_rows, duck_rows, digits: int = 9, ordered: bool = False) -> None:
    a = normalized(spark_rows, digits)
    b = normalized(duck_rows, digits)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i} differs: spark {x} vs reference {y}"


def compare(df, sql: str, data_dir: str, digits: int = 9, ordered: bool = False) -> None:
    spark_rows = df.collect()
    cols = df.columns
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    assert [c.lower() for c in names] == [c.lower() for c in cols], f"columns differ: {cols} vs {names}"
    assert_same_rows(spark_rows, duck_rows, digits, ordered)
