"""Shared test helpers: comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["header_feed", "txn_feed", "txn_feed_v2", "stock_header", "stock_txn", "item_feed"]
SQL_DIR = Path(__file__).resolve().parent.parent / "stockledger" / "plans" / "sql"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def sql_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(df, sql: str, data_dir: str, ordered: bool = False) -> str | None:
    """None when the Spark frame equals the SQL result (as a multiset); else a message."""
    cols, expected = sql_rows(data_dir, sql)
    if list(df.columns) != list(cols):
        return f"columns differ: {df.columns} vs {cols}"
    got = df.collect()
    if ordered:
        a = [tuple(norm(x) for x in r) for r in got]
        b = [tuple(norm(x) for x in r) for r in expected]
        return None if a == b else f"order/values differ: {a[:3]} vs {b[:3]}"
    a, b = as_multiset(got), as_multiset(expected)
    if a == b:
        return None
    only_a, only_b = a - b, b - a
    return (f"{sum(only_a.values())} rows only in Spark, {sum(only_b.values())} only in SQL; "
            f"e.g. {list(only_a)[:2]} vs {list(only_b)[:2]}")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
