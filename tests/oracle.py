"""Run a library SQL constant in DuckDB over the feed tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

FEEDS = ("customer_feed", "product_feed", "transaction_feed")


def run_sql(feeds_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feeds_dir}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(row):
    return tuple((v is None, "" if v is None else str(type(v)), v if v is not None else 0) for v in row)


def same_rows(spark_rows, duck_rows, ordered: bool = False) -> tuple[bool, str]:
    a = normalise([tuple(r) for r in spark_rows])
    b = normalise(duck_rows)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    if a == b:
        return True, ""
    only_a = [r for r in a if r not in b][:5]
    only_b = [r for r in b if r not in a][:5]
    return False, f"spark {len(a)} rows, duckdb {len(b)} rows; spark only {only_a}; duckdb only {only_b}"
