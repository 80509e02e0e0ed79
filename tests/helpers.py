"""Comparison helpers: Spark results against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("productlines", "offices", "employees", "customers", "products", "order_headers",
          "orderdetails", "payments", "customer_snapshots", "payment_arrivals")


def duckdb_rows(sql: str, table_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(table_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual, expected, limit: int = 10) -> None:
    a, e = normalize(actual), normalize(expected)
    if a != e:
        only_a = list((a - e).elements())[:limit]
        only_e = list((e - a).elements())[:limit]
        raise AssertionError(
            f"rows differ: {sum(a.values())} actual vs {sum(e.values())} expected\n"
            f"only in actual: {only_a}\nonly in expected: {only_e}")


def assert_matches_sql(df, sql: str, table_dir: str) -> None:
    assert_same_rows([tuple(r) for r in df.collect()], duckdb_rows(sql, table_dir))
