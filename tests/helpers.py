"""Normalisation of Spark and DuckDB results for comparison."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

TABLES = ["offers", "subscriptions", "offer_messages", "subscription_messages",
          "alert_messages", "cities", "airlines", "cities_revised", "airlines_revised", "events"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _null_first(value):
    return (value is not None, value)


def norm(value, sort_lists: bool = True):
    """Plain, hashable, comparable form of a result value."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return int(value.timestamp() * 1_000_000)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dict):
        return tuple(norm(v, sort_lists) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v, sort_lists) for v in value)
    if isinstance(value, (list, tuple)):
        items = [norm(v, sort_lists) for v in value]
        if sort_lists:
            items = sorted(items, key=sort_key)
        return tuple(items)
    return value


def sort_key(value):
    if isinstance(value, tuple):
        return (True, tuple(sort_key(v) for v in value))
    return _null_first(value)


def rows_of_spark(df, columns=None, sort_lists: bool = False):
    """Rows as a multiset; arrays keep their order unless ``sort_lists``."""
    columns = columns or df.columns
    return Counter(tuple(norm(r[c], sort_lists) for c in columns)
                   for r in df.select(*columns).collect())


def rows_of_duck(con, sql, columns, sort_lists: bool = False):
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    return Counter(tuple(norm(row[i], sort_lists) for i in idx) for row in rel.fetchall())


def assert_same(left: Counter, right: Counter, label: str = ""):
    if left != right:
        only_left = list((left - right).items())[:5]
        only_right = list((right - left).items())[:5]
        raise AssertionError(f"{label}: {sum(left.values())} vs {sum(right.values())} rows; "
                             f"only in first {only_left}; only in second {only_right}")


def is_sorted_nulls_first(values) -> bool:
    normed = [norm(v, sort_lists=False) for v in values]
    return normed == sorted(normed, key=sort_key)
