"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

FEED_TABLES = ("import_feed", "feed_files", "origin_countries", "published_docs")


def duck_for(tables_dir: str, names=FEED_TABLES):
    con = duckdb.connect()
    for t in names:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def diff(spark_result, duck_result, digits: int = 6, limit: int = 5) -> str:
    """Empty when equal; otherwise a short description of the differing rows."""
    a = normalise(spark_result, digits)
    b = normalise(duck_result, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark rows {sum(a.values())}, duckdb rows {sum(b.values())}; "
        f"only in spark {only_a}; only in duckdb {only_b}"
    )
