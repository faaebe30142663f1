"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["shop_events", "catalog_rows", "csv_lines", "load_log", "events", "part"]


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """A comparable form of one value: instants as epoch microseconds, numbers rounded."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", round(v, 6))
    if isinstance(v, int):
        return ("n", round(float(v), 6))
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def compare(df, folder: str, sql: str) -> tuple[bool, str]:
    """True when the Spark DataFrame and the SQL give the same bag of rows and columns."""
    cols, expected = duck(folder, sql)
    got = [tuple(r) for r in df.collect()]
    if list(df.columns) != cols:
        return False, f"columns differ: {df.columns} vs {cols}"
    a, b = bag(got), bag(expected)
    if a == b:
        return True, f"{len(got)} rows equal"
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return False, f"{len(got)} vs {len(expected)} rows; spark-only {only_spark}; sql-only {only_sql}"
