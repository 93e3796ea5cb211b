"""Compare a Spark result with rows computed by DuckDB, as bags of rows."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb

TABLES = ("client", "driver", "ride", "cars", "driver_cars_mapping", "request_messages",
          "status_updates", "delivery_log", "status_inquiries")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``data_dir``, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return (1, int(value.timestamp() * 1_000_000))
    if isinstance(value, date):
        return (2, value.isoformat())
    if isinstance(value, bool):
        return (3, int(value))
    if isinstance(value, float):
        if math.isnan(value):
            return (6, "nan")
        return (4, float(f"{value:.6g}"))
    if isinstance(value, int):
        return (4, float(value))
    return (5, str(value))


def normalized_rows(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def compare(df, con, sql: str) -> str | None:
    """None when equal, else a short description of the difference."""
    columns = df.columns
    got = normalized_rows(spark_rows(df, columns))
    want = normalized_rows(duck_rows(con, sql, columns))
    if got == want:
        return None
    from collections import Counter
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:3]
    missing = list((w - g).elements())[:3]
    return (f"rows {len(got)} vs {len(want)}; extra {extra}; missing {missing}")
