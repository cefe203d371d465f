"""Compare a Spark result with the rows of its DuckDB reference SQL, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["sitemap_docs", "url_queue", "bronze_raw_responses", "captured_responses", "home_pages"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        # Nudge by far less than the rounding unit but far more than float noise, so values that sit
        # exactly on a rounding half (money divided by a power of two) round the same way on both sides.
        f = f * (1 + 1e-12) if f >= 0 else f * (1 - 1e-12)
        return round(f, digits) if abs(f) < 1e6 else float(f"{f:.{digits + 6}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, columns, digits):
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in df.collect())


def rows_of_duck(con, sql, columns, digits):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i], digits) for i in idx) for row in res.fetchall())


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    columns = df.columns
    got = rows_of_spark(df, columns, digits)
    want = rows_of_duck(con, sql, columns, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows;\n"
        f"missing e.g. {list(missing)[:3]}\nunexpected e.g. {list(extra)[:3]}"
    )
