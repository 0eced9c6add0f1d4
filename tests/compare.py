"""Helpers comparing a Spark job with its DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "offices", "properties", "customers", "inquiries", "contracts", "market_index", "trade_records",
    "map_areas", "land_prices", "stations", "poi_features", "address_points", "events", "documents",
    "embeddings", "pages", "conversations",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _coarse(row):
    return tuple(round(x, 3) if isinstance(x, float) else x for x in row)


def _close(x, y):
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
        return math.isclose(float(x), float(y), rel_tol=1e-8, abs_tol=1e-5)
    return x == y


def diff(spark_rows, duck_rows, ordered=False, limit=5):
    a = spark_rows if ordered else sorted(spark_rows, key=lambda r: _key(_coarse(r)))
    b = duck_rows if ordered else sorted(duck_rows, key=lambda r: _key(_coarse(r)))
    if len(a) == len(b) and all(len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y))
                                for x, y in zip(a, b)):
        return None
    sa, sb = set(a), set(b)
    return {
        "n_spark": len(a), "n_duck": len(b),
        "only_spark": sorted(sa - sb, key=_key)[:limit],
        "only_duck": sorted(sb - sa, key=_key)[:limit],
    }
