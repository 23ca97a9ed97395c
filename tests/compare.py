"""Helpers that compare Spark results with DuckDB results of the expected SQL."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

import duckdb

RAW_TABLES = (
    "store_events",
    "shop_orders",
    "order_lines",
    "product_catalog",
    "channel_map",
    "ad_spend_loads",
    "message_cost_loads",
    "report_requests",
)


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if isinstance(v, float):
        # Floats are compared unrounded, within a relative tolerance, in
        # ``_close``: rounding first would split values a few units in the
        # last place apart that straddle a rounding boundary.
        return "nan" if math.isnan(v) else v
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), _coarse(v) if v is not None else 0) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def diff_rows(left, right, rel: float = 1e-9) -> tuple[list, list]:
    """Rows of ``left`` without a match in ``right`` and the reverse; floats
    match within ``rel`` (relative and absolute), row order is ignored."""
    a = sorted((tuple(_norm_value(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(_norm_value(v) for v in r) for r in right), key=_sort_key)
    extra, missing = [], []
    i = j = 0
    while i < len(a) and j < len(b):
        if _close(a[i], b[j], rel):
            i += 1
            j += 1
        elif _sort_key(a[i]) <= _sort_key(b[j]):
            extra.append(a[i])
            i += 1
        else:
            missing.append(b[j])
            j += 1
    extra.extend(a[i:])
    missing.extend(b[j:])
    return extra, missing


def diff(spark_df, con, sql: str, rel: float = 1e-9) -> tuple[list, list]:
    """(rows only Spark returned, rows only the SQL returned)."""
    return diff_rows(spark_rows(spark_df), duck_rows(con, sql, spark_df.columns), rel)
