"""Data-quality checks over raw and derived tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import DEFAULT_TZ
from vitrine.functions import local_date
from vitrine.functions.time import instant

# Default instant for change detection: 2024-06-01 00:00 UTC.
DEFAULT_SINCE = _dt.datetime(2024, 6, 1, tzinfo=_dt.timezone.utc)


class SessionConsistencyError(AssertionError):
    """Channel sessions do not add up to funnel sessions on some day."""


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """One row: rows, distinct rows (exact repeats removed, NULLs equal,
    lists compared element by element), distinct non-NULL first-column
    values and rows with a NULL first column."""
    key = df.columns[0]
    times = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_times"))
    return times.agg(
        F.coalesce(F.sum("_times"), F.lit(0)).alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.countDistinct(key).alias("n_distinct_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_times"))), F.lit(0)).alias("n_null_keys"),
    ).select(F.lit(name).alias("table_name"), "*")


def data_quality_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_profile`` of every table, one row per table name."""
    profiles = [table_profile(name, df) for name, df in tables.items()]
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


def stale_days(
    store_events: DataFrame,
    shop_orders: DataFrame,
    ad_spend_loads: DataFrame,
    message_cost_loads: DataFrame,
    since: _dt.datetime = DEFAULT_SINCE,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Local days with source rows that arrived strictly after ``since``,
    per source table, with the number of such rows (repeats counted). The
    arrival filters are on stored timestamps, so they reach the scans."""
    t = instant(since, "since")
    parts = [
        store_events.where((F.col("received_ts") > t) & F.col("event_ts").isNotNull()).select(
            F.lit("store_events").alias("source"), local_date(F.col("event_ts"), tz).alias("data")
        ),
        shop_orders.where(F.col("version_ts") > t).select(
            F.lit("shop_orders").alias("source"), local_date(F.col("created_ts"), tz).alias("data")
        ),
        ad_spend_loads.where(F.col("loaded_ts") > t).select(
            F.lit("ad_spend_loads").alias("source"), F.col("spend_date").alias("data")
        ),
        message_cost_loads.where(F.col("loaded_ts") > t).select(
            F.lit("message_cost_loads").alias("source"), F.col("cost_date").alias("data")
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("source", "data").agg(F.count(F.lit(1)).alias("n_rows"))


def session_consistency(funnel: DataFrame, channels: DataFrame) -> DataFrame:
    """Per day present in either mart: funnel sessions, summed channel
    sessions, their difference and whether they agree."""
    zero = F.lit(0).cast("bigint")
    both = funnel.select(
        "data", F.coalesce(F.col("sessoes"), zero).alias("f"), zero.alias("c")
    ).unionByName(channels.select("data", zero.alias("f"), F.coalesce(F.col("sessoes"), zero).alias("c")))
    daily = both.groupBy("data").agg(
        F.sum("f").cast("bigint").alias("funnel_sessions"),
        F.sum("c").cast("bigint").alias("channel_sessions"),
    )
    diff = F.col("funnel_sessions") - F.col("channel_sessions")
    return daily.select("data", "funnel_sessions", "channel_sessions", diff.alias("diff"), (diff == 0).alias("ok"))


def assert_sessions_consistent(check: DataFrame) -> None:
    """Fail when any day of ``session_consistency`` is not ok."""
    bad = check.where(~F.col("ok")).orderBy("data").limit(5).collect()
    if bad:
        days = ", ".join(f"{r['data']} (diff {r['diff']})" for r in bad)
        raise SessionConsistencyError(f"channel sessions differ from funnel sessions on: {days}")


def unknown_skus(clean_lines: DataFrame) -> DataFrame:
    """Sold SKUs missing from the catalog: lines, units (NULL as 0) and
    distinct orders per normalised SKU."""
    return (
        clean_lines.where(F.col("sku").isNotNull() & ~F.col("in_catalog"))
        .groupBy("sku")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
            F.countDistinct("order_id").alias("n_orders"),
        )
    )
