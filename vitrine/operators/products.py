"""The funnel of each product: sessions that viewed it and put it in the cart,
orders and units sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.period import Period
from vitrine.operators.sessions import SESSION_GAP_MINUTES, event_segments, merge_segments

_MEASURES = ("sessoes_com_visualizacao", "sessoes_com_carrinho", "pedidos", "units")


def sessions_by_sku(events: DataFrame, human_sessions: DataFrame, period: Period,
                    gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per SKU, the human sessions starting in the period that viewed it and
    those that put it in the cart. ``events`` are clean events with their SKU.

    Events are first reduced to one row per visitor, time bucket and SKU. A
    bucket belongs to one session, which its segment names."""
    bucket = F.floor(F.unix_micros("event_ts") / F.lit(gap_minutes * 60 * 1_000_000))
    seen = (
        events.where(F.col("sku").isNotNull() & F.col("event_type").isin("product_view", "add_to_cart"))
        .groupBy("visitor_id", bucket.alias("bucket"), "sku")
        .agg(
            F.max((F.col("event_type") == "product_view").cast("int")).alias("viewed"),
            F.max((F.col("event_type") == "add_to_cart").cast("int")).alias("carted"),
        )
    )
    starts = merge_segments(event_segments(events, gap_minutes), gap_minutes).select(
        "visitor_id", "bucket", "session_start_us"
    )
    wanted = human_sessions.where(period.contains(F.col("local_date"))).select(
        "visitor_id", F.unix_micros("session_start").alias("session_start_us")
    )
    return (
        seen.join(starts, ["visitor_id", "bucket"])
        .join(wanted, ["visitor_id", "session_start_us"])
        .groupBy("visitor_id", "session_start_us", "sku")
        .agg(F.max("viewed").alias("viewed"), F.max("carted").alias("carted"))
        .groupBy("sku")
        .agg(F.sum("viewed").alias("sessoes_com_visualizacao"), F.sum("carted").alias("sessoes_com_carrinho"))
    )


def sales_by_sku(clean_lines: DataFrame, valid: DataFrame, period: Period) -> DataFrame:
    """Per SKU, the valid orders of the period with a line of it and the units
    on those lines (NULL as 0)."""
    orders = valid.where(period.contains(F.col("local_date"))).select("order_id")
    return (
        clean_lines.where(F.col("sku").isNotNull())
        .join(orders, "order_id")
        .groupBy("sku")
        .agg(F.countDistinct("order_id").alias("pedidos"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    )


def product_funnel(by_session: DataFrame, by_order: DataFrame) -> DataFrame:
    """Both sides per SKU; what one side lacks counts as 0."""
    zero = F.lit(0)
    both = by_session.select("sku", *_MEASURES[:2], *[zero.alias(m) for m in _MEASURES[2:]]).unionByName(
        by_order.select("sku", *[zero.alias(m) for m in _MEASURES[:2]], *_MEASURES[2:])
    )
    return both.groupBy("sku").agg(*[F.sum(m).cast("bigint").alias(m) for m in _MEASURES])
