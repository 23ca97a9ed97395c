"""Builders of the daily marts the dashboard reads.

Each builder takes cleaned inputs (sessions, valid orders, attributed
orders, clean lines) and returns a DataFrame with the mart's schema, one row
per the mart's key. Builders work over full history; callers restrict the
result to a range afterwards, because first-order days, sessions crossing
midnight and attribution lookbacks reach outside any range.

Combining two sources per day is done by ``unionByName`` + ``groupBy`` rather
than a full outer join: it is one shuffle with map-side partial aggregation
and treats NULL keys as a group without special join conditions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import safe_ratio

UNMAPPED_CHANNEL = ("Não mapeado", "none")


def build_funnel(human_sessions: DataFrame, valid: DataFrame) -> DataFrame:
    """Funnel mart: one row per local day with a human session start or a
    valid order; counts are 0 (never NULL) on days without sessions."""
    sessions = human_sessions.groupBy(F.col("local_date").alias("data")).agg(
        F.countDistinct("visitor_id").alias("visitantes"),
        F.count(F.lit(1)).alias("sessoes"),
        F.count(F.when(F.col("has_cart"), 1)).alias("sessoes_com_carrinho"),
        F.count(F.when(F.col("has_checkout"), 1)).alias("sessoes_chegaram_checkout"),
        F.lit(0).cast("bigint").alias("pedidos_aprovados_validos"),
    )
    orders = valid.groupBy(F.col("local_date").alias("data")).agg(
        *[
            F.lit(0).cast("bigint").alias(c)
            for c in ("visitantes", "sessoes", "sessoes_com_carrinho", "sessoes_chegaram_checkout")
        ],
        F.count(F.lit(1)).alias("pedidos_aprovados_validos"),
    )
    counts = ("visitantes", "sessoes", "sessoes_com_carrinho", "sessoes_chegaram_checkout",
              "pedidos_aprovados_validos")
    daily = sessions.unionByName(orders).groupBy("data").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counts]
    )
    return daily.select(
        "data",
        *counts,
        safe_ratio(F.col("pedidos_aprovados_validos"), F.col("sessoes")).alias("taxa_conversao"),
        safe_ratio(
            F.col("pedidos_aprovados_validos"), F.col("sessoes_chegaram_checkout")
        ).alias("taxa_conv_checkout"),
    )


def build_revenue(valid: DataFrame) -> DataFrame:
    """Revenue mart: one row per local day with a valid order. Guest orders
    count in revenue and orders only."""
    return valid.groupBy(F.col("local_date").alias("data")).agg(
        F.sum("amount").alias("receita_total"),
        F.count(F.lit(1)).alias("pedidos_aprovados"),
        F.countDistinct(F.when(F.col("is_new"), F.col("customer_id"))).alias("clientes_novos"),
        F.count(F.when(F.col("is_new"), 1)).alias("pedidos_novos_por_pedido"),
        F.count(F.when(F.col("is_returning"), 1)).alias("pedidos_recorrentes_por_pedido"),
    )


_CHANNEL_MEASURES = (
    "sessoes",
    "vendas",
    "pedidos",
    "pedidos_novos_clientes",
    "pedidos_clientes_recorrentes",
)


def build_channels(human_sessions: DataFrame, attributed: DataFrame) -> DataFrame:
    """Channel mart before reconciliation: per ``(data, canal, tipo)`` with a
    non-NULL channel, human sessions by entry channel plus last-click orders,
    sales and the new/returning split; absent measures are 0."""
    sessions = (
        human_sessions.where(F.col("canal").isNotNull())
        .groupBy(F.col("local_date").alias("data"), "canal", "tipo")
        .agg(F.count(F.lit(1)).alias("sessoes"))
        .select(
            "data",
            "canal",
            "tipo",
            "sessoes",
            F.lit(0.0).alias("vendas"),
            F.lit(0).cast("bigint").alias("pedidos"),
            F.lit(0).cast("bigint").alias("pedidos_novos_clientes"),
            F.lit(0).cast("bigint").alias("pedidos_clientes_recorrentes"),
        )
    )
    orders = (
        attributed.where(F.col("canal").isNotNull())
        .groupBy("data", "canal", "tipo")
        .agg(
            F.lit(0).cast("bigint").alias("sessoes"),
            F.sum("amount").alias("vendas"),
            F.count(F.lit(1)).alias("pedidos"),
            F.count(F.when(F.col("is_new"), 1)).alias("pedidos_novos_clientes"),
            F.count(F.when(F.col("is_returning"), 1)).alias("pedidos_clientes_recorrentes"),
        )
    )
    merged = sessions.unionByName(orders).groupBy("data", "canal", "tipo").agg(
        F.sum("sessoes").cast("bigint").alias("sessoes"),
        F.sum("vendas").alias("vendas"),
        F.sum("pedidos").cast("bigint").alias("pedidos"),
        F.sum("pedidos_novos_clientes").cast("bigint").alias("pedidos_novos_clientes"),
        F.sum("pedidos_clientes_recorrentes").cast("bigint").alias("pedidos_clientes_recorrentes"),
    )
    return merged


def reconcile_channel_sessions(channels: DataFrame, funnel: DataFrame) -> DataFrame:
    """Add one ``('Não mapeado', 'none')`` row per day whose funnel sessions
    differ from the summed channel sessions, holding the signed difference,
    so channel sessions add up to funnel sessions on every day."""
    diff = (
        funnel.select("data", F.coalesce(F.col("sessoes"), F.lit(0)).cast("bigint").alias("s"))
        .unionByName(
            channels.select("data", (-F.coalesce(F.col("sessoes"), F.lit(0))).cast("bigint").alias("s"))
        )
        .groupBy("data")
        .agg(F.sum("s").cast("bigint").alias("sessoes"))
        .where(F.col("sessoes") != 0)
    )
    unmapped = diff.select(
        "data",
        F.lit(UNMAPPED_CHANNEL[0]).alias("canal"),
        F.lit(UNMAPPED_CHANNEL[1]).alias("tipo"),
        "sessoes",
        F.lit(0.0).alias("vendas"),
        F.lit(0).cast("bigint").alias("pedidos"),
        F.lit(0).cast("bigint").alias("pedidos_novos_clientes"),
        F.lit(0).cast("bigint").alias("pedidos_clientes_recorrentes"),
    )
    return channels.select("data", "canal", "tipo", *_CHANNEL_MEASURES).unionByName(unmapped)


def build_hourly_orders(valid: DataFrame) -> DataFrame:
    """Valid orders per local day and local hour of creation."""
    return valid.groupBy(
        F.col("local_date").alias("data"), F.col("local_hour").cast("bigint").alias("hora")
    ).agg(F.count(F.lit(1)).alias("pedidos_validos"))


def build_item_sales(clean_lines: DataFrame, valid: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Units per local day and SKU from lines of valid orders. The item name
    is the catalog title for catalog SKUs, else the smallest non-NULL line
    title of that SKU and day."""
    lines = clean_lines.where(F.col("sku").isNotNull()).select(
        "order_id", "sku", "title", "quantity"
    )
    dated = lines.join(valid.select("order_id", F.col("local_date").alias("data")), "order_id")
    daily = dated.groupBy("data", "sku").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.min("title").alias("line_title"),
    )
    titles = product_catalog.select(F.col("sku").alias("_csku"), F.col("title").alias("_ctitle"))
    return daily.join(titles, daily["sku"] == titles["_csku"], "left").select(
        "data",
        "sku",
        F.when(F.col("_csku").isNotNull(), F.col("_ctitle"))
        .otherwise(F.col("line_title"))
        .alias("item_name"),
        "units",
    )
