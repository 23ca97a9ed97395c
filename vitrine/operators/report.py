"""Report operators over the daily marts: the sections of the management
dashboard for one period.

Every operator filters its mart on the bare ``data`` column first, so stored
marts partitioned by ``data`` are pruned to the period's partitions. Flat
section DataFrames are the scalable interface; ``management_report`` nests
them into the dashboard's single row only after each section is aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import DEFAULT_TZ
from vitrine.functions import safe_ratio, sum_or_zero
from vitrine.operators import cost as cost_ops
from vitrine.operators.kpis import KPI_COLUMNS, period_kpis
from vitrine.operators.period import Period

# Attribution keeps marketing channel types and drops direct/unattributed
# channels; both lists are compared with the lower-cased, untrimmed value.
ATTRIBUTION_TYPES = ("social", "search", "email")
ATTRIBUTION_EXCLUDED_CHANNELS = ("direct", "(direct)", "unattributed")
ATTRIBUTION_TOP_K = 10


def funnel_daily(funnel: DataFrame, period: Period) -> DataFrame:
    """Funnel mart rows in the period; NULL orders and rates become 0, the
    other counts pass through. Days without a row stay absent."""
    return (
        funnel.where(period.contains(F.col("data")))
        .select(
            "data",
            "visitantes",
            "sessoes",
            "sessoes_com_carrinho",
            "sessoes_chegaram_checkout",
            F.coalesce(F.col("pedidos_aprovados_validos"), F.lit(0)).cast("bigint").alias(
                "pedidos_aprovados_validos"
            ),
            F.coalesce(F.col("taxa_conversao"), F.lit(0.0)).alias("taxa_conversao"),
            F.coalesce(F.col("taxa_conv_checkout"), F.lit(0.0)).alias("taxa_conv_checkout"),
        )
        .orderBy("data")
    )


def revenue_daily(revenue: DataFrame, period: Period) -> DataFrame:
    """Revenue mart rows in the period, unchanged."""
    return revenue.where(period.contains(F.col("data"))).select(
        "data",
        "receita_total",
        "pedidos_aprovados",
        "clientes_novos",
        "pedidos_novos_por_pedido",
        "pedidos_recorrentes_por_pedido",
    )


def channel_measures(grouped) -> DataFrame:
    agg = grouped.agg(
        F.sum("sessoes").alias("sessoes"),
        F.sum("vendas").alias("vendas"),
        F.sum("pedidos").alias("pedidos"),
        F.sum("pedidos_novos_clientes").alias("pedidos_novos_clientes"),
        F.sum("pedidos_clientes_recorrentes").alias("pedidos_clientes_recorrentes"),
    )
    return agg.withColumn("taxa_conversao", safe_ratio(F.col("pedidos"), F.col("sessoes"))).withColumn(
        "aov", safe_ratio(F.col("vendas"), F.col("pedidos"))
    )


CHANNEL_COLUMNS = (
    "canal",
    "tipo",
    "sessoes",
    "vendas",
    "pedidos",
    "taxa_conversao",
    "aov",
    "pedidos_novos_clientes",
    "pedidos_clientes_recorrentes",
)


def channel_performance(channels: DataFrame, period: Period) -> DataFrame:
    """Per ``(canal, tipo)`` as stored: summed measures, conversion and AOV,
    by sales descending, ties by channel and type."""
    rows = channels.where(period.contains(F.col("data")))
    return (
        channel_measures(rows.groupBy("canal", "tipo"))
        .select(*CHANNEL_COLUMNS)
        .orderBy(F.col("vendas").desc_nulls_last(), F.col("canal").asc_nulls_first(),
                 F.col("tipo").asc_nulls_first())
    )


def channel_performance_daily(channels: DataFrame, period: Period) -> DataFrame:
    """``channel_performance`` per day."""
    rows = channels.where(period.contains(F.col("data")))
    return channel_measures(rows.groupBy("data", "canal", "tipo")).select("data", *CHANNEL_COLUMNS)


def orders_by_hour(spark: SparkSession, hourly: DataFrame, period: Period) -> DataFrame:
    """Valid orders per hour of day over the period: always 24 rows,
    ``'00'`` to ``'23'``, zero-filled. Hours outside 0-23 are ignored."""
    per_hour = (
        hourly.where(period.contains(F.col("data")))
        .groupBy(F.col("hora").cast("bigint").alias("hora"))
        .agg(F.sum("pedidos_validos").alias("_p"))
    )
    hours = spark.range(24).select(F.col("id").alias("hora"))
    return (
        hours.join(per_hour, "hora", "left")
        .select(
            F.lpad(F.col("hora").cast("string"), 2, "0").alias("hour"),
            F.coalesce(F.col("_p"), F.lit(0)).cast("bigint").alias("pedidos"),
        )
        .orderBy("hour")
    )


def marketing_only(attribution: DataFrame) -> DataFrame:
    """Rows of marketing types, without direct and unattributed channels."""
    keep = F.lower(F.col("tipo")).isin(*ATTRIBUTION_TYPES) & ~F.lower(F.col("canal")).isin(
        *ATTRIBUTION_EXCLUDED_CHANNELS
    )
    return attribution.where(F.coalesce(keep, F.lit(False)))


def attribution_by_channel(attribution: DataFrame, period: Period) -> DataFrame:
    """Last-click orders and sales per ``(canal, tipo)`` as stored, keeping
    marketing types and dropping direct and unattributed channels (compared
    lower-cased; NULL channel or type is dropped)."""
    return (
        marketing_only(attribution.where(period.contains(F.col("data"))))
        .groupBy("canal", "tipo")
        .agg(F.sum("pedidos").alias("pedidos"), F.sum("vendas").alias("vendas"))
    )


def attribution_totals(by_channel: DataFrame) -> DataFrame:
    """One row: orders and revenue over all attribution groups, 0 when none."""
    return by_channel.agg(
        sum_or_zero(F.col("pedidos"), "bigint").alias("orders"),
        sum_or_zero(F.col("vendas")).alias("revenue"),
    )


def attribution_top(by_channel: DataFrame, k: int = ATTRIBUTION_TOP_K) -> DataFrame:
    """The ``k`` groups with most orders, then most sales, ties by channel
    and type."""
    return by_channel.orderBy(
        F.col("pedidos").desc_nulls_last(),
        F.col("vendas").desc_nulls_last(),
        F.col("canal").asc_nulls_first(),
        F.col("tipo").asc_nulls_first(),
    ).limit(k)


def items_sold(item_sales: DataFrame, period: Period) -> DataFrame:
    """Units per SKU over the period with the smallest item name; every SKU,
    by units descending then SKU."""
    return (
        item_sales.where(period.contains(F.col("data")))
        .groupBy("sku")
        .agg(F.min("item_name").alias("item_name"), F.sum("units").alias("units"))
        .orderBy(F.col("units").desc_nulls_last(), F.col("sku").asc_nulls_first())
    )


def items_sold_by_model_color(item_sales: DataFrame, product_catalog: DataFrame, period: Period) -> DataFrame:
    """Units per catalog ``(model, color)``; SKUs outside the catalog form
    ``(NULL, NULL)``."""
    catalog = product_catalog.select(F.col("sku").alias("_csku"), "model", "color")
    rows = item_sales.where(period.contains(F.col("data")))
    return (
        rows.join(catalog, rows["sku"] == catalog["_csku"], "left")
        .groupBy("model", "color")
        .agg(F.sum("units").alias("units"))
        .orderBy(F.col("units").desc_nulls_last(), F.col("model").asc_nulls_first(),
                 F.col("color").asc_nulls_first())
    )


# --------------------------------------------------------------------------
# The nested report row
# --------------------------------------------------------------------------


def _iso(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def packed(df: DataFrame, name: str, fields: list[Column], order: list[tuple[Column, bool]]) -> DataFrame:
    """Pack ``df`` into a one-row array of structs ``fields`` sorted by
    ``order`` (``(column, descending)``; descending keys must be numeric and
    put NULLs last, ascending keys put NULLs first). An empty input gives
    NULL rather than an empty array."""
    keys = []
    for i, (c, desc) in enumerate(order):
        if desc:
            keys.append(c.isNull().alias(f"_k{i}n"))
            keys.append((-c).alias(f"_k{i}"))
        else:
            keys.append(c.alias(f"_k{i}"))
    arr = F.sort_array(F.collect_list(F.struct(*keys, F.struct(*fields).alias("_v"))))
    values = F.transform(arr, lambda x: x["_v"])
    return df.agg(F.when(F.size(values) > 0, values).alias(name))


def management_report(
    spark: SparkSession,
    marts: dict[str, DataFrame],
    period: Period,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """The dashboard's single row for a period: bounds, time zone, KPIs and
    ten sections. ``marts`` maps mart names to DataFrames."""
    funnel_rows = funnel_daily(marts["funnel"], period)
    ad_daily = cost_ops.ad_spend_daily(marts["ad_spend"], period)
    msg_daily = cost_ops.message_cost_daily(marts["message_cost"], period)
    by_channel = cost_ops.cost_daily_by_channel(ad_daily, msg_daily)
    daily_cost = cost_ops.cost_daily(spark, by_channel, period)
    kpis = period_kpis(
        revenue_daily(marts["revenue"], period), funnel_rows, cost_ops.cost_total(daily_cost)
    )
    channel_rows = channel_performance(marts["channels"], period)
    attribution_rows = attribution_by_channel(marts["attribution"], period)
    totals = attribution_totals(attribution_rows)
    top = attribution_top(attribution_rows)
    hours = orders_by_hour(spark, marts["hourly_orders"], period)
    items = items_sold(marts["item_sales"], period)

    c = F.col
    sections = [
        kpis.select(F.struct(*[c(k) for k in KPI_COLUMNS]).alias("kpis")),
        packed(
            funnel_rows,
            "funnel_daily",
            [_iso(c("data")).alias("data"), c("visitantes"), c("sessoes"), c("sessoes_com_carrinho"),
             c("sessoes_chegaram_checkout"), c("pedidos_aprovados_validos"), c("taxa_conversao"),
             c("taxa_conv_checkout")],
            [(c("data"), False)],
        ),
        packed(daily_cost, "marketing_cost_daily",
               [_iso(c("data")).alias("data"), c("custo_total")], [(c("data"), False)]),
        packed(by_channel, "marketing_cost_daily_by_channel",
               [_iso(c("data")).alias("data"), c("canal"), c("custo")],
               [(c("data"), False), (c("canal"), False), (c("custo"), False)]),
        packed(cost_ops.cost_by_channel(by_channel), "marketing_cost_by_channel",
               [c("canal"), c("custo")], [(c("custo"), True), (c("canal"), False)]),
        packed(channel_rows, "channels", [c(k) for k in CHANNEL_COLUMNS],
               [(c("vendas"), True), (c("canal"), False), (c("tipo"), False)]),
        packed(hours, "orders_valid_by_hour", [c("hour"), c("pedidos")], [(c("hour"), False)]),
        totals.select(F.struct("orders", "revenue").alias("marketing_attribution_totals")),
        packed(top, "marketing_attribution", [c("canal"), c("tipo"), c("pedidos"), c("vendas")],
               [(c("pedidos"), True), (c("vendas"), True), (c("canal"), False), (c("tipo"), False)]),
        packed(items, "top_items_sold", [c("sku"), c("item_name"), c("units")],
               [(c("units"), True), (c("sku"), False)]),
    ]
    row = spark.range(1).select(
        _iso(F.lit(period.start)).alias("start"),
        _iso(F.lit(period.end)).alias("end_date"),
        F.lit(tz).alias("timezone"),
    )
    # Every section is a global aggregate, so each side of these cross joins
    # has exactly one row.
    for section in sections:
        row = row.crossJoin(section)
    return row


def report_json(report: DataFrame) -> DataFrame:
    """The report row as one JSON document in column ``report_json``; NULL
    values, ratios and sections included, are written as JSON null."""
    return report.select(
        F.to_json(F.struct(*[F.col(c) for c in report.columns]), {"ignoreNullFields": "false"}).alias(
            "report_json"
        )
    )


def flatten_report(report: DataFrame) -> DataFrame:
    """The report row as ``(section, position, field, text_value,
    number_value)`` rows: one per field of every struct and array element,
    with the element's position in its array (0 for structs and the header).
    A NULL section gives one row with NULL position and field."""
    from pyspark.sql.types import ArrayType, NumericType, StructType

    def entries(item: Column, struct_type: StructType) -> Column:
        return F.array(*[
            F.struct(
                F.lit(f.name).alias("field"),
                (item[f.name].cast("string") if not isinstance(f.dataType, NumericType)
                 else F.lit(None).cast("string")).alias("text_value"),
                (item[f.name].cast("double") if isinstance(f.dataType, NumericType)
                 else F.lit(None).cast("double")).alias("number_value"),
            )
            for f in struct_type.fields
        ])

    parts = []
    header = [f for f in report.schema.fields if not isinstance(f.dataType, (ArrayType, StructType))]
    parts.append(report.select(
        F.lit("header").alias("section"), F.lit(0).alias("position"),
        F.explode(entries(F.struct(*[F.col(f.name) for f in header]), StructType(header))).alias("kv"),
    ))
    for f in report.schema.fields:
        if isinstance(f.dataType, StructType):
            parts.append(report.select(
                F.lit(f.name).alias("section"), F.lit(0).alias("position"),
                F.explode_outer(F.when(F.col(f.name).isNotNull(), entries(F.col(f.name), f.dataType))).alias("kv"),
            ))
        elif isinstance(f.dataType, ArrayType):
            element = f.dataType.elementType
            parts.append(
                report.select(F.posexplode_outer(f.name).alias("position", "item"))
                .select(
                    F.lit(f.name).alias("section"), "position",
                    F.explode_outer(F.when(F.col("item").isNotNull(), entries(F.col("item"), element))).alias("kv"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "section", F.col("position").cast("bigint").alias("position"), F.col("kv.field").alias("field"),
        F.col("kv.text_value").alias("text_value"), F.col("kv.number_value").alias("number_value"),
    )
