"""The management report of many periods at once, as flat rows.

Periods asked for more than once are reported once and handed to each request
at the end. Sections with a row per day join the periods' days with the daily
marts. All other sections add up blocks of days (see ``blocks``), so a long
period costs hardly more than a short one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from vitrine import DEFAULT_TZ
from vitrine.functions import sum_or_zero
from vitrine.operators import cost, report
from vitrine.operators.blocks import block_sums, period_blocks
from vitrine.operators.kpis import KPI_COLUMNS, multi_period_kpis
from vitrine.operators.period import EveryDay

PERIOD = ("start_date", "end_date")
# Amounts that agree to this many decimals share a rank.
AMOUNT_DECIMALS = 6


def _up(name: str) -> Column:
    return F.col(name).asc_nulls_first()


def _down(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def _amount(name: str) -> Column:
    return F.round(name, AMOUNT_DECIMALS)


def section_rows(name: str, rows: DataFrame, fields: tuple[str, ...], order: list[Column],
                 top: int | None = None) -> DataFrame:
    """``rows`` (one per period and row of the section) as one row per field,
    with the row's position in ``order`` within its period."""
    placed = rows.withColumn("position", F.row_number().over(Window.partitionBy(*PERIOD).orderBy(*order)))
    if top is not None:
        placed = placed.where(F.col("position") <= top)

    def entry(field: str) -> Column:
        number = isinstance(rows.schema[field].dataType, NumericType)
        return F.struct(
            F.lit(field).alias("field"),
            (F.lit(None) if number else F.col(field)).cast("string").alias("text_value"),
            (F.col(field) if number else F.lit(None)).cast("double").alias("number_value"),
        )

    return placed.select(
        *PERIOD, F.lit(name).alias("section"), F.col("position").cast("bigint").alias("position"),
        F.inline(F.array(*[entry(f) for f in fields])),
    )


def report_rows(requests: DataFrame, marts: dict[str, DataFrame], tz: str = DEFAULT_TZ) -> DataFrame:
    """Every section of the report for each of ``requests(request_id,
    start_date, end_date)``: ``request_id, section, position, field,
    text_value, number_value``. A section without rows gives none."""
    periods = requests.select(*PERIOD).distinct()
    days = periods.select(*PERIOD, F.explode(F.sequence(*PERIOD)).alias("data"))
    blocks = period_blocks(periods)

    def totals_of(rows: DataFrame, *keys: str) -> DataFrame:
        """``rows`` summed by block and keys, for each period's blocks."""
        measures = [c for c in rows.columns if c not in ("data", *keys)]
        summed = block_sums(rows, keys, *[F.sum(c).alias(c) for c in measures])
        return blocks.join(summed, ["level", "block"]).drop("level", "block")
    every_day = EveryDay()

    spend = cost.cost_daily_by_channel(
        cost.ad_spend_daily(marts["ad_spend"], every_day), cost.message_cost_daily(marts["message_cost"], every_day)
    )
    daily_cost = days.join(spend.groupBy("data").agg(F.sum("custo").alias("c")), "data", "left").select(
        *PERIOD, "data", F.coalesce("c", F.lit(0.0)).alias("custo_total")
    )
    spend_days = days.join(spend, "data")
    per_hour = totals_of(marts["hourly_orders"], "hora").groupBy(*PERIOD, "hora").agg(F.sum("pedidos_validos").alias("n"))
    hours = (
        periods.select(*PERIOD, F.explode(F.expr("sequence(0L, 23L)")).alias("hora"))
        .join(per_hour, [*PERIOD, "hora"], "left")
        .select(*PERIOD, F.lpad(F.col("hora").cast("string"), 2, "0").alias("hour"),
                F.coalesce("n", F.lit(0)).alias("pedidos"))
    )
    credited = (
        totals_of(report.marketing_only(marts["attribution"]), "canal", "tipo")
        .groupBy(*PERIOD, "canal", "tipo")
        .agg(F.sum("pedidos").alias("pedidos"), F.sum("vendas").alias("vendas"))
    )
    totals = periods.join(credited, [*PERIOD], "left").groupBy(*PERIOD).agg(
        sum_or_zero(F.col("pedidos"), "bigint").alias("orders"), sum_or_zero(F.col("vendas")).alias("revenue")
    )
    names_and_units = F.min("item_name").alias("item_name"), F.sum("units").alias("units")
    items = (
        blocks.join(block_sums(marts["item_sales"], ("sku",), *names_and_units), ["level", "block"])
        .groupBy(*PERIOD, "sku").agg(*names_and_units)
    )
    header = periods.select(*PERIOD, F.col("start_date").alias("start"), F.lit(tz).alias("timezone"))
    kpis = multi_period_kpis(periods.select(F.lit(0).alias("request_id"), *PERIOD), marts)
    funnel = report.funnel_daily(marts["funnel"], every_day)

    sections = [
        section_rows("period", header, ("start", "end_date", "timezone"), [_up("start")]),
        section_rows("kpis", kpis, KPI_COLUMNS, [_up("start_date")]),
        section_rows("funnel_daily", days.join(funnel, "data"), tuple(funnel.columns), [_up("data")]),
        section_rows("marketing_cost_daily", daily_cost, ("data", "custo_total"), [_up("data")]),
        section_rows("marketing_cost_daily_by_channel", spend_days, ("data", "canal", "custo"),
                     [_up("data"), _up("canal"), _amount("custo").asc_nulls_first()]),
        section_rows("marketing_cost_by_channel",
                     totals_of(spend, "canal").groupBy(*PERIOD, "canal").agg(F.sum("custo").alias("custo")), ("canal", "custo"),
                     [_amount("custo").desc_nulls_last(), _up("canal")]),
        section_rows("channels",
                     report.channel_measures(totals_of(marts["channels"], "canal", "tipo").groupBy(*PERIOD, "canal", "tipo")),
                     report.CHANNEL_COLUMNS, [_amount("vendas").desc_nulls_last(), _up("canal"), _up("tipo")]),
        section_rows("orders_valid_by_hour", hours, ("hour", "pedidos"), [_up("hour")]),
        section_rows("marketing_attribution_totals", totals, ("orders", "revenue"), [_up("start_date")]),
        section_rows("marketing_attribution", credited, ("canal", "tipo", "pedidos", "vendas"),
                     [_down("pedidos"), _amount("vendas").desc_nulls_last(), _up("canal"), _up("tipo")],
                     report.ATTRIBUTION_TOP_K),
        section_rows("top_items_sold", items, ("sku", "item_name", "units"), [_down("units"), _up("sku")]),
    ]
    rows = sections[0]
    for section in sections[1:]:
        rows = rows.unionByName(section)
    return requests.join(rows, [*PERIOD]).select(
        "request_id", "section", "position", "field", "text_value", "number_value"
    )
