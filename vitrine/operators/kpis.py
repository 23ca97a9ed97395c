"""The thirteen headline KPIs, for one period, per day, per month and for
many periods at once.

All ratios divide sums over the period (never averages of daily ratios),
are unrounded and are NULL on a zero denominator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import safe_ratio, sum_or_zero
from vitrine.operators.period import Period, day_spine

SUM_COLUMNS = (
    "vendas",
    "pedidos",
    "pedidos_novos",
    "pedidos_recorrentes",
    "clientes_novos",
    "sessoes",
    "custo_marketing",
)
KPI_COLUMNS = (
    "vendas",
    "pedidos",
    "pedidos_novos",
    "pedidos_recorrentes",
    "clientes_novos",
    "sessoes",
    "taxa_conversao",
    "aov",
    "custo_marketing",
    "roas",
    "cps",
    "cac_cliente_novo",
    "cac_pedido_novo",
)
#: Weeks before a day whose same weekday tells what is usual.
BASELINE_WEEKS = 8
_COUNT_COLUMNS = ("pedidos", "pedidos_novos", "pedidos_recorrentes", "clientes_novos", "sessoes")


def with_ratios(sums: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add the six ratios to a frame holding the seven sums."""
    c = F.col
    return sums.select(
        *keys,
        "vendas",
        "pedidos",
        "pedidos_novos",
        "pedidos_recorrentes",
        "clientes_novos",
        "sessoes",
        safe_ratio(c("pedidos"), c("sessoes")).alias("taxa_conversao"),
        safe_ratio(c("vendas"), c("pedidos")).alias("aov"),
        "custo_marketing",
        safe_ratio(c("vendas"), c("custo_marketing")).alias("roas"),
        safe_ratio(c("custo_marketing"), c("sessoes")).alias("cps"),
        safe_ratio(c("custo_marketing"), c("clientes_novos")).alias("cac_cliente_novo"),
        safe_ratio(c("custo_marketing"), c("pedidos_novos")).alias("cac_pedido_novo"),
    )


def period_kpis(revenue_rows: DataFrame, funnel_rows: DataFrame, cost_total_row: DataFrame) -> DataFrame:
    """One row of KPIs from the period's revenue rows, funnel rows and
    one-row cost total. Sales and orders come from revenue, sessions from
    the funnel; every sum treats NULL as 0."""
    rev = revenue_rows.agg(
        sum_or_zero(F.col("receita_total")).alias("vendas"),
        sum_or_zero(F.col("pedidos_aprovados"), "bigint").alias("pedidos"),
        sum_or_zero(F.col("pedidos_novos_por_pedido"), "bigint").alias("pedidos_novos"),
        sum_or_zero(F.col("pedidos_recorrentes_por_pedido"), "bigint").alias("pedidos_recorrentes"),
        sum_or_zero(F.col("clientes_novos"), "bigint").alias("clientes_novos"),
    )
    fun = funnel_rows.agg(sum_or_zero(F.col("sessoes"), "bigint").alias("sessoes"))
    cost = cost_total_row.select(F.coalesce(F.col("custo_marketing"), F.lit(0.0)).alias("custo_marketing"))
    # Three global aggregates: each has exactly one row.
    return with_ratios(rev.crossJoin(fun).crossJoin(cost))


def daily_sums(marts: dict[str, DataFrame]) -> DataFrame:
    """The seven additive KPI inputs per day that has data in the revenue,
    funnel, ad_spend or message_cost marts."""
    zero_l = F.lit(0).cast("bigint")
    zero_d = F.lit(0.0)

    def row(df, **vals):
        cols = [F.col("data")]
        for name in SUM_COLUMNS:
            default = zero_d if name in ("vendas", "custo_marketing") else zero_l
            cols.append(vals.get(name, default).alias(name))
        return df.select(*cols)

    c = F.col
    rev = marts["revenue"]
    parts = [
        row(
            rev,
            vendas=F.coalesce(c("receita_total"), zero_d),
            pedidos=F.coalesce(c("pedidos_aprovados"), zero_l),
            pedidos_novos=F.coalesce(c("pedidos_novos_por_pedido"), zero_l),
            pedidos_recorrentes=F.coalesce(c("pedidos_recorrentes_por_pedido"), zero_l),
            clientes_novos=F.coalesce(c("clientes_novos"), zero_l),
        ),
        row(marts["funnel"], sessoes=F.coalesce(c("sessoes"), zero_l)),
        row(marts["ad_spend"], custo_marketing=F.coalesce(c("investimento"), zero_d)),
        row(marts["message_cost"], custo_marketing=F.coalesce(c("custo"), zero_d)),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("data").agg(
        *[F.sum(n).cast("bigint" if n in _COUNT_COLUMNS else "double").alias(n) for n in SUM_COLUMNS]
    )


def _zero_filled(df: DataFrame) -> list:
    return [
        F.coalesce(F.col(n), F.lit(0).cast("bigint" if n in _COUNT_COLUMNS else "double")).alias(n)
        for n in SUM_COLUMNS
    ]


def kpis_by_day(spark: SparkSession, marts: dict[str, DataFrame], period: Period) -> DataFrame:
    """KPIs of every day of the period taken alone, empty days included."""
    sums = daily_sums(marts).where(period.contains(F.col("data")))
    filled = day_spine(spark, period).join(sums, "data", "left").select("data", *_zero_filled(sums))
    return with_ratios(filled, ("data",)).orderBy("data")


def kpis_monthly(marts: dict[str, DataFrame]) -> DataFrame:
    """KPIs per calendar month, from the month of the earliest to that of
    the latest data in the revenue, funnel and cost marts, empty months
    included."""
    sums = daily_sums(marts).withColumn("month_start", F.trunc("data", "month"))
    monthly = sums.groupBy("month_start").agg(*[F.sum(n).alias(n) for n in SUM_COLUMNS])
    bounds = sums.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    months = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    filled = months.join(monthly, "month_start", "left").select(
        F.date_format("month_start", "yyyy-MM").alias("month"), *_zero_filled(monthly)
    )
    return with_ratios(filled, ("month",)).orderBy("month")


def multi_period_kpis(periods: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """KPIs for every row of ``periods(request_id, start_date, end_date)``.

    Sums come from prefix sums over a dense calendar of the data's days:
    a period's sum is ``cum[end] - cum[start - 1]``. Each period costs two
    equi-joins against the calendar whatever its length, instead of one row
    per day of every period. Money is accumulated as an exact decimal, so
    the differences are exact. The calendar holds one row per day of the
    data's span, so its single ordered window is bounded by the calendar.
    """
    sums = daily_sums(marts)
    bounds = sums.agg(
        F.date_sub(F.min("data"), 1).alias("lo"), F.max("data").alias("hi")
    )
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("data"))
    money = ("vendas", "custo_marketing")
    dense = calendar.join(sums, "data", "left").select(
        "data",
        *[
            (F.coalesce(F.col(n), F.lit(0.0)).cast("decimal(38,6)") if n in money
             else F.coalesce(F.col(n), F.lit(0)).cast("bigint")).alias(n)
            for n in SUM_COLUMNS
        ],
    )
    w = Window.orderBy("data").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = dense.select("data", *[F.sum(n).over(w).alias(n) for n in SUM_COLUMNS])

    def lookup(prefix: str) -> DataFrame:
        return cum.select(
            F.col("data").alias(f"{prefix}_day"), *[F.col(n).alias(f"{prefix}_{n}") for n in SUM_COLUMNS]
        )

    # Clamp the lookup days into the calendar: before it everything is 0
    # (the calendar starts one day before the first data day), after it the
    # last cumulative value holds.
    p = periods.crossJoin(bounds).select(
        "request_id",
        "start_date",
        "end_date",
        F.least(F.greatest(F.col("end_date"), F.col("lo")), F.col("hi")).alias("_hi_day"),
        F.least(F.greatest(F.date_sub(F.col("start_date"), 1), F.col("lo")), F.col("hi")).alias("_lo_day"),
    )
    hi = lookup("h")
    lo = lookup("l")
    joined = p.join(hi, p["_hi_day"] == hi["h_day"], "left").join(lo, p["_lo_day"] == lo["l_day"], "left")
    out = joined.select(
        "request_id",
        "start_date",
        "end_date",
        *[
            (
                (F.coalesce(F.col(f"h_{n}"), F.lit(0)) - F.coalesce(F.col(f"l_{n}"), F.lit(0))).cast(
                    "double" if n in money else "bigint"
                )
            ).alias(n)
            for n in SUM_COLUMNS
        ],
    )
    return with_ratios(out, ("request_id", "start_date", "end_date"))


def kpi_anomalies(by_day: DataFrame, period: Period, limit: float = 7) -> DataFrame:
    """KPIs of each day of ``period`` beside the usual value of that weekday.

    ``by_day`` holds ``kpis_by_day`` from ``BASELINE_WEEKS`` weeks before the
    period on. ``esperado`` is the median of the KPI on the same weekday of
    these weeks, ``desvio`` the median distance from it; ``anomalia`` marks
    values more than ``limit`` times that distance away. Every value is sent
    to the days it is a baseline of, so days are not joined with each other.
    """

    def median(values):
        # 0-based places of the middle one or two of the sorted values.
        middle = [F.get(values, F.floor((F.size(values) - i) / 2).cast("int")) for i in (1, 0)]
        return (middle[0] + middle[1]) / 2

    values = by_day.select("data", F.inline(F.array(*[
        F.struct(F.lit(k).alias("kpi"), F.col(k).cast("double").alias("value")) for k in KPI_COLUMNS])))
    weeks = F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WEEKS))).alias("weeks")
    gathered = (
        values.select("*", weeks)
        .select(F.date_add("data", F.col("weeks") * 7).alias("data"), "kpi", "value", "weeks")
        .where(period.contains(F.col("data")))
        .groupBy("data", "kpi")
        .agg(
            F.max(F.when(F.col("weeks") == 0, F.col("value"))).alias("valor"),
            F.sort_array(F.collect_list(F.when(F.col("weeks") > 0, F.col("value")))).alias("before"),
        )
        .withColumn("esperado", median(F.col("before")))
    )
    distances = F.sort_array(F.transform("before", lambda v: F.abs(v - F.col("esperado"))))
    return gathered.withColumn("desvio", median(distances)).select(
        "data", "kpi", "valor", "esperado", "desvio",
        (F.abs(F.col("valor") - F.col("esperado")) > F.lit(float(limit)) * F.col("desvio")).alias("anomalia"),
    )


def kpi_restatement(then: DataFrame, now: DataFrame) -> DataFrame:
    """One row per KPI with its value in the one-row frames ``then`` and
    ``now`` of ``period_kpis``."""

    def rows(kpis: DataFrame, value: str) -> DataFrame:
        pairs = [F.struct(F.lit(k).alias("kpi"), F.col(k).cast("double").alias(value)) for k in KPI_COLUMNS]
        return kpis.select(F.inline(F.array(*pairs)))

    return rows(then, "value_then").join(rows(now, "value_now"), "kpi")
