"""Customer and order-history analyses: cohorts, restatement of revenue as
orders change, and order-value quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine import DEFAULT_TZ
from vitrine.functions import safe_ratio
from vitrine.operators.ingest import ORDER_VERSION_FIELDS, order_state

# Rank accuracy of the quantile sketch: relative rank error about 1/10000.
QUANTILE_ACCURACY = 10_000
ORDER_VALUE_QUANTILES = (0.5, 0.9, 0.99)


def customer_recurrence(first_orders: DataFrame) -> DataFrame:
    """Per first-order month: customers acquired, how many ordered at least
    twice, their share, orders and revenue (guests excluded)."""
    agg = first_orders.groupBy(F.date_format("first_date", "yyyy-MM").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("n_orders") >= 2, 1)).alias("repeat_customers"),
        F.sum("n_orders").alias("orders"),
        F.sum("total_amount").alias("revenue"),
    )
    return agg.select(
        "cohort_month",
        "customers",
        "repeat_customers",
        safe_ratio(F.col("repeat_customers"), F.col("customers")).alias("repeat_rate"),
        "orders",
        "revenue",
    )


def revenue_restatement(order_versions: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local day of creation: valid orders and revenue by each order's
    first version against its latest version, and the revenue change."""
    both = order_versions.groupBy("order_id").agg(
        F.min(F.struct(*ORDER_VERSION_FIELDS)).alias("first"),
        F.max(F.struct(*ORDER_VERSION_FIELDS)).alias("last"),
    )

    def state(which: str) -> DataFrame:
        versions = both.select("order_id", *[F.col(f"{which}.{c}").alias(c) for c in ORDER_VERSION_FIELDS])
        return order_state(versions, tz).select(
            F.col("local_date").alias("data"),
            F.col("is_valid").cast("bigint").alias("n"),
            F.when(F.col("is_valid"), F.col("amount")).otherwise(F.lit(0.0)).alias("r"),
        )

    initial = state("first").select(
        "data", F.col("n").alias("initial_orders"), F.col("r").alias("initial_revenue"),
        F.lit(0).cast("bigint").alias("current_orders"), F.lit(0.0).alias("current_revenue"),
    )
    current = state("last").select(
        "data", F.lit(0).cast("bigint").alias("initial_orders"), F.lit(0.0).alias("initial_revenue"),
        F.col("n").alias("current_orders"), F.col("r").alias("current_revenue"),
    )
    daily = initial.unionByName(current).groupBy("data").agg(
        F.sum("initial_orders").cast("bigint").alias("initial_orders"),
        F.sum("initial_revenue").alias("initial_revenue"),
        F.sum("current_orders").cast("bigint").alias("current_orders"),
        F.sum("current_revenue").alias("current_revenue"),
    )
    return daily.withColumn("delta_revenue", F.col("current_revenue") - F.col("initial_revenue"))


def approx_order_value_quantiles(
    valid: DataFrame,
    quantiles: tuple[float, ...] = ORDER_VALUE_QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per month of valid orders: exact count and approximate median, 90th
    and 99th percentile of order value (Greenwald-Khanna style sketch that
    merges map-side)."""
    agg = valid.groupBy(F.date_format("local_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.percentile_approx("amount", list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select("month", "n_orders", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def cac_payback(valid: DataFrame, first_orders: DataFrame, ad_spend: DataFrame,
                message_cost: DataFrame) -> DataFrame:
    """Per month of first purchase and month since then: the cohort's buyers
    and revenue, and how much of the cohort month's marketing cost the revenue
    so far has paid back. Months without a purchase are included, up to the
    latest month with an order; guests are left out."""
    cohorts = first_orders.select("customer_id", F.trunc("first_date", "month").alias("cohort"))
    bought = (
        valid.where(F.col("customer_id").isNotNull())
        .join(cohorts, "customer_id")
        .groupBy("cohort", F.trunc("local_date", "month").alias("month"))
        .agg(F.countDistinct("customer_id").alias("clientes_ativos"), F.sum("amount").alias("receita"))
    )
    last_month = bought.agg(F.max("month").alias("last_month"))
    # One row per cohort and month; the latest month is a single row.
    grid = (
        cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("clientes_novos"))
        .crossJoin(last_month)
        .select("cohort", "clientes_novos",
                F.explode(F.sequence("cohort", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    )
    cost = (
        ad_spend.select("data", F.col("investimento").alias("c"))
        .unionByName(message_cost.select("data", F.col("custo").alias("c")))
        .groupBy(F.trunc("data", "month").alias("cohort"))
        .agg(F.sum("c").alias("custo"))
    )
    so_far = Window.partitionBy("cohort").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = grid.join(bought, ["cohort", "month"], "left").join(cost, "cohort", "left").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.round(F.months_between("month", "cohort")).cast("bigint").alias("month_offset"),
        "clientes_novos",
        F.coalesce("clientes_ativos", F.lit(0).cast("bigint")).alias("clientes_ativos"),
        F.coalesce("receita", F.lit(0.0)).alias("receita"),
        F.sum(F.coalesce("receita", F.lit(0.0))).over(so_far).alias("receita_acumulada"),
        F.coalesce("custo", F.lit(0.0)).alias("custo_marketing"),
    )
    return rows.withColumn("retorno", safe_ratio(F.col("receita_acumulada"), F.col("custo_marketing")))


def repeat_purchase_curve(valid: DataFrame) -> DataFrame:
    """The share of new customers who have bought again after each number of
    days, ``taxa_recompra``, by the Kaplan-Meier estimate.

    Customers with one order so far are still waiting. They count among those
    at risk (``em_espera``) up to the last day that the data reaches, so recent
    customers neither lower the share nor are left out. There is one row per
    day up to the longest wait."""
    in_order = Window.partitionBy("customer_id").orderBy("created_ts", "order_id")
    first_two = (
        valid.where(F.col("customer_id").isNotNull()).select("customer_id", "created_ts", "order_id", "local_date")
        .withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= 2)
    )
    waits = first_two.groupBy("customer_id").agg(
        F.min(F.when(F.col("place") == 1, F.col("local_date"))).alias("first"),
        F.min(F.when(F.col("place") == 2, F.col("local_date"))).alias("second"),
    ).crossJoin(valid.agg(F.max("local_date").alias("latest")))  # one row
    by_day = waits.groupBy(F.datediff(F.coalesce("second", "latest"), "first").alias("dias")).agg(
        F.count(F.lit(1)).alias("n"), F.count("second").alias("again")
    )
    days = by_day.agg(F.max("dias").alias("longest")).where("longest is not null").select(
        F.explode(F.sequence(F.lit(0), F.col("longest"))).alias("dias")
    )
    # One row per day of the data's span, so these windows stay small.
    later, until = Window.orderBy(F.col("dias").desc()), Window.orderBy("dias")
    at_risk = (
        days.join(by_day, "dias", "left").fillna(0, ["n", "again"])
        .select("dias", "again", F.sum("n").over(later).alias("em_espera"))
    )
    return at_risk.select(
        F.col("dias").cast("bigint").alias("dias"),
        F.col("em_espera").cast("bigint").alias("em_espera"),
        F.col("again").cast("bigint").alias("recompras"),
        (1 - F.product(1 - F.col("again") / F.col("em_espera")).over(until)).alias("taxa_recompra"),
    )
