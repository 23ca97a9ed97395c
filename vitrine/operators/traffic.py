"""Traffic breakdowns of human sessions: by device, by referring host and by
entry channel, plus the cheap distinct-visitor estimate for large scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import safe_ratio
from vitrine.operators.blocks import block_sums, period_blocks
from vitrine.operators.period import Period

NO_REFERRER_HOST = "(none)"

# Base-2 logarithm of the sketch's buckets: a relative error of about 0.8 %.
VISITOR_SKETCH_LG_BUCKETS = 14


def _in_period(human_sessions: DataFrame, period: Period) -> DataFrame:
    return human_sessions.where(period.contains(F.col("local_date")))


def traffic_by_device(human_sessions: DataFrame, period: Period) -> DataFrame:
    """Per (day, device type of the entry event): sessions, distinct
    visitors, ordering sessions and their share."""
    agg = (
        _in_period(human_sessions, period)
        .groupBy(F.col("local_date").alias("data"), "device_type")
        .agg(
            F.count(F.lit(1)).alias("sessoes"),
            F.countDistinct("visitor_id").alias("visitantes"),
            F.count(F.when(F.col("has_order"), 1)).alias("sessoes_com_pedido"),
        )
    )
    return agg.withColumn("taxa_conversao", safe_ratio(F.col("sessoes_com_pedido"), F.col("sessoes")))


def referrer_host(referrer) -> F.Column:
    """Lower-cased text between ``://`` and the next ``/`` or ``?``;
    ``(none)`` when there is no referrer or no ``://``."""
    host = F.lower(F.regexp_extract(referrer, r"://([^/?]*)", 1))
    return F.when(referrer.isNotNull() & referrer.contains("://"), host).otherwise(
        F.lit(NO_REFERRER_HOST)
    )


def traffic_by_referrer(human_sessions: DataFrame, period: Period) -> DataFrame:
    """Sessions and ordering sessions per referring host, most sessions first."""
    return (
        _in_period(human_sessions, period)
        .groupBy(referrer_host(F.col("referrer")).alias("host"))
        .agg(
            F.count(F.lit(1)).alias("sessoes"),
            F.count(F.when(F.col("has_order"), 1)).alias("sessoes_com_pedido"),
        )
        .orderBy(F.col("sessoes").desc(), F.col("host"))
    )


def funnel_by_channel(human_sessions: DataFrame, period: Period) -> DataFrame:
    """Daily funnel per entry channel and type (NULL channel is a group)."""
    return (
        _in_period(human_sessions, period)
        .groupBy(F.col("local_date").alias("data"), "canal", "tipo")
        .agg(
            F.count(F.lit(1)).alias("sessoes"),
            F.count(F.when(F.col("has_cart"), 1)).alias("sessoes_com_carrinho"),
            F.count(F.when(F.col("has_checkout"), 1)).alias("sessoes_chegaram_checkout"),
            F.count(F.when(F.col("has_order"), 1)).alias("sessoes_com_pedido"),
        )
    )


def approx_daily_visitors(human_sessions: DataFrame, lg_buckets: int = VISITOR_SKETCH_LG_BUCKETS) -> DataFrame:
    """Estimated distinct visitors of human sessions per start day, from a
    HyperLogLog sketch that merges map-side (no shuffle of visitor ids)."""
    return human_sessions.groupBy(F.col("local_date").alias("data")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("visitor_id", F.lit(lg_buckets))).cast("bigint").alias("visitantes_approx")
    )


def visitor_summaries(human_sessions: DataFrame, lg_buckets: int = VISITOR_SKETCH_LG_BUCKETS) -> DataFrame:
    """Per start day of human sessions a sketch of who came, ``visitors``. It
    takes some kilobytes however many came, and sketches of several days can be
    joined without counting anyone twice."""
    return human_sessions.groupBy(F.col("local_date").alias("data")).agg(
        F.hll_sketch_agg("visitor_id", F.lit(lg_buckets)).alias("visitors")
    )


def period_visitors(requests: DataFrame, summaries: DataFrame) -> DataFrame:
    """Estimated distinct visitors of each of ``requests(request_id,
    start_date, end_date)`` from the summaries of its days. Periods asked for
    more than once are counted once."""
    periods = requests.select("start_date", "end_date").distinct()
    joined = F.hll_union_agg("visitors").alias("visitors")
    counted = (
        period_blocks(periods).join(block_sums(summaries, (), joined), ["level", "block"])
        .groupBy("start_date", "end_date").agg(joined)
        .select("start_date", "end_date", F.hll_sketch_estimate("visitors").alias("n"))
    )
    return requests.join(counted, ["start_date", "end_date"], "left").select(
        "request_id", "start_date", "end_date", F.coalesce("n", F.lit(0)).cast("bigint").alias("visitantes_approx")
    )
