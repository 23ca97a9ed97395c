"""Marketing cost: de-duplication of cost loads and the cost report operators.

Ad platforms and the messaging provider reload a day's figures as they
revise them; the latest load of a key replaces earlier ones. The pick is an
aggregation (``max`` of a struct ordered by load time, then load row id), so
many reloads of one key combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import safe_ratio, sum_or_zero
from vitrine.operators.period import Period, day_spine

# Spend sources renamed to the dashboard's channel names (exact match).
SPEND_CHANNEL_LABELS = {"google_ads": "Google", "meta_ads": "Meta"}
MESSAGE_CHANNEL = "Whatsapp"

AD_SPEND_KEY = ("spend_date", "account_id", "campaign_id")
MESSAGE_COST_KEY = ("cost_date", "sender_id", "category")


def dedup_ad_spend(ad_spend_loads: DataFrame) -> DataFrame:
    """The ad_spend mart: per (day, account, campaign) the load with the
    greatest ``loaded_ts``, ties to the greatest ``load_row_id``."""
    latest = ad_spend_loads.groupBy(*AD_SPEND_KEY).agg(
        F.max(
            F.struct("loaded_ts", "load_row_id", "platform", "spend", "impressions", "ad_clicks")
        ).alias("k")
    )
    return latest.select(
        F.col("spend_date").alias("data"),
        F.col("k.platform").alias("origem"),
        "account_id",
        "campaign_id",
        F.col("k.spend").alias("investimento"),
        F.col("k.impressions").alias("impressions"),
        F.col("k.ad_clicks").alias("ad_clicks"),
    )


def dedup_message_cost(message_cost_loads: DataFrame) -> DataFrame:
    """The message_cost mart: per (day, sender, category as stored) the load
    with the greatest ``loaded_ts``, ties to the greatest ``load_row_id``."""
    latest = message_cost_loads.groupBy(*MESSAGE_COST_KEY).agg(
        F.max(F.struct("loaded_ts", "load_row_id", "conversations", "cost")).alias("k")
    )
    return latest.select(
        F.col("cost_date").alias("data"),
        "sender_id",
        "category",
        F.col("k.conversations").alias("conversations"),
        F.col("k.cost").alias("custo"),
    )


def spend_revisions(ad_spend_loads: DataFrame) -> DataFrame:
    """Per (day, account, campaign): number of loads, first and final spend
    and load times, and how far the final spend moved from the first."""
    agg = ad_spend_loads.groupBy(*AD_SPEND_KEY).agg(
        F.countDistinct("load_row_id").alias("n_loads"),
        F.min(F.struct("loaded_ts", "load_row_id", "spend")).alias("first"),
        F.max(F.struct("loaded_ts", "load_row_id", "spend")).alias("final"),
    )
    return agg.select(
        F.col("spend_date").alias("data"),
        "account_id",
        "campaign_id",
        "n_loads",
        F.col("first.spend").alias("first_spend"),
        F.col("final.spend").alias("final_spend"),
        (F.coalesce(F.col("final.spend"), F.lit(0.0)) - F.coalesce(F.col("first.spend"), F.lit(0.0))).alias("delta"),
        F.col("first.loaded_ts").alias("first_loaded_ts"),
        F.col("final.loaded_ts").alias("final_loaded_ts"),
    )


def ad_spend_daily(ad_spend: DataFrame, period: Period) -> DataFrame:
    """Spend per (day, source) in the period; NULL spend counts as 0 and
    every source, NULL included, is kept."""
    return (
        ad_spend.where(period.contains(F.col("data")))
        .groupBy("data", "origem")
        .agg(sum_or_zero(F.col("investimento")).alias("custo"))
    )


def message_cost_daily(message_cost: DataFrame, period: Period) -> DataFrame:
    """Messaging cost per day in the period; NULL cost counts as 0."""
    return (
        message_cost.where(period.contains(F.col("data")))
        .groupBy("data")
        .agg(sum_or_zero(F.col("custo")).alias("custo"))
    )


def spend_channel(origem):
    out = None
    for source, label in SPEND_CHANNEL_LABELS.items():
        out = (F.when(origem == F.lit(source), F.lit(label)) if out is None
               else out.when(origem == F.lit(source), F.lit(label)))
    return out.otherwise(origem)


def cost_daily_by_channel(ad_daily: DataFrame, message_daily: DataFrame) -> DataFrame:
    """Daily cost per spend channel: ad sources relabelled, messaging cost as
    ``Whatsapp``. Rows are not regrouped."""
    ads = ad_daily.select("data", spend_channel(F.col("origem")).alias("canal"), "custo")
    msgs = message_daily.select("data", F.lit(MESSAGE_CHANNEL).alias("canal"), "custo")
    return ads.unionByName(msgs)


def ordered_cost_daily_by_channel(by_channel: DataFrame) -> DataFrame:
    return by_channel.orderBy(F.col("data"), F.col("canal").asc_nulls_first(), F.col("custo"))


def cost_daily(spark: SparkSession, by_channel: DataFrame, period: Period) -> DataFrame:
    """Total cost for every day of the period, 0 on days without cost."""
    per_day = by_channel.groupBy("data").agg(F.sum("custo").alias("_c"))
    return (
        day_spine(spark, period)
        .join(per_day, "data", "left")
        .select("data", F.coalesce(F.col("_c"), F.lit(0.0)).alias("custo_total"))
        .orderBy("data")
    )


def cost_total(daily: DataFrame) -> DataFrame:
    """The period's total marketing cost, one row, 0 when there is none."""
    return daily.agg(sum_or_zero(F.col("custo_total")).alias("custo_marketing"))


def cost_by_channel(by_channel: DataFrame) -> DataFrame:
    """Cost per channel over the rows given, highest first, ties by channel."""
    return (
        by_channel.groupBy("canal")
        .agg(F.sum("custo").alias("custo"))
        .orderBy(F.col("custo").desc_nulls_last(), F.col("canal").asc_nulls_first())
    )


def campaign_cost(ad_spend: DataFrame, period: Period) -> DataFrame:
    """Per (account, campaign) over the period: spend, impressions, clicks,
    days, cost per click and cost per thousand impressions."""
    agg = (
        ad_spend.where(period.contains(F.col("data")))
        .groupBy("account_id", "campaign_id")
        .agg(
            sum_or_zero(F.col("investimento")).alias("spend"),
            F.sum("impressions").alias("impressions"),
            F.sum("ad_clicks").alias("ad_clicks"),
            F.count(F.lit(1)).alias("n_days"),
        )
    )
    return agg.select(
        "account_id",
        "campaign_id",
        "spend",
        "impressions",
        "ad_clicks",
        "n_days",
        safe_ratio(F.col("spend"), F.col("ad_clicks")).alias("cpc"),
        safe_ratio(F.col("spend") * F.lit(1000.0), F.col("impressions")).alias("cpm"),
    )


def message_cost_by_category(message_cost: DataFrame, period: Period) -> DataFrame:
    """Per (day, normalised category): messaging cost (NULL as 0) and
    conversations, after de-duplication by the stored category."""
    return (
        message_cost.where(period.contains(F.col("data")))
        .groupBy("data", F.lower(F.trim(F.col("category"))).alias("category"))
        .agg(
            sum_or_zero(F.col("custo")).alias("custo"),
            F.sum("conversations").alias("conversations"),
        )
    )


# Ad platforms and messaging grouped into the families that buy traffic, for
# pairing spend with attributed revenue. Platform labels are compared after
# lower-casing and removing spaces and underscores ("Meta Ads" = "meta_ads").
SPEND_FAMILY_BY_PLATFORM = {
    "googleads": "Google",
    "metaads": "Meta",
    "tiktokads": "TikTok",
}
# Attribution channels (lower-cased) whose orders each family paid for.
ATTRIBUTION_CHANNELS_BY_FAMILY = {
    "Google": ("google", "google shopping"),
    "Meta": ("facebook", "instagram"),
    "TikTok": ("tiktok",),
    MESSAGE_CHANNEL: ("whatsapp",),
}


def _platform_family(origem):
    key = F.regexp_replace(F.lower(origem), r"[ _]", "")
    out = F.lit(None).cast("string")
    for platform, family in SPEND_FAMILY_BY_PLATFORM.items():
        out = F.when(key == F.lit(platform), F.lit(family)).otherwise(out)
    return F.coalesce(out, origem)


def _attribution_family(canal):
    key = F.lower(canal)
    out = F.lit(None).cast("string")
    for family, channels in ATTRIBUTION_CHANNELS_BY_FAMILY.items():
        out = F.when(key.isin(*channels), F.lit(family)).otherwise(out)
    return out


def _family_spend_and_sales(ad_daily: DataFrame, message_daily: DataFrame, attribution: DataFrame,
                            period: Period, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Spend per ``keys + [family]`` and last-click orders and sales of the
    attribution channels each family pays for, per the same keys."""
    spend = (
        ad_daily.select(*keys, _platform_family(F.col("origem")).alias("canal"), "custo")
        .unionByName(message_daily.select(*keys, F.lit(MESSAGE_CHANNEL).alias("canal"), "custo"))
        .groupBy(*keys, "canal")
        .agg(F.sum("custo").alias("custo"))
    )
    attributed = (
        attribution.where(period.contains(F.col("data")))
        .select(*keys, _attribution_family(F.col("canal")).alias("canal"), "pedidos", "vendas")
        .where(F.col("canal").isNotNull())
        .groupBy(*keys, "canal")
        .agg(F.sum("pedidos").alias("pedidos"), F.sum("vendas").alias("vendas"))
    )
    return spend, attributed


def _with_ratios(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        safe_ratio(F.col("vendas"), F.col("custo")).alias("roas"),
        safe_ratio(F.col("custo"), F.col("pedidos")).alias("cpa"),
    )


def channel_roas_cpa(ad_daily: DataFrame, message_daily: DataFrame, attribution: DataFrame,
                     period: Period) -> DataFrame:
    """Per spend family over the period: cost, last-click orders and sales
    of the attribution channels it pays for, ROAS (sales / cost) and CPA
    (cost / orders). Families are those with spend in the period."""
    spend, attributed = _family_spend_and_sales(ad_daily, message_daily, attribution, period, [])
    joined = spend.join(attributed, "canal", "left").select(
        "canal",
        "custo",
        F.coalesce(F.col("pedidos"), F.lit(0)).cast("bigint").alias("pedidos"),
        F.coalesce(F.col("vendas"), F.lit(0.0)).alias("vendas"),
    )
    return _with_ratios(joined).orderBy(F.col("custo").desc_nulls_last(), F.col("canal").asc_nulls_first())


def channel_roas_cpa_daily(ad_daily: DataFrame, message_daily: DataFrame, attribution: DataFrame,
                           period: Period) -> DataFrame:
    """``channel_roas_cpa`` per day, for trend charts: one row per day and
    spend family that has spend or paired last-click orders that day, cost
    and sales zero where absent, ratios NULL on a zero denominator. Summed
    over the days, cost, orders and sales of the families with spend equal
    the period figures. Both sides are aggregated to (day, family) before
    the join, so the join is between two tables of a few rows per day."""
    spend, attributed = _family_spend_and_sales(ad_daily, message_daily, attribution, period, ["data"])
    joined = spend.join(attributed, ["data", "canal"], "full").select(
        "data",
        "canal",
        F.coalesce(F.col("custo"), F.lit(0.0)).alias("custo"),
        F.coalesce(F.col("pedidos"), F.lit(0)).cast("bigint").alias("pedidos"),
        F.coalesce(F.col("vendas"), F.lit(0.0)).alias("vendas"),
    )
    return _with_ratios(joined).orderBy("data", "canal")
