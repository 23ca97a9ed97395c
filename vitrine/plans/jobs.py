"""Ready-made jobs: each takes a Spark session and the folder holding the raw
tables and returns the lazy DataFrame of one report, mart or check.

Report jobs take an inclusive local period (``start``, ``end``) and read only
the storefront events that the period's figures rest on (see
``vitrine.plans.pipeline``). In production the marts are stored (see
``vitrine.plans.build``) and the operators in ``vitrine.operators.report`` read
them directly, pruned to the period's partitions. Jobs that build a table write
it to the shared folder and return it as stored.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import DEFAULT_END, DEFAULT_START
from vitrine.operators import attribution as attribution_ops
from vitrine.operators import cost as cost_ops
from vitrine.operators import customers, identity, ingest, kpis, many_reports, markov, products, quality, report, rhythm, traffic
from vitrine.operators.period import Period, classify_periods as classify
from vitrine.plans.pipeline import ShopData, period_data, touch_data
from vitrine.plans.stored import newest_version, replace_table, table_dir, write_version
from vitrine.sources import MART_SCHEMAS, RAW_TABLES
from vitrine.sources.schemas import (
    CLEAN_EVENTS_SCHEMA,
    CLEAN_LINES_SCHEMA,
    CURRENT_ORDERS_SCHEMA,
    QUARANTINE_SCHEMA,
    SESSIONS_SCHEMA,
    VISITOR_RHYTHMS_SCHEMA,
    VISITOR_SUMMARIES_SCHEMA,
)
from vitrine.sources.scratch import Scratch
from vitrine.sources.storage import once_by_day, read_or_empty
from vitrine.streaming.merge import latest_rows


def _data(spark: SparkSession, source_dir: str) -> ShopData:
    return ShopData(spark, source_dir)


# Jobs that read the same intermediates from several branches write them
# first, so each is computed once rather than once per branch.
_FOR_MARTS = ("journey_events", "current_orders", "valid_orders", "sessions", "attributed_orders")
_FOR_CHANNELS = ("journey_events", "current_orders", "valid_orders", "sessions")


def _shared(spark: SparkSession, source_dir: str, names=_FOR_MARTS) -> ShopData:
    return ShopData(spark, source_dir).materialize(*names)


def _shared_in(spark: SparkSession, source_dir: str, period: Period, names=_FOR_MARTS) -> ShopData:
    """As ``_shared``, exact on the days of ``period`` only."""
    return period_data(spark, source_dir, period, names=names, lookback_days=attribution_ops.LOOKBACK_DAYS)


def _stored_mart(spark: SparkSession, source_dir: str, mart: str, rows: DataFrame) -> DataFrame:
    return replace_table(rows, table_dir(spark, source_dir, mart), MART_SCHEMAS[mart], "data")


# ---- ingest and cleaned tables ------------------------------------------


def ingest_store_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean storefront events (validated, normalised, one row per event),
    stored by local day; rejected events are stored apart with the reason."""
    checked = ingest.checked_store_events(_data(spark, source_dir).raw.store_events)
    rows = ingest.with_received_date(checked).withColumn("accepted", F.col("reject_reason").isNull())
    # One write for both tables, and one shuffle that brings together both an
    # event's deliveries, which are copies, and the events of a day.
    write_version(
        table_dir(spark, source_dir, "checked_events"),
        once_by_day(rows, "event_id", "accepted", "local_date").write.partitionBy("accepted", "local_date").parquet,
    )
    return stored_events(spark, source_dir, accepted=True)


def stored_events(spark: SparkSession, source_dir: str, accepted: bool) -> DataFrame:
    """The events that ``ingest_store_events`` stored last: the clean ones, or
    those it rejected."""
    version = newest_version(spark, table_dir(spark, source_dir, "checked_events"))
    if version is None:
        raise FileNotFoundError(f"no events of {source_dir} have been ingested")
    schema = CLEAN_EVENTS_SCHEMA if accepted else QUARANTINE_SCHEMA
    return read_or_empty(spark, f"{version}/accepted={str(accepted).lower()}", schema).select(*schema.fieldNames())


def ingest_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean order lines with normalised SKUs and catalog membership."""
    return replace_table(_data(spark, source_dir).clean_lines, table_dir(spark, source_dir, "clean_lines"),
                         CLEAN_LINES_SCHEMA)


def upsert_current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the order versions into the stored current orders, by order: a
    later version replaces an earlier one."""
    path = table_dir(spark, source_dir, "current_orders")
    rows = _data(spark, source_dir).current_orders.select(*CURRENT_ORDERS_SCHEMA.fieldNames())
    before = newest_version(spark, path)
    if before is not None:
        stored = spark.read.schema(CURRENT_ORDERS_SCHEMA).parquet(before).select(*rows.columns)
        rows = latest_rows(stored.unionByName(rows), ["order_id"], ["version_ts"])
    return replace_table(rows, path, CURRENT_ORDERS_SCHEMA, "local_date", large=True)


def valid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid orders with local day/hour, amount and new/returning flags."""
    return _data(spark, source_dir).valid_orders


def customer_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """First valid day, first order, order count and spend per customer."""
    return _data(spark, source_dir).customer_first_order


def sessionize_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions of clean events split by 30 minutes of inactivity."""
    return replace_table(_data(spark, source_dir).sessions, table_dir(spark, source_dir, "sessions"),
                         SESSIONS_SCHEMA, "local_date", large=True)


def dedup_ad_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ad_spend mart: latest load per day and campaign."""
    return _stored_mart(spark, source_dir, "ad_spend", _data(spark, source_dir).ad_spend)


def dedup_message_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """The message_cost mart: latest load per day, sender and category."""
    return _stored_mart(spark, source_dir, "message_cost", _data(spark, source_dir).message_cost)


# ---- mart builders ----------------------------------------------------------


def build_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_mart(spark, source_dir, "funnel", _data(spark, source_dir).funnel)


def build_revenue_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_mart(spark, source_dir, "revenue", _data(spark, source_dir).revenue)


def build_last_click_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_mart(spark, source_dir, "attribution", _data(spark, source_dir).attribution)


def build_channels_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _data(spark, source_dir).channels_unreconciled


def reconcile_channel_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_mart(spark, source_dir, "channels", _shared(spark, source_dir, _FOR_CHANNELS).channels)


def build_hourly_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_mart(spark, source_dir, "hourly_orders", _data(spark, source_dir).hourly_orders)


def build_item_sales_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_mart(spark, source_dir, "item_sales", _data(spark, source_dir).item_sales)


# ---- period reports ---------------------------------------------------------


def funnel_daily(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    period = Period.of(start, end)
    return report.funnel_daily(period_data(spark, source_dir, period).funnel, period)


def revenue_daily(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return report.revenue_daily(_data(spark, source_dir).revenue, Period.of(start, end))


def ad_spend_daily(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return cost_ops.ad_spend_daily(_data(spark, source_dir).ad_spend, Period.of(start, end))


def message_cost_daily(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return cost_ops.message_cost_daily(_data(spark, source_dir).message_cost, Period.of(start, end))


def _cost_by_channel_rows(spark, source_dir, period: Period) -> DataFrame:
    d = _data(spark, source_dir)
    return cost_ops.cost_daily_by_channel(
        cost_ops.ad_spend_daily(d.ad_spend, period), cost_ops.message_cost_daily(d.message_cost, period)
    )


def cost_daily_by_channel(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    period = Period.of(start, end)
    return cost_ops.ordered_cost_daily_by_channel(_cost_by_channel_rows(spark, source_dir, period))


def cost_daily(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    period = Period.of(start, end)
    return cost_ops.cost_daily(spark, _cost_by_channel_rows(spark, source_dir, period), period)


def cost_total(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return cost_ops.cost_total(cost_daily(spark, source_dir, start, end))


def cost_by_channel(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    period = Period.of(start, end)
    return cost_ops.cost_by_channel(_cost_by_channel_rows(spark, source_dir, period))


def campaign_cost_period(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return cost_ops.campaign_cost(_data(spark, source_dir).ad_spend, Period.of(start, end))


def message_cost_by_category(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return cost_ops.message_cost_by_category(_data(spark, source_dir).message_cost, Period.of(start, end))


def spend_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return cost_ops.spend_revisions(_data(spark, source_dir).raw.ad_spend_loads)


def _kpis_of(d: ShopData, period: Period) -> DataFrame:
    by_channel = cost_ops.cost_daily_by_channel(
        cost_ops.ad_spend_daily(d.ad_spend, period), cost_ops.message_cost_daily(d.message_cost, period)
    )
    return kpis.period_kpis(
        report.revenue_daily(d.revenue, period),
        report.funnel_daily(d.funnel, period),
        cost_ops.cost_total(cost_ops.cost_daily(d.spark, by_channel, period)),
    )


def period_kpis(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    period = Period.of(start, end)
    return _kpis_of(period_data(spark, source_dir, period), period)


# The instant at which the default period ended in the shop's time zone.
DEFAULT_AS_OF = _dt.datetime(2024, 4, 1, 3, tzinfo=_dt.timezone.utc)


def kpi_restatement(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END,
                    as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The period's KPIs from the rows that had arrived at ``as_of``, beside
    those from all rows."""
    period = Period.of(start, end)
    then = period_data(spark, source_dir, period, as_of=as_of)
    now = period_data(spark, source_dir, period)
    return kpis.kpi_restatement(_kpis_of(then, period), _kpis_of(now, period))


def kpis_by_day(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    period = Period.of(start, end)
    return kpis.kpis_by_day(spark, period_data(spark, source_dir, period).marts(), period)


def kpi_anomalies(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END, limit: float = 7) -> DataFrame:
    """The days on which a KPI left its usual range for that weekday."""
    period = Period.of(start, end)
    longer = Period(period.start - _dt.timedelta(weeks=kpis.BASELINE_WEEKS), period.end)
    by_day = kpis.kpis_by_day(spark, period_data(spark, source_dir, longer).marts(), longer)
    return kpis.kpi_anomalies(by_day, period, limit)


def kpis_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpis_monthly(_shared(spark, source_dir, _FOR_CHANNELS).marts())


def channel_performance(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    period = Period.of(start, end)
    return report.channel_performance(_shared_in(spark, source_dir, period, _FOR_CHANNELS).channels, period)


def channel_performance_daily(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    period = Period.of(start, end)
    return report.channel_performance_daily(_shared_in(spark, source_dir, period, _FOR_CHANNELS).channels, period)


def orders_by_hour(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return report.orders_by_hour(spark, _data(spark, source_dir).hourly_orders, Period.of(start, end))


def attribution_by_channel(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    period = Period.of(start, end)
    return report.attribution_by_channel(touch_data(spark, source_dir, period).attribution, period)


def attribution_totals(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return report.attribution_totals(attribution_by_channel(spark, source_dir, start, end))


def attribution_top10(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return report.attribution_top(attribution_by_channel(spark, source_dir, start, end), 10)


def order_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per valid order, the tagged visits that led to it."""
    d = _shared(spark, source_dir, ("journey_events", "valid_orders"))
    return attribution_ops.order_journeys(d.valid_orders, d.journey_events, d.raw.channel_map)


def markov_attribution(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Orders and sales of a period credited to all channels on the way to
    them, by how many orders would be lost without each."""
    period = Period.of(start, end)
    # Orders of the days after the period may hold touches of the period.
    later = Period(period.start, period.end + _dt.timedelta(days=attribution_ops.LOOKBACK_DAYS + 1))
    d = touch_data(spark, source_dir, later).materialize("journey_events", "valid_orders")
    steps, orders = markov.journey_steps(
        d.valid_orders.where(later.contains(F.col("local_date"))), d.order_visitors, d.journey_events, d.raw.channel_map,
        period, d.tz, Scratch(spark),
    )
    return markov.markov_credit(steps, orders)


def attribution_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution_ops.attribution_coverage(_data(spark, source_dir).attributed_orders)


def items_sold(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return report.items_sold(_data(spark, source_dir).item_sales, Period.of(start, end))


def items_sold_by_model_color(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    d = _data(spark, source_dir)
    return report.items_sold_by_model_color(d.item_sales, d.raw.product_catalog, Period.of(start, end))


def product_funnel(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Sessions that viewed each SKU and put it in the cart, orders and units."""
    period = Period.of(start, end)
    d = period_data(spark, source_dir, period, names=("journey_events", "sessions"))
    return products.product_funnel(
        products.sessions_by_sku(d.journey_events, d.human_sessions, period),
        products.sales_by_sku(d.clean_lines, d.valid_orders, period),
    )


def channel_roas_cpa(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    period = Period.of(start, end)
    d = touch_data(spark, source_dir, period)
    return cost_ops.channel_roas_cpa(
        cost_ops.ad_spend_daily(d.ad_spend, period),
        cost_ops.message_cost_daily(d.message_cost, period),
        d.attribution,
        period,
    )


def channel_roas_cpa_daily(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    period = Period.of(start, end)
    d = touch_data(spark, source_dir, period)
    return cost_ops.channel_roas_cpa_daily(
        cost_ops.ad_spend_daily(d.ad_spend, period),
        cost_ops.message_cost_daily(d.message_cost, period),
        d.attribution,
        period,
    )


def management_report(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    period = Period.of(start, end)
    return report.management_report(spark, _shared_in(spark, source_dir, period).marts(), period)


def management_report_flat(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The report row as (section, position, field, value) rows."""
    return report.flatten_report(management_report(spark, source_dir, start, end))


def management_report_json(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The report as one JSON document, written to the shared folder."""
    document = report.report_json(management_report(spark, source_dir, start, end)).coalesce(1)
    version = write_version(f"{table_dir(spark, source_dir, 'reports')}/{start}_{end}", document.write.text)
    return spark.read.text(version).select(F.col("value").alias("report_json"))


# ---- traffic and customers ------------------------------------------------


def traffic_by_device(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    period = Period.of(start, end)
    return traffic.traffic_by_device(period_data(spark, source_dir, period).human_sessions, period)


def traffic_by_referrer(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    period = Period.of(start, end)
    return traffic.traffic_by_referrer(period_data(spark, source_dir, period).human_sessions, period)


def funnel_by_channel(spark, source_dir, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    period = Period.of(start, end)
    return traffic.funnel_by_channel(period_data(spark, source_dir, period).human_sessions, period)


def human_sessions_by_behaviour(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rhythm of each visitor's events. Human sessions are stored without
    those of visitors with the rhythm of a machine."""
    d = _shared(spark, source_dir, ("journey_events", "sessions"))
    visitors = replace_table(rhythm.visitor_rhythms(d.journey_events, d.human_sessions),
                             table_dir(spark, source_dir, "visitor_rhythms"), VISITOR_RHYTHMS_SCHEMA)
    people = d.human_sessions.join(visitors.where("is_machine"), "visitor_id", "left_anti")
    replace_table(people.select(*SESSIONS_SCHEMA.fieldNames()), table_dir(spark, source_dir, "human_sessions"),
                  SESSIONS_SCHEMA, "local_date", large=True)
    d.release()
    return visitors


def approx_daily_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.approx_daily_visitors(_data(spark, source_dir).human_sessions)


def period_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct visitors of every valid requested period, estimated from one
    stored summary per day."""
    d = _data(spark, source_dir)
    summaries = replace_table(traffic.visitor_summaries(d.human_sessions),
                              table_dir(spark, source_dir, "visitor_summaries"), VISITOR_SUMMARIES_SCHEMA)
    return traffic.period_visitors(_valid_requests(d), summaries)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.approx_order_value_quantiles(_data(spark, source_dir).valid_orders)


def customer_recurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_recurrence(_data(spark, source_dir).customer_first_order)


def repeat_purchase_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely a new customer has bought again after any number of days."""
    valid = _shared(spark, source_dir, ("valid_orders",)).valid_orders
    return customers.repeat_purchase_curve(valid)


def cac_payback(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each month's new customers have paid back its marketing cost."""
    d = _data(spark, source_dir)
    return customers.cac_payback(d.valid_orders, d.customer_first_order, d.ad_spend, d.message_cost)


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.revenue_restatement(_data(spark, source_dir).raw.shop_orders)


def visitor_identity_map(spark: SparkSession, source_dir: str) -> DataFrame:
    events = ingest.checked_store_events(_data(spark, source_dir).raw.store_events)
    return identity.visitor_identity_map(events.where("reject_reason IS NULL"))


# ---- periods and checks ---------------------------------------------------


def classify_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    return classify(_data(spark, source_dir).raw.report_requests)


def _valid_requests(d: ShopData) -> DataFrame:
    return classify(d.raw.report_requests).where(F.col("status") == "valid").select(
        "request_id", "start_date", "end_date"
    )


def multi_period_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _shared(spark, source_dir, _FOR_CHANNELS)
    return kpis.multi_period_kpis(_valid_requests(d), d.marts())


def multi_period_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every section of the report for every valid requested period."""
    d = _shared(spark, source_dir)
    return many_reports.report_rows(_valid_requests(d), d.marts())


def data_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _data(spark, source_dir)
    return quality.data_quality_summary({name: d.raw.table(name) for name in RAW_TABLES})


def stale_days_detection(spark, source_dir, since: _dt.datetime = quality.DEFAULT_SINCE) -> DataFrame:
    raw = _data(spark, source_dir).raw
    return quality.stale_days(
        raw.store_events, raw.shop_orders, raw.ad_spend_loads, raw.message_cost_loads, since
    )


def session_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _shared(spark, source_dir, _FOR_CHANNELS)
    check = quality.session_consistency(d.funnel, d.channels)
    quality.assert_sessions_consistent(check)
    return check


def unknown_sku_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unknown_skus(_data(spark, source_dir).clean_lines)

