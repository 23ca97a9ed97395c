"""The derivation graph from raw tables to marts, built lazily.

``ShopData`` holds one source folder's raw tables and exposes each derived
table as a property that returns a lazy DataFrame. Nothing runs until an
action; Catalyst sees the whole plan, prunes columns down to the Parquet
scans and reuses identical exchanges between branches (for example the
de-duplicated events feeding both sessions and attribution).
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import DEFAULT_TZ
from vitrine.operators import attribution, cost, ingest, marts, sessions
from vitrine.operators.period import Period
from vitrine.sources import RawTables
from vitrine.sources.scratch import Scratch
from vitrine.sources.storage import settings

# Events per shuffle partition, about, where the session has too few partitions.
EVENTS_PER_TASK = 500_000

# Columns of clean events that sessions, last-click attribution and the product
# funnel read.
JOURNEY_EVENT_COLUMNS = (
    "event_id",
    "event_ts",
    "visitor_id",
    "event_type",
    "order_id",
    "sku",
    "utm_source",
    "utm_medium",
    "referrer",
    "device_type",
    "user_agent",
)


class ShopData:
    """Raw tables of one shop and everything derived from them."""

    def __init__(self, spark: SparkSession, source_dir: str, tz: str = DEFAULT_TZ,
                 event_window: tuple[int, int] | None = None, as_of: _dt.datetime | None = None):
        """``event_window`` (UTC epoch micros, both inclusive) limits the
        events that sessions and last-click touches read; orders and the
        visitor of each order still come from full history. ``as_of`` leaves
        out every row that arrived after that instant."""
        self.spark = spark
        self.tz = tz
        self.raw = RawTables(spark, source_dir, as_of)
        self.event_window = event_window
        self.materialized = False
        self._scratch: Scratch | None = None

    # ---- cleaned inputs -------------------------------------------------
    @cached_property
    def clean_events(self) -> DataFrame:
        return ingest.clean_store_events(self.raw.store_events, self.tz)

    @cached_property
    def window_events(self) -> DataFrame:
        """Raw events of the event window."""
        events = self.raw.store_events
        if self.event_window is None:
            return events
        start_us, end_us = self.event_window
        # Timestamp literals, so the bounds reach the Parquet scan.
        return events.where(
            F.col("event_ts").between(F.timestamp_micros(F.lit(start_us)), F.timestamp_micros(F.lit(end_us)))
        )

    @cached_property
    def event_tasks(self) -> int:
        """Partitions for shuffles over events: as many as the session sets, and
        more where a task would hold too many events. Stored rows are counted
        from the files' footers, so a window of events counts as all of them."""
        stored = self.spark.read.parquet(self.raw.path("store_events")).count()
        return max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), stored // EVENTS_PER_TASK + 1)

    @cached_property
    def journey_events(self) -> DataFrame:
        """Clean events narrowed to the columns sessions and last click read,
        so the shared copy of the largest table leaves out page URLs and
        campaign names.

        Repeated deliveries of an event are copies of one row, so they are
        removed as whole rows of these columns. Events are dealt out by visitor
        and time bucket, which brings together repeats and the events of a
        session segment, and sorted once for both: the segment is noted on its
        first event. A sort can spill, and holds each row once.

        The number of partitions is given, so that adaptive execution does not
        merge them: a task holds the rows of its partition."""
        checked = ingest.checked_store_events(self.window_events, self.tz)
        events = checked.where(F.col("reject_reason").isNull()).select(*JOURNEY_EVENT_COLUMNS)
        dealt = events.withColumn("bucket", sessions.time_bucket()).repartition(self.event_tasks, "visitor_id", "bucket")
        order = ("visitor_id", "bucket", "event_ts", "event_id")
        return sessions.with_segments(sessions.once(dealt, *order, *[c for c in JOURNEY_EVENT_COLUMNS if c not in order]))

    @cached_property
    def order_visitors(self) -> DataFrame:
        """The storefront visitor of each order, from the full history of
        completed checkouts (a narrow scan of events carrying an order id)."""
        checkouts = self.raw.store_events.where(F.col("order_id").isNotNull())
        checked = ingest.checked_store_events(checkouts, self.tz)
        return attribution.order_visitors(checked.where(F.col("reject_reason").isNull()))

    @cached_property
    def quarantined_events(self) -> DataFrame:
        return ingest.quarantined_store_events(self.raw.store_events, self.tz)

    @cached_property
    def clean_lines(self) -> DataFrame:
        return ingest.clean_order_lines(self.raw.order_lines, self.raw.product_catalog)

    @cached_property
    def current_orders(self) -> DataFrame:
        return ingest.current_orders(self.raw.shop_orders, self.tz)

    @cached_property
    def valid_orders(self) -> DataFrame:
        return ingest.valid_orders(self.current_orders)

    @cached_property
    def customer_first_order(self) -> DataFrame:
        return ingest.customer_first_order(self.valid_orders)

    @cached_property
    def sessions(self) -> DataFrame:
        return sessions.sessionize(self.journey_events, self.raw.channel_map, tz=self.tz)

    @cached_property
    def human_sessions(self) -> DataFrame:
        return sessions.human_sessions(self.sessions)

    @cached_property
    def attributed_orders(self) -> DataFrame:
        visitors = None if self.event_window is None else self.order_visitors
        return attribution.attributed_orders(self.valid_orders, self.journey_events, self.raw.channel_map,
                                             visitors=visitors)

    # ---- marts ------------------------------------------------------------
    @cached_property
    def funnel(self) -> DataFrame:
        return marts.build_funnel(self.human_sessions, self.valid_orders)

    @cached_property
    def revenue(self) -> DataFrame:
        return marts.build_revenue(self.valid_orders)

    @cached_property
    def ad_spend(self) -> DataFrame:
        return cost.dedup_ad_spend(self.raw.ad_spend_loads)

    @cached_property
    def message_cost(self) -> DataFrame:
        return cost.dedup_message_cost(self.raw.message_cost_loads)

    @cached_property
    def channels_unreconciled(self) -> DataFrame:
        return marts.build_channels(self.human_sessions, self.attributed_orders)

    @cached_property
    def channels(self) -> DataFrame:
        return marts.reconcile_channel_sessions(self.channels_unreconciled, self.funnel)

    @cached_property
    def hourly_orders(self) -> DataFrame:
        return marts.build_hourly_orders(self.valid_orders)

    @cached_property
    def attribution(self) -> DataFrame:
        return attribution.last_click_mart(self.attributed_orders)

    @cached_property
    def item_sales(self) -> DataFrame:
        return marts.build_item_sales(self.clean_lines, self.valid_orders, self.raw.product_catalog)

    # Intermediates read by several marts, in dependency order.
    SHARED = ("journey_events", "clean_lines", "current_orders", "valid_orders", "sessions",
              "attributed_orders")

    def materialize(self, *names: str) -> "ShopData":
        """Write the named intermediates (default: all shared ones) to the
        cluster's shared folder, so every later plan reads them once instead
        of recomputing them from the raw tables, and lost executors do not
        force a recomputation from the start. ``release`` removes them, at
        the latest when the process ends.

        Sessions and touches grow with the events, so all shuffles on the way
        get ``event_tasks`` partitions; adaptive execution merges small ones."""
        self._scratch = self._scratch or Scratch(self.spark)
        with settings(self.spark, **{"spark.sql.shuffle.partitions": str(self.event_tasks)}):
            for name in names or self.SHARED:
                self.__dict__[name] = self._scratch.table(getattr(self, name))
        self.materialized = True
        return self

    def release(self) -> None:
        """Remove the materialized intermediates; nothing derived from them
        can be read afterwards."""
        if self._scratch is not None:
            self._scratch.drop()

    def marts(self) -> dict[str, DataFrame]:
        """The eight daily marts by name."""
        return {
            "funnel": self.funnel,
            "revenue": self.revenue,
            "ad_spend": self.ad_spend,
            "message_cost": self.message_cost,
            "channels": self.channels,
            "hourly_orders": self.hourly_orders,
            "attribution": self.attribution,
            "item_sales": self.item_sales,
        }


# Days of events read beyond a period when its sessions are derived. The
# window grows by WIDEN_FACTOR until the period's sessions lie inside it or it
# covers all events.
MARGIN_DAYS = 1
WIDEN_FACTOR = 4


def _local_midnight_us(day: _dt.date, tz: str) -> int:
    midnight = _dt.datetime.combine(day, _dt.time(0), tzinfo=ZoneInfo(tz))
    return int(midnight.timestamp()) * 1_000_000


def touch_data(spark: SparkSession, source_dir: str, period: Period, tz: str = DEFAULT_TZ) -> ShopData:
    """Shop data whose last-click attribution is exact for orders created in
    ``period``, reading only the events an order of the period can be
    credited to. Its sessions are not complete."""
    first = period.start - _dt.timedelta(days=attribution.LOOKBACK_DAYS)
    window = (_local_midnight_us(first, tz), _local_midnight_us(period.end + _dt.timedelta(days=1), tz))
    # A day of daylight-saving change has 23 or 25 hours; the lookback counts
    # full days of 24 hours.
    hour_us = 3_600_000_000
    return ShopData(spark, source_dir, tz, event_window=(window[0] - hour_us, window[1]))


def period_data(spark: SparkSession, source_dir: str, period: Period, tz: str = DEFAULT_TZ,
                names: tuple[str, ...] = ("sessions",), lookback_days: int = 0,
                as_of: _dt.datetime | None = None) -> ShopData:
    """Shop data that is exact on the days of ``period`` while its sessions
    read only a window of events around them. ``names`` are the intermediates
    to materialize, sessions among them; last-click attribution needs
    ``lookback_days`` of earlier events as well.

    A session is exact when its first event is over one gap after the
    window's start and its last event over one gap before its end: events
    outside cannot join it. When a session starting in the period comes
    closer to an edge (a visitor active without a break across the margin),
    the margin is widened and the sessions are derived again. Orders,
    customers' first days and each order's visitor always come from full
    history."""
    gap_us = sessions.SESSION_GAP_MINUTES * 60 * 1_000_000
    margin = MARGIN_DAYS
    while True:
        start_us = _local_midnight_us(period.start - _dt.timedelta(days=lookback_days + margin), tz)
        end_us = _local_midnight_us(period.end + _dt.timedelta(days=1 + margin), tz)
        data = ShopData(spark, source_dir, tz, event_window=(start_us, end_us), as_of=as_of).materialize(*names)
        at_edge = data.sessions.where(
            period.contains(F.col("local_date"))
            & (
                (F.unix_micros("session_start") < F.lit(start_us + gap_us))
                | (F.unix_micros("session_end") > F.lit(end_us - gap_us))
            )
        )
        if at_edge.isEmpty():
            return data
        outside = data.raw.store_events.where(
            (F.unix_micros("event_ts") < start_us) | (F.unix_micros("event_ts") > end_us)
        )
        if outside.isEmpty():
            return data
        data.release()
        margin *= WIDEN_FACTOR
