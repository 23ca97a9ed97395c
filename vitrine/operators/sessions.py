"""Sessionisation of clean storefront events.

A visitor's events, ordered by ``(event_ts, event_id)``, form one session
while consecutive events are at most ``gap`` apart; a larger gap starts a new
session (a gap of exactly ``gap`` continues it).

Plan, built so that a very hot visitor (an in-store kiosk with a large share
of all events) never lands in one task:

1. Cut time into buckets exactly ``gap`` wide. Two events in the same bucket
   are less than ``gap`` apart, so no session boundary can fall inside a
   ``(visitor, bucket)``: each is a *segment* of one session. Segments are a
   plain ``groupBy`` whose aggregates (min, max, count, bool_or, min of a
   struct) combine map-side, so raw events are never sorted per visitor.
   Where events are dealt out by visitor and bucket anyway, to remove repeats,
   ``with_segments`` notes each segment on its first event instead, which
   spares another pass and shuffle over all events.
2. Order each visitor's segments by time. A segment starts a session when it
   begins more than ``gap`` after the previous segment ended. A visitor has
   at most one segment per bucket, so this window's partitions are bounded
   by elapsed time (48 rows a day for a 30-minute gap), not by event count.
3. Group segments by ``(visitor, session_start)`` into sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine import DEFAULT_TZ
from vitrine.functions import local_date

SESSION_GAP_MINUTES = 30

# Substrings (matched case-insensitively) that mark a crawler's user agent.
CRAWLER_MARKERS = ("bot", "crawler")

_FIRST_EVENT_FIELDS = ("utm_source", "utm_medium", "referrer", "device_type", "user_agent")


def is_crawler(user_agent):
    ua = F.lower(user_agent)
    cond = F.lit(False)
    for marker in CRAWLER_MARKERS:
        cond = cond | ua.contains(marker)
    return F.coalesce(cond, F.lit(False))


def time_bucket(gap_minutes: int = SESSION_GAP_MINUTES):
    """The number of the bucket that holds an event's time."""
    return F.floor(F.unix_micros("event_ts") / F.lit(gap_minutes * 60 * 1_000_000))


def once(events: DataFrame, *key: str) -> DataFrame:
    """One of the rows that are equal in all of ``key``. Rows are sorted by
    ``key`` and the first of each is kept, so a task can spill them to disk, and
    steps that need a beginning of that order don't sort again."""
    same = Window.partitionBy(*key).orderBy(key[-1])
    return events.withColumn("_nth", F.row_number().over(same)).where(F.col("_nth") == 1).drop("_nth")


def with_gaps(events: DataFrame, *within: str, **noted: Column) -> DataFrame:
    """``events``, which have their ``bucket``, with ``gap_us``, the time since
    the visitor's event before in the same bucket (NULL on the first), and on
    the first event ``last_us``, the time of the bucket's last one, and
    ``segment`` with the aggregates in ``noted``, if any, over all events there.
    ``within`` are columns that divide buckets further."""
    in_order = Window.partitionBy(*within, "visitor_id", "bucket").orderBy(
        *[c for c in ("event_ts", "event_id") if c in events.columns]
    )
    together = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    us = F.unix_micros("event_ts")
    # Asked for at once and in the same order, so that one pass finds them all.
    found = events.select(
        "*", F.lag(us).over(in_order).alias("_before"), F.max(us).over(together).alias("_last"),
        *[aggregate.over(together).alias(f"_{name}") for name, aggregate in noted.items()],
    )
    first = F.col("_before").isNull()
    segment = [F.when(first, F.struct(*[F.col(f"_{name}").alias(name) for name in noted])).alias("segment")] if noted else []
    return found.select(
        *events.columns, (us - F.col("_before")).alias("gap_us"), F.when(first, F.col("_last")).alias("last_us"), *segment
    )


def _segment_counts() -> dict[str, Column]:
    def seen(event_type: str) -> Column:
        return F.max((F.col("event_type") == event_type).cast("int"))

    return {
        "n_events": F.count(F.lit(1)),
        "cart": seen("add_to_cart"),
        "checkout": seen("checkout_started"),
        "ordered": seen("checkout_completed"),
    }


def with_segments(events: DataFrame, *within: str) -> DataFrame:
    """``with_gaps``, and on the first event of each bucket ``segment``, the
    counts and flags of all events there."""
    return with_gaps(events, *within, **_segment_counts())


def event_segments(clean_events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per ``(visitor_id, bucket)``: first and last event time, event count,
    funnel flags and the first event's attributes."""
    us = F.unix_micros("event_ts").alias("us")
    bucket = time_bucket(gap_minutes).alias("bucket")
    if "segment" in clean_events.columns and gap_minutes == SESSION_GAP_MINUTES:
        return clean_events.where(F.col("segment").isNotNull()).select(
            "visitor_id", bucket, F.struct(us, "event_id", *_FIRST_EVENT_FIELDS).alias("first_event"), "last_us", "segment.*"
        )
    ev = clean_events.select("visitor_id", us, "event_id", "event_type", *_FIRST_EVENT_FIELDS, bucket)
    return ev.groupBy("visitor_id", "bucket").agg(
        F.min(F.struct("us", "event_id", *_FIRST_EVENT_FIELDS)).alias("first_event"),
        F.max("us").alias("last_us"),
        *[aggregate.alias(name) for name, aggregate in _segment_counts().items()],
    )


def merge_segments(segments: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Label each segment with the start (epoch micros) of its session."""
    gap_us = gap_minutes * 60 * 1_000_000
    w = Window.partitionBy("visitor_id").orderBy("bucket")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_us = F.col("first_event.us")
    prev_last = F.lag("last_us").over(w)
    starts = segments.withColumn(
        "_start_us",
        F.when(prev_last.isNull() | (first_us - prev_last > F.lit(gap_us)), first_us),
    )
    return starts.withColumn("session_start_us", F.max("_start_us").over(running)).drop(
        "_start_us"
    )


def sessionize(
    clean_events: DataFrame,
    channel_map: DataFrame,
    gap_minutes: int = SESSION_GAP_MINUTES,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """One row per session with entry attributes, funnel flags, ``is_human``
    and the entry channel ``(canal, tipo)`` from ``channel_map``."""
    return sessions_from_segments(event_segments(clean_events, gap_minutes), channel_map, gap_minutes, tz)


def merge_segment_rows(segments: DataFrame, keep_max: tuple[str, ...] = ()) -> DataFrame:
    """Combine partial segments of the same ``(visitor_id, bucket)``, for
    example a stored segment and the late events of a new micro-batch.
    Columns in ``keep_max`` are carried along as their maximum."""
    return segments.groupBy("visitor_id", "bucket").agg(
        F.min("first_event").alias("first_event"),
        F.max("last_us").alias("last_us"),
        F.sum("n_events").alias("n_events"),
        F.max("cart").alias("cart"),
        F.max("checkout").alias("checkout"),
        F.max("ordered").alias("ordered"),
        *[F.max(c).alias(c) for c in keep_max],
    )


def sessions_from_segments(
    segments: DataFrame,
    channel_map: DataFrame,
    gap_minutes: int = SESSION_GAP_MINUTES,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Sessions from per-``(visitor, bucket)`` segments (see module doc)."""
    labelled = merge_segments(segments, gap_minutes)
    sessions = labelled.groupBy("visitor_id", "session_start_us").agg(
        F.min("first_event").alias("first_event"),
        F.max("last_us").alias("last_us"),
        F.sum("n_events").alias("n_events"),
        F.max("cart").alias("cart"),
        F.max("checkout").alias("checkout"),
        F.max("ordered").alias("ordered"),
    )
    flat = sessions.select(
        "visitor_id",
        F.timestamp_micros("session_start_us").alias("session_start"),
        F.timestamp_micros("last_us").alias("session_end"),
        F.col("n_events").cast("bigint").alias("n_events"),
        (F.col("cart") == 1).alias("has_cart"),
        (F.col("checkout") == 1).alias("has_checkout"),
        (F.col("ordered") == 1).alias("has_order"),
        *[F.col(f"first_event.{c}").alias(c) for c in _FIRST_EVENT_FIELDS],
    )
    channels = channel_lookup(channel_map)
    return (
        flat.join(
            channels,
            (flat["utm_source"] == channels["_src"]) & (flat["utm_medium"] == channels["_med"]),
            "left",
        )
        .select(
            "visitor_id",
            "session_start",
            "session_end",
            local_date(F.col("session_start"), tz).alias("local_date"),
            "n_events",
            "has_cart",
            "has_checkout",
            "has_order",
            "utm_source",
            "utm_medium",
            "referrer",
            "device_type",
            (~is_crawler(F.col("user_agent"))).alias("is_human"),
            "canal",
            "tipo",
        )
    )


def channel_lookup(channel_map: DataFrame) -> DataFrame:
    """``channel_map`` keyed for an exact, case-sensitive match on
    ``(utm_source, utm_medium)``; one row per pair."""
    return channel_map.dropDuplicates(["utm_source", "utm_medium"]).select(
        F.col("utm_source").alias("_src"),
        F.col("utm_medium").alias("_med"),
        "canal",
        "tipo",
    )


def human_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("is_human"))
