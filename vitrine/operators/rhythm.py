"""Visitors whose events follow each other like clockwork: crawlers that pose
as ordinary browsers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.sessions import time_bucket, with_gaps

MIN_GAPS = 50
MIN_REGULARITY = 0.8


def event_gaps(events: DataFrame) -> DataFrame:
    """``(visitor_id, gap_us, n)``: how often each time between two successive
    events of a visitor occurs.

    Events are ordered within a time bucket; the first of a bucket follows the
    last of the visitor's bucket before. So no task sorts all events of a
    visitor. Events that come with their gaps are not ordered again."""
    if "gap_us" not in events.columns:
        events = with_gaps(events.withColumn("bucket", time_bucket()))
    first = F.unix_micros("event_ts")
    before = F.lag("last_us").over(Window.partitionBy("visitor_id").orderBy("bucket"))
    within = events.select("visitor_id", "gap_us")
    between = events.where(F.col("gap_us").isNull()).select("visitor_id", (first - before).alias("gap_us"))
    return (
        within.unionByName(between).where(F.col("gap_us").isNotNull())
        .groupBy("visitor_id", "gap_us").agg(F.count(F.lit(1)).alias("n"))
    )


def visitor_rhythms(events: DataFrame, human_sessions: DataFrame) -> DataFrame:
    """Per visitor with a human session: sessions, gaps between events, the
    median gap in seconds, the share of gaps within 10 % of it, and whether
    that is the rhythm of a machine.

    A visitor's different gaps add up to no more than the time the data
    covers, so there are at most millions of them a year, however many events
    the visitor has: a size that one task can sort."""
    visitor = Window.partitionBy("visitor_id")
    running = visitor.orderBy("gap_us").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = event_gaps(events).withColumn("upto", F.sum("n").over(running)).withColumn("total", F.sum("n").over(visitor))

    def ranked(rank):
        return F.min(F.when(F.col("upto") >= rank, F.col("gap_us"))).over(visitor)

    # Twice the median, so that it stays a whole number.
    twice = ranked(F.expr("(total + 1) div 2")) + ranked(F.expr("total div 2 + 1"))
    near = F.abs(2 * F.col("gap_us") - F.col("twice")) * 10 <= F.col("twice")
    gaps = counted.withColumn("twice", twice).groupBy("visitor_id").agg(
        F.sum("n").alias("n_gaps"),
        (F.first("twice") / 2e6).alias("typical_gap"),
        (F.sum(F.when(near, F.col("n")).otherwise(0)) / F.sum("n")).alias("regularity"),
    )
    sessions = human_sessions.groupBy("visitor_id").agg(F.count(F.lit(1)).alias("sessoes"))
    n_gaps = F.coalesce("n_gaps", F.lit(0)).cast("bigint")
    return sessions.join(gaps, "visitor_id", "left").select(
        "visitor_id", "sessoes", n_gaps.alias("n_gaps"), "typical_gap", "regularity",
        F.coalesce((n_gaps >= MIN_GAPS) & (F.col("regularity") >= MIN_REGULARITY), F.lit(False)).alias("is_machine"),
    )
