"""Structured Streaming jobs over the raw tables.

Each job reads a raw table as a file stream (new files are new arrivals),
processes every micro-batch with ``foreachBatch`` and merges it into stored
tables in the cluster's shared folder (see ``vitrine.streaming.merge``). The
stream checkpoint records progress, so a restart neither loses nor repeats
arrivals; the merges are idempotent, so a batch replayed after a failure
changes nothing.

Late data is never dropped: there is no watermark on these jobs. Repeated
deliveries are removed against what is already stored, and the state that
later rows must find (clean events, current orders, session segments, spend
loads) lives in date-partitioned tables, so a batch reads only the
partitions it touches.

The ``(spark, source_dir)`` functions run the stream until every available
file is consumed (``availableNow``) and return the resulting table.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import posixpath
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine import DEFAULT_TZ
from vitrine.functions import local_date
from vitrine.functions.time import instant
from vitrine.operators import attribution, cost, ingest, marts, sessions
from vitrine.plans.stored import newest_version, replace_table
from vitrine.sources import RAW_SCHEMAS, RawTables
from vitrine.sources.columns import DATE, DOUBLE, INT, LONG, TEXT, TIMESTAMP, columns
from vitrine.sources.raw import table_path
from vitrine.sources.schemas import (
    CLEAN_EVENTS_SCHEMA,
    CURRENT_ORDERS_SCHEMA,
    MART_SCHEMAS,
    QUARANTINE_SCHEMA,
    SESSIONS_SCHEMA,
)
from vitrine.sources.scratch import Scratch
from vitrine.sources.storage import path_exists, read_or_empty, shared_path, stored_days
from vitrine.streaming.merge import (
    append_new_keys,
    merge_latest,
    replace_partitions,
    stored_partitions,
    stored_table,
    touched_days,
)

SEGMENTS_SCHEMA = columns(
    visitor_id=TEXT, bucket=LONG,
    first_event=columns(
        us=LONG, event_id=LONG, utm_source=TEXT, utm_medium=TEXT, referrer=TEXT, device_type=TEXT, user_agent=TEXT
    ),
    last_us=LONG, n_events=LONG, cart=INT, checkout=INT, ordered=INT, last_epoch=LONG, bucket_date=DATE,
)
# What the session streams keep of clean events: enough to know repeats, to find
# segments again and to credit orders. Page URLs, most of an event's bytes, are
# left to the clean event table of ``stream_ingest``.
SESSION_EVENTS_SCHEMA = columns(
    event_id=LONG, event_ts=TIMESTAMP, local_date=DATE, visitor_id=TEXT, event_type=TEXT, order_id=LONG,
    utm_source=TEXT, utm_medium=TEXT, referrer=TEXT, device_type=TEXT, user_agent=TEXT,
)
# Per visitor, the earliest segment bucket changed since sessions were last
# refreshed (appended by each micro-batch, cleared after a refresh).
PENDING_SESSIONS_SCHEMA = columns(visitor_id=TEXT, bucket=LONG, epoch=LONG)
SESSION_CHANGES_SCHEMA = StructType(columns(change=TEXT).fields + SESSIONS_SCHEMA.fields)
AD_SPEND_STATE_SCHEMA = StructType(
    MART_SCHEMAS["ad_spend"].fields + columns(loaded_ts=TIMESTAMP, load_row_id=LONG).fields
)
REVENUE_STREAM_SCHEMA = columns(data=DATE, receita_total=DOUBLE, pedidos_aprovados=LONG)


class StreamTables:
    """Paths of one stream deployment's tables and checkpoints."""

    def __init__(self, work_dir: str):
        self.work_dir = work_dir

    def table(self, name: str) -> str:
        return posixpath.join(self.work_dir, "tables", name)

    def checkpoint(self, name: str) -> str:
        return posixpath.join(self.work_dir, "checkpoints", name)


def default_work_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    """A job's own folder in the shared folder, per source folder, so jobs
    never share state or checkpoints."""
    key = hashlib.sha1(source_dir.encode()).hexdigest()[:12]
    return shared_path(spark, "streams", key, job)


def source_stream(
    spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A raw table read as a file stream with its declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(source_dir, table)
    if _is_directory(spark, path):
        return reader.parquet(path)
    # A table stored as one file: watch its folder for that file name only.
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``handle`` and stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


# ---- events ---------------------------------------------------------------


def ingest_events_batch(batch: DataFrame, t: StreamTables, tz: str = DEFAULT_TZ,
                        epoch: int | None = None, segments: bool = False) -> DataFrame:
    """Validate a batch of raw events; append new clean events and new
    quarantined rows. Returns the newly accepted clean events (with
    ``epoch``, the ones this micro-batch accepted, also on a replay). With
    ``segments``, the session segments they form are noted on them, and they
    keep the columns of ``SESSION_EVENTS_SCHEMA`` only."""
    checked = ingest.checked_store_events(batch, tz)
    schema = SESSION_EVENTS_SCHEMA if segments else CLEAN_EVENTS_SCHEMA
    good = checked.where(F.col("reject_reason").isNull()).select(*schema.fieldNames())
    bad = checked.where(F.col("reject_reason").isNotNull()).withColumn(
        "received_date", local_date(F.col("received_ts"), tz)
    )
    fresh = append_new_keys(good, t.table("clean_events"), schema, "event_id", "local_date", epoch,
                            _once_with_segments if segments else None)
    # Few rows, found once: every pass over a batch reads all its columns.
    bad = bad.select(*QUARANTINE_SCHEMA.fieldNames()).persist(StorageLevel.MEMORY_AND_DISK)
    append_new_keys(bad, t.table("quarantine"), QUARANTINE_SCHEMA, "event_id", "received_date")
    bad.unpersist()
    return fresh


def _once_with_segments(events: DataFrame) -> DataFrame:
    """Each event once, with its segment noted as in ``sessions.with_segments``.
    One shuffle and one sort serve both and the writing by day. An event's
    deliveries are copies, so they share its visitor and time.

    Events are dealt out by hash, as ranges would first be looked for in a pass
    over the whole batch. The more partitions shuffles have, the more slices a
    day is cut into, so that a long day is not left to one task. Their number is
    given, so that adaptive execution does not merge them into a few long tasks."""
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = 1 + tasks // 32
    placed = events.withColumn("bucket", sessions.time_bucket()).withColumn(
        "slice", F.pmod(F.xxhash64("visitor_id", "bucket"), F.lit(slices))
    )
    dealt = placed.repartition(tasks, "local_date", "slice")
    once = sessions.once(dealt, "local_date", "slice", "visitor_id", "bucket", "event_ts", "event_id")
    return sessions.with_segments(once, "local_date", "slice").drop("bucket", "slice", "gap_us")


def stream_ingest(spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger=None,
                  tz: str = DEFAULT_TZ) -> DataFrame:
    t = StreamTables(work_dir)

    def handle(batch: DataFrame, _epoch: int) -> None:
        ingest_events_batch(batch, t, tz)

    run_available(source_stream(spark, source_dir, "store_events", max_files_per_trigger), handle,
                  t.checkpoint("ingest_store_events"))
    return read_or_empty(spark, t.table("clean_events"), CLEAN_EVENTS_SCHEMA)


def stream_ingest_store_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continuously ingest storefront events into the clean event table."""
    return stream_ingest(spark, source_dir, default_work_dir(spark, source_dir, "stream_ingest_store_events"))


def _bucket_date(bucket, gap_minutes: int):
    micros = bucket * F.lit(gap_minutes * 60 * 1_000_000)
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def merge_segments_batch(fresh_events: DataFrame, t: StreamTables,
                         gap_minutes: int = sessions.SESSION_GAP_MINUTES, epoch: int | None = None) -> None:
    """Fold newly accepted events into the stored session segments and
    record, per visitor, the earliest bucket that changed.

    Each stored segment keeps the last micro-batch merged into it
    (``last_epoch``); a batch replayed after a stop skips the segments that
    already hold it, so its events are counted once even when the first
    attempt's write was only partly committed."""
    new = sessions.event_segments(fresh_events, gap_minutes)
    if "segment" in fresh_events.columns:
        # Noted in parts where a batch was appended in two attempts, or where
        # local midnight lies inside a bucket. Few are, so that combining them
        # before the shuffle would only sort them once more.
        new = sessions.merge_segment_rows(new.repartition("visitor_id", "bucket"))
    new = new.withColumn(
        "bucket_date", _bucket_date(F.col("bucket"), gap_minutes)
    ).withColumn("last_epoch", F.lit(epoch).cast("bigint")).persist(StorageLevel.MEMORY_AND_DISK)
    days = sorted(r[0] for r in new.select("bucket_date").distinct().collect())
    if days:
        path = t.table("segments")
        stored = stored_partitions(new.sparkSession, path, SEGMENTS_SCHEMA, "bucket_date", days)
        merged = new
        if stored_days(new.sparkSession, path, "bucket_date") & set(days):
            to_merge = new
            if epoch is not None:
                holding = stored.where(F.col("last_epoch") >= F.lit(epoch)).select("visitor_id", "bucket")
                to_merge = new.join(holding, ["visitor_id", "bucket"], "left_anti")
            merged = sessions.merge_segment_rows(
                stored.drop("bucket_date").unionByName(to_merge.drop("bucket_date")), keep_max=("last_epoch",)
            ).withColumn("bucket_date", _bucket_date(F.col("bucket"), gap_minutes))
        replace_partitions(merged.select(*SEGMENTS_SCHEMA.fieldNames()), path, "bucket_date", days, large=True)
        (
            new.groupBy("visitor_id")
            .agg(F.min("bucket").alias("bucket"))
            .withColumn("epoch", F.lit(epoch).cast("bigint"))
            .write.mode("append")
            .parquet(t.table("pending_sessions"))
        )
    new.unpersist()


def refresh_sessions(spark: SparkSession, t: StreamTables, channel_map: DataFrame,
                     gap_minutes: int = sessions.SESSION_GAP_MINUTES, tz: str = DEFAULT_TZ,
                     on_days: Callable[[list], None] | None = None,
                     on_change: Callable[[DataFrame, DataFrame], None] | None = None) -> list:
    """Bring the stored sessions up to date with the segments, re-deriving
    only what the pending changes can affect.

    For a visitor whose earliest changed bucket is ``b``, a stored session
    ending more than one gap before ``b`` cannot change: every new event is
    over a gap after it. The visitor's sessions are re-derived from its
    segments starting at the earlier of ``b`` and the first stored session
    that ends within a gap of ``b``; the session boundary before that point
    stands. Those re-derived sessions replace the visitor's stored sessions
    from the same point; only the local days where the re-derived sessions
    differ from the stored ones are rewritten. The pending list is
    cleared after the write; a refresh repeated after a failure re-derives
    the same sessions. ``on_days`` receives the days to rewrite before they
    are written, ``on_change`` the stored and the re-derived sessions.
    Returns those days."""
    gap_us = gap_minutes * 60 * 1_000_000
    cols = SESSIONS_SCHEMA.fieldNames()
    pending = read_or_empty(spark, t.table("pending_sessions"), PENDING_SESSIONS_SCHEMA)
    if pending.isEmpty():
        return []
    out = t.table("sessions_out")
    stored = stored_table(spark, out, SESSIONS_SCHEMA, "local_date")
    if not stored_days(spark, out, "local_date"):
        # Every session is new, so there is nothing to compare or to keep.
        segments = stored_table(spark, t.table("segments"), SEGMENTS_SCHEMA, "bucket_date").drop("bucket_date")
        derived = sessions.sessions_from_segments(segments, channel_map, gap_minutes, tz).select(*cols).checkpoint()
        days = touched_days(derived, "local_date")
        if on_days is not None and days:
            on_days(days)
        if on_change is not None:
            on_change(derived.limit(0), derived)
        replace_partitions(derived, out, "local_date", days, large=True)
        _clear_pending_sessions(spark, t)
        return days
    touched = pending.groupBy("visitor_id").agg(F.min("bucket").alias("touched")).checkpoint()
    start_us = F.unix_micros("session_start")
    joinable = (
        stored.join(touched, "visitor_id")
        .where(F.unix_micros("session_end") >= F.col("touched") * F.lit(gap_us) - F.lit(gap_us))
        .groupBy("visitor_id")
        .agg(F.min(start_us).alias("first_start_us"))
    )
    regions = touched.join(joinable, "visitor_id", "left").select(
        "visitor_id",
        F.least(
            F.col("touched"), F.coalesce(F.floor(F.col("first_start_us") / F.lit(gap_us)), F.col("touched"))
        ).alias("from_bucket"),
    ).checkpoint()
    # Nothing before the earliest region is read again.
    earliest = F.lit(regions.agg(F.min("from_bucket")).first()[0]).cast("bigint")
    segments = (
        stored_table(spark, t.table("segments"), SEGMENTS_SCHEMA, "bucket_date")
        .where(F.col("bucket_date") >= _bucket_date(earliest, gap_minutes))
        .drop("bucket_date")
        .join(regions, "visitor_id")
        .where(F.col("bucket") >= F.col("from_bucket"))
        .drop("from_bucket")
    )
    derived = sessions.sessions_from_segments(segments, channel_map, gap_minutes, tz).select(*cols).checkpoint()
    replaced = (
        stored.where(F.col("local_date") >= local_date(F.timestamp_micros(earliest * F.lit(gap_us)), tz))
        .join(regions, "visitor_id")
        .where(start_us >= F.col("from_bucket") * F.lit(gap_us))
        .select(*cols)
    )
    # Re-derived sessions that equal stored ones (a visitor's later sessions
    # beyond the reach of its new events) leave their days untouched.
    changed = replaced.subtract(derived).unionByName(derived.subtract(replaced))
    days = sorted(r[0] for r in changed.select("local_date").distinct().collect())
    if on_days is not None and days:
        on_days(days)
    if on_change is not None:
        on_change(replaced, derived)
    kept = (
        stored_partitions(spark, out, SESSIONS_SCHEMA, "local_date", days)
        .join(regions, "visitor_id", "left")
        .where(F.col("from_bucket").isNull() | (start_us < F.col("from_bucket") * F.lit(gap_us)))
        .select(*cols)
    )
    rows = kept.unionByName(derived)
    if days:
        replace_partitions(rows, out, "local_date", days, large=True)
    _clear_pending_sessions(spark, t)
    return days


def _clear_pending_sessions(spark: SparkSession, t: StreamTables) -> None:
    spark.createDataFrame([], PENDING_SESSIONS_SCHEMA).write.mode("overwrite").parquet(t.table("pending_sessions"))


def stream_sessionize(spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger=None,
                      tz: str = DEFAULT_TZ, on_days: Callable[[list], None] | None = None,
                      on_events: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Run the session stream, then refresh the stored sessions of the
    visitors and time spans the new events changed. ``on_events`` receives
    each batch's new clean events, again if the batch is replayed."""
    t = StreamTables(work_dir)

    def handle(batch: DataFrame, epoch: int) -> None:
        fresh = ingest_events_batch(batch, t, tz, epoch, True)
        if on_events is not None:
            on_events(fresh)
        merge_segments_batch(fresh, t, epoch=epoch)

    run_available(source_stream(spark, source_dir, "store_events", max_files_per_trigger), handle,
                  t.checkpoint("sessions"))
    refresh_sessions(spark, t, RawTables(spark, source_dir).channel_map, tz=tz, on_days=on_days)
    return stored_table(spark, t.table("sessions_out"), SESSIONS_SCHEMA, "local_date").select(*SESSIONS_SCHEMA.fieldNames())


def stream_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessionize storefront events as they arrive."""
    return stream_sessionize(spark, source_dir, default_work_dir(spark, source_dir, "stream_sessions"))


# Default instant that ends the first run of the session-change stream.
DEFAULT_SINCE = _dt.datetime(2024, 6, 1, tzinfo=_dt.timezone.utc)
# Added to the micro-batch ids of the later runs, whose stream counts from 0
# again, so that ids keep growing over both streams.
LATER_RUNS_EPOCH = 1 << 32


def session_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Sessions that differ between two states, matched by visitor and start:
    ``change`` is added, removed or replaced, the other columns are those
    after the change, or before it for removed sessions."""
    cols = SESSIONS_SCHEMA.fieldNames()
    key = ["visitor_id", "session_start"]
    both = (
        before.select(*key, F.struct(*cols).alias("old"))
        .join(after.select(*key, F.struct(*cols).alias("new")), key, "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
    )
    change = (
        F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed"))
        .otherwise(F.lit("replaced"))
    )
    return both.select(change.alias("change"), F.coalesce("new", "old").alias("s")).select(
        "change", *[F.col(f"s.{c}").alias(c) for c in cols]
    )


def stream_session_changes(spark: SparkSession, source_dir: str, work_dir: str,
                           since: _dt.datetime = DEFAULT_SINCE, tz: str = DEFAULT_TZ) -> DataFrame:
    """Run the session stream over the events received up to ``since``, then
    over all others, and return the sessions the last run changed. The first
    run notes the files it read. Later runs take from these only what was
    received after ``since``, and from other files everything, so an event that
    was received earlier but delivered later is not lost.

    A run's changes are written before the stored sessions are replaced, in a
    folder named after the run's last micro-batch. A refresh repeated after a
    stop finds them complete and keeps them; it is finished before new events
    are taken in, so their changes form a run of their own."""
    t = StreamTables(work_dir)
    changes = t.table("session_changes")
    channel_map = RawTables(spark, source_dir).channel_map
    first = F.coalesce(F.col("received_ts") <= instant(since, "since"), F.lit(False))
    files_read = t.table("first_files")

    def take(events: DataFrame, name: str, first_epoch: int) -> None:
        def handle(batch: DataFrame, epoch: int) -> None:
            if "file" in batch.columns:
                batch.select("file").distinct().coalesce(1).write.mode("append").parquet(files_read)
            fresh = ingest_events_batch(batch, t, tz, first_epoch + epoch, True)
            merge_segments_batch(fresh, t, epoch=first_epoch + epoch)

        run_available(events, handle, t.checkpoint(name))

    def run_folder() -> str | None:
        pending = read_or_empty(spark, t.table("pending_sessions"), PENDING_SESSIONS_SCHEMA)
        last = pending.agg(F.max("epoch")).first()[0]
        return None if last is None else f"{changes}/run={last}"

    def keep_changes(before: DataFrame, after: DataFrame) -> None:
        folder = run_folder()
        if not path_exists(spark, f"{folder}/_SUCCESS"):
            session_changes(before, after).hint("rebalance", "local_date").write.mode("overwrite").partitionBy(
                "local_date").parquet(folder)

    events = source_stream(spark, source_dir, "store_events")
    if not path_exists(spark, t.checkpoint("later_events")):
        take(events.where(first).select("*", F.col("_metadata.file_path").alias("file")), "first_events", 0)
        refresh_sessions(spark, t, channel_map, tz=tz)
    unfinished = run_folder()
    if unfinished is not None and path_exists(spark, f"{unfinished}/_SUCCESS"):
        refresh_sessions(spark, t, channel_map, tz=tz, on_change=keep_changes)
    known_files = [r[0] for r in read_or_empty(spark, files_read, columns(file=TEXT)).distinct().collect()]
    take(events.where(~first | ~F.col("_metadata.file_path").isin(known_files)), "later_events", LATER_RUNS_EPOCH)
    refresh_sessions(spark, t, channel_map, tz=tz, on_change=keep_changes)

    runs = read_or_empty(spark, changes, StructType(SESSION_CHANGES_SCHEMA.fields + columns(run=LONG).fields))
    last_run = runs.agg(F.max("run")).first()[0]
    return runs.where(F.col("run") == F.lit(last_run)).select(*SESSION_CHANGES_SCHEMA.fieldNames())


def stream_sessions_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sessions that the session stream's last run added, replaced or removed."""
    return stream_session_changes(spark, source_dir, default_work_dir(spark, source_dir, "stream_sessions_changes"))


# ---- orders ---------------------------------------------------------------


def upsert_orders_batch(batch: DataFrame, t: StreamTables, tz: str = DEFAULT_TZ) -> list:
    """Merge a batch of order versions into the current-orders table (an
    older version never replaces a newer one). Returns the touched days."""
    latest = ingest.current_orders(batch, tz)
    return merge_latest(latest, t.table("current_orders"), CURRENT_ORDERS_SCHEMA, ["order_id"],
                        ["version_ts"], "local_date", large=True)


def stream_upsert_orders(spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger=None,
                         tz: str = DEFAULT_TZ, on_days: Callable[[list], None] | None = None,
                         name: str = "order_upserts",
                         before_merge: Callable[[list], None] | None = None) -> DataFrame:
    """Merge arriving order versions into current orders. ``on_days``
    receives each batch's replaced days after its merge, ``before_merge``
    the days a batch will touch before it is merged."""
    t = StreamTables(work_dir)

    def handle(batch: DataFrame, _epoch: int) -> None:
        if before_merge is not None:
            batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
            before_merge(touched_days(ingest.current_orders(batch, tz), "local_date"))
        days = upsert_orders_batch(batch, t, tz)
        if on_days is not None and days:
            on_days(days)
        if before_merge is not None:
            batch.unpersist()

    run_available(source_stream(spark, source_dir, "shop_orders", max_files_per_trigger), handle,
                  t.checkpoint(name))
    return stored_table(spark, t.table("current_orders"), CURRENT_ORDERS_SCHEMA, "local_date")


def stream_order_upserts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continuously merge arriving order versions into current orders."""
    return stream_upsert_orders(spark, source_dir, default_work_dir(spark, source_dir, "stream_order_upserts"))


def _valid_in(t: StreamTables, spark: SparkSession, days: list) -> DataFrame:
    current = stored_partitions(spark, t.table("current_orders"), CURRENT_ORDERS_SCHEMA, "local_date", days)
    return current.where(F.col("is_valid"))


def stream_revenue(spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger=None,
                   tz: str = DEFAULT_TZ) -> DataFrame:
    t = StreamTables(work_dir + "/revenue")

    def refresh(days: list) -> None:
        valid = _valid_in(t, spark, days)
        rows = valid.groupBy(F.col("local_date").alias("data")).agg(
            F.sum("amount").alias("receita_total"), F.count(F.lit(1)).alias("pedidos_aprovados")
        )
        replace_partitions(rows, t.table("revenue"), "data", days)

    stream_upsert_orders(spark, source_dir, t.work_dir, max_files_per_trigger, tz, refresh, "revenue")
    return stored_table(spark, t.table("revenue"), REVENUE_STREAM_SCHEMA, "data").select(*REVENUE_STREAM_SCHEMA.fieldNames())


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue and valid orders, restated in place as orders change."""
    return stream_revenue(spark, source_dir, default_work_dir(spark, source_dir, "stream_daily_revenue"))


def stream_hourly(spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger=None,
                  tz: str = DEFAULT_TZ) -> DataFrame:
    t = StreamTables(work_dir + "/hourly")

    def refresh(days: list) -> None:
        replace_partitions(marts.build_hourly_orders(_valid_in(t, spark, days)), t.table("hourly_orders"),
                           "data", days)

    stream_upsert_orders(spark, source_dir, t.work_dir, max_files_per_trigger, tz, refresh, "hourly")
    schema = MART_SCHEMAS["hourly_orders"]
    return stored_table(spark, t.table("hourly_orders"), schema, "data").select(*schema.fieldNames())


def stream_hourly_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid orders per local day and hour, kept current as orders change."""
    return stream_hourly(spark, source_dir, default_work_dir(spark, source_dir, "stream_hourly_orders"))


# ---- spend ----------------------------------------------------------------


def stream_spend(spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger=None) -> DataFrame:
    t = StreamTables(work_dir)

    def handle(batch: DataFrame, _epoch: int) -> None:
        latest = batch.groupBy(*cost.AD_SPEND_KEY).agg(
            F.max(F.struct("loaded_ts", "load_row_id", "platform", "spend", "impressions", "ad_clicks")).alias("k")
        ).select(
            F.col("spend_date").alias("data"),
            F.col("k.platform").alias("origem"),
            "account_id",
            "campaign_id",
            F.col("k.spend").alias("investimento"),
            F.col("k.impressions").alias("impressions"),
            F.col("k.ad_clicks").alias("ad_clicks"),
            F.col("k.loaded_ts").alias("loaded_ts"),
            F.col("k.load_row_id").alias("load_row_id"),
        )
        merge_latest(latest, t.table("ad_spend"), AD_SPEND_STATE_SCHEMA, ["data", "account_id", "campaign_id"],
                     ["loaded_ts", "load_row_id"], "data")

    run_available(source_stream(spark, source_dir, "ad_spend_loads", max_files_per_trigger), handle,
                  t.checkpoint("ad_spend"))
    return stored_table(spark, t.table("ad_spend"), AD_SPEND_STATE_SCHEMA, "data").select(*MART_SCHEMAS["ad_spend"].fieldNames())


def stream_ad_spend_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ad-spend mart kept current as spend loads arrive."""
    return stream_spend(spark, source_dir, default_work_dir(spark, source_dir, "stream_ad_spend_dedup"))


# ---- funnel -----------------------------------------------------------------


FUNNEL_DAYS_SCHEMA = columns(data=DATE)


def stream_funnel(spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger=None,
                  tz: str = DEFAULT_TZ) -> DataFrame:
    """Run the event and order streams, then recompute the funnel rows of
    the days whose sessions or valid orders changed.

    The days are recorded in a pending table before the sessions or orders
    of those days are written, and cleared once their funnel rows are
    replaced, so a run stopped in between leaves them for the next run."""
    t = StreamTables(work_dir + "/funnel")
    pending = t.table("pending_funnel_days")

    def note(days: list) -> None:
        if days:
            spark.createDataFrame([(d,) for d in days], FUNNEL_DAYS_SCHEMA).write.mode("append").parquet(pending)

    stream_sessionize(spark, source_dir, t.work_dir, max_files_per_trigger, tz, on_days=note)
    stream_upsert_orders(spark, source_dir, t.work_dir, max_files_per_trigger, tz, name="funnel_orders",
                         before_merge=note)
    days = sorted(r[0] for r in read_or_empty(spark, pending, FUNNEL_DAYS_SCHEMA).distinct().collect() if r[0])
    if days:
        human = stored_partitions(spark, t.table("sessions_out"), SESSIONS_SCHEMA, "local_date", days)
        valid = stored_partitions(spark, t.table("current_orders"), CURRENT_ORDERS_SCHEMA, "local_date", days)
        funnel = marts.build_funnel(human.where(F.col("is_human")), valid.where(F.col("is_valid")))
        replace_partitions(funnel, t.table("funnel"), "data", days)
        spark.createDataFrame([], FUNNEL_DAYS_SCHEMA).write.mode("overwrite").parquet(pending)
    schema = MART_SCHEMAS["funnel"]
    return stored_table(spark, t.table("funnel"), schema, "data").select(*schema.fieldNames())


def stream_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intraday funnel kept current as events and orders arrive."""
    return stream_funnel(spark, source_dir, default_work_dir(spark, source_dir, "stream_funnel_daily"))


# ---- channels -----------------------------------------------------------------


CHANNEL_ORDERS_SCHEMA = columns(order_id=LONG)
FIRST_DAYS_SCHEMA = columns(customer_id=LONG, first_date=DATE)


def stream_channels(spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger=None,
                    tz: str = DEFAULT_TZ) -> DataFrame:
    """Run the event and order streams, then bring the reconciled channel mart
    up to date on the days that the new rows can affect.

    These are the days whose sessions changed; those of orders with a new
    version, with a new checkout event or with a new touch in their lookback;
    and the first days of customers that moved. They are noted before the
    tables change and cleared at the end, so a run stopped in between leaves
    them for the next. Days whose rows come out as they were keep their files."""
    t = StreamTables(work_dir + "/channels")
    noted_days, noted_orders = t.table("pending_channel_days"), t.table("pending_channel_orders")
    lookback = attribution.LOOKBACK_DAYS + 1  # local days of 23 or 25 hours

    def note(days: list) -> None:
        if days:
            spark.createDataFrame([(d,) for d in days], FUNNEL_DAYS_SCHEMA).write.mode("append").parquet(noted_days)

    def note_events(fresh: DataFrame) -> None:
        touched = touched_days(fresh.where(F.col("utm_source").isNotNull()), "local_date")
        note(sorted({day + _dt.timedelta(days=n) for day in touched for n in range(lookback + 1)}))
        fresh.where(F.col("order_id").isNotNull()).select("order_id").distinct().write.mode("append").parquet(noted_orders)

    stream_sessionize(spark, source_dir, t.work_dir, max_files_per_trigger, tz, on_days=note, on_events=note_events)
    current = stream_upsert_orders(spark, source_dir, t.work_dir, max_files_per_trigger, tz, name="channel_orders",
                                   before_merge=note)
    schema, path = MART_SCHEMAS["channels"], t.table("channels")
    with Scratch(spark) as work:
        valid = work.table(ingest.valid_orders(current))
        first_days = work.table(ingest.first_days(valid))
        state = newest_version(spark, t.table("first_days"))
        before = spark.read.schema(FIRST_DAYS_SCHEMA).parquet(state) if state else first_days.limit(0)
        moved = before.subtract(first_days).unionByName(first_days.subtract(before)).select(F.col("first_date").alias("data"))
        checked_out = valid.join(read_or_empty(spark, noted_orders, CHANNEL_ORDERS_SCHEMA).distinct(), "order_id")
        days = touched_days(
            read_or_empty(spark, noted_days, FUNNEL_DAYS_SCHEMA).unionByName(moved)
            .unionByName(checked_out.select(F.col("local_date").alias("data"))),
            "data",
        )
        if days:
            rows = work.table(_channel_rows(spark, t, source_dir, valid, days, lookback).select(*schema.fieldNames()))
            stored = stored_partitions(spark, path, schema, "data", days).select(*schema.fieldNames())
            # Sums of amounts may differ in their last digits.
            old, new = (df.withColumn("vendas", F.round("vendas", 6)) for df in (stored, rows))
            changed = touched_days(old.exceptAll(new).unionByName(new.exceptAll(old)), "data")
            replace_partitions(rows, path, "data", changed)
            replace_table(first_days, t.table("first_days"), FIRST_DAYS_SCHEMA)
            spark.createDataFrame([], FUNNEL_DAYS_SCHEMA).write.mode("overwrite").parquet(noted_days)
            spark.createDataFrame([], CHANNEL_ORDERS_SCHEMA).write.mode("overwrite").parquet(noted_orders)
    return stored_table(spark, path, schema, "data").select(*schema.fieldNames())


def _channel_rows(spark: SparkSession, t: StreamTables, source_dir: str, valid: DataFrame, days: list,
                  lookback: int) -> DataFrame:
    """The reconciled channel mart of ``days`` from the streams' tables."""
    human = stored_partitions(spark, t.table("sessions_out"), SESSIONS_SCHEMA, "local_date", days).where("is_human")
    orders = valid.where(F.col("local_date").isin(days))
    events = stored_table(spark, t.table("clean_events"), SESSION_EVENTS_SCHEMA, "local_date")
    reach = sorted({day - _dt.timedelta(days=n) for day in days for n in range(lookback + 1)})
    credited = attribution.attributed_orders(
        orders, events.where(F.col("local_date").isin(reach)), RawTables(spark, source_dir).channel_map,
        visitors=attribution.order_visitors(events),
    )
    return marts.reconcile_channel_sessions(marts.build_channels(human, credited), marts.build_funnel(human, orders))


def stream_channels_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reconciled channel mart kept current as events and orders arrive."""
    return stream_channels(spark, source_dir, default_work_dir(spark, source_dir, "stream_channels_daily"))
