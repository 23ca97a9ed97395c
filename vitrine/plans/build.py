"""Build and refresh the stored daily marts.

``build_daily_marts`` computes the eight marts over full history, restricts
them to a range of local days and writes each, partitioned by ``data``,
replacing the range's partitions (also days that became empty). A progress
table records each finished mart with the state of the source files and the
time zone, so a rerun after a stop redoes only the unfinished marts, and a rerun
after new data has arrived redoes them all. The check that channel sessions add
up to funnel sessions runs every time, over what is stored. When it fails, the
next run builds both marts again.

``incremental_refresh`` keeps stored marts current: it recomputes only days
that are missing or whose freshness expired, reading only the events of a
window around them (see ``pipeline.period_data``). A day is *closed* once it is
before the shop's local today; closed days expire after an hour, open days
after five minutes, so figures of the current day follow arriving data.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import DEFAULT_TZ
from vitrine.functions import local_date
from vitrine.functions.time import instant
from vitrine.operators import ingest
from vitrine.operators.attribution import LOOKBACK_DAYS
from vitrine.operators.period import TTL_CLOSED_SECONDS, TTL_OPEN_SECONDS, Period
from vitrine.operators.quality import SessionConsistencyError, assert_sessions_consistent, session_consistency
from vitrine.plans.pipeline import ShopData, period_data
from vitrine.plans.stored import source_key
from vitrine.sources import MART_NAMES, MART_SCHEMAS, RAW_TABLES, conform, shared_path, write_partitioned
from vitrine.sources.storage import path_exists, read_or_empty, read_partitioned

PROGRESS_TABLE = "_progress"
# Marts written at the same time (independent Spark jobs).
CONCURRENT_WRITES = 4
FRESHNESS_TABLE = "_freshness"


def mart_path(out_dir: str, mart: str) -> str:
    return posixpath.join(out_dir, mart)


def read_mart(spark: SparkSession, out_dir: str, mart: str) -> DataFrame:
    """A stored mart with its declared schema."""
    return read_partitioned(spark, mart_path(out_dir, mart), MART_SCHEMAS[mart])


def data_day_range(data: ShopData) -> tuple[_dt.date, _dt.date] | None:
    """First and last local day with a clean event, a valid order or a cost
    load, from a narrow scan of each table."""
    raw = data.raw
    events = ingest.checked_store_events(raw.store_events, data.tz).where(F.col("reject_reason").isNull())
    days = [
        (events, "local_date"),
        (data.valid_orders, "local_date"),
        (raw.ad_spend_loads, "spend_date"),
        (raw.message_cost_loads, "cost_date"),
    ]
    bounds = [rows.agg(F.min(day).alias("lo"), F.max(day).alias("hi")) for rows, day in days]
    row = reduce(DataFrame.unionByName, bounds).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    return None if row["lo"] is None else (row["lo"], row["hi"])


def _days(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    return [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]


def source_state(spark: SparkSession, source_dir: str) -> str:
    """A checksum of the names, sizes and times of the raw tables' files. It
    changes whenever a file is added, removed or rewritten; no content is read."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .load([posixpath.join(source_dir, f"{table}.parquet") for table in RAW_TABLES])
    )
    name = F.regexp_extract("path", r"[^/]+\.parquet.*$", 0)
    row = files.agg(
        F.count(F.lit(1)).alias("files"), F.bit_xor(F.xxhash64(name, "modificationTime", "length")).alias("hash")
    ).first()
    return f"{row['files']}:{row['hash']}"


_RECORD = "first date, last date, source string, recorded_us long, done boolean"


def _done_marts(spark: SparkSession, out_dir: str, first: _dt.date, last: _dt.date, source: str) -> set[str]:
    """The marts whose latest record of this range and source is a finished one."""
    progress = read_or_empty(spark, posixpath.join(out_dir, PROGRESS_TABLE), f"{_RECORD}, mart string")
    latest = (
        progress.where((F.col("first") == F.lit(first)) & (F.col("last") == F.lit(last)) & (F.col("source") == source))
        .groupBy("mart").agg(F.max_by("done", "recorded_us").alias("done"))
    )
    return {r["mart"] for r in latest.collect() if r["done"]}


def _record(spark: SparkSession, out_dir: str, mart: str, first: _dt.date, last: _dt.date, source: str,
            done: bool = True) -> None:
    # One folder per mart (read back as the partition column ``mart``): marts
    # finish concurrently, and appends of several jobs to one folder would
    # share its temporary commit folder.
    spark.createDataFrame([(first, last, source, time.time_ns() // 1000, done)], _RECORD).write.mode("append").parquet(
        posixpath.join(out_dir, PROGRESS_TABLE, f"mart={mart}"))


def write_mart(df: DataFrame, out_dir: str, mart: str, days: list[_dt.date]) -> dict[_dt.date, int]:
    """Validate ``df`` against the mart's schema, replace ``days`` and return
    the number of rows written per day (one small row per day)."""
    rows = conform(df, MART_SCHEMAS[mart], mart).where(F.col("data").isin(days))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r[0]: r[1] for r in rows.groupBy("data").count().collect()}
        write_partitioned(rows, mart_path(out_dir, mart), "data", replace_days=days, fresh_days=set(counts))
    finally:
        rows.unpersist()
    return counts


def build_daily_marts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    first: _dt.date | None = None,
    last: _dt.date | None = None,
    resume: bool = True,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Build all eight marts for ``first``..``last`` (default: every day with
    data) into ``out_dir`` and return ``(mart, data, n_rows)`` for what is
    stored in the range."""
    source = f"{source_state(spark, source_dir)}:{tz}"
    data = ShopData(spark, source_dir, tz)
    if first is None or last is None:
        data.materialize()
        found = data_day_range(data)
        if found is None:
            return _summary(spark, out_dir, [])
        first = first or found[0]
        last = last or found[1]
    if first > last:
        raise ValueError(f"first day {first} is after last day {last}")
    days = _days(first, last)
    done = _done_marts(spark, out_dir, first, last, source) if resume else set()
    todo = [m for m in MART_NAMES if m not in done]
    if todo and not data.materialized:
        data.materialize()
    builders = data.marts()

    def write_one(mart: str) -> dict[_dt.date, int]:
        counts = write_mart(builders[mart], out_dir, mart, days)
        _record(spark, out_dir, mart, first, last, source)
        return counts

    # The marts are independent jobs over the checkpointed inputs; running
    # them side by side keeps the cluster busy while each writes its days.
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        futures = {m: pool.submit(write_one, m) for m in todo}
        written = {m: f.result() for m, f in futures.items()}
    check = session_consistency(
        read_mart(spark, out_dir, "funnel").where(F.col("data").isin(days)),
        read_mart(spark, out_dir, "channels").where(F.col("data").isin(days)),
    )
    try:
        assert_sessions_consistent(check)
    except SessionConsistencyError:
        for mart in ("funnel", "channels"):
            _record(spark, out_dir, mart, first, last, source, done=False)
        raise
    finally:
        data.release()
    return _summary(spark, out_dir, days, written)


def _summary(
    spark: SparkSession, out_dir: str, days: list[_dt.date], written: dict[str, dict[_dt.date, int]] | None = None
) -> DataFrame:
    """``(mart, data, n_rows)`` of what is stored in ``days``: counted while
    writing for the marts written now, read back for the others."""
    written = written or {}
    counted = [(m, d, n) for m, per_day in written.items() for d, n in per_day.items()]
    parts = [spark.createDataFrame(counted, "mart string, data date, n_rows bigint")] if counted else []
    for mart in MART_NAMES:
        if mart in written:
            continue
        if not path_exists(spark, mart_path(out_dir, mart)):
            continue
        stored = read_mart(spark, out_dir, mart)
        parts.append(
            stored.where(F.col("data").isin(days))
            .groupBy("data")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(mart).alias("mart"), "data", "n_rows")
        )
    if not parts:
        return spark.createDataFrame([], "mart string, data date, n_rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_daily_marts_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every day's marts for ``source_dir`` into the shared folder and
    summarise what is stored."""
    out_dir = shared_path(spark, "marts", source_key(source_dir))
    return build_daily_marts(spark, source_dir, out_dir)


# --------------------------------------------------------------------------
# Incremental refresh
# --------------------------------------------------------------------------


def _latest_arrival(data: ShopData) -> _dt.datetime:
    raw = data.raw
    arrivals = (
        raw.store_events.select(F.max("received_ts").alias("t"))
        .unionByName(raw.shop_orders.select(F.max("version_ts").alias("t")))
        .unionByName(raw.ad_spend_loads.select(F.max("loaded_ts").alias("t")))
        .unionByName(raw.message_cost_loads.select(F.max("loaded_ts").alias("t")))
    )
    micros = arrivals.agg(F.unix_micros(F.max("t"))).first()[0]
    return _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=micros)


def incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    first: _dt.date,
    last: _dt.date,
    as_of: _dt.datetime,
    force: bool = False,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Recompute the marts' days in ``first``..``last`` that are missing from
    the freshness table or expired at ``as_of`` (all of them with
    ``force``), and record their new expiry. Returns one row per day of the
    range: ``data, refreshed, closed, expires_at``. ``as_of`` must carry a
    time zone. The stale days' inputs are read from a window of events around
    them; without stale days nothing is computed."""
    if first > last:
        raise ValueError(f"first day {first} is after last day {last}")
    days = _days(first, last)
    as_of_col = instant(as_of, "as_of")
    fresh_path = posixpath.join(out_dir, FRESHNESS_TABLE)
    freshness = read_or_empty(
        spark, fresh_path, "data date, computed_at timestamp, expires_at timestamp"
    ).where(F.col("data").isin(days))
    spine = spark.createDataFrame([(d,) for d in days], "data date")
    status = spine.join(freshness, "data", "left").select(
        "data",
        (F.lit(force) | F.col("expires_at").isNull() | (as_of_col > F.col("expires_at"))).alias("refreshed"),
        "computed_at",
        "expires_at",
    )
    # The range's status is small (one row per day) and must be fixed before
    # the freshness table it was read from is rewritten.
    status = spark.createDataFrame(status.collect(), status.schema)
    stale = sorted(r["data"] for r in status.where("refreshed").select("data").collect())
    if stale:
        data = period_data(spark, source_dir, Period(stale[0], stale[-1]), tz, ShopData.SHARED, LOOKBACK_DAYS)
        with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
            futures = [pool.submit(write_mart, df, out_dir, mart, stale) for mart, df in data.marts().items()]
            for future in futures:
                future.result()
        data.release()
    today = local_date(as_of_col, tz)
    closed = F.col("data") < today
    ttl = F.when(closed, F.lit(TTL_CLOSED_SECONDS)).otherwise(F.lit(TTL_OPEN_SECONDS))
    updated = (
        status.where("refreshed")
        .select(
            "data",
            as_of_col.alias("computed_at"),
            F.timestamp_micros(F.unix_micros(as_of_col) + ttl.cast("bigint") * F.lit(1_000_000)).alias("expires_at"),
        )
    )
    if stale:
        updated = updated.persist(StorageLevel.MEMORY_AND_DISK)
        write_partitioned(updated, fresh_path, "data")
        updated.unpersist()
    stored = spark.read.parquet(fresh_path).where(F.col("data").isin(days))
    return stored.join(status.select("data", "refreshed"), "data").select(
        "data", "refreshed", closed.alias("closed"), "computed_at", "expires_at"
    )


def incremental_mart_refresh_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the shared-folder marts of ``source_dir`` over every day with
    data, as of the latest arrival in the sources."""
    out_dir = shared_path(spark, "refresh", source_key(source_dir))
    data = ShopData(spark, source_dir)
    found = data_day_range(data)
    if found is None:
        return spark.createDataFrame(
            [], "data date, refreshed boolean, closed boolean, computed_at timestamp, expires_at timestamp"
        )
    return incremental_refresh(spark, source_dir, out_dir, found[0], found[1], _latest_arrival(data))
