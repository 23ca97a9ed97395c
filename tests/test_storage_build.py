"""Stored tables: declared-schema reads, partition replacement, the mart
build with resume, and the incremental refresh."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vitrine.operators.quality import SessionConsistencyError
from vitrine.plans import build, jobs, pipeline
from vitrine.plans.pipeline import ShopData
from vitrine.plans.stored import newest_version, replace_table
from vitrine.sources import MART_NAMES, RAW_SCHEMAS, MissingColumnError, RawTables
from vitrine.sources.storage import SchemaMismatchError, conform, read_or_empty, write_partitioned

D = dt.date


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_missing_declared_column_fails(spark, work_dir):
    path = os.path.join(work_dir, "channel_map.parquet")
    pq.write_table(pa.table({"utm_source": ["a"], "utm_medium": ["b"], "canal": ["c"]}), path)
    with pytest.raises(MissingColumnError):
        RawTables(spark, work_dir).channel_map


def test_extra_stored_columns_are_ignored(spark, work_dir):
    path = os.path.join(work_dir, "channel_map.parquet")
    pq.write_table(pa.table({"utm_source": ["a"], "utm_medium": ["b"], "canal": ["c"], "tipo": ["d"],
                             "extra": [1]}), path)
    assert RawTables(spark, work_dir).channel_map.columns == ["utm_source", "utm_medium", "canal", "tipo"]


def test_conform_rejects_wrong_type(spark):
    df = spark.createDataFrame([(D(2024, 1, 1), "x")], "data DATE, hora STRING")
    with pytest.raises(SchemaMismatchError):
        conform(df, build.MART_SCHEMAS["hourly_orders"], "hourly_orders")


def test_replacing_days_empties_days_without_rows(spark, work_dir):
    path = os.path.join(work_dir, "t")
    first = spark.createDataFrame([(D(2024, 1, 1), 1), (D(2024, 1, 2), 2), (D(2024, 1, 3), 3)], "data DATE, v INT")
    write_partitioned(first, path)
    second = spark.createDataFrame([(D(2024, 1, 1), 10)], "data DATE, v INT")
    write_partitioned(second, path, replace_days=[D(2024, 1, 1), D(2024, 1, 2)])
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("data", "v").collect())
    assert got == [(D(2024, 1, 1), 10), (D(2024, 1, 3), 3)]


def test_build_daily_marts_writes_each_mart_and_resumes(spark, sf_small, work_dir):
    first, last = D(2024, 2, 1), D(2024, 3, 31)
    summary = build.build_daily_marts(spark, sf_small, work_dir, first, last)
    counts = {(r["mart"], r["data"]): r["n_rows"] for r in summary.collect()}
    data = ShopData(spark, sf_small)
    for mart, df in data.marts().items():
        expected = sorted(tuple(r) for r in df.where(F.col("data").between(first, last)).collect())
        stored = build.read_mart(spark, work_dir, mart)
        got = sorted(tuple(r) for r in stored.select(*df.columns).collect())
        assert got == expected, mart
        for day in {r[0] for r in expected}:
            assert counts[(mart, day)] == sum(1 for r in expected if r[0] == day)
    # A rerun finds every mart done and changes nothing.
    again = {(r["mart"], r["data"]): r["n_rows"] for r in
             build.build_daily_marts(spark, sf_small, work_dir, first, last).collect()}
    assert again == counts
    assert set(m for m, _ in counts) <= set(MART_NAMES)


def test_incremental_refresh_recomputes_only_stale_days(spark, sf_small, work_dir):
    first, last = D(2024, 3, 1), D(2024, 3, 10)
    as_of = dt.datetime(2024, 3, 8, 15, 0, tzinfo=dt.timezone.utc)
    run1 = {r["data"]: r for r in build.incremental_refresh(spark, sf_small, work_dir, first, last, as_of).collect()}
    assert all(r["refreshed"] for r in run1.values())
    assert run1[D(2024, 3, 1)]["closed"] and not run1[D(2024, 3, 9)]["closed"]
    run2 = build.incremental_refresh(spark, sf_small, work_dir, first, last, as_of + dt.timedelta(minutes=1))
    assert not any(r["refreshed"] for r in run2.collect())
    # Ten minutes later only open days (five-minute lifetime) have expired.
    run3 = {r["data"]: r["refreshed"] for r in build.incremental_refresh(
        spark, sf_small, work_dir, first, last, as_of + dt.timedelta(minutes=10)).collect()}
    assert run3 == {d: d >= D(2024, 3, 8) for d in run3}
    run4 = build.incremental_refresh(spark, sf_small, work_dir, first, last, as_of, force=True)
    assert all(r["refreshed"] for r in run4.collect())
    data = ShopData(spark, sf_small)
    expected = sorted(tuple(r) for r in data.revenue.where(F.col("data").between(first, last)).collect())
    stored = build.read_mart(spark, work_dir, "revenue")
    assert sorted(tuple(r) for r in stored.select(*data.revenue.columns).collect()) == expected


def test_refresh_of_a_few_days_equals_full_history_marts(spark, sf_small, work_dir):
    # The refresh reads only a window of events around the stale days; every
    # mart's rows on those days must equal the marts built from all history.
    first, last = D(2024, 3, 8), D(2024, 3, 10)
    as_of = dt.datetime(2024, 3, 12, 12, 0, tzinfo=dt.timezone.utc)
    build.incremental_refresh(spark, sf_small, work_dir, first, last, as_of).collect()
    full = ShopData(spark, sf_small).marts()
    for mart, expected in full.items():
        stored = build.read_mart(spark, work_dir, mart).where(F.col("data").between(first, last))
        want = expected.where(F.col("data").between(first, last)).select(*stored.columns)
        assert _rows(stored) == _rows(want), mart


def test_refresh_widens_the_event_window_for_a_session_crossing_it(spark, sf_small, work_dir, monkeypatch):
    # A made-up visitor active every 20 minutes from 2024-03-09 00:00 UTC
    # (21:00 of 2024-03-08 local) for five days: one session that starts on
    # the stale day and runs past the first windows' end.
    import shutil

    src = os.path.join(work_dir, "src")
    os.makedirs(src)
    for name in os.listdir(sf_small):
        if name.endswith(".parquet") and name != "store_events.parquet":
            shutil.copy(os.path.join(sf_small, name), os.path.join(src, name))
    events = pq.read_table(os.path.join(sf_small, "store_events.parquet"))
    start = dt.datetime(2024, 3, 9, 0, 0)
    made_up = [
        {
            "event_id": 9_000_000_000 + i,
            "event_ts": start + dt.timedelta(minutes=20 * i),
            "received_ts": start + dt.timedelta(minutes=20 * i),
            "visitor_id": "always-on",
            "event_type": "page_view",
            "page_url": "/",
            "user_agent": "Mozilla/5.0",
        }
        for i in range(5 * 72)
    ]
    extra = pa.Table.from_pylist(made_up, schema=events.schema)
    pq.write_table(pa.concat_tables([events, extra]), os.path.join(src, "store_events.parquet"))

    windows = []
    real = pipeline.ShopData

    class Recording(real):
        def __init__(self, *args, **kwargs):
            windows.append(kwargs.get("event_window"))
            super().__init__(*args, **kwargs)

    monkeypatch.setattr(pipeline, "ShopData", Recording)
    day = D(2024, 3, 8)
    out = os.path.join(work_dir, "marts")
    build.incremental_refresh(spark, src, out, day, day, dt.datetime(2024, 3, 20, 12, 0, tzinfo=dt.timezone.utc)).collect()
    assert len(windows) > 1, "the first window should have been widened"
    full = real(spark, src).marts()
    for mart in ("funnel", "channels"):
        stored = build.read_mart(spark, out, mart).where(F.col("data") == day)
        want = full[mart].where(F.col("data") == day).select(*stored.columns)
        assert _rows(stored) == _rows(want), mart
    sessions = real(spark, src).sessions.where("visitor_id = 'always-on'").collect()
    assert len(sessions) == 1 and sessions[0]["n_events"] == 5 * 72


def _linked_tables(source_dir, target):
    """A new folder with links to the tables of ``source_dir``."""
    os.makedirs(target)
    for name in os.listdir(source_dir):
        os.symlink(os.path.join(source_dir, name), os.path.join(target, name))
    return target


def test_mart_build_follows_changed_sources_and_repairs_damaged_marts(spark, sf_small, work_dir):
    source, out = _linked_tables(sf_small, os.path.join(work_dir, "source")), os.path.join(work_dir, "marts")
    first, last = D(2024, 3, 1), D(2024, 3, 3)
    build.build_daily_marts(spark, source, out, first, last).collect()
    before = build.read_mart(spark, out, "ad_spend").agg(F.sum("investimento")).first()[0]

    loads = spark.read.parquet(os.path.join(sf_small, "ad_spend_loads.parquet"))
    os.unlink(os.path.join(source, "ad_spend_loads.parquet"))
    loads.withColumn("spend", F.col("spend") * 10).write.parquet(os.path.join(source, "ad_spend_loads.parquet"))
    build.build_daily_marts(spark, source, out, first, last).collect()
    after = build.read_mart(spark, out, "ad_spend").agg(F.sum("investimento")).first()[0]
    assert after == pytest.approx(10 * before)

    # Another time zone moves sessions to other days.
    sessions = build.read_mart(spark, out, "funnel").agg(F.sum("sessoes")).first()[0]
    build.build_daily_marts(spark, source, out, first, last, tz="Asia/Tokyo").collect()
    assert build.read_mart(spark, out, "funnel").agg(F.sum("sessoes")).first()[0] != sessions
    build.build_daily_marts(spark, source, out, first, last, resume=False).collect()

    # A funnel made inconsistent for the test: the next run notices, and the
    # one after it mends the mart.
    funnel = build.read_mart(spark, out, "funnel").checkpoint()
    broken = funnel.withColumn("sessoes", F.col("sessoes") + 1)
    build.write_partitioned(broken, build.mart_path(out, "funnel"), "data")
    with pytest.raises(SessionConsistencyError):
        build.build_daily_marts(spark, source, out, first, last)
    build.build_daily_marts(spark, source, out, first, last).collect()
    assert build.read_mart(spark, out, "funnel").agg(F.sum("sessoes")).first()[0] == sessions


def test_results_of_stored_jobs_outlive_the_next_run(spark, sf_small):
    for job in (jobs.dedup_ad_spend, jobs.upsert_current_orders, jobs.management_report_json, jobs.ingest_store_events):
        before = job(spark, sf_small)
        rows = _rows(before)
        assert _rows(job(spark, sf_small)) == rows == _rows(before), job.__name__


def test_a_stopped_write_leaves_the_table_as_it_was(spark, work_dir):
    path, schema = os.path.join(work_dir, "t"), StructType([StructField("v", LongType())])
    replace_table(spark.range(3).toDF("v"), path, schema)
    complete = newest_version(spark, path)
    fails = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).cast("long").alias("v"))
    with pytest.raises(Exception, match="stopped"):
        replace_table(fails, path, schema)
    assert newest_version(spark, path) == complete
    assert spark.read.parquet(complete).count() == 3


def test_rejected_events_are_stored_with_their_reason(spark, work_dir):
    at, page = dt.datetime(2024, 3, 1, 12), "page_view"
    # Events made up for the test: two good ones, one of them delivered twice.
    rows = [(1, at, "a", page), (1, at, "a", page), (2, at, " ", " Page_View"), (3, None, "a", page), (4, at, "", page), (5, at, "a", "x")]
    names = ["event_id", "event_ts", "visitor_id", "event_type"]
    events = spark.createDataFrame(rows, "event_id long, event_ts timestamp, visitor_id string, event_type string")
    for field in RAW_SCHEMAS["store_events"]:
        if field.name not in names:
            events = events.withColumn(field.name, F.lit(at if field.name == "received_ts" else None).cast(field.dataType))
    events.write.parquet(os.path.join(work_dir, "store_events.parquet"))
    assert sorted(r["event_id"] for r in jobs.ingest_store_events(spark, work_dir).collect()) == [1, 2]
    rejected = jobs.stored_events(spark, work_dir, accepted=False).select("event_id", "reject_reason", "received_date").collect()
    day = D(2024, 3, 1)
    assert sorted(map(tuple, rejected)) == [
        (3, "null_event_ts", day), (4, "missing_visitor_id", day), (5, "unknown_event_type", day)
    ]


def test_refresh_refuses_a_time_without_a_zone(spark, sf_small, work_dir):
    with pytest.raises(ValueError, match="timezone"):
        build.incremental_refresh(spark, sf_small, work_dir, D(2024, 3, 1), D(2024, 3, 1), dt.datetime(2024, 3, 8))


def test_only_a_missing_path_counts_as_an_empty_table(spark, work_dir):
    assert read_or_empty(spark, os.path.join(work_dir, "nothing"), "n long").count() == 0
    broken = os.path.join(work_dir, "broken")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as f:
        f.write("deliberately no Parquet file, for the test")
    with pytest.raises(Exception, match="part-0"):
        read_or_empty(spark, broken, "n long").collect()
