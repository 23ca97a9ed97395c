"""What the steps over storefront events move and hold, on made-up tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from vitrine.operators.sessions import event_segments
from vitrine.plans import pipeline
from vitrine.plans.pipeline import ShopData
from vitrine.sources import RAW_SCHEMAS
from vitrine.sources.columns import DATE, LONG, columns
from vitrine.sources.storage import once_by_day, path_exists
from vitrine.streaming import jobs as sj
from vitrine.streaming.merge import replace_partitions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_input_splits_of_events_are_not_combined_in_memory(spark, sf_small):
    plan = _plan(ShopData(spark, sf_small).journey_events)
    assert "Sort [" in plan[:plan.index("Exchange")]
    assert "Sort [" not in plan[plan.index("Exchange"):]
    assert "Aggregate" not in plan


def test_events_are_sorted_once_for_repeats_and_segments(spark, work_dir):
    # Made-up events: the second is delivered three times.
    at = dt.datetime(2024, 3, 5, 10, tzinfo=dt.timezone.utc)
    rows = [(n, at + dt.timedelta(minutes=n), "a", "add_to_cart" if n == 2 else "page_view") for n in (1, 2, 2, 2, 3)]
    raw = spark.createDataFrame(rows, "event_id long, event_ts timestamp, visitor_id string, event_type string")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS["store_events"] if f.name not in raw.columns]
    raw.select("*", *missing).write.parquet(os.path.join(work_dir, "store_events.parquet"))
    events = ShopData(spark, work_dir).journey_events
    assert _plan(events).count("Sort [") == 1
    found = events.orderBy("event_id").select("event_id", "gap_us", "segment.n_events", "segment.cart").collect()
    assert [tuple(r) for r in found] == [(1, None, 3, 1), (2, 60_000_000, None, None), (3, 60_000_000, None, None)]


def test_tasks_hold_few_events_however_few_partitions_are_set(spark, sf_small, monkeypatch):
    monkeypatch.setattr(pipeline, "EVENTS_PER_TASK", 100)
    stored = spark.read.parquet(os.path.join(sf_small, "store_events.parquet")).count()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert stored // 100 > int(before)
    data = ShopData(spark, sf_small)
    assert data.journey_events.rdd.getNumPartitions() == stored // 100 + 1
    seen = []
    monkeypatch.setattr(pipeline.Scratch, "table", lambda _, df: seen.append(spark.conf.get("spark.sql.shuffle.partitions")) or df)
    data.materialize("journey_events", "sessions")
    assert seen == [str(stored // 100 + 1)] * 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_segments_noted_on_events_need_no_further_shuffle(spark, sf_small):
    events = ShopData(spark, sf_small).journey_events
    noted = event_segments(events)
    assert _plan(noted).count("Exchange") == 1
    grouped = event_segments(events.drop("bucket", "gap_us", "last_us", "segment")).select(*noted.columns)
    assert noted.count() == grouped.count() > 0
    assert noted.exceptAll(grouped).isEmpty()


def test_later_runs_take_only_new_events_from_files_already_read(spark, sf_small, work_dir, monkeypatch):
    since = dt.datetime(2024, 3, 10, 12, tzinfo=dt.timezone.utc)
    taken = []
    ingest_batch = sj.ingest_events_batch

    def counted(batch, *args):
        taken.append(batch.count())
        return ingest_batch(batch, *args)

    monkeypatch.setattr(sj, "ingest_events_batch", counted)
    sj.stream_session_changes(spark, sf_small, work_dir, since)
    assert len(taken) == 2
    assert sum(taken) == spark.read.parquet(os.path.join(sf_small, "store_events.parquet")).count()


def test_repeated_rows_are_removed_and_spread_by_day_in_one_shuffle(spark):
    rows = spark.range(3000).select(
        (F.col("id") % 1000).alias("key"), F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 10).cast("int")).alias("day")
    )
    once = once_by_day(rows, "key", "day")
    assert _plan(once).count("Exchange") == 1
    assert once.count() == 1000 == once.select("key").distinct().count()


def test_accepted_events_are_read_back_from_where_they_are_stored(spark, sf_small, work_dir):
    tables = sj.StreamTables(work_dir)
    fresh = sj.ingest_events_batch(spark.read.parquet(os.path.join(sf_small, "store_events.parquet")), tables, epoch=0)
    assert fresh.inputFiles() and all(tables.table("clean_events") in name for name in fresh.inputFiles())
    assert fresh.count() == ShopData(spark, sf_small).clean_events.count()


def test_days_new_to_a_table_are_written_once(spark, work_dir):
    path, first, second = os.path.join(work_dir, "t"), dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    schema = columns(n=LONG, day=DATE)
    replace_partitions(spark.createDataFrame([(1, first)], schema), path, "day", [first])
    replace_partitions(spark.createDataFrame([(2, second)], schema), path, "day", [second])
    assert not path_exists(spark, f"{path}_staged/rows")
    replace_partitions(spark.createDataFrame([(3, first)], schema), path, "day", [first, second])
    assert [tuple(r) for r in spark.read.schema(schema).parquet(path).collect()] == [(3, first)]


def test_session_stream_notes_segments_in_the_pass_that_stores_events(spark, sf_small, work_dir):
    raw = spark.read.parquet(os.path.join(sf_small, "store_events.parquet"))
    noted = sj.ingest_events_batch(raw.unionByName(raw), sj.StreamTables(work_dir), epoch=0, segments=True)
    assert "page_url" not in noted.columns
    found = event_segments(noted)
    assert "Exchange" not in _plan(found)
    expected = event_segments(ShopData(spark, sf_small).clean_events).select(*found.columns)
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected).isEmpty()


def test_segments_noted_in_two_attempts_are_merged(spark, work_dir):
    # Made-up events of one visitor and bucket. The first attempt of a batch
    # stored only some of them.
    at = dt.datetime(2024, 3, 5, 10, tzinfo=dt.timezone.utc)
    some = spark.createDataFrame([(n, at + dt.timedelta(minutes=n), at, "a", "page_view") for n in (1, 2, 3, 4)],
                                 "event_id long, event_ts timestamp, received_ts timestamp, visitor_id string, event_type string")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS["store_events"] if f.name not in some.columns]
    batch, tables = some.select("*", *missing), sj.StreamTables(work_dir)
    sj.ingest_events_batch(batch.where("event_id IN (2, 4)"), tables, epoch=1, segments=True)
    sj.merge_segments_batch(sj.ingest_events_batch(batch, tables, epoch=1, segments=True), tables, epoch=1)
    stored = spark.read.parquet(tables.table("segments")).select("first_event.event_id", "n_events").collect()
    assert [tuple(r) for r in stored] == [(1, 4)]
