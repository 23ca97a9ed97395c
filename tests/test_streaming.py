"""Streaming jobs fed the raw rows in arrival order as many small files,
stopped half way and restarted: the final tables equal the batch jobs over
the whole table, with no row lost or repeated."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from vitrine.plans import jobs
from vitrine.plans.pipeline import ShopData
from vitrine.sources.columns import DATE, LONG, columns
from vitrine.streaming import jobs as sj
from vitrine.streaming import merge


def _split_into_files(src_file: str, dest_dir: str, n_files: int, order_by: str | None) -> list[str]:
    table = pq.read_table(src_file)
    if order_by:
        table = table.take(pc.sort_indices(table, sort_keys=[(order_by, "ascending")]))
    os.makedirs(dest_dir, exist_ok=True)
    size = -(-table.num_rows // n_files)
    paths = []
    for i in range(n_files):
        path = os.path.join(dest_dir, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _staged_source(sf_dir: str, work_dir: str, table: str, order_by: str | None, n_files: int = 6):
    """A source folder whose ``table`` is split into files in arrival order;
    the second half is held back in ``later`` until the test releases it."""
    src = os.path.join(work_dir, "src")
    os.makedirs(src)
    for name in ("channel_map.parquet", "product_catalog.parquet"):
        shutil.copy(os.path.join(sf_dir, name), os.path.join(src, name))
    held = os.path.join(work_dir, "held")
    paths = _split_into_files(os.path.join(sf_dir, f"{table}.parquet"), held, n_files, order_by)
    target = os.path.join(src, f"{table}.parquet")
    os.makedirs(target)
    for p in paths[: n_files // 2]:
        shutil.copy(p, target)
    return src, [(p, os.path.join(target, os.path.basename(p))) for p in paths[n_files // 2:]]


def _release(later):
    for src, dest in later:
        shutil.copy(src, dest)


def _rows(df, columns):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                   for r in df.select(*columns).collect())


@pytest.mark.parametrize(
    "table, order_by, run, batch_job",
    [
        ("store_events", "received_ts", sj.stream_ingest, jobs.ingest_store_events),
        ("store_events", "received_ts", sj.stream_sessionize, jobs.sessionize_events),
        ("shop_orders", None, sj.stream_upsert_orders, jobs.upsert_current_orders),
        ("shop_orders", None, sj.stream_revenue, None),
        ("ad_spend_loads", None, sj.stream_spend, jobs.dedup_ad_spend),
    ],
)
def test_stream_restarted_half_way_equals_batch(spark, sf_small, work_dir, table, order_by, run, batch_job):
    src, later = _staged_source(sf_small, work_dir, table, order_by)
    state = os.path.join(work_dir, "state")
    run(spark, src, state, max_files_per_trigger=1)
    _release(later)
    out = run(spark, src, state, max_files_per_trigger=1)
    if batch_job is None:
        expected = jobs.build_revenue_daily(spark, sf_small).select("data", "receita_total", "pedidos_aprovados")
    else:
        expected = batch_job(spark, sf_small)
    assert _rows(out, expected.columns) == _rows(expected, expected.columns)


def test_replayed_batch_changes_nothing(spark, sf_small, work_dir):
    # A micro-batch applied again after a failure (its commit not recorded)
    # must not add any event or order version twice.
    tables = sj.StreamTables(os.path.join(work_dir, "state"))
    raw = spark.read.parquet(os.path.join(sf_small, "store_events.parquet"))
    sj.ingest_events_batch(raw, tables)
    sj.ingest_events_batch(raw, tables)
    ids = [r[0] for r in spark.read.parquet(tables.table("clean_events")).select("event_id").collect()]
    assert len(ids) == len(set(ids)) == jobs.ingest_store_events(spark, sf_small).count()
    orders = spark.read.parquet(os.path.join(sf_small, "shop_orders.parquet"))
    sj.upsert_orders_batch(orders, tables)
    sj.upsert_orders_batch(orders, tables)
    current = spark.read.parquet(tables.table("current_orders"))
    expected = jobs.upsert_current_orders(spark, sf_small)
    assert _rows(current, expected.columns) == _rows(expected, expected.columns)


def _raw_event(event_id, ts, visitor, event_type="page_view", source=None, medium=None, received=None):
    import datetime as dt

    at = None if ts is None else dt.datetime.fromisoformat(ts)
    arrived = dt.datetime.fromisoformat(received) if received else (at or dt.datetime(2024, 3, 10))
    return (event_id, at, arrived, visitor, None, event_type, None, None, source, medium, None,
            None, "/p", "mobile", "Mozilla/5.0")


def test_session_refresh_rederives_only_what_changed(spark, work_dir):
    # Made-up events (UTC). Local days are UTC-3, so 02:50 UTC is 23:50 of the
    # previous local day.
    from vitrine.operators import ingest, sessions
    from vitrine.sources import RAW_SCHEMAS

    raw_schema = RAW_SCHEMAS["store_events"]
    channel_map = spark.createDataFrame(
        [("google", "cpc", "Google", "search")], "utm_source string, utm_medium string, canal string, tipo string"
    )
    batches = [
        [
            _raw_event(1, "2024-03-05 10:00:00", "a", source="google", medium="cpc"),
            _raw_event(2, "2024-03-05 10:20:00", "a", "add_to_cart"),
            _raw_event(3, "2024-03-05 11:15:00", "a"),
            _raw_event(4, "2024-03-05 12:00:00", "b"),
            _raw_event(5, "2024-03-05 02:50:00", "c"),
            _raw_event(6, None, "c"),  # no event time: quarantined
        ] + [_raw_event(100 + i, f"2024-03-05 13:{i:02d}:00", "kiosk") for i in range(40)],
        [
            # Late: 25 minutes after event 2 and exactly one gap before
            # event 3, so sessions a/10:00 and a/11:15 become one.
            _raw_event(7, "2024-03-05 10:45:00", "a", "checkout_started", received="2024-03-05 12:00:00"),
            _raw_event(8, "2024-03-05 03:10:00", "c"),  # crosses local midnight
            _raw_event(4, "2024-03-05 12:00:00", "b"),  # repeated delivery
            _raw_event(200, "2024-03-05 13:45:00", "kiosk"),
        ],
        [
            _raw_event(9, "2024-03-01 09:00:00", "a", received="2024-03-06 09:00:00"),  # days late
            _raw_event(10, "2024-03-06 15:00:00", "d"),
        ],
    ]
    tables = sj.StreamTables(os.path.join(work_dir, "state"))
    day_files = {}
    seen = []
    for rows in batches:
        day_files = {
            name: sorted(os.listdir(os.path.join(tables.table("sessions_out"), name)))
            for name in (os.listdir(tables.table("sessions_out")) if seen else [])
            if name.startswith("local_date=")
        }
        seen.extend(rows)
        batch = spark.createDataFrame(rows, raw_schema)
        sj.merge_segments_batch(sj.ingest_events_batch(batch, tables), tables)
        sj.refresh_sessions(spark, tables, channel_map)
        stored = spark.read.parquet(tables.table("sessions_out"))
        expected = sessions.sessionize(
            ingest.clean_store_events(spark.createDataFrame(seen, raw_schema)), channel_map
        )
        assert _rows(stored, expected.columns) == _rows(expected, expected.columns)
    a_sessions = stored.where("visitor_id = 'a'").orderBy("session_start").collect()
    assert [r["n_events"] for r in a_sessions] == [1, 4]
    c_sessions = stored.where("visitor_id = 'c'").collect()
    assert len(c_sessions) == 1 and str(c_sessions[0]["local_date"]) == "2024-03-04"
    # The last batch only adds sessions on 2024-03-01 and 2024-03-06: the
    # other days, visitor a's later sessions included, keep their files.
    for name in ("local_date=2024-03-04", "local_date=2024-03-05"):
        assert sorted(os.listdir(os.path.join(tables.table("sessions_out"), name))) == day_files[name]
    # Nothing is left pending after a refresh.
    assert spark.read.schema(sj.PENDING_SESSIONS_SCHEMA).parquet(tables.table("pending_sessions")).count() == 0


def _two_staged_tables(sf_small, work_dir):
    """One source folder holding half of the events and orders, and what
    releases the rest."""
    events_src, later_events = _staged_source(sf_small, os.path.join(work_dir, "e"), "store_events", "received_ts")
    orders_src, later_orders = _staged_source(sf_small, os.path.join(work_dir, "o"), "shop_orders", None)
    src = os.path.join(work_dir, "src")
    os.makedirs(src)
    for folder in (events_src, orders_src):
        for name in os.listdir(folder):
            target = os.path.join(src, name)
            if not os.path.exists(target):
                os.symlink(os.path.join(folder, name), target)
    return src, later_events + later_orders


def test_funnel_stream_restarted_half_way_equals_batch(spark, sf_small, work_dir):
    src, later = _two_staged_tables(sf_small, work_dir)
    state = os.path.join(work_dir, "state")
    first = sj.stream_funnel(spark, src, state, max_files_per_trigger=2)
    assert first.count() > 0
    _release(later)
    out = sj.stream_funnel(spark, src, state, max_files_per_trigger=2)
    expected = jobs.build_funnel_daily(spark, sf_small)
    assert _rows(out, expected.columns) == _rows(expected, expected.columns)


def test_channel_stream_restarted_half_way_equals_batch(spark, sf_small, work_dir):
    src, later = _two_staged_tables(sf_small, work_dir)
    state = os.path.join(work_dir, "state")
    assert sj.stream_channels(spark, src, state, max_files_per_trigger=2).count() > 0
    _release(later)
    out = sj.stream_channels(spark, src, state, max_files_per_trigger=2)
    expected = jobs.reconcile_channel_sessions(spark, sf_small)
    assert _rows(out, expected.columns) == _rows(expected, expected.columns)

    # A refund, made up for the test, of a customer's first order: it leaves its
    # day, and the customer's next order may become the first.
    raw = pq.read_table(os.path.join(sf_small, "shop_orders.parquet")).to_pylist()
    order = ShopData(spark, sf_small).valid_orders.where("is_new").orderBy("order_id").first()["order_id"]
    refund = max((r for r in raw if r["order_id"] == order), key=lambda r: r["version_ts"]) | {
        "version_ts": dt.datetime(2024, 8, 1), "financial_status": "refunded"
    }
    schema = pq.read_schema(os.path.join(sf_small, "shop_orders.parquet"))
    pq.write_table(pa.Table.from_pylist([refund], schema=schema), os.path.join(src, "shop_orders.parquet", "refund.parquet"))
    table = sj.StreamTables(os.path.join(state, "channels")).table("channels")

    def files():
        paths = [os.path.join(folder, f) for folder, _, names in os.walk(table) for f in names if f.endswith(".parquet")]
        return {path: os.stat(path).st_mtime_ns for path in paths}

    before = files()
    out = sj.stream_channels(spark, src, state)
    expected = jobs.reconcile_channel_sessions(spark, src)
    assert _rows(out, expected.columns) == _rows(expected, expected.columns)
    kept = len(before.items() & files().items())
    assert len(before) - 3 <= kept < len(before)


def test_replayed_session_batch_counts_events_once(spark, work_dir):
    # Made-up events. Batch 1 stops after its clean events are appended and is
    # replayed twice: once to finish, once as if its commit were lost after
    # the segment merge. Every event must still count once in its session.
    from vitrine.operators import ingest, sessions
    from vitrine.sources import RAW_SCHEMAS

    raw_schema = RAW_SCHEMAS["store_events"]
    channel_map = spark.createDataFrame([], "utm_source string, utm_medium string, canal string, tipo string")
    first = [_raw_event(1, "2024-03-05 10:00:00", "a"), _raw_event(2, "2024-03-05 10:05:00", "b")]
    second = [
        _raw_event(3, "2024-03-05 10:10:00", "a"),  # same bucket as event 1
        _raw_event(4, "2024-03-05 10:20:00", "b", "add_to_cart"),
        _raw_event(5, "2024-03-05 18:00:00", "c"),
        _raw_event(3, "2024-03-05 10:10:00", "a"),  # repeated delivery
    ]
    tables = sj.StreamTables(os.path.join(work_dir, "state"))
    b0 = spark.createDataFrame(first, raw_schema)
    b1 = spark.createDataFrame(second, raw_schema)
    sj.merge_segments_batch(sj.ingest_events_batch(b0, tables, epoch=0), tables, epoch=0)
    sj.ingest_events_batch(b1, tables, epoch=1)
    for _ in range(2):
        sj.merge_segments_batch(sj.ingest_events_batch(b1, tables, epoch=1), tables, epoch=1)
    sj.refresh_sessions(spark, tables, channel_map)
    stored = spark.read.parquet(tables.table("sessions_out"))
    expected = sessions.sessionize(
        ingest.clean_store_events(spark.createDataFrame(first + second, raw_schema)), channel_map
    )
    assert _rows(stored, expected.columns) == _rows(expected, expected.columns)
    assert sorted(r["n_events"] for r in stored.collect()) == [1, 2, 2]


def test_session_changes_lead_from_the_first_run_to_all_sessions(spark, sf_small, work_dir):
    since = dt.datetime(2024, 3, 10, 12, tzinfo=dt.timezone.utc)
    found = sj.stream_session_changes(spark, sf_small, work_dir, since).collect()
    before = {tuple(r[:2]): tuple(r) for r in ShopData(spark, sf_small, as_of=since).sessions.collect()}
    after = {tuple(r[:2]): tuple(r) for r in ShopData(spark, sf_small).sessions.collect()}
    expected = set()
    for key in before.keys() | after.keys():
        old, new = before.get(key), after.get(key)
        if old != new:
            change = "added" if old is None else "removed" if new is None else "replaced"
            expected.add((change, *(new or old)))
    assert expected and before
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    # A run without new events keeps the last run's changes.
    again = sj.stream_session_changes(spark, sf_small, work_dir, since).collect()
    assert Counter(again) == Counter(found)


def test_an_event_delivered_long_after_it_was_received_is_not_lost(spark, sf_small, work_dir):
    source, later = _staged_source(sf_small, work_dir, "store_events", None, n_files=2)
    # In stored order, the second file also has events received before this.
    since = dt.datetime(2024, 3, 10, 12, tzinfo=dt.timezone.utc)
    sj.stream_session_changes(spark, source, os.path.join(work_dir, "stream"), since)
    _release(later)
    sj.stream_session_changes(spark, source, os.path.join(work_dir, "stream"), since)
    path = sj.StreamTables(os.path.join(work_dir, "stream")).table("sessions_out")
    expected = ShopData(spark, source).sessions
    assert _rows(spark.read.parquet(path), expected.columns) == _rows(expected, expected.columns)


def test_stop_between_deleting_and_moving_a_partition_loses_nothing(spark, work_dir, monkeypatch):
    path = os.path.join(work_dir, "table")
    schema = columns(k=LONG, v=LONG, data=DATE)
    day = dt.date(2024, 3, 1)

    def upsert(k, v):
        rows = spark.createDataFrame([(k, v, day)], schema)
        merge.merge_latest(rows, path, schema, ["k"], ["v"], "data")

    upsert(1, 1)
    whole_write = merge.write_partitioned

    def stopped(*_args, **_kwargs):
        os.rename(os.path.join(path, f"data={day}"), os.path.join(work_dir, "deleted"))
        raise RuntimeError("stopped")

    monkeypatch.setattr(merge, "write_partitioned", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        upsert(2, 2)
    monkeypatch.setattr(merge, "write_partitioned", whole_write)
    upsert(2, 2)
    stored = merge.stored_table(spark, path, schema, "data")
    assert sorted((r["k"], r["v"]) for r in stored.collect()) == [(1, 1), (2, 2)]
