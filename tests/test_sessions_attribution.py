"""Sessionisation and last-click attribution against brute-force Python
versions, on small invented event streams with the boundary cases: a gap of
exactly 30 minutes, sessions crossing midnight and hour buckets, ties in
time, a touch exactly at the order time and exactly seven days before it,
and one visitor holding most of the events."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from vitrine.operators import attribution, sessions
from vitrine.sources import RAW_SCHEMAS
from vitrine.sources.schemas import CLEAN_EVENTS_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, 2, 50, tzinfo=UTC)  # 23:50 local on 29 February


def _clean_rows(events):
    """events: (event_id, ts, visitor, type, utm_source, utm_medium, order_id)."""
    rows = []
    for eid, ts, vis, typ, src, med, oid in events:
        rows.append((eid, ts, ts, None, None, vis, None, typ, oid, None, src, med, None, None, "u", "m",
                     "Mozilla"))
    return rows


def _events_df(spark, events):
    df = spark.createDataFrame(_clean_rows(events), CLEAN_EVENTS_SCHEMA)
    return df.withColumn("local_date", F.to_date("event_ts")).withColumn("local_hour", F.hour("event_ts"))


def _channel_map(spark):
    return spark.createDataFrame(
        [("google", "cpc", "Google", "search"), ("insta", "social", "Instagram", "social")],
        RAW_SCHEMAS["channel_map"],
    )


def _brute_sessions(events, gap=dt.timedelta(minutes=30)):
    out = []
    by_visitor = {}
    for e in events:
        by_visitor.setdefault(e[2], []).append(e)
    for vis, evs in by_visitor.items():
        evs.sort(key=lambda e: (e[1], e[0]))
        current = None
        for e in evs:
            if current is None or e[1] - current["end"] > gap:
                current = {"visitor": vis, "start": e[1], "end": e[1], "n": 0, "first": e, "types": set()}
                out.append(current)
            current["end"] = e[1]
            current["n"] += 1
            current["types"].add(e[3])
    return {(s["visitor"], s["start"]): (s["end"], s["n"], "add_to_cart" in s["types"],
                                         "checkout_completed" in s["types"], s["first"][4], s["first"][5])
            for s in out}


def _random_events(seed, n=600):
    rnd = random.Random(seed)
    events = []
    t = {v: T0 for v in ("kiosk", "a", "b", "c")}
    for i in range(n):
        vis = "kiosk" if rnd.random() < 0.6 else rnd.choice("abc")
        step = rnd.choice([0, 1, 5, 29, 30, 30, 31, 45, 120, 24 * 60]) * 60
        if rnd.random() < 0.2:
            step += rnd.choice([0, 1])
        t[vis] = t[vis] + dt.timedelta(seconds=step)
        typ = rnd.choice(["page_view", "add_to_cart", "checkout_completed", "search"])
        src, med = rnd.choice([(None, None), ("google", "cpc"), ("insta", "social"), ("bing", "cpc")])
        events.append((1000 + i, t[vis], vis, typ, src, med, None))
    # Ties in time: same instant, order decided by event_id.
    events.append((5, T0, "a", "page_view", "insta", "social", None))
    events.append((4, T0, "a", "page_view", "google", "cpc", None))
    return events


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sessions_match_brute_force(spark, seed):
    events = _random_events(seed)
    got = sessions.sessionize(_events_df(spark, events), _channel_map(spark), tz="UTC").collect()
    expected = _brute_sessions(events)
    assert len(got) == len(expected)
    for r in got:
        key = (r["visitor_id"], r["session_start"].replace(tzinfo=UTC) if r["session_start"].tzinfo is None
               else r["session_start"])
        exp = expected[(r["visitor_id"], _as_utc(r["session_start"]))]
        assert (_as_utc(r["session_end"]), r["n_events"], r["has_cart"], r["has_order"], r["utm_source"],
                r["utm_medium"]) == exp, key


def _as_utc(ts):
    # Rows come back as naive datetimes in the session time zone (UTC here).
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


def test_gap_of_exactly_thirty_minutes_continues(spark):
    events = [
        (1, T0, "v", "page_view", None, None, None),
        (2, T0 + dt.timedelta(minutes=30), "v", "page_view", None, None, None),
        (3, T0 + dt.timedelta(minutes=60, microseconds=1), "v", "page_view", None, None, None),
    ]
    got = sessions.sessionize(_events_df(spark, events), _channel_map(spark)).collect()
    assert sorted(r["n_events"] for r in got) == [1, 2]


def test_session_crossing_midnight_counts_on_start_day(spark):
    events = [
        (1, T0, "v", "page_view", None, None, None),
        (2, T0 + dt.timedelta(minutes=20), "v", "page_view", None, None, None),
    ]
    got = sessions.sessionize(_events_df(spark, events), _channel_map(spark)).collect()
    assert len(got) == 1 and got[0]["local_date"] == dt.date(2024, 2, 29)


def _brute_attribution(orders, events, lookback=dt.timedelta(days=7)):
    out = {}
    for oid, created, visitor in orders:
        best = None
        for e in events:
            if e[2] == visitor and e[4] is not None and created - lookback <= e[1] <= created:
                if best is None or (e[1], e[0]) > (best[1], best[0]):
                    best = e
        out[oid] = None if best is None else (best[4], best[5])
    return out


@pytest.mark.parametrize("seed", [4, 5])
def test_latest_touch_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    events = _random_events(seed, 400)
    span = max(e[1] for e in events) - T0
    orders = []
    for i in range(60):
        vis = rnd.choice(["kiosk", "a", "b", "c", "nobody"])
        created = T0 + dt.timedelta(seconds=rnd.randint(0, int(span.total_seconds()) + 8 * 86400))
        orders.append((i, created, vis))
    # A touch exactly at the order time and one exactly seven days before.
    touch_at = events[10]
    orders.append((100, touch_at[1], touch_at[2]))
    orders.append((101, touch_at[1] + dt.timedelta(days=7), touch_at[2]))
    orders.append((102, touch_at[1] + dt.timedelta(days=7, microseconds=1), touch_at[2]))
    orders_df = spark.createDataFrame(orders, "order_id BIGINT, created_ts TIMESTAMP, visitor_id STRING").select(
        "order_id", "visitor_id", F.unix_micros("created_ts").alias("us"))
    touches = _events_df(spark, events).where(F.col("utm_source").isNotNull()).select(
        "visitor_id", F.unix_micros("event_ts").alias("us"), "event_id", "utm_source", "utm_medium")
    found = attribution.latest_touches(orders_df, touches).collect()
    lookback_us = 7 * 86_400_000_000
    got = {}
    for r in found:
        t = r["touch"]
        ok = t is not None and t["t_us"] >= r["us"] - lookback_us
        got[r["order_id"]] = (t["t_src"], t["t_med"]) if ok else None
    assert got == _brute_attribution(orders, events)
