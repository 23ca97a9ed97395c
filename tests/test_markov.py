"""Markov attribution against plain Python: a chain worked out by hand, and the
stored shop's journeys followed one by one."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vitrine.operators import markov
from vitrine.plans import jobs
from vitrine.plans.pipeline import ShopData

WEEK = 7 * 86_400_000_000


def _as_steps(journeys):
    """Steps of ``(channels, ends in an order)`` journeys."""
    steps = Counter()
    for channels, order in journeys:
        ends = [("start", None, None), *[(None, *c) for c in channels], ("order" if order else "no order", None, None)]
        steps.update(zip(ends, ends[1:]))
    return steps


def test_removal_effects_of_a_small_chain():
    a, b, c = ("a", "x"), ("b", "x"), (None, None)
    steps = _as_steps([([a, b], True), ([a], False), ([b], True), ([c], False)])
    found = markov.removal_effects([(*s, *t, n) for (s, t), n in steps.items()])
    # From the start half go to a, of which half reach b, from where all order.
    # With a quarter straight to b, half of all journeys order.
    assert found == pytest.approx({a: 0.5, b: 1.0, c: 0.0})
    assert markov.removal_effects([]) == {}


def _reached(steps, without=None):
    """Probability of an order from the start, by walking on until almost
    nobody is left."""
    leaving = Counter()
    for (source, _), n in steps.items():
        leaving[source] += n
    at, orders = {("start", None, None): 1.0}, 0.0
    for _ in range(2000):
        after = Counter()
        for (source, target), n in steps.items():
            if source in at and target != without:
                after[target] += at[source] * n / leaving[source]
        orders += after.pop(("order", None, None), 0.0)
        after.pop(("no order", None, None), None)
        at = after
    return orders


@pytest.mark.parametrize("stretch", [1024, 3])
def test_credit_equals_that_of_journeys_followed_one_by_one(spark, sf_odd, monkeypatch, stretch):
    monkeypatch.setattr(markov, "STRETCH", stretch)
    first, last = dt.date(2024, 3, 1), dt.date(2024, 3, 31)
    data = ShopData(spark, sf_odd)
    lookup = {(r["_src"], r["_med"]): (r["canal"], r["tipo"]) for r in markov.channel_lookup(data.raw.channel_map).collect()}
    touches = defaultdict(list)
    local = F.from_utc_timestamp("event_ts", data.tz).cast("date")
    for r in data.journey_events.where("utm_source is not null").select(
        "visitor_id", F.unix_micros("event_ts").alias("us"), "event_id", "utm_source", "utm_medium", local.alias("day")
    ).collect():
        touches[r["visitor_id"]].append(
            (r["us"], r["event_id"], lookup.get((r["utm_source"], r["utm_medium"]), (None, None)), r["day"])
        )
    orders = data.valid_orders.join(data.order_visitors, "order_id", "left").select(
        "visitor_id", F.unix_micros("created_ts").alias("us"), "amount", "local_date"
    ).collect()
    journeys, held, untouched, amount = [], set(), [], 0.0
    for order in orders:
        before = sorted(t for t in touches.get(order["visitor_id"], []) if order["us"] - WEEK <= t[0] <= order["us"])
        held |= {t[1] for t in before}
        if first <= order["local_date"] <= last:
            if before:
                journeys.append(([t[2] for t in before], True))
                amount += order["amount"]
            else:
                untouched.append(order["amount"])
    with_order = len(journeys)
    for visits in touches.values():
        path, previous = [], None
        for us, event, where, day in sorted(visits):
            if event in held or not first <= day <= last:
                continue
            if path and us - previous > WEEK:
                journeys.append((path, False))
                path = []
            path, previous = [*path, where], us
        if path:
            journeys.append((path, False))
    steps = _as_steps(journeys)
    total = _reached(steps)
    effects = {c: 1 - _reached(steps, (None, *c)) / total for c in {c for path, _ in journeys for c in path}}
    share = sum(effects.values())
    want = {c: (e, with_order * e / share, amount * e / share) for c, e in effects.items()}
    found = {(r["canal"], r["tipo"]): (r["remocao"], r["pedidos"], r["vendas"]) for r in jobs.markov_attribution(spark, sf_odd).collect()}
    assert found.pop(("Unattributed", "none"), (None, 0, 0.0)) == pytest.approx((None, len(untouched), sum(untouched)))
    assert found.keys() == want.keys() and with_order
    for c, values in want.items():
        assert found[c] == pytest.approx(values, rel=1e-6, abs=1e-6), c
