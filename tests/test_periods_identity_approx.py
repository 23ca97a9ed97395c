"""Period validation, cross-device identities and the approximate
estimators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vitrine.operators import customers, identity, traffic
from vitrine.operators.period import classify_periods
from vitrine.plans import jobs
from vitrine.plans.pipeline import ShopData

UTC = dt.timezone.utc


def test_classify_periods_rules(spark):
    # 2024-03-05 02:00 UTC is still 4 March in Sao Paulo.
    as_of = dt.datetime(2024, 3, 5, 2, 0, tzinfo=UTC)
    cases = [
        (1, "2024-03-01", "2024-03-03", ("valid", 3, True, 3600)),
        (2, "2024-03-04", "2024-03-04", ("valid", 1, False, 300)),
        (3, "2024-01-01", "2025-02-04", ("valid", 401, False, 300)),
        (4, "2024-01-01", "2025-02-05", ("too_long", None, None, None)),
        (5, "2024-03-04", "2024-03-01", ("start_after_end", None, None, None)),
        (6, "2024-3-1", "2024-03-04", ("bad_date", None, None, None)),
        (7, None, "2024-03-04", ("bad_date", None, None, None)),
        (8, "2024-02-30", "2024-03-04", ("bad_date", None, None, None)),
        (9, "2024-03-01 ", "2024-03-04", ("bad_date", None, None, None)),
        (10, "2024-03-01\n", "2024-03-04", ("bad_date", None, None, None)),
        (11, "2023-02-29", "2023-03-01", ("bad_date", None, None, None)),
    ]
    df = spark.createDataFrame(
        [(i, as_of, s, e, None) for i, s, e, _ in cases],
        "request_id BIGINT, requested_ts TIMESTAMP, period_start STRING, period_end STRING, bust STRING",
    )
    got = {r["request_id"]: (r["status"], r["n_days"], r["closed"], r["ttl_seconds"])
           for r in classify_periods(df).collect()}
    assert got == {i: exp for i, _, _, exp in cases}


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v, c in edges:
        parent[find(("v", v))] = find(("c", c))
    groups = {}
    for v, c in edges:
        groups.setdefault(find(("v", v)), set()).update({("v", v), ("c", c)})
    out = {}
    for members in groups.values():
        custs = [m[1] for m in members if m[0] == "c"]
        visits = [m[1] for m in members if m[0] == "v"]
        for v in visits:
            out[v] = (min(custs), len(visits), len(custs))
    return out


def test_identity_components_match_union_find(spark):
    # A chain needing several hops, a shared kiosk joining customers, a
    # repeated edge and an isolated pair.
    edges = [("v1", 10), ("v2", 10), ("v2", 9), ("v3", 9), ("v3", 8), ("v4", 8), ("v4", 7), ("v5", 7),
             ("v5", 6), ("v6", 6), ("kiosk", 20), ("kiosk", 21), ("kiosk", 22), ("v7", 22), ("v7", 22),
             ("lone", 99)]
    events = spark.createDataFrame(edges, "visitor_id STRING, customer_id BIGINT")
    got = {r["visitor_id"]: (r["identity_id"], r["n_visitors"], r["n_customers"])
           for r in identity.visitor_identity_map(events).collect()}
    assert got == _components(edges)


def test_identity_on_real_events(spark, sf_small):
    clean = ShopData(spark, sf_small).clean_events
    edges = [(r[0], r[1]) for r in clean.where(F.col("customer_id").isNotNull())
             .select("visitor_id", "customer_id").distinct().collect()]
    got = {r["visitor_id"]: (r["identity_id"], r["n_visitors"], r["n_customers"])
           for r in identity.visitor_identity_map(clean).collect()}
    assert got == _components(edges)


def test_approx_daily_visitors_within_error(spark, sf_odd):
    data = ShopData(spark, sf_odd)
    exact = {r["data"]: r["visitantes"] for r in data.funnel.where("sessoes > 0").collect()}
    approx = {r["data"]: r["visitantes_approx"] for r in traffic.approx_daily_visitors(data.human_sessions).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(0.05 * n, 2 if n < 40 else 0), day


def test_order_value_quantiles_within_rank_error(spark, sf_odd):
    data = ShopData(spark, sf_odd)
    amounts = {}
    for r in data.valid_orders.select(F.date_format("local_date", "yyyy-MM").alias("m"), "amount").collect():
        amounts.setdefault(r["m"], []).append(r["amount"])
    for r in customers.approx_order_value_quantiles(data.valid_orders).collect():
        values = sorted(amounts[r["month"]])
        n = len(values)
        assert r["n_orders"] == n
        tolerance = max(1, 0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(rank - q * n) for rank in ranks) <= tolerance + 1, (r["month"], col)


def test_channel_roas_cpa_pairs_spend_with_attributed_revenue(spark, sf_odd):
    rows = jobs.channel_roas_cpa(spark, sf_odd).collect()
    assert rows, "spend families expected in the period"
    total_cost = jobs.cost_total(spark, sf_odd).collect()[0][0]
    assert abs(sum(r["custo"] for r in rows) - total_cost) < 1e-6
    for r in rows:
        if r["custo"]:
            assert r["roas"] == r["vendas"] / r["custo"]
        if r["pedidos"]:
            assert r["cpa"] == r["custo"] / r["pedidos"]


def test_channel_roas_cpa_daily_adds_up_to_the_period(spark, sf_odd):
    period_rows = {r["canal"]: r for r in jobs.channel_roas_cpa(spark, sf_odd).collect()}
    daily = jobs.channel_roas_cpa_daily(spark, sf_odd).collect()
    assert daily, "spend families expected per day"
    assert len({(r["data"], r["canal"]) for r in daily}) == len(daily)
    sums = {}
    for r in daily:
        acc = sums.setdefault(r["canal"], [0.0, 0, 0.0])
        acc[0] += r["custo"]
        acc[1] += r["pedidos"]
        acc[2] += r["vendas"]
        assert r["roas"] == (r["vendas"] / r["custo"] if r["custo"] else None)
        assert r["cpa"] == (r["custo"] / r["pedidos"] if r["pedidos"] else None)
    for canal, p in period_rows.items():
        custo, pedidos, vendas = sums[canal]
        assert abs(custo - (p["custo"] or 0.0)) < 1e-6, canal
        assert pedidos == p["pedidos"], canal
        assert abs(vendas - p["vendas"]) < 1e-6, canal
