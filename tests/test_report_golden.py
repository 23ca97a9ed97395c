"""Report operators on small hand-written marts with hand-worked results.

The marts hold the awkward cases on purpose: a day outside the period,
NULL measures, a NULL spend source, a source already named like a channel
label, hours 24 and NULL, case variants of attribution channels and ties.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from vitrine.operators import cost, kpis, marts, many_reports, report
from vitrine.operators.period import Period
from vitrine.sources import MART_SCHEMAS

D = dt.date
P = Period(D(2024, 3, 1), D(2024, 3, 4))


def _mart(spark, name, rows):
    return spark.createDataFrame(rows, MART_SCHEMAS[name])


@pytest.fixture(scope="module")
def golden(spark):
    m = {
        "funnel": _mart(spark, "funnel", [
            (D(2024, 2, 29), 999, 999, 999, 999, 999, 1.0, 1.0),
            (D(2024, 3, 1), 80, 100, 20, 10, 5, 0.05, 0.5),
            (D(2024, 3, 2), None, 50, 5, 0, None, None, None),
            (D(2024, 3, 4), 45, 50, 10, 4, 2, 0.04, 0.5),
        ]),
        "revenue": _mart(spark, "revenue", [
            (D(2024, 3, 1), 600.0, 6, 3, 4, 2),
            (D(2024, 3, 3), 400.0, 4, 1, 1, 3),
            (D(2024, 3, 4), None, None, None, None, None),
            (D(2024, 3, 5), 999.0, 9, 9, 9, 0),
        ]),
        "ad_spend": _mart(spark, "ad_spend", [
            (D(2024, 3, 1), "google_ads", "a", "1", 60.0, 0, 0),
            (D(2024, 3, 1), "google_ads", "a", "2", 40.0, 0, 0),
            (D(2024, 3, 1), "Google", "a", "3", 10.0, 0, 0),
            (D(2024, 3, 1), "meta_ads", "a", "4", 50.0, 0, 0),
            (D(2024, 3, 2), "meta_ads", "a", "5", None, 0, 0),
            (D(2024, 3, 2), "video", "a", "6", 15.0, 0, 0),
            (D(2024, 3, 4), None, "a", "7", 5.0, 0, 0),
        ]),
        "message_cost": _mart(spark, "message_cost", [
            (D(2024, 3, 1), "s", "marketing", 1, 12.0),
            (D(2024, 3, 4), "s", "marketing", 1, 8.0),
            (D(2024, 3, 4), "s", "utility", 1, None),
        ]),
        "channels": _mart(spark, "channels", [
            (D(2024, 3, 1), "Google", "search", 60, 500.0, 5, 3, 2),
            (D(2024, 3, 2), "Google", "search", 40, 300.0, 3, 1, 2),
            (D(2024, 3, 1), "Instagram", "social", 0, 200.0, 2, 1, 1),
            (D(2024, 3, 2), "Direct", "direct", 70, 0.0, 0, 0, 0),
            (D(2024, 3, 4), None, None, None, None, None, None, None),
        ]),
        "hourly_orders": _mart(spark, "hourly_orders", [
            (D(2024, 3, 1), 0, 1), (D(2024, 3, 1), 9, 2), (D(2024, 3, 2), 9, 3),
            (D(2024, 3, 4), 23, 4), (D(2024, 3, 4), 24, 7), (D(2024, 3, 4), None, 7),
        ]),
        "attribution": _mart(spark, "attribution", [
            (D(2024, 3, 1), "Google", "search", 5, 500.0),
            (D(2024, 3, 2), "google", "SEARCH", 5, 600.0),
            (D(2024, 3, 1), "Direct", "search", 9, 900.0),
            (D(2024, 3, 1), "(direct)", "email", 9, 900.0),
            (D(2024, 3, 1), "Unattributed", "social", 9, 900.0),
            (D(2024, 3, 1), None, "social", 9, 900.0),
            (D(2024, 3, 1), "Blog", "referral", 9, 900.0),
            (D(2024, 3, 1), "Blog", None, 9, 900.0),
        ] + [(D(2024, 3, 3), f"c{i}", "email", 1, float(v))
             for i, v in zip(range(1, 10), (10, 10, 30, 40, 50, 60, 70, 80, 90))]),
        "item_sales": _mart(spark, "item_sales", [
            (D(2024, 3, 1), "A", "Boot", 2),
            (D(2024, 3, 2), "A", "Boot black", 3),
            (D(2024, 3, 1), "B", "Belt", 5),
            (D(2024, 3, 1), "C", None, None),
        ]),
    }
    return m


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_funnel_daily_keeps_missing_days_absent_and_zero_fills(golden):
    rows = _rows(report.funnel_daily(golden["funnel"], P))
    assert [r[0] for r in rows] == [D(2024, 3, 1), D(2024, 3, 2), D(2024, 3, 4)]
    assert rows[1][1:] == (None, 50, 5, 0, 0, 0.0, 0.0)


def test_cost_sections(spark, golden):
    ads = cost.ad_spend_daily(golden["ad_spend"], P)
    msgs = cost.message_cost_daily(golden["message_cost"], P)
    by_channel = cost.cost_daily_by_channel(ads, msgs)
    assert sorted(_rows(by_channel), key=lambda r: (r[0], r[1] or "", r[2])) == [
        (D(2024, 3, 1), "Google", 10.0), (D(2024, 3, 1), "Google", 100.0), (D(2024, 3, 1), "Meta", 50.0),
        (D(2024, 3, 1), "Whatsapp", 12.0), (D(2024, 3, 2), "Meta", 0.0), (D(2024, 3, 2), "video", 15.0),
        (D(2024, 3, 4), None, 5.0), (D(2024, 3, 4), "Whatsapp", 8.0),
    ]
    daily = cost.cost_daily(spark, by_channel, P)
    assert _rows(daily) == [(D(2024, 3, 1), 172.0), (D(2024, 3, 2), 15.0), (D(2024, 3, 3), 0.0),
                            (D(2024, 3, 4), 13.0)]
    assert _rows(cost.cost_total(daily)) == [(200.0,)]
    assert _rows(cost.cost_by_channel(by_channel)) == [
        ("Google", 110.0), ("Meta", 50.0), ("Whatsapp", 20.0), ("video", 15.0), (None, 5.0)]


def test_period_kpis(spark, golden):
    ads = cost.ad_spend_daily(golden["ad_spend"], P)
    msgs = cost.message_cost_daily(golden["message_cost"], P)
    total = cost.cost_total(cost.cost_daily(spark, cost.cost_daily_by_channel(ads, msgs), P))
    row = _rows(kpis.period_kpis(report.revenue_daily(golden["revenue"], P),
                                 report.funnel_daily(golden["funnel"], P), total))
    assert row == [(1000.0, 10, 5, 5, 4, 200, 0.05, 100.0, 200.0, 5.0, 1.0, 50.0, 40.0)]


def test_channel_performance(golden):
    rows = _rows(report.channel_performance(golden["channels"], P))
    assert rows[:3] == [
        ("Google", "search", 100, 800.0, 8, 0.08, 100.0, 4, 4),
        ("Instagram", "social", 0, 200.0, 2, None, 100.0, 1, 1),
        ("Direct", "direct", 70, 0.0, 0, 0.0, None, 0, 0),
    ]
    assert rows[3] == (None,) * 9


def test_orders_by_hour_always_24(spark, golden):
    rows = _rows(report.orders_by_hour(spark, golden["hourly_orders"], P))
    assert [r[0] for r in rows] == [f"{h:02d}" for h in range(24)]
    assert dict(rows) == {**{f"{h:02d}": 0 for h in range(24)}, "00": 1, "09": 5, "23": 4}


def test_attribution(golden):
    by_channel = report.attribution_by_channel(golden["attribution"], P)
    assert by_channel.count() == 11
    assert _rows(report.attribution_totals(by_channel)) == [(19, 1540.0)]
    top = [r[0] for r in _rows(report.attribution_top(by_channel))]
    assert top == ["google", "Google", "c9", "c8", "c7", "c6", "c5", "c4", "c3", "c1"]


def test_items_sold_has_every_sku(golden):
    assert _rows(report.items_sold(golden["item_sales"], P)) == [
        ("A", "Boot", 5), ("B", "Belt", 5), ("C", None, None)]


def test_reconcile_adds_signed_unmapped_rows(spark, golden):
    funnel = golden["funnel"].where("data between '2024-03-01' and '2024-03-04'")
    out = marts.reconcile_channel_sessions(golden["channels"], funnel)
    unmapped = {r[0]: r[3] for r in out.where("canal = 'Não mapeado'").collect()}
    assert unmapped == {D(2024, 3, 1): 40, D(2024, 3, 2): -60, D(2024, 3, 4): 50}


def test_report_json_round_trip(spark, golden):
    doc = report.report_json(report.management_report(spark, golden, P)).collect()[0][0]
    parsed = json.loads(doc)
    assert list(parsed) == ["start", "end_date", "timezone", "kpis", "funnel_daily", "marketing_cost_daily",
                            "marketing_cost_daily_by_channel", "marketing_cost_by_channel", "channels",
                            "orders_valid_by_hour", "marketing_attribution_totals", "marketing_attribution",
                            "top_items_sold"]
    assert parsed["kpis"]["cac_pedido_novo"] == 40.0
    assert [d["data"] for d in parsed["funnel_daily"]] == ["2024-03-01", "2024-03-02", "2024-03-04"]
    assert [r["canal"] for r in parsed["marketing_cost_daily_by_channel"]][:4] == [
        "Google", "Google", "Meta", "Whatsapp"]
    assert parsed["marketing_cost_daily_by_channel"][6]["canal"] is None
    assert [r["canal"] for r in parsed["channels"]][:3] == ["Google", "Instagram", "Direct"]
    assert len(parsed["orders_valid_by_hour"]) == 24
    assert parsed["marketing_attribution_totals"] == {"orders": 19, "revenue": 1540.0}
    assert [r["sku"] for r in parsed["top_items_sold"]] == ["A", "B", "C"]


def test_empty_period_report(spark, golden):
    empty = Period(D(2030, 1, 1), D(2030, 1, 2))
    parsed = json.loads(report.report_json(report.management_report(spark, golden, empty)).collect()[0][0])
    k = parsed["kpis"]
    assert [k[c] for c in ("vendas", "pedidos", "pedidos_novos", "pedidos_recorrentes", "clientes_novos",
                           "sessoes", "custo_marketing")] == [0.0, 0, 0, 0, 0, 0, 0.0]
    assert all(k[c] is None for c in ("taxa_conversao", "aov", "roas", "cps", "cac_cliente_novo",
                                      "cac_pedido_novo"))
    assert parsed["marketing_cost_daily"] == [{"data": "2030-01-01", "custo_total": 0.0},
                                              {"data": "2030-01-02", "custo_total": 0.0}]
    assert len(parsed["orders_valid_by_hour"]) == 24
    assert parsed["marketing_attribution_totals"] == {"orders": 0, "revenue": 0.0}
    for section in ("funnel_daily", "marketing_cost_daily_by_channel", "marketing_cost_by_channel", "channels",
                    "marketing_attribution", "top_items_sold"):
        assert parsed[section] is None


def test_reversed_period_is_rejected():
    with pytest.raises(ValueError):
        Period(D(2024, 3, 4), D(2024, 3, 1))


def test_kpis_by_day_sums_equal_period_kpis(spark, golden):
    by_day = kpis.kpis_by_day(spark, golden, P).collect()
    assert len(by_day) == 4
    assert sum(r["vendas"] for r in by_day) == 1000.0
    assert sum(r["sessoes"] for r in by_day) == 200
    assert sum(r["custo_marketing"] for r in by_day) == 200.0


def test_flat_report_keeps_positions_and_null_sections(spark, golden):
    flat = report.flatten_report(report.management_report(spark, golden, P)).collect()
    hours = sorted((r["position"], r["text_value"]) for r in flat
                   if r["section"] == "orders_valid_by_hour" and r["field"] == "hour")
    assert hours == [(i, f"{i:02d}") for i in range(24)]
    kpi = {r["field"]: r["number_value"] for r in flat if r["section"] == "kpis"}
    assert kpi["cac_pedido_novo"] == 40.0 and kpi["sessoes"] == 200.0
    header = {r["field"]: r["text_value"] for r in flat if r["section"] == "header"}
    assert header == {"start": "2024-03-01", "end_date": "2024-03-04", "timezone": "America/Sao_Paulo"}
    empty = report.flatten_report(report.management_report(spark, golden, Period(D(2030, 1, 1), D(2030, 1, 2))))
    nulls = {r["section"] for r in empty.collect() if r["position"] is None}
    assert nulls == {"funnel_daily", "marketing_cost_daily_by_channel", "marketing_cost_by_channel", "channels",
                     "marketing_attribution", "top_items_sold"}


def test_many_reports_equal_each_periods_own_report(spark, golden):
    empty = Period(D(2030, 1, 1), D(2030, 1, 2))
    asked = {1: P, 2: P, 3: empty}
    requests = spark.createDataFrame(
        [(i, p.start, p.end) for i, p in asked.items()], "request_id BIGINT, start_date DATE, end_date DATE"
    )
    found = many_reports.report_rows(requests, golden).where("section <> 'period'").collect()
    for request_id, period in {2: P, 3: empty}.items():
        alone = report.flatten_report(report.management_report(spark, golden, period)).collect()
        positions = {"kpis": 1, "marketing_attribution_totals": 1}
        expected = {
            (r["section"], positions.get(r["section"], (r["position"] or 0) + 1), r["field"], r["text_value"],
             None if r["number_value"] is None else round(r["number_value"], 6))
            for r in alone if r["section"] != "header" and r["field"] is not None
        }
        assert expected == {
            (r["section"], r["position"], r["field"], r["text_value"],
             None if r["number_value"] is None else round(r["number_value"], 6))
            for r in found if r["request_id"] == request_id
        }
    assert len([r for r in found if r["request_id"] == 1]) == len([r for r in found if r["request_id"] == 2])
