"""Clockwork visitors and unusual days, on small made-up histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vitrine.operators import kpis
from vitrine.operators.period import Period
from vitrine.operators.rhythm import visitor_rhythms

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def test_clockwork_visitors_are_machines_and_busy_ones_are_not(spark):
    # Made-up visits: a crawler every 20 minutes, a kiosk at uneven times.
    events = [("crawler", START + dt.timedelta(minutes=20 * i, seconds=i % 3)) for i in range(60)]
    events += [("kiosk", START + dt.timedelta(seconds=i * i)) for i in range(300)]
    events += [("steady but few", START + dt.timedelta(minutes=i)) for i in range(50)]
    events += [("once", START), ("even", START), ("even", START + dt.timedelta(seconds=1)), ("even", START + dt.timedelta(seconds=4))]
    table = spark.createDataFrame(events, "visitor_id string, event_ts timestamp")
    sessions = table.select("visitor_id").distinct()
    found = {r["visitor_id"]: r for r in visitor_rhythms(table, sessions).collect()}
    assert [v for v, r in found.items() if r["is_machine"]] == ["crawler"]
    assert found["kiosk"]["n_gaps"] == 299
    assert (found["steady but few"]["n_gaps"], found["steady but few"]["regularity"]) == (49, 1.0)
    assert tuple(found["once"])[1:] == (1, 0, None, None, False)
    assert (found["even"]["typical_gap"], found["even"]["regularity"]) == (2.0, 0.0)
    assert visitor_rhythms(table.limit(0), sessions.limit(0)).count() == 0


def test_a_planted_drop_is_flagged_and_ordinary_weeks_are_not(spark):
    first = dt.date(2024, 1, 1)
    period = Period(first + dt.timedelta(days=56), first + dt.timedelta(days=69))
    # Sales depend on the weekday and vary a little from week to week.
    rows = [(first + dt.timedelta(days=i), 100.0 * (i % 7 + 1) + i // 7 % 3) for i in range(70)]
    rows[60] = (rows[60][0], 20.0)
    days = spark.createDataFrame(rows, "data date, vendas double")
    for name in kpis.KPI_COLUMNS[1:]:
        days = days.withColumn(name, F.lit(None).cast("double"))
    found = kpis.kpi_anomalies(days, period).collect()
    assert len(found) == 14 * len(kpis.KPI_COLUMNS)
    assert [(r["data"], r["kpi"]) for r in found if r["anomalia"]] == [(rows[60][0], "vendas")]
    drop = next(r for r in found if r["anomalia"])
    assert (drop["valor"], drop["esperado"], drop["desvio"]) == (20.0, 501.0, 1.0)
    assert all(r["anomalia"] is None and r["esperado"] is None for r in found if r["kpi"] != "vendas")
