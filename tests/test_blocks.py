"""Blocks of days, and the visitors of many periods counted from them."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vitrine.operators.blocks import LONGEST, block_sums, period_blocks
from vitrine.operators.period import classify_periods
from vitrine.plans import jobs
from vitrine.plans.pipeline import ShopData

DAY = dt.timedelta(days=1)


def _periods(spark, periods):
    return spark.createDataFrame(periods, "start_date date, end_date date")


def test_blocks_cover_each_day_of_a_period_once(spark):
    rng = random.Random(1)
    starts = [dt.date(1969, 12, 1) + rng.randrange(20_000) * DAY for _ in range(300)]
    periods = {(s, s + n * DAY) for s in starts for n in (0, rng.randrange(20), rng.randrange(LONGEST), LONGEST - 1)}
    days = defaultdict(list)
    for r in period_blocks(_periods(spark, list(periods))).collect():
        first = r["block"] << r["level"]
        days[r["start_date"], r["end_date"]].append(range(first, first + (1 << r["level"])))
    assert days.keys() == periods
    for (start, end), blocks in days.items():
        assert len(blocks) <= 18
        covered = sorted(d for block in blocks for d in block)
        epoch = dt.date(1970, 1, 1)
        assert covered == list(range((start - epoch).days, (end - epoch).days + 1))


def test_a_period_longer_than_the_longest_blocks_is_refused(spark):
    start = dt.date(2024, 1, 1)
    with pytest.raises(Exception, match="longer than"):
        period_blocks(_periods(spark, [(start, start + LONGEST * DAY)])).collect()


def test_sums_of_blocks_add_up_to_those_of_days(spark):
    rows = spark.range(700).select(F.date_add(F.lit("2023-01-20"), F.col("id").cast("int")).alias("data"), "id")
    periods = [(dt.date(2023, 2, 3), dt.date(2024, 1, 31)), (dt.date(2022, 12, 1), dt.date(2023, 1, 21))]
    sums = block_sums(rows, (), F.sum("id").alias("n"))
    found = period_blocks(_periods(spark, periods)).join(sums, ["level", "block"]).groupBy("start_date").agg(F.sum("n")).collect()
    first = dt.date(2023, 1, 20)
    assert dict(map(tuple, found)) == {s: sum(i for i in range(700) if s <= first + i * DAY <= e) for s, e in periods}


def test_period_visitors_are_close_to_exact_counts(spark, sf_odd):
    data = ShopData(spark, sf_odd)
    visits = defaultdict(set)
    for r in data.human_sessions.select("local_date", "visitor_id").collect():
        visits[r["local_date"]].add(r["visitor_id"])
    valid = [r for r in classify_periods(data.raw.report_requests).collect() if r["status"] == "valid"]
    found = {r["request_id"]: r for r in jobs.period_visitors(spark, sf_odd).collect()}
    assert found.keys() == {r["request_id"] for r in valid} and valid
    for r in valid:
        days = [r["start_date"] + i * DAY for i in range(r["n_days"])]
        exact = len(set().union(*[visits.get(d, set()) for d in days]))
        estimate = found[r["request_id"]]["visitantes_approx"]
        assert abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)
