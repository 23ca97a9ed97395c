"""Credit for orders by a Markov chain over marketing channels.

Every journey leads over tagged visits (touches) to an order or to none. The
chain takes the next step from the current channel as often as the journeys do.
A channel's credit follows from the share of orders that would be lost if
every step into it ended without one.

A step between two touches belongs to every order whose lookback holds both.
Orders are not paired with their touches to count it: each order adds one where
its touches begin and takes it away where they end, and the running sum over
the visitor's touches tells how many orders cover each step. Running sums and
the touch before are found in stretches of ``STRETCH`` touches, so a visitor
with very many never sits in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.attribution import LOOKBACK_DAYS, UNATTRIBUTED, numbered_touches, tagged_touches, touch_spans
from vitrine.operators.period import Period
from vitrine.operators.sessions import channel_lookup
from vitrine.sources.scratch import Scratch

STRETCH = 1024
#: Ends of a step that are no channel.
START, ORDER, NO_ORDER = "start", "order", "no order"
STEP_SCHEMA = "source string, source_canal string, source_tipo string, target string, canal string, tipo string, n long"


def _stretch() -> Column:
    return F.floor(F.col("nth") / F.lit(STRETCH))


def _running_sums(rows: DataFrame, *names: str) -> DataFrame:
    """``rows`` with each named column summed over the visitor's rows up to
    this one, by ``nth``."""
    rows = rows.withColumn("stretch", _stretch())
    earlier = Window.partitionBy("visitor_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy("visitor_id", "stretch").agg(*[F.sum(n).alias(n) for n in names])
        .select("visitor_id", "stretch", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in names])
    )
    within = Window.partitionBy("visitor_id", "stretch").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumns({n: F.sum(n).over(within) for n in names}).join(before, ["visitor_id", "stretch"])
    return summed.withColumns({n: F.col(n) + F.col(f"{n}_before") for n in names}).drop(
        "stretch", *[f"{n}_before" for n in names]
    )


def _with_previous(rows: DataFrame, value: Column) -> DataFrame:
    """``rows`` with ``previous``, the ``value`` of the visitor's row before."""
    rows = rows.withColumn("stretch", _stretch()).withColumn("value", value)
    last = rows.groupBy("visitor_id", "stretch").agg(F.max_by("value", "nth").alias("last")).select(
        "visitor_id", "stretch", F.lag("last").over(Window.partitionBy("visitor_id").orderBy("stretch")).alias("before")
    )
    within = Window.partitionBy("visitor_id", "stretch").orderBy("nth")
    return (
        rows.withColumn("previous", F.lag("value").over(within)).join(last, ["visitor_id", "stretch"])
        .withColumn("previous", F.coalesce("previous", "before")).drop("stretch", "value", "before")
    )


def _steps(rows: DataFrame, source: str | None, target: str | None, n: Column) -> DataFrame:
    """Steps by their two ends. A NULL end is the channel in ``source_canal``
    and ``source_tipo``, or in ``canal`` and ``tipo``."""
    none = F.lit(None).cast("string")
    return rows.select(
        F.lit(source).cast("string").alias("source"),
        (none if source else F.col("source_canal")).alias("source_canal"),
        (none if source else F.col("source_tipo")).alias("source_tipo"),
        F.lit(target).cast("string").alias("target"),
        (none if target else F.col("canal")).alias("canal"),
        (none if target else F.col("tipo")).alias("tipo"),
        n.cast("long").alias("n"),
    )


def journey_steps(valid: DataFrame, visitors: DataFrame, clean_events: DataFrame, channel_map: DataFrame,
                  period: Period, tz: str, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """How often the journeys of ``period`` take each step, and the period's
    orders with ``touched``, whether a touch led to them.

    An order's journey holds its visitor's touches in the lookback before it.
    The period's touches that lie in no order's lookback form journeys without
    order, which end where the next such touch comes over a lookback later."""
    lookup = channel_lookup(channel_map)
    numbered = numbered_touches(tagged_touches(clean_events))
    touches = scratch.table(
        numbered.join(lookup, (F.col("utm_source") == F.col("_src")) & (F.col("utm_medium") == F.col("_med")), "left")
        .select("visitor_id", "us", "event_id", "utm_source", "utm_medium", "nth", "canal", "tipo")
    )
    orders = valid.join(visitors, "order_id", "left").select(
        "order_id", "visitor_id", "amount", F.unix_micros("created_ts").alias("us"),
        period.contains(F.col("local_date")).alias("counts"),
    )
    spans = touch_spans(orders.where("visitor_id is not null").select("order_id", "visitor_id", "us"), touches)
    reached = scratch.table(
        orders.join(spans.select("order_id", F.col("first.nth").alias("first"), F.col("last.nth").alias("last")), "order_id", "left")
    )
    touched = reached.where("first is not null")
    counts = F.col("counts").cast("int")

    def change(nth: Column, steps: Column, held: Column) -> DataFrame:
        return touched.select("visitor_id", nth.alias("nth"), steps.alias("steps"), held.alias("held"))

    changes = (
        change(F.col("first"), counts, F.lit(1))
        .unionByName(change(F.col("last"), -counts, F.lit(0)))
        .unionByName(change(F.col("last") + 1, F.lit(0), F.lit(-1)))
        .groupBy("visitor_id", "nth").agg(F.sum("steps").alias("steps"), F.sum("held").alias("held"))
    )
    # ``steps``: the period's orders that hold this touch and the next;
    # ``held``: the orders of any day that hold this touch.
    covered = scratch.table(
        _running_sums(
            touches.join(changes, ["visitor_id", "nth"], "left").fillna(0, ["steps", "held"]), "steps", "held"
        )
    )
    channel = covered.select("visitor_id", "nth", "canal", "tipo")
    following = channel.withColumn("nth", F.col("nth") - 1)
    between = (
        covered.where("steps > 0").select("visitor_id", "nth", "steps", F.col("canal").alias("source_canal"), F.col("tipo").alias("source_tipo"))
        .join(following, ["visitor_id", "nth"])
    )
    ends = touched.where("counts").groupBy("visitor_id", "first", "last").agg(F.count(F.lit(1)).alias("n"))
    begun = ends.join(channel.withColumnRenamed("nth", "first"), ["visitor_id", "first"])
    ended = ends.join(channel.withColumnRenamed("nth", "last"), ["visitor_id", "last"]).withColumnsRenamed(
        {"canal": "source_canal", "tipo": "source_tipo"}
    )

    local_day = F.from_utc_timestamp(F.timestamp_micros("us"), tz).cast("date")
    loose = _with_previous(covered.where((F.col("held") == 0) & period.contains(local_day)), F.struct("us", "canal", "tipo"))
    goes_on = F.coalesce(F.col("us") - F.col("previous.us") <= F.lit(LOOKBACK_DAYS * 86_400_000_000), F.lit(False))
    loose = scratch.table(
        loose.select("canal", "tipo", goes_on.alias("goes_on"), F.col("previous.canal").alias("source_canal"), F.col("previous.tipo").alias("source_tipo"))
        .groupBy("canal", "tipo", "goes_on", "source_canal", "source_tipo").agg(F.count(F.lit(1)).alias("n"))
    )
    as_source = loose.select(F.col("canal").alias("source_canal"), F.col("tipo").alias("source_tipo"), "n")
    one = F.col("n")
    steps = (
        _steps(begun, START, None, one)
        .unionByName(_steps(between, None, None, F.col("steps")))
        .unionByName(_steps(ended, None, ORDER, one))
        .unionByName(_steps(loose.where("not goes_on"), START, None, one))
        .unionByName(_steps(loose.where("goes_on"), None, None, one))
        # A touch from which no journey goes on ends one.
        .unionByName(_steps(as_source, None, NO_ORDER, one))
        .unionByName(_steps(loose.where("goes_on"), None, NO_ORDER, -one))
    )
    keys = ["source", "source_canal", "source_tipo", "target", "canal", "tipo"]
    counted = steps.groupBy(*keys).agg(F.sum("n").alias("n")).where("n > 0")
    return counted, reached.where("counts").select("order_id", "amount", F.col("first").isNotNull().alias("touched"))


def removal_effects(steps: list[tuple]) -> dict[tuple, float]:
    """The share of orders lost without each channel, from rows of
    ``journey_steps``."""
    channels = sorted({c for s, *source, t, canal, tipo, _ in steps for kind, c in ((s, tuple(source)), (t, (canal, tipo))) if kind is None}, key=repr)
    place = {channel: i for i, channel in enumerate(channels, 1)}
    size = len(channels) + 1
    onward, to_order, leaving = np.zeros((size, size)), np.zeros(size), np.zeros(size)
    for source, source_canal, source_tipo, target, canal, tipo, n in steps:
        at = 0 if source == START else place[source_canal, source_tipo]
        leaving[at] += n
        if target is None:
            onward[at, place[canal, tipo]] += n
        elif target == ORDER:
            to_order[at] += n
    leaving = np.maximum(leaving, 1)
    onward, to_order = onward / leaving[:, None], to_order / leaving

    def reached(without: int | None = None) -> float:
        kept = onward.copy()
        if without is not None:
            kept[:, without] = 0
        return float(np.linalg.solve(np.eye(size) - kept, to_order)[0])

    orders = reached()
    return {c: max(0.0, 1 - reached(i) / orders) if orders else 0.0 for c, i in place.items()}


def markov_credit(steps: DataFrame, orders: DataFrame) -> DataFrame:
    """``canal, tipo, remocao, pedidos, vendas``: the orders and sales of
    ``journey_steps`` shared out by removal effect. There are as many rows as
    channels, few enough to solve the chain on the driver. Orders without a
    touch stay unattributed."""
    effects = removal_effects([tuple(r) for r in steps.collect()])
    sums = {
        r["touched"]: (float(r["n"]), float(r["amount"] or 0))
        for r in orders.groupBy("touched").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")).collect()
    }
    count, amount = sums.get(True, (0.0, 0.0))
    total = sum(effects.values()) or 1.0
    rows = [(*channel, e, count * e / total, amount * e / total) for channel, e in effects.items()]
    if False in sums:
        rows.append((*UNATTRIBUTED, None, *sums[False]))
    return steps.sparkSession.createDataFrame(
        rows, "canal string, tipo string, remocao double, pedidos double, vendas double"
    )
