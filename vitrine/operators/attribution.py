"""Last-click attribution of valid orders to tagged visits.

An order's visitor is the smallest ``visitor_id`` among clean
``checkout_completed`` events carrying its ``order_id``. A *touch* is a clean
event with a ``utm_source``. The order takes its visitor's latest touch by
``(event_ts, event_id)`` with ``created_ts - lookback <= event_ts <= created_ts``
and that touch's ``(canal, tipo)`` from the channel map (NULLs when the pair is
not mapped). Orders without a visitor or a touch are ``('Unattributed', 'none')``.

The latest-touch lookup is an as-of join, built without pairing orders with
touches (which would be quadratic for a visitor with many of both):

* time is cut into hour buckets;
* inside an order's own bucket, orders and touches of a visitor are ordered
  together and each order takes the last touch before it (a running
  ``last(..., ignorenulls)``), partitioned by ``(visitor, bucket)``;
* for earlier buckets, each bucket's last touch is aggregated map-side and
  carried forward over the visitor's buckets, whose count is bounded by
  elapsed hours, not by event count;
* the later of the two is the latest touch at or before the order; it
  counts when it is inside the lookback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.sessions import channel_lookup

LOOKBACK_DAYS = 7
UNATTRIBUTED = ("Unattributed", "none")

_BUCKET_US = 3_600_000_000


def order_visitors(clean_events: DataFrame) -> DataFrame:
    """``(order_id, visitor_id)``: smallest visitor of the order's checkouts."""
    return (
        clean_events.where(
            (F.col("event_type") == "checkout_completed") & F.col("order_id").isNotNull()
        )
        .groupBy("order_id")
        .agg(F.min("visitor_id").alias("visitor_id"))
    )


def tagged_touches(clean_events: DataFrame) -> DataFrame:
    return clean_events.where(F.col("utm_source").isNotNull()).select(
        "visitor_id",
        F.unix_micros("event_ts").alias("us"),
        "event_id",
        "utm_source",
        "utm_medium",
    )


def latest_touches(orders: DataFrame, touches: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """For ``orders(order_id, visitor_id, us)`` and ``touches(visitor_id, us,
    event_id, utm_source, utm_medium)``: each order with ``touch``, the
    struct ``(us, event_id, utm_source, utm_medium)`` of the visitor's latest
    touch at or before the order (NULL when none), and the touch's columns in
    ``carry``."""
    touch_struct = F.struct(
        F.col("us").alias("t_us"),
        F.col("event_id").alias("t_id"),
        F.col("utm_source").alias("t_src"),
        F.col("utm_medium").alias("t_med"),
        *carry,
    )
    touch_type = touches.select(touch_struct.alias("touch")).schema["touch"].dataType
    t = touches.withColumn("bucket", F.floor(F.col("us") / F.lit(_BUCKET_US)))
    o = orders.withColumn("bucket", F.floor(F.col("us") / F.lit(_BUCKET_US)))

    # Same bucket: touches sort before orders at the same instant, so a touch
    # exactly at created_ts counts.
    stacked = t.select(
        "visitor_id",
        "bucket",
        "us",
        F.lit(0).alias("kind"),
        F.col("event_id").alias("seq"),
        F.lit(None).cast("bigint").alias("order_id"),
        touch_struct.alias("touch"),
    ).unionByName(
        o.select(
            "visitor_id",
            "bucket",
            "us",
            F.lit(1).alias("kind"),
            F.col("order_id").alias("seq"),
            "order_id",
            F.lit(None).cast(touch_type).alias("touch"),
        )
    )
    w_in = (
        Window.partitionBy("visitor_id", "bucket")
        .orderBy("us", "kind", "seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    same_bucket = (
        stacked.withColumn("in_bucket", F.last("touch", ignorenulls=True).over(w_in))
        .where(F.col("kind") == 1)
        .select("order_id", "visitor_id", "bucket", "us", "in_bucket")
    )

    # Earlier buckets: last touch per bucket, carried forward per visitor.
    bucket_last = t.groupBy("visitor_id", "bucket").agg(F.max(touch_struct).alias("last_touch"))
    order_buckets = o.select("visitor_id", "bucket").distinct()
    timeline = bucket_last.join(order_buckets, ["visitor_id", "bucket"], "full")
    w_prev = (
        Window.partitionBy("visitor_id")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = timeline.select(
        "visitor_id",
        "bucket",
        F.last("last_touch", ignorenulls=True).over(w_prev).alias("before_bucket"),
    )
    joined = same_bucket.join(carried, ["visitor_id", "bucket"], "left")
    return joined.select(
        "order_id",
        "visitor_id",
        "us",
        F.coalesce(F.col("in_bucket"), F.col("before_bucket")).alias("touch"),
    )


def numbered_touches(touches: DataFrame) -> DataFrame:
    """``touches`` with ``nth``, the touch's place among its visitor's touches
    by ``(us, event_id)``. Touches are numbered within each hour and shifted
    by the count of earlier hours, so a busy visitor's touches are not sorted
    in one task."""
    t = touches.withColumn("hour", F.floor(F.col("us") / F.lit(_BUCKET_US)))
    earlier_hours = Window.partitionBy("visitor_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = t.groupBy("visitor_id", "hour").agg(F.count(F.lit(1)).alias("n")).select(
        "visitor_id", "hour", F.coalesce(F.sum("n").over(earlier_hours), F.lit(0)).alias("n_before")
    )
    within = F.row_number().over(Window.partitionBy("visitor_id", "hour").orderBy("us", "event_id"))
    return (
        t.withColumn("within", within)
        .join(before, ["visitor_id", "hour"])
        .withColumn("nth", F.col("within") + F.col("n_before"))
        .drop("hour", "within", "n_before")
    )


def touch_spans(orders: DataFrame, touches: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """For ``orders(order_id, visitor_id, us)`` with touches in their lookback,
    ``first`` and ``last`` of these; ``touches`` come from
    ``numbered_touches``.

    The last touch is the latest one before the order. The first is found by
    the same lookup with time running backwards from the lookback's start, so
    orders are never paired with all their touches."""
    lookback_us = F.lit(lookback_days * 86_400_000_000)
    last = latest_touches(orders, touches, ("nth",))
    backwards = touches.withColumn("us", -F.col("us")).withColumn("event_id", -F.col("event_id"))
    first = latest_touches(orders.withColumn("us", lookback_us - F.col("us")), backwards, ("nth",))
    return (
        last.where(F.col("touch.t_us") >= F.col("us") - lookback_us)
        .select("order_id", F.col("touch").alias("last"))
        .join(first.select("order_id", F.col("touch").alias("first")), "order_id")
    )


def order_journeys(
    valid: DataFrame,
    clean_events: DataFrame,
    channel_map: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Per valid order, its visitor's touches in the lookback: how many, and
    time and channel of the first and the last. The count is the difference of
    their places."""
    orders = valid.join(order_visitors(clean_events), "order_id", "left").select(
        "order_id", F.col("local_date").alias("data"), "amount", "visitor_id",
        F.unix_micros("created_ts").alias("order_us"),
    )
    known = orders.where(F.col("visitor_id").isNotNull())
    touches = numbered_touches(tagged_touches(clean_events))
    found = touch_spans(known.select("order_id", "visitor_id", F.col("order_us").alias("us")), touches, lookback_days)

    def channel(end: str) -> DataFrame:
        return channel_lookup(channel_map).select(
            F.col("_src").alias(f"{end}_src"), F.col("_med").alias(f"{end}_med"),
            F.col("canal").alias(f"{end}_canal"), F.col("tipo").alias(f"{end}_tipo"),
        )

    for end in ("first", "last"):
        c = channel(end)
        found = found.join(
            c, (found[f"{end}.t_src"] == c[f"{end}_src"]) & (found[f"{end}.t_med"] == c[f"{end}_med"]), "left"
        )
    touched = found.select(
        "order_id",
        (F.col("last.nth") - F.col("first.nth") + 1).cast("bigint").alias("n_touches"),
        F.timestamp_micros(-F.col("first.t_us")).alias("first_touch_ts"), "first_canal", "first_tipo",
        F.timestamp_micros("last.t_us").alias("last_touch_ts"), "last_canal", "last_tipo",
    )
    none = F.col("n_touches").isNull()

    def label(column: str, missing: str):
        return F.when(none, F.lit(missing)).otherwise(F.col(column)).alias(column)

    return orders.join(touched, "order_id", "left").select(
        "order_id", "data", "amount",
        F.coalesce("n_touches", F.lit(0).cast("bigint")).alias("n_touches"),
        "first_touch_ts", label("first_canal", UNATTRIBUTED[0]), label("first_tipo", UNATTRIBUTED[1]),
        "last_touch_ts", label("last_canal", UNATTRIBUTED[0]), label("last_tipo", UNATTRIBUTED[1]),
    )


def attributed_orders(
    valid: DataFrame,
    clean_events: DataFrame,
    channel_map: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    visitors: DataFrame | None = None,
) -> DataFrame:
    """One row per valid order with its last-click channel:
    ``order_id, data, canal, tipo, amount, is_new, is_returning, has_visitor,
    has_touch``. ``visitors`` (``order_id, visitor_id``) defaults to the
    orders' visitors found in ``clean_events``."""
    lookback_us = lookback_days * 86_400_000_000
    if visitors is None:
        visitors = order_visitors(clean_events)
    with_visitor = valid.join(visitors, "order_id", "left")
    known = with_visitor.where(F.col("visitor_id").isNotNull())
    unknown = with_visitor.where(F.col("visitor_id").isNull())

    found = latest_touches(
        known.select("order_id", "visitor_id", F.unix_micros("created_ts").alias("us")),
        tagged_touches(clean_events),
    )
    in_window = F.col("touch").isNotNull() & (
        F.col("touch.t_us") >= F.col("us") - F.lit(lookback_us)
    )
    touched = found.select(
        "order_id",
        F.when(in_window, F.col("touch.t_src")).alias("t_src"),
        F.when(in_window, F.col("touch.t_med")).alias("t_med"),
        in_window.alias("has_touch"),
    )
    channels = channel_lookup(channel_map)
    labelled = touched.join(
        channels,
        (touched["t_src"] == channels["_src"]) & (touched["t_med"] == channels["_med"]),
        "left",
    ).select(
        "order_id",
        "has_touch",
        F.when(F.col("has_touch"), F.col("canal")).otherwise(F.lit(UNATTRIBUTED[0])).alias("canal"),
        F.when(F.col("has_touch"), F.col("tipo")).otherwise(F.lit(UNATTRIBUTED[1])).alias("tipo"),
    )
    base_cols = ["order_id", F.col("local_date").alias("data"), "amount", "is_new", "is_returning"]
    known_rows = known.join(labelled, "order_id", "inner").select(
        *base_cols, "canal", "tipo", F.lit(True).alias("has_visitor"), "has_touch"
    )
    unknown_rows = unknown.select(
        *base_cols,
        F.lit(UNATTRIBUTED[0]).alias("canal"),
        F.lit(UNATTRIBUTED[1]).alias("tipo"),
        F.lit(False).alias("has_visitor"),
        F.lit(False).alias("has_touch"),
    )
    return known_rows.unionByName(unknown_rows)


def last_click_mart(attributed: DataFrame) -> DataFrame:
    """The attribution mart: orders and sales per ``(data, canal, tipo)``,
    NULL channel and type forming their own group."""
    return attributed.groupBy("data", "canal", "tipo").agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.sum("amount").alias("vendas"),
    )


def attribution_coverage(attributed: DataFrame) -> DataFrame:
    """Per day with valid orders: how many had a storefront visitor, how many
    a touch in the lookback, how many stayed unattributed, and the revenue of
    the touched ones."""
    return attributed.groupBy("data").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count(F.when(F.col("has_visitor"), 1)).alias("n_with_visitor"),
        F.count(F.when(F.col("has_touch"), 1)).alias("n_with_touch"),
        F.count(F.when(~F.col("has_touch"), 1)).alias("n_unattributed"),
        F.coalesce(F.sum(F.when(F.col("has_touch"), F.col("amount"))), F.lit(0.0)).alias(
            "revenue_with_touch"
        ),
    )
