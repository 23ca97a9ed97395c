"""Cleaning of the raw tables into the tables every later job reads.

* clean events: storefront events validated, normalised and de-duplicated;
  invalid rows go to a quarantine with the reason.
* clean order lines: one row per line, SKU normalised, catalog membership.
* current orders: the latest version of each order and whether it is valid.
* valid orders: valid current orders with the new/returning customer flags.
* customer first orders: per customer, first valid day, order count, spend.

Latest-version and de-duplication steps are aggregations (``max`` of a struct
ordered by version, ``dropDuplicates``), not windows: they combine map-side,
so an order or event delivered many times never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import DEFAULT_TZ
from vitrine.functions import local_date, local_hour, lower_trim_or_null, upper_trim_or_null

# Event types the storefront tracker is expected to send (after lower/trim).
EVENT_TYPES = (
    "page_view",
    "product_view",
    "add_to_cart",
    "checkout_started",
    "checkout_completed",
    "search",
)

# Financial statuses (after lower/trim) under which an order counts as sold.
VALID_FINANCIAL_STATUSES = ("paid", "partially_refunded")

CLEAN_EVENT_COLUMNS = (
    "event_id",
    "event_ts",
    "received_ts",
    "local_date",
    "local_hour",
    "visitor_id",
    "customer_id",
    "event_type",
    "order_id",
    "sku",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "referrer",
    "page_url",
    "device_type",
    "user_agent",
)


def _normalised_events(raw_events: DataFrame, tz: str) -> DataFrame:
    return raw_events.select(
        "event_id",
        "event_ts",
        "received_ts",
        local_date(F.col("event_ts"), tz).alias("local_date"),
        local_hour(F.col("event_ts"), tz).alias("local_hour"),
        "visitor_id",
        "customer_id",
        F.lower(F.trim("event_type")).alias("event_type"),
        "order_id",
        upper_trim_or_null(F.col("sku")).alias("sku"),
        lower_trim_or_null(F.col("utm_source")).alias("utm_source"),
        lower_trim_or_null(F.col("utm_medium")).alias("utm_medium"),
        "utm_campaign",
        "referrer",
        "page_url",
        "device_type",
        "user_agent",
    )


def _rejection_reason(events: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("event_ts").isNull(), F.lit("null_event_ts"))
        .when(
            F.col("visitor_id").isNull() | (F.col("visitor_id") == F.lit("")),
            F.lit("missing_visitor_id"),
        )
        .when(
            F.col("event_type").isNull() | ~F.col("event_type").isin(*EVENT_TYPES),
            F.lit("unknown_event_type"),
        )
    )
    return events.withColumn("reject_reason", reason)


def checked_store_events(raw_events: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Normalised events with ``reject_reason`` (NULL for valid rows)."""
    return _rejection_reason(_normalised_events(raw_events, tz))


def clean_store_events(raw_events: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Clean events: one row per valid event_id, normalised, with local day
    and hour. Repeated deliveries (identical rows) are kept once."""
    checked = checked_store_events(raw_events, tz)
    return (
        checked.where(F.col("reject_reason").isNull())
        .drop("reject_reason")
        .dropDuplicates(["event_id"])
        .select(*CLEAN_EVENT_COLUMNS)
    )


def quarantined_store_events(raw_events: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Rejected events, once per event_id, with ``reject_reason`` and the day
    they were received (``received_date``, used to partition the quarantine)."""
    checked = checked_store_events(raw_events, tz)
    return with_received_date(checked.where(F.col("reject_reason").isNotNull()).dropDuplicates(["event_id"]), tz)


def with_received_date(events: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """``events`` with the local day on which each was received."""
    return events.withColumn("received_date", local_date(F.col("received_ts"), tz))


def clean_order_lines(order_lines: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """One row per line_id with ``sku = upper(trim(sku))`` (empty to NULL) and
    ``in_catalog`` telling whether that SKU is a catalog SKU."""
    catalog_skus = product_catalog.select(F.col("sku").alias("_catalog_sku")).distinct()
    lines = order_lines.dropDuplicates(["line_id"]).withColumn(
        "sku", upper_trim_or_null(F.col("sku"))
    )
    return lines.join(
        catalog_skus, lines["sku"] == catalog_skus["_catalog_sku"], "left"
    ).select(
        "line_id",
        "order_id",
        "line_number",
        "sku",
        "title",
        "quantity",
        "unit_price",
        "discount",
        F.col("_catalog_sku").isNotNull().alias("in_catalog"),
    )


ORDER_VERSION_FIELDS = (
    "version_ts",
    "created_ts",
    "customer_id",
    "financial_status",
    "cancelled_ts",
    "is_test",
    "total_price",
    "currency",
    "source_name",
)


def latest_order_versions(order_versions: DataFrame) -> DataFrame:
    """The version with the greatest ``version_ts`` of each order, as raw
    columns. Exact repeats collapse because they share ``version_ts``."""
    latest = order_versions.groupBy("order_id").agg(
        F.max(F.struct(*ORDER_VERSION_FIELDS)).alias("v")
    )
    return latest.select("order_id", *[F.col(f"v.{c}").alias(c) for c in ORDER_VERSION_FIELDS])


def order_state(versions: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Apply the order rules to one version per order: normalised status and
    currency, ``amount`` (total price, 0 when NULL), local day and hour of
    creation and ``is_valid`` (not a test, not cancelled, paid or partially
    refunded). Amounts are taken as recorded whatever the currency."""
    status = F.lower(F.trim("financial_status"))
    is_valid = F.coalesce(
        (F.col("is_test") == F.lit(False))
        & F.col("cancelled_ts").isNull()
        & status.isin(*VALID_FINANCIAL_STATUSES),
        F.lit(False),
    )
    return versions.select(
        "order_id",
        "version_ts",
        "created_ts",
        local_date(F.col("created_ts"), tz).alias("local_date"),
        local_hour(F.col("created_ts"), tz).alias("local_hour"),
        "customer_id",
        status.alias("financial_status"),
        "cancelled_ts",
        "is_test",
        F.coalesce(F.col("total_price"), F.lit(0.0)).alias("amount"),
        F.upper(F.trim("currency")).alias("currency"),
        "source_name",
        is_valid.alias("is_valid"),
    )


def current_orders(order_versions: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per order: its latest version with the order rules applied."""
    return order_state(latest_order_versions(order_versions), tz)


def first_days(valid: DataFrame) -> DataFrame:
    """``customer_id, first_date``: each customer's first day with a valid order."""
    return (
        valid.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("local_date").alias("first_date"))
    )


def valid_orders(current: DataFrame) -> DataFrame:
    """Valid orders with ``is_new`` (the customer's first valid day) and
    ``is_returning``. Guest orders carry both flags false.

    Guests are handled apart from the customer join so that their NULL key
    never gathers in one join partition."""
    valid = current.where(F.col("is_valid")).select(
        "order_id", "customer_id", "created_ts", "local_date", "local_hour", "amount"
    )
    members = valid.where(F.col("customer_id").isNotNull())
    guests = valid.where(F.col("customer_id").isNull())
    flagged = members.join(first_days(valid), "customer_id", "inner").select(
        "order_id",
        "customer_id",
        "created_ts",
        "local_date",
        "local_hour",
        "amount",
        (F.col("local_date") == F.col("first_date")).alias("is_new"),
        (F.col("local_date") != F.col("first_date")).alias("is_returning"),
    )
    guest_rows = guests.select(
        "order_id",
        "customer_id",
        "created_ts",
        "local_date",
        "local_hour",
        "amount",
        F.lit(False).alias("is_new"),
        F.lit(False).alias("is_returning"),
    )
    return flagged.unionByName(guest_rows)


def customer_first_order(valid: DataFrame) -> DataFrame:
    """Per buying customer: first valid day, the first order (earliest
    created_ts, ties to the smallest order_id), order count and spend."""
    return (
        valid.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("local_date").alias("first_date"),
            F.min(F.struct("created_ts", "order_id")).alias("_first"),
            F.count(F.lit(1)).alias("n_orders"),
            F.sum("amount").alias("total_amount"),
        )
        .select(
            "customer_id",
            "first_date",
            F.col("_first.order_id").alias("first_order_id"),
            "n_orders",
            "total_amount",
        )
    )
