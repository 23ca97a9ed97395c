"""Report periods: a pair of inclusive local dates.

``Period`` is a driver-side parameter (two dates), checked before any plan is
built: a reversed period would otherwise make ``sequence`` count backwards.
``classify_periods`` applies the same rules to a table of requested periods,
on the executors, for batch reporting over many requests.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import DEFAULT_END, DEFAULT_START, DEFAULT_TZ
from vitrine.functions import local_date
from vitrine.functions.time import as_date

# Longest allowed period: end minus start, in days (so 401 dates pass).
MAX_RANGE_DAYS = 400
# Cache lifetimes of a report: a closed period (ended before today) and an
# open one.
TTL_CLOSED_SECONDS = 3600
TTL_OPEN_SECONDS = 300

# A bound must be exactly four digits, hyphen, two digits, hyphen, two digits.
# ``\z`` anchors at the very end, so a trailing newline is rejected too.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


@dataclass(frozen=True)
class Period:
    start: _dt.date
    end: _dt.date

    def __post_init__(self):
        if self.start > self.end:
            raise ValueError(f"period start {self.start} is after its end {self.end}")

    @classmethod
    def of(cls, start: str | _dt.date = DEFAULT_START, end: str | _dt.date = DEFAULT_END) -> "Period":
        return cls(as_date(start), as_date(end))

    @property
    def n_days(self) -> int:
        return (self.end - self.start).days + 1

    def contains(self, day: Column) -> Column:
        return day.between(F.lit(self.start), F.lit(self.end))


class EveryDay:
    """Stands for a period without bounds."""

    def contains(self, day: Column) -> Column:
        return day.isNotNull()


def day_spine(spark: SparkSession, period: Period) -> DataFrame:
    """One row per day of the period, column ``data``."""
    return spark.range(period.n_days).select(
        F.date_add(F.lit(period.start), F.col("id").cast("int")).alias("data")
    )


def parse_bound(s: Column) -> Column:
    """A period bound as a DATE, or NULL when it is not exactly
    ``YYYY-MM-DD`` or not a real calendar date."""
    return F.when(s.rlike(DATE_SHAPE), s.try_cast("date"))


def classify_periods(
    requests: DataFrame,
    max_days: int = MAX_RANGE_DAYS,
    tz: str = DEFAULT_TZ,
    start_col: str = "period_start",
    end_col: str = "period_end",
    as_of_col: str = "requested_ts",
) -> DataFrame:
    """Validate each requested period and classify valid ones.

    ``status`` is the first failing rule: ``bad_date`` (a bound NULL or not
    a real ``YYYY-MM-DD`` date), ``start_after_end``, ``too_long`` (end minus
    start above ``max_days``), else ``valid``. A valid period is closed when
    it ends before the local date of the request; closed periods get a cache
    lifetime of one hour, open ones five minutes."""
    start = parse_bound(F.col(start_col))
    end = parse_bound(F.col(end_col))
    parsed = requests.select(
        "request_id",
        start.alias("start_date"),
        end.alias("end_date"),
        local_date(F.col(as_of_col), tz).alias("_today"),
    )
    status = (
        F.when(F.col("start_date").isNull() | F.col("end_date").isNull(), F.lit("bad_date"))
        .when(F.col("start_date") > F.col("end_date"), F.lit("start_after_end"))
        .when(F.datediff("end_date", "start_date") > F.lit(max_days), F.lit("too_long"))
        .otherwise(F.lit("valid"))
    )
    valid = F.col("status") == F.lit("valid")
    closed = F.col("end_date") < F.col("_today")
    return parsed.withColumn("status", status).select(
        "request_id",
        "status",
        "start_date",
        "end_date",
        F.when(valid, (F.datediff("end_date", "start_date") + 1).cast("bigint")).alias("n_days"),
        F.when(valid, closed).alias("closed"),
        F.when(
            valid,
            F.when(closed, F.lit(TTL_CLOSED_SECONDS)).otherwise(F.lit(TTL_OPEN_SECONDS)).cast("bigint"),
        ).alias("ttl_seconds"),
    )
