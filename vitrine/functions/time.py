"""Local calendar of the shop.

Timestamps are stored as UTC instants. The shop reports by its local day and
hour, taken from the IANA zone (never a fixed offset), so daylight-saving rules
of the zone apply automatically.

The expressions below do not depend on ``spark.sql.session.timeZone``:
``from_utc_timestamp`` shifts the instant by the zone's offset at that instant,
and the day and hour are then read from the shifted epoch microseconds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _shifted_micros(ts: Column, tz: str) -> Column:
    return F.unix_micros(F.from_utc_timestamp(ts, tz))


def local_date(ts: Column, tz: str) -> Column:
    """Local calendar date of a UTC instant in zone ``tz``."""
    days = F.floor(_shifted_micros(ts, tz) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_hour(ts: Column, tz: str) -> Column:
    """Local hour of day (0-23) of a UTC instant in zone ``tz``."""
    micros_of_day = F.pmod(_shifted_micros(ts, tz), F.lit(_MICROS_PER_DAY))
    return F.floor(micros_of_day / F.lit(_MICROS_PER_HOUR)).cast("int")


def as_date(value: str | _dt.date) -> _dt.date:
    """Parse an ISO date string on the driver (for parameters only)."""
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def instant(value: _dt.datetime, what: str) -> Column:
    """``value`` as a timestamp literal. A time without a zone is refused: it
    would mean another instant on a machine in another zone."""
    if value.tzinfo is None:
        raise ValueError(f"{what} must be timezone-aware")
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return F.timestamp_micros(F.lit((value - epoch) // _dt.timedelta(microseconds=1)))
