"""Per-trip derived values as Spark column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from velolake.schema import PERIOD_FIRST, PERIOD_LAST

# Mean Earth radius in metres used for straight-line trip distances.
EARTH_RADIUS_M = 6371000.0

# Duration category bounds in milliseconds: under 10 minutes is short,
# under 30 minutes medium, anything longer long.
SHORT_LIMIT_MS = 600000
LONG_LIMIT_MS = 1800000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_period(date_col="started_at_date", first: dt.date = PERIOD_FIRST, last: dt.date = PERIOD_LAST) -> Column:
    """True when the date lies in the period, both ends included; null dates are out."""
    return _col(date_col).between(F.lit(first), F.lit(last))


def duration_ms(start="started_at", end="ended_at") -> Column:
    """Whole milliseconds from start to end; null if either is null, may be negative."""
    return F.timestamp_diff("MILLISECOND", _col(start), _col(end))


def duration_category(ms="duration_ms", short_ms: int = SHORT_LIMIT_MS, long_ms: int = LONG_LIMIT_MS) -> Column:
    """'unknown' for null or non-positive durations, else short, medium or long."""
    ms = _col(ms)
    return (
        F.when(ms.isNull() | (ms <= 0), F.lit("unknown"))
        .when(ms < short_ms, F.lit("short"))
        .when(ms < long_ms, F.lit("medium"))
        .otherwise(F.lit("long"))
    )


def haversine_m(lat1="start_lat", lng1="start_lng", lat2="end_lat", lng2="end_lng") -> Column:
    """Great-circle distance in metres, unrounded; null unless all four are set."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlmb = F.radians(_col(lng2) - _col(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # Clamp rounding noise; least() would skip nulls, so use when().
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def distance_m(lat1="start_lat", lng1="start_lng", lat2="end_lat", lng2="end_lng") -> Column:
    """Haversine distance rounded half up to whole metres, as bigint."""
    return F.floor(haversine_m(lat1, lng1, lat2, lng2) + F.lit(0.5)).cast("bigint")


def speed_kmh(distance="distance_m", duration="duration_ms") -> Column:
    """Straight-line speed in km/h from metres and milliseconds (a ratio of sums when summed)."""
    return F.try_divide(_col(distance).cast("double") * F.lit(3600.0), _col(duration).cast("double"))


def iso_day_of_week(date_col="started_at_date") -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(_col(date_col)) + 1).cast("int")


def is_weekend(date_col="started_at_date") -> Column:
    return F.weekday(_col(date_col)) >= 5


def ratio(numerator, denominator) -> Column:
    """Double ratio that is null rather than an error for a zero denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def days_of_type(first: dt.date, last: dt.date, weekend: bool) -> int:
    """Calendar days of one type (weekend or weekday) in a closed date range."""
    n = 0
    d = first
    while d <= last:
        if (d.weekday() >= 5) == weekend:
            n += 1
        d += dt.timedelta(days=1)
    return n
