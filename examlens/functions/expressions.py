"""Time, percentage and grading expressions.

Timestamps are ``timestamp_ntz``. Every expression here works on wall-clock
values directly, so results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
SECOND_MICROS = 1_000_000

def epoch() -> Column:
    """1970-01-01 00:00:00 as ``timestamp_ntz``."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal from a ``datetime``, an ISO string or a Column."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start, end) -> Column:
    """Whole microseconds from ``start`` to ``end`` (a long; null if either is null)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def elapsed_seconds(start, end) -> Column:
    """Seconds, with microsecond fractions, from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(float(SECOND_MICROS))


def truncate_second(ts) -> Column:
    ts = _col(ts)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros_between(epoch(), ts), F.lit(SECOND_MICROS)), ts)


def elapsed_whole_seconds(start, end) -> Column:
    """Truncate both timestamps to the whole second, then subtract (a double)."""
    return F.timestamp_diff("SECOND", truncate_second(start), truncate_second(end)).cast("double")


def floor_hour(ts) -> Column:
    """The clock hour containing ``ts``."""
    ts = _col(ts)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros_between(epoch(), ts), F.lit(HOUR_MICROS)), ts)


def ceil_hour(ts) -> Column:
    """The first clock hour at or after ``ts``."""
    ts = _col(ts)
    rest = F.pmod(micros_between(epoch(), ts), F.lit(HOUR_MICROS))
    return F.when(rest == 0, ts).otherwise(F.timestamp_add("MICROSECOND", F.lit(HOUR_MICROS) - rest, ts))


def safe_percent(numerator, denominator) -> Column:
    """``100 * n / d`` rounded half up to 2 decimals from the exact quotient.

    Computed in integers, ``(20000 n + d) div 2d``, so no intermediate rounding
    can move a value across a half-way point. Null when ``d`` is 0 or null.
    Both arguments must be non-negative counts.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    hundredths = F.call_function("div", n * F.lit(20000) + d, d * F.lit(2))
    return F.when(d > 0, hundredths / F.lit(100.0))


def is_exact(left, right) -> Column:
    """Exact string equality (case and white space count); null if either is null."""
    return _col(left) == _col(right)


# The run cursor's text form: year:month:day hour, minutes dropped.
HOUR_STAMP_FORMAT = "yyyy:MM:dd HH"


def hour_stamp(ts) -> Column:
    """Format a timestamp as the run cursor's hour stamp (minutes dropped)."""
    return F.date_format(_col(ts), HOUR_STAMP_FORMAT)


def parse_hour_stamp(text) -> Column:
    """Parse an hour stamp back to a ``timestamp_ntz`` on the hour."""
    return F.to_timestamp_ntz(_col(text), F.lit(HOUR_STAMP_FORMAT))
