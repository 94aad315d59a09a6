"""Time arithmetic that does not depend on the session time zone.

Month buckets are UTC calendar months; elapsed times count whole 24-hour or
60-minute spans truncated toward zero, never calendar boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of ``ts``, as a date."""
    micros = F.unix_micros(_col(ts))
    days = ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def _whole_units(end: Column | str, start: Column | str, unit_micros: int) -> Column:
    """Whole ``unit_micros`` spans from ``start`` to ``end``, truncated toward zero.

    Works on exact integer microseconds: the remainder is taken off before the
    one division, so no rounding can push a value over a unit boundary.
    """
    delta = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    magnitude = F.abs(delta)
    whole = ((magnitude - F.pmod(magnitude, F.lit(unit_micros))) / F.lit(unit_micros)).cast("bigint")
    return F.when(delta < 0, -whole).otherwise(whole)


def whole_days_between(end: Column | str, start: Column | str) -> Column:
    """Whole 24-hour days from ``start`` to ``end``, truncated toward zero."""
    return _whole_units(end, start, _MICROS_PER_DAY)


def whole_hours_between(end: Column | str, start: Column | str) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero."""
    return _whole_units(end, start, _MICROS_PER_HOUR)


def hours_between(end: Column | str, start: Column | str) -> Column:
    """Hours from ``start`` to ``end`` as a double, negative when ``end`` is earlier."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(_MICROS_PER_HOUR))
