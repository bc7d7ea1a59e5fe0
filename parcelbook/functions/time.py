"""Date and time arithmetic for ``timestamp_ntz`` columns.

``date_trunc``, ``timestampdiff`` and ``lit(datetime)`` apply a time zone conversion that shifts
timestamps in a daylight-saving gap. These expressions return the same result in any time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_ntz_lit(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal that supports predicate pushdown."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def timestamp_diff(unit: str, start: Column | str, end: Column | str) -> Column:
    """Return the number of whole units (e.g. ``SECOND``) from ``start`` to ``end``."""
    return F.call_function(
        "div", _to_column(end) - _to_column(start), F.expr(f"INTERVAL 1 {unit}")
    )


def truncate_to_second(timestamp: Column | str) -> Column:
    origin = timestamp_ntz_lit(datetime.min)
    return origin + timestamp_diff("SECOND", origin, timestamp) * F.expr(
        "INTERVAL 1 SECOND"
    )


def truncate_to_day(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the calendar month as a date."""
    return F.trunc(truncate_to_day(timestamp), "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def epoch_micros(timestamp: Column | str) -> Column:
    return timestamp_diff("MICROSECOND", timestamp_ntz_lit(EPOCH), timestamp)


def date_range(start: datetime, end: datetime) -> Column:
    """Return an array of dates from ``start`` (inclusive) to ``end`` (exclusive)."""
    return F.sequence(
        truncate_to_day(timestamp_ntz_lit(start)),
        truncate_to_day(timestamp_ntz_lit(end - timedelta(days=1))),
    )
