"""Load windows and default dates for jobs and reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

# The period covered by the warehouse. Its start is the cursor for the initial load.
HISTORY_START = datetime(2020, 1, 1)
HISTORY_END = datetime(2022, 1, 1)

# Cutoff for the first run of a replay and for model training data.
LAST_HALF_YEAR = datetime(2021, 7, 1)


@dataclass(frozen=True)
class Load:
    """Parameters for a single load run.

    The run reads orders and changes dated at or after ``cursor``, with no upper bound, and timestamps
    its output with ``load_time``. A ``strict`` load fails instead of quarantining invalid records.
    """

    cursor: datetime
    load_time: datetime
    strict: bool = False


FULL_LOAD = Load(HISTORY_START, HISTORY_END)


def first_of_month(day: date, month_offset: int = 0) -> datetime:
    """Return midnight on the first day of the month ``month_offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return datetime(year, month + 1, 1)


def next_cursor(
    load_time: datetime, history_start: datetime = HISTORY_START
) -> datetime:
    """Return the next run's cursor: the start of the month before ``load_time``, so that runs overlap."""
    return max(first_of_month(load_time, -1), history_start)
