"""Date and timestamp arithmetic that is independent of the session time zone.

Every window starts and ends at midnight, so a line timestamped exactly 00:00 can fall on the other
side of a boundary from the rest of its day. Time is therefore bucketed into *slots*, two per day: an even
slot is the midnight instant and the following odd slot is the rest of that day. Any window is a range
of whole slots, which turns range joins on timestamps into equi-joins on an integer key.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

OBSERVATION_DAYS = 120
HORIZON_DAYS = 90

SLOTS_PER_DAY = 2
_EPOCH = date(1970, 1, 1)


def days(num_days: int | Column) -> Column:
    """Return an interval of ``num_days`` 24-hour periods."""
    return F.make_dt_interval(F.lit(num_days))


def start_of_day(timestamp: Column) -> Column:
    """Truncate a date or timestamp to midnight, as ``timestamp_ntz``."""
    return timestamp.cast("date").cast("timestamp_ntz")


def full_days_between(start: Column, end: Column) -> Column:
    """Count the complete 24-hour periods from ``start`` to a later ``end``."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def epoch_day(timestamp: Column) -> Column:
    """Return the number of days since 1970-01-01."""
    return F.unix_date(timestamp.cast("date"))


def period_number(timestamp: Column, period_days: int) -> Column:
    """Return the index of the ``period_days``-day tumbling window that contains ``timestamp``."""
    return F.floor(epoch_day(timestamp) / period_days)


def slot(timestamp: Column) -> Column:
    """Return the slot index of a timestamp."""
    return epoch_day(timestamp) * SLOTS_PER_DAY + (
        timestamp > start_of_day(timestamp)
    ).cast("int")


def next_cutoff_day(timestamp: Column) -> Column:
    """Return the first date whose midnight is at or after ``timestamp``: the earliest cutoff that includes it."""
    return F.date_add(
        timestamp.cast("date"), (timestamp > start_of_day(timestamp)).cast("int")
    )


def within_horizon(
    cutoff_day: Column, event_cutoff_day: Column, horizon_days: int
) -> Column:
    """Check whether an event, given by its ``next_cutoff_day``, falls in the label window of ``cutoff_day``."""
    return F.datediff(event_cutoff_day, cutoff_day).between(1, horizon_days)


def date_to_slot(day: date) -> int:
    """Return the slot index of 00:00 on a date."""
    return (day - _EPOCH).days * SLOTS_PER_DAY


def slot_to_date(slot_index: int) -> date:
    """Return the date that a slot belongs to."""
    return _EPOCH + timedelta(days=slot_index // SLOTS_PER_DAY)
