"""Time bucketing by day, week and eight-hour slot, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_HOURS = 8
SLOTS_PER_DAY = 24 // SLOT_HOURS


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def day_of(time: Column | str) -> Column:
    """Return the calendar date of a ``timestamp_ntz``."""
    return (F.col(time) if isinstance(time, str) else time).cast("date")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def is_slot(time: Column | str) -> Column:
    """Check whether a timestamp is on a slot boundary: 00:00, 08:00 or 16:00."""
    return (F.hour(time) % SLOT_HOURS == 0) & (F.minute(time) == 0)


def slot_number(time: Column | str) -> Column:
    """Return a timestamp's slot index since the Unix epoch. Consecutive slots differ by 1."""
    return F.unix_date(day_of(time)) * SLOTS_PER_DAY + F.floor(
        F.hour(time) / SLOT_HOURS
    )


def slot_time(number: Column) -> Column:
    """Return the start timestamp for a slot index."""
    return _epoch() + F.expr(f"INTERVAL {SLOT_HOURS} HOURS") * number


def utc_wall_time(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return _epoch() + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(timestamp)
