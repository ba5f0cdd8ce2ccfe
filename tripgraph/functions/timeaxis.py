"""The weekly time axis.

A timestamp is placed on a line of fractional hours starting Monday 00:00
(0.0) and ending just before the next Monday (168.0). Seconds are ignored, so
the axis has 10,080 possible values, one per minute of the week. The week is a
line, not a circle: Sunday 23:59 and Monday 00:00 are the farthest apart.

All expressions are built-in Spark functions on wall-clock fields, so they run
inside whole-stage code generation and need no time zone when applied to
``timestamp_ntz`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def monday_weekday(ts: Column | str) -> Column:
    """Day index with Monday = 0 through Sunday = 6."""
    return F.weekday(_col(ts))


def hour_of_week(ts: Column | str) -> Column:
    """``(weekday * 24 + hour) + minute / 60.0`` as a double."""
    ts = _col(ts)
    return (monday_weekday(ts) * 24 + F.hour(ts)) + F.minute(ts) / F.lit(60.0)


def minute_of_week(ts: Column | str) -> Column:
    """Whole minutes since Monday 00:00, 0 to 10079, as an int."""
    ts = _col(ts)
    return monday_weekday(ts) * 1440 + F.hour(ts) * 60 + F.minute(ts)


def hour_from_minute(minute: Column | str) -> Column:
    """The hour-of-week value of a minute of the week.

    Bit-for-bit equal to :func:`hour_of_week` of any timestamp in that minute,
    because it performs the same integer part plus ``minute / 60.0``.
    """
    m = _col(minute)
    return F.floor(m / 60).cast("int") + (m % 60) / F.lit(60.0)
