"""Column expressions shared by the jobs."""

from tripgraph.functions.timeaxis import (
    hour_from_minute,
    hour_of_week,
    minute_of_week,
    monday_weekday,
)

__all__ = ["hour_from_minute", "hour_of_week", "minute_of_week", "monday_weekday"]
