"""Scalar Column expressions shared by all jobs; all run inside the JVM."""
from .time import (day_start, month_of, months_between_months, trip_minutes,
                   week_start, weekday_name)

__all__ = [
    "day_start", "month_of", "months_between_months",
     "trip_minutes", "week_start", "weekday_name",
]
