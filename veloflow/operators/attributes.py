"""Per-trip derived attributes: the scalar expressions the reports group by,
exposed row by row so they can be inspected and checked on their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import day_start, round_half_away, trip_minutes, week_start, weekday_name
from ..schema import TRIP_COLUMNS


def trip_projection(trips: DataFrame) -> DataFrame:
    """The 13 trip columns in file order (hides the partition column)."""
    return trips.select(*TRIP_COLUMNS)


def weekday_names(trips: DataFrame) -> DataFrame:
    return trips.select("ride_id", "started_at", weekday_name("started_at").alias("DayOfWeek"))


def trip_minutes_of(trips: DataFrame) -> DataFrame:
    return trips.select("ride_id", "started_at", "ended_at", trip_minutes().alias("minutes"))


def week_starts(trips: DataFrame) -> DataFrame:
    return trips.select("ride_id", "started_at", week_start("started_at").alias("WEEK"))


def day_starts(trips: DataFrame) -> DataFrame:
    return trips.select("ride_id", "started_at", day_start("started_at").alias("Day"))


def rounded_mean_minutes(trips: DataFrame) -> DataFrame:
    """Mean whole minutes per vehicle type: exact mean and the two-decimal value
    rounded half away from zero."""
    return trips.groupBy(F.col("rideable_type").alias("RideableType")).agg(
        F.sum(trip_minutes()).alias("total_minutes"), F.count(trip_minutes()).alias("trips"),
        round_half_away(F.avg(trip_minutes()), 2).alias("mean_minutes"))


TRIP_PROJECTION_SQL = f"SELECT {', '.join(TRIP_COLUMNS)} FROM ride_history"

WEEKDAY_NAMES_SQL = "SELECT ride_id, started_at, dayname(started_at) AS DayOfWeek FROM ride_history"

TRIP_MINUTES_SQL = """
SELECT ride_id, started_at, ended_at, date_sub('minute', started_at, ended_at) AS minutes
FROM ride_history
"""

WEEK_STARTS_SQL = """
SELECT ride_id, started_at,
       CAST(date_trunc('week', started_at + INTERVAL 1 DAY) - INTERVAL 1 DAY AS TIMESTAMP) AS WEEK
FROM ride_history
"""

DAY_STARTS_SQL = """
SELECT ride_id, started_at, CAST(date_trunc('day', started_at) AS TIMESTAMP) AS Day FROM ride_history
"""

ROUNDED_MEAN_MINUTES_SQL = """
WITH t AS (SELECT rideable_type, date_sub('minute', started_at, ended_at) AS m FROM ride_history)
SELECT rideable_type AS RideableType, sum(m) AS total_minutes, count(m) AS trips,
       CASE WHEN count(m) = 0 THEN NULL
            ELSE CAST(sign(sum(m)) * ((200 * abs(sum(m)) + count(m)) // (2 * count(m))) AS DOUBLE) / 100
       END AS mean_minutes
FROM t GROUP BY 1
"""
