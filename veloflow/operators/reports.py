"""The four published trip reports.

* average whole-minute duration per customer type, vehicle type and weekday,
* trips per start station name and week,
* trips per end station name and (start) week,
* trips per start day, customer type and vehicle type.

They scan the whole trip table with no filter: negative durations, NULL
stations and NULL times all reach the results, and NULL is a group of its own.
Weeks start on Sunday.  Each report is a single partial/final hash aggregate,
so a hot key (the NULL station, one busy day) is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import day_start, round_half_away, trip_minutes, week_start, weekday_name

# Names of the published report views.
REPORT_VIEWS = (
    "Avg_Trip_Duration_DOW",
    "Top_Start_Stations_Weekly",
    "Top_End_Stations_Weekly",
    "Trips_Count_Per_Customer_Bike_Daily",
)


def duration_by_weekday(trips: DataFrame) -> DataFrame:
    """Unordered mean whole-minute duration per customer, vehicle and start weekday
    (also usable on a stream)."""
    return trips.groupBy(
        F.col("member_casual").alias("CustomerType"),
        F.col("rideable_type").alias("RideableType"),
        weekday_name("started_at").alias("DayOfWeek"),
    ).agg(round_half_away(F.avg(trip_minutes()), 2).alias("TripDurationMins"))


def avg_trip_duration_dow(trips: DataFrame) -> DataFrame:
    """Mean whole-minute duration per customer type, vehicle type and start weekday."""
    return duration_by_weekday(trips).orderBy("CustomerType", "RideableType", "DayOfWeek")


def station_week_counts(trips: DataFrame, station_col: str = "start_station_name") -> DataFrame:
    """Unordered trips per station name and start week (also usable on a stream)."""
    return (trips.groupBy(F.col(station_col).alias("Station"), week_start("started_at").alias("WEEK"))
            .agg(F.count(F.lit(1)).alias("TripsCount")))


def _station_weekly(trips: DataFrame, station_col: str) -> DataFrame:
    return station_week_counts(trips, station_col).orderBy(
        F.col("WEEK").asc_nulls_first(), F.col("TripsCount").desc(),
        F.col("Station").asc_nulls_first())


def top_start_stations_weekly(trips: DataFrame) -> DataFrame:
    """Trips per start station name and week, every group kept."""
    return _station_weekly(trips, "start_station_name")


def top_end_stations_weekly(trips: DataFrame) -> DataFrame:
    """Trips per end station name and the week the trip started, every group kept."""
    return _station_weekly(trips, "end_station_name")


def daily_counts(trips: DataFrame) -> DataFrame:
    """Unordered trips per customer, vehicle and start day (also usable on a stream)."""
    return trips.groupBy(
        F.col("member_casual").alias("CustomerType"),
        F.col("rideable_type").alias("RideableType"),
        day_start("started_at").alias("Day"),
    ).agg(F.count(F.lit(1)).alias("TripsCount"))


def trips_per_customer_bike_daily(trips: DataFrame) -> DataFrame:
    """Trips per start day, customer type and vehicle type."""
    return daily_counts(trips).orderBy("Day", "CustomerType", "RideableType")


# Spark SQL bodies of the published views over a trip table; ``{table}`` is the
# table name.  They compute exactly what the functions above compute.
REPORT_VIEW_SQL = {
    "Avg_Trip_Duration_DOW": """
        SELECT member_casual AS CustomerType, rideable_type AS RideableType,
               date_format(CAST(started_at AS DATE), 'EEEE') AS DayOfWeek,
               round(avg((ended_at - started_at) div INTERVAL '1' MINUTE), 2) AS TripDurationMins
        FROM {table}
        GROUP BY 1, 2, 3
        ORDER BY CustomerType, RideableType, DayOfWeek""",
    "Top_Start_Stations_Weekly": """
        SELECT start_station_name AS Station,
               CAST(date_sub(CAST(started_at AS DATE), dayofweek(CAST(started_at AS DATE)) - 1)
                    AS TIMESTAMP_NTZ) AS WEEK,
               count(1) AS TripsCount
        FROM {table}
        GROUP BY 1, 2
        ORDER BY WEEK ASC NULLS FIRST, TripsCount DESC, Station ASC NULLS FIRST""",
    "Top_End_Stations_Weekly": """
        SELECT end_station_name AS Station,
               CAST(date_sub(CAST(started_at AS DATE), dayofweek(CAST(started_at AS DATE)) - 1)
                    AS TIMESTAMP_NTZ) AS WEEK,
               count(1) AS TripsCount
        FROM {table}
        GROUP BY 1, 2
        ORDER BY WEEK ASC NULLS FIRST, TripsCount DESC, Station ASC NULLS FIRST""",
    "Trips_Count_Per_Customer_Bike_Daily": """
        SELECT member_casual AS CustomerType, rideable_type AS RideableType,
               CAST(CAST(started_at AS DATE) AS TIMESTAMP_NTZ) AS Day,
               count(1) AS TripsCount
        FROM {table}
        GROUP BY 1, 2, 3
        ORDER BY Day, CustomerType, RideableType""",
}


def publish_report_views(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """Create or replace the four report views over a catalog trip table.

    The views are plain SQL views, re-planned on every read, so rows appended to
    the table later show up without publishing again.  Returns one row per view
    with its current row count.
    """
    prefix = f"{database}." if database else ""
    rows = []
    for view in REPORT_VIEWS:
        body = REPORT_VIEW_SQL[view].format(table=table)
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}{view} AS {body}")
        rows.append(spark.table(f"{prefix}{view}").select(
            F.lit(view).alias("view_name"), F.count(F.lit(1)).alias("rows")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# Expected result as DuckDB SQL of each report over the ``ride_history`` table.
# Durations use DuckDB's whole-minute difference; the two-decimal mean is
# rounded half away from zero with integer arithmetic on sum and count.
AVG_TRIP_DURATION_DOW_SQL = """
WITH t AS (
  SELECT member_casual, rideable_type, dayname(started_at) AS dow,
         date_sub('minute', started_at, ended_at) AS m
  FROM ride_history)
SELECT member_casual AS CustomerType, rideable_type AS RideableType, dow AS DayOfWeek,
       CASE WHEN count(m) = 0 THEN NULL
            ELSE CAST(sign(sum(m)) * ((200 * abs(sum(m)) + count(m)) // (2 * count(m))) AS DOUBLE) / 100
       END AS TripDurationMins
FROM t GROUP BY 1, 2, 3
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
"""

TOP_START_STATIONS_WEEKLY_SQL = """
SELECT start_station_name AS Station,
       CAST(date_trunc('week', started_at + INTERVAL 1 DAY) - INTERVAL 1 DAY AS TIMESTAMP) AS WEEK,
       count(*) AS TripsCount
FROM ride_history GROUP BY 1, 2
ORDER BY WEEK NULLS FIRST, TripsCount DESC, Station NULLS FIRST
"""

TOP_END_STATIONS_WEEKLY_SQL = """
SELECT end_station_name AS Station,
       CAST(date_trunc('week', started_at + INTERVAL 1 DAY) - INTERVAL 1 DAY AS TIMESTAMP) AS WEEK,
       count(*) AS TripsCount
FROM ride_history GROUP BY 1, 2
ORDER BY WEEK NULLS FIRST, TripsCount DESC, Station NULLS FIRST
"""

TRIPS_PER_CUSTOMER_BIKE_DAILY_SQL = """
SELECT member_casual AS CustomerType, rideable_type AS RideableType,
       CAST(date_trunc('day', started_at) AS TIMESTAMP) AS Day, count(*) AS TripsCount
FROM ride_history GROUP BY 1, 2, 3
ORDER BY Day NULLS FIRST, CustomerType NULLS FIRST, RideableType NULLS FIRST
"""
