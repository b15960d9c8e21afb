"""Demand over time: hourly profile, member share, rolling and yearly trends,
weekly station rankings and week-over-week change.

All of them aggregate first (partial aggregation, so hot keys combine
map-side) and only then apply windows or joins, on tables whose size is
bounded by the calendar times the number of stations, never by trip count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import month_of, trip_minutes, week_start, weekday_name
from ..functions.time import month_index
from .ranking import top_k_with_ties


def hourly_demand_profile(trips: DataFrame) -> DataFrame:
    """Trips and mean minutes per customer type, start weekday and start hour."""
    return (
        trips.where(F.col("started_at").isNotNull())
        .groupBy(F.col("member_casual").alias("CustomerType"),
                 weekday_name("started_at").alias("DayOfWeek"),
                 F.hour("started_at").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg(trip_minutes()).alias("avg_minutes"))
    )


def member_share_daily(trips: DataFrame) -> DataFrame:
    """Daily trips, member and casual trips, and the members' share."""
    return (
        trips.where(F.col("started_at").isNotNull())
        .groupBy(F.col("started_at").cast("date").alias("Day"))
        .agg(F.count(F.lit(1)).alias("trips"),
             F.count(F.when(F.col("member_casual") == "member", 1)).alias("members"),
             F.count(F.when(F.col("member_casual") == "casual", 1)).alias("casuals"))
        .withColumn("member_share", F.col("members") / F.col("trips"))
    )


def rolling_7day_trips(trips: DataFrame) -> DataFrame:
    """Daily trips per customer type with the trailing seven calendar days' total."""
    daily = (
        trips.where(F.col("started_at").isNotNull())
        .groupBy(F.col("member_casual").alias("CustomerType"),
                 F.col("started_at").cast("date").alias("Day"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    w = Window.partitionBy("CustomerType").orderBy(F.unix_date("Day")).rangeBetween(-6, 0)
    return daily.withColumn("trips_7d", F.sum("trips").over(w))


def monthly_trend_yoy(trips: DataFrame) -> DataFrame:
    """Monthly trips per customer type against the same month one year earlier."""
    monthly = (
        trips.where(F.col("started_at").isNotNull())
        .groupBy(month_of("started_at").alias("month"),
                 F.col("member_casual").alias("CustomerType"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .withColumn("_mi", month_index("month"))
    )
    prev = monthly.select((F.col("_mi") + 12).alias("_mi"), F.col("CustomerType").alias("_ct"),
                          F.col("trips").alias("prev_year_trips"))
    joined = monthly.join(
        prev, (monthly["_mi"] == prev["_mi"]) & monthly["CustomerType"].eqNullSafe(prev["_ct"]),
        "left")
    return joined.select(
        "month", "CustomerType", "trips", "prev_year_trips",
        (F.col("trips") / F.col("prev_year_trips") - 1).alias("yoy_ratio"))


def station_week_over_week(trips: DataFrame) -> DataFrame:
    """Weekly departures per start station id, with last week's count and the change."""
    weekly = (
        trips.where(F.col("start_station_id").isNotNull() & F.col("started_at").isNotNull())
        .groupBy("start_station_id", week_start("started_at").alias("WEEK"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    prev = weekly.select(F.col("start_station_id").alias("_sid"),
                         (F.col("WEEK") + F.expr("INTERVAL 7 DAYS")).alias("_wk"),
                         F.col("trips").alias("_prev"))
    joined = weekly.join(prev, (weekly["start_station_id"] == prev["_sid"])
                         & (weekly["WEEK"] == prev["_wk"]), "left")
    prev_trips = F.coalesce(F.col("_prev"), F.lit(0)).cast("bigint")
    return joined.select("start_station_id", "WEEK", "trips",
                         prev_trips.alias("prev_week_trips"),
                         (F.col("trips") - prev_trips).alias("change"))


def top10_start_stations_weekly(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest start station names of each week, ties at the cut kept."""
    weekly = (
        trips.where(F.col("start_station_name").isNotNull() & F.col("started_at").isNotNull())
        .groupBy(F.col("start_station_name").alias("Station"),
                 week_start("started_at").alias("WEEK"))
        .agg(F.count(F.lit(1)).alias("TripsCount"))
    )
    return top_k_with_ties(weekly, ["WEEK"], ["Station"], "TripsCount", k)


HOURLY_DEMAND_PROFILE_SQL = """
SELECT member_casual AS CustomerType, dayname(started_at) AS DayOfWeek,
       CAST(hour(started_at) AS INTEGER) AS hour, count(*) AS trips,
       avg(date_sub('minute', started_at, ended_at)) AS avg_minutes
FROM ride_history WHERE started_at IS NOT NULL GROUP BY 1, 2, 3
"""

MEMBER_SHARE_DAILY_SQL = """
SELECT CAST(started_at AS DATE) AS Day, count(*) AS trips,
       count(*) FILTER (WHERE member_casual = 'member') AS members,
       count(*) FILTER (WHERE member_casual = 'casual') AS casuals,
       (count(*) FILTER (WHERE member_casual = 'member')) / count(*) AS member_share
FROM ride_history WHERE started_at IS NOT NULL GROUP BY 1
"""

ROLLING_7DAY_TRIPS_SQL = """
WITH d AS (
  SELECT member_casual AS CustomerType, CAST(started_at AS DATE) AS Day, count(*) AS trips
  FROM ride_history WHERE started_at IS NOT NULL GROUP BY 1, 2)
SELECT a.CustomerType, a.Day, a.trips,
       (SELECT sum(b.trips) FROM d b
        WHERE b.CustomerType IS NOT DISTINCT FROM a.CustomerType
          AND b.Day BETWEEN a.Day - INTERVAL 6 DAY AND a.Day)::BIGINT AS trips_7d
FROM d a
"""

MONTHLY_TREND_YOY_SQL = """
WITH m AS (
  SELECT strftime(started_at, '%Y-%m') AS month, member_casual AS CustomerType, count(*) AS trips
  FROM ride_history WHERE started_at IS NOT NULL GROUP BY 1, 2)
SELECT a.month, a.CustomerType, a.trips, b.trips AS prev_year_trips,
       a.trips / b.trips - 1 AS yoy_ratio
FROM m a LEFT JOIN m b
  ON b.CustomerType IS NOT DISTINCT FROM a.CustomerType
 AND strptime(b.month || '-01', '%Y-%m-%d') + INTERVAL 12 MONTH = strptime(a.month || '-01', '%Y-%m-%d')
"""

STATION_WEEK_OVER_WEEK_SQL = """
WITH w AS (
  SELECT start_station_id,
         CAST(date_trunc('week', started_at + INTERVAL 1 DAY) - INTERVAL 1 DAY AS TIMESTAMP) AS WEEK,
         count(*) AS trips
  FROM ride_history WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL GROUP BY 1, 2)
SELECT a.start_station_id, a.WEEK, a.trips, coalesce(b.trips, 0) AS prev_week_trips,
       a.trips - coalesce(b.trips, 0) AS change
FROM w a LEFT JOIN w b ON a.start_station_id = b.start_station_id AND b.WEEK + INTERVAL 7 DAY = a.WEEK
"""

TOP10_START_STATIONS_WEEKLY_SQL = """
WITH w AS (
  SELECT start_station_name AS Station,
         CAST(date_trunc('week', started_at + INTERVAL 1 DAY) - INTERVAL 1 DAY AS TIMESTAMP) AS WEEK,
         count(*) AS TripsCount
  FROM ride_history WHERE start_station_name IS NOT NULL AND started_at IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY WEEK ORDER BY TripsCount DESC) AS INTEGER) AS rank FROM w)
SELECT Station, WEEK, TripsCount, rank FROM r WHERE rank <= 10
"""
