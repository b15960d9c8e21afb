"""Trip durations and distances: exact percentiles, histogram, over-long trips,
round trips, straight-line distance and dockless share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import haversine_km, month_of, trip_minutes

def _group():
    return [F.col("member_casual").alias("CustomerType"), F.col("rideable_type").alias("RideableType")]


def duration_percentiles(trips: DataFrame, percentiles=(0.5, 0.9)) -> DataFrame:
    """Exact median and 90th percentile of whole trip minutes per customer and vehicle type.

    The p-percentile of n sorted values is the value at 1-based position
    ceil(p * n).  Trips are first counted per (group, minutes), so the window
    that accumulates counts sees one row per distinct minute value of a group,
    not one row per trip.
    """
    counted = (
        trips.select(*_group(), trip_minutes().alias("m"))
        .where(F.col("m").isNotNull())
        .groupBy("CustomerType", "RideableType", "m")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    g = Window.partitionBy("CustomerType", "RideableType")
    acc = counted.withColumn("cum", F.sum("c").over(g.orderBy("m").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))).withColumn("n", F.sum("c").over(g))
    aggs = [F.first("n").alias("n")]
    for p in percentiles:
        name = f"p{int(round(p * 100))}"
        target = F.ceil(F.lit(p) * F.col("n"))
        aggs.append(F.min(F.when(F.col("cum") >= target, F.col("m"))).alias(name))
    aggs += [F.min("m").alias("min_minutes"), F.max("m").alias("max_minutes")]
    return acc.groupBy("CustomerType", "RideableType").agg(*aggs)


def duration_histogram(trips: DataFrame) -> DataFrame:
    """Trips per vehicle type in five-minute buckets (-1 negative, 120 for 2 hours or more)."""
    m = trip_minutes()
    bucket = (F.when(m < 0, F.lit(-1)).when(m >= 120, F.lit(120))
              .otherwise(F.floor(m / 5) * 5).cast("int"))
    counted = (
        trips.where(m.isNotNull())
        .groupBy(F.col("rideable_type").alias("RideableType"), bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    total = F.sum("trips").over(Window.partitionBy("RideableType"))
    return counted.withColumn("share", F.col("trips") / total)


def overlong_trips(trips: DataFrame, min_minutes: int = 1440) -> DataFrame:
    """Trips lasting a day or more per month, customer type and vehicle type."""
    m = trip_minutes()
    return (
        trips.where(m >= min_minutes)
        .groupBy(month_of("started_at").alias("month"), *_group())
        .agg(F.count(F.lit(1)).alias("trips"), F.max(m).alias("max_minutes"))
    )


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Share of station-to-station trips that end where they started."""
    return (
        trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy(*_group())
        .agg(F.count(F.lit(1)).alias("trips"),
             F.count(F.when(F.col("start_station_id") == F.col("end_station_id"), 1))
             .alias("round_trips"))
        .withColumn("share", F.col("round_trips") / F.col("trips"))
    )


def trip_distance_by_type(trips: DataFrame) -> DataFrame:
    """Great-circle trip distance per customer and vehicle type."""
    located = trips.where(F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull()
                          & F.col("end_lat").isNotNull() & F.col("end_lng").isNotNull())
    km = haversine_km("start_lat", "start_lng", "end_lat", "end_lng")
    return (
        located.select(*_group(), km.alias("km"))
        .groupBy("CustomerType", "RideableType")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("km").alias("avg_km"),
             F.max("km").alias("max_km"), F.count(F.when(F.col("km") == 0, 1)).alias("zero_km"))
    )


def dockless_share_monthly(trips: DataFrame) -> DataFrame:
    """Share of trips per month and vehicle type that start or end away from a station."""
    no_start = F.col("start_station_id").isNull()
    no_end = F.col("end_station_id").isNull()
    return (
        trips.where(F.col("started_at").isNotNull())
        .groupBy(month_of("started_at").alias("month"), F.col("rideable_type").alias("RideableType"))
        .agg(F.count(F.lit(1)).alias("trips"),
             F.count(F.when(no_start, 1)).alias("dockless_start"),
             F.count(F.when(no_end, 1)).alias("dockless_end"),
             F.count(F.when(no_start | no_end, 1)).alias("_either"))
        .withColumn("dockless_share", F.col("_either") / F.col("trips"))
        .drop("_either")
    )


DURATION_PERCENTILES_SQL = """
WITH t AS (
  SELECT member_casual AS CustomerType, rideable_type AS RideableType,
         date_sub('minute', started_at, ended_at) AS m
  FROM ride_history WHERE date_sub('minute', started_at, ended_at) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY CustomerType, RideableType ORDER BY m) AS pos,
             count(*) OVER (PARTITION BY CustomerType, RideableType) AS n FROM t)
SELECT CustomerType, RideableType, max(n) AS n,
       max(m) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
       max(m) FILTER (WHERE pos = CAST(ceil(0.9 * n) AS BIGINT)) AS p90,
       min(m) AS min_minutes, max(m) AS max_minutes
FROM r GROUP BY 1, 2
"""

DURATION_HISTOGRAM_SQL = """
WITH t AS (
  SELECT rideable_type AS RideableType, date_sub('minute', started_at, ended_at) AS m
  FROM ride_history WHERE date_sub('minute', started_at, ended_at) IS NOT NULL),
b AS (
  SELECT RideableType,
         CAST(CASE WHEN m < 0 THEN -1 WHEN m >= 120 THEN 120 ELSE 5 * floor(m / 5) END AS INTEGER) AS bucket,
         count(*) AS trips
  FROM t GROUP BY 1, 2)
SELECT RideableType, bucket, trips, trips / sum(trips) OVER (PARTITION BY RideableType) AS share FROM b
"""

OVERLONG_TRIPS_SQL = """
SELECT strftime(started_at, '%Y-%m') AS month, member_casual AS CustomerType,
       rideable_type AS RideableType, count(*) AS trips,
       max(date_sub('minute', started_at, ended_at)) AS max_minutes
FROM ride_history WHERE date_sub('minute', started_at, ended_at) >= 1440 GROUP BY 1, 2, 3
"""

ROUND_TRIP_SHARE_SQL = """
SELECT member_casual AS CustomerType, rideable_type AS RideableType, count(*) AS trips,
       count(*) FILTER (WHERE start_station_id = end_station_id) AS round_trips,
       (count(*) FILTER (WHERE start_station_id = end_station_id)) / count(*) AS share
FROM ride_history WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2
"""

TRIP_DISTANCE_BY_TYPE_SQL = """
WITH t AS (
  SELECT member_casual AS CustomerType, rideable_type AS RideableType,
         2 * 6371.0088 * asin(least(1.0, sqrt(
           pow(sin((radians(end_lat) - radians(start_lat)) / 2), 2)
           + cos(radians(start_lat)) * cos(radians(end_lat))
             * pow(sin((radians(end_lng) - radians(start_lng)) / 2), 2)))) AS km
  FROM ride_history
  WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL)
SELECT CustomerType, RideableType, count(*) AS trips, avg(km) AS avg_km, max(km) AS max_km,
       count(*) FILTER (WHERE km = 0) AS zero_km
FROM t GROUP BY 1, 2
"""

DOCKLESS_SHARE_MONTHLY_SQL = """
SELECT strftime(started_at, '%Y-%m') AS month, rideable_type AS RideableType, count(*) AS trips,
       count(*) FILTER (WHERE start_station_id IS NULL) AS dockless_start,
       count(*) FILTER (WHERE end_station_id IS NULL) AS dockless_end,
       (count(*) FILTER (WHERE start_station_id IS NULL OR end_station_id IS NULL)) / count(*) AS dockless_share
FROM ride_history WHERE started_at IS NOT NULL GROUP BY 1, 2
"""
