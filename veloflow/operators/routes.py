"""Station-to-station routes: the monthly origin-destination matrix and the
busiest routes of each month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import month_of, trip_minutes
from .ranking import top_k_with_ties


def od_flows_monthly(trips: DataFrame) -> DataFrame:
    """Trips and mean minutes per month and (start id, end id), NULL ids grouped."""
    return (
        trips.where(F.col("started_at").isNotNull())
        .groupBy(month_of("started_at").alias("month"), "start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg(trip_minutes()).alias("avg_minutes"))
    )


def top_routes_monthly(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k most used routes by station name in each month, ties at the cut kept."""
    counted = (
        trips.where(F.col("started_at").isNotNull() & F.col("start_station_name").isNotNull()
                    & F.col("end_station_name").isNotNull())
        .groupBy(month_of("started_at").alias("month"), "start_station_name", "end_station_name")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return top_k_with_ties(counted, ["month"], ["start_station_name", "end_station_name"],
                           "trips", k)


OD_FLOWS_MONTHLY_SQL = """
SELECT strftime(started_at, '%Y-%m') AS month, start_station_id, end_station_id, count(*) AS trips,
       avg(date_sub('minute', started_at, ended_at)) AS avg_minutes
FROM ride_history WHERE started_at IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_ROUTES_MONTHLY_SQL = """
WITH g AS (
  SELECT strftime(started_at, '%Y-%m') AS month, start_station_name, end_station_name, count(*) AS trips
  FROM ride_history
  WHERE started_at IS NOT NULL AND start_station_name IS NOT NULL AND end_station_name IS NOT NULL
  GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY trips DESC) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 10
"""
