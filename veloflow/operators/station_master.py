"""The station master: which name each station id bore when, and reports that follow it.

Trips carry the station's name of their day, with stray spaces and slips.  A
station's name in a month is the one used most; months of one name in a row
form a period.  A period lasts until the next one begins, so a station's
periods neither overlap nor leave gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import week_start
from .sizing import bounded_broadcast
from .stations import endpoints


def station_name_history(trips: DataFrame) -> DataFrame:
    """One row per station and period: station_id, name, valid_from and valid_to (NULL for the last).

    Names count without spaces at their ends; uses with a NULL part or an empty
    name don't count, and on a tie the least name holds.  After the first
    grouping at most one row per station, month and name is left.
    """
    month = F.trunc(F.col("started_at").cast("date"), "month")
    uses = (endpoints(trips).select("station_id", F.trim("name").alias("name"), month.alias("month"))
            .where("station_id IS NOT NULL AND name <> '' AND month IS NOT NULL")
            .groupBy("station_id", "month", "name").agg(F.count(F.lit(1)).alias("uses")))
    monthly = uses.groupBy("station_id", "month").agg(F.min(F.struct(-F.col("uses"), "name")).alias("most"))
    in_order = Window.partitionBy("station_id").orderBy("month")
    before = F.lag("name").over(in_order)
    begins = (monthly.select("station_id", "month", "most.name").withColumn("before", before)
              .where("before IS NULL OR before <> name"))
    return begins.select("station_id", "name", F.col("month").alias("valid_from"),
                         F.lead("month").over(in_order).alias("valid_to"))


def weekly_trips_by_station_master(trips: DataFrame) -> DataFrame:
    """Starts and ends per station id, week and the name valid on the day the trip started.

    Trips are counted per station and day first, so only those counts meet the
    periods.  Every trip counts once as a start and once as an end; the name is
    NULL where no period covers the day.
    """
    def side(name: str, starts: int) -> DataFrame:
        return trips.select(F.col(f"{name}_station_id").alias("station_id"),
                            F.col("started_at").cast("date").alias("day"),
                            F.lit(starts).alias("starts"), F.lit(1 - starts).alias("ends"))

    daily = side("start", 1).unionByName(side("end", 0)).groupBy("station_id", "day").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    periods = bounded_broadcast(station_name_history(trips).withColumnRenamed("station_id", "id"))
    covered = (F.col("station_id") == F.col("id")) & (F.col("day") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    return (daily.join(periods, covered, "left")
            .groupBy("station_id", F.col("name").alias("Station"), week_start("day").alias("WEEK"))
            .agg(F.sum("starts").alias("Starts"), F.sum("ends").alias("Ends")))


_PERIODS = """
u AS (SELECT start_station_id AS station_id, trim(start_station_name, ' ') AS name, started_at FROM ride_history
      UNION ALL SELECT end_station_id, trim(end_station_name, ' '), started_at FROM ride_history),
c AS (SELECT station_id, CAST(date_trunc('month', started_at) AS DATE) AS month, name, count(*) AS uses FROM u
      WHERE station_id IS NOT NULL AND name <> '' AND started_at IS NOT NULL GROUP BY ALL),
m AS (SELECT station_id, month, name FROM c
      QUALIFY row_number() OVER (PARTITION BY station_id, month ORDER BY uses DESC, name) = 1),
b AS (SELECT *, lag(name) OVER (PARTITION BY station_id ORDER BY month) AS before FROM m),
p AS (SELECT station_id, name, month AS valid_from,
             lead(month) OVER (PARTITION BY station_id ORDER BY month) AS valid_to
      FROM b WHERE before IS DISTINCT FROM name)"""

STATION_NAME_HISTORY_SQL = f"WITH {_PERIODS} SELECT * FROM p"

WEEKLY_TRIPS_BY_STATION_MASTER_SQL = f"""
WITH {_PERIODS},
e AS (SELECT start_station_id AS station_id, started_at, 1 AS s, 0 AS e FROM ride_history
      UNION ALL SELECT end_station_id, started_at, 0, 1 FROM ride_history)
SELECT e.station_id, p.name AS Station,
       CAST(date_trunc('week', started_at + INTERVAL 1 DAY) - INTERVAL 1 DAY AS TIMESTAMP) AS WEEK,
       CAST(sum(s) AS BIGINT) AS Starts, CAST(sum(e) AS BIGINT) AS Ends
FROM e LEFT JOIN p ON e.station_id = p.station_id AND CAST(started_at AS DATE) >= valid_from
                  AND (valid_to IS NULL OR CAST(started_at AS DATE) < valid_to)
GROUP BY ALL
"""
