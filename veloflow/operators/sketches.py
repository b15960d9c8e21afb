"""Approximate answers with bounded error from one pass over the trips.

* distinct counts: HyperLogLog++ (``approx_count_distinct``) at 1% relative
  standard deviation;
* quantiles: Spark's Greenwald-Khanna quantile summary (``percentile_approx``)
  with accuracy 10 000, i.e. rank error of at most 0.01% of n, which is well
  inside the 1% asked for; the returned values are observed values;
* heavy hitters: one grouped count, whose result is bounded by the station pairs.

All three merge partial states map-side; no task sees more than its input
split and a summary of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import month_of, trip_minutes, week_start
from ..session import saved
from .sizing import bounded_broadcast

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def approx_duration_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of whole trip minutes per
    customer and vehicle type, with the exact count of trips."""
    m = trip_minutes()
    q = F.percentile_approx(m, [0.5, 0.9, 0.99], accuracy)
    return (
        trips.where(m.isNotNull())
        .groupBy(F.col("member_casual").alias("CustomerType"),
                 F.col("rideable_type").alias("RideableType"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("CustomerType", "RideableType", "n",
                F.col("_q")[0].cast("bigint").alias("p50"),
                F.col("_q")[1].cast("bigint").alias("p90"),
                F.col("_q")[2].cast("bigint").alias("p99"))
    )


def approx_distinct_routes_weekly(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Trips and the approximate number of distinct directed station-to-station routes per week."""
    return (
        trips.where(F.col("started_at").isNotNull() & F.col("start_station_id").isNotNull()
                    & F.col("end_station_id").isNotNull())
        .groupBy(week_start("started_at").alias("WEEK"))
        .agg(F.count(F.lit(1)).alias("trips"),
             F.approx_count_distinct(F.struct("start_station_id", "end_station_id"), rsd)
             .alias("routes"))
    )


def approx_distinct_stations_monthly(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Trips and the approximate number of distinct start and end station ids per month."""
    return (
        trips.where(F.col("started_at").isNotNull())
        .groupBy(month_of("started_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"),
             F.approx_count_distinct("start_station_id", rsd).alias("start_stations"),
             F.approx_count_distinct("end_station_id", rsd).alias("end_stations"))
    )


def approx_heavy_hitter_routes(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Directed routes (station id pairs) carrying at least ``share`` of all routed trips."""
    routes = (trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
              .groupBy("start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("est_trips")))
    total = routes.agg(F.sum("est_trips").alias("total"))
    # ``total`` has one row.
    return (routes.join(F.broadcast(total), F.col("est_trips") >= F.lit(share) * F.col("total"))
            .select("start_station_id", "end_station_id", "est_trips"))


def stratified_sample(trips: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction``; ``weight`` scales back up.

    A hash of the seed, the row's values and the number of its copy decides, so
    every stratum (month and customer type) is sampled at the stated fraction,
    equal rows are drawn one by one, and the same seed draws the same rows
    however the input is split.  Only row hashes are shuffled, and rows that
    repeat, which are counted before their copies are numbered.
    """
    columns, steps = trips.columns, 1 << 40

    def drawn(copy: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), copy, *columns), F.lit(steps)) < int(fraction * steps)

    hashed = trips.withColumn("_row", F.xxhash64(*columns))
    repeated = saved(hashed.groupBy("_row").count().where("count > 1").select("_row"), "repeated-rows")
    known = bounded_broadcast(repeated)
    single = hashed.join(known, "_row", "left_anti").where(drawn(F.lit(0).cast("long")))
    # Copies are numbered in blocks, so that no row holds a long list.
    counted = hashed.join(known, "_row", "left_semi").groupBy(*columns).count()
    blocks = counted.withColumn("_first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1, F.lit(4096))))
    last = F.least(F.col("_first") + 4095, F.col("count") - 1)
    copies = blocks.withColumn("_copy", F.explode(F.sequence("_first", last))).where(drawn(F.col("_copy")))
    return single.select(*columns).unionByName(copies.select(*columns)).withColumn("weight", F.lit(1.0 / fraction))


APPROX_DISTINCT_ROUTES_WEEKLY_SQL = """
SELECT CAST(date_trunc('week', started_at + INTERVAL 1 DAY) - INTERVAL 1 DAY AS TIMESTAMP) AS WEEK,
       count(*) AS trips, count(DISTINCT (start_station_id, end_station_id)) AS routes
FROM ride_history
WHERE started_at IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY 1
"""

APPROX_DISTINCT_STATIONS_MONTHLY_SQL = """
SELECT strftime(started_at, '%Y-%m') AS month, count(*) AS trips,
       count(DISTINCT start_station_id) AS start_stations, count(DISTINCT end_station_id) AS end_stations
FROM ride_history WHERE started_at IS NOT NULL GROUP BY 1
"""
