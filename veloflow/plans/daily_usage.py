"""Usage over trailing windows, from one small stored summary per day.

A summary holds exact counts and three sketches of a day's trips: distinct
stations, distinct routes and trip minutes.  Summaries merge without the trips
they came from, so new trips are added to their days, and any window is
answered, from the stored summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..functions import month_of, trip_minutes
from ..session import saved
from ..sources.fact_table import replace_partitions

# 2**14 registers: a standard error below 1 %.  Minutes within about 0.3 % of their rank.
DISTINCT_BITS = 14
QUANTILE_SIZE = 1000
COLUMNS = "Day DATE, trips BIGINT, n BIGINT, stations BINARY, routes BINARY, minutes BINARY"
PART = "usage_month"


def summarise_days(trips: DataFrame) -> DataFrame:
    """One summary per day with trips; trips without a start time are left out."""
    start, end = F.col("start_station_id"), F.col("end_station_id")
    route = F.when(start.isNotNull() & end.isNotNull(), F.concat(F.length(start).cast("string"), F.lit(":"), start, end))
    stations = F.hll_union(F.hll_sketch_agg(start, DISTINCT_BITS), F.hll_sketch_agg(end, DISTINCT_BITS))
    return (trips.where("started_at IS NOT NULL").withColumn("_minutes", trip_minutes())
            .groupBy(F.col("started_at").cast("date").alias("Day"))
            .agg(F.count(F.lit(1)).alias("trips"), F.count("_minutes").alias("n"), stations.alias("stations"),
                 F.hll_sketch_agg(route, DISTINCT_BITS).alias("routes"),
                 F.kll_sketch_agg_bigint("_minutes", QUANTILE_SIZE).alias("minutes")))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per ``Day`` from any number of them."""
    return summaries.groupBy("Day").agg(
        F.sum("trips").alias("trips"), F.sum("n").alias("n"), F.hll_union_agg("stations").alias("stations"),
        F.hll_union_agg("routes").alias("routes"), F.kll_merge_agg_bigint("minutes", QUANTILE_SIZE).alias("minutes"))


def _store(spark: SparkSession, name: str, location: str, summaries: DataFrame) -> None:
    rows = summaries.withColumn(PART, month_of("Day"))
    replace_partitions(spark, name, rows.repartition(PART), PART, location)


def create_daily_usage(spark: SparkSession, name: str, location: str, trips: DataFrame) -> str:
    """Create the table ``name`` of daily summaries of ``trips`` at ``location``."""
    storage.make_dirs(location)
    spark.sql(f"CREATE TABLE {name} ({COLUMNS}, {PART} STRING) USING parquet PARTITIONED BY ({PART}) "
              f"LOCATION '{location}/base'")
    _store(spark, name, location, summarise_days(trips))
    return name


def add_trips(spark: SparkSession, name: str, location: str, trips: DataFrame) -> None:
    """Add new trips to the summaries of their days; only the months they touch are rewritten."""
    new = saved(summarise_days(trips), "usage-of-new-trips")
    months = [row[0] for row in new.select(month_of("Day")).distinct().collect()]
    if months:
        old = spark.table(name).where(F.col(PART).isin(months)).select(*new.columns)
        _store(spark, name, location, merge_summaries(old.unionByName(new)))


def rolling_usage(spark: SparkSession, name: str, days: int = 28) -> DataFrame:
    """Per day with trips, usage over it and the ``days - 1`` days before.

    ``trips`` and ``n`` (trips with a duration) are exact, ``stations`` and
    ``routes`` estimates, and ``p50`` and ``p90`` minutes that occurred.
    """
    stored = spark.table(name).drop(PART)
    ends = F.explode(F.sequence("Day", F.date_add("Day", days - 1)))
    windows = merge_summaries(stored.withColumn("_end", ends).drop("Day").withColumnRenamed("_end", "Day")
                              .join(spark.table(name).select("Day"), "Day", "left_semi"))
    quantiles = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("minutes", F.lit(p))).alias(f"p{p * 100:.0f}")
                 for p in (0.5, 0.9)]
    return windows.select("Day", "trips", *[F.hll_sketch_estimate(c).alias(c) for c in ("stations", "routes")],
                          "n", *quantiles)


# Expected result as DuckDB SQL, but with exact numbers of stations and routes, and with the minutes
# of each window counted by value.
EXACT_WINDOWS_SQL = """
WITH t AS (SELECT CAST(started_at AS DATE) AS Day, start_station_id AS s, end_station_id AS e,
                  date_sub('minute', started_at, ended_at) AS m FROM trips WHERE started_at IS NOT NULL),
d AS (SELECT DISTINCT Day FROM t)
SELECT d.Day, count(*) AS trips,
       len(list_distinct(list_concat(list(s) FILTER (s IS NOT NULL), list(e) FILTER (e IS NOT NULL)))) AS stations,
       count(DISTINCT CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN (s, e) END) AS routes,
       count(m) AS n, list(m) FILTER (m IS NOT NULL) AS minutes
FROM d JOIN t ON t.Day BETWEEN d.Day - 27 AND d.Day GROUP BY d.Day
"""
