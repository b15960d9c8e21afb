"""Peak number of rides in progress per day.

A ride is in progress over [started_at, ended_at).  Per day D the count at an
instant t is the rides carried in from earlier days (started before D and
still running at midnight) plus the running sum of starts (+1) and ends (-1)
of day D up to and including t.  The peak is reached at midnight or at a start
instant.

The running sum is computed without putting a whole day in one task:

1. events are counted per instant (a partial aggregate);
2. instants are grouped into minute buckets; inside a bucket a window gives the
   running sum and the bucket's best prefix (value and earliest instant);
3. per day, a window over the day's buckets (at most 1440) adds the net of the
   earlier buckets;
4. carry-in per day is a running sum over the per-day net of starts and ends:
   a window per year over its days, plus the totals of earlier years (one row
   per year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_concurrent_rides(trips: DataFrame) -> DataFrame:
    valid = trips.where(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
                        & (F.col("ended_at") > F.col("started_at")))
    # Ends are filed under the day of their last instant in progress: a ride ending
    # exactly at midnight no longer counts on the new day.
    end_day = (F.col("ended_at") - F.expr("INTERVAL 1 MICROSECOND")).cast("date")
    events = (
        valid.select(F.col("started_at").alias("t"), F.col("started_at").cast("date").alias("day"),
                     F.lit(1).alias("delta"))
        .unionByName(valid.select(F.col("ended_at").alias("t"), end_day.alias("day"),
                                  F.lit(-1).alias("delta")))
    )
    per_instant = events.groupBy("day", "t").agg(
        F.sum("delta").alias("net"), F.max((F.col("delta") > 0).cast("int")).alias("has_start"))

    # Carry-in at each day's midnight: net of all earlier days, as a prefix sum
    # within each year plus the totals of the earlier years.
    per_day = per_instant.groupBy("day").agg(
        F.sum("net").alias("day_net"), F.max("has_start").alias("day_has_start"))
    in_year = Window.partitionBy(F.year("day")).orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("within", F.coalesce(F.sum("day_net").over(in_year), F.lit(0)))
    years = per_day.groupBy(F.year("day").alias("y")).agg(F.sum("day_net").alias("year_net"))
    # One row per calendar year: a window over all of them is tiny.
    years = years.withColumn("before", F.coalesce(F.sum("year_net").over(
        Window.orderBy("y").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    carry = (per_day.join(years, F.year("day") == F.col("y"))
             .select("day", "day_has_start", (F.col("within") + F.col("before")).alias("carry")))

    # Minutes since the day's midnight by the wall clock; date_trunc would convert
    # to the session time zone and merge the hour that daylight saving skips.
    bucket = (F.datediff(F.col("t").cast("date"), "day") * 1440 + F.hour("t") * 60 + F.minute("t"))
    in_bucket = Window.partitionBy("day", "b").orderBy("t").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    prefixed = (per_instant.withColumn("b", bucket)
                .withColumn("run", F.sum("net").over(in_bucket)))
    best_in_bucket = prefixed.groupBy("day", "b").agg(
        F.sum("net").alias("b_net"),
        F.max("run").alias("b_best"),
        F.min_by("t", F.struct(-F.col("run"), F.col("t"))).alias("b_at"))
    before = Window.partitionBy("day").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    scored = best_in_bucket.withColumn(
        "offset", F.coalesce(F.sum("b_net").over(before), F.lit(0)))
    value = F.col("offset") + F.col("b_best")
    best_per_day = scored.groupBy("day").agg(
        F.min_by(F.struct(value.alias("v"), F.col("b_at")),
                 F.struct(-value, F.col("b_at"))).alias("best"))

    joined = carry.where(F.col("day_has_start") == 1).join(best_per_day, "day")
    inside = F.col("carry") + F.col("best.v")
    midnight = F.col("day").cast("timestamp_ntz")
    return joined.select(
        F.col("day").alias("Day"),
        F.greatest(inside, F.col("carry")).cast("bigint").alias("peak"),
        F.when(inside > F.col("carry"), F.col("best.b_at")).otherwise(midnight).alias("peak_at"))


PEAK_CONCURRENT_RIDES_SQL = """
WITH v AS (SELECT started_at, ended_at FROM ride_history
           WHERE started_at IS NOT NULL AND ended_at IS NOT NULL AND ended_at > started_at),
days AS (SELECT DISTINCT CAST(started_at AS DATE) AS day FROM v),
cand AS (
  SELECT day, CAST(day AS TIMESTAMP) AS t FROM days
  UNION
  SELECT CAST(started_at AS DATE), started_at FROM v),
cnt AS (
  SELECT c.day, c.t, (SELECT count(*) FROM v WHERE v.started_at <= c.t AND v.ended_at > c.t) AS n
  FROM cand c)
SELECT day AS Day, max(n) AS peak, arg_min(t, (-n, t)) AS peak_at FROM cnt GROUP BY 1
"""
