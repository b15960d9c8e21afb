"""Staged files merged month by month, with an account of what each month brought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import month_of
from ..operators.merge import first_delivery
from ..schema import TRIP_COLUMNS, started_date
from ..session import saved
from ..sources.fact_table import append_trips


def monthly_load_summary(spark: SparkSession, table: str, rides: DataFrame) -> DataFrame:
    """Merge ``rides`` into the trip table, oldest month first, and report per month.

    A file's month is the one its name begins with (YYYYMM).  ``inserted``
    and ``skipped_known`` count distinct rows, ``conflicting_ids`` ids that have
    several of them in the month; late rows and defects count repeats too.
    All months are merged in one pass, with one append.
    """
    name = F.col("source_file")
    staged = rides.withColumn("month", F.concat_ws("-", F.substring(name, 1, 4), F.substring(name, 5, 2)))
    counted = saved(staged.groupBy(*TRIP_COLUMNS, "month").agg(F.count(F.lit(1)).alias("copies")), "counted-rows")
    inserted = saved(first_delivery(counted, spark.table(table), "month"), "inserted")
    append_trips(inserted.select(*TRIP_COLUMNS, started_date().alias("started_date")), table)

    def copies_where(condition) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    rows = counted.groupBy("month").agg(
        F.sum("copies").alias("rows_read"), F.count(F.lit(1)).alias("distinct_rows"),
        copies_where(month_of("started_at") != F.col("month")).alias("late_rows"),
        *[copies_where(F.col(c).isNull()).alias(f"null_{c}") for c in ("ride_id", "started_at", "ended_at")],
        copies_where(F.col("ended_at") < F.col("started_at")).alias("negative_duration"))
    versions = (counted.where("ride_id IS NOT NULL").groupBy("month", "ride_id").count().where("count > 1")
                .groupBy("month").agg(F.count(F.lit(1)).alias("conflicting_ids")))
    new = inserted.groupBy("month").agg(F.count(F.lit(1)).alias("inserted"))
    found = rows.join(new, "month", "left").join(versions, "month", "left").na.fill(0)
    return found.select("month", "rows_read", (F.col("rows_read") - F.col("distinct_rows")).alias("repeat_rows"),
                        "inserted", (F.col("distinct_rows") - F.col("inserted")).alias("skipped_known"), "late_rows",
                        "null_ride_id", "conflicting_ids", "null_started_at", "null_ended_at", "negative_duration")


_COLS = ", ".join(TRIP_COLUMNS)

MONTHLY_LOAD_SUMMARY_SQL = f"""
WITH r AS (SELECT *, substr(source_file, 1, 4) || '-' || substr(source_file, 5, 2) AS month FROM rides),
d AS (SELECT DISTINCT {_COLS}, month FROM r),
f AS (SELECT ride_id, min(month) AS month FROM d WHERE ride_id IS NOT NULL
      AND ride_id NOT IN (SELECT ride_id FROM ride_history WHERE ride_id IS NOT NULL) GROUP BY 1),
n AS (SELECT d.month, count(*) AS distinct_rows, count(*) FILTER (d.ride_id IS NULL OR f.ride_id IS NOT NULL) AS inserted
      FROM d LEFT JOIN f ON d.ride_id = f.ride_id AND d.month = f.month GROUP BY 1),
c AS (SELECT month, count(*) AS conflicting_ids FROM (
        SELECT month, ride_id FROM d WHERE ride_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY 1),
a AS (SELECT month, count(*) AS rows_read,
             count(*) FILTER (strftime(started_at, '%Y-%m') <> month) AS late_rows,
             count(*) FILTER (ride_id IS NULL) AS null_ride_id, count(*) FILTER (started_at IS NULL) AS null_started_at,
             count(*) FILTER (ended_at IS NULL) AS null_ended_at,
             count(*) FILTER (ended_at < started_at) AS negative_duration FROM r GROUP BY 1)
SELECT month, rows_read, rows_read - distinct_rows AS repeat_rows, inserted,
       distinct_rows - inserted AS skipped_known, late_rows, null_ride_id,
       coalesce(conflicting_ids, 0) AS conflicting_ids, null_started_at, null_ended_at, negative_duration
FROM a JOIN n USING (month) LEFT JOIN c USING (month)
"""
