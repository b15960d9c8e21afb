"""Defects of staged trip files and of the trip table.

The loader tolerates repeats, conflicting versions of one ride id, NULL keys
and times, negative durations and rows filed in a later month.  These jobs
count them.  Most pool several inputs with a union and aggregate once, which
needs one shuffle where a join would need two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import month_of
from ..functions.time import months_between_months
from ..schema import TRIP_COLUMNS
from ..session import saved
from .sizing import bounded_broadcast


def file_month(source_file: str = "source_file"):
    """Month a staged file is published for: its first six characters as 'YYYY-MM'."""
    c = F.col(source_file)
    return F.concat(F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2))


def ride_quality_by_file(rides: DataFrame) -> DataFrame:
    """Per staged file: rows, repeats, conflicting ids, NULLs, negative durations, late rows."""
    fm = file_month()
    per_row = (
        rides.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.count(F.when(F.col("ride_id").isNull(), 1)).alias("null_ride_id"),
             F.count(F.when(F.col("started_at").isNull(), 1)).alias("null_started_at"),
             F.count(F.when(F.col("ended_at").isNull(), 1)).alias("null_ended_at"),
             F.count(F.when(F.col("ended_at") < F.col("started_at"), 1)).alias("negative_duration"),
             F.count(F.when(F.col("start_station_id").isNull(), 1)).alias("null_start_station"),
             F.count(F.when(month_of("started_at") != fm, 1)).alias("late_rows"))
    )
    distinct_rows = rides.select("source_file", *TRIP_COLUMNS).distinct()
    per_id = (
        distinct_rows.where(F.col("ride_id").isNotNull())
        .groupBy("source_file", "ride_id").agg(F.count(F.lit(1)).alias("versions"))
        .groupBy("source_file")
        .agg(F.sum("versions").alias("_keyed"),
             F.count(F.when(F.col("versions") >= 2, 1)).alias("conflicting_ids"))
    )
    null_distinct = (distinct_rows.where(F.col("ride_id").isNull())
                     .groupBy("source_file").agg(F.count(F.lit(1)).alias("_unkeyed")))
    out = per_row.join(per_id, "source_file", "left").join(null_distinct, "source_file", "left")
    n_distinct = F.coalesce(F.col("_keyed"), F.lit(0)) + F.coalesce(F.col("_unkeyed"), F.lit(0))
    return out.select(
        "source_file", "rows", (F.col("rows") - n_distinct).cast("bigint").alias("repeat_rows"),
        "null_ride_id", F.coalesce(F.col("conflicting_ids"), F.lit(0)).cast("bigint")
        .alias("conflicting_ids"),
        "null_started_at", "null_ended_at", "negative_duration", "null_start_station", "late_rows")


def conflicting_ride_ids(history: DataFrame, rides: DataFrame) -> DataFrame:
    """Ride ids with two or more distinct versions across the trip table and staged files."""
    pooled = (
        history.select(*TRIP_COLUMNS, F.lit(True).alias("_hist"),
                       F.lit(None).cast("string").alias("source_file"))
        .unionByName(rides.select(*TRIP_COLUMNS, F.lit(False).alias("_hist"), "source_file"))
        .where(F.col("ride_id").isNotNull())
    )
    repeated = saved(pooled.groupBy("ride_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                     .select("ride_id"), "repeated-ids")
    versions = (pooled.join(bounded_broadcast(repeated), "ride_id", "left_semi")
                .groupBy(*TRIP_COLUMNS)
                .agg(F.max("_hist").alias("_hist"), F.collect_set("source_file").alias("_files")))
    return (
        versions.groupBy("ride_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.max("_hist").alias("in_history"),
             F.size(F.array_distinct(F.flatten(F.collect_list("_files")))).cast("bigint").alias("files"))
        .where(F.col("versions") >= 2)
    )


def late_rows_by_file(rides: DataFrame) -> DataFrame:
    """Staged rows per file whose trip started in another month than the file's."""
    fm = file_month()
    return (
        rides.where(F.col("started_at").isNotNull())
        .select("source_file", month_of("started_at").alias("start_month"), fm.alias("file_month"))
        .where(F.col("start_month") != F.col("file_month"))
        .groupBy("source_file", "start_month", "file_month")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("months_late", months_between_months("start_month", "file_month"))
    )


def ride_id_first_seen(rides: DataFrame, history: DataFrame) -> DataFrame:
    """Per staged ride id: first and last delivering file, file and row counts, and
    whether the trip table already holds it."""
    pooled = (
        rides.where(F.col("ride_id").isNotNull())
        .select("ride_id", "source_file", F.lit(False).alias("_hist"))
        .unionByName(history.where(F.col("ride_id").isNotNull())
                     .select("ride_id", F.lit(None).cast("string").alias("source_file"),
                             F.lit(True).alias("_hist")))
    )
    return (
        pooled.groupBy("ride_id")
        .agg(F.min("source_file").alias("first_file"), F.max("source_file").alias("last_file"),
             F.countDistinct("source_file").alias("files"),
             F.count("source_file").alias("rows"), F.max("_hist").alias("in_history"))
        .where(F.col("rows") > 0)
    )


def history_partition_stats(history: DataFrame) -> DataFrame:
    """Rows, distinct ids, NULL ids and time range of each day partition."""
    return (
        history.groupBy("started_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("ride_id").alias("distinct_ids"),
             F.count(F.when(F.col("ride_id").isNull(), 1)).alias("null_ids"),
             F.min("started_at").alias("first_start"), F.max("started_at").alias("last_start"))
    )


_COLS = ", ".join(TRIP_COLUMNS)

RIDE_QUALITY_BY_FILE_SQL = f"""
WITH d AS (SELECT DISTINCT source_file, {_COLS} FROM rides),
dn AS (SELECT source_file, count(*) AS n FROM d GROUP BY 1),
c AS (SELECT source_file, count(*) AS conflicting_ids FROM (
        SELECT source_file, ride_id FROM d WHERE ride_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2)
      GROUP BY 1),
r AS (
  SELECT source_file, count(*) AS rows,
         count(*) FILTER (WHERE ride_id IS NULL) AS null_ride_id,
         count(*) FILTER (WHERE started_at IS NULL) AS null_started_at,
         count(*) FILTER (WHERE ended_at IS NULL) AS null_ended_at,
         count(*) FILTER (WHERE ended_at < started_at) AS negative_duration,
         count(*) FILTER (WHERE start_station_id IS NULL) AS null_start_station,
         count(*) FILTER (WHERE strftime(started_at, '%Y%m') <> substr(source_file, 1, 6)) AS late_rows
  FROM rides GROUP BY 1)
SELECT r.source_file, r.rows, r.rows - dn.n AS repeat_rows, r.null_ride_id,
       coalesce(c.conflicting_ids, 0) AS conflicting_ids, r.null_started_at, r.null_ended_at,
       r.negative_duration, r.null_start_station, r.late_rows
FROM r JOIN dn USING (source_file) LEFT JOIN c USING (source_file)
"""

CONFLICTING_RIDE_IDS_SQL = f"""
WITH p AS (SELECT DISTINCT {_COLS} FROM (
             SELECT {_COLS} FROM ride_history UNION ALL SELECT {_COLS} FROM rides)
           WHERE ride_id IS NOT NULL),
v AS (SELECT ride_id, count(*) AS versions FROM p GROUP BY 1 HAVING count(*) >= 2)
SELECT v.ride_id, v.versions,
       EXISTS (SELECT 1 FROM ride_history h WHERE h.ride_id = v.ride_id) AS in_history,
       (SELECT count(DISTINCT r.source_file) FROM rides r WHERE r.ride_id = v.ride_id) AS files
FROM v
"""

LATE_ROWS_BY_FILE_SQL = """
WITH t AS (
  SELECT source_file, strftime(started_at, '%Y-%m') AS start_month,
         substr(source_file, 1, 4) || '-' || substr(source_file, 5, 2) AS file_month
  FROM rides WHERE started_at IS NOT NULL)
SELECT source_file, start_month, file_month, count(*) AS rows,
       CAST((CAST(substr(file_month, 1, 4) AS INTEGER) * 12 + CAST(substr(file_month, 6, 2) AS INTEGER))
          - (CAST(substr(start_month, 1, 4) AS INTEGER) * 12 + CAST(substr(start_month, 6, 2) AS INTEGER))
          AS INTEGER) AS months_late
FROM t WHERE start_month <> file_month GROUP BY 1, 2, 3
"""

RIDE_ID_FIRST_SEEN_SQL = """
SELECT ride_id, min(source_file) AS first_file, max(source_file) AS last_file,
       count(DISTINCT source_file) AS files, count(*) AS rows,
       ride_id IN (SELECT ride_id FROM ride_history WHERE ride_id IS NOT NULL) AS in_history
FROM rides WHERE ride_id IS NOT NULL GROUP BY 1
"""

HISTORY_PARTITION_STATS_SQL = """
SELECT started_date, count(*) AS rows, count(DISTINCT ride_id) AS distinct_ids,
       count(*) FILTER (WHERE ride_id IS NULL) AS null_ids,
       min(started_at) AS first_start, max(started_at) AS last_start
FROM ride_history GROUP BY 1
"""
