"""The loader's run log and archive catalogue: which months were asked for,
fetched, loaded or are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import source_month
from ..functions.schedule import month_paths as _paths
from ..sources import trip_csv


def run_months(runs: DataFrame) -> DataFrame:
    """Each run with the month it loads."""
    return runs.select("run_id", "run_date", source_month("run_date").alias("month"))


def month_paths(runs: DataFrame) -> DataFrame:
    """File names and patterns of every month the run log asks for."""
    months = runs.select(source_month("run_date").alias("month")).distinct()
    derived = _paths(F.col("month"))
    return months.select("month", *[c.alias(n) for n, c in derived.items()])


def load_status_by_month(runs: DataFrame) -> DataFrame:
    """Per month: attempts, whether any succeeded, and the latest attempt's state and times."""
    order = F.struct("started_at", "run_id")
    return (
        runs.groupBy(source_month("run_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("attempts"),
             F.max((F.col("state") == "success").cast("int")).cast("boolean").alias("ever_loaded"),
             F.max_by("state", order).alias("last_state"),
             F.max_by("started_at", order).alias("last_started"),
             F.max_by("finished_at", order).alias("last_finished"))
    )


def missing_months(archives: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Calendar months from first to last with no fetched archive."""
    spark = archives.sparkSession
    span = spark.range(1).select(F.explode(F.sequence(
        F.to_date(F.lit(first_month + "-01")), F.to_date(F.lit(last_month + "-01")),
        F.expr("INTERVAL 1 MONTH"))).alias("d"))
    months = span.select(F.date_format("d", "yyyy-MM").alias("month"))
    fetched = archives.select(F.col("archive_month").alias("month")).distinct()
    return months.join(fetched, "month", "left_anti")


def archive_inventory(archives: DataFrame, landed_records: DataFrame) -> DataFrame:
    """Per archive month: shards, fetches, re-fetched shards, last fetch and the records
    its landed files hold.  ``landed_records`` has (month, records) per landed file."""
    per_name = archives.groupBy("archive_month", "archive_name").agg(
        F.count(F.lit(1)).alias("n"), F.max("fetched_at").alias("last"))
    fetched = per_name.groupBy("archive_month").agg(
        F.count(F.lit(1)).alias("shards"), F.sum("n").cast("bigint").alias("fetches"),
        F.count(F.when(F.col("n") > 1, 1)).alias("refetched"),
        F.max("last").alias("last_fetched"))
    records = landed_records.groupBy(F.col("month").alias("archive_month")).agg(
        F.sum("records").cast("bigint").alias("records"))
    return fetched.join(records, "archive_month", "left").select(
        "archive_month", "shards", "fetches", "refetched", "last_fetched",
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"))


def landed_record_counts(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Records per landed file (bad files included) with the file's month."""
    return trip_csv.record_counts(raw).join(manifest.select("member", "month").distinct(), "member")


SOURCE_MONTH_SQL = """
SELECT run_id, run_date,
       strftime(run_date - (CASE WHEN day(run_date) < 15 THEN INTERVAL 2 MONTH ELSE INTERVAL 1 MONTH END),
                '%Y-%m') AS month
FROM load_runs
"""

MONTH_PATHS_SQL = """
WITH m AS (SELECT DISTINCT strftime(run_date - (CASE WHEN day(run_date) < 15 THEN INTERVAL 2 MONTH
                                                     ELSE INTERVAL 1 MONTH END), '%Y-%m') AS month
           FROM load_runs)
SELECT month, replace(month, '-', '') AS token, replace(month, '-', '') || '-tripdata-*.zip' AS archive_pattern,
       replace(month, '-', '') || '*.csv' AS member_pattern, 'data/' || replace(month, '-', '') AS landing_prefix
FROM m
"""

LOAD_STATUS_BY_MONTH_SQL = """
WITH r AS (
  SELECT *, strftime(run_date - (CASE WHEN day(run_date) < 15 THEN INTERVAL 2 MONTH
                                      ELSE INTERVAL 1 MONTH END), '%Y-%m') AS month
  FROM load_runs)
SELECT month, count(*) AS attempts, bool_or(state = 'success') AS ever_loaded,
       arg_max(state, (started_at, run_id)) AS last_state,
       max(started_at) AS last_started,
       arg_max(finished_at, (started_at, run_id)) AS last_finished
FROM r GROUP BY 1
"""

MISSING_MONTHS_SQL = """
SELECT strftime(d, '%Y-%m') AS month
FROM generate_series(DATE '2020-04-01', DATE '2026-11-01', INTERVAL 1 MONTH) AS g(d)
WHERE strftime(d, '%Y-%m') NOT IN (SELECT archive_month FROM trip_archives)
"""
