"""A stored daily report kept current while staged files merge into the trip table.

The report (trips per customer type, vehicle type and day) is a catalog table
partitioned by month.  Staged files are applied one at a time in file name
order: the file's new rows are appended to the trip table, counted per
(customer, vehicle, day), and only the report partitions holding those groups
are rewritten with the old counts plus the new ones.  Reads of the report are
pruned to the touched partitions by a partition filter; rewritten partitions
go to a new folder and are switched in the catalog (``replace_partitions``),
so nothing is deleted and the report is never read while it is written.

Which rows each file inserts is decided up front in one pass with the
first-delivery rule (see ``operators.merge``), which gives exactly the rows
that merging the files one by one would insert; the table is then appended
file by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..operators.merge import first_delivery
from ..operators.reports import daily_counts
from ..schema import FACT_COLUMNS, TRIP_COLUMNS, started_date
from ..session import saved
from ..sources.fact_table import append_trips, replace_partitions, write_tasks

KEYS = ["CustomerType", "RideableType", "Day"]
PART = "report_month"


def _stored(counts: DataFrame) -> DataFrame:
    return counts.select(*KEYS, "TripsCount", F.date_format("Day", "yyyy-MM").alias(PART))


def create_report(spark: SparkSession, table: str, report: str, location: str) -> str:
    """Create the report table ``report`` at ``location`` over the whole trip table."""
    storage.make_dirs(location)
    spark.sql(f"CREATE TABLE {report} (CustomerType string, RideableType string, "
              f"Day timestamp_ntz, TripsCount bigint, {PART} string) USING parquet "
              f"PARTITIONED BY ({PART}) LOCATION '{location}/base'")
    counts = daily_counts(spark.table(table))
    replace_partitions(spark, report, _stored(counts), PART, location)
    return report


def read_report(spark: SparkSession, report: str) -> DataFrame:
    return spark.table(report).select(*KEYS, "TripsCount")


def update_report(spark: SparkSession, report: str, location: str, inserted: DataFrame) -> int:
    """Add the counts of newly inserted trips to the report, rewriting only the
    partitions of the groups they touch.  Returns the number of partitions rewritten."""
    delta = _stored(daily_counts(inserted)).checkpoint()
    months = [r[0] for r in delta.select(PART).distinct().collect()]
    if not months:
        return 0
    in_touched = F.col(PART).isin([m for m in months if m is not None])
    if None in months:
        in_touched = in_touched | F.col(PART).isNull()
    old = spark.table(report).where(in_touched)
    new = delta.select(*[F.col(k).alias(f"_new_{k}") for k in KEYS],
                       F.col("TripsCount").alias("_new"))
    cond = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in KEYS]
    merged = (
        old.select(*KEYS, "TripsCount").join(new, cond, "full_outer")
        .select(*[F.coalesce(F.col(k), F.col(f"_new_{k}")).alias(k) for k in KEYS],
                (F.coalesce(F.col("TripsCount"), F.lit(0)) + F.coalesce(F.col("_new"), F.lit(0)))
                .cast("bigint").alias("TripsCount"))
    )
    replace_partitions(spark, report, _stored(merged), PART, location, months)
    return len(months)


def merge_files_with_report(spark: SparkSession, table: str, report: str, location: str,
                            staged: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Apply staged files in file-name order to ``table``, appending each file's new
    rows and updating the report table after each file.  Returns the report."""
    # One folder per file, so that each step reads only its own rows.
    inserted = saved(first_delivery(staged, spark.table(table), file_col).select(
        *TRIP_COLUMNS, started_date().alias("started_date"), file_col), "inserted", by=file_col)
    files = sorted(r[0] for r in staged.select(file_col).distinct().collect())
    sizes = {r[0]: r[1] for r in inserted.groupBy(file_col).count().collect()}
    for f in files:
        rows = inserted.where(F.col(file_col) == f).select(*FACT_COLUMNS)
        if not sizes.get(f):
            continue
        append_trips(rows, table, write_tasks(rows, sizes[f]))
        update_report(spark, report, location, rows)
    return read_report(spark, report)


_COLS = ", ".join(TRIP_COLUMNS)

# Expected result as DuckDB SQL: the daily report over the table plus the rows the
# file-by-file insert-only merge of ``rides`` inserts.
INCREMENTAL_DAILY_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT {_COLS}, source_file FROM rides),
f AS (SELECT ride_id, min(source_file) AS first_file FROM d WHERE ride_id IS NOT NULL GROUP BY 1),
ins AS (
  SELECT {_COLS} FROM d
  WHERE d.ride_id IS NULL
     OR (d.source_file = (SELECT first_file FROM f WHERE f.ride_id = d.ride_id)
         AND NOT EXISTS (SELECT 1 FROM ride_history h WHERE h.ride_id = d.ride_id))),
t AS (SELECT {_COLS} FROM ride_history UNION ALL SELECT * FROM ins)
SELECT member_casual AS CustomerType, rideable_type AS RideableType,
       CAST(date_trunc('day', started_at) AS TIMESTAMP) AS Day, count(*) AS TripsCount
FROM t GROUP BY 1, 2, 3
"""
