"""Taking a wrongly loaded file back out of the trip table.

The table keeps, beside each trip, the file that brought it (``source_file``,
NULL for rows older than any file).  Staged files are merged one by one in
ascending name order, so an id's rows come from the first file that delivers
it.  Withdrawing a file removes its rows and adds those that later files lost
only because of it.  Only the days that gain or lose rows are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.merge import first_delivery
from ..operators.sizing import bounded_broadcast
from ..schema import FACT_SCHEMA, PARTITION_COLUMN, TRIP_COLUMNS, TRIP_SCHEMA, started_date
from ..session import saved
from ..sources.fact_table import clustered, create_trip_table, in_days, rewrite_days

TRACED_COLUMNS = (*TRIP_COLUMNS, "source_file", PARTITION_COLUMN)


def create_traced_table(spark: SparkSession, name: str, location: str) -> str:
    """Create a trip table that keeps each row's source file."""
    schema = T.StructType([*TRIP_SCHEMA.fields, T.StructField("source_file", T.StringType()),
                           FACT_SCHEMA[PARTITION_COLUMN]])
    return create_trip_table(spark, name, location, schema)


def append_traced(rows: DataFrame, table: str) -> None:
    """Append trips with their ``source_file`` to the table."""
    dated = rows.withColumn(PARTITION_COLUMN, started_date())
    clustered(dated, columns=TRACED_COLUMNS).write.insertInto(table)


def merge_files(spark: SparkSession, table: str, staged: DataFrame) -> None:
    """Merge staged files into the table as if one by one in ascending name order."""
    append_traced(saved(first_delivery(staged, spark.table(table)), "inserted"), table)


def withdraw_file(spark: SparkSession, table: str, staged: DataFrame, file: str, target_root: str) -> list:
    """Give ``table`` the rows it would hold had ``file`` never been merged; returns the days rewritten.

    ``staged`` holds all rows of the files merged so far, without files
    withdrawn earlier.  The rows to add are those the other files should have
    brought less those present, so a withdrawal that was stopped half way is
    finished by running it again, and a finished one changes nothing more.
    """
    current = spark.table(table)
    source = F.col("source_file")
    ids = saved(staged.where((source == file) & F.col("ride_id").isNotNull()).select("ride_id").distinct(),
                "withdrawn-ids")

    def sharing_ids(rows: DataFrame) -> DataFrame:
        return rows.join(bounded_broadcast(ids), "ride_id", "left_semi").select(*TRIP_COLUMNS, "source_file")

    due = first_delivery(sharing_ids(staged.where(source != file)), current.where(source.isNull()))
    present = sharing_ids(current.where(source != file))
    added = saved(due.subtract(present).withColumn(PARTITION_COLUMN, started_date()), "added")
    changed = added.select(PARTITION_COLUMN).unionByName(current.where(source == file).select(PARTITION_COLUMN))
    days = [r[0] for r in changed.distinct().collect()]
    if days:
        kept = current.where(in_days(days) & ~source.eqNullSafe(file))
        new_days = saved(kept.select(*TRACED_COLUMNS).unionByName(added), "new-days")
        rewrite_days(spark, table, clustered(new_days, columns=TRACED_COLUMNS), days, target_root)
    return days


_COLS = ", ".join(TRIP_COLUMNS)

# Expected result as DuckDB SQL: the trip table merged from all files but that of January 2026.
WITHDRAWN_FILE_SQL = f"""
WITH d AS (SELECT DISTINCT {_COLS}, source_file FROM rides WHERE source_file <> '202601-tripdata.csv'),
f AS (SELECT ride_id, min(source_file) AS first_file FROM d GROUP BY 1)
SELECT {_COLS}, CAST(started_at AS DATE) AS started_date, NULL AS source_file FROM ride_history
UNION ALL
SELECT {_COLS}, CAST(started_at AS DATE), source_file FROM d
WHERE ride_id IS NULL
   OR (source_file = (SELECT first_file FROM f WHERE f.ride_id = d.ride_id)
       AND NOT EXISTS (SELECT 1 FROM ride_history h WHERE h.ride_id = d.ride_id))
"""
