"""The trip table: a Parquet catalog table partitioned by ``started_date``.

* ``create_trip_table`` registers the table at an explicit location (a no-op
  when it exists) and recovers partitions already on disk.
* ``append_trips`` appends rows clustered by station: rows are range
  partitioned on (day, start station id, end station id) and sorted within
  each task, so every file of a day holds one sorted, contiguous station range.
  A hot day is spread over several tasks instead of landing in one, and Parquet
  min/max statistics on the station ids skip files for station filters.
* ``scan_trips`` filters on the partition column, so only the requested days'
  folders are listed and read; the station filter is pushed to Parquet.
* ``compact_partitions`` rewrites day partitions into fewer sorted files in a
  new folder and then points each day at it with one catalog update, so a
  reader sees either the old or the new files of a day, never both
  (``replace_partitions``, also used to upsert).  Nothing is deleted.

One writer at a time: Parquet appends are not transactional.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import storage
from ..schema import CLUSTER_COLUMNS, FACT_COLUMNS, FACT_SCHEMA, PARTITION_COLUMN


def create_trip_table(spark: SparkSession, name: str, location: str, schema: StructType = FACT_SCHEMA) -> str:
    """Create the trip table if absent and recover existing day partitions."""
    storage.make_dirs(location)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


# Rows per written file (about 100 MB of Parquet for trip rows) and the fewest
# rows worth a writer task of their own.
ROWS_PER_FILE = 1_000_000
MIN_ROWS_PER_TASK = 1_000


def write_tasks(rows: DataFrame, n: int | None = None) -> int:
    """Writer tasks for appending ``rows``: enough for files of about
    ``ROWS_PER_FILE`` rows, and small appends spread over the available cores
    (but never below ``MIN_ROWS_PER_TASK`` rows per task).

    The count is given explicitly so adaptive execution keeps it: left to
    coalesce, a small append of many day partitions collapses into one task
    that writes every day's file in turn.  ``n`` is the row count when the
    caller knows it.
    """
    n = rows.count() if n is None else n
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(1, -(-n // ROWS_PER_FILE), min(cores, n // MIN_ROWS_PER_TASK))


def clustered(rows: DataFrame, partitions: int | None = None,
              columns: tuple[str, ...] = FACT_COLUMNS) -> DataFrame:
    """Rows in table order, range partitioned and sorted by day then station ids."""
    keys = [PARTITION_COLUMN, *CLUSTER_COLUMNS]
    ordered = rows.select(*columns)
    n = partitions or write_tasks(ordered)
    return ordered.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def append_trips(rows: DataFrame, table: str, partitions: int | None = None) -> None:
    """Append trip rows (13 columns and ``started_date``) to the trip table.

    Each row goes to where the catalog keeps its day, also when the day was
    switched to another folder, and only new days are registered.
    """
    clustered(rows, partitions).write.insertInto(table)


def write_trip_table(spark: SparkSession, rows: DataFrame, name: str, location: str,
                     partitions: int | None = None) -> str:
    """Create the table if absent and append ``rows`` to it."""
    create_trip_table(spark, name, location)
    append_trips(rows, name, partitions)
    return name


def scan_trips(spark: SparkSession, table: str, start_day=None, end_day=None,
               station_id: str | None = None) -> DataFrame:
    """``trips_in_days`` of a catalog trip table."""
    return trips_in_days(spark.table(table), start_day, end_day, station_id)


def trips_in_days(trips: DataFrame, start_day=None, end_day=None,
                  station_id: str | None = None) -> DataFrame:
    """Rows of the days ``start_day`` to ``end_day`` (inclusive), optionally for one
    start station id.  Rows of the NULL day partition are never returned."""
    day = F.col(PARTITION_COLUMN)
    cond = day.isNotNull()
    if start_day is not None:
        cond = cond & (day >= F.lit(start_day).cast("date"))
    if end_day is not None:
        cond = cond & (day <= F.lit(end_day).cast("date"))
    if station_id is not None:
        cond = cond & (F.col("start_station_id") == F.lit(station_id))
    return trips.where(cond).select(*FACT_COLUMNS)


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def partition_file_counts(spark: SparkSession, table: str) -> DataFrame:
    """Files per day partition, read from the table's file listing."""
    return (spark.table(table).select(F.col("_metadata.file_path").alias("f"), PARTITION_COLUMN)
            .groupBy(PARTITION_COLUMN).agg(F.countDistinct("f").alias("files")))


def _spec(column: str, value) -> str:
    if value is None:
        return f"{column} = NULL"
    if isinstance(value, (dt.date, dt.datetime)):
        return f"{column} = DATE'{value}'"
    return f"{column} = '{value}'"


def _folder(column: str, value) -> str:
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def existing_partitions(spark: SparkSession, table: str) -> set[str]:
    """Partition folder names (``col=value``) registered for a table."""
    return {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def replace_partitions(spark: SparkSession, table: str, rows: DataFrame, column: str,
                       target_root: str, values: list | None = None) -> list:
    """Replace whole partitions of ``table`` with ``rows`` without deleting anything.

    ``rows`` hold the complete new content of every partition they touch.  They
    are written under a new folder below ``target_root``; each touched
    partition is then pointed at its new folder (or added), one catalog update
    per partition, so a reader sees either the old or the new files of a
    partition, never both.  Old files stay in place for readers still using
    them; partitions not in ``rows`` are untouched.  ``values``, when given, are
    the partition values ``rows`` are known to hold (each must hold rows);
    otherwise they are listed from the written folder.  Returns the values
    replaced.
    """
    new_root = f"{target_root.rstrip('/')}/{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").partitionBy(column).parquet(new_root)
    if values is None:
        values = [r[0] for r in spark.read.schema(rows.schema).parquet(new_root).select(column).distinct().collect()]
    registered = existing_partitions(spark, table)
    for v in values:
        spec, folder = _spec(column, v), _folder(column, v)
        location = f"{new_root}/{folder}"
        if folder in registered:
            spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{location}'")
        else:
            spark.sql(f"ALTER TABLE {table} ADD PARTITION ({spec}) LOCATION '{location}'")
    spark.catalog.refreshTable(table)
    return values


def rewrite_days(spark: SparkSession, table: str, rows: DataFrame, days: list, target_root: str) -> None:
    """Give each of ``days`` the rows that ``rows`` hold for it; a day without any leaves the table."""
    written = replace_partitions(spark, table, rows, PARTITION_COLUMN, target_root)
    for day in set(days) - set(written):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({_spec(PARTITION_COLUMN, day)})")
    spark.catalog.refreshTable(table)


def compact_partitions(spark: SparkSession, table: str, target_root: str,
                       min_files: int = 2, partitions: int | None = None) -> list:
    """Rewrite day partitions holding ``min_files`` files or more into fewer,
    station-sorted files, switching each such day to its new folder (see
    ``replace_partitions``).  Returns the days rewritten."""
    counts = partition_file_counts(spark, table).where(F.col("files") >= min_files)
    days = [r[PARTITION_COLUMN] for r in counts.select(PARTITION_COLUMN).collect()]
    if not days:
        return []
    rows = spark.table(table).where(in_days(days))
    replace_partitions(spark, table, clustered(rows, partitions), PARTITION_COLUMN, target_root,
                       days)
    return days


def in_days(days: list) -> Column:
    """Whether a row lies in one of the day partitions ``days``, which may include NULL."""
    day = F.col(PARTITION_COLUMN)
    known = [d for d in days if d is not None]
    cond = day.isin(known) if known else F.lit(False)
    return cond | day.isNull() if None in days else cond


_COLS = ", ".join(FACT_COLUMNS[:-1])

# Expected result as DuckDB SQL: the trip table as written from ``ride_history``.
WRITTEN_TRIP_TABLE_SQL = f"SELECT {_COLS}, CAST(started_at AS DATE) AS started_date FROM ride_history"

# Expected result as DuckDB SQL: rows of June 2023 started at station '00417'.
TRIPS_WINDOW_SQL = f"""
SELECT {_COLS}, CAST(started_at AS DATE) AS started_date FROM ride_history
WHERE CAST(started_at AS DATE) BETWEEN DATE '2023-06-01' AND DATE '2023-06-30'
  AND start_station_id = '00417'
"""
