"""Upsert of staged files into the trip table: each ride id's latest delivered
version replaces its earlier rows.

Only day partitions that gain or lose rows are rewritten.  Their complete new
content is written to a new folder and each such day is switched to it in the
catalog (``rewrite_days``); days left without rows are dropped from the
catalog.  No file is deleted, and the table is never read while it is being
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.merge import distinct_rows_per_file, existing_ids, without_rides
from ..operators.sizing import bounded_broadcast
from ..schema import FACT_COLUMNS, PARTITION_COLUMN, TRIP_COLUMNS, started_date
from ..session import saved
from ..sources.fact_table import clustered, in_days, rewrite_days


def upsert_latest_rides(spark: SparkSession, table: str, rides: DataFrame,
                        target_root: str) -> list:
    """Apply ``rides`` to ``table``; returns the days rewritten."""
    current = spark.table(table)
    rows = saved(distinct_rows_per_file(rides), "distinct-rows")
    keyed = rows.where(F.col("ride_id").isNotNull())
    latest = keyed.groupBy("ride_id").agg(F.max("source_file").alias("_latest"))
    added = (
        keyed.join(latest, "ride_id").where(F.col("source_file") == F.col("_latest"))
        .select(*TRIP_COLUMNS)
        .unionByName(rows.where(F.col("ride_id").isNull()).select(*TRIP_COLUMNS))
        .select(*TRIP_COLUMNS, started_date().alias(PARTITION_COLUMN))
    )
    replaced_ids = saved(existing_ids(current, rows), "replaced-ids")
    replaced = current.join(bounded_broadcast(replaced_ids), "ride_id", "left_semi")
    touched = [r[0] for r in added.select(PARTITION_COLUMN).unionByName(
        replaced.select(PARTITION_COLUMN)).distinct().collect()]
    if not touched:
        return []
    kept = without_rides(current.where(in_days(touched)).select(*FACT_COLUMNS), replaced_ids)
    new_days = saved(kept.unionByName(added), "new-days")
    rewrite_days(spark, table, clustered(new_days), touched, target_root)
    return touched
