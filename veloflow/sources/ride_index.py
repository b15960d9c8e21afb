"""An index of the ride ids a trip table holds, for merges that don't read its history.

Ride ids are random, so an id can sit on any day and no partition can be
skipped.  The index keeps the ids alone, in a table bucketed and sorted by id.
A merge shuffles only its batch, into the same buckets, and joins it in place.
Rows are appended before their ids: after a stop in between, create the index
anew before the batch is merged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.merge import distinct_rows
from ..schema import TRIP_COLUMNS, started_date
from ..session import saved
from .fact_table import append_trips


def create_ride_index(spark: SparkSession, table: str, index: str, location: str, buckets: int = 200) -> str:
    """Create the index table ``index`` at ``location`` over all ride ids of ``table``.

    ``buckets`` should be a multiple of the session's shuffle partitions, and
    large enough for a bucket's ids to fit a task.
    """
    ids = spark.table(table).select("ride_id").where("ride_id IS NOT NULL").distinct()
    (ids.repartition(buckets, "ride_id").write.bucketBy(buckets, "ride_id").sortBy("ride_id")
     .option("path", location).saveAsTable(index))
    return index


def unknown_rides(batch: DataFrame, index: str) -> DataFrame:
    """Rows of ``batch`` whose ride id is not in the index; NULL ids are never known."""
    known = batch.sparkSession.table(index).hint("merge")
    return (batch.where("ride_id IS NOT NULL").join(known, "ride_id", "left_anti").select(*batch.columns)
            .unionByName(batch.where("ride_id IS NULL")))


def merge_through_index(spark: SparkSession, table: str, index: str, batch: DataFrame) -> DataFrame:
    """Append the batch's distinct rows with unknown ids to the trip table, and their ids to the index.

    Returns the rows inserted, with ``started_date``.
    """
    new = unknown_rides(distinct_rows(batch), index)
    inserted = saved(new.select(*TRIP_COLUMNS, started_date().alias("started_date")), "inserted")
    append_trips(inserted, table)
    buckets = int(spark.sql(f"DESCRIBE TABLE EXTENDED {index}").where("col_name = 'Num Buckets'").first()["data_type"])
    ids = inserted.select("ride_id").where(F.col("ride_id").isNotNull()).distinct()
    ids.repartition(buckets, "ride_id").write.insertInto(index)
    return inserted
