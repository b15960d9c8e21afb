"""Insert-only ingest of staged files as a stream into the trip table.

Each micro-batch holds whole files.  Its distinct rows per file are merged
against the trip table: a ride id goes in from the first file that delivers
it, NULL ids always go in.

Restarts: the file source's checkpoint records which files each batch held,
and a batch that was stopped is delivered again.  A batch therefore works in
two steps.  First its new rows are saved in a folder of their own, together
with the names of the files that the trip table's touched days consist of.
Then they are appended to the trip table.  A batch delivered again takes its
saved rows, if they are complete, and appends those that no file added since
holds; so a stop at any point loses and repeats no row.  Between a stop and
the restart nothing else may write to the trip table.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.merge import existing_ids, first_delivery, without_rides
from ..operators.sizing import bounded_broadcast
from ..schema import FACT_COLUMNS, PARTITION_COLUMN, TRIP_COLUMNS, TRIP_SCHEMA, started_date
from ..session import saved, session_conf, work_dir
from ..sources.fact_table import append_trips
from ..storage import filesystem, make_dirs
from .staged import run_to_end, staged_file_stream

INSERT_SCHEMA = T.StructType(list(TRIP_SCHEMA.fields) + [
    T.StructField("source_file", T.StringType(), True),
    T.StructField(PARTITION_COLUMN, T.DateType(), True)])

# Every batch sends its ids through the driver anew, and these add up over a stream: larger sets are shuffled.
BATCH_BROADCAST_BYTES = 1 << 20
# Spark must not broadcast such a set by itself either because its files are small.
SHUFFLE_LARGER = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                  "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
# The trip table's folders, one per day, are listed anew for every batch: a task takes many of them, not one each.
LIST_IN_FEW_TASKS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}


def complete_batches(inserts: str) -> dict[int, str]:
    """Folder of each batch whose rows and file names are saved in full."""
    fsys, inner = filesystem(inserts)
    marks = [f"{f.path}/files/_SUCCESS" for f in fsys.get_file_info(fs.FileSelector(inner))]
    found = [f.path.split("/")[-3] for f in fsys.get_file_info(marks) if f.type == fs.FileType.File]
    return {int(name.split("-")[1]): f"{inserts}/{name}" for name in found}


def read_inserts(spark: SparkSession, inserts: str) -> DataFrame:
    """Rows inserted so far: 13 trip columns, ``source_file`` and ``started_date``."""
    folders = [f"{folder}/rows" for folder in complete_batches(inserts).values()]
    if not folders:
        return spark.createDataFrame([], INSERT_SCHEMA)
    return spark.read.schema(INSERT_SCHEMA).parquet(*folders)


def new_rows(batch: DataFrame, table: DataFrame, inserted: DataFrame) -> DataFrame:
    """Rows of a batch that the trip table lacks.

    Of a file that arrives in parts, the rows ``inserted`` from an earlier part
    count as delivered together with the later one.
    """
    batch = saved(batch, "stream-batch")
    columns = [*TRIP_COLUMNS, "source_file"]
    limit = BATCH_BROADCAST_BYTES
    files = bounded_broadcast(batch.select("source_file").distinct(), limit)
    earlier = saved(inserted.join(files, "source_file", "left_semi").select(*columns), "earlier-parts")
    known = without_rides(existing_ids(table, batch, limit), earlier, limit)
    rows = first_delivery(batch.select(*columns).unionByName(earlier), known, max_bytes=limit)
    return rows.select(*columns).subtract(earlier).select(
        *columns, started_date().alias(PARTITION_COLUMN))


def files_of_days(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Names of the files that hold the trip table's rows of the days in ``rows``."""
    return days_of(table, rows).select(F.col("_metadata.file_path").alias("file")).distinct()


def days_of(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of the trip table on the days in ``rows``; one value per day is read to the driver."""
    days = [r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect()]
    day = F.col(PARTITION_COLUMN)
    return table.where(day.isin([d for d in days if d is not None]) | (day.isNull() & F.lit(None in days)))


def save_batch(batch: DataFrame, epoch_id: int, table: str, inserts: str) -> str:
    """Save what a batch will insert; returns the folder."""
    spark = batch.sparkSession
    folder = f"{inserts}/batch-{epoch_id}-{uuid.uuid4().hex}"
    with session_conf(spark, SHUFFLE_LARGER):
        new_rows(batch, spark.table(table), read_inserts(spark, inserts)).write.parquet(f"{folder}/rows")
    rows = spark.read.schema(INSERT_SCHEMA).parquet(f"{folder}/rows")
    files_of_days(spark.table(table), rows).write.parquet(f"{folder}/files")
    return folder


def missing_rows(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Saved rows of a batch that are in no file added to the trip table since they were saved."""
    rows = spark.read.schema(INSERT_SCHEMA).parquet(f"{folder}/rows")
    before = spark.read.schema("file string").parquet(f"{folder}/files")
    current = days_of(spark.table(table), rows).select(*FACT_COLUMNS, F.col("_metadata.file_path").alias("file"))
    added = current.join(before, "file", "left_anti").select(*FACT_COLUMNS)
    return saved(rows.select(*FACT_COLUMNS).exceptAll(added), "missing-rows")


def _insert_writer(table: str, inserts: str, readers: SparkSession | None = None):
    """``foreachBatch`` function; ``readers`` is the session whose views must see each batch at once,
    since batches run in a session of their own."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        folder = complete_batches(inserts).get(epoch_id)
        if folder:
            rows = missing_rows(spark, folder, table)
        else:
            folder = save_batch(batch, epoch_id, table, inserts)
            rows = spark.read.schema(INSERT_SCHEMA).parquet(f"{folder}/rows")
        append_trips(rows, table)
        if readers:
            readers.catalog.refreshTable(table)
    return write


def stream_ingest(spark: SparkSession, folder: str, table: str, inserts: str | None = None,
                  checkpoint: str | None = None, max_files: int = 8) -> DataFrame:
    """Ingest staged files from ``folder`` into the catalog trip table ``table``.

    Returns all rows inserted by this stream, with the file each came from.
    To go on after a stop, pass the same ``inserts`` and ``checkpoint`` folders.
    """
    root = work_dir(spark, "stream-ingest") if inserts is None or checkpoint is None else None
    inserts = inserts or f"{root}/inserted"
    checkpoint = checkpoint or f"{root}/checkpoint"
    make_dirs(inserts)
    writer = (staged_file_stream(spark, folder, max_files).writeStream
              .foreachBatch(_insert_writer(table, inserts, spark))
              .option("checkpointLocation", checkpoint))
    with session_conf(spark, LIST_IN_FEW_TASKS):
        run_to_end(writer)
    return read_inserts(spark, inserts)
