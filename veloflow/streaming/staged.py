"""The stream of staged trip files and its sinks.

Staged files (13 trip columns and ``source_file``, Parquet) arrive in a folder;
the file source picks them up oldest first, ``max_files`` per micro-batch, and
records its progress in the query's checkpoint folder.  Files are expected
to arrive whole and in file-name order.

Sinks:

* ``changelog``: for aggregates in update mode.  Each micro-batch's changed
  groups are appended under ``<root>/epoch=<id>/``; a group's current value is
  its row of the latest epoch.  A replayed epoch writes the same rows again,
  so reading distinct rows of the latest epoch per key is exact.
* The Parquet file sink (exactly once through its own log) for appended rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from ..schema import TRIP_SCHEMA
from ..storage import filesystem

STAGED_SCHEMA = T.StructType(list(TRIP_SCHEMA.fields)
                             + [T.StructField("source_file", T.StringType(), True)])


def staged_file_stream(spark: SparkSession, folder: str, max_files: int = 8) -> DataFrame:
    """Streaming DataFrame of staged trip records arriving as Parquet files in ``folder``."""
    return (spark.readStream.schema(STAGED_SCHEMA).option("maxFilesPerTrigger", max_files)
            .parquet(folder))


def _exists(path: str) -> bool:
    from pyarrow import fs
    fsys, inner = filesystem(path)
    return fsys.get_file_info(inner).type != fs.FileType.NotFound


def changelog_writer(root: str):
    """``foreachBatch`` function appending each epoch's changed rows under its own folder."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        target = f"{root}/epoch={epoch_id}"
        if _exists(f"{target}/_SUCCESS"):
            return
        batch.write.mode("append").parquet(target)
    return write


def read_changelog(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Current value of every group: its rows of the latest epoch that changed it."""
    log = spark.read.parquet(root)
    values = [c for c in log.columns if c not in keys and c != "epoch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_to_end(writer) -> None:
    """Start a stream writer that processes all files present now, and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
