"""Reports maintained over the stream of staged files.

Every distinct trip row (13 columns, NULL equal to NULL) counts once, however
often and in whichever file it arrives: the stream is deduplicated on whole
rows with no watermark, so a late row for an old day or week still updates
it.  The deduplication state holds every distinct row seen; for large streams
run the query with the RocksDB state store provider.  Results go to a
changelog sink (see ``staged``); restarting from the checkpoint resumes after
the last committed micro-batch and gives the same final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.reports import daily_counts, duration_by_weekday, station_week_counts
from ..schema import TRIP_COLUMNS
from ..session import work_dir
from .staged import changelog_writer, read_changelog, run_to_end, staged_file_stream


def distinct_trips(stream: DataFrame) -> DataFrame:
    """Whole-row distinct trips of a stream of staged records."""
    return stream.select(*TRIP_COLUMNS).dropDuplicates()


def _maintain(spark: SparkSession, aggregate: DataFrame, keys: list[str], checkpoint: str,
              sink: str) -> DataFrame:
    writer = (aggregate.writeStream.outputMode("update")
              .foreachBatch(changelog_writer(sink))
              .option("checkpointLocation", checkpoint))
    run_to_end(writer)
    return read_changelog(spark, sink, keys)


def _locations(spark, name, checkpoint, sink):
    root = None
    if checkpoint is None or sink is None:
        root = work_dir(spark, name)
    return checkpoint or f"{root}/checkpoint", sink or f"{root}/result"


def stream_daily_counts(spark: SparkSession, folder: str, checkpoint: str | None = None,
                        sink: str | None = None, max_files: int = 8) -> DataFrame:
    """Trips per customer type, vehicle type and start day over all staged files so far."""
    checkpoint, sink = _locations(spark, "stream-daily", checkpoint, sink)
    agg = daily_counts(distinct_trips(staged_file_stream(spark, folder, max_files)))
    return _maintain(spark, agg, ["CustomerType", "RideableType", "Day"], checkpoint, sink)


def stream_start_station_weekly(spark: SparkSession, folder: str, checkpoint: str | None = None,
                                sink: str | None = None, max_files: int = 8) -> DataFrame:
    """Trips per start station name and week over all staged files so far."""
    checkpoint, sink = _locations(spark, "stream-weekly", checkpoint, sink)
    agg = station_week_counts(distinct_trips(staged_file_stream(spark, folder, max_files)))
    return _maintain(spark, agg, ["Station", "WEEK"], checkpoint, sink)


def stream_avg_duration_dow(spark: SparkSession, folder: str, checkpoint: str | None = None,
                            sink: str | None = None, max_files: int = 8) -> DataFrame:
    """Mean whole-minute duration per customer, vehicle and weekday over all staged files."""
    checkpoint, sink = _locations(spark, "stream-duration", checkpoint, sink)
    agg = duration_by_weekday(distinct_trips(staged_file_stream(spark, folder, max_files)))
    return _maintain(spark, agg, ["CustomerType", "RideableType", "DayOfWeek"], checkpoint, sink)


def stream_late_rows(spark: SparkSession, folder: str, checkpoint: str | None = None,
                     sink: str | None = None, max_files: int = 8) -> DataFrame:
    """Alerts for records that started before the month of the file carrying them,
    appended to a Parquet sink as each file arrives."""
    checkpoint, sink = _locations(spark, "stream-late", checkpoint, sink)
    stream = staged_file_stream(spark, folder, max_files)
    file_start = F.to_date(F.concat(F.substring("source_file", 1, 6), F.lit("01")), "yyyyMMdd") \
        .cast("timestamp_ntz")
    late = (stream.where(F.col("started_at").isNotNull() & (F.col("started_at") < file_start))
            .select("ride_id", "source_file", "started_at",
                    (F.year(file_start) * 12 + F.month(file_start)
                     - F.year("started_at") * 12 - F.month("started_at")).cast("int")
                    .alias("months_late")))
    writer = (late.writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    run_to_end(writer)
    return spark.read.parquet(sink)
