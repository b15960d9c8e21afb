"""Report views that stay current while staged files stream into the trip table beneath them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.reports import publish_report_views
from ..session import session_conf
from .ingest import LIST_IN_FEW_TASKS, stream_ingest


def live_report_views(spark: SparkSession, folder: str, table: str, inserts: str | None = None,
                      checkpoint: str | None = None, max_files: int = 8) -> DataFrame:
    """Publish the four report views over ``table``, then ingest all staged files of ``folder`` into it.

    The views are planned anew on every read, so readers see each batch once it
    is appended.  Returns the weekly trips per start station as that view shows
    them afterwards.  To go on after a stop, pass the same ``inserts`` and
    ``checkpoint`` folders.
    """
    with session_conf(spark, LIST_IN_FEW_TASKS):
        publish_report_views(spark, table).collect()
    stream_ingest(spark, folder, table, inserts, checkpoint, max_files)
    return spark.table("Top_Start_Stations_Weekly")
