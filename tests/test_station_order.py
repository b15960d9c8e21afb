"""Files that a filter on either station has to read."""

import uuid
from datetime import datetime

from pyspark.sql import functions as F

from veloflow.schema import FACT_COLUMNS, TRIP_SCHEMA, fact_projection
from veloflow.session import work_dir
from veloflow.sources import fact_table, station_order

from .compare import rows_of_spark


def test_both_filters_skip_files(spark):
    at = datetime(2024, 5, 1, 8)
    rows = [(f"{a}-{b}", "classic_bike", at, at, "n", a and f"{a:03}", "n", b and f"{b:03}", 1.0, 1.0, 1.0, 1.0, "member")
            for a in [None, *range(1, 48)] for b in [None, *range(1, 48)]]
    trips = fact_projection(spark.createDataFrame(rows, TRIP_SCHEMA))
    table, root = f"order_{uuid.uuid4().hex[:8]}", work_dir(spark, "test-order")
    fact_table.write_trip_table(spark, trips, table, f"{root}/table", partitions=16)

    def files_with(column):
        """Files whose range of ids holds a station, on average over all stations."""
        ranges = (spark.table(table).groupBy(F.col("_metadata.file_path")).agg(
            F.min(column).alias("low"), F.max(column).alias("high")).collect())
        assert len(ranges) >= 14
        return sum(r["low"] <= f"{i:03}" <= r["high"] for r in ranges if r["low"] for i in range(1, 48)) / 47

    start, end = files_with("start_station_id"), files_with("end_station_id")
    days = station_order.order_days_by_both_stations(spark, table, root, "2024-05-01", "2024-05-01", partitions=16)
    assert days == [at.date()]
    assert start < 3 and end > 14
    assert files_with("end_station_id") < end / 2 and files_with("start_station_id") < 8
    assert rows_of_spark(spark.table(table).select(*FACT_COLUMNS)) == rows_of_spark(trips)
