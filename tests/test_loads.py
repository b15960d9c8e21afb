"""Loads through the ride index, month by month, and under live views."""

import uuid
from datetime import datetime

import pytest

from veloflow import jobs, tables
from veloflow.operators import reports
from veloflow.operators.merge import insert_only_merge
from veloflow.schema import TRIP_COLUMNS, TRIP_SCHEMA
from veloflow.session import work_dir
from veloflow.sources import ride_index
from veloflow.streaming import live_views

from .compare import rows_of_spark


def trip(ride_id, start="2024-01-05 10:00:00", station="A", name="a"):
    at = datetime.fromisoformat(start)
    return (ride_id, "classic_bike", at, at, name, station, name, station, 1.0, 1.0, 1.0, 1.0, "member")


@pytest.fixture
def indexed(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    table = f"indexed_{uuid.uuid4().hex[:8]}"
    jobs.fact_table.write_trip_table(
        spark, jobs.fact_projection(spark.createDataFrame([trip("x"), trip(None), trip("y")], TRIP_SCHEMA)), table,
        work_dir(spark, "test-table"))
    return table, ride_index.create_ride_index(spark, table, f"{table}_ids", work_dir(spark, "test-index"), buckets=8)


def test_index_merge_equals_insert_only_merge(spark, small_dir, indexed):
    table, index = indexed
    history = tables.ride_history(spark, small_dir)
    ride_index.merge_through_index(spark, table, index, history)
    batch = tables.rides(spark, small_dir)
    want = rows_of_spark(insert_only_merge(spark.table(table), batch))
    assert rows_of_spark(ride_index.merge_through_index(spark, table, index, batch)) == want
    # The index is current, so merging again adds rows without an id only.
    again = ride_index.merge_through_index(spark, table, index, batch)
    assert again.where("ride_id IS NOT NULL").count() == 0
    assert again.count() == batch.where("ride_id IS NULL").select(*TRIP_COLUMNS).distinct().count()


def test_index_is_not_shuffled(spark, small_dir, indexed):
    found = ride_index.unknown_rides(tables.rides(spark, small_dir), indexed[1])
    plan = found._jdf.queryExecution().executedPlan().toString()
    join = plan[plan.index("SortMergeJoin"):]
    index_side = join[join.index(f"{indexed[1]}") - 400:]
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "Bucketed: true" in index_side


def test_views_show_streamed_rows_and_survive_a_restart(spark, small_dir):
    table = f"live_{uuid.uuid4().hex[:8]}"
    folder, root = work_dir(spark, "test-staged"), work_dir(spark, "test-live")
    jobs.fact_table.write_trip_table(
        spark, jobs.fact_projection(spark.createDataFrame([trip("x", name="old")], TRIP_SCHEMA)), table,
        work_dir(spark, "test-table"))

    def stage(name, *trips):
        rows = spark.createDataFrame([(*t, name) for t in trips], jobs.tables.rides(spark, small_dir).schema)
        rows.coalesce(1).write.mode("append").parquet(folder)

    def shown():
        for view, report in {
            "Top_Start_Stations_Weekly": reports.top_start_stations_weekly,
            "Top_End_Stations_Weekly": reports.top_end_stations_weekly,
            "Avg_Trip_Duration_DOW": reports.avg_trip_duration_dow,
            "Trips_Count_Per_Customer_Bike_Daily": reports.trips_per_customer_bike_daily,
        }.items():
            assert rows_of_spark(spark.table(view)) == rows_of_spark(report(spark.table(table)))
        return {r["Station"]: r["TripsCount"] for r in spark.table("Top_Start_Stations_Weekly").collect()}

    stage("202401-tripdata.csv", trip("x", name="new"), trip("n1", name="new"), trip("n1", name="new"))
    live_views.live_report_views(spark, folder, table, f"{root}/inserts", f"{root}/checkpoint", max_files=1)
    assert shown() == {"old": 1, "new": 1}
    stage("202402-tripdata.csv", trip("n1", name="late"), trip("n2", name="new"), trip(None, name="late"))
    live_views.live_report_views(spark, folder, table, f"{root}/inserts", f"{root}/checkpoint", max_files=1)
    assert shown() == {"old": 1, "new": 2, "late": 1}
    live_views.live_report_views(spark, folder, table, f"{root}/inserts", f"{root}/checkpoint", max_files=1)
    assert shown() == {"old": 1, "new": 2, "late": 1}
