"""Physical plans: pruning, no Python in the reports, broadcast merge checks, and
results that do not depend on the session time zone."""

from veloflow import jobs, tables
from veloflow.operators import merge

REPORTS = [jobs.avg_trip_duration_dow, jobs.top_start_stations_weekly,
           jobs.top_end_stations_weekly, jobs.trips_per_customer_bike_daily]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_prune_columns_and_stay_in_the_jvm(spark, sf_dir):
    for job in REPORTS:
        plan = _plan(job(spark, sf_dir))
        assert not any(node in plan for node in PYTHON_NODES)
        assert "ride_id" not in plan.split("ReadSchema:")[1].split("\n")[0]
        assert "HashAggregate" in plan


def test_merge_checks_the_table_with_a_broadcast_semi_join(spark, sf_dir):
    history = tables.ride_history(spark, sf_dir)
    batch = merge.distinct_rows(tables.rides(spark, sf_dir))
    known = merge.existing_ids(history, batch)
    known.collect()
    plan = known._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_reports_do_not_depend_on_session_zone(spark, sf_dir):
    results = {}
    for zone in ("UTC", "America/Chicago"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results[zone] = [sorted(map(tuple, job(spark, sf_dir).collect()), key=repr)
                             for job in REPORTS + [jobs.hourly_demand_profile,
                                                   jobs.peak_concurrent_rides]]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results["UTC"] == results["America/Chicago"]


def test_report_counts_sum_to_table_rows(spark, data_root):
    import os
    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root, folder)
        n = tables.ride_history(spark, d).count()
        for job in REPORTS[1:]:
            assert job(spark, d).agg({"TripsCount": "sum"}).first()[0] == n
