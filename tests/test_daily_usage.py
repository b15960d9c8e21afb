"""Windows answered from stored daily summaries, against exact numbers."""

import uuid

import pytest

from veloflow import jobs, tables
from veloflow.plans import daily_usage
from veloflow.session import work_dir

from .conftest import duck_for


def exact(con, trips):
    con.execute(f"CREATE OR REPLACE VIEW trips AS {trips}")
    return {r[0]: r[1:] for r in con.execute(daily_usage.EXACT_WINDOWS_SQL).fetchall()}


def check(rows, want):
    assert len(rows) == len(want)
    for r in rows:
        trips, stations, routes, n, minutes = want[r["Day"]]
        assert (r["trips"], r["n"]) == (trips, n)
        assert abs(r["stations"] - (stations or 0)) <= 0.05 * (stations or 0)
        assert abs(r["routes"] - routes) <= 0.05 * routes
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            if not n:
                assert v is None
                continue
            assert v in minutes
            assert sum(m < v for m in minutes) <= (p + 0.01) * n
            assert sum(m <= v for m in minutes) >= (p - 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_windows_over_history_and_new_rides(spark, data_root, folder):
    where = f"{data_root}/{folder}"
    merged = """SELECT started_at, ended_at, start_station_id, end_station_id FROM ride_history
        UNION ALL SELECT started_at, ended_at, start_station_id, end_station_id FROM (
          SELECT DISTINCT * EXCLUDE (source_file) FROM rides
          WHERE ride_id IS NULL OR ride_id NOT IN (SELECT ride_id FROM ride_history WHERE ride_id IS NOT NULL))"""
    check(jobs.rolling_28day_usage(spark, where).collect(), exact(duck_for(where), merged))


def test_new_trips_rewrite_only_their_months(spark, small_dir):
    trips, location = tables.ride_history(spark, small_dir), work_dir(spark, "test-usage")
    name = daily_usage.create_daily_usage(spark, f"usage_{uuid.uuid4().hex[:8]}", location, trips)

    def files():
        return set(spark.table(name).inputFiles())
    before = files()
    daily_usage.add_trips(spark, name, location, trips.where("started_date = DATE'2023-06-02' OR started_at IS NULL"))
    assert all("usage_month=2023-06" in f for f in before ^ files())
    assert len(spark.table(name).where("usage_month = '2023-06'").select("Day").distinct().collect()) == \
        spark.table(name).where("usage_month = '2023-06'").count()
