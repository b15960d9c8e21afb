"""Jobs: each binds one operator to the tables of a data folder.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns the result DataFrame without collecting it.  Loads also
take the catalog name of the trip table they add to.  Jobs that write tables
work in a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from . import tables
from .operators import (attributes, concurrency, demand_shifts, durations, graph, merge, models, nearest,
                        quality, rebalancing, reports, routes, sites, sketches, station_master, stations, trends)
from .plans import daily_usage, incremental, loader, monthly, run_log, upsert
from .schema import fact_projection
from .session import saved, work_dir
from .sources import archives as _arch
from .sources import fact_table, staging, trip_csv


_log = logging.getLogger("veloflow")


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.ride_history(spark, data_dir)


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.rides(spark, data_dir)


# Published reports
def avg_trip_duration_dow(spark, data_dir):
    return reports.avg_trip_duration_dow(_history(spark, data_dir))


def top_start_stations_weekly(spark, data_dir):
    return reports.top_start_stations_weekly(_history(spark, data_dir))


def top_end_stations_weekly(spark, data_dir):
    return reports.top_end_stations_weekly(_history(spark, data_dir))


def trips_per_customer_bike_daily(spark, data_dir):
    return reports.trips_per_customer_bike_daily(_history(spark, data_dir))


# Trends
def hourly_demand_profile(spark, data_dir):
    return trends.hourly_demand_profile(_history(spark, data_dir))


def member_share_daily(spark, data_dir):
    return trends.member_share_daily(_history(spark, data_dir))


def rolling_7day_trips(spark, data_dir):
    return trends.rolling_7day_trips(_history(spark, data_dir))


def monthly_trend_yoy(spark, data_dir):
    return trends.monthly_trend_yoy(_history(spark, data_dir))


def station_week_over_week(spark, data_dir):
    return trends.station_week_over_week(_history(spark, data_dir))


def top10_start_stations_weekly(spark, data_dir):
    return trends.top10_start_stations_weekly(_history(spark, data_dir))


# Durations and distances
def duration_percentiles(spark, data_dir):
    return durations.duration_percentiles(_history(spark, data_dir))


def duration_histogram(spark, data_dir):
    return durations.duration_histogram(_history(spark, data_dir))


def overlong_trips(spark, data_dir):
    return durations.overlong_trips(_history(spark, data_dir))


def round_trip_share(spark, data_dir):
    return durations.round_trip_share(_history(spark, data_dir))


def trip_distance_by_type(spark, data_dir):
    return durations.trip_distance_by_type(_history(spark, data_dir))


def dockless_share_monthly(spark, data_dir):
    return durations.dockless_share_monthly(_history(spark, data_dir))


# Stations and routes
def station_id_names(spark, data_dir):
    return stations.station_id_names(_history(spark, data_dir), _rides(spark, data_dir))


def station_name_ids(spark, data_dir):
    return stations.station_name_ids(_history(spark, data_dir))


def station_coordinates(spark, data_dir):
    return stations.station_coordinates(_history(spark, data_dir))


def station_daily_flow(spark, data_dir):
    return stations.station_daily_flow(_history(spark, data_dir))


def station_balance_daily(spark, data_dir):
    return stations.station_balance_daily(_history(spark, data_dir))


def vehicle_mix_by_station(spark, data_dir):
    return stations.vehicle_mix_by_station(_history(spark, data_dir))


def station_active_span(spark, data_dir):
    return stations.station_active_span(_history(spark, data_dir))


def station_inactive_gaps(spark, data_dir):
    return stations.station_inactive_gaps(_history(spark, data_dir))


def dockless_nearest_station(spark, data_dir):
    return nearest.dockless_nearest_station(_history(spark, data_dir), tables.station_docks(spark, data_dir))


def new_station_sites(spark, data_dir):
    return sites.new_station_sites(_history(spark, data_dir), tables.station_docks(spark, data_dir))


def station_name_history(spark, data_dir):
    return station_master.station_name_history(_history(spark, data_dir))


def weekly_trips_by_station_master(spark, data_dir):
    return station_master.weekly_trips_by_station_master(_history(spark, data_dir))


def station_demand_shifts(spark, data_dir):
    return demand_shifts.station_demand_shifts(_history(spark, data_dir))


# Rebalancing
def station_rebalancing_needs(spark, data_dir):
    return rebalancing.station_rebalancing_needs(_history(spark, data_dir), tables.station_docks(spark, data_dir))


def station_opening_stock(spark, data_dir):
    return rebalancing.station_opening_stock(_history(spark, data_dir), tables.station_docks(spark, data_dir))


def nightly_rebalancing_plan(spark, data_dir):
    return rebalancing.nightly_rebalancing_plan(_history(spark, data_dir), tables.station_docks(spark, data_dir))


def od_flows_monthly(spark, data_dir):
    return routes.od_flows_monthly(_history(spark, data_dir))


def top_routes_monthly(spark, data_dir):
    return routes.top_routes_monthly(_history(spark, data_dir))


# Quality of staged files and the table
def ride_quality_by_file(spark, data_dir):
    return quality.ride_quality_by_file(_rides(spark, data_dir))


def conflicting_ride_ids(spark, data_dir):
    return quality.conflicting_ride_ids(_history(spark, data_dir), _rides(spark, data_dir))


def late_rows_by_file(spark, data_dir):
    return quality.late_rows_by_file(_rides(spark, data_dir))


def ride_id_first_seen(spark, data_dir):
    return quality.ride_id_first_seen(_rides(spark, data_dir), _history(spark, data_dir))


def history_partition_stats(spark, data_dir):
    return quality.history_partition_stats(_history(spark, data_dir))


# Merge
def distinct_staged_rows(spark, data_dir):
    return merge.distinct_rows_per_file(_rides(spark, data_dir))


def load_reconciliation(spark, data_dir):
    return merge.load_reconciliation(_rides(spark, data_dir), _history(spark, data_dir))


# ---------------------------------------------------------------------------
# Archives, landing, CSV and staging
# ---------------------------------------------------------------------------



def _land_all(spark, data_dir, name):
    root = work_dir(spark, name)
    manifest = _arch.land_archives(tables.trip_archives(spark, data_dir), root)
    return root, manifest


def _landed_paths(root, manifest):
    return [_arch.landed_file_path(root, r["path"])
            for r in manifest.select("path").distinct().collect()]


def archive_extract(spark, data_dir):
    return _arch.extract_archives(tables.trip_archives(spark, data_dir))


def landing_stage(spark, data_dir):
    _, manifest = _land_all(spark, data_dir, "landing")
    return manifest


def csv_typed_scan(spark, data_dir):
    """Typed records of the accepted files; rejected files and their first problem are
    written to ``<work folder>/rejected`` and logged."""
    root, manifest = _land_all(spark, data_dir, "csv-scan")
    accepted, rejected = trip_csv.typed_scan(spark, _landed_paths(root, manifest))
    rejected.write.parquet(f"{root}/rejected")
    for r in spark.read.parquet(f"{root}/rejected").collect():
        _log.warning("rejected %s: %s bad record(s), first %s", r.member, r.bad_records,
                     r.first_problem.asDict())
    return accepted


def quarantine_bad_records(spark, data_dir):
    root, manifest = _land_all(spark, data_dir, "quarantine")
    raw = trip_csv.read_raw(spark, _landed_paths(root, manifest))
    return trip_csv.bad_records(trip_csv.with_checks(raw))


def archive_inventory(spark, data_dir):
    root, manifest = _land_all(spark, data_dir, "inventory")
    raw = trip_csv.read_raw(spark, _landed_paths(root, manifest), record_numbers=False)
    return run_log.archive_inventory(tables.trip_archives(spark, data_dir),
                                     run_log.landed_record_counts(raw, manifest))


def current_staging_month(spark, data_dir, month="2026-11"):
    root = work_dir(spark, "staging")
    loader.land_months(spark, tables.trip_archives(spark, data_dir), [month], root)
    return staging.stage_month(spark, root, month)


# ---------------------------------------------------------------------------
# The trip table and monthly loads
# ---------------------------------------------------------------------------

def _table_name(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def trip_table_from_history(spark, data_dir, name):
    """A new catalog trip table holding the rows of ``ride_history``, each in the day
    partition of its ``started_at``."""
    table = _table_name(name)
    rows = fact_projection(_history(spark, data_dir))
    fact_table.write_trip_table(spark, rows, table, work_dir(spark, name) + "/table")
    return table


def write_fact_table(spark, data_dir):
    table = trip_table_from_history(spark, data_dir, "trips")
    return spark.table(table)


def scan_trips_window(spark, data_dir, start_day="2023-06-01", end_day="2023-06-30",
                      station_id="00417"):
    return fact_table.trips_in_days(_history(spark, data_dir), start_day, end_day, station_id)


# Loads onto an existing trip table, given by its catalog name.
def merge_new_rides(spark, data_dir, table):
    inserted = saved(merge.insert_only_merge(spark.table(table), _rides(spark, data_dir)), "inserted")
    fact_table.append_trips(inserted, table)
    return inserted


def upsert_latest_rides(spark, data_dir, table):
    upsert.upsert_latest_rides(spark, table, _rides(spark, data_dir), work_dir(spark, "upsert"))
    return spark.table(table)


def monthly_load_summary(spark, data_dir, table):
    return monthly.monthly_load_summary(spark, table, _rides(spark, data_dir))


def publish_report_views(spark, data_dir):
    table = _table_name("trips")
    spark.catalog.createTable(table, tables.table_path(data_dir, "ride_history"), "parquet")
    return reports.publish_report_views(spark, table)


def ingest_month(spark, data_dir, table, run_date=_dt.date(2026, 12, 15)):
    return loader.ingest_month(spark, tables.trip_archives(spark, data_dir), run_date, table,
                               work_dir(spark, "landing"))


def backfill_months(spark, data_dir, first_run=_dt.date(2020, 5, 15),
                    last_run=_dt.date(2026, 12, 15)):
    table = _table_name("trips")
    fact_table.create_trip_table(spark, table, work_dir(spark, "backfill") + "/table")
    return loader.backfill(spark, tables.trip_archives(spark, data_dir), first_run, last_run,
                           table, work_dir(spark, "landing"))


def resume_backfill(spark, data_dir, table, last_run=_dt.date(2026, 12, 15)):
    log = _table_name("load_runs")
    runs = tables.load_runs(spark, data_dir)
    runs.write.option("path", work_dir(spark, "run-log")).saveAsTable(log)
    return loader.resume(spark, tables.trip_archives(spark, data_dir), log, table,
                         work_dir(spark, "landing"), last_run)


# ---------------------------------------------------------------------------
# Run log
# ---------------------------------------------------------------------------

def source_month(spark, data_dir):
    return run_log.run_months(tables.load_runs(spark, data_dir))


def month_paths(spark, data_dir):
    return run_log.month_paths(tables.load_runs(spark, data_dir))


def load_status_by_month(spark, data_dir):
    return run_log.load_status_by_month(tables.load_runs(spark, data_dir))


def missing_months(spark, data_dir, first_month="2020-04", last_month="2026-11"):
    return run_log.missing_months(tables.trip_archives(spark, data_dir), first_month, last_month)


# ---------------------------------------------------------------------------
# Incremental report and concurrency
# ---------------------------------------------------------------------------

def incremental_daily_report(spark, data_dir, table):
    location = work_dir(spark, "daily-report")
    report = incremental.create_report(spark, table, _table_name("daily_report"), location)
    return incremental.merge_files_with_report(spark, table, report, location,
                                               _rides(spark, data_dir))


def rolling_28day_usage(spark, data_dir):
    """Daily summaries of the loaded trips, then of the staged ones they lack, and all windows from them."""
    trips, location = _history(spark, data_dir), work_dir(spark, "daily-usage")
    usage = daily_usage.create_daily_usage(spark, _table_name("daily_usage"), location, trips)
    daily_usage.add_trips(spark, usage, location, merge.insert_only_merge(trips, _rides(spark, data_dir)))
    return daily_usage.rolling_usage(spark, usage)


def peak_concurrent_rides(spark, data_dir):
    return concurrency.peak_concurrent_rides(_history(spark, data_dir))


# ---------------------------------------------------------------------------
# Approximate answers and sampling
# ---------------------------------------------------------------------------

def approx_duration_quantiles(spark, data_dir):
    return sketches.approx_duration_quantiles(_history(spark, data_dir))


def approx_distinct_routes_weekly(spark, data_dir):
    return sketches.approx_distinct_routes_weekly(_history(spark, data_dir))


def approx_distinct_stations_monthly(spark, data_dir):
    return sketches.approx_distinct_stations_monthly(_history(spark, data_dir))


def approx_heavy_hitter_routes(spark, data_dir):
    return sketches.approx_heavy_hitter_routes(_history(spark, data_dir))


def stratified_sample_monthly(spark, data_dir, seed=42):
    return sketches.stratified_sample(_history(spark, data_dir), 0.01, seed)


# ---------------------------------------------------------------------------
# Station graph
# ---------------------------------------------------------------------------

def station_components(spark, data_dir):
    trips = _history(spark, data_dir)
    return graph.connected_components(graph.station_nodes(trips), graph.station_edges(trips))


def station_pagerank(spark, data_dir):
    trips = _history(spark, data_dir)
    return graph.pagerank(graph.station_nodes(trips), graph.station_edges(trips))


def station_communities(spark, data_dir):
    trips = _history(spark, data_dir)
    return graph.communities(graph.station_nodes(trips), graph.station_edges(trips))


# ---------------------------------------------------------------------------
# Models
# ---------------------------------------------------------------------------

def member_type_classifier(spark, data_dir):
    model = models.train_member_classifier(_history(spark, data_dir))
    model.save(work_dir(spark, "member-model"))
    return models.score_members(model, _rides(spark, data_dir))


def trip_duration_regression(spark, data_dir):
    model = models.train_duration_model(_history(spark, data_dir))
    model.save(work_dir(spark, "duration-model"))
    return models.predict_durations(model, _rides(spark, data_dir))


def station_zones_kmeans(spark, data_dir):
    coords = stations.station_coordinates(_history(spark, data_dir))
    return models.station_zones(coords)


def station_demand_forecast(spark, data_dir):
    return models.demand_forecast(_history(spark, data_dir))


def anomalous_trips(spark, data_dir):
    return models.anomalous_trips(_history(spark, data_dir))


# ---------------------------------------------------------------------------
# Per-trip attributes
# ---------------------------------------------------------------------------

def trip_projection(spark, data_dir):
    return attributes.trip_projection(_history(spark, data_dir))


def weekday_name(spark, data_dir):
    return attributes.weekday_names(_history(spark, data_dir))


def trip_minutes(spark, data_dir):
    return attributes.trip_minutes_of(_history(spark, data_dir))


def week_start(spark, data_dir):
    return attributes.week_starts(_history(spark, data_dir))


def day_start(spark, data_dir):
    return attributes.day_starts(_history(spark, data_dir))


def round_half_away(spark, data_dir):
    return attributes.rounded_mean_minutes(_history(spark, data_dir))
