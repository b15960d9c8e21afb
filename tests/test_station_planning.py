"""Nearest stations, names over time, rebalancing and demand shifts."""

import itertools
import math
import os
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from veloflow import jobs
from veloflow.operators import demand_shifts, nearest, rebalancing, station_master

from .compare import assert_same
from .conftest import duck_for

CASES = {
    "dockless": (jobs.dockless_nearest_station, nearest.DOCKLESS_NEAREST_STATION_SQL),
    "names": (jobs.station_name_history, station_master.STATION_NAME_HISTORY_SQL),
    "weekly": (jobs.weekly_trips_by_station_master, station_master.WEEKLY_TRIPS_BY_STATION_MASTER_SQL),
    "needs": (jobs.station_rebalancing_needs, rebalancing.STATION_REBALANCING_NEEDS_SQL),
    "stock": (jobs.station_opening_stock, rebalancing.STATION_OPENING_STOCK_SQL),
}
TRIP = ("start_station_id STRING, start_station_name STRING, started_at TIMESTAMP_NTZ, "
        "end_station_id STRING, end_station_name STRING, ended_at TIMESTAMP_NTZ")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_equals_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    where = os.path.join(data_root, folder)
    assert_same(job(spark, where), duck_for(where), sql, digits=6)


def test_nearest_equals_brute_force_on_random_points(spark):
    rng = random.Random(3)
    stations = [(f"S{i}", 41 + rng.random(), -87 + rng.random()) for i in range(80)]
    stations += [("A0", *stations[5][1:]), ("pole", 90.0, 12.0), ("line", -16.0, 180.0), ("none", None, 3.0)]
    points = [(41 + rng.random(), -87 + rng.random()) for _ in range(150)]
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    points += [stations[5][1:], (-16.1, -179.9), (89.0, -100.0), (None, 1.0), (float("nan"), 1.0)]
    found = nearest.nearest_stations(spark.createDataFrame(points, "lat DOUBLE, lng DOUBLE"),
                                     spark.createDataFrame(stations, "station_id STRING, lat DOUBLE, lng DOUBLE"))
    found = {(r["lat"], r["lng"]): (r["station_id"], r["km"]) for r in found.collect()}

    def km(a, b):
        (p, q), (r, s) = [map(math.radians, x) for x in (a, b)]
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))
    assert len(found) == len(points) - 2
    for point, (station, distance) in found.items():
        ways = {s: km(point, at) for s, *at in stations if None not in at}
        assert station == min(s for s, way in ways.items() if way <= min(ways.values()) + 1e-6)
        assert distance == pytest.approx(ways[station], abs=1e-6)


def test_nothing_near_without_stations(spark, small_dir):
    trips, docks = jobs._history(spark, small_dir), jobs.tables.station_docks(spark, small_dir)
    found = nearest.dockless_nearest_station(trips, docks.limit(0))
    assert found.count() == trips.count() and found.where("start_km IS NOT NULL").count() == 0


def test_rename_and_back_and_tie(spark):
    uses = [("s1", " Old Mill", 1), ("s1", "Old Mill ", 1), ("s1", "Slip", 1), ("s1", "New Mill", 3),
            ("s1", "New Mill", 5), ("s1", "Old Mill", 6), ("s2", "b", 2), ("s2", "a", 2), ("s2", " ", 3), ("s2", None, 4)]
    rows = [(i, name, datetime(2024, month, 7), None, None, None) for i, name, month in uses]
    found = station_master.station_name_history(spark.createDataFrame(rows, TRIP)).orderBy("station_id", "valid_from")
    assert [tuple(r) for r in found.collect()] == [
        ("s1", "Old Mill", date(2024, 1, 1), date(2024, 3, 1)), ("s1", "New Mill", date(2024, 3, 1), date(2024, 6, 1)),
        ("s1", "Old Mill", date(2024, 6, 1), None), ("s2", "a", date(2024, 2, 1), None)]


def test_moves_cost_the_least():
    rng = np.random.default_rng(2)
    for _ in range(300):
        supply, demand = rng.integers(1, 4, rng.integers(1, 4)), rng.integers(1, 4, rng.integers(1, 5))
        if supply.sum() > demand.sum() or demand.sum() > 7:
            continue
        cost = rng.integers(0, 9, (len(supply), len(demand))).astype(float)
        moved = rebalancing.cheapest_moves(cost, supply, demand)
        assert (moved.sum(axis=1) == supply).all() and (moved.sum(axis=0) <= demand).all() and moved.min() >= 0
        givers, takers = np.repeat(np.arange(len(supply)), supply), np.repeat(np.arange(len(demand)), demand)
        best = min(sum(cost[i, j] for i, j in zip(givers, order))
                   for order in itertools.permutations(takers.tolist(), len(givers)))
        assert (moved * cost).sum() == best


def test_plan_moves_what_both_sides_allow(spark, sf_dir):
    plan = jobs.nightly_rebalancing_plan(spark, sf_dir)
    plan.createOrReplaceTempView("night_plan")
    jobs.station_daily_flow(spark, sf_dir).createOrReplaceTempView("night_flow")
    jobs.tables.station_docks(spark, sf_dir).where("lat + lng IS NOT NULL").createOrReplaceTempView("night_sites")
    wrong = spark.sql("""
        WITH f AS (SELECT station_id, Day, net FROM night_flow LEFT SEMI JOIN night_sites USING (station_id)),
        moved AS (SELECT from_station AS station_id, Day, bikes FROM night_plan
                  UNION ALL SELECT to_station, Day, -bikes FROM night_plan),
        m AS (SELECT station_id, Day, sum(bikes) AS bikes FROM moved GROUP BY 1, 2),
        d AS (SELECT Day, least(sum(greatest(net, 0)), sum(greatest(-net, 0))) AS due,
                     sum(greatest(coalesce(bikes, 0), 0)) AS done, max(abs(coalesce(bikes, 0)) - abs(net)) AS over,
                     min(coalesce(bikes, 0) * net) AS turned
              FROM f LEFT JOIN m USING (station_id, Day) GROUP BY Day)
        SELECT * FROM d WHERE due <> done OR over > 0 OR turned < 0""")
    assert wrong.count() == 0 and plan.where("bikes < 1 OR km IS NULL").count() == 0 and plan.count() > 0


def test_large_day_is_planned_quickly():
    rng = np.random.default_rng(5)
    places = rng.random((1200, 2))
    cost = np.hypot(*(places[:600, None] - places[600:]).transpose(2, 0, 1))
    moved = rebalancing.cheapest_moves(cost, np.full(600, 50), np.full(600, 55))
    assert moved.sum() == 30_000


def test_planted_shifts_are_found(spark):
    week, trips = datetime(2022, 1, 2), []
    for n in range(60):
        busy = 40 + 20 * math.sin(n / 8)  # all stations share the season
        counts = {"steady": busy, "grows": busy * (0.3 if n < 25 else 1.2), "others": 3 * busy}
        trips += [(s, None, week + timedelta(weeks=n, hours=i % 100), None, None, None)
                  for s, c in counts.items() for i in range(round(c))]
    rows = demand_shifts.station_demand_shifts(spark.createDataFrame(trips, TRIP)).collect()
    by_station = {s: sorted((r["first_week"], r["last_week"]) for r in rows if r["station_id"] == s)
                  for s in ("steady", "grows")}
    assert len(by_station["grows"]) == 2
    assert abs((by_station["grows"][1][0] - (week + timedelta(weeks=25)).date()).days) <= 7
    assert sum(r["departures"] for r in rows) == len(trips)
    assert len(by_station["steady"]) <= 2


def test_division_is_the_cheapest():
    rng = np.random.default_rng(1)

    def cost(own, everyone, cuts):
        total = 3 * math.log(len(own)) * len(cuts)
        for a, b in itertools.pairwise([0, *cuts, len(own)]):
            x, n = own[a:b].sum(), everyone[a:b].sum()
            total -= 2 * x * math.log(x / n) if x else 0
        return total
    for _ in range(40):
        own = rng.poisson(rng.choice([1, 30], 9))
        everyone = own + rng.integers(1, 60, 9)
        periods = demand_shifts.best_periods(own, everyone)
        best = min(cost(own, everyone, c) for k in range(9) for c in itertools.combinations(range(1, 9), k))
        assert cost(own, everyone, [first for first, _ in periods[1:]]) == pytest.approx(best)
