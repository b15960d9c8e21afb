"""Sites of new stations against trying every position."""

import numpy as np
import pytest

from veloflow import jobs
from veloflow.operators.sites import new_station_sites
from veloflow.schema import TRIP_SCHEMA


def km(a, b):
    """Great-circle distances between all positions of two arrays."""
    a, b = np.radians(a)[:, None, :], np.radians(b)[None, :, :]
    half = np.sin((a - b) / 2) ** 2
    return 2 * 6371.0088 * np.arcsin(np.minimum(1, np.sqrt(
        half[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * half[..., 1])))


def best_sites(ends, stations, count):
    places, uses = np.unique(np.array(ends), axis=0, return_counts=True)
    ways = km(places, places)
    walks = km(places, np.array(stations)).min(axis=1) if stations else np.full(len(places), np.inf)
    found = []
    while len(found) < count:
        sums = (np.minimum(ways, walks) * uses).sum(axis=1)
        if not (walks * uses).sum() - sums.min() > 1e-5:
            break
        site = np.flatnonzero(sums <= sums.min() + 1e-5)[0]
        closer = int(uses[walks - ways[site] > 1e-6].sum())
        walks = np.minimum(walks, ways[site])
        found.append((len(found) + 1, *places[site], closer, (walks * uses).sum()))
    return found


def check(found, want):
    found = sorted(map(tuple, found.collect()))
    assert [f[:4] for f in found] == [w[:4] for w in want]
    assert [f[4] for f in found] == pytest.approx([w[4] for w in want], abs=1e-6)


def trips_between(spark, ends):
    """Dockless trips from each position to itself."""
    row = dict.fromkeys(TRIP_SCHEMA.names)
    return spark.createDataFrame([tuple((row | {"start_lat": a, "start_lng": b}).values()) for a, b in ends], TRIP_SCHEMA)


def docks(spark, stations):
    return spark.createDataFrame([(f"s{i}", *at) for i, at in enumerate(stations)],
                                 "station_id STRING, lat DOUBLE, lng DOUBLE")


def test_stored_trips(spark, sf_dir):
    ends = [(r[0], r[1]) for side in ("start", "end") for r in jobs._history(spark, sf_dir).where(
        f"{side}_station_id IS NULL AND {side}_lat IS NOT NULL AND {side}_lng IS NOT NULL")
            .select(f"{side}_lat", f"{side}_lng").collect()]
    stations = [tuple(r) for r in jobs.tables.station_docks(spark, sf_dir).where(
        "lat IS NOT NULL AND lng IS NOT NULL").select("lat", "lng").collect()]
    check(jobs.new_station_sites(spark, sf_dir), best_sites(ends, stations, 20))


def test_random_positions_near_and_far(spark):
    rng = np.random.default_rng(4)
    ends = [*rng.uniform((40, -88), (41, -87), (120, 2)).tolist(), *rng.uniform((-89, -180), (89, 180), (30, 2)).tolist()]
    ends += ends[:40] + [[12.0, 180.0], [12.0, -179.99]]
    stations = [*rng.uniform((40, -88), (41, -87), (10, 2)).tolist(), ends[7]]
    trips = trips_between(spark, [*ends, (None, 3.0), (3.0, None)])
    check(new_station_sites(trips, docks(spark, [*stations, (None, 1.0)]), 12), best_sites(ends, stations, 12))
    check(new_station_sites(trips, docks(spark, []), 3), best_sites(ends, [], 3))


def test_stops_when_no_site_helps(spark):
    ends = [(1.0, 1.0), (1.0, 2.0), (1.0, 2.0), (5.0, 5.0)]
    assert [r[:3] for r in new_station_sites(trips_between(spark, ends), docks(spark, [(5.0, 5.0)])).collect()] == [
        (1, 1.0, 2.0), (2, 1.0, 1.0)]
    assert new_station_sites(trips_between(spark, []), docks(spark, [(5.0, 5.0)])).isEmpty()
