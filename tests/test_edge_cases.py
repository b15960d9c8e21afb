"""Brute-force checks of the intricate operators on rows built here, including
edge cases and a key that holds a third of all rows."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from veloflow.operators import concurrency, merge, ranking
from veloflow.schema import TRIP_COLUMNS

T = dt.datetime
SCHEMA = ", ".join(f"{c} {d}" for c, d in zip(
    TRIP_COLUMNS, ["string"] * 2 + ["timestamp_ntz"] * 2 + ["string"] * 4 + ["double"] * 4
    + ["string"]))


def _trip(rid, start, end, station="001"):
    return (rid, "classic", start, end, "S", station, "E", "002", 1.0, 2.0, 3.0, 4.0, "member")


def _peaks_brute(rides):
    valid = [(s, e) for s, e in rides if s is not None and e is not None and e > s]
    out = {}
    for day in sorted({s.date() for s, _ in valid}):
        midnight = T(day.year, day.month, day.day)
        cands = [midnight] + sorted(s for s, _ in valid if s.date() == day)
        best = None
        for t in cands:
            n = sum(1 for s, e in valid if s <= t < e)
            if best is None or n > best[0]:
                best = (n, t)
        out[day] = best
    return out


def test_peak_concurrency_edges(spark):
    rides = [
        (T(2024, 1, 1, 23, 0), T(2024, 1, 2, 1, 0)),     # crosses midnight
        (T(2024, 1, 1, 22, 0), T(2024, 1, 2, 0, 0)),     # ends exactly at midnight
        (T(2024, 1, 2, 0, 0), T(2024, 1, 2, 0, 30)),     # starts exactly at midnight
        (T(2024, 1, 2, 0, 30), T(2024, 1, 2, 0, 45)),    # starts when another ends
        (T(2024, 1, 2, 5, 0), T(2024, 1, 2, 5, 0)),      # zero length: left out
        (T(2024, 1, 2, 6, 0), T(2024, 1, 2, 5, 0)),      # negative: left out
        (T(2024, 1, 3, 12, 0), T(2024, 1, 6, 12, 0)),    # three days long
        (T(2024, 1, 5, 8, 0), T(2024, 1, 5, 9, 0)),
        (T(2024, 1, 5, 8, 0), T(2024, 1, 5, 8, 0, 0, 1)),  # repeats count separately
        (T(2024, 1, 5, 8, 0), T(2024, 1, 5, 8, 0, 0, 1)),
        (None, T(2024, 1, 5)),
    ]
    rng = random.Random(3)
    for _ in range(300):
        s = T(2024, 1, 1) + dt.timedelta(minutes=rng.randrange(0, 7 * 1440))
        rides.append((s, s + dt.timedelta(minutes=rng.choice([1, 5, 30, 90, 600, 2000]))))
    df = spark.createDataFrame([_trip(f"R{i}", s, e) for i, (s, e) in enumerate(rides)], SCHEMA)
    got = {r.Day: (r.peak, r.peak_at) for r in concurrency.peak_concurrent_rides(df).collect()}
    assert got == _peaks_brute(rides)


def _first_delivery_brute(rows, history_ids):
    distinct = sorted(set(rows), key=repr)
    first = {}
    for r in distinct:
        if r[0] is not None:
            first[r[0]] = min(first.get(r[0], r[-1]), r[-1])
    return Counter(r for r in distinct if r[0] is None
                   or (r[0] not in history_ids and r[-1] == first[r[0]]))


def test_first_delivery_with_a_hot_key(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        f = f"20240{1 + i % 4}-x.csv"
        if i % 3 == 0:
            rid = None                                   # a third of rows: NULL id
        elif i % 3 == 1:
            rid = "HOT"                                  # a third: one id, many versions
        else:
            rid = f"R{rng.randrange(400)}"
        end = T(2024, 1, 1, 1, rng.randrange(3))
        rows.append(_trip(rid, T(2024, 1, 1), end) + (f,))
    staged = spark.createDataFrame(rows, SCHEMA + ", source_file string")
    history = spark.createDataFrame([_trip(f"R{i}", T(2023, 1, 1), T(2023, 1, 2)) for i in
                                     range(0, 400, 7)], SCHEMA)
    got = Counter(map(tuple, merge.first_delivery(staged, history).collect()))
    assert got == _first_delivery_brute(rows, {f"R{i}" for i in range(0, 400, 7)})


def test_top_k_ties_with_a_hot_group(spark):
    rng = random.Random(9)
    rows = [("hot", f"s{i}", rng.randrange(20)) for i in range(5000)]
    rows += [("cold", f"s{i}", rng.randrange(5)) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, key string, v long")
    got = {(r.g, r.key): r.rank for r in
           ranking.top_k_with_ties(df, ["g"], ["key"], "v", 10, buckets=16).collect()}
    want = {}
    for g in ("hot", "cold"):
        vals = [(k, v) for gg, k, v in rows if gg == g]
        for k, v in vals:
            rank = 1 + sum(1 for _, w in vals if w > v)
            if rank <= 10:
                want[(g, k)] = rank
    assert got == want


def test_reports_keep_null_groups(spark):
    df = spark.createDataFrame([_trip(None, None, None, None), _trip("A", T(2024, 1, 1), None)],
                               SCHEMA)
    from veloflow.operators import reports
    rows = reports.top_start_stations_weekly(df).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [("S", None, 1), ("S", T(2023, 12, 31), 1)], key=repr)
    assert reports.avg_trip_duration_dow(df).where(F.col("TripDurationMins").isNotNull()).count() == 0
