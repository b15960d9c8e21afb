"""Approximate answers within their stated error bounds, on the sample tables and on
a skewed table built here."""

import math
import os

from pyspark.sql import functions as F

from veloflow import jobs, tables
from veloflow.operators import sketches

from .conftest import duck_for


def test_distinct_counts_within_five_percent(spark, sf_dir):
    con = duck_for(sf_dir)
    want = {r[0]: r for r in con.execute(sketches.APPROX_DISTINCT_ROUTES_WEEKLY_SQL).fetchall()}
    for r in jobs.approx_distinct_routes_weekly(spark, sf_dir).collect():
        assert r.trips == want[r.WEEK][1]
        assert abs(r.routes - want[r.WEEK][2]) <= 0.05 * want[r.WEEK][2]
    want = {r[0]: r for r in con.execute(sketches.APPROX_DISTINCT_STATIONS_MONTHLY_SQL).fetchall()}
    got = jobs.approx_distinct_stations_monthly(spark, sf_dir).collect()
    assert len(got) == len(want)
    for r in got:
        assert r.trips == want[r.month][1]
        assert abs(r.start_stations - want[r.month][2]) <= 0.05 * want[r.month][2]
        assert abs(r.end_stations - want[r.month][3]) <= 0.05 * want[r.month][3]


def test_quantiles_within_one_percent_rank(spark, sf_dir):
    con = duck_for(sf_dir)
    values = {}
    for c, v, m in con.execute("SELECT member_casual, rideable_type, date_sub('minute', started_at, "
                               "ended_at) FROM ride_history").fetchall():
        if m is not None:
            values.setdefault((c, v), []).append(m)
    for r in jobs.approx_duration_quantiles(spark, sf_dir).collect():
        xs = values[(r.CustomerType, r.RideableType)]
        assert r.n == len(xs)
        for p, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert q in xs
            assert sum(x < q for x in xs) <= (p + 0.01) * len(xs)
            assert sum(x <= q for x in xs) >= (p - 0.01) * len(xs)


def test_heavy_hitters_on_skewed_routes(spark):
    # Made-up routes: one route holds a third of all trips, a few are near the cut.
    rows = ([("h", "h2")] * 3400 + [("a", "b")] * 105 + [("c", "d")] * 95 + [("e", "f")] * 85
            + [(f"s{i}", f"t{i % 97}") for i in range(6315)])
    df = spark.createDataFrame(rows, "start_station_id string, end_station_id string") \
        .repartition(7)
    n = len(rows)
    got = {(r.start_station_id, r.end_station_id): r.est_trips
           for r in sketches.approx_heavy_hitter_routes(df).collect()}
    exact = {}
    for r in rows:
        exact[r] = exact.get(r, 0) + 1
    for route, c in exact.items():
        if c >= 0.01 * n:
            assert route in got
    for route, est in got.items():
        assert exact[route] >= 0.01 * n
        assert est == exact[route]


def test_heavy_hitters_on_table(spark, sf_dir):
    con = duck_for(sf_dir)
    exact = {(a, b): c for a, b, c in con.execute(
        "SELECT start_station_id, end_station_id, count(*) FROM ride_history WHERE start_station_id "
        "IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2").fetchall()}
    n = sum(exact.values())
    got = {(r.start_station_id, r.end_station_id): r.est_trips
           for r in jobs.approx_heavy_hitter_routes(spark, sf_dir).collect()}
    for route, c in exact.items():
        if c >= 0.01 * n:
            assert route in got
        if c < 0.009 * n:
            assert route not in got
    for route, est in got.items():
        assert abs(est - exact[route]) <= 0.001 * n


def test_stratified_sample_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    history = tables.ride_history(spark, d)
    sample = jobs.stratified_sample_monthly(spark, d, seed=7)
    key = [F.date_format("started_at", "yyyy-MM").alias("m"), F.col("member_casual")]
    n = {(r.m, r.member_casual): r["count"] for r in history.groupBy(*key).count().collect()}
    k = {(r.m, r.member_casual): r["count"] for r in sample.groupBy(*key).count().collect()}
    for stratum, size in n.items():
        kept = k.get(stratum, 0)
        assert abs(kept - 0.01 * size) <= 4 * math.sqrt(0.0099 * size) + 1
    assert set(sample.columns) >= {"weight", "started_date"}
    assert sample.where("weight != 100.0").count() == 0
    assert sample.exceptAll(history.select(*[c for c in sample.columns if c != "weight"])
                            .withColumn("weight", F.lit(100.0))).count() == 0
    again = jobs.stratified_sample_monthly(spark, d, seed=7)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, sample.collect()), key=repr)


def test_sample_does_not_depend_on_how_rows_are_split(spark, small_dir):
    history = tables.ride_history(spark, small_dir)
    first, second = (sorted(map(tuple, sketches.stratified_sample(df, 0.2).collect()), key=repr)
                     for df in (history, history.repartition(5)))
    assert first and first == second


def test_copies_of_a_row_are_drawn_one_by_one(spark):
    rows = spark.range(20).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(5000)))).select(
        (F.col("id") % 10).alias("ride"))
    samples = [{r.ride: r["count"] for r in sketches.stratified_sample(df, 0.1, 3).groupBy("ride").count().collect()}
               for df in (rows, rows.repartition(7))]
    assert samples[0] == samples[1] and len(samples[0]) == 10
    assert all(abs(n - 1000) < 4 * math.sqrt(900) for n in samples[0].values())
