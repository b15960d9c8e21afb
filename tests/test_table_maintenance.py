"""Compaction, upsert and the incremental report on small tables built by the tests."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from veloflow.operators import merge, reports
from veloflow.plans import incremental, upsert
from veloflow.schema import FACT_COLUMNS, TRIP_COLUMNS, fact_projection, started_date
from veloflow.session import work_dir
from veloflow.sources import fact_table


def _trips(spark):
    # Made-up trips over three days, with repeated rows, NULL ids and a NULL start.
    t = dt.datetime
    rows = []
    for i in range(60):
        day = t(2024, 1, 1 + i % 3, 8 + i % 10)
        rows.append((f"R{i % 45}", "classic", day, day + dt.timedelta(minutes=i), f"S{i % 7}",
                     f"{i % 7:03d}", f"S{i % 5}", f"{i % 5:03d}", 41.0, -87.0, 41.1, -87.1,
                     "member" if i % 2 else "casual"))
    rows.append((None, "docked", None, t(2024, 1, 2), None, None, None, None, None, None, None,
                 None, None))
    df = spark.createDataFrame(rows + rows[:5], ", ".join(
        f"{c} {d}" for c, d in zip(TRIP_COLUMNS, ["string"] * 2 + ["timestamp_ntz"] * 2
                                   + ["string"] * 4 + ["double"] * 4 + ["string"])))
    return fact_projection(df)


def _table(spark, rows, writers):
    name = f"trips_{uuid.uuid4().hex[:8]}"
    root = work_dir(spark, "test-maint")
    fact_table.create_trip_table(spark, name, root + "/table")
    rows.repartition(writers).write.insertInto(name)
    return name, root


def _bag(df):
    return sorted(map(tuple, df.select(*FACT_COLUMNS).collect()), key=repr)


def test_compaction_keeps_rows_and_sorts(spark):
    rows = _trips(spark)
    table, root = _table(spark, rows, 6)
    before = fact_table.partition_file_counts(spark, table).collect()
    assert max(r.files for r in before) > 1
    days = fact_table.compact_partitions(spark, table, root + "/compacted", partitions=2)
    assert len(days) == 3
    after = {r.started_date: r.files for r in fact_table.partition_file_counts(spark, table).collect()}
    assert all(after[d] < {r.started_date: r.files for r in before}[d] for d in days)
    assert _bag(spark.table(table)) == _bag(rows)
    files = {}
    for r in spark.table(table).select("_metadata.file_path", "start_station_id",
                                       "end_station_id").collect():
        files.setdefault(r[0], []).append((r[1] or "", r[2] or ""))
    assert all(v == sorted(v) for v in files.values())


def test_rows_appended_to_a_switched_day_are_read(spark):
    rows = _trips(spark)
    table, root = _table(spark, rows, 6)
    fact_table.compact_partitions(spark, table, root + "/compacted", partitions=2)
    fact_table.append_trips(rows, table)
    assert _bag(spark.table(table)) == _bag(rows.unionByName(rows))


def upsert_latest(history, rides):
    """The trip table after each staged ride id's latest file replaces its rows.

    Keeps table rows whose id is NULL or absent from the staged files; adds,
    per staged id, the distinct rows of its greatest file name, and the
    distinct NULL-id rows of every file.  Output: 13 trip columns and
    ``started_date``.
    """
    rows = merge.distinct_rows_per_file(rides)
    keyed = rows.where(F.col("ride_id").isNotNull())
    latest = keyed.groupBy("ride_id").agg(F.max("source_file").alias("_latest"))
    newest = (keyed.join(latest, "ride_id")
              .where(F.col("source_file") == F.col("_latest")).select(*TRIP_COLUMNS))
    unkeyed = rows.where(F.col("ride_id").isNull()).select(*TRIP_COLUMNS)
    kept = history.join(latest.select("ride_id"), "ride_id", "left_anti").select(*TRIP_COLUMNS)
    out = kept.unionByName(newest).unionByName(unkeyed)
    return out.select(*TRIP_COLUMNS, started_date().alias("started_date"))


def test_upsert_rewrites_only_touched_days(spark):
    rows = _trips(spark)
    table, _ = _table(spark, rows, 2)
    t = dt.datetime
    staged = spark.createDataFrame(
        [("R1", "electric", t(2024, 1, 2, 9), t(2024, 1, 2, 9, 30), "S1", "001", "S1", "001",
          41.0, -87.0, 41.0, -87.0, "member", "202401-b.csv"),
         ("R1", "electric", t(2024, 1, 2, 9), t(2024, 1, 2, 9, 31), "S1", "001", "S1", "001",
          41.0, -87.0, 41.0, -87.0, "member", "202401-a.csv"),
         (None, "docked", t(2024, 1, 5), None, None, None, None, None, None, None, None, None,
          None, "202401-a.csv")],
        ", ".join([f"{c} {d}" for c, d in zip(TRIP_COLUMNS, ["string"] * 2 + ["timestamp_ntz"] * 2
                                                    + ["string"] * 4 + ["double"] * 4 + ["string"])]
                  + ["source_file string"]))
    want = _bag(upsert_latest(rows, staged))
    files_before = {r.started_date: r.files for r in
                    fact_table.partition_file_counts(spark, table).collect()}
    touched = upsert.upsert_latest_rides(spark, table, staged, work_dir(spark, "test-upsert"))
    assert _bag(spark.table(table)) == want
    assert set(touched) <= {dt.date(2024, 1, 2), dt.date(2024, 1, 5)}
    files_after = {r.started_date: r.files for r in
                   fact_table.partition_file_counts(spark, table).collect()}
    assert files_after[dt.date(2024, 1, 1)] == files_before[dt.date(2024, 1, 1)]


def test_incremental_report_equals_full_report(spark):
    rows = _trips(spark)
    table, root = _table(spark, rows.where(F.col("ride_id") != "R3"), 2)
    staged = (rows.drop("started_date").withColumn(
        "source_file", F.when(F.col("ride_id") < "R2", "202401-a.csv").otherwise("202401-b.csv")))
    staged = staged.fillna({"source_file": "202401-c.csv"})
    location = root + "/report"
    report = incremental.create_report(spark, table, f"report_{uuid.uuid4().hex[:8]}", location)
    expected_rows = rows.where(F.col("ride_id") != "R3").select(*TRIP_COLUMNS).unionByName(
        merge.first_delivery(staged, spark.table(table)).select(*TRIP_COLUMNS))
    want = sorted(map(tuple, reports.daily_counts(expected_rows).collect()), key=repr)
    got = incremental.merge_files_with_report(spark, table, report, location, staged)
    assert sorted(map(tuple, got.collect()), key=repr) == want
    assert sorted(map(tuple, reports.daily_counts(spark.table(table)).collect()), key=repr) == want
