"""Stream jobs over staged files written by the test, with a restart in between."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from veloflow.operators import merge, reports
from veloflow.schema import FACT_SCHEMA, TRIP_COLUMNS
from veloflow.session import work_dir
from veloflow.sources import fact_table
from veloflow.storage import filesystem, make_dirs
from veloflow.streaming import ingest
from veloflow.streaming import reports as sreports
from veloflow.streaming.staged import STAGED_SCHEMA


def _rows():
    # Made-up staged records: repeats within and across files, a shared id with other
    # values, a NULL id, a late row and a NULL start.
    t = dt.datetime
    base = ["classic", None, None, "Lake", "001", "Park", "002", 41.5, -87.5, 41.75, -87.75]

    def rec(i, start, end, member, f):
        return (i, base[0], start, end, *base[3:], member, f)
    return [
        rec("A1", t(2024, 1, 6, 23, 59), t(2024, 1, 7, 0, 10), "member", "202401-x.csv"),
        rec("A1", t(2024, 1, 6, 23, 59), t(2024, 1, 7, 0, 10), "member", "202401-x.csv"),
        rec("A2", t(2024, 1, 7), t(2024, 1, 7, 0, 5), "member", "202401-x.csv"),
        rec("A2", t(2024, 1, 7), t(2024, 1, 7, 0, 55), "member", "202402-x.csv"),
        rec("A1", t(2024, 1, 6, 23, 59), t(2024, 1, 7, 0, 10), "member", "202402-x.csv"),
        rec(None, t(2024, 1, 10), t(2024, 1, 10, 0, 30), "casual", "202402-x.csv"),
        rec("B1", t(2023, 12, 31, 23), t(2024, 1, 1, 0, 5), "casual", "202402-x.csv"),
        rec("B2", None, t(2024, 2, 2), "member", "202403-x.csv"),
        rec(None, t(2024, 1, 10), t(2024, 1, 10, 0, 30), "casual", "202403-x.csv"),
        rec("A3", t(2024, 3, 5), t(2024, 3, 5, 0, 9), "member", "202403-x.csv"),
    ]


def _stage(spark, folder, rows, names):
    df = spark.createDataFrame(rows, STAGED_SCHEMA)
    fsys, base = filesystem(folder)
    fsys.create_dir(base, recursive=True)
    scratch = work_dir(spark, "test-stream-scratch")
    from pyarrow.fs import FileSelector
    for name in names:
        out = f"{scratch}/{name}"
        df.where(F.col("source_file") == name).coalesce(1).write.parquet(out)
        _, inner = filesystem(out)
        part = [i.path for i in fsys.get_file_info(FileSelector(inner))
                if i.base_name.startswith("part-")][0]
        fsys.move(part, f"{base}/{name}.parquet")
    return df


def test_daily_counts_restart(spark):
    rows = _rows()
    folder = work_dir(spark, "test-stream-in")
    root = work_dir(spark, "test-stream")
    _stage(spark, folder, rows, ["202401-x.csv"])
    first = sreports.stream_daily_counts(spark, folder, f"{root}/ckpt", f"{root}/out", max_files=1)
    assert first.count() == 2
    everything = _stage(spark, folder, rows, ["202402-x.csv", "202403-x.csv"])
    final = sreports.stream_daily_counts(spark, folder, f"{root}/ckpt", f"{root}/out", max_files=1)
    want = reports.daily_counts(everything.select(*TRIP_COLUMNS).distinct())
    assert sorted(map(tuple, final.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    # Running again with nothing new changes nothing.
    again = sreports.stream_daily_counts(spark, folder, f"{root}/ckpt", f"{root}/out")
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_late_rows_and_duration(spark):
    rows = _rows()
    folder = work_dir(spark, "test-stream-in")
    df = _stage(spark, folder, rows, ["202401-x.csv", "202402-x.csv", "202403-x.csv"])
    late = sorted(map(tuple, sreports.stream_late_rows(spark, folder).collect()), key=repr)
    assert late == sorted([("A2", "202402-x.csv", dt.datetime(2024, 1, 7), 1),
                           (None, "202402-x.csv", dt.datetime(2024, 1, 10), 1),
                           ("A1", "202402-x.csv", dt.datetime(2024, 1, 6, 23, 59), 1),
                           ("B1", "202402-x.csv", dt.datetime(2023, 12, 31, 23), 2),
                           (None, "202403-x.csv", dt.datetime(2024, 1, 10), 2)], key=repr)
    got = sorted(map(tuple, sreports.stream_avg_duration_dow(spark, folder).collect()), key=repr)
    want = reports.duration_by_weekday(df.select(*TRIP_COLUMNS).distinct())
    assert got == sorted(map(tuple, want.collect()), key=repr)


def _trip_table(spark):
    """A trip table that holds one made-up ride."""
    name, t = f"trips_{uuid.uuid4().hex[:8]}", dt.datetime
    fact_table.create_trip_table(spark, name, work_dir(spark, "test-table"))
    row = ("A3", "classic", t(2024, 3, 5), t(2024, 3, 5, 0, 9), *[None] * 8, "member", dt.date(2024, 3, 5))
    fact_table.append_trips(spark.createDataFrame([row], FACT_SCHEMA), name)
    return name


def _bag(df, columns=(*TRIP_COLUMNS, "source_file")):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_ingest_restart_loses_and_repeats_nothing(spark):
    rows = _rows()
    t = dt.datetime
    table = _trip_table(spark)
    before = spark.table(table).select(*TRIP_COLUMNS).checkpoint()
    folder = work_dir(spark, "test-stream-in")
    root = work_dir(spark, "test-ingest")
    _stage(spark, folder, rows, ["202401-x.csv", "202402-x.csv"])
    ingest.stream_ingest(spark, folder, table, f"{root}/ins", f"{root}/ckpt", max_files=1)
    everything = _stage(spark, folder, rows, ["202403-x.csv"])
    out = ingest.stream_ingest(spark, folder, table, f"{root}/ins", f"{root}/ckpt", max_files=1)
    out = ingest.stream_ingest(spark, folder, table, f"{root}/ins", f"{root}/ckpt", max_files=1)
    want = merge.first_delivery(everything, before)
    assert _bag(out) == _bag(want)
    assert {r.ride_id for r in out.collect()} == {"A1", "A2", "B1", "B2", None}
    assert out.where("ride_id = 'A2'").first().ended_at == t(2024, 1, 7, 0, 5)
    # The trip table, and so its report views, hold the new rows.
    trips = before.unionByName(want.select(*TRIP_COLUMNS))
    assert _bag(spark.table(table), TRIP_COLUMNS) == _bag(trips, TRIP_COLUMNS)
    views = {r.view_name: r["rows"] for r in reports.publish_report_views(spark, table).collect()}
    assert views["Trips_Count_Per_Customer_Bike_Daily"] == reports.daily_counts(trips).count()


def test_batch_stopped_at_any_point_is_finished_once(spark):
    table = _trip_table(spark)
    before = spark.table(table).select(*TRIP_COLUMNS).checkpoint()
    inserts = work_dir(spark, "test-ingest")
    make_dirs(inserts)
    batch = spark.createDataFrame(_rows(), STAGED_SCHEMA)
    want = merge.first_delivery(batch, before).checkpoint()
    # Stopped while the rows were being saved: a folder without its end mark.
    batch.write.parquet(f"{inserts}/batch-0-stopped/rows")
    assert ingest.read_inserts(spark, inserts).count() == 0
    # Stopped in the middle of the append: only some of the saved rows are in the table.
    folder = ingest.save_batch(batch, 0, table, inserts)
    part = spark.read.parquet(f"{folder}/rows").where("ride_id IS NULL AND source_file < '202403' OR ride_id = 'A1'")
    fact_table.append_trips(part, table)
    write = ingest._insert_writer(table, inserts)
    write(batch, 0)
    write(batch, 0)
    assert _bag(ingest.read_inserts(spark, inserts)) == _bag(want)
    assert _bag(spark.table(table), TRIP_COLUMNS) == _bag(before.unionByName(want.select(*TRIP_COLUMNS)), TRIP_COLUMNS)


def test_file_in_two_parts_is_ingested_whole(spark):
    table = _trip_table(spark)
    before = spark.table(table).select(*TRIP_COLUMNS).checkpoint()
    inserts = work_dir(spark, "test-ingest")
    make_dirs(inserts)
    write = ingest._insert_writer(table, inserts)
    # Made-up file of two versions of one ride and a repeated row, cut in two; another file follows the second part.
    rows = _rows()
    one = [r for r in rows if r[-1] == "202401-x.csv"]
    other = (*one[2][:3], one[2][3] + dt.timedelta(minutes=3), *one[2][4:])
    write(spark.createDataFrame(one, STAGED_SCHEMA), 0)
    write(spark.createDataFrame([one[0], other, *rows[3:]], STAGED_SCHEMA), 1)
    want = merge.first_delivery(spark.createDataFrame([*rows, other], STAGED_SCHEMA), before)
    assert _bag(ingest.read_inserts(spark, inserts)) == _bag(want)


def test_batches_together_broadcast_little(spark, monkeypatch):
    limits, broadcast = [], merge.bounded_broadcast
    monkeypatch.setattr(merge, "bounded_broadcast",
                        lambda ids, max_bytes: limits.append(max_bytes) or broadcast(ids, max_bytes))
    batch = spark.createDataFrame([], STAGED_SCHEMA)
    assert not ingest.new_rows(batch, batch, spark.createDataFrame([], ingest.INSERT_SCHEMA)).count()
    # A hundred batches stay within a gigabyte for each of their joins.
    assert limits and 100 * max(limits) < 1 << 30


def test_large_sets_of_ids_are_never_broadcast(spark, monkeypatch):
    plans, new_rows = [], ingest.new_rows

    def noted(*args):
        rows = new_rows(*args)
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows
    monkeypatch.setattr(ingest, "new_rows", noted)
    monkeypatch.setattr(ingest, "BATCH_BROADCAST_BYTES", -1)   # every set counts as large
    inserts = work_dir(spark, "test-large-ids")
    make_dirs(inserts)
    ingest.save_batch(spark.createDataFrame(_rows(), STAGED_SCHEMA), 0, _trip_table(spark), inserts)
    assert "Join" in plans[0] and "Broadcast" not in plans[0]


def test_changelog_replay_writes_an_epoch_once(spark):
    from veloflow.streaming.staged import changelog_writer, read_changelog
    root = work_dir(spark, "test-changelog")
    write = changelog_writer(root)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    write(first, 0)
    write(first, 0)                      # a replayed epoch
    write(spark.createDataFrame([("a", 5)], "k string, v long"), 1)
    assert spark.read.parquet(f"{root}/epoch=0").count() == 2
    assert sorted(map(tuple, read_changelog(spark, root, ["k"]).collect())) == [("a", 5), ("b", 2)]
