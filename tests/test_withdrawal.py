"""Withdrawing a loaded file equals never having merged it."""

import uuid

import pytest
from pyspark.sql import functions as F

from veloflow import jobs, tables
from veloflow.plans import withdrawal
from veloflow.schema import TRIP_COLUMNS, TRIP_SCHEMA
from veloflow.session import work_dir

from .compare import assert_same, rows_of_spark
from .conftest import duck_for
from .test_loads import trip


@pytest.fixture
def traced(spark):
    """A function that makes a table from older rows and merges staged files into it."""
    def make(history, staged):
        table = withdrawal.create_traced_table(spark, f"traced_{uuid.uuid4().hex[:8]}", work_dir(spark, "test-traced"))
        rows = history.select(*TRIP_COLUMNS, F.lit(None).cast("string").alias("source_file"))
        withdrawal.append_traced(rows, table)
        withdrawal.merge_files(spark, table, staged)
        return table
    return make


def withdraw(spark, table, staged, file):
    return withdrawal.withdraw_file(spark, table, staged, file, work_dir(spark, "test-days"))


def test_equals_sql(spark, small_dir, traced):
    staged = tables.rides(spark, small_dir)
    table = traced(tables.ride_history(spark, small_dir), staged)
    withdraw(spark, table, staged, "202601-tripdata.csv")
    found = spark.table(table).select(*TRIP_COLUMNS, "started_date", "source_file")
    assert_same(found, duck_for(small_dir), withdrawal.WITHDRAWN_FILE_SQL)


def test_later_files_get_their_rows_back(spark, small_dir, traced):
    # Made-up trips: "a" recurs in both later files, "old" is in the table before any file.
    files = {
        "1.csv": [trip("a"), trip("b"), trip(None), trip("old", name="new")],
        "2.csv": [trip("a", "2024-02-01 08:00:00"), trip("a", "2024-02-02 08:00:00"), trip("c", "2024-02-03 08:00:00")],
        "3.csv": [trip("a", "2024-03-01 08:00:00"), trip("old"), trip("c")],
    }
    staged = spark.createDataFrame([(*t, f) for f, trips in files.items() for t in trips],
                                   jobs.tables.rides(spark, small_dir).schema)
    history = spark.createDataFrame([trip("old"), trip("old"), trip(None)], TRIP_SCHEMA)
    table = traced(history, staged)

    def without(*gone):
        return rows_of_spark(spark.table(traced(history, staged.where(~F.col("source_file").isin(*gone)))))

    assert withdraw(spark, table, staged, "unknown.csv") == []
    days = withdraw(spark, table, staged, "1.csv")
    assert sorted(map(str, days)) == ["2024-01-05", "2024-02-01", "2024-02-02"]
    assert rows_of_spark(spark.table(table)) == without("1.csv")
    assert withdraw(spark, table, staged, "1.csv") == []
    assert withdraw(spark, table, staged.where("source_file <> '1.csv'"), "2.csv")
    assert rows_of_spark(spark.table(table)) == without("1.csv", "2.csv")
    # The day of "c" in the second file holds no rows any more.
    assert "started_date=2024-02-03" not in jobs.fact_table.existing_partitions(spark, table)
