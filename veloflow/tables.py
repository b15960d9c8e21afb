"""Reading the input tables of a data folder.

A data folder holds one Parquet file or folder per table: ``rides`` (staged
monthly trip records with their ``source_file``), ``ride_history`` (the loaded
trip table), ``trip_archives`` (fetched monthly ZIP archives), ``load_runs``
(the loader's run log) and ``station_docks`` (dock counts and sites).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schema import FACT_SCHEMA, TRIP_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _typed(df: DataFrame, schema) -> DataFrame:
    cols = []
    for f in schema.fields:
        cols.append(df[f.name].cast(f.dataType).alias(f.name))
    return cols


def rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trip records: 13 trip columns and ``source_file``."""
    df = read_table(spark, data_dir, "rides")
    return df.select(*_typed(df, TRIP_SCHEMA), df["source_file"])


def ride_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded trip table: 13 trip columns and ``started_date``."""
    df = read_table(spark, data_dir, "ride_history")
    return df.select(*_typed(df, FACT_SCHEMA))


def trip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_archives")


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_runs")


def station_docks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_docks")
