"""The trip record and the stored trip table.

Thirteen nullable columns describe one trip, in the order the monthly CSV files
carry them.  The stored trip table adds ``started_date``, the day partition.
Station ids are text (leading zeros count) and coordinates are 64-bit doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The trip columns, in file order.
TRIP_COLUMNS: tuple[str, ...] = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)

_TYPES = {
    "started_at": T.TimestampNTZType(),
    "ended_at": T.TimestampNTZType(),
    "start_lat": T.DoubleType(),
    "start_lng": T.DoubleType(),
    "end_lat": T.DoubleType(),
    "end_lng": T.DoubleType(),
}

TRIP_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in TRIP_COLUMNS]
)

PARTITION_COLUMN = "started_date"
FACT_COLUMNS: tuple[str, ...] = TRIP_COLUMNS + (PARTITION_COLUMN,)
FACT_SCHEMA = T.StructType(
    TRIP_SCHEMA.fields + [T.StructField(PARTITION_COLUMN, T.DateType(), True)]
)

# Cluster keys inside each day partition.
CLUSTER_COLUMNS: tuple[str, ...] = ("start_station_id", "end_station_id")


def trip_projection(df: DataFrame) -> DataFrame:
    """The 13 trip columns in file order, typed as the trip schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TRIP_SCHEMA.fields])


def started_date(col: str | Column = "started_at") -> Column:
    """Day partition of a trip: the date of ``started_at`` (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("date")


def fact_projection(df: DataFrame) -> DataFrame:
    """Trip columns plus ``started_date`` derived from ``started_at``."""
    return trip_projection(df).withColumn(PARTITION_COLUMN, started_date())
