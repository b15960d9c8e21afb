"""Day partitions ordered by start and end station alike.

Appends sort a day by start station, so a filter on the end station reads every
file of the day.  Here both stations get a coarse rank, and rows are ordered by
the interleaved bits of both ranks.  There are about as many pairs of ranks as
files in a day, and no pair is divided.  Each file then covers a small square
of start and end stations, and a filter on either skips most files.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.sizing import bounded_broadcast
from ..schema import CLUSTER_COLUMNS, FACT_COLUMNS, PARTITION_COLUMN
from ..session import saved
from .fact_table import replace_partitions, write_tasks


def station_ranks(rows: DataFrame, column: str, bits: int) -> DataFrame:
    """(id, rank): ids in order, in 2**bits ranks that hold about equally many rows.

    The running sum is over one row per station.
    """
    uses = saved(rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("id")).count(), "station-uses")
    before = F.sum("count").over(Window.orderBy("id")) - F.col("count")
    share = before / F.sum("count").over(Window.partitionBy())
    return uses.select("id", F.floor(share * (1 << bits)).cast("int").alias("rank"))


def interleaved(first: Column, second: Column, bits: int) -> Column:
    """The lowest ``bits`` bits of both ranks in turn, as one number."""
    parts = [F.shiftleft(F.getbit(c, F.lit(i)).cast("int"), 2 * i + shift)
             for i in range(bits) for shift, c in ((1, first), (0, second))]
    return sum(parts[1:], parts[0])


def in_station_squares(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows in table order, range partitioned by day and square, and sorted; NULL ids count as the least."""
    n = partitions or write_tasks(rows)
    days = max(1, rows.select(PARTITION_COLUMN).distinct().count())
    bits = max(1, math.ceil(math.log2(max(1, n / days)) / 2))
    ranked = rows.select(*FACT_COLUMNS)
    for column in CLUSTER_COLUMNS:
        ranks = bounded_broadcast(station_ranks(rows, column, bits).select(
            F.col("id").alias(column), F.col("rank").alias(f"_{column}")))
        ranked = ranked.join(ranks, column, "left")
    square = interleaved(*[F.coalesce(f"_{column}", F.lit(0)) for column in CLUSTER_COLUMNS], bits)
    keys = [PARTITION_COLUMN, "_square"]
    return (ranked.withColumn("_square", square).repartitionByRange(n, *keys)
            .sortWithinPartitions(*keys, *CLUSTER_COLUMNS).select(*FACT_COLUMNS))


def order_days_by_both_stations(spark: SparkSession, table: str, target_root: str, first_day, last_day,
                                partitions: int | None = None) -> list:
    """Rewrite the days of the trip table from ``first_day`` to ``last_day`` in station squares.

    Worth it for days of several files.  Each day is switched to its new files at
    once, see ``replace_partitions``.  Returns the days rewritten.
    """
    day = F.col(PARTITION_COLUMN)
    rows = spark.table(table).where(day.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return replace_partitions(spark, table, in_station_squares(rows, partitions), PARTITION_COLUMN, target_root)
