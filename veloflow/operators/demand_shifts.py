"""Lasting shifts of a station's share of all departures.

A station's weeks are divided into periods within which its share is constant.
The best division has the least sum of ``-2 X ln(X / N)`` over its periods (X
departures of the station, N of all stations) plus ``3 ln(T)`` for each further
period.  Seasons and growth move X and N alike and cause no shift.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import week_start
from ..session import saved, ship_package


def best_periods(own: np.ndarray, everyone: np.ndarray) -> list[tuple[int, int]]:
    """(first, last) week of each period of the cheapest division, by the best ways to end each week."""
    weeks = len(own)
    own_before, all_before = np.append(0, own.cumsum()), np.append(0, everyone.cumsum())
    further = 3 * np.log(weeks)
    cost, begin = np.full(weeks + 1, -further), np.zeros(weeks + 1, dtype=np.int64)
    for end in range(1, weeks + 1):
        x = (own_before[end] - own_before[:end]).astype(float)
        n = all_before[end] - all_before[:end]
        total = cost[:end] + further - 2 * x * np.log(np.where(x > 0, x, n) / n)
        begin[end] = total.argmin()
        cost[end] = total[begin[end]]
    periods, end = [], weeks
    while end:
        periods.append((int(begin[end]), end - 1))
        end = begin[end]
    return periods[::-1]


def _divide(weeks: list, everyone: np.ndarray) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for station, counts in zip(batch["station_id"], batch["counts"]):
                own = np.zeros(len(weeks), dtype=np.int64)
                for week in counts:
                    own[week["number"]] = week["departures"]
                for first, last in best_periods(own, everyone):
                    x = int(own[first:last + 1].sum())
                    rows.append((station, weeks[first], weeks[last], x, x / everyone[first:last + 1].sum()))
            yield pd.DataFrame(rows, columns=["station_id", "first_week", "last_week", "departures", "share"])
    return run


def station_demand_shifts(trips: DataFrame) -> DataFrame:
    """One row per station and period of constant share: first and last week (Sundays), departures, share.

    Only one number per week reaches the driver, and a task holds one station's
    weekly counts at a time.  Weeks without any departure don't count.
    """
    spark = trips.sparkSession
    ship_package(spark)
    weekly = saved(trips.where("start_station_id IS NOT NULL AND started_at IS NOT NULL")
                   .groupBy(F.col("start_station_id").alias("station_id"), week_start().cast("date").alias("week"))
                   .agg(F.count(F.lit(1)).alias("departures")), "weekly-departures")
    totals = weekly.groupBy("week").agg(F.sum("departures").alias("all")).orderBy("week").collect()
    weeks = [row["week"] for row in totals]
    numbers = spark.createDataFrame(list(zip(weeks, range(len(weeks)))), "week DATE, number INT")
    stations = weekly.join(F.broadcast(numbers), "week").groupBy("station_id").agg(
        F.collect_list(F.struct("number", "departures")).alias("counts"))
    return stations.mapInPandas(_divide(weeks, np.array([row["all"] for row in totals], dtype=np.int64)),
                                "station_id STRING, first_week DATE, last_week DATE, departures LONG, share DOUBLE")
