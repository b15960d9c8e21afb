"""Rebalancing: which stations run empty or full, the stock they need, and the nightly van moves."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import haversine_km
from ..functions.numeric import EARTH_RADIUS_KM
from ..session import ship_package
from .nearest import located
from .sizing import bounded_broadcast
from .stations import station_balance_daily, station_daily_flow


def station_rebalancing_needs(trips: DataFrame, docks: DataFrame) -> DataFrame:
    """Per station and active day: what it would hold had it begun half full and no van come.

    ``bikes`` is half the docks plus the running balance, and ``status`` says
    whether that empties or fills the station.  Both are NULL without docks.
    """
    half_full = F.when(F.col("docks") >= 1, F.floor(F.col("docks") / 2) + F.col("balance")).cast("long")
    status = (F.when(F.col("bikes") <= 0, "empty").when(F.col("bikes") >= F.col("docks"), "full")
              .when(F.col("bikes").isNotNull(), "ok"))
    balances = station_balance_daily(trips).select("station_id", "Day", "net", "balance")
    return (balances.join(bounded_broadcast(docks.select("station_id", "docks")), "station_id", "left")
            .withColumn("bikes", half_full).withColumn("status", status))


def station_opening_stock(trips: DataFrame, docks: DataFrame) -> DataFrame:
    """Per station and active day: bikes and free docks needed at midnight to last the day.

    What happens in one instant takes effect together.  Running sums are formed
    within each hour first and then over the hours, so no task orders a busy
    station's whole day.
    """
    def events(side: str, time: str, change: int) -> DataFrame:
        return trips.select(F.col(f"{side}_station_id").alias("station_id"), F.col(time).alias("at"),
                            F.lit(change).alias("change")).where("station_id IS NOT NULL AND at IS NOT NULL")

    instants = (events("start", "started_at", -1).unionByName(events("end", "ended_at", 1))
                .groupBy("station_id", "at").agg(F.sum("change").alias("change")))
    hour = ["station_id", "Day", "hour"]
    so_far = F.sum("change").over(Window.partitionBy(*hour).orderBy("at"))
    hours = (instants.withColumn("Day", F.col("at").cast("date")).withColumn("hour", F.hour("at"))
             .withColumn("so_far", so_far).groupBy(*hour)
             .agg(F.sum("change").alias("change"), F.min("so_far").alias("low"), F.max("so_far").alias("high")))
    earlier = Window.partitionBy("station_id", "Day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    needs = (hours.withColumn("low", before + F.col("low")).withColumn("high", before + F.col("high"))
             .groupBy("station_id", "Day")
             .agg(F.greatest(-F.min("low"), F.lit(0)).cast("long").alias("bikes_needed"),
                  F.greatest(F.max("high"), F.lit(0)).cast("long").alias("free_docks_needed")))
    return (needs.join(bounded_broadcast(docks.select("station_id", "docks")), "station_id", "left")
            .withColumn("feasible", F.col("docks") >= F.col("bikes_needed") + F.col("free_docks_needed")))


def cheapest_moves(cost: np.ndarray, supply: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """How many units go from each supplier to each taker, at the least total cost.

    The supply must not exceed the demand.  Suppliers are served one after
    another along the cheapest path to a taker with room; a path may pass
    through takers that are full and send what they got elsewhere.  ``price``
    keeps reduced costs at 0 or above, so that each path is found by taking the
    nearest taker first.
    """
    moved = np.zeros(cost.shape, dtype=np.int64)
    left, room = supply.astype(np.int64), demand.astype(np.int64)
    fee, price = np.zeros(len(supply)), np.zeros(len(demand))
    for start in range(len(supply)):
        while left[start]:
            distance, came_from = np.full(len(demand), np.inf), np.zeros(len(demand), dtype=np.int64)
            reached, taken = {start: (0.0, -1)}, np.zeros(len(demand), dtype=bool)
            fresh = [start]
            while True:
                for i in fresh:
                    way = reached[i][0] + np.maximum(cost[i] - fee[i] - price, 0)
                    better = ~taken & (way < distance)
                    distance[better], came_from[better] = way[better], i
                to = int(np.where(taken, np.inf, distance).argmin())
                taken[to] = True
                if room[to]:
                    break
                fresh = [i for i in np.flatnonzero(moved[:, to]).tolist() if i not in reached]
                reached.update((i, (distance[to], to)) for i in fresh)
            total = distance[to]
            for i, (way, _) in reached.items():
                fee[i] += total - way
            price[taken] -= total - distance[taken]
            path, at = [], to
            while at >= 0:
                i = int(came_from[at])
                path.append((i, at))
                at = reached[i][1]
            amount = min([left[start], room[to], *(moved[i, reached[i][1]] for i, _ in path[:-1])])
            for i, j in path:
                moved[i, j] += amount
                if reached[i][1] >= 0:
                    moved[i, reached[i][1]] -= amount
            left[start] -= amount
            room[to] -= amount
    return moved


def _km(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    lat1, lng1 = np.radians(a["lat"].to_numpy())[:, None], np.radians(a["lng"].to_numpy())[:, None]
    lat2, lng2 = np.radians(b["lat"].to_numpy()), np.radians(b["lng"].to_numpy())
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lng2 - lng1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(h)))


def _plan_day() -> Callable:
    def plan(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values("station_id")
        gains, lacks = day[day["net"] > 0], day[day["net"] < 0]
        # The side with fewer bikes is served in full.
        turned = gains["net"].sum() > -lacks["net"].sum()
        first, second = (lacks, gains) if turned else (gains, lacks)
        moved = cheapest_moves(_km(first, second), first["net"].abs().to_numpy(), second["net"].abs().to_numpy())
        i, j = np.nonzero(moved)
        givers, takers = (second.iloc[j], first.iloc[i]) if turned else (first.iloc[i], second.iloc[j])
        return pd.DataFrame({"Day": day["Day"].iloc[0], "from_station": givers["station_id"].to_numpy(),
                             "to_station": takers["station_id"].to_numpy(), "bikes": moved[i, j]})
    return plan


def nightly_rebalancing_plan(trips: DataFrame, docks: DataFrame) -> DataFrame:
    """Per day, the van moves that undo the day's net flow with the fewest bike-kilometres.

    Bikes go from stations that gained some to stations that lack some; as many
    are moved as both sides allow.  A day is planned by one task, over at most
    one row per station of ``docks`` that has both coordinates.
    """
    ship_package(trips.sparkSession)
    places = bounded_broadcast(located(docks).select("station_id", "lat", "lng"))
    nets = station_daily_flow(trips).select("station_id", "Day", "net").where("net <> 0").join(places, "station_id")
    moves = nets.groupBy("Day").applyInPandas(_plan_day(), "Day DATE, from_station STRING, to_station STRING, bikes LONG")
    ends = [places.select(*[F.col(c).alias(f"{side}_{c.replace('station_id', 'station')}") for c in places.columns])
            for side in ("from", "to")]
    return (moves.join(ends[0], "from_station").join(ends[1], "to_station")
            .select("Day", "from_station", "to_station", "bikes",
                    haversine_km("from_lat", "from_lng", "to_lat", "to_lng").alias("km")))


_FLOW = """
e AS (SELECT start_station_id AS station_id, started_at AS moment, -1 AS change FROM ride_history
      UNION ALL SELECT end_station_id, ended_at, 1 FROM ride_history),
k AS (SELECT * FROM e WHERE station_id IS NOT NULL AND moment IS NOT NULL)"""

STATION_REBALANCING_NEEDS_SQL = f"""
WITH {_FLOW},
d AS (SELECT station_id, CAST(moment AS DATE) AS Day, CAST(sum(change) AS BIGINT) AS net FROM k GROUP BY ALL),
b AS (SELECT *, CAST(sum(net) OVER (PARTITION BY station_id ORDER BY Day) AS BIGINT) AS balance FROM d),
s AS (SELECT b.*, docks, CASE WHEN docks >= 1 THEN CAST(docks // 2 + balance AS BIGINT) END AS bikes
      FROM b LEFT JOIN station_docks USING (station_id))
SELECT *, CASE WHEN bikes <= 0 THEN 'empty' WHEN bikes >= docks THEN 'full' WHEN bikes IS NOT NULL THEN 'ok' END AS status
FROM s
"""

STATION_OPENING_STOCK_SQL = f"""
WITH {_FLOW},
r AS (SELECT station_id, CAST(moment AS DATE) AS Day,
             sum(change) OVER (PARTITION BY station_id, CAST(moment AS DATE) ORDER BY moment) AS so_far FROM k),
n AS (SELECT station_id, Day, CAST(greatest(0, -min(so_far)) AS BIGINT) AS bikes_needed,
             CAST(greatest(0, max(so_far)) AS BIGINT) AS free_docks_needed FROM r GROUP BY ALL)
SELECT n.*, docks, docks >= bikes_needed + free_docks_needed AS feasible
FROM n LEFT JOIN station_docks USING (station_id)
"""
