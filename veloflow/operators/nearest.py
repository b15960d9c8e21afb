"""The nearest station to trip ends that were recorded without one.

Stations lie in the cells of a grid over the globe (by their position in space,
so neither the date line nor a pole needs care).  A point is compared with the
stations of its own and the adjacent cells.  The result is certain when no
station outside of them can be as near; for the points left over, the search
goes on with larger cells.  Each distinct point is searched once.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import haversine_km
from ..functions.numeric import EARTH_RADIUS_KM
from ..session import saved
from .sizing import bounded_broadcast

# Stations at most this much farther than the nearest count as equally near.
TIE_KM = 1e-6
FIRST_CELL_KM = 2.0
GROWTH = 4.0


def located(df: DataFrame, lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Rows that have both coordinates."""
    return df.where(F.col(lat).isNotNull() & F.col(lng).isNotNull() & ~F.isnan(lat) & ~F.isnan(lng))


def grid_cell(edge: float | Column, shift: tuple[int, int, int] = (0, 0, 0)) -> Column:
    """The cell that holds a point, or one beside it, for cells of ``edge`` earth radii."""
    lat, lng = F.radians("lat"), F.radians("lng")
    place = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return F.struct(*[(F.floor(p / edge) + s).alias(axis) for p, s, axis in zip(place, shift, "xyz")])


def stationless_ends(trips: DataFrame) -> DataFrame:
    """Positions (lat, lng) of all trip starts and ends recorded without a station id, repeats included."""
    def side(name: str) -> DataFrame:
        return trips.where(F.col(f"{name}_station_id").isNull()).select(
            F.col(f"{name}_lat").alias("lat"), F.col(f"{name}_lng").alias("lng"))

    return side("start").unionByName(side("end"))


def nearest_stations(points: DataFrame, stations: DataFrame) -> DataFrame:
    """(lat, lng, station_id, km) for every distinct point (lat, lng) with both coordinates.

    ``stations`` are (station_id, lat, lng); those lacking a coordinate are left
    out.  Of equally near stations the least id counts.  Without any station
    the result is empty.
    """
    left = saved(located(points).select("lat", "lng").distinct(), "points")
    places = saved(located(stations).select("station_id", "lat", "lng"), "stations")
    edge, results = FIRST_CELL_KM / EARTH_RADIUS_KM, []
    least = F.min("km").over(Window.partitionBy("lat", "lng"))
    while True:
        around = F.explode(F.array(*[grid_cell(edge, s) for s in itertools.product((-1, 0, 1), repeat=3)]))
        held = places.select("station_id", grid_cell(edge).alias("cell"), F.col("lat").alias("_lat"),
                             F.col("lng").alias("_lng"))
        pairs = left.withColumn("cell", around).join(held, "cell").withColumn(
            "km", haversine_km("lat", "lng", "_lat", "_lng"))
        found = (pairs.withColumn("least", least).where(F.col("km") <= F.col("least") + TIE_KM)
                 .groupBy("lat", "lng").agg(F.min(F.struct("station_id", "km")).alias("best"),
                                            F.min("least").alias("least")))
        all_compared = edge >= 2
        if not all_compared:
            # Straight through the earth, all stations within one edge lie in the cells compared.
            reach = 2 * F.sin((F.col("least") + 2 * TIE_KM) / (2 * EARTH_RADIUS_KM))
            found = found.where(reach < edge)
        results.append(saved(found.select("lat", "lng", "best.station_id", "best.km"), "nearest"))
        if all_compared:
            break
        left = saved(left.join(results[-1], ["lat", "lng"], "left_anti"), "points")
        if left.isEmpty():
            break
        edge *= GROWTH
    return reduce(DataFrame.unionByName, results)


def dockless_nearest_station(trips: DataFrame, docks: DataFrame) -> DataFrame:
    """Every trip's start and end station; a missing one is the nearest in ``docks``, with its distance.

    A recorded id stays as it is.  An end that lacks its id and a coordinate stays NULL.
    """
    nearest = saved(nearest_stations(stationless_ends(trips), docks), "nearest-stations")
    filled = trips.select("ride_id", "started_at", *[f"{side}_{part}" for side in ("start", "end")
                                                     for part in ("station_id", "lat", "lng")])
    for side in ("start", "end"):
        known = bounded_broadcast(nearest.select(*[F.col(c).alias(f"_{side}_{c}") for c in nearest.columns]))
        own = F.col(f"{side}_station_id")
        at = (own.isNull() & (F.col(f"{side}_lat") == F.col(f"_{side}_lat"))
              & (F.col(f"{side}_lng") == F.col(f"_{side}_lng")))
        filled = filled.join(known, at, "left").withColumn(
            f"{side}_station_id", F.coalesce(own, F.col(f"_{side}_station_id")))
    return filled.select("ride_id", "started_at", "start_station_id", F.col("_start_km").alias("start_km"),
                         "end_station_id", F.col("_end_km").alias("end_km"))


def _km_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    half = [f"pow(sin(radians({b} - {a}) / 2), 2)" for a, b in ((lat1, lat2), (lng1, lng2))]
    return (f"2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt({half[0]} + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * {half[1]})))")


# Expected result as DuckDB SQL: every point compared with every station.
DOCKLESS_NEAREST_STATION_SQL = f"""
WITH p AS (
  SELECT start_lat AS lat, start_lng AS lng FROM ride_history WHERE start_station_id IS NULL
  UNION SELECT end_lat, end_lng FROM ride_history WHERE end_station_id IS NULL),
d AS (SELECT p.lat, p.lng, s.station_id, {_km_sql('p.lat', 'p.lng', 's.lat', 's.lng')} AS km
      FROM p, station_docks s
      WHERE p.lat IS NOT NULL AND p.lng IS NOT NULL AND s.lat IS NOT NULL AND s.lng IS NOT NULL),
m AS (SELECT *, min(km) OVER (PARTITION BY lat, lng) AS least FROM d),
n AS (SELECT lat, lng, min(station_id) AS station_id, arg_min(km, station_id) AS km FROM m
      WHERE km <= least + {TIE_KM} GROUP BY 1, 2)
SELECT ride_id, started_at, coalesce(start_station_id, a.station_id) AS start_station_id,
       CASE WHEN start_station_id IS NULL THEN a.km END AS start_km,
       coalesce(end_station_id, b.station_id) AS end_station_id,
       CASE WHEN end_station_id IS NULL THEN b.km END AS end_km
FROM ride_history h LEFT JOIN n a ON h.start_lat = a.lat AND h.start_lng = a.lng
LEFT JOIN n b ON h.end_lat = b.lat AND h.end_lng = b.lng
"""
