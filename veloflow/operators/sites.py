"""Where to build the next stations, judged by trips that start or end away from one.

Sites are chosen one after another, each where it shortens the walks to the
nearest station most.  What a site would save is summed once for every
position, from the ends that it lies closer to than their station does.  A
chosen site changes few walks, and only what these add to the sums is
corrected, so later choices cost little.  Ends and positions meet in the cells
of a grid whose size suits the length of the end's walk.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import haversine_km
from ..functions.numeric import EARTH_RADIUS_KM
from ..session import saved
from .nearest import grid_cell, located, nearest_stations, stationless_ends

# Sums of walks at most this far apart count as equal, and so do single walks within ``SAME_WALK_KM``.
SAME_SUM_KM = 1e-5
SAME_WALK_KM = 1e-6
# Edges of the grid's cells in earth radii, from 100 m until a cell spans the globe.
_FIRST_EDGE = 0.1 / EARTH_RADIUS_KM
_GROWTH = 4.0
_LEVELS = math.ceil(math.log(2 / _FIRST_EDGE, _GROWTH)) + 1


def _edge(level: str) -> Column:
    return F.lit(_FIRST_EDGE) * F.pow(F.lit(_GROWTH), F.col(level))


def _savings(positions: DataFrame, ends: DataFrame) -> DataFrame:
    """(lat, lng, less): by how much less a site at each position saves once walks fall from ``before`` to ``after``."""
    chord = 2 * F.sin(F.col("before") / (2 * EARTH_RADIUS_KM)) * (1 + 1e-9)
    level = F.greatest(F.lit(0), F.ceil(F.log(chord / _FIRST_EDGE) / math.log(_GROWTH))).cast("int")
    around = F.explode(F.array(*[grid_cell(_edge("level"), s) for s in itertools.product((-1, 0, 1), repeat=3)]))
    walks = (ends.where("before > 0").withColumn("level", F.least(level, F.lit(_LEVELS - 1)))
             .select("level", around.alias("cell"), F.col("lat").alias("_lat"), F.col("lng").alias("_lng"),
                     "ends", "before", "after"))
    held = (positions.select("lat", "lng", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1))).alias("level"))
            .withColumn("cell", grid_cell(_edge("level"))))
    pairs = held.join(walks, ["level", "cell"]).withColumn("km", haversine_km("lat", "lng", "_lat", "_lng"))

    def shortened(walk: str) -> Column:
        return F.greatest(F.lit(0.0), F.col(walk) - F.col("km"))

    return (pairs.where("km < before").groupBy("lat", "lng")
            .agg(F.sum(F.col("ends") * (shortened("before") - shortened("after"))).alias("less")))


def new_station_sites(trips: DataFrame, docks: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` best sites in order of choice: (site_no, lat, lng, ends, total_km).

    ``ends`` are the trip ends that are closer to the site than to any station
    or earlier site, ``total_km`` is the sum of all walks it leaves.  Positions
    that save equally much tie, and the least (lat, lng) wins.  Fewer sites
    return once none would shorten the sum.  Trip ends and stations lacking a
    coordinate are left out.  Without any station a walk is first taken to be
    half the earth's circumference, and every position is compared with every end.
    """
    places = located(stationless_ends(trips)).groupBy("lat", "lng").agg(F.count(F.lit(1)).alias("ends"))
    # Stations under one common name: of those equally near, the very nearest gives the walk.
    nearest = nearest_stations(places, docks.withColumn("station_id", F.lit(""))).select("lat", "lng", "km")
    farthest = F.lit(math.pi * EARTH_RADIUS_KM)
    walks = saved(places.join(nearest, ["lat", "lng"], "left").withColumn("km", F.coalesce("km", farthest)), "walks")
    start = walks.select("lat", "lng", "ends", F.col("km").alias("before"), F.lit(0.0).alias("after"))
    savings = saved(_savings(walks, start).withColumnRenamed("less", "saves"), "savings")
    sites, walk = [], F.col("km")
    while len(sites) < count:
        most = savings.agg(F.max("saves")).first()[0]
        if most is None or most <= SAME_SUM_KM:
            break
        lat, lng = savings.where(F.col("saves") >= most - SAME_SUM_KM).orderBy("lat", "lng").first()[:2]
        shorter = F.least(walk, haversine_km("lat", "lng", F.lit(lat), F.lit(lng)))
        moved = walks.select("lat", "lng", "ends", walk.alias("before"), shorter.alias("after"))
        closer = F.when(F.col("before") - F.col("after") > SAME_WALK_KM, F.col("ends")).otherwise(0)
        sites.append((len(sites) + 1, lat, lng, *moved.agg(F.sum(closer), F.sum(F.col("ends") * F.col("after"))).first()))
        less = _savings(savings, moved.where("after < before"))
        savings = saved(savings.join(less, ["lat", "lng"], "left").select(
            "lat", "lng", (F.col("saves") - F.coalesce("less", F.lit(0.0))).alias("saves")).where("saves > 0"), "savings")
        walk = shorter
    return trips.sparkSession.createDataFrame(
        sites, "site_no INT, lat DOUBLE, lng DOUBLE, ends BIGINT, total_km DOUBLE")
