"""Nearest places on the globe, found on grids of growing cells.

Places stand on a unit sphere in a grid of cubes, so the 180th meridian and the poles are nothing
special.  A place looks for neighbours in its own cube and those around it; all that are nearer than
a cube's side are there.  If that makes enough, it is done; the others go on with larger cubes.
Dense towns are thus settled within small cells, and only lonely places look far.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.sources.tables import written

EARTH_KM = 6371.0
SMALLEST = 1e-5  # side of the smallest cubes in radii: 64 m
GROWTH = 8


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the points of two prefixes, by the haversine formula."""
    lat_a, lat_b = F.radians(f"{a}latitude"), F.radians(f"{b}latitude")
    half_lat, half_lon = (lat_a - lat_b) / 2, (F.radians(f"{a}longitude") - F.radians(f"{b}longitude")) / 2
    square = F.pow(F.sin(half_lat), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(square)))


def cube(side: float) -> list[Column]:
    """The cube of a point, as three whole numbers."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor(x / side) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest_places(places: DataFrame, targets: DataFrame, k: int, out: str) -> DataFrame:
    """(id, rank, near_id, distance_km): for each of ``places`` the ``k`` nearest other ``targets`` (id, latitude, longitude each).

    All are returned if there are fewer.  Ties go to the smaller id.  Intermediate tables are written under ``out``.
    """
    columns = ["id", "latitude", "longitude"]
    # Of many places at one point, no list can hold more than the first k beside the place itself.
    same_point = F.row_number().over(Window.partitionBy("latitude", "longitude").orderBy("id"))
    targets = written(targets.select(*columns, same_point.alias("nth")).where(F.col("nth") <= k + 1).drop("nth"), f"{out}/targets")
    left = written(places.select(*columns), f"{out}/places-0")
    best = Window.partitionBy("id").orderBy("distance_km", "near_id")
    side, found, level = SMALLEST, None, 0
    while True:
        last = side > 2  # cubes this large leave no place out
        steps = F.array(*[F.struct(*[F.lit(x).alias(n) for n, x in zip("xyz", step, strict=True)]) for step in product((-1, 0, 1), repeat=3)])
        x, y, z = cube(side)
        looked = left.select(*columns, x.alias("x"), y.alias("y"), z.alias("z"), F.explode(steps).alias("step"))
        looked = looked.select(*columns, *[(F.col(n) + F.col(f"step.{n}")).alias(n) for n in "xyz"])
        there = targets.select(F.col("id").alias("near_id"), F.col("latitude").alias("near_latitude"), F.col("longitude").alias("near_longitude"), x.alias("x"), y.alias("y"), z.alias("z"))
        met = looked.join(there, ["x", "y", "z"]).where("id != near_id").select("id", "near_id", distance_km("", "near_").alias("distance_km"))
        ranked = met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        if not last:
            # Only what lies within a cube's side is sure to be complete; a little less, for rounding.
            ranked = ranked.where(F.col("distance_km") < side * EARTH_KM * 0.999)
        ranked = written(ranked.select("id", "rank", "near_id", "distance_km"), f"{out}/found-{level}")
        done = ranked if last else ranked.join(ranked.where(F.col("rank") == k).select("id"), "id", "left_semi")
        found = done if found is None else found.unionByName(done)
        if last:
            return found
        left = written(left.join(done.where("rank = 1").select("id"), "id", "left_anti"), f"{out}/places-{level + 1}")
        side, level = side * GROWTH, level + 1
        if left.isEmpty():
            return found
