"""Joining places that lie near one another on the globe.

Positions become points in space, dealt into cubes whose side is the longest straight line
between two near places.  Near places then lie in the same cube or in neighbouring ones, so
each place meets only those, with an ordinary equi-join on the cube.  Cubes know neither poles
nor a 180th meridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: An optional minus sign, ASCII digits and optionally a point with more digits.
DEGREES = r"^-?[0-9]+(\.[0-9]+)?\z"
#: More cubes than fit along any axis.
SPAN = 1 << 20


def _degrees(text: str, most: int) -> Column:
    number = F.when(F.col(text).rlike(DEGREES), F.col(text).try_cast("double"))
    return F.when(F.abs(number) <= most, number)


def positions(geography: DataFrame) -> DataFrame:
    """``location_key, x, y, z``: each distinct valid position as a point in kilometres."""
    spots = geography.select("location_key", F.radians(_degrees("latitude", 90)).alias("lat"),
                             F.radians(_degrees("longitude", 180)).alias("lon")).dropna().distinct()
    return spots.select("location_key", (F.cos("lat") * F.cos("lon") * EARTH_KM).alias("x"),
                        (F.cos("lat") * F.sin("lon") * EARTH_KM).alias("y"),
                        (F.sin("lat") * EARTH_KM).alias("z"))


def near_totals(places: DataFrame, geography: DataFrame, measure: str, radius_km: float) -> DataFrame:
    """For each of ``places`` with a position, how many others are near and their ``measure`` in all.

    ``places`` has one row for each location_key.  A place may have several positions; two places
    are near if any two of theirs are at most ``radius_km`` apart along the surface.  Returns
    location_key, ``measure``, near_places and near_total.
    """
    longest = 2 * EARTH_KM * math.sin(min(radius_km / EARTH_KM, math.pi) / 2) + 1e-6
    cube = [F.floor(F.col(c) / longest).cast("long") for c in "xyz"]

    def number(x: Column, y: Column, z: Column) -> Column:
        return (x * SPAN + y) * SPAN + z

    shifts = F.array(*[F.lit((dx * SPAN + dy) * SPAN + dz)
                       for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)])
    spots = positions(geography).withColumn("cube", number(*cube)).groupBy("location_key").agg(
        F.collect_set(F.struct("x", "y", "z")).alias("spots"), F.collect_set("cube").alias("cubes"))
    placed = places.select("location_key", measure).join(spots, "location_key")
    around = F.array_distinct(F.flatten(F.transform(
        "cubes", lambda c: F.transform(shifts, lambda s: c + s))))
    here = placed.select("location_key", "spots", "cubes", F.explode("cubes").alias("cube"))
    others = placed.select(F.col("location_key").alias("other"), F.col("spots").alias("other_spots"),
                           F.col(measure).alias("other_measure"), around.alias("around")
                           ).withColumn("cube", F.explode("around"))

    def straight(a: Column, b: Column) -> Column:
        return sum((a[c] - b[c]) * (a[c] - b[c]) for c in "xyz")

    near = F.exists("spots", lambda a: F.exists("other_spots", lambda b: straight(a, b) <= longest ** 2))
    # Places with several positions may meet in several cubes; the smallest one counts.
    once = (F.size("cubes") == 1) | (F.col("cube") == F.array_min(F.array_intersect("cubes", "around")))
    totals = (here.join(others, "cube").where((F.col("location_key") != F.col("other")) & once & near)
              .groupBy("location_key").agg(F.count(F.lit(1)).alias("near_places"),
                                           F.sum("other_measure").alias("near_total")))
    return placed.join(totals, "location_key", "left").select(
        "location_key", measure, F.coalesce("near_places", F.lit(0)).alias("near_places"),
        F.coalesce("near_total", F.lit(0)).alias("near_total"))
