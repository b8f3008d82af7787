"""The nearest place with a service, for every place.

Places are points on a unit sphere in space, so straight distances compare like those on
the ground, also across the date line and at the poles. Suppliers are grouped in cubes,
each divided into smaller ones. Every place starts with all large cubes and keeps, level
by level, those that can still hold its nearest supplier: whose box is no further away
than a supplier already known. Only a few cubes stay for each place, however far its
nearest supplier is and however densely suppliers lie elsewhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrastat.functions.values import parse_value
from terrastat.plans.reports import REPORTS, share_report

EARTH_RADIUS_KM = 6371.0
#: Halvings of the sphere's cube at each level; the last cubes are about 3 km wide.
LEVELS = (3, 6, 9, 12)
AXES = ("x", "y", "z")


def places(communes: DataFrame) -> DataFrame:
    """Code, coordinates and point on the unit sphere of each commune with a possible centre."""
    centres = communes.select(
        F.col("code_commune").alias("geo"), parse_value("latitude_centre").alias("lat"), parse_value("longitude_centre").alias("lon")
    ).where("abs(lat) <= 90 and abs(lon) <= 180")
    lat, lon = F.radians("lat"), F.radians("lon")
    return centres.select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def _cube(level: int) -> Column:
    """Number of the cube of a point after so many halvings."""
    along = [F.least(F.floor((F.col(a) + 1) * 2 ** (level - 1)), F.lit(2**level - 1)) for a in AXES]
    return reduce(lambda number, step: number * 2**level + step, along).cast("long")


def _squared(parts: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, (p * p for p in parts))


def _great_circle(a: str, b: str) -> Column:
    """Kilometres along the sphere between two structs with ``lat`` and ``lon``."""
    lat_a, lat_b = F.radians(f"{a}.lat"), F.radians(f"{b}.lat")
    across = F.sin((lat_b - lat_a) / 2) ** 2 + F.cos(lat_a) * F.cos(lat_b) * F.sin(F.radians(F.col(f"{b}.lon") - F.col(f"{a}.lon")) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(across), F.lit(1.0)))


def nearest_supplier(points: DataFrame, supply: DataFrame) -> DataFrame:
    """For each point and category the nearest point that supplies it, and the distance in km.

    ``points`` comes from :func:`places`; ``supply`` has ``geo`` and ``category``, each
    pair once. A supplier is its own nearest; otherwise of equally near ones the smallest
    code counts. Categories that no point supplies have no rows.
    """
    suppliers = supply.join(points, "geo")
    sites = suppliers.groupBy("category", "lat", "lon", *AXES).agg(F.min("geo").alias("geo"))
    categories = sites.agg(F.collect_set("category").alias("all")).scalar()
    seekers = points.select("geo", F.struct("lat", "lon", *AXES).alias("here"), F.explode(categories).alias("category"))
    own = suppliers.select("geo", "category")
    open_ = seekers.join(own, ["geo", "category"], "left_anti").withColumn("cube", F.lit(0).cast("long"))

    above = F.lit(0).cast("long")
    for level in LEVELS:
        box = [f(a).alias(f"{name}_{a}") for a in AXES for name, f in (("low", F.min), ("high", F.max))]
        cubes = sites.groupBy("category", above.alias("cube"), _cube(level).alias("inner")).agg(*box, F.min(F.struct(*AXES)).alias("one"))
        to_box = _squared([F.greatest(F.col(f"low_{a}") - F.col(f"here.{a}"), F.col(f"here.{a}") - F.col(f"high_{a}"), F.lit(0.0)) for a in AXES])
        to_one = _squared([F.col(f"here.{a}") - F.col(f"one.{a}") for a in AXES])
        met = open_.join(cubes, ["category", "cube"]).select("geo", "category", "here", F.col("inner").alias("cube"), to_box.alias("least"), to_one.alias("known"))
        known = F.min("known").over(Window.partitionBy("geo", "category"))
        open_ = met.withColumn("known", known).where("least <= known").select("geo", "category", "here", "cube")
        above = _cube(level)

    there = sites.select("category", above.alias("cube"), F.struct("geo", "lat", "lon", *AXES).alias("there"))
    away = _squared([F.col(f"here.{a}") - F.col(f"there.{a}") for a in AXES])
    found = open_.join(there, ["category", "cube"]).groupBy("geo", "category").agg(F.min(F.struct(away, F.col("there.geo"), "here", "there")).alias("best"))
    found = found.select("geo", "category", F.col("best.there.geo").alias("nearest_geo"), _great_circle("best.here", "best.there").alias("distance_km"))
    return own.select("geo", "category", F.col("geo").alias("nearest_geo"), F.lit(0.0).alias("distance_km")).unionByName(found)


def health_access(raw: DataFrame, communes: DataFrame, year: int = 2024) -> DataFrame:
    """For every commune and health profession the nearest commune that has one, and how far it is.

    Communes without a usable centre are left out, also as suppliers.
    """
    rows = raw.where((F.col("geo_object_label") == "Commune") & (F.col("time_period") == year))
    present = share_report(rows, REPORTS["health_professions"]).where("total_groupe > 0")
    return nearest_supplier(places(communes), present.select("geo", "category"))
