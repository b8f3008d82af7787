"""Which outlines hold which points.

Every outline is listed under the squares that its bounding box touches, in a grid whose
squares are at least as wide as the box: four at most, whatever its size. A point looks up
its square in each grid in use, so it meets only outlines nearby. Outlines whose box holds
the point are then tested edge by edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrastat.functions.values import parse_value
from terrastat.plans.geo import commune_outlines

#: Widths of squares are 2 to the power of a level; the smallest are some 100 m wide.
LEAST_LEVEL = -10


def _known(points: Column) -> Column:
    number = lambda x: x.isNotNull() & ~F.isnan(x)
    return F.filter(points, lambda p: number(p[0]) & number(p[1]))


def _inside_ring(ring: Column, x: Column, y: Column) -> Column:
    """Whether a ray from the point to the right meets the ring's edges an odd number of times."""
    last = F.slice(ring, -1, 1)
    before = F.slice(F.concat(last, ring), 1, F.size(ring))

    def meets(a: Column, b: Column) -> Column:
        low, high = F.when(a[1] <= b[1], a).otherwise(b), F.when(a[1] <= b[1], b).otherwise(a)  # one result for both directions
        at = low[0] + (y - low[1]) * (high[0] - low[0]) / F.nullif(high[1] - low[1], F.lit(0.0))
        return (low[1] <= y) & (y < high[1]) & (x < at)

    crossings = F.filter(F.zip_with(before, ring, meets), lambda met: met)
    return (F.size(ring) > 0) & (F.size(crossings) % 2 == 1)


def _inside(polygons: Column, x: Column, y: Column) -> Column:
    """Whether one of the polygons holds the point: inside its first ring, and in none of its holes."""
    def holds(polygon: Column) -> Column:
        hit = F.transform(polygon, lambda ring: _inside_ring(_known(ring), x, y))
        return F.coalesce(F.get(hit, F.lit(0)), F.lit(False)) & ~F.exists(F.slice(hit, 2, F.greatest(F.size(hit), F.lit(1))), lambda h: h)

    return F.exists(polygons, holds)


def points_in_outlines(points: DataFrame, outlines: DataFrame) -> DataFrame:
    """``id`` and ``code`` of every point and outline that holds it.

    ``points`` has ``id``, ``x`` and ``y``; ``outlines`` has ``code`` and ``coordinates``
    (polygons of rings of points, the first ring outside). Edges are straight in the plane.
    """
    corners = _known(F.flatten(F.flatten("coordinates")))
    along = lambda axis: F.transform(corners, lambda p: p[axis])
    boxes = outlines.select("code", *(f(along(i)).alias(f"{name}_{a}") for i, a in enumerate("xy") for name, f in (("low", F.array_min), ("high", F.array_max))))
    width = F.greatest(F.col("high_x") - F.col("low_x"), F.col("high_y") - F.col("low_y"))
    boxes = boxes.where(width > 0).withColumn("level", F.greatest(F.ceil(F.log2(width)).cast("int"), F.lit(LEAST_LEVEL)))
    square = lambda c: F.floor(F.col(c) / F.pow(F.lit(2.0), "level"))
    squares = lambda a: F.explode(F.sequence(square(f"low_{a}"), square(f"high_{a}")))
    boxes = boxes.withColumn("column", squares("x")).withColumn("row", squares("y"))

    levels = [r.level for r in boxes.select("level").distinct().collect()]  # a few dozen: powers of two
    looked = points.withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
    looked = looked.withColumn("column", square("x")).withColumn("row", square("y"))
    near = looked.join(boxes, ["level", "column", "row"]).where("x between low_x and high_x and y between low_y and high_y")
    shapes = outlines.select("code", "coordinates")
    return near.select("id", "x", "y", "code").join(shapes, "code").where(_inside(F.col("coordinates"), F.col("x"), F.col("y"))).select("id", "code")


def centres_in_outlines(communes: DataFrame, boundaries: DataFrame) -> DataFrame:
    """The commune outlines in which each commune centre lies: its own, others, or none (one row without a code)."""
    centres = communes.select(
        F.col("code_commune").alias("id"), parse_value("longitude_centre").alias("x"), parse_value("latitude_centre").alias("y")
    ).where("x is not null and y is not null")
    held = points_in_outlines(centres, commune_outlines(boundaries)).withColumnRenamed("code", "outline_code")
    return centres.select("id").join(held, "id", "left").select(
        F.col("id").alias("geo"), "outline_code", F.coalesce(F.col("id") == F.col("outline_code"), F.lit(False)).alias("is_own")
    )
