"""The closest region for points outside all regions.

All edges of a year's outlines are put into a tree of boxes: square cells by the edges' middles,
each level with cells four times as wide, and for each cell the box around its edges. A point
goes down the tree and keeps only boxes that may hold its nearest edge: those that begin before
the nearest box ends. So each point meets a few edges, however far away they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areal.functions import geometry as geo

# Regions at most this many metres farther than the nearest count as equally near.
EQUAL = 0.001
# Cells of one level along each side of a cell of the level above.
SPLIT = 4
BOX = ("xmin", "ymin", "xmax", "ymax")


def _edges(features: DataFrame) -> DataFrame:
    """Distinct edges per year and region with their box; a lone vertex is an edge without length."""
    lone = F.transform(F.filter(geo.rings("geometry"), lambda r: F.size(r) == 1), lambda r: F.struct(
        r[0]["x"].alias("x1"), r[0]["y"].alias("y1"), r[0]["x"].alias("x2"), r[0]["y"].alias("y2")))
    edges = (features.filter(geo.has_vertices("geometry") & F.col("coc_number").isNotNull())
             .select("year", "coc_number", F.explode(F.concat(geo.ring_edges("geometry"), lone)).alias("e"))
             .select("year", "coc_number", "e.*").distinct())
    return edges.select("*", F.least("x1", "x2").alias("xmin"), F.least("y1", "y2").alias("ymin"),
                        F.greatest("x1", "x2").alias("xmax"), F.greatest("y1", "y2").alias("ymax"))


def _nearest_in_box() -> Column:
    dx = F.greatest(F.col("xmin") - F.col("point_x"), F.col("point_x") - F.col("xmax"), F.lit(0.0))
    dy = F.greatest(F.col("ymin") - F.col("point_y"), F.col("point_y") - F.col("ymax"), F.lit(0.0))
    return F.hypot(dx, dy)


def _farthest_in_box() -> Column:
    dx = F.greatest(F.abs(F.col("xmin") - F.col("point_x")), F.abs(F.col("point_x") - F.col("xmax")))
    dy = F.greatest(F.abs(F.col("ymin") - F.col("point_y")), F.abs(F.col("point_y") - F.col("ymax")))
    return F.hypot(dx, dy)


def _to_edge() -> Column:
    x1, y1, px, py = (F.col(c) for c in ("x1", "y1", "point_x", "point_y"))
    dx, dy = F.col("x2") - x1, F.col("y2") - y1
    along = F.coalesce(F.try_divide((px - x1) * dx + (py - y1) * dy, dx * dx + dy * dy), F.lit(0.0))
    at = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.hypot(px - x1 - at * dx, py - y1 - at * dy)


def nearest_region(outside: DataFrame, features: DataFrame) -> DataFrame:
    """Nearest region and its distance for each point: ``tract_fips, year, coc_number, distance_m``.

    ``outside``: ``tract_fips, year, point_x, point_y``, one row per point and year, all outside
    every region of that year. ``features``: ``coc_number, year, geometry``. Of equally near
    regions the smallest code counts. Both results are null for a year without any outline.
    """
    edges = _edges(features)
    if features.sparkSession.sparkContext.getCheckpointDir():
        edges = edges.checkpoint(eager=True)
    whole = edges.agg(F.count(F.lit(1)).alias("n"), *[(F.min if c.endswith("min") else F.max)(c).alias(c) for c in BOX]).first()
    side = max(whole.xmax - whole.xmin, whole.ymax - whole.ymin, 1.0) if whole.n else 1.0
    # Outlines are lines: as many cells along a side as the root of the edges leaves few in a cell.
    depth = max(1, math.ceil(math.log(max(whole.n, 1)) / 2 / math.log(SPLIT)))

    def cell(low: str, high: str, start: float, level: int) -> Column:
        return F.floor(((F.col(low) + F.col(high)) / 2 - F.lit(start or 0.0)) / (side / SPLIT**level)).cast("long")

    def cells(level: int, suffix: str = "") -> list[Column]:
        return [cell("xmin", "xmax", whole.xmin, level).alias(f"col{suffix}"), cell("ymin", "ymax", whole.ymin, level).alias(f"row{suffix}")]

    def boxes(level: int) -> DataFrame:
        bounds = [(F.min if c.endswith("min") else F.max)(c).alias(c) for c in BOX]
        placed = edges.select("year", *BOX, *cells(level), *cells(level - 1, "_above"))
        return placed.groupBy("year", "col", "row", "col_above", "row_above").agg(*bounds)

    point = ["tract_fips", "year", "point_x", "point_y"]
    per_point = Window.partitionBy("tract_fips", "year")
    # The first level has at most 25 boxes a year, whatever the data, so it fits every executor.
    near = outside.select(*point).join(F.broadcast(boxes(1).drop("col_above", "row_above")), "year")
    for level in range(1, depth + 1):
        if level > 1:
            above = near.select(*point, F.col("col").alias("col_above"), F.col("row").alias("row_above"))
            near = above.join(boxes(level).hint("merge"), ["year", "col_above", "row_above"])
        near = (near.withColumn("reach", F.min(_farthest_in_box()).over(per_point))
                .filter(_nearest_in_box() <= F.col("reach") + EQUAL).select(*point, "col", "row"))
    leaves = edges.select("year", "coc_number", "x1", "y1", "x2", "y2", *cells(depth))
    found = (near.join(leaves.hint("merge"), ["year", "col", "row"])
             .groupBy("tract_fips", "year", "coc_number").agg(F.min(_to_edge()).alias("distance_m"))
             .withColumn("least", F.min("distance_m").over(per_point))
             .filter(F.col("distance_m") <= F.col("least") + EQUAL)
             .groupBy("tract_fips", "year").agg(F.min_by(F.struct("coc_number", "distance_m"), "coc_number").alias("best")))
    return (outside.select("tract_fips", "year").join(found.hint("merge"), ["tract_fips", "year"], "left")
            .select("tract_fips", "year", "best.coc_number", "best.distance_m"))
