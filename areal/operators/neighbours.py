"""Which regions touch or overlap, and how long their common border is.

Edges of two outlines that come within a millimetre of each other meet in a cell of a grid. The
part of an edge that runs along another one is where it stays within that distance, which is a
plain pair of inequalities, so the vertices of the two sides needn't match.

Outlines hold far more bytes than the stored features, by which Spark judges their size. The joins
are merge joins by hint, so that no outline passes through the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areal.functions import geometry as geo
from areal.operators.spatial import point_in_polygon_join

# Outlines at most this many metres apart touch.
TOUCHING = 0.001
# Shorter common parts, in metres, come from edges that cross.
SHORTEST = 0.02
# Edges with a larger box than this share of all edges cover several cells.
TYPICAL = 0.9
# Distance in metres at which the two sides of an edge are looked at.
BESIDE = 1e-4

EDGE = "coc_number string, year int, x1 double, y1 double, x2 double, y2 double"


def outlines(features: DataFrame) -> DataFrame:
    """Edges of each region's outline per year: ``EDGE``.

    A region is all that lies inside any of its features. Where it has several different ones,
    their borders inside the region are no outline.
    """
    shapes = (features.filter(geo.has_vertices("geometry"))
              .select("coc_number", "year", "geometry", F.md5(F.to_json("geometry")).alias("shape"))
              .dropDuplicates(["coc_number", "year", "shape"]))
    keys = ["coc_number", "year"]
    several = shapes.groupBy(*keys).count().filter("count > 1").select(*keys)
    edges = lambda df: df.select(*keys, "shape", F.explode(geo.ring_edges("geometry")).alias("e")).select(*keys, "shape", "e.*").filter("x1 <> x2 or y1 <> y2")
    merged = edges(shapes.join(several.hint("merge"), keys)).groupBy(*keys).applyInArrow(_merged_outline, EDGE)
    return edges(shapes.join(several.hint("merge"), keys, "left_anti")).drop("shape").unionByName(merged)


def _merged_outline(table: pa.Table) -> pa.Table:
    """The edges of one region's features, cut where they meet, that have the region on one side only."""
    edges = np.stack([table.column(c).to_numpy() for c in ("x1", "y1", "x2", "y2")], axis=1)
    shape = np.unique(table.column("shape").to_numpy(zero_copy_only=False), return_inverse=True)[1]
    shift = np.tile(edges[:, :2].min(axis=0), 2)
    edges = edges - shift
    starts, ends = edges[:, :2], edges[:, 2:]
    pieces = []
    for a, b in zip(starts, ends, strict=True):
        along = (b - a) / ((b - a) @ (b - a))
        normal = np.array([a[1] - b[1], b[0] - a[0]])
        side1, side2 = (starts - a) @ normal, (ends - a) @ normal
        with np.errstate(divide="ignore", invalid="ignore"):
            crossing = side1 / (side1 - side2)
        points = starts + crossing[:, None] * (ends - starts)
        cuts = np.concatenate([(starts - a) @ along, (ends - a) @ along, ((points - a) @ along)[(crossing >= 0) & (crossing <= 1)], [0, 1]])
        cuts = np.unique(cuts[(cuts >= 0) & (cuts <= 1)])
        pieces.append(np.concatenate([a + cuts[:-1, None] * (b - a), a + cuts[1:, None] * (b - a)], axis=1))
    pieces = np.concatenate(pieces)
    lengths = np.hypot(*(pieces[:, 2:] - pieces[:, :2]).T)
    pieces, lengths = pieces[lengths > 2 * BESIDE], lengths[lengths > 2 * BESIDE]
    middle = (pieces[:, :2] + pieces[:, 2:]) / 2
    aside = np.stack([pieces[:, 1] - pieces[:, 3], pieces[:, 2] - pieces[:, 0]], axis=1) / lengths[:, None] * BESIDE
    border = np.array([_inside(m + d, edges, shape) != _inside(m - d, edges, shape) for m, d in zip(middle, aside, strict=True)], bool)
    swapped = (pieces[:, 0] > pieces[:, 2]) | ((pieces[:, 0] == pieces[:, 2]) & (pieces[:, 1] > pieces[:, 3]))
    pieces[swapped] = pieces[swapped][:, [2, 3, 0, 1]]
    kept = pieces[border]
    kept = kept[np.unique(np.round(kept, 5), axis=0, return_index=True)[1]] + shift
    code, year = (pa.array([table.column(c)[0].as_py()] * len(kept), table.schema.field(c).type) for c in ("coc_number", "year"))
    return pa.table([code, year, *map(pa.array, kept.T)], names=["coc_number", "year", "x1", "y1", "x2", "y2"])


def _inside(point: np.ndarray, edges: np.ndarray, shape: np.ndarray) -> bool:
    x1, y1, x2, y2 = edges.T
    hit = np.flatnonzero((y1 > point[1]) != (y2 > point[1]))
    right = x1[hit] + (point[1] - y1[hit]) * (x2 - x1)[hit] / (y2 - y1)[hit] > point[0]
    return bool((np.bincount(shape[hit][right], minlength=1) % 2).any())


def _distance(px: str, py: str, to: str) -> Column:
    """Distance of a point from the edge with prefix ``to``."""
    x1, y1, x2, y2 = (F.col(f"{to}{c}") for c in ("x1", "y1", "x2", "y2"))
    dx, dy = x2 - x1, y2 - y1
    at = F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((F.col(px) - x1) * dx + (F.col(py) - y1) * dy) / (dx * dx + dy * dy)))
    return F.hypot(F.col(px) - x1 - at * dx, F.col(py) - y1 - at * dy)


def _side(px: str, py: str, of: str) -> Column:
    x1, y1, x2, y2 = (F.col(f"{of}{c}") for c in ("x1", "y1", "x2", "y2"))
    return (x2 - x1) * (F.col(py) - y1) - (y2 - y1) * (F.col(px) - x1)


def _meet() -> Column:
    near = F.least(_distance("a_x1", "a_y1", "b_"), _distance("a_x2", "a_y2", "b_"),
                   _distance("b_x1", "b_y1", "a_"), _distance("b_x2", "b_y2", "a_")) <= TOUCHING
    cross = ((_side("a_x1", "a_y1", "b_") * _side("a_x2", "a_y2", "b_") < 0)
             & (_side("b_x1", "b_y1", "a_") * _side("b_x2", "b_y2", "a_") < 0))
    return near | cross


def _stays(start: Column, end: Column, low: Column | float, high: Column | float) -> tuple[Column, Column]:
    """Between which shares of its way a value that runs evenly from ``start`` to ``end`` stays within bounds."""
    change = end - start
    a, b = F.try_divide(F.lit(low) - start, change), F.try_divide(F.lit(high) - start, change)
    always = start.between(F.lit(low), F.lit(high))
    return (F.coalesce(F.least(a, b), F.when(always, F.lit(0.0)).otherwise(F.lit(2.0))),
            F.coalesce(F.greatest(a, b), F.when(always, F.lit(1.0)).otherwise(F.lit(-1.0))))


def region_neighbours(features: DataFrame) -> DataFrame:
    """Pairs of regions that touch or overlap, per boundary year, with the length of their common border.

    ``features``: ``coc_number, year, geometry``. Columns: year, coc_a (the smaller code), coc_b
    and border_m: metres of coc_a's outline along that of coc_b; 0 if they only overlap, cross
    or meet in points.
    """
    edges = outlines(features)
    if features.sparkSession.sparkContext.getCheckpointDir():
        edges = edges.checkpoint(eager=True)
    box = F.greatest(F.abs(F.col("x2") - F.col("x1")), F.abs(F.col("y2") - F.col("y1")))
    size = edges.agg(F.percentile_approx(box, TYPICAL)).first()[0] or 1.0
    cells = edges
    for name, a, b in (("row", "y1", "y2"), ("col", "x1", "x2")):
        low, high = F.least(a, b) - TOUCHING, F.greatest(a, b) + TOUCHING
        cells = cells.withColumn(f"first_{name}", F.floor(low / size)).withColumn(name, F.explode(F.sequence(F.floor(low / size), F.floor(high / size))))

    def side(prefix: str) -> DataFrame:
        return cells.select("year", "row", "col", *[F.col(c).alias(prefix + c) for c in ("coc_number", "first_row", "first_col", "x1", "y1", "x2", "y2")])

    # Of the cells in which two edges meet, only the first counts.
    once = ((F.col("row") == F.greatest("a_first_row", "b_first_row")) & (F.col("col") == F.greatest("a_first_col", "b_first_col")))
    near = side("a_").join(side("b_").hint("merge"), ["year", "row", "col"]).filter((F.col("a_coc_number") < F.col("b_coc_number")) & once & _meet())
    ax, ay = F.col("a_x2") - F.col("a_x1"), F.col("a_y2") - F.col("a_y1")
    bx, by = F.col("b_x2") - F.col("b_x1"), F.col("b_y2") - F.col("b_y1")
    length, own = F.hypot(bx, by), F.hypot(ax, ay)
    aside = lambda x, y: _side(x, y, "b_") / length
    along = lambda x, y: ((F.col(x) - F.col("b_x1")) * bx + (F.col(y) - F.col("b_y1")) * by) / length
    low1, high1 = _stays(aside("a_x1", "a_y1"), aside("a_x2", "a_y2"), -TOUCHING, TOUCHING)
    low2, high2 = _stays(along("a_x1", "a_y1"), along("a_x2", "a_y2"), F.lit(0.0), length)
    parts = near.select("year", F.col("a_coc_number").alias("coc_a"), F.col("b_coc_number").alias("coc_b"), "a_x1", "a_y1", "a_x2", "a_y2",
                        own.alias("own"), F.greatest(low1, low2, F.lit(0.0)).alias("low"), F.least(high1, high2, F.lit(1.0)).alias("high"))
    parts = parts.withColumn("high", F.when((F.col("high") - F.col("low")) * F.col("own") >= SHORTEST, F.col("high")).otherwise(F.col("low")))
    # Parts of one edge may overlap, where the other outline turns back.
    before = Window.partitionBy("year", "coc_a", "coc_b", "a_x1", "a_y1", "a_x2", "a_y2").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0.0), F.col("high") - F.greatest("low", F.coalesce(F.max("high").over(before), F.col("low"))))
    borders = parts.select("year", "coc_a", "coc_b", (new * F.col("own")).alias("part")).groupBy("year", "coc_a", "coc_b").agg(F.sum("part").alias("border_m"))
    if features.sparkSession.sparkContext.getCheckpointDir():
        # Read twice below.
        borders = borders.checkpoint(eager=True)
    apart = _one_inside_another(features).join(borders.hint("merge"), ["year", "coc_a", "coc_b"], "left_anti")
    return borders.unionByName(apart.withColumn("border_m", F.lit(0.0)))


def _one_inside_another(features: DataFrame) -> DataFrame:
    """Pairs of regions of which one has the first vertex of a ring inside the other."""
    corners = F.explode(F.transform(F.filter(geo.rings("geometry"), lambda r: F.size(r) > 0), lambda r: r[0])).alias("p")
    points = features.select("coc_number", "year", corners).select("coc_number", "year", "p.*").distinct()
    name = F.to_json(F.struct("coc_number", "year", "x", "y"))
    held = point_in_polygon_join(points.select(name.alias("tract_fips"), F.col("x").alias("point_x"), F.col("y").alias("point_y")), features.select("coc_number", F.lit(None).cast("string").alias("coc_name"), "year", "geometry"))
    of = F.from_json("tract_fips", "coc_number string, year int")
    pairs = held.filter(F.col("coc_number").isNotNull()).select("year", "coc_number", of.alias("of")).filter("of.year = year and of.coc_number <> coc_number")
    return pairs.select("year", F.least("coc_number", "of.coc_number").alias("coc_a"), F.greatest("coc_number", "of.coc_number").alias("coc_b")).distinct()
