"""How much of each tract's area lies in each region.

The area that shapes have in common is measured in horizontal strips. Strips end at every vertex
and every crossing of two edges, so within one all edges are straight and keep their order, and
the width at half its height times the height is its exact area. Grid joins bring to each tract
only the regions whose bounding boxes meet its own, and of them only edges at its height. The
strips of one tract are then summed by a small function over its own arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areal.functions import geometry as geo

# Cells per side of the typical region, in which bounding boxes are matched.
CELLS_PER_SIDE = 4
# Bands per cell, in which edges are matched to tracts.
BANDS_PER_CELL = 8
# No layer is wider than this many cells.
MOST_CELLS = 128
# Shared areas below this many square metres are left out.
LEAST_AREA = 1.0
# Edges compared with all others at a time.
BLOCK = 512


def _boxes(df: DataFrame) -> DataFrame:
    return df.select("*", *[v.alias(k) for k, v in geo.bbox("geometry").items()])


def _cell_size(shapes: DataFrame) -> float:
    """Cell side from the shapes' median size and the extent of all of them."""
    side = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    extent = F.greatest(F.max("xmax") - F.min("xmin"), F.max("ymax") - F.min("ymin"))
    row = shapes.agg(F.percentile_approx(side, 0.5).alias("side"), extent.alias("extent")).first()
    return max((row["side"] or 0.0) / CELLS_PER_SIDE, (row["extent"] or 0.0) / MOST_CELLS, 1e-3)


def _steps(low: Column | str, high: Column | str, size: float) -> Column:
    """Numbers of the cells (or bands) between two coordinates."""
    low, high = (F.col(c) if isinstance(c, str) else c for c in (low, high))
    return F.sequence(F.floor(low / size), F.floor(high / size))


def tract_region_overlap(tracts: DataFrame, features: DataFrame) -> DataFrame:
    """Area that each tract shares with each region, per boundary year.

    ``tracts``: ``geoid, geometry``. ``features``: ``coc_number, year, geometry``. A place is
    inside a shape if it is by the even-odd rule over all its rings, and in a region if any of
    the region's features holds it. One row per tract, year and region with at least
    ``LEAST_AREA`` in common, and one without a region for land that no region holds. Null and
    empty geometries have no area.
    """
    shapes = _boxes(features.filter(geo.has_vertices("geometry"))
                    .withColumn("shape", F.md5(F.to_json("geometry"))))
    layers = shapes.select("shape", "year", "coc_number").distinct()
    # The same border often serves several years and is matched once.
    once = shapes.dropDuplicates(["shape"]).select("shape", "geometry", "xmin", "xmax", "ymin", "ymax")
    cell = _cell_size(once)
    band = cell / BANDS_PER_CELL
    land = _boxes(tracts.filter(geo.has_vertices("geometry")))
    boxes = land.select("geoid", *[F.col(c).alias(f"t_{c}") for c in ("xmin", "xmax", "ymin", "ymax")])

    def in_cells(df: DataFrame, prefix: str) -> DataFrame:
        rows = df.withColumn("row", F.explode(_steps(f"{prefix}ymin", f"{prefix}ymax", cell)))
        return rows.withColumn("col", F.explode(_steps(f"{prefix}xmin", f"{prefix}xmax", cell)))

    meet = ((F.col("xmin") < F.col("t_xmax")) & (F.col("xmax") > F.col("t_xmin"))
            & (F.col("ymin") < F.col("t_ymax")) & (F.col("ymax") > F.col("t_ymin")))
    pairs = (in_cells(boxes, "t_").join(in_cells(once.drop("geometry"), ""), ["row", "col"]).filter(meet)
             .select("geoid", "shape", "t_xmax", "t_ymin", "t_ymax").distinct())
    y_low, y_high = F.least("e.y1", "e.y2"), F.greatest("e.y1", "e.y2")
    edges = (once.select("shape", F.explode(geo.ring_edges("geometry")).alias("e"))
             .filter("e.y1 <> e.y2").withColumn("band", F.explode(_steps(y_low, y_high, band))))
    # Edges right of a tract don't change what is inside within it. Of the bands in which an
    # edge and a tract meet, the lowest counts.
    first = F.greatest(F.floor(y_low / band), F.floor(F.col("t_ymin") / band))
    near = (pairs.withColumn("band", F.explode(_steps("t_ymin", "t_ymax", band))).join(edges, ["shape", "band"])
            .filter((F.col("band") == first) & (y_low < F.col("t_ymax")) & (y_high > F.col("t_ymin"))
                    & (F.least("e.x1", "e.x2") < F.col("t_xmax")))
            .groupBy("geoid", "shape").agg(F.collect_list("e").alias("edges")))
    held = F.array_sort(F.collect_list(F.struct("coc_number", "shape", "edges")))
    by_year = near.join(layers, "shape").groupBy("geoid", "year").agg(held.alias("held"))
    same = F.md5(F.to_json(F.transform("held", lambda h: F.struct(h["coc_number"], h["shape"]))))
    cases = (by_year.groupBy("geoid", same.alias("same"))
             .agg(F.first("held").alias("held"), F.collect_list("year").alias("years")))
    # One entry per boundary vintage, whatever the amount of data.
    years = sorted(r["year"] for r in features.select("year").distinct().collect() if r["year"] is not None)
    every = F.array(*[F.lit(y) for y in years]).cast("array<int>")
    covered = cases.select("geoid", F.col("years").cast("array<int>").alias("years"), "held")
    seen = covered.groupBy("geoid").agg(F.flatten(F.collect_list("years")).alias("seen"))
    empty = F.array().cast(covered.schema["held"].dataType)
    bare = (land.select("geoid").join(seen, "geoid", "left")
            .select("geoid", F.array_except(every, F.coalesce("seen", F.array().cast("array<int>"))).alias("years"), empty.alias("held"))
            .filter(F.size("years") > 0))
    work = covered.unionByName(bare).join(land.select("geoid", geo.ring_edges("geometry").alias("own")), "geoid")
    shared = work.select(
        "geoid", "years", "own",
        F.transform("held", lambda h: h["coc_number"]).alias("codes"),
        F.transform("held", lambda h: h["edges"]).alias("edges"),
    ).mapInArrow(_measure, "geoid string, years array<int>, coc_number string, overlap_m2 double, area double")
    return (shared.filter(F.col("overlap_m2") >= LEAST_AREA)
            .select(F.col("geoid").alias("tract_fips"), F.explode("years").alias("year"), "coc_number",
                    "overlap_m2", (F.col("overlap_m2") / F.col("area")).alias("share_of_tract")))


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared areas of a tract with each region, and the area outside all of them."""
    names = ["geoid", "years", "coc_number", "overlap_m2", "area"]
    kinds = [pa.string(), pa.list_(pa.int32()), pa.string(), pa.float64(), pa.float64()]
    for batch in batches:
        rows = []
        for geoid, years, own, codes, edges in zip(*(c for c in map(_plain, batch.columns)), strict=True):
            regions = sorted(set(codes))
            areas = shared_areas(own, edges, [regions.index(c) for c in codes])
            whole, outside, *inside = areas
            rows += [(geoid, years, code, area, whole) for code, area in zip([None, *regions], [outside, *inside], strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)


def _plain(column: pa.Array) -> list:
    """Values of a column; edges as arrays with columns x1, y1, x2 and y2."""
    kind = column.type
    if pa.types.is_list(kind) and pa.types.is_struct(kind.value_type):
        flat = column.flatten()
        values = np.stack([flat.field(k).to_numpy(zero_copy_only=False) for k in range(4)], axis=1)
        ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False)).tolist()
        return [values[a:b] for a, b in zip([0, *ends], ends, strict=False)]
    if pa.types.is_list(kind) and pa.types.is_list(kind.value_type):
        flat = _plain(column.flatten())
        ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False)).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]
    return column.to_pylist()


def shared_areas(own: np.ndarray, others: list[np.ndarray], groups: list[int]) -> list[float]:
    """Area of a shape, of its part in none of the other shapes, and of its part in each group of them.

    Shapes are arrays of edges (x1, y1, x2, y2). Edges of the others above, below or right of
    the shape may be missing.
    """
    shift = np.tile(own[:, :2].min(axis=0), 2)
    parts = [own, *others]
    edges = np.concatenate(parts) - shift
    shape = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    level = edges[:, 1] != edges[:, 3]
    edges, shape = edges[level], shape[level]
    down = edges[:, 1] > edges[:, 3]
    edges[down] = edges[down][:, [2, 3, 0, 1]]
    x1, y1, x2, y2 = edges.T
    slope = (x2 - x1) / (y2 - y1)
    top = y2[shape == 0].max(initial=0.0)
    cuts = [np.clip(np.concatenate([y1, y2]), 0, top)]
    for first in range(0, len(edges), BLOCK):
        a = slice(first, first + BLOCK)
        turn = slope[a, None] - slope
        with np.errstate(divide="ignore", invalid="ignore"):
            y = ((x1 - slope * y1) - (x1[a] - slope[a] * y1[a])[:, None]) / turn
        crossing = (y > np.maximum(y1[a, None], y1)) & (y < np.minimum(y2[a, None], y2)) & (y > 0) & (y < top)
        cuts.append(y[crossing])
    cuts = np.unique(np.concatenate(cuts))
    totals = np.zeros(2 + max(groups, default=-1) + 1)
    for first in range(0, len(cuts) - 1, BLOCK):
        low, high = cuts[first : first + BLOCK + 1][:-1], cuts[first + 1 : first + BLOCK + 1]
        middle = (low + high) / 2
        strip, edge = np.nonzero((y1 < middle[:, None]) & (y2 > middle[:, None]))
        x = x1[edge] + slope[edge] * (middle[strip] - y1[edge])
        order = np.lexsort((x, strip))
        strip, x, of = strip[order], x[order], shape[edge[order]]
        if len(x) < 2:
            continue
        same = strip[1:] == strip[:-1]
        areas = np.where(same, np.diff(x) * (high - low)[strip[:-1]], 0.0)
        begins = np.searchsorted(strip, strip)

        def inside(k: int) -> np.ndarray:
            passed = np.concatenate([[0], np.cumsum(of == k)])
            return (passed[1:] - passed[begins])[:-1] % 2 == 1

        within = inside(0)
        held = np.zeros((len(totals) - 2, len(areas)), bool)
        for k, group in enumerate(groups):
            held[group] |= inside(k + 1)
        totals[0] += areas[within].sum()
        totals[1] += areas[within & ~held.any(axis=0)].sum()
        totals[2:] += (held & within) @ areas
    return totals.tolist()
