"""Display maps: boundary simplification, the national display layer, choropleths.

Simplification keeps a fraction of each year's removable vertices, ranked by
Visvalingam-Whyatt effective area (the area of the triangle a vertex forms with its
neighbours, recomputed as neighbours go). It runs as a vertex-table job:

1. Every ring vertex becomes a row. One ``groupBy`` on ``(year, x, y)`` finds the
   rings that share each coordinate, which is how shared borders are recognised.
2. A vertex whose set of rings differs from a neighbour's in any ring that has it,
   or that three or more rings share, is a junction. Junctions split rings into
   arcs and are always kept.
3. Each ring is ranked in a small pandas step (``applyInPandas`` grouped by ring).
   Every arc is ranked in a canonical orientation, so the two regions on either
   side of a border rank their common arc identically and keep the same vertices:
   borders stay aligned.
4. A per-year ``percentile_approx`` of the effective areas sets the cut. Each ring
   keeps at least three vertices, so no feature disappears.
5. Sorted ``collect_list`` rebuilds rings, parts and geometries.

Vertices are many times larger than the stored features, by which Spark judges their size.
Their joins are therefore merge joins by hint, so that none passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areal.functions import geometry as geo
from areal.operators.spatial import move_regions

# Region code prefixes of territories left off the national display map.
DISPLAY_EXCLUDED_PREFIXES = ("AS", "GU", "MP", "PR", "VI")
# How Alaska and Hawaii are moved next to the lower 48 states: rotation (degrees,
# clockwise), scale, and shift in metres.
DISPLAY_MOVES = (
    ("AK", -27.0, 0.4, (-500000.0, -3250000.0)),
    ("HI", -25.0, 1.0, (5000000.0, -1400000.0)),
)
DEFAULT_SMOOTH = 0.005
MIN_RING_VERTICES = 3
_AREA_SCHEMA = "fid long, part int, ring int, i int, area double"


def _ranker():
    """Per-ring effective-area ranking, built in a factory so it ships by value."""
    import heapq
    import math

    def triangle(xs, ys, a, i, b):
        return abs((xs[a] - xs[i]) * (ys[b] - ys[i]) - (xs[b] - xs[i]) * (ys[a] - ys[i])) / 2

    def arc_areas(xs, ys):
        """Effective areas of an open arc; both ends pinned (infinite)."""
        n = len(xs)
        area = [math.inf] * n
        if n <= 2:
            return area
        prev = list(range(-1, n - 1))
        nxt = list(range(1, n + 1))
        current = {i: triangle(xs, ys, i - 1, i, i + 1) for i in range(1, n - 1)}
        heap = [(a, i) for i, a in current.items()]
        heapq.heapify(heap)
        alive = [True] * n
        floor = 0.0
        while heap:
            a, i = heapq.heappop(heap)
            if not alive[i] or a != current[i]:
                continue
            floor = max(floor, a)
            area[i] = floor
            alive[i] = False
            p, q = prev[i], nxt[i]
            nxt[p], prev[q] = q, p
            for j in (p, q):
                if 0 < j < n - 1 and alive[j]:
                    current[j] = triangle(xs, ys, prev[j], j, nxt[j])
                    heapq.heappush(heap, (current[j], j))
        return area

    def rank_ring(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("i")
        idx = pdf["i"].tolist()
        xs, ys = pdf["x"].tolist(), pdf["y"].tolist()
        junction = [bool(v) for v in pdf["junction"].tolist()]
        m = len(idx)
        areas = [math.inf] * m
        if m >= 3:
            if not any(junction):
                junction[min(range(m), key=lambda j: (xs[j], ys[j]))] = True
            stops = [j for j in range(m) if junction[j]]
            for k, start in enumerate(stops):
                end = stops[(k + 1) % len(stops)]
                span = (end - start) % m or m
                members = [(start + t) % m for t in range(span + 1)]
                forward = [(xs[j], ys[j]) for j in members]
                backward = forward[::-1]
                order = members if forward <= backward else members[::-1]
                ranked = arc_areas([xs[j] for j in order], [ys[j] for j in order])
                for j, a in zip(order[1:-1], ranked[1:-1]):
                    areas[j] = a
        first = pdf.iloc[0]
        return pd.DataFrame({"fid": first["fid"], "part": first["part"], "ring": first["ring"],
                             "i": idx, "area": areas})
    return rank_ring


def simplify_boundaries(features: DataFrame, keep: float = DEFAULT_SMOOTH) -> DataFrame:
    """Keep about ``keep`` of each year's removable vertices; shared borders aligned."""
    ids = features.withColumn(
        "fid", F.xxhash64("year", "coc_number", "coc_name", "geometry"))
    shapes = ids.filter(geo.has_vertices("geometry")).select("fid", "year", "geometry") \
        .dropDuplicates(["fid"])
    parts = shapes.select("fid", "year", F.posexplode("geometry").alias("part", "rings"))
    rings = parts.select("fid", "year", "part", F.posexplode("rings").alias("ring", "pts"))
    verts = (rings.select("fid", "year", "part", "ring", F.size("pts").alias("n"),
                          F.posexplode("pts").alias("i", "p"))
             .select("fid", "year", "part", "ring", "n", "i", "p.x", "p.y"))
    closed = F.col("n") > 1
    open_verts = verts.filter(~(closed & (F.col("i") == F.col("n") - 1)))
    ring_key = F.concat_ws(":", "fid", "part", "ring")
    owners = (open_verts.groupBy("year", "x", "y")
              .agg(F.array_sort(F.collect_set(ring_key)).alias("_rings"))
              .select("year", "x", "y", F.xxhash64("_rings").alias("sig"),
                      F.size("_rings").alias("owners")))
    tagged = open_verts.join(owners.hint("merge"), ["year", "x", "y"])
    # A vertex is a junction for a ring when its set of rings differs from a
    # neighbour's or three rings meet there. Pinning it in every ring that has it
    # keeps both sides of a border with unequal vertex sets in step.
    along = Window.partitionBy("fid", "part", "ring").orderBy("i")
    whole = Window.partitionBy("fid", "part", "ring")
    prev_sig = F.coalesce(F.lag("sig").over(along), F.max_by("sig", "i").over(whole))
    next_sig = F.coalesce(F.lead("sig").over(along), F.min_by("sig", "i").over(whole))
    local = ((F.col("owners") >= 3) | (F.col("sig") != prev_sig)
             | (F.col("sig") != next_sig))
    pinned = (tagged.withColumn("_local", local).groupBy("year", "x", "y")
              .agg(F.max("_local").alias("junction")))
    areas = (tagged.join(pinned.hint("merge"), ["year", "x", "y"])
             .select("fid", "part", "ring", "i", "x", "y", "junction")
             .groupBy("fid", "part", "ring").applyInPandas(_ranker(), _AREA_SCHEMA))
    if features.sparkSession.sparkContext.getCheckpointDir():
        # The ranking feeds both the per-year cut and the keep filter; cut the
        # lineage once so the pandas step runs once.
        areas = areas.checkpoint(eager=True)
    ranked = open_verts.join(areas.hint("merge"), ["fid", "part", "ring", "i"])
    finite = F.when(~F.isnan("area") & (F.col("area") < float("inf")), F.col("area"))
    cuts = (ranked.groupBy("year")
            .agg(F.percentile_approx(finite, 1.0 - keep, 10000).alias("_cut")))
    by_area = Window.partitionBy("fid", "part", "ring").orderBy(F.desc("area"), "i")
    # One row per year, so the cuts are always small enough to broadcast.
    judged = (ranked.join(F.broadcast(cuts), "year")
              .withColumn("_rank", F.row_number().over(by_area))
              .withColumn("_keep", (F.col("area") >= F.coalesce(F.col("_cut"), F.lit(0.0)))
                          | (F.col("_rank") <= MIN_RING_VERTICES)))
    # A vertex that one ring keeps stays in every ring that has it, so that both sides
    # of a border keep the same line, also round small rings.
    anywhere = judged.groupBy("year", "x", "y").agg(F.max("_keep").alias("_anywhere"))
    kept = judged.join(anywhere.hint("merge"), ["year", "x", "y"]).filter("_anywhere")
    ring_pts = (kept.groupBy("fid", "part", "ring")
                .agg(F.array_sort(F.collect_list(F.struct("i", "x", "y"))).alias("_v"))
                .select("fid", "part", "ring", F.transform("_v", lambda v: F.struct(
                    v["x"].alias("x"), v["y"].alias("y"))).alias("_pts"))
                .select("fid", "part", "ring",
                        F.concat("_pts", F.slice("_pts", 1, 1)).alias("pts")))
    part_rings = (ring_pts.groupBy("fid", "part")
                  .agg(F.array_sort(F.collect_list(F.struct("ring", "pts"))).alias("_r"))
                  .select("fid", "part", F.transform("_r", lambda r: r["pts"]).alias("rings")))
    rebuilt = (part_rings.groupBy("fid")
               .agg(F.array_sort(F.collect_list(F.struct("part", "rings"))).alias("_p"))
               .select("fid", F.transform("_p", lambda p: p["rings"]).alias("simple")))
    return (ids.join(rebuilt.hint("merge"), "fid", "left")
            .select("coc_number", "coc_name", "year",
                    F.coalesce(F.col("simple"), F.col("geometry")).alias("geometry")))


def display_map(scanned: DataFrame, smooth: float = DEFAULT_SMOOTH,
                excluded_prefixes: Iterable[str] = DISPLAY_EXCLUDED_PREFIXES,
                moves=DISPLAY_MOVES) -> DataFrame:
    """National display layer: territories dropped, simplified, Alaska and Hawaii moved."""
    prefixes = list(excluded_prefixes)
    kept = scanned.filter(~F.substring("coc_number", 1, 2).isin(*prefixes))
    layer = simplify_boundaries(kept, smooth)
    if scanned.sparkSession.sparkContext.getCheckpointDir():
        # Each move reads the layer twice, so that two moves would simplify it four times.
        layer = layer.checkpoint(eager=True)
    for prefix, rotation, scale, shift in moves:
        layer = move_regions(layer, prefix, rotation, scale, shift)
    return layer


def choropleth_table(layer: DataFrame, panel: DataFrame, year: int, measure: str) -> DataFrame:
    """One year of the display layer with a panel measure, in longitude/latitude.

    The layer joins the panel on code, name and year. ``scaled`` places the value on a
    linear scale from the year's minimum (0) to maximum (1) among mapped regions.
    """
    values = panel.select("coc_number", "coc_name", "year",
                          F.col(measure).cast("double").alias("value"))
    mapped = (layer.filter(F.col("year") == year)
              .join(values, ["coc_number", "coc_name", "year"], "left"))
    # Two scalars of one small aggregate set the colour scale.
    bounds = mapped.agg(F.min("value").alias("lo"), F.max("value").alias("hi")).first()
    lo, hi = F.lit(bounds["lo"]).cast("double"), F.lit(bounds["hi"]).cast("double")
    label = (panel.schema[measure].metadata or {}).get("label", measure)
    caption = F.concat(F.coalesce(F.col("coc_name"), F.col("coc_number")), F.lit(": "),
                       F.lit(label), F.lit(" = "),
                       F.coalesce(F.format_number("value", 2), F.lit("NA")))
    return (mapped
            .select("coc_number", "coc_name", "year",
                    geo.to_lonlat("geometry").alias("geometry"), "value",
                    F.try_divide(F.col("value") - lo, hi - lo)
                    .alias("scaled"),
                    caption.alias("caption")))


def write_display_maps(layer: DataFrame, out_path: str) -> str:
    """Store every year's display geometry, partitioned by year; returns the path."""
    layer.write.mode("overwrite").partitionBy("year").parquet(out_path)
    return out_path
