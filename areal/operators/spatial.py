"""Spatial operators: interior points, point-in-polygon join, projection, display moves.

The point-in-polygon join is a grid equi-join, so no step compares every point with
every region:

1. The plane is cut into square cells. Cells that one of a feature's edges passes are
   its border cells. A run of cells between two of them in one row is wholly inside or
   outside, which one even-odd test decides for all points in it.
2. A point in an inside run is matched by its cell alone. Only a point in a border
   cell is tested against the edges in its horizontal band: ray casting to the right
   counts the crossings, and a point lying on an edge counts as inside.

The edges are thus walked once per feature and for the points near a border, not for
every point. All steps are built-in expressions; there is no Python stage and no
nested-loop join. The cell size is a fraction of the median feature size. Cells double
in size for features too wide for it, so no feature has more than
``MOST_CELLS_PER_SIDE`` squared cells (see ``_feature_table``). The feature table is
checkpointed once when the session has a checkpoint folder, since several steps read it.

Cells, edges and matches are many times larger than the features that they come from, by
which Spark judges their size. The joins are therefore merge joins by hint: a broadcast
would pass them through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areal.functions import geometry as geo

# Typical feature side divided by this gives the default cell size.
CELLS_PER_FEATURE_SIDE = 48
# Wider features get cells of twice the side, as often as needed to stay below this.
MOST_CELLS_PER_SIDE = 128
# Points find the runs of inside cells by blocks of this many columns.
CELLS_PER_BLOCK = 16


def tract_points(shapes: DataFrame) -> DataFrame:
    """One point strictly inside each non-empty tract polygon.

    A horizontal scan line near mid-height that passes through no vertex is cut by
    the polygon's rings (even-odd, so holes are outside); the point is the middle of
    the widest inside interval, the leftmost on ties.
    """
    return (shapes.filter(geo.has_vertices("geometry"))
            .select(F.col("geoid").alias("tract_fips"), "geometry")
            .withColumn("_line_y", geo.scan_line_y("geometry"))
            .withColumn("_xs", geo.scan_line_crossings("geometry", F.col("_line_y")))
            .withColumn("_spans", geo.inside_spans(F.col("_xs")))
            .withColumn("_widest", F.array_max(F.transform("_spans", lambda t: t["w"])))
            .select("tract_fips",
                    F.get(F.filter("_spans", lambda s: s["w"] == F.col("_widest")), 0)["mid"]
                    .alias("point_x"),
                    F.col("_line_y").alias("point_y")))


def _feature_table(features: DataFrame) -> DataFrame:
    """Non-empty distinct features with an id made of their content and their bounding box."""
    content = F.struct("year", "coc_number", "coc_name", "geometry")
    return (features.filter(geo.has_vertices("geometry"))
            .select(F.unhex(F.md5(F.to_json(content))).alias("fid"),
                    "year", "coc_number", "coc_name", "geometry",
                    *[v.alias(k) for k, v in geo.bbox("geometry").items()])
            # Identical feature rows contain the same points; keep one so that
            # their edges are not counted twice.
            .dropDuplicates(["fid"]))


def default_cell_size(features: DataFrame) -> float:
    """Median feature side over ``CELLS_PER_FEATURE_SIDE``; one scalar aggregate."""
    if "xmin" in features.columns:
        box = {k: F.col(k) for k in ("xmin", "ymin", "xmax", "ymax")}
    else:
        box = geo.bbox("geometry")
        features = features.filter(geo.has_vertices("geometry"))
    side = F.greatest(box["xmax"] - box["xmin"], box["ymax"] - box["ymin"])
    row = features.select(F.percentile_approx(side, 0.5).alias("side")).first()
    side_value = row["side"] if row is not None else None
    if not side_value or side_value <= 0:
        return 1.0
    return float(side_value) / CELLS_PER_FEATURE_SIDE


def point_in_polygon_join(points: DataFrame, features: DataFrame,
                          cell_size: float | None = None) -> DataFrame:
    """Regions containing each point, for every year present in ``features``.

    ``points``: ``tract_fips, point_x, point_y``. ``features``: ``coc_number,
    coc_name, year, geometry``. One row per point, year and distinct containing
    code, border included; a point in no region of a year gives one row with null
    code and name. ``coc_name`` is the greatest non-null name among containing rows.
    """
    feats = _feature_table(features)
    if features.sparkSession.sparkContext.getCheckpointDir():
        # One row per boundary feature, read by three branches below: cut the
        # lineage once instead of decoding and hashing every geometry three times.
        feats = feats.checkpoint(eager=True)
    if cell_size is None:
        cell_size = default_cell_size(feats)
    side = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    doublings = F.ceil(F.log2(side / F.lit(float(cell_size) * MOST_CELLS_PER_SIDE)))
    feats = feats.withColumn("level", F.greatest(F.lit(0), doublings.cast("int")))
    # Each level doubles the cell side, so even the widest range of sizes has few.
    levels = sorted(r["level"] for r in feats.select("level").distinct().collect())
    size = F.lit(float(cell_size)) * F.pow(F.lit(2.0), F.col("level"))

    def cell(v: F.Column | str) -> F.Column:
        return F.floor((F.col(v) if isinstance(v, str) else v) / size)

    def block(column: str) -> F.Column:
        return F.floor(F.col(column) / CELLS_PER_BLOCK)

    edges = (feats.select("fid", "level", F.explode(geo.ring_edges("geometry")).alias("e"))
             .select("fid", "level", "e.*")
             .withColumn("band", F.explode(F.sequence(
                 cell(F.least("y1", "y2")), cell(F.greatest("y1", "y2"))))))
    border = _border_cells(edges, size)
    # Cells between two border cells of a row are all inside or all outside: one test for the run.
    along = Window.partitionBy("fid", "level", "band").orderBy("col")
    runs = (border.withColumn("first", F.col("col") + 1)
            .withColumn("last", F.lead("col").over(along) - 1).filter("first <= last")
            .withColumn("point_x", (F.col("first") + 0.5) * size)
            .withColumn("point_y", (F.col("band") + 0.5) * size))
    inside_runs = (_containing(runs, edges, ["fid", "level", "band", "first", "last"])
                   .withColumn("block", F.explode(F.sequence(block("first"), block("last")))))

    pts = (points.select("tract_fips", "point_x", "point_y",
                         F.explode(F.array(*map(F.lit, levels)).cast("array<int>")).alias("level"))
           .withColumn("band", cell("point_y")).withColumn("col", cell("point_x")))
    near_border = _containing(pts.join(border.hint("merge"), ["level", "band", "col"]), edges,
                              ["tract_fips", "fid"])
    well_inside = (pts.withColumn("block", block("col"))
                   .join(inside_runs.hint("merge"), ["level", "band", "block"])
                   .filter(F.col("col").between(F.col("first"), F.col("last")))
                   .select("tract_fips", "fid"))
    matched = (near_border.unionByName(well_inside)
               .join(feats.select("fid", "year", "coc_number", "coc_name").hint("merge"), "fid")
               .groupBy("tract_fips", "year", "coc_number")
               .agg(F.max("coc_name").alias("coc_name")))

    # One row per point and boundary year; the year list is one entry per boundary
    # vintage, so it is tiny whatever the data volume.
    years = sorted(r["year"] for r in features.select("year").distinct().collect()
                   if r["year"] is not None)
    point_years = points.select(
        "tract_fips", F.explode(F.array(*[F.lit(y) for y in years]).cast("array<int>"))
        .alias("year"))
    return (point_years.join(matched.hint("merge"), ["tract_fips", "year"], "left")
            .select("tract_fips", "year", "coc_number", "coc_name"))


def _border_cells(edges: DataFrame, size: F.Column) -> DataFrame:
    """Distinct cells that an edge passes, with a margin far above rounding errors.

    ``edges`` has one row per edge and band. Within a band an edge covers the columns
    between the points where it enters and leaves.
    """
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    margin = size / 1000
    enters = F.greatest(F.col("band") * size - margin, F.least(y1, y2))
    leaves = F.least((F.col("band") + 1) * size + margin, F.greatest(y1, y2))

    def x_at(y: F.Column, level_edge: F.Column) -> F.Column:
        return F.coalesce(x1 + F.try_divide((y - y1) * (x2 - x1), y2 - y1), level_edge)

    a, b = x_at(enters, x1), x_at(leaves, x2)
    columns = F.sequence(F.floor((F.least(a, b) - margin) / size),
                         F.floor((F.greatest(a, b) + margin) / size))
    return edges.select("fid", "level", "band", F.explode(columns).alias("col")).distinct()


def _containing(candidates: DataFrame, edges: DataFrame, keys: list[str]) -> DataFrame:
    """The ``keys`` of candidate points that lie in or on the border of feature ``fid``."""
    px, py = F.col("point_x"), F.col("point_y")
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    straddles = (y1 > py) != (y2 > py)
    crosses_right = straddles & (x1 + (py - y1) * (x2 - x1) / (y2 - y1) > px)
    on_edge = (((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)) == 0) \
        & px.between(F.least(x1, x2), F.greatest(x1, x2)) \
        & py.between(F.least(y1, y2), F.greatest(y1, y2))
    return (candidates.join(edges.drop("level").hint("merge"), ["fid", "band"])
            .filter(straddles | on_edge)
            .groupBy(*keys)
            .agg(F.count_if(crosses_right).alias("_crossings"), F.max(on_edge).alias("_on_edge"))
            .filter((F.col("_crossings") % 2 == 1) | F.col("_on_edge")).select(*keys))


def reproject_boundaries(scanned: DataFrame) -> DataFrame:
    """Boundary rows with every vertex as longitude and latitude degrees."""
    return scanned.select("coc_number", "coc_name", "year",
                          geo.to_lonlat("geometry").alias("geometry"))


def project_boundaries(lonlat: DataFrame) -> DataFrame:
    """Boundary rows given in longitude/latitude degrees, projected to EPSG:2163 metres."""
    return lonlat.select("coc_number", "coc_name", "year",
                         geo.from_lonlat("geometry").alias("geometry"))


def move_regions(scanned: DataFrame, prefix: str = "AK", rotation: float = -27.0,
                 scale: float = 0.4, shift: tuple[float, float] = (-500000.0, -3250000.0)
                 ) -> DataFrame:
    """Rotate, scale and shift the regions whose code starts with ``prefix``.

    Rotation is clockwise in degrees about the lower-left corner of the bounding box
    of all those regions' vertices in the same year; scaling is about the origin.
    """
    selected = F.col("coc_number").startswith(prefix)
    box = geo.bbox("geometry")
    origins = (scanned.filter(selected).groupBy("year")
               .agg(F.min(box["xmin"]).alias("_ox"), F.min(box["ymin"]).alias("_oy")))
    moved = geo.rotate_scale_shift("geometry", F.col("_ox"), F.col("_oy"),
                                   rotation, scale, shift[0], shift[1])
    # One row per year: always small, so no geometry is shuffled by year.
    return (scanned.join(F.broadcast(origins), "year", "left")
            .select("coc_number", "coc_name", "year",
                    F.when(selected & F.col("_ox").isNotNull(), moved)
                    .otherwise(F.col("geometry")).alias("geometry")))


def map_extent(scanned: DataFrame) -> DataFrame:
    """Bounding box of each year's layer and the centre of that box."""
    box = geo.bbox("geometry")
    return (scanned.groupBy("year")
            .agg(F.min(box["xmin"]).alias("xmin"), F.min(box["ymin"]).alias("ymin"),
                 F.max(box["xmax"]).alias("xmax"), F.max(box["ymax"]).alias("ymax"))
            .withColumn("center_x", (F.col("xmin") + F.col("xmax")) / 2)
            .withColumn("center_y", (F.col("ymin") + F.col("ymax")) / 2))
