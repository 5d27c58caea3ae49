"""Geometry as column expressions over nested arrays.

A geometry is ``array<array<array<struct<x:double,y:double>>>>``: parts, rings
(first ring outer, later rings holes), vertices, with every ring closed. All
functions here return Spark ``Column`` expressions built from higher-order array
functions, so they run inside the JVM with no Python stage.

Coordinates are metres in the spherical Lambert azimuthal equal-area projection
centred at 45 N, 100 W (EPSG:2163); ``to_lonlat`` and ``from_lonlat`` convert to and
from longitude/latitude degrees (EPSG:4326).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spherical Lambert azimuthal equal-area parameters of EPSG:2163.
LAEA_RADIUS = 6370997.0
LAEA_LAT0_DEG = 45.0
LAEA_LON0_DEG = -100.0

POINT_TYPE = "struct<x:double,y:double>"
GEOMETRY_TYPE = "array<array<array<struct<x:double,y:double>>>>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vertices(geometry: Column | str) -> Column:
    """All vertices of a geometry as one array (null for a null geometry)."""
    return F.flatten(F.flatten(_col(geometry)))


def rings(geometry: Column | str) -> Column:
    """All rings of all parts as one array of vertex arrays."""
    return F.flatten(_col(geometry))


def has_vertices(geometry: Column | str) -> Column:
    """True for a geometry with at least one vertex; false for null or empty."""
    return F.coalesce(F.size(vertices(geometry)) > 0, F.lit(False))


def bbox(geometry: Column | str) -> dict[str, Column]:
    """Bounding box of a geometry: xmin, ymin, xmax, ymax (null when empty)."""
    v = vertices(geometry)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return {
        "xmin": F.array_min(xs), "ymin": F.array_min(ys),
        "xmax": F.array_max(xs), "ymax": F.array_max(ys),
    }


def ring_edges(geometry: Column | str) -> Column:
    """Every edge of every ring as ``struct<x1,y1,x2,y2>``.

    A ring of ``n`` vertices (closed, so first equals last) has ``n - 1`` edges.
    """
    def edges_of(r: Column) -> Column:
        idx = F.filter(F.sequence(F.lit(0), F.greatest(F.size(r) - 2, F.lit(0))),
                       lambda i: i + 1 < F.size(r))
        return F.transform(idx, lambda i: F.struct(
            F.get(r, i)["x"].alias("x1"), F.get(r, i)["y"].alias("y1"),
            F.get(r, i + 1)["x"].alias("x2"), F.get(r, i + 1)["y"].alias("y2")))
    return F.flatten(F.transform(rings(geometry), edges_of))


def scan_line_y(geometry: Column | str) -> Column:
    """Height of the horizontal line used to find an interior point.

    Midway between the vertex heights on either side of the box's mid-height, so
    the line passes through no vertex.
    """
    v = vertices(geometry)
    ys = F.transform(v, lambda p: p["y"])
    ymin, ymax = F.array_min(ys), F.array_max(ys)
    mid = (ymin + ymax) / 2
    lo = F.coalesce(F.array_max(F.filter(ys, lambda y: y <= mid)), ymin)
    hi = F.coalesce(F.array_min(F.filter(ys, lambda y: y > mid)), ymax)
    return (lo + hi) / 2


def scan_line_crossings(geometry: Column | str, line_y: Column) -> Column:
    """Sorted x positions where the line ``y = line_y`` crosses the geometry's rings."""
    edges = ring_edges(geometry)
    crossing = F.filter(edges, lambda e: (e["y1"] > line_y) != (e["y2"] > line_y))
    xs = F.transform(crossing, lambda e: e["x1"] + (line_y - e["y1"]) * (e["x2"] - e["x1"])
                     / (e["y2"] - e["y1"]))
    return F.array_sort(xs)


def inside_spans(crossings: Column) -> Column:
    """Inside intervals (even-odd) of sorted crossings as ``struct<w, mid>``."""
    n_spans = F.floor(F.size(crossings) / 2).cast("int")
    return F.transform(
        F.filter(F.sequence(F.lit(0), F.greatest(n_spans - 1, F.lit(0))), lambda k: k < n_spans),
        lambda k: F.struct(
            (F.get(crossings, 2 * k + 1) - F.get(crossings, 2 * k)).alias("w"),
            ((F.get(crossings, 2 * k) + F.get(crossings, 2 * k + 1)) / 2).alias("mid")))


def widest_midpoint(spans: Column) -> Column:
    """Midpoint of the widest span, the leftmost on ties (spans are in x order)."""
    widest = F.array_max(F.transform(spans, lambda t: t["w"]))
    return F.get(F.filter(spans, lambda s: s["w"] == widest), 0)["mid"]


def widest_span_midpoint(crossings: Column) -> Column:
    """Midpoint x of the widest inside interval (even-odd), leftmost on ties."""
    return widest_midpoint(inside_spans(crossings))


def _map_vertices(geometry: Column | str, fn) -> Column:
    """Apply ``fn(x, y) -> (x', y')`` to every vertex, keeping structure."""
    def point(p: Column) -> Column:
        nx, ny = fn(p["x"], p["y"])
        return F.struct(nx.alias("x"), ny.alias("y"))
    return F.transform(_col(geometry), lambda part: F.transform(
        part, lambda ring: F.transform(ring, point)))


def to_lonlat(geometry: Column | str) -> Column:
    """Inverse spherical Lambert azimuthal equal-area: metres to lon/lat degrees."""
    lat0 = math.radians(LAEA_LAT0_DEG)
    sin0, cos0 = math.sin(lat0), math.cos(lat0)

    def inverse(x: Column, y: Column):
        rho = F.sqrt(x * x + y * y)
        c = 2 * F.asin(F.least(rho / (2 * LAEA_RADIUS), F.lit(1.0)))
        sin_c, cos_c = F.sin(c), F.cos(c)
        lat = F.when(rho == 0, F.lit(lat0)).otherwise(
            F.asin(F.least(F.greatest(cos_c * sin0 + F.try_divide(y * sin_c * cos0, rho),
                                      F.lit(-1.0)), F.lit(1.0))))
        lon = F.radians(F.lit(LAEA_LON0_DEG)) + F.atan2(
            x * sin_c, rho * cos0 * cos_c - y * sin0 * sin_c)
        lon = F.degrees(lon)
        return F.when(lon < -180, lon + 360).otherwise(lon), F.degrees(lat)
    return _map_vertices(geometry, inverse)


def from_lonlat(geometry: Column | str) -> Column:
    """Forward spherical Lambert azimuthal equal-area: lon/lat degrees to metres."""
    lat0 = math.radians(LAEA_LAT0_DEG)
    sin0, cos0 = math.sin(lat0), math.cos(lat0)

    def forward(lon: Column, lat: Column):
        phi = F.radians(lat)
        dlam = F.radians(lon) - math.radians(LAEA_LON0_DEG)
        k = F.sqrt(2 / (1 + sin0 * F.sin(phi) + cos0 * F.cos(phi) * F.cos(dlam)))
        x = LAEA_RADIUS * k * F.cos(phi) * F.sin(dlam)
        y = LAEA_RADIUS * k * (cos0 * F.sin(phi) - sin0 * F.cos(phi) * F.cos(dlam))
        return x, y
    return _map_vertices(geometry, forward)


def rotate_scale_shift(geometry: Column | str, origin_x: Column, origin_y: Column,
                       rotation_deg: float, scale: float, shift_x: float,
                       shift_y: float) -> Column:
    """Rotate clockwise by ``rotation_deg`` about an origin, scale about (0, 0), shift."""
    theta = math.radians(rotation_deg)
    cos_t, sin_t = math.cos(theta), math.sin(theta)

    def move(x: Column, y: Column):
        dx, dy = x - origin_x, y - origin_y
        rx = origin_x + dx * cos_t + dy * sin_t
        ry = origin_y - dx * sin_t + dy * cos_t
        return rx * scale + shift_x, ry * scale + shift_y
    return _map_vertices(geometry, move)
