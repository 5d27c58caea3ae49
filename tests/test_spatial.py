"""Spatial jobs against plain-Python geometry on small tables."""

from __future__ import annotations

import math
import random
import re

import pytest

from areal.functions import geometry as geo
from areal.operators import spatial
from areal.plans import jobs
from brute import contains, point_on_surface, vertices_of


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_root):
    return str(data_root / request.param)


def test_tract_points_match_and_lie_inside(spark, root):
    shapes = {r["geoid"]: r["geometry"] for r in
              spark.read.parquet(f"{root}/tract_shapes.parquet").collect()}
    got = {r["tract_fips"]: (r["point_x"], r["point_y"]) for r in jobs.tract_points(spark, root).collect()}
    expected = {g: point_on_surface(geom) for g, geom in shapes.items() if vertices_of(geom)}
    assert set(got) == set(expected)
    for g, (x, y) in got.items():
        ex, ey = expected[g]
        assert math.isclose(x, ex, rel_tol=0, abs_tol=1e-6) and math.isclose(y, ey, abs_tol=1e-6)
        assert contains(shapes[g], x, y)


def test_point_in_polygon_join_matches_brute_force(spark, root):
    points = jobs.tract_points(spark, root).collect()
    features = jobs.scan_boundaries(spark, root).collect()
    years = {f["year"] for f in features}
    expected = {}
    for p in points:
        for year in years:
            codes = {}
            for f in features:
                if f["year"] == year and vertices_of(f["geometry"]) and \
                        contains(f["geometry"], p["point_x"], p["point_y"]):
                    names = codes.setdefault(f["coc_number"], [])
                    if f["coc_name"] is not None:
                        names.append(f["coc_name"])
            if not codes:
                expected[(p["tract_fips"], year, None)] = None
            for code, names in codes.items():
                expected[(p["tract_fips"], year, code)] = max(names) if names else None
    got_rows = jobs.point_in_polygon_join(spark, root).collect()
    got = {(r["tract_fips"], r["year"], r["coc_number"]): r["coc_name"] for r in got_rows}
    assert len(got) == len(got_rows)
    assert got == expected


@pytest.mark.parametrize("cell_size", [5000.0, 50000.0, 500000.0])
def test_join_does_not_depend_on_cell_size(spark, data_root, cell_size):
    root = str(data_root / "odd")
    points = jobs.tract_points(spark, root)
    features = jobs.scan_boundaries(spark, root)
    base = sorted(map(tuple, spatial.point_in_polygon_join(points, features).collect()), key=str)
    other = sorted(map(tuple, spatial.point_in_polygon_join(points, features, cell_size).collect()),
                   key=str)
    assert base == other


def test_point_on_border_and_in_hole(spark):
    square = [[[{"x": 0.0, "y": 0.0}, {"x": 10.0, "y": 0.0}, {"x": 10.0, "y": 10.0},
                {"x": 0.0, "y": 10.0}, {"x": 0.0, "y": 0.0}],
               [{"x": 4.0, "y": 4.0}, {"x": 6.0, "y": 4.0}, {"x": 6.0, "y": 6.0},
                {"x": 4.0, "y": 6.0}, {"x": 4.0, "y": 4.0}]]]
    features = spark.createDataFrame([("AA-100", "A", 2019, square), ("AA-101", None, 2019, None)],
                                     f"coc_number string, coc_name string, year int, geometry {geo.GEOMETRY_TYPE}")
    points = spark.createDataFrame([("edge", 10.0, 5.0), ("hole", 5.0, 5.0), ("inside", 2.0, 2.0),
                                    ("corner", 0.0, 0.0), ("outside", 11.0, 5.0)],
                                   "tract_fips string, point_x double, point_y double")
    got = {r["tract_fips"]: r["coc_number"] for r in
           spatial.point_in_polygon_join(points, features, 3.0).collect()}
    assert got == {"edge": "AA-100", "hole": None, "inside": "AA-100", "corner": "AA-100",
                   "outside": None}


def test_region_a_thousand_times_wider_than_the_others(spark):
    """Made-up small regions inside a huge one with many vertices and a hole."""
    rng = random.Random(8)

    def ring(x, y, r, n):
        pts = [{"x": x + r * (1 + 0.2 * math.sin(5 * a)) * math.cos(a), "y": y + r * math.sin(a)}
               for a in (2 * math.pi * k / n for k in range(n))]
        return [*pts, pts[0]]

    rows = [("AA-000", "huge", 2019, [[ring(0, 0, 1000, 3000), ring(300, 300, 120, 200)]])]
    rows += [(f"AA-{k}", "small", 2019, [[ring(rng.uniform(-900, 900), rng.uniform(-900, 900), 1, 12)]])
             for k in range(1, 40)]
    points = [(rng.uniform(-1300, 1300), rng.uniform(-1100, 1100)) for _ in range(300)]
    corners = [(v["x"], v["y"]) for r in rows for v in vertices_of(r[3])[:5]]
    points = [(str(k), x, y) for k, (x, y) in enumerate([*points, *corners])]
    features = spark.createDataFrame(
        rows, f"coc_number string, coc_name string, year int, geometry {geo.GEOMETRY_TYPE}")
    table = spark.createDataFrame(points, "tract_fips string, point_x double, point_y double")
    got = {(r["tract_fips"], r["coc_number"]) for r in spatial.point_in_polygon_join(table, features).collect()}
    expected = set()
    for name, x, y in points:
        codes = [r[0] for r in rows if contains(r[3], x, y)]
        expected |= {(name, code) for code in codes or [None]}
    assert got == expected


def test_projection_round_trip(spark, data_root):
    root = str(data_root / "odd")
    scanned = jobs.scan_boundaries(spark, root)
    lonlat = spatial.reproject_boundaries(scanned)
    back = lonlat.select("coc_number", geo.from_lonlat("geometry").alias("g"))
    pairs = scanned.select("coc_number", "geometry").collect(), back.collect()
    for a, b in zip(*pairs):
        va, vb = vertices_of(a["geometry"]), vertices_of(b["g"])
        assert len(va) == len(vb)
        for p, q in zip(va, vb):
            assert abs(p["x"] - q["x"]) < 1e-6 and abs(p["y"] - q["y"]) < 1e-6
    # The projection centre maps to 100 W, 45 N.
    centre = spark.createDataFrame([([[[{"x": 0.0, "y": 0.0}]]],)], f"g {geo.GEOMETRY_TYPE}")
    p = centre.select(geo.to_lonlat("g")).first()[0][0][0][0]
    assert math.isclose(p["x"], -100.0) and math.isclose(p["y"], 45.0)


def test_move_regions_and_extent(spark, data_root):
    root = str(data_root / "odd")
    scanned = jobs.scan_boundaries(spark, root)
    moved = spatial.move_regions(scanned).collect()
    before = scanned.collect()
    theta = math.radians(-27)
    for year in {r["year"] for r in before}:
        ak = [r for r in before if r["year"] == year and r["coc_number"].startswith("AK")]
        verts = [p for r in ak for p in vertices_of(r["geometry"])]
        if not verts:
            continue
        ox, oy = min(p["x"] for p in verts), min(p["y"] for p in verts)
        for a, b in zip(before, moved):
            if a["year"] != year or not a["coc_number"].startswith("AK") or not vertices_of(a["geometry"]):
                continue
            for p, q in zip(vertices_of(a["geometry"]), vertices_of(b["geometry"])):
                dx, dy = p["x"] - ox, p["y"] - oy
                x = (ox + dx * math.cos(theta) + dy * math.sin(theta)) * 0.4 - 500000
                y = (oy - dx * math.sin(theta) + dy * math.cos(theta)) * 0.4 - 3250000
                assert math.isclose(q["x"], x, abs_tol=1e-6) and math.isclose(q["y"], y, abs_tol=1e-6)
    others = [(a, b) for a, b in zip(before, moved) if not a["coc_number"].startswith("AK")]
    assert all(a["geometry"] == b["geometry"] for a, b in others)
    extent = {r["year"]: r for r in spatial.map_extent(scanned).collect()}
    for year, r in extent.items():
        verts = [p for f in before if f["year"] == year for p in vertices_of(f["geometry"])]
        assert r["xmin"] == min(p["x"] for p in verts) and r["ymax"] == max(p["y"] for p in verts)
        assert r["center_x"] == (r["xmin"] + r["xmax"]) / 2


def test_scan_boundaries_fails_without_four_digit_year(spark):
    bad = spark.createDataFrame([("boundaries/national_13/x.shp", "AA-100", None, None)],
                                f"file_path string, cocnum string, cocname string, geometry {geo.GEOMETRY_TYPE}")
    from areal.sources.boundaries import scan_boundaries
    with pytest.raises(Exception, match="four-digit"):
        scan_boundaries(bad).collect()


def test_boundary_years_come_from_the_first_number(spark, data_root):
    rows = jobs.boundary_input_files(spark, str(data_root / "odd")).collect()
    for r in rows:
        assert r["year"] == int(re.search(r"\d+", r["file_path"]).group())
        assert "metadata" not in r["file_path"]
