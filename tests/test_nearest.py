"""Nearest regions against measuring every edge."""

from __future__ import annotations

import math
import random

import pytest

from areal.functions.geometry import GEOMETRY_TYPE
from areal.operators import nearest
from areal.plans import jobs
from brute import rings_of
from test_overlap import box


def off(x, y, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = max(0, min(1, ((x - a[0]) * dx + (y - a[1]) * dy) / (dx * dx + dy * dy or 1)))
    return math.hypot(x - a[0] - t * dx, y - a[1] - t * dy)


def found(spark, points, regions):
    outside = spark.createDataFrame(points, "tract_fips string, year int, point_x double, point_y double")
    features = spark.createDataFrame(regions, f"coc_number string, year int, geometry {GEOMETRY_TYPE}")
    rows = nearest.nearest_region(outside, features).collect()
    assert len(rows) == len(points)
    return {(r.tract_fips, r.year): (r.coc_number, r.distance_m) for r in rows}


def test_nearest_on_a_made_up_map(spark):
    regions = [("B", 2011, [[box(0, 0, 10, 10)]]), ("B", 2011, [[box(0, 0, 10, 10)]]), ("A", 2011, [[box(20.0005, 0, 30, 10)]]),
               ("C", 2011, [[box(100, 0, 200, 100), box(140, 40, 160, 60)]]), ("D", 2011, None), ("E", 2011, []), ("F", 2012, None)]
    got = found(spark, [("tie", 2011, 15.0, 5.0), ("lake", 2011, 150.0, 45.0), ("far", 2011, -3e6, 5.0), ("none", 2012, 0.0, 0.0)], regions)
    assert got["tie", 2011] == ("A", pytest.approx(5.0005))
    assert got["lake", 2011] == ("C", pytest.approx(5))
    assert got["far", 2011] == ("B", pytest.approx(3e6))
    assert got["none", 2012] == (None, None)


def test_no_region_at_all(spark):
    assert found(spark, [("t", 2011, 0.0, 0.0)], [("A", 2011, None)]) == {("t", 2011): (None, None)}


def test_nearest_equals_measuring_every_region(spark):
    rng = random.Random(5)
    regions, edges = [], []
    for i in range(300):
        x, y, w = rng.uniform(0, 1e5), rng.uniform(0, 1e5) ** 1.5, rng.choice([5, 50, 3000])
        regions.append((f"R{i:03}", 2011, [[box(x, y, x + w, y + w)]]))
        corners = [(x, y), (x + w, y), (x + w, y + w), (x, y + w), (x, y)]
        edges += [(f"R{i:03}", a, b) for a, b in zip(corners, corners[1:])]
    points = [(f"t{i}", 2011, rng.uniform(-1e6, 2e6), rng.uniform(-1e6, 4e7)) for i in range(100)]
    got = found(spark, points, regions)
    for name, year, x, y in points:
        distance, code = min((off(x, y, a, b), c) for c, a, b in edges)
        assert got[name, year] == (code, pytest.approx(distance, abs=1e-3))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_tracts_outside_all_regions(spark, data_root, name):
    root = str(data_root / name)
    points = {r.tract_fips: (r.point_x, r.point_y) for r in jobs.tract_points(spark, root).collect()}
    outside = {(r.tract_fips, r.year) for r in jobs.point_in_polygon_join(spark, root).filter("coc_number is null").collect()}
    edges = [(f.year, f.coc_number, (a.x, a.y), (b.x, b.y)) for f in jobs.scan_boundaries(spark, root).collect()
             for r in rings_of(f.geometry or []) for a, b in zip(r, r[1:])]
    rows = jobs.nearest_region(spark, root).collect()
    assert {(r.tract_fips, r.year) for r in rows} == outside and len(rows) == len(outside)
    for r in random.Random(1).sample(rows, min(40, len(rows))):
        best = min(off(*points[r.tract_fips], a, b) for year, _, a, b in edges if year == r.year)
        assert r.distance_m == pytest.approx(best, abs=1.1e-3)
