"""Shared areas of tracts and regions against clipping in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from areal.functions.geometry import GEOMETRY_TYPE
from areal.operators import overlap
from areal.plans import jobs


def ring(points):
    return [{"x": float(x), "y": float(y)} for x, y in [*points, points[0]]]


def box(x1, y1, x2, y2):
    return ring([(x1, y1), (x2, y1), (x2, y2), (x1, y2)])


def edges(points):
    return np.array([(*a, *b) for a, b in zip(points, points[1:] + points[:1])], float)


def area(points):
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(points, points[1:] + points[:1]))) / 2 if points else 0.0


def clipped(points, by):
    """The part of a convex shape inside another one; both run counter-clockwise."""
    for a, b in zip(by, by[1:] + by[:1]):
        side = lambda p: (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
        new = []
        for p, q in zip(points, points[1:] + points[:1]):
            if side(p) >= 0:
                new.append(p)
            if side(p) * side(q) < 0:
                t = side(p) / (side(p) - side(q))
                new.append((p[0] + t * (q[0] - p[0]), p[1] + t * (q[1] - p[1])))
        points = new
    return points


def test_areas_equal_clipped_convex_shapes():
    rng = random.Random(1)

    def convex():
        x, y, r = rng.uniform(0, 100), rng.uniform(0, 100), rng.uniform(20, 80)
        return [(x + r * math.cos(t), y + r * math.sin(t)) for t in sorted(rng.uniform(0, 2 * math.pi) for _ in range(rng.randint(3, 9)))]

    for _ in range(200):
        own, other = convex(), convex()
        whole, outside, shared = overlap.shared_areas(edges(own), [edges(other)], [0])
        assert whole == pytest.approx(area(own)) and shared == pytest.approx(area(clipped(own, other)), abs=1e-6)
        assert outside + shared == pytest.approx(whole)


def test_border_tracts_are_split(spark):
    tracts = [("a", [[box(0, 0, 10, 10)]]), ("b", [[box(20, 0, 30, 10), box(22, 2, 24, 4)]]), ("c", None), ("d", []), ("e", [[box(500, 500, 510, 510)]])]
    regions = [
        ("AA-1", 2011, [[box(-5, -5, 4, 50)]]), ("AA-1", 2011, [[box(-5, -5, 4, 50)]]), ("AA-1", 2011, [[box(3, -5, 6, 50)]]),
        ("BB-2", 2011, [[box(5, 0, 25, 5), box(8, 1, 9, 2)]]), ("CC-3", 2011, None), ("BB-2", 2012, [[box(-100, -100, 100, 100)]]), ("BB-2", 2013, []),
    ]
    rows = overlap.tract_region_overlap(
        spark.createDataFrame(tracts, f"geoid string, geometry {GEOMETRY_TYPE}"),
        spark.createDataFrame(regions, f"coc_number string, year int, geometry {GEOMETRY_TYPE}")).collect()
    got = {(r.tract_fips, r.year, r.coc_number): (round(r.overlap_m2, 6), round(r.share_of_tract, 6)) for r in rows}
    assert len(got) == len(rows) and got == {
        ("a", 2011, "AA-1"): (60, 0.6), ("a", 2011, "BB-2"): (24, 0.24), ("a", 2011, None): (21, 0.21),
        ("b", 2011, "BB-2"): (21, 0.21875), ("b", 2011, None): (75, 0.78125), ("e", 2011, None): (100, 1),
        ("a", 2012, "BB-2"): (100, 1), ("b", 2012, "BB-2"): (96, 1), ("e", 2012, None): (100, 1),
        ("a", 2013, None): (100, 1), ("b", 2013, None): (96, 1), ("e", 2013, None): (100, 1),
    }


def test_shares_of_given_tracts(spark, data_root):
    root = str(data_root / "sf0.001")
    got = jobs.tract_region_overlap(spark, root).toPandas()
    assert not got.duplicated(["tract_fips", "year", "coc_number"]).any()
    assert got.groupby(["tract_fips", "year"]).share_of_tract.sum().min() > 1 - 1e-6
    points = jobs.point_in_polygon_join(spark, root).toPandas()
    held = points.merge(got, on=["tract_fips", "year", "coc_number"])
    assert len(held) == len(points)
