"""Common borders of regions, on small made-up maps and against sampled points of the given ones."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from areal.functions.geometry import GEOMETRY_TYPE
from areal.operators import neighbours
from areal.plans import jobs
from brute import rings_of
from test_overlap import box, ring


def found(spark, regions):
    table = spark.createDataFrame(regions, f"coc_number string, year int, geometry {GEOMETRY_TYPE}")
    rows = neighbours.region_neighbours(table).collect()
    got = {(r.year, r.coc_a, r.coc_b): round(r.border_m, 2) for r in rows}
    assert len(got) == len(rows)
    return got


def test_borders_of_a_made_up_map(spark):
    slanted = [(10, 0), (10, 3), (10, 10), (20, 20), (30, 0)]
    regions = [
        ("A", 2011, [[box(0, 0, 10, 10)]]), ("A", 2011, [[box(0, 0, 10, 10)]]),
        ("B", 2011, [[ring(slanted)]]), ("B", 2011, [[ring(slanted[::-1])]]),  # the same shape, walked the other way
        ("C", 2011, [[box(0, 10.0005, 5, 15)]]), ("D", 2011, [[box(-5, -5, 0, 0)]]), ("E", 2011, [[box(2, 2, 3, 3)]]),
        ("F", 2011, [[box(100, 100, 200, 200), box(120, 120, 160, 160)]]), ("G", 2011, [[box(120, 120, 160, 150)]]),
        ("H", 2011, None), ("I", 2011, []), ("J", 2011, [[box(10, 40, 11, 41)]]), ("K", 2011, [[box(11.002, 40, 12, 41)]]),
        ("A", 2012, [[box(0, 0, 10, 10)]]), ("L", 2012, [[box(5, 5, 15, 15)]]),
    ]
    assert found(spark, regions) == {
        (2011, "A", "B"): 10, (2011, "A", "C"): 5, (2011, "A", "D"): 0, (2011, "A", "E"): 0,
        (2011, "F", "G"): 100, (2012, "A", "L"): 0,
    }


def test_borders_inside_a_region_are_no_outline(spark):
    halves = [("A", 2011, [[box(0, 0, 5, 10)]]), ("A", 2011, [[box(5, 0, 10, 10)]]), ("A", 2011, [[box(4, 4, 6, 6)]])]
    inner = [("B", 2011, [[box(5, 0, 7, 3)]]), ("C", 2011, [[box(0, 10, 10, 20)]])]
    assert found(spark, halves + inner) == {(2011, "A", "B"): 2, (2011, "A", "C"): 10}


@pytest.mark.parametrize("name", ["sf0.001"])
def test_given_borders_against_sampled_points(spark, data_root, name):
    root = str(data_root / name)
    got = {(r.coc_a, r.coc_b): r.border_m for r in jobs.region_neighbours(spark, root).filter("year = 2015").collect()}
    edges = defaultdict(set)
    for f in jobs.scan_boundaries(spark, root).filter("year = 2015").collect():
        for r in rings_of(f.geometry):
            edges[f.coc_number] |= {(a.x, a.y, b.x, b.y) for a, b in zip(r, r[1:])}

    def off(x, y, e):
        dx, dy = e[2] - e[0], e[3] - e[1]
        t = max(0, min(1, ((x - e[0]) * dx + (y - e[1]) * dy) / (dx * dx + dy * dy)))
        return math.hypot(x - e[0] - t * dx, y - e[1] - t * dy)

    for a in edges:
        for b in edges:
            if a < b:
                sampled = 0.0
                for e in edges[a]:
                    steps = 40
                    hits = sum(any(off(e[0] + (k + 0.5) / steps * (e[2] - e[0]), e[1] + (k + 0.5) / steps * (e[3] - e[1]), o) <= 0.001 for o in edges[b]) for k in range(steps))
                    sampled += hits / steps * math.hypot(e[2] - e[0], e[3] - e[1])
                assert got.get((a, b), 0) == pytest.approx(sampled, rel=0.1, abs=500)
