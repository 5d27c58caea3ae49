"""Property tests of the roll-up kernels on generated groups."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from areal.functions import kernels as K

values = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))
weights = st.floats(min_value=0.001, max_value=1e3, allow_nan=False)
groups = st.lists(st.tuples(st.integers(0, 3), values, weights), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(groups)
def test_weighted_mean_lies_within_present_values(spark, rows):
    df = spark.createDataFrame(rows, "g int, x double, w double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(K.weighted_mean("x", "w").alias("m")).collect()}
    for g, m in got.items():
        present = [x for gg, x, _ in rows if gg == g and x is not None]
        if not present:
            assert m is None
        else:
            assert min(present) - 1e-6 * (1 + abs(min(present))) <= m
            assert m <= max(present) + 1e-6 * (1 + abs(max(present)))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.floats(min_value=0, max_value=1e5, allow_nan=False),
                          st.integers(1, 3)), min_size=1, max_size=20))
def test_allocation_conserves_fully_assigned_totals(spark, sources):
    """Splitting each source over k targets by equal shares keeps the grand total."""
    rows = [(f"s{i}", f"t{(i + j) % 5}", x, 1.0 / k)
            for i, (_, x, k) in enumerate(sources) for j in range(k)]
    df = spark.createDataFrame(rows, "source string, target string, x double, share double")
    total = sum(r["a"] for r in df.groupBy("target").agg(K.allocate("x", "share").alias("a")).collect())
    assert math.isclose(total, sum(x for _, x, _ in sources), rel_tol=1e-9, abs_tol=1e-6)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.floats(min_value=0.0, max_value=1e4, allow_nan=False)),
                min_size=1, max_size=25))
def test_shares_of_group_add_to_one(spark, rows):
    df = spark.createDataFrame(rows, "g int, x double")
    shares = df.select("g", K.share_of_group("x", ["g"]).alias("s")).collect()
    for g in {g for g, _ in rows}:
        total = sum(x for gg, x in rows if gg == g)
        got = [r["s"] for r in shares if r["g"] == g]
        if total == 0:
            assert all(s is None for s in got)
        else:
            assert math.isclose(sum(got), 1.0, rel_tol=1e-9)


def _star(cx, cy, radii, hole=None):
    """A closed star-shaped ring around (cx, cy); concave when radii vary."""
    n = len(radii)
    ring = [{"x": cx + r * math.cos(2 * math.pi * k / n), "y": cy + r * math.sin(2 * math.pi * k / n)}
            for k, r in enumerate(radii)]
    ring.append(dict(ring[0]))
    rings = [ring]
    if hole:
        hole_ring = [{"x": cx + hole * math.cos(2 * math.pi * k / 4),
                      "y": cy + hole * math.sin(2 * math.pi * k / 4)} for k in range(4)]
        hole_ring.append(dict(hole_ring[0]))
        rings.append(hole_ring)
    return [rings]


shapes = st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40),
                            st.lists(st.integers(3, 12), min_size=5, max_size=9),
                            st.sampled_from([None, 1.0])), min_size=1, max_size=4)
points = st.lists(st.tuples(st.floats(-5, 50, allow_nan=False), st.floats(-5, 50, allow_nan=False)),
                  min_size=1, max_size=25)


@settings(max_examples=8, deadline=None)
@given(shapes, points, st.sampled_from([0.7, 3.0, 11.0]))
def test_join_and_interior_points_on_random_polygons(spark, polys, pts, cell):
    from areal.functions.geometry import GEOMETRY_TYPE
    from areal.operators import spatial
    from brute import contains

    features = [(f"AA-{100 + i}", None, 2019, _star(float(cx), float(cy), [float(r) for r in radii], hole))
                for i, (cx, cy, radii, hole) in enumerate(polys)]
    fdf = spark.createDataFrame(features, f"coc_number string, coc_name string, year int, "
                                          f"geometry {GEOMETRY_TYPE}")
    pdf = spark.createDataFrame([(f"t{i}", x, y) for i, (x, y) in enumerate(pts)],
                                "tract_fips string, point_x double, point_y double")
    got = {}
    for r in spatial.point_in_polygon_join(pdf, fdf, cell).collect():
        got.setdefault(r["tract_fips"], set()).add(r["coc_number"])
    for i, (x, y) in enumerate(pts):
        expected = {code for code, _, _, geom in features if contains(geom, x, y)} or {None}
        assert got[f"t{i}"] == expected
    shapes_df = spark.createDataFrame([(code, 1.0, geom) for code, _, _, geom in features],
                                      f"geoid string, aland double, geometry {GEOMETRY_TYPE}")
    by_code = {code: geom for code, _, _, geom in features}
    for r in spatial.tract_points(shapes_df).collect():
        assert contains(by_code[r["tract_fips"]], r["point_x"], r["point_y"])
