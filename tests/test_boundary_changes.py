"""Regions over time, source coverage, year-effects regression and the refreshed panel."""

from __future__ import annotations

import math

import numpy as np
import pytest

from areal.operators import boundary_changes, coverage, factors, known_values, refresh
from areal.operators.spatial import project_boundaries, reproject_boundaries


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_boundary_changes_pair_losses_with_gains(spark):
    held = spark.createDataFrame([
        ("t1", 2011, "A"), ("t1", 2012, "A"),                     # stays
        ("t2", 2011, "A"), ("t2", 2012, "B"), ("t2", 2012, "C"),  # splits in two
        ("t3", 2011, None), ("t3", 2012, "B"),                    # new land
        ("t4", 2011, "B"), ("t4", 2012, None),                    # lost land
        ("t5", 2011, None), ("t5", 2012, None),
        ("t6", 2011, "A"), ("t6", 2011, "B"), ("t6", 2012, "B"),  # leaves an overlap
    ], "tract_fips string, year int, coc_number string")
    people = spark.createDataFrame([("t1", 2011, 30.0), ("t2", 2011, 10.0), ("t4", 2011, 0.0), ("t1", 2012, 99.0)],
                                   "area string, year int, value double")
    found = rows_by(boundary_changes.region_boundary_changes(held, people), "from_coc", "to_coc")
    got = {k: (r.n_tracts, r.population, r.share_of_from) for k, r in found.items()}
    assert got == {("A", "A"): (1, 30.0, 0.75), ("A", "B"): (1, 10.0, 0.25), ("A", "C"): (1, 10.0, 0.25),
                   (None, "B"): (1, 0.0, None), ("B", None): (1, 0.0, None),
                   ("B", "B"): (1, 0.0, None), ("A", None): (1, 0.0, 0.0)}


def test_counts_follow_people_to_new_boundaries(spark):
    crosswalk = spark.createDataFrame([
        ("t1", "OLD", 2011, 60.0), ("t2", "OLD", 2011, 30.0), ("t3", "OLD", 2011, 10.0),
        ("t4", "B", 2011, None), ("t5", "C", 2011, 50.0), ("t6", None, 2011, 7.0),
    ], "tract_fips string, coc_number string, year int, tract_pop double")
    latest = spark.createDataFrame([("t1", 2019, "A"), ("t2", 2019, "A"), ("t2", 2019, "B"), ("t4", 2019, "B"),
                                    ("t5", 2019, "C"), ("t5", 2019, "A"), ("t6", 2019, "A")],
                                   "tract_fips string, year int, coc_number string")
    counts = spark.createDataFrame([("OLD", 2011, "all", 100.0), ("OLD", 2011, "all", None), ("B", 2011, "all", 5.0),
                                    ("C", 2011, "young", None)],
                                   "coc_number string, year int, category string, count double")
    found = rows_by(boundary_changes.harmonized_counts(crosswalk, latest, counts), "coc_number", "category")
    got = {k: (r.population, r.covered_population, r.homeless, r.per_1000) for k, r in found.items()}
    assert got[("A", "all")] == (75.0, 75.0, 75.0, 1000.0)
    assert got[("B", "all")][:3] == (15.0, 15.0, 15.0)  # B's own count has no people to follow
    assert got[("C", "all")] == (50.0, 0.0, None, None) == got[("C", "young")]
    assert len(got) == 6


def test_absent_areas_count_as_not_covered(spark):
    crosswalk = spark.createDataFrame([("0100100000", "A", 2014, 30.0), ("0200100000", "A", 2014, 10.0),
                                       ("0200100001", "A", 2014, None), ("0300100000", "E", 2014, 0.0)],
                                      "tract_fips string, coc_number string, year int, tract_pop double")
    links = spark.createDataFrame([("0100100000", 2014, "z1", 0.5), ("0100100000", 2014, "z2", 0.5)],
                                  "tract_fips string, year int, zip string, res_ratio double")
    rents = spark.createDataFrame([("z1", 2014, 900.0)], "zip string, year int, annual_mean_rent double")
    jobs = spark.createDataFrame([("02001", 2014, 0.0), ("01001", 2014, None)], "county_fips string, year int, value double")
    found = rows_by(coverage.region_source_coverage(
        crosswalk, coverage.rent_index_cover(links, rents), {"jobs": jobs}), "coc_number", "source")
    assert {k: r.covered_share for k, r in found.items()} == {
        ("A", "rent_index"): 0.375, ("A", "jobs"): 0.25, ("E", "rent_index"): None, ("E", "jobs"): None}


def regression(spark, rows, terms=("a", "b")):
    names = ", ".join(f"{c} double" for c in (*terms, "y"))
    return factors.year_effects_regression(spark.createDataFrame(rows, f"year int, {names}"), "y", terms).collect()


def test_regression_equals_dummy_variables(spark):
    rng = np.random.default_rng(4)
    years, a, b = rng.integers(2011, 2014, 40), rng.normal(900, 50, 40), rng.random(40)
    y = 0.01 * a - 3 * b + years + rng.normal(0, 1, 40)
    rows = [(int(t), float(p), float(q), float(r)) for t, p, q, r in zip(years, a, b, y)]
    design = np.column_stack([a, b, *[(years == t).astype(float) for t in (2011, 2012, 2013)]])
    beta, rss, _, _ = np.linalg.lstsq(design, y, rcond=None)
    errors = np.sqrt(rss[0] / 35 * np.diag(np.linalg.inv(design.T @ design)))
    for i, row in enumerate(regression(spark, [*rows, (2012, None, 1.0, 1.0)])):
        assert row.n_rows == 40
        assert row.coefficient == pytest.approx(beta[i], rel=1e-7)
        assert row.std_error == pytest.approx(errors[i], rel=1e-7)


def test_regression_without_a_single_answer(spark):
    same = [(2011 + i % 2, float(i), 2.0 * i + i % 2, float(i * i)) for i in range(9)]
    assert [(r.coefficient, r.std_error, r.n_rows) for r in regression(spark, same)] == [(None, None, 9)] * 2
    exact = [(2011, 0.0, 0.0, 1.0), (2011, 1.0, 0.0, 3.0), (2011, 0.0, 1.0, 6.0)]
    found = regression(spark, exact)
    assert [round(r.coefficient, 9) for r in found] == [2.0, 5.0] and {r.std_error for r in found} == {None}
    assert regression(spark, [(2011, None, 1.0, 1.0)])[0].coefficient is None


def test_refresh_rewrites_changed_years_only(spark, tmp_path):
    store, schema = str(tmp_path / "store"), "coc_number string, x double, year int"
    old = [("A", 1.0, 2011), ("B", None, 2011), ("A", 2.0, 2012), (None, 3.0, None), ("A", 4.0, 2013), ("A", 5.0, 2014)]
    new = [("A", 1.0 + 1e-12, 2011), ("B", None, 2011), ("A", 2.5, 2012), ("C", 1.0, 2012), (None, 3.0, None),
           ("A", 4.0, 2013), ("A", 4.0, 2013)]
    refresh.store_panel(spark.createDataFrame(old, schema), store)
    panel = spark.createDataFrame(new, schema)
    report = rows_by(refresh.refresh_panel(panel, store), "year")
    assert {k[0]: tuple(r)[1:] for k, r in report.items()} == {
        2011: (2, 0, False), 2012: (2, 2, True), 2013: (2, 0, True), None: (1, 0, False)}
    stored = refresh.stored_panel(spark, store, panel.schema)
    assert sorted(map(str, stored.collect())) == sorted(map(str, panel.replace(1.0 + 1e-12, 1.0).collect()))
    assert not any(r.rewritten for r in refresh.refresh_panel(panel, store).collect())


def test_known_values_count_only_complete_cases(spark):
    cases = spark.createDataFrame([(1.0, 1.004), (1.0, 1.1), (None, 1.0), (2.0, None)], "actual double, known double")
    assert tuple(known_values.compare_known(cases, "rate", 0.006).first()) == ("known_value", "rate", 2, 1, False)
    assert tuple(known_values.compare_known(cases.limit(0), "rate").first()) == ("known_value", "rate", 0, 0, False)


def test_longitudes_come_back_within_half_a_turn(spark):
    places = [(144.8, 13.4), (-179.5, 51.9), (179.6, 51.4), (-100.0, 45.0), (144.8 - 360, 13.4)]
    rows = [("GU-500", "made up", 2019, [[[{"x": x, "y": y} for x, y in places]]]), ("X", None, 2019, None)]
    degrees = spark.createDataFrame(rows, "coc_number string, coc_name string, year int, "
                                          "geometry array<array<array<struct<x:double,y:double>>>>")
    back = rows_by(reproject_boundaries(project_boundaries(degrees)), "coc_number")
    assert back[("X",)].geometry is None
    for point, (x, y) in zip(back[("GU-500",)].geometry[0][0], places):
        assert math.isclose(point.x, x if x >= -180 else x + 360, abs_tol=1e-7)
        assert math.isclose(point.y, y, abs_tol=1e-7)
