"""Crosswalks and the flagship rates against a pandas re-computation."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from areal.plans import jobs

POP, POV, RENT = "B01003_001", "B17001_002", "B25003_003"


@pytest.fixture(scope="module")
def root(data_root):
    return str(data_root / "odd")


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def _expected_tract_crosswalk(root, assignments):
    acs = pd.read_parquet(f"{root}/acs_estimates.parquet")
    acs = acs[(acs.geography == "tract") & acs.variable.isin([POP, POV, RENT])]
    acs = acs[pd.to_numeric(acs.geoid.str[:2], errors="coerce") < 60]
    wide = (acs.drop_duplicates(["geoid", "variable", "year"])
            .pivot(index=["geoid", "year"], columns="variable", values="estimate")
            .reindex(columns=[POP, POV, RENT]).reset_index())
    wide.columns = ["tract_fips", "year", "tract_pop", "tract_poverty_pop", "tract_renting_hh"]
    rows = wide.merge(assignments, on=["tract_fips", "year"], how="left")
    out = []
    for (code, year), g in rows[rows.coc_number.notna()].groupby(["coc_number", "year"]):
        pop = None if g.tract_pop.isna().any() else g.tract_pop.sum()
        rent = None if g.tract_renting_hh.isna().any() else g.tract_renting_hh.sum()
        out.append((code, year, pop, g.tract_poverty_pop.sum(skipna=True), rent))
    totals = pd.DataFrame(out, columns=["coc_number", "year", "coc_pop", "coc_poverty_pop",
                                        "coc_renting_hh"])
    return rows, totals


def test_tract_crosswalk_matches_pandas(spark, root):
    assignments = jobs.point_in_polygon_join(spark, root).toPandas()
    rows, totals = _expected_tract_crosswalk(root, assignments)
    got = jobs.build_tract_crosswalk(spark, root).toPandas()
    assert len(got) == len(rows)
    merged = got.merge(totals, on=["coc_number", "year"], how="left", suffixes=("", "_x"))
    for _, r in merged.iterrows():
        if pd.isna(r.coc_number):
            assert pd.isna(r.coc_pop) and pd.isna(r.pct_coc_pop_from_tract)
            continue
        assert _close(r.coc_pop, r.coc_pop_x) and _close(r.coc_poverty_pop, r.coc_poverty_pop_x)
        assert _close(r.coc_renting_hh, r.coc_renting_hh_x)
        expected = None if pd.isna(r.coc_pop_x) or r.coc_pop_x == 0 else r.tract_pop / r.coc_pop_x
        assert _close(r.pct_coc_pop_from_tract, expected)


def test_county_crosswalk_matches_pandas(spark, root):
    tract = jobs.build_tract_crosswalk(spark, root).toPandas()
    tract["county_fips"] = tract.tract_fips.str[:5]

    def strict(s):
        return None if s.isna().any() else s.sum()

    pieces = (tract.groupby(["county_fips", "coc_number", "year"], dropna=False)
              .agg(county_pop_in_coc=("tract_pop", strict),
                   county_renting_hh_in_coc=("tract_renting_hh", strict),
                   coc_pop=("coc_pop", "max")).reset_index())
    county = (pieces.groupby(["county_fips", "year"])
              .agg(county_pop=("county_pop_in_coc", strict)).reset_index())
    expected = pieces[pieces.coc_number.notna()].merge(county, on=["county_fips", "year"])
    got = jobs.build_county_crosswalk(spark, root).toPandas()
    assert len(got) == len(expected)
    check = got.merge(expected, on=["county_fips", "coc_number", "year"], suffixes=("", "_x"))
    assert len(check) == len(got)
    for _, r in check.iterrows():
        assert _close(r.county_pop_in_coc, r.county_pop_in_coc_x)
        assert _close(r.county_pop, r.county_pop_x)
        share = None if pd.isna(r.coc_pop_x) or r.coc_pop_x == 0 else r.county_pop_in_coc_x / r.coc_pop_x
        assert _close(r.pct_coc_pop_from_county, share)


def test_region_rates_follow_populations(spark, root):
    pops = jobs.region_populations(spark, root).toPandas()
    counts = jobs.overall_counts(spark, root).toPandas()
    rates = jobs.region_homeless_rates(spark, root).toPandas()
    expected = pops.merge(counts, on=["coc_number", "year"], how="left")
    assert len(rates) == len(expected)
    for _, r in rates.merge(pops, on=["coc_number", "year"]).iterrows():
        if pd.notna(r.overall_homeless) and r.coc_pop:
            assert _close(r.homeless_per_1000_total_pop, r.overall_homeless / r.coc_pop * 1000)


def test_crosswalk_check_counts_match_pandas(spark, root):
    xw = jobs.build_tract_crosswalk(spark, root).toPandas()
    assigned = xw[xw.coc_number.notna()]
    rows = {(r["check"], r["column"]): r for r in jobs.check_tract_crosswalk(spark, root).collect()}
    assert len(rows) == 12 + 5 + 1 + 2 + 2
    for col in xw.columns:
        r = rows[("not_null", col)]
        assert r["rows_checked"] == len(assigned)
        assert r["rows_failed"] == int(assigned[col].isna().sum())
        assert r["passed"] == (len(assigned) > 0 and r["rows_failed"] == 0)
    r = rows[("distinct", "tract_fips,coc_number,year")]
    dup = xw.groupby(["tract_fips", "coc_number", "year"], dropna=False).size()
    assert r["rows_checked"] == len(xw) and r["rows_failed"] == int(dup[dup > 1].sum())
    sums = assigned.groupby(["coc_number", "year"])["pct_coc_pop_from_tract"].agg(
        lambda s: None if s.isna().any() else s.sum())
    bad = sum(1 for v in sums if v is None or pd.isna(v) or not 0.99999 <= v <= 1.00001)
    r = rows[("sums_to_1", "pct_coc_pop_from_tract")]
    assert r["rows_checked"] == len(sums) and r["rows_failed"] == bad


def test_county_crosswalk_checks_are_one_row_per_check(spark, root):
    rows = jobs.check_county_crosswalk(spark, root).collect()
    keys = [(r["check"], r["column"]) for r in rows]
    assert len(keys) == len(set(keys)) == 14 + 1 + 4 + 2
    for r in rows:
        assert r["passed"] == (r["rows_checked"] > 0 and r["rows_failed"] == 0)


def test_double_assigned_tracts(spark, root):
    xw = jobs.build_tract_crosswalk(spark, root).toPandas()
    assigned = xw[xw.coc_number.notna()]
    sizes = assigned.groupby(["tract_fips", "year"]).size()
    got = jobs.check_double_assigned_tracts(spark, root).collect()
    assert {(r["tract_fips"], r["year"]) for r in got} == set(sizes[sizes >= 2].index)
    for r in got:
        assert r["regions"] == sorted(r["regions"]) and r["n_regions"] == len(r["regions"])


def test_double_count_impact_matches_pandas(spark, root):
    xw = jobs.build_tract_crosswalk(spark, root).toPandas()
    assigned = xw[xw.coc_number.notna()]
    per_tract = assigned.groupby(["tract_fips", "year"]).agg(
        k=("coc_number", "size"), pop=("tract_pop", "max")).reset_index()
    per_tract["county_fips"] = per_tract.tract_fips.str[:5]
    per_tract["excess"] = (per_tract.k - 1) * per_tract["pop"]
    expected = {}
    for (county, year), g in per_tract.groupby(["county_fips", "year"]):
        if (g.k >= 2).any():
            expected[(county, year)] = (int((g.k >= 2).sum()), g.excess.sum(min_count=1))
    got = {(r["county_fips"], r["year"]): (r["double_assigned_tracts"], r["excess_pop"])
           for r in jobs.double_count_impact(spark, root).collect()}
    assert set(got) == set(expected)
    for key, (n, excess) in expected.items():
        assert got[key][0] == n and _close(got[key][1], None if pd.isna(excess) else float(excess))
