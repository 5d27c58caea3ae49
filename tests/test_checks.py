"""The validation jobs: one row per check and column, consistent pass flags."""

from __future__ import annotations

import pytest

from areal.plans import jobs

EXPECTED_ROWS = {
    "check_tract_crosswalk": 22,
    "check_county_crosswalk": 21,
    "check_region_indicators": 34,
    "check_fair_rent_and_income": 23,
    "check_rent_index": 15,
}


@pytest.mark.parametrize("name", sorted(EXPECTED_ROWS))
def test_check_job_shape(spark, data_root, name):
    rows = getattr(jobs, name)(spark, str(data_root / "sf0.01")).collect()
    keys = [(r["check"], r["column"]) for r in rows]
    assert len(keys) == len(set(keys)) == EXPECTED_ROWS[name]
    for r in rows:
        assert 0 <= r["rows_failed"] <= max(r["rows_checked"], r["rows_failed"])
        assert r["passed"] == (r["rows_checked"] > 0 and r["rows_failed"] == 0)


def test_region_checks_fail_on_the_null_rows(spark, data_root):
    root = str(data_root / "odd")
    pops = jobs.region_populations(spark, root).toPandas()
    rows = {(r["check"], r["column"]): r for r in jobs.check_region_indicators(spark, root).collect()}
    r = rows[("region_populations:not_null", "coc_pop")]
    assert r["rows_checked"] == len(pops) and r["rows_failed"] == int(pops.coc_pop.isna().sum())
    rate = pops.coc_poverty_rate
    outside = int((rate.isna() | (rate < 0) | (rate > 1)).sum())
    assert rows[("region_populations:between", "coc_poverty_rate")]["rows_failed"] == outside
