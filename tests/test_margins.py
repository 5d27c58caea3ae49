"""Margins of error against the formula in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from areal.operators import margins
from areal.plans import jobs
from areal.sources import survey


@pytest.fixture(scope="module")
def values(spark, data_root):
    """Distinct estimates of the small tables by place, year and code, with their margins."""
    rows = spark.read.parquet(str(data_root / "odd" / "acs_estimates.parquet")).select("geoid", "year", "variable", "estimate", "moe").distinct().collect()
    return {(r.geoid, r.year, r.variable): (r.estimate, r.moe) for r in rows}


def test_margins_against_the_formula(spark, data_root, values):
    root = str(data_root / "odd")
    got = {(r.coc_number, r.year, r.measure): (r.estimate, r.margin) for r in jobs.estimate_errors(spark, root).collect()}
    tracts, counties = defaultdict(list), defaultdict(list)
    for r in jobs.build_tract_crosswalk(spark, root).filter("coc_number is not null").collect():
        tracts[r.coc_number, r.year].append(r.tract_fips)
    for r in jobs.build_county_crosswalk(spark, root).collect():
        counties[r.coc_number, r.year].append((r.county_fips, r.pct_coc_pop_from_county))
    assert len(got) == len(tracts) * len(margins.RATES) + len(counties) * len(survey.INCOME_VARIABLES)
    known = 0
    for (coc, year), held in tracts.items():
        for name, sides in margins.RATES.items():
            squares, totals, unknown = [0.0, 0.0], [0.0, 0.0], False
            for k, terms in enumerate(sides):
                for term in terms:
                    for tract in held:
                        parts = [values.get((tract, year, code), (None, None)) for code in term]
                        if all(v is not None for v, _ in parts):
                            unknown |= any(m is None for _, m in parts)
                            squares[k] += sum((m or 0) ** 2 for _, m in parts)
                            totals[k] += sum(v * sign for (v, _), sign in zip(parts, term.values()))
            estimate, margin = got[coc, year, name]
            if estimate is None or unknown:
                assert margin is None
                continue
            ratio = totals[0] / totals[1]
            inner = squares[0] - ratio**2 * squares[1]
            wanted = math.sqrt(inner if inner >= 0 else squares[0] + ratio**2 * squares[1]) / totals[1]
            assert (estimate, margin) == (pytest.approx(ratio), pytest.approx(wanted, rel=1e-6, abs=1e-9))
            known += 1
    assert known > 100
    for (coc, year), held in counties.items():
        for name, code in survey.INCOME_VARIABLES.items():
            parts = [(w, *values[c, year, code]) for c, w in held if values.get((c, year, code), (None,))[0] is not None]
            estimate, margin = got[coc, year, name]
            if estimate is None or any(m is None for _, _, m in parts):
                assert margin is None
            else:
                assert margin == pytest.approx(math.sqrt(sum((w * m) ** 2 for w, _, m in parts)) / sum(w for w, _, _ in parts))


def test_doubled_margins_double_the_result(spark, data_root):
    root = str(data_root / "odd")
    acs = spark.read.parquet(f"{root}/acs_estimates.parquet")
    run = lambda factor: margins.mean_margins(
        jobs.build_county_crosswalk(spark, root), jobs.county_survey(spark, root),
        margins.margin_table(acs.withColumn("moe", F.col("moe") * factor), "county", survey.COUNTY_CODES), jobs.region_income(spark, root))
    once, twice = ({(r.coc_number, r.year, r.measure): r.margin for r in run(k).collect()} for k in (1, 2))
    assert any(once.values()) and all(twice[k] == (None if v is None else pytest.approx(2 * v)) for k, v in once.items())
