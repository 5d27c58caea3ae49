"""Panel assembly, output round trip and profiles."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from areal.operators import panel as panel_ops
from areal.operators import profile
from areal.plans import jobs


@pytest.fixture(scope="module")
def root(data_root):
    return str(data_root / "odd")


@pytest.fixture(scope="module")
def panel(spark, root):
    return jobs.combined_panel(spark, root)


def test_panel_has_labelled_columns_in_order(panel):
    assert tuple(panel.columns) == panel_ops.PANEL_COLUMNS
    assert all(f.metadata.get("label") for f in panel.schema.fields)


def test_union_merge_equals_join_chain(spark, root, panel):
    """The stacked indicators equal ten full outer joins on merged keys."""
    parts = [jobs.region_populations(spark, root), jobs.region_renter_share(spark, root),
             jobs.region_fair_rent(spark, root), jobs.region_rent_index(spark, root),
             jobs.region_rent_burden(spark, root), jobs.region_vacancy(spark, root),
             jobs.region_unemployment(spark, root), jobs.region_program_use(spark, root),
             jobs.region_evictions(spark, root), jobs.region_income(spark, root)]
    head = (jobs.region_list(spark, root)
            .join(jobs.region_categories(spark, root), "coc_number", "full")
            .join(jobs.region_homeless_rates(spark, root), ["coc_number", "year"], "full"))
    chained = head
    for part in parts:
        chained = chained.join(part, ["coc_number", "year"], "full")
    chained = chained.select(*panel_ops.PANEL_COLUMNS)

    def rows(df):
        return sorted((tuple(None if isinstance(v, float) and math.isnan(v) else
                             (round(v, 9) if isinstance(v, float) else v) for v in r)
                       for r in df.collect()), key=str)
    assert rows(panel) == rows(chained)


def test_write_panel_round_trip(spark, root, panel, tmp_path):
    out = jobs.write_panel(spark, root, str(tmp_path / "out"))
    paths = {r["format"]: r["path"] for r in out.collect()}
    back = spark.read.parquet(paths["parquet"])
    assert back.schema == panel.schema
    assert back.schema["coc_pop"].metadata["label"]
    csv = spark.read.option("header", True).option("nullValue", "NA").csv(paths["csv"])
    assert csv.columns == panel.columns and csv.count() == panel.count()
    # Writing again replaces the earlier output.
    jobs.write_panel(spark, root, str(tmp_path / "out"))
    assert spark.read.parquet(paths["parquet"]).count() == panel.count()


def test_overview_and_frequencies(panel):
    pdf = panel.toPandas()
    overview = dict((r["stat"], r["value"]) for r in profile.dataset_overview(panel).collect())
    assert overview["Rows"] == len(pdf) and overview["Columns"] == 41
    assert overview["Total missing values"] == int(pdf.isna().sum().sum())
    assert overview["Complete rows"] == int((~pdf.isna().any(axis=1)).sum())
    freq = profile.category_frequencies(panel).collect()
    years = {r["value"]: r["n"] for r in freq if r["variable"] == "year"}
    assert sum(years.values()) == len(pdf)


def test_correlations_match_pandas(panel):
    pdf = panel.toPandas()
    cols = profile.correlation_columns(panel)
    got = {(r["x"], r["y"]): r["r"] for r in profile.correlation_matrix(panel).collect()}
    assert len(got) == len(cols) ** 2
    for x in cols[:8]:
        for y in cols:
            if x == y:
                assert got[(x, y)] is None
                continue
            sub = pdf[[x, y]].dropna().astype(float)
            expected = None
            if len(sub) >= 2 and sub[x].std() > 0 and sub[y].std() > 0:
                expected = sub[x].corr(sub[y])
            if expected is None:
                assert got[(x, y)] is None
            else:
                assert math.isclose(got[(x, y)], expected, abs_tol=1e-9)
            assert got[(x, y)] == got[(y, x)]


def test_target_correlations_match_pandas(panel):
    pdf = panel.toPandas()
    got = {r["term"]: r for r in profile.target_correlations(panel).collect()}
    assert set(got) == {c for c in profile.correlation_columns(panel) if "homeless" not in c}
    for term, row in got.items():
        sub = pdf[[profile.TARGET, term]].dropna().astype(float)
        if len(sub) < 2 or not (sub.std() > 0).all():
            assert row["r"] is None and row["positive"] is None
            continue
        assert math.isclose(row["r"], sub[profile.TARGET].corr(sub[term]), abs_tol=1e-9)
        assert row["positive"] == (row["r"] >= 0) and abs(row["r_rounded"] - row["r"]) <= 0.005 + 1e-9
        assert row["label"]


def test_variable_pair_shows_both_values(spark):
    rows = [("AA-100", "Made-up place", 2015, 1234.6, 0.5), ("AA-200", None, 2016, None, 2.0)]
    table = spark.createDataFrame(rows, "coc_number string, coc_name string, year int, rent double, rate double")
    got = {r["coc_number"]: r for r in profile.variable_pair(table, "rent", "rate").collect()}
    assert (got["AA-100"]["x_value"], got["AA-100"]["y_value"]) == (1234.6, 0.5)
    assert got["AA-100"]["caption"] == "Made-up place (2015): rent = 1,235; rate = 0.50"
    assert got["AA-200"]["x_value"] is None
    assert got["AA-200"]["caption"] == "AA-200 (2016): rent = NA; rate = 2"


def test_histograms_cover_every_value(panel):
    pdf = panel.toPandas()
    hist = profile.histograms(panel).toPandas()
    for col in ("coc_pop", "avg_fmr2", "eviction_rate"):
        values = pdf[col].dropna()
        assert hist[hist.variable == col]["count"].sum() == len(values)


def test_approx_summary_ranks(panel):
    pdf = panel.toPandas()
    stats = {r["variable"]: r for r in profile.approx_summary_stats(panel).collect()}
    for col in ("coc_pop", "median_rent_burden"):
        values = sorted(pdf[col].dropna())
        k = len(values)
        r = stats[col]
        assert r["n"] == len(pdf) and math.isclose(r["mean"], sum(values) / k)
        rank = values.index(r["median"])
        assert abs(rank - 0.5 * (k - 1)) <= 0.01 * k + 1


def test_exact_summary_stats_match_pandas(panel):
    pdf = panel.toPandas()
    stats = {r["variable"]: r for r in profile.summary_stats(panel).collect()}

    def fmt(x):
        if x is None or pd.isna(x):
            return None
        return f"{x:,.2f}" if abs(x) <= 1 else f"{x:,.0f}"

    for col in ("coc_pop", "avg_fmr2", "coc_poverty_rate"):
        values = pdf[col].dropna().astype(float)
        row = stats[col]
        assert row["N"] == len(pdf)
        assert row["median"] == fmt(values.quantile(0.5))
        assert row["p90"] == fmt(values.quantile(0.9))
        assert row["min"] == fmt(values.min()) and row["max"] == fmt(values.max())


def test_one_pass_measures_equal_single_indicators(spark, root):
    """The panel's one-pass tract and county measures equal the single jobs."""
    from areal.operators import indicators as ind
    tract = ind.tract_region_measures(jobs.build_tract_crosswalk(spark, root),
                                      jobs.tract_survey(spark, root),
                                      jobs.tract_rent_index(spark, root))
    county = ind.county_region_measures(jobs.build_county_crosswalk(spark, root),
                                        jobs.county_survey(spark, root),
                                        jobs.county_unemployment(spark, root),
                                        jobs.scan_evictions(spark, root))
    singles = {
        tract: [jobs.region_populations, jobs.region_rent_burden, jobs.region_vacancy,
                jobs.region_program_use, jobs.region_rent_index],
        county: [jobs.region_renter_share, jobs.region_unemployment, jobs.region_evictions,
                 jobs.region_income],
    }

    def rows(df, columns):
        return sorted((tuple(None if isinstance(v, float) and math.isnan(v) else
                             (round(v, 9) if isinstance(v, float) else v) for v in r)
                       for r in df.select(*columns).collect()), key=str)

    for merged, single_jobs in singles.items():
        for job in single_jobs:
            single = job(spark, root)
            assert rows(merged, single.columns) == rows(single, single.columns), job.__name__


def test_written_csv_keeps_outer_spaces(spark, tmp_path):
    from areal.operators.panel import write_panel
    rows = [("AA-100", " made-up name  "), ("AA-200", None)]
    out = dict(write_panel(spark.createDataFrame(rows, "coc_number string, coc_name string"), str(tmp_path)))
    back = (spark.read.option("header", True).option("nullValue", "NA").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(out["csv"]))
    assert sorted(map(tuple, back.collect())) == rows
