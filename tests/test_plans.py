"""Physical plans: roll-ups stay in the JVM and the spatial join is an equi-join."""

from __future__ import annotations

import pytest

from areal.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow")
PRODUCT_NODES = ("BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("name", [
    "region_renter_share", "region_fair_rent", "region_rent_index", "region_rent_burden",
    "region_vacancy", "region_unemployment", "region_program_use", "region_evictions",
    "region_income", "region_homeless_rates", "combined_panel", "correlation_matrix",
    "histograms", "fair_rent_normalize", "pit_counts_long"])
def test_rollups_have_no_python_stage_or_product(spark, root, name):
    plan = _plan(getattr(jobs, name)(spark, root))
    assert not any(node in plan for node in PYTHON_NODES + PRODUCT_NODES), plan


def test_spatial_join_is_an_equi_join(spark, root):
    from areal.operators import spatial
    plan = _plan(spatial.point_in_polygon_join(jobs.tract_points(spark, root),
                                               jobs.scan_boundaries(spark, root)))
    assert not any(node in plan for node in PYTHON_NODES + PRODUCT_NODES), plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_survey_filters_reach_the_scan(spark, root):
    from areal.sources.survey import tract_table
    plan = _plan(tract_table(spark.read.parquet(f"{root}/acs_estimates.parquet")))
    assert "PushedFilters: [IsNotNull(geography), IsNotNull(geoid), EqualTo(geography,tract), In(variable" in plan
    assert "ReadSchema: struct<geoid:string,variable:string,estimate:double,year:int,geography:string>" in plan
    # One scan and one shuffle build every tract measure of the panel.
    assert plan.count("Scan parquet") == 1 and plan.count("Exchange hashpartitioning") == 1


def test_tracts_and_outlines_do_not_pass_through_the_driver(spark, root):
    from areal.operators import boundary_changes, crosswalk, indicators, neighbours, spatial
    features, points = jobs.scan_boundaries(spark, root), jobs.tract_points(spark, root)
    held, tracts = jobs.point_in_polygon_join(spark, root), jobs.tract_survey(spark, root)
    shares = jobs.build_tract_crosswalk(spark, root)
    plans = {
        "assignment": spatial.point_in_polygon_join(points, features),
        "crosswalk": crosswalk.tract_crosswalk(crosswalk.tract_populations(tracts), held),
        "burden": indicators.region_rent_burden(shares, indicators.tract_rent_burden(tracts)),
        "programmes": indicators.region_program_use(shares, indicators.tract_program_use(tracts)),
        "vacancy": indicators.region_vacancy(shares, indicators.survey_wide(tracts)),
        "outlines": neighbours.outlines(features),
    }
    assert {name for name, df in plans.items() if "Broadcast" in _plan(df)} == set()
    assert _plan(jobs.nearest_region(spark, root)).count("BroadcastHashJoin") <= 1
    restated = _plan(boundary_changes.harmonized_counts(shares, held, jobs.pit_counts_long(spark, root)))
    assert "SortMergeJoin [year" in restated


def test_moved_regions_do_not_simplify_the_map_again(spark, root):
    from areal.operators import maps
    from areal.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    plan = _plan(maps.display_map(jobs.scan_boundaries(spark, root)))
    assert "SortMergeJoin" not in plan and "Window" not in plan


def test_panels_read_stored_tract_measures(spark, root):
    lines = spark.read.parquet(f"{root}/laus_county.parquet")
    assert "tract_fips" not in _plan(jobs.panel_with_labour(spark, root, lines))


def test_clusters_read_stored_restated_counts(spark, root):
    assert "tract_fips" not in _plan(jobs.homelessness_clusters(spark, root))


def test_survey_ingest_moves_and_sorts_rows_once(spark, root):
    from areal.sources.survey import ingest_survey_extracts
    plan = _plan(ingest_survey_extracts(spark.read.parquet(f"{root}/acs_estimates.parquet")))
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1
