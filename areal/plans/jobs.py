"""Named jobs: each reads a folder of input tables and returns one DataFrame.

Every job takes ``(spark, root)``, where ``root`` holds the raw tables described in
the README, and composes sources and operators. The assignment of tracts to regions
and the two crosswalks are written once per application (see ``materialize``) and
shared by every job that needs them.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areal.functions.tables import literal_table
from areal.operators import as_of, boundary_changes, breaks, catalog, checks, clusters, coverage
from areal.operators import factors, gaps, known_values, maps, margins, nearest, neighbours, overlap
from areal.operators import panel, peers, profile, rollup, spatial, trends
from areal.operators import crosswalk as xw
from areal.operators import indicators as ind
from areal.plans.materialize import shared_table, table_location, write_table
from areal.session import ensure_checkpoint_dir
from areal.sources import boundaries as bnd
from areal.sources import counts as pit
from areal.sources import fair_rent as fmr
from areal.sources import labour
from areal.sources import rent_index as rent
from areal.sources import survey
from areal.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Boundaries and spatial ------------------------------------------------------

def scan_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Boundary features of all years, stale copies skipped, tagged with their year."""
    return bnd.scan_boundaries(_t(spark, root, "coc_boundaries"))


def boundary_input_files(spark: SparkSession, root: str) -> DataFrame:
    """Boundary input files with the year each belongs to."""
    return bnd.boundary_input_files(_t(spark, root, "coc_boundaries"))


def region_list(spark: SparkSession, root: str) -> DataFrame:
    """Code, name and year of every boundary feature."""
    return bnd.region_list(scan_boundaries(spark, root))


def tract_points(spark: SparkSession, root: str) -> DataFrame:
    """One interior point per tract polygon."""
    return spatial.tract_points(_t(spark, root, "tract_shapes"))


def point_in_polygon_join(spark: SparkSession, root: str) -> DataFrame:
    """Regions containing each tract point, per boundary year."""
    def build() -> DataFrame:
        ensure_checkpoint_dir(spark)
        points = shared_table(spark, root, "tract_points", lambda: tract_points(spark, root))
        return spatial.point_in_polygon_join(points, scan_boundaries(spark, root))
    return shared_table(spark, root, "tract_regions", build)


def tract_region_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Area that each tract shares with each region, per boundary year."""
    return overlap.tract_region_overlap(_t(spark, root, "tract_shapes"), scan_boundaries(spark, root))


def region_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Regions that touch or overlap in each boundary year, with the length of their common border."""
    ensure_checkpoint_dir(spark)
    return shared_table(spark, root, "region_neighbours",
                        lambda: neighbours.region_neighbours(scan_boundaries(spark, root)))


def nearest_region(spark: SparkSession, root: str) -> DataFrame:
    """The closest region, and how far it is, for every tract outside all regions of a year."""
    points = shared_table(spark, root, "tract_points", lambda: tract_points(spark, root))
    outside = point_in_polygon_join(spark, root).filter(F.col("coc_number").isNull())
    return nearest.nearest_region(outside.select("tract_fips", "year").join(points.hint("merge"), "tract_fips"),
                                  scan_boundaries(spark, root))


def reproject_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Boundaries in longitude and latitude degrees."""
    return spatial.reproject_boundaries(scan_boundaries(spark, root))


def move_regions(spark: SparkSession, root: str) -> DataFrame:
    """Boundaries with Alaska's regions moved for a compact national display."""
    return spatial.move_regions(scan_boundaries(spark, root))


def map_extent(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box and centre of each year's boundary layer."""
    return spatial.map_extent(scan_boundaries(spark, root))


def simplify_boundaries(spark: SparkSession, root: str, keep: float = maps.DEFAULT_SMOOTH
                        ) -> DataFrame:
    """Boundaries with a fraction of each year's vertices kept, shared borders aligned."""
    return maps.simplify_boundaries(scan_boundaries(spark, root), keep)


def display_map(spark: SparkSession, root: str) -> DataFrame:
    """National display layer, written once per application and read back."""
    ensure_checkpoint_dir(spark)
    return shared_table(spark, root, "display_map",
                        lambda: maps.display_map(scan_boundaries(spark, root)))


def write_display_maps(spark: SparkSession, root: str, out_path: str | None = None
                       ) -> DataFrame:
    """Every year's display geometry stored partitioned by year; returns what was stored."""
    out_path = out_path or f"{table_location(spark, root, 'display_maps')}-{uuid4().hex}"
    maps.write_display_maps(display_map(spark, root), out_path)
    return spark.read.parquet(out_path).select("coc_number", "coc_name", "year", "geometry")


def choropleth_table(spark: SparkSession, root: str, year: int | None = None,
                     measure: str = "homeless_per_1000_total_pop") -> DataFrame:
    """One year of the display map with a panel measure scaled for colouring.

    Without a year, the latest year of the panel is mapped.
    """
    panel_df = combined_panel(spark, root)
    if year is None:
        year = panel_df.agg(F.max("year")).first()[0]
    return maps.choropleth_table(display_map(spark, root), panel_df, year, measure)


# Survey tables ---------------------------------------------------------------

def tract_survey(spark: SparkSession, root: str) -> DataFrame:
    """Every tract code the panel uses, one scan of the extracts, written once."""
    return shared_table(spark, root, "tract_survey",
                        lambda: survey.tract_table(_t(spark, root, "acs_estimates")))


def county_survey(spark: SparkSession, root: str) -> DataFrame:
    """Every county code the panel uses, one scan of the extracts, written once."""
    return shared_table(spark, root, "county_survey",
                        lambda: survey.county_table(_t(spark, root, "acs_estimates")))


# Crosswalks ------------------------------------------------------------------

def build_tract_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Tract-to-region crosswalk, written as a table and read back."""
    def build() -> DataFrame:
        pops = xw.tract_populations(tract_survey(spark, root))
        return xw.tract_crosswalk(pops, point_in_polygon_join(spark, root))
    return shared_table(spark, root, "tract_crosswalk", build)


def build_county_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """County-to-region crosswalk, written as a table and read back."""
    return shared_table(spark, root, "county_crosswalk",
                        lambda: xw.county_crosswalk(build_tract_crosswalk(spark, root)))


def region_populations(spark: SparkSession, root: str) -> DataFrame:
    """Total and poverty population and poverty rate per region and year."""
    return xw.region_populations(build_tract_crosswalk(spark, root))


def check_double_assigned_tracts(spark: SparkSession, root: str) -> DataFrame:
    """Tract-years whose point lies in two or more regions."""
    return xw.double_assigned_tracts(build_tract_crosswalk(spark, root))


def double_count_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per county and year, population counted twice through overlapping regions."""
    return xw.double_count_impact(build_tract_crosswalk(spark, root))


# Counts -----------------------------------------------------------------------

def year_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Year sheets of the count workbook in string order."""
    return pit.year_sheets(_t(spark, root, "pit_cells"))


def pit_counts_long(spark: SparkSession, root: str) -> DataFrame:
    """Long homelessness counts, written as a table and read back."""
    return shared_table(spark, root, "pit_counts_long",
                        lambda: pit.pit_counts_long(_t(spark, root, "pit_cells")))


def state_count_trends(spark: SparkSession, root: str) -> DataFrame:
    """Homeless counts per state and nation, with changes among regions counted in both years."""
    return trends.state_count_trends(pit_counts_long(spark, root))


def pit_counts_wide(spark: SparkSession, root: str) -> DataFrame:
    """Homelessness counts with one row per region and year and a column per category."""
    return trends.counts_wide(pit_counts_long(spark, root))


def region_categories(spark: SparkSession, root: str) -> DataFrame:
    """Region codes with their category, without territories."""
    return pit.region_categories(_t(spark, root, "pit_cells"))


def overall_counts(spark: SparkSession, root: str) -> DataFrame:
    """Overall homeless count per region code and year."""
    return pit.overall_counts(pit_counts_long(spark, root))


def count_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Years in which a region's homeless count moves to a new level."""
    return breaks.count_breaks(overall_counts(spark, root))


def region_homeless_rates(spark: SparkSession, root: str) -> DataFrame:
    """Homelessness rates per region and year; the flagship job."""
    return ind.region_homeless_rates(region_populations(spark, root),
                                     overall_counts(spark, root))


# Survey measures ----------------------------------------------------------------

def ingest_survey_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Typed survey extracts, written partitioned by year; bad ids quarantined.

    One read and one write: the table's ``quarantined=true`` partitions hold the bad rows
    with their reason, the others the rows returned.
    """
    rows = survey.ingest_survey_extracts(_t(spark, root, "acs_estimates"))
    written = write_table(spark, rows, root, "survey_extracts", partition_by=["quarantined", "year"])
    return written.filter(~F.col("quarantined")).select(
        "geoid", "name", "variable", "estimate", "moe", "year", "geography")


def state_codes(spark: SparkSession, root: str) -> DataFrame:
    """State codes present in the survey extracts, territories excluded."""
    return survey.state_codes(_t(spark, root, "acs_estimates"))


def county_renter_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of households renting per county and year."""
    return survey.county_renter_share(county_survey(spark, root))


def county_renter_households(spark: SparkSession, root: str) -> DataFrame:
    """Renter households per county and year."""
    return survey.county_renter_households(county_survey(spark, root))


def region_renter_share(spark: SparkSession, root: str) -> DataFrame:
    """County renter share averaged per region by population share."""
    return ind.region_renter_share(build_county_crosswalk(spark, root),
                                   county_renter_share(spark, root))


def tract_rent_burden(spark: SparkSession, root: str) -> DataFrame:
    """Rent-burden counts and median burden per national tract and year."""
    return ind.tract_rent_burden(tract_survey(spark, root))


def region_rent_burden(spark: SparkSession, root: str) -> DataFrame:
    """Shares of renters over 30% and 50% burden and mean median burden per region."""
    return ind.region_rent_burden(build_tract_crosswalk(spark, root),
                                  tract_rent_burden(spark, root))


def survey_wide(spark: SparkSession, root: str) -> DataFrame:
    """Housing-unit variables per national tract and year."""
    return ind.survey_wide(tract_survey(spark, root))


def region_vacancy(spark: SparkSession, root: str) -> DataFrame:
    """Gross and rental vacancy rates per region and year."""
    return ind.region_vacancy(build_tract_crosswalk(spark, root), survey_wide(spark, root))


def tract_program_use(spark: SparkSession, root: str) -> DataFrame:
    """Public programme use counts per national tract and year."""
    return ind.tract_program_use(tract_survey(spark, root))


def region_program_use(spark: SparkSession, root: str) -> DataFrame:
    """Pooled programme-use shares per region and year."""
    return ind.region_program_use(build_tract_crosswalk(spark, root),
                                  tract_program_use(spark, root))


def region_income(spark: SparkSession, root: str) -> DataFrame:
    """County incomes averaged per region by population share, rounded."""
    return ind.region_income(build_county_crosswalk(spark, root),
                             survey.county_income(county_survey(spark, root)))


# Fair market rents ----------------------------------------------------------------

def fair_rent_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Normalised fair rent table, written as a table and read back."""
    return shared_table(spark, root, "fair_rent",
                        lambda: fmr.fair_rent_normalize(_t(spark, root, "fmr_cells")))


def split_county_states(spark: SparkSession, root: str) -> DataFrame:
    """States whose counties are split into several rent areas."""
    return fmr.split_county_states(fair_rent_normalize(spark, root))


def subdivision_households(spark: SparkSession, root: str) -> DataFrame:
    """Renter households per county subdivision in states that split counties."""
    return survey.subdivision_households(_t(spark, root, "acs_estimates"),
                                         split_county_states(spark, root))


def split_county_fair_rent(spark: SparkSession, root: str) -> DataFrame:
    """Rents of split counties averaged by renter households."""
    return fmr.split_county_fair_rent(fair_rent_normalize(spark, root),
                                      subdivision_households(spark, root))


def region_fair_rent(spark: SparkSession, root: str) -> DataFrame:
    """Mean fair rents per region and year and the share lacking a rent."""
    rents = fmr.county_fair_rent(fair_rent_normalize(spark, root),
                                 split_county_fair_rent(spark, root))
    return ind.region_fair_rent(build_county_crosswalk(spark, root), rents)


# Rent index -------------------------------------------------------------------------

def zip_annual_rent(spark: SparkSession, root: str) -> DataFrame:
    """Annual mean rent index per ZIP."""
    return rent.zip_annual_rent(_t(spark, root, "zip_rent_index"))


def tract_zip_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Typed tract-to-ZIP residential ratios per year."""
    return rent.tract_zip_crosswalk(_t(spark, root, "tract_zip_links"))


def tract_rent_index(spark: SparkSession, root: str) -> DataFrame:
    """ZIP rent index carried to tracts."""
    return ind.tract_rent_index(tract_zip_crosswalk(spark, root), zip_annual_rent(spark, root))


def region_rent_index(spark: SparkSession, root: str) -> DataFrame:
    """Tract rent index carried to regions."""
    return ind.region_rent_index(build_tract_crosswalk(spark, root),
                                 tract_rent_index(spark, root))


# Labour and evictions ------------------------------------------------------------------

def rent_index_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Rent index per region for every year with rents, on the latest links and boundaries by then."""
    return as_of.rent_index_as_of(build_tract_crosswalk(spark, root), tract_zip_crosswalk(spark, root),
                                  zip_annual_rent(spark, root))


def ingest_labour_series(spark: SparkSession, root: str) -> DataFrame:
    """County unemployment-rate lines from 2010 on."""
    return labour.ingest_labour_series(_t(spark, root, "laus_county"))


def county_unemployment(spark: SparkSession, root: str) -> DataFrame:
    """January unemployment rate per county and year."""
    return labour.county_unemployment(ingest_labour_series(spark, root))


def region_unemployment(spark: SparkSession, root: str) -> DataFrame:
    """County unemployment averaged per region, with the share lacking a rate."""
    return ind.region_unemployment(build_county_crosswalk(spark, root),
                                   county_unemployment(spark, root))


def scan_evictions(spark: SparkSession, root: str) -> DataFrame:
    """Eviction counts per county and year."""
    return labour.scan_evictions(_t(spark, root, "eviction_counties"))


def region_evictions(spark: SparkSession, root: str) -> DataFrame:
    """Evictions allocated to regions, with rates over covered renter households."""
    return ind.region_evictions(build_county_crosswalk(spark, root), scan_evictions(spark, root))


# Panel ------------------------------------------------------------------------------

def panel_with_labour(spark: SparkSession, root: str, labour_lines: DataFrame) -> DataFrame:
    """The labelled 41-column region-by-year panel, with unemployment from ``labour_lines``.

    The indicators that do not depend on these lines are written once and read back.
    """
    unemployment = labour.county_unemployment(labour.ingest_labour_series(labour_lines))
    indicators = [
        shared_table(spark, root, "tract_region_measures", lambda: ind.tract_region_measures(
            build_tract_crosswalk(spark, root), tract_survey(spark, root), tract_rent_index(spark, root))),
        ind.county_region_measures(build_county_crosswalk(spark, root),
                                   county_survey(spark, root), unemployment,
                                   scan_evictions(spark, root)),
        shared_table(spark, root, "region_fair_rent", lambda: region_fair_rent(spark, root)),
    ]
    return panel.combined_panel(region_list(spark, root), region_categories(spark, root),
                                region_homeless_rates(spark, root), indicators)


def combined_panel(spark: SparkSession, root: str) -> DataFrame:
    """The labelled 41-column region-by-year panel, written once and read back."""
    return shared_table(spark, root, "combined_panel", lambda: panel_with_labour(
        spark, root, _t(spark, root, "laus_county")))


def homelessness_factors(spark: SparkSession, root: str) -> DataFrame:
    """How rents, vacancy, unemployment and poverty go with homelessness, net of year effects."""
    return factors.year_effects_regression(combined_panel(spark, root))


def fill_panel_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of the panel, missing ones estimated, with the typical error per measure."""
    return gaps.fill_panel_gaps(combined_panel(spark, root))


def region_peers(spark: SparkSession, root: str) -> DataFrame:
    """The five regions most alike in housing and economic conditions, per region and year."""
    return peers.region_peers(combined_panel(spark, root))


def write_panel(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the panel as CSV and labelled Parquet; one row per format and path."""
    out_root = out_root or table_location(spark, root, "panel_output")
    written = panel.write_panel(combined_panel(spark, root), out_root)
    return literal_table(spark, written, "format string, path string")


def variable_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Label, source, original geography, job and present count of each panel column."""
    return catalog.variable_catalog(combined_panel(spark, root))


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Formatted exact summary statistics of every panel measure."""
    return profile.summary_stats(combined_panel(spark, root))


def approx_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of every panel measure with approximate percentiles."""
    return profile.approx_summary_stats(combined_panel(spark, root))


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    """Shape and completeness overview of the panel."""
    return profile.dataset_overview(combined_panel(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete correlations between the panel's numeric measures."""
    return profile.correlation_matrix(combined_panel(spark, root))


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each measure with homeless people per 1,000 residents."""
    return profile.target_correlations(combined_panel(spark, root))


def correlation_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One triangle of the correlation matrix as non-null pairs."""
    return profile.correlation_pairs(combined_panel(spark, root))


def target_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each measure beside the homelessness rate, long form."""
    return profile.target_pairs(combined_panel(spark, root))


def histograms(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-bin histograms of each numeric panel column but year."""
    return profile.histograms(combined_panel(spark, root))


def category_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Counts and percentages of each region category and year."""
    return profile.category_frequencies(combined_panel(spark, root))


def variable_pair(spark: SparkSession, root: str, x: str = "avg_fmr2",
                  y: str = "homeless_per_1000_total_pop") -> DataFrame:
    """Two chosen panel measures per region and year with a caption."""
    return profile.variable_pair(combined_panel(spark, root), x, y)


# Data-quality checks ----------------------------------------------------------------

def check_tract_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Null pattern, unique key, share range and shares adding to 1 per region."""
    table = build_tract_crosswalk(spark, root)
    assigned = F.col("coc_number").isNotNull()
    pct = ("pct_coc_pop_from_tract", "pct_coc_renting_hh_from_tract")
    return checks.run_checks(table, [
        checks.not_null(*xw.TRACT_CROSSWALK_COLUMNS, where=assigned),
        checks.is_null("coc_pop", "coc_poverty_pop", "coc_renting_hh", *pct, where=~assigned),
        checks.distinct("tract_fips", "coc_number", "year"),
        checks.between(*pct, lo=0, hi=1, na_pass=True),
        checks.sums_to_1(*pct, by=["coc_number", "year"], where=assigned),
    ])


def check_county_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """No nulls, unique key, share range and region shares adding to 1."""
    table = build_county_crosswalk(spark, root)
    pct = ("pct_coc_pop_from_county", "pct_coc_renting_hh_from_county",
           "pct_county_pop_in_coc", "pct_county_renting_hh_in_coc")
    return checks.run_checks(table, [
        checks.not_null(*xw.COUNTY_CROSSWALK_COLUMNS),
        checks.distinct("county_fips", "coc_number", "year"),
        checks.between(*pct, lo=0, hi=1, na_pass=True),
        checks.sums_to_1(*pct[:2], by=["coc_number", "year"]),
    ])


def _region_checks(name: str, table: DataFrame, rates: tuple[str, ...] = (),
                   extra: list | None = None) -> DataFrame:
    specs = [checks.not_null(*table.columns), checks.distinct("coc_number", "year")]
    if rates:
        specs.append(checks.between(*rates, lo=0, hi=1))
    specs.extend(extra or [])
    return checks.run_checks(table, specs, name)


def check_region_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Unique region-years, no nulls and rates within 0 and 1 for five roll-ups."""
    parts = [
        _region_checks("region_populations", region_populations(spark, root),
                       ("coc_poverty_rate",)),
        _region_checks("region_renter_share", region_renter_share(spark, root),
                       ("avg_renter_share",)),
        _region_checks("region_rent_burden", region_rent_burden(spark, root),
                       ("share_rent_over_30_pct_inc", "share_rent_over_50_pct_inc",
                        "median_rent_burden")),
        _region_checks("region_vacancy", region_vacancy(spark, root),
                       ("gross_vacancy_rate", "rental_vacancy_rate")),
        _region_checks("region_unemployment", region_unemployment(spark, root),
                       ("coc_unemployment_rate",)),
    ]
    return reduce(DataFrame.unionByName, parts)


def check_fair_rent_and_income(spark: SparkSession, root: str) -> DataFrame:
    """Fair rents within 100 to 10,000, incomes not negative, unique, no nulls."""
    rents = region_fair_rent(spark, root)
    income = region_income(spark, root)
    fmr_cols = tuple(f"avg_fmr{n}" for n in fmr.BEDROOMS)
    return _region_checks("region_fair_rent", rents, extra=[
        checks.between(*fmr_cols, lo=100, hi=10000, na_pass=True)]).unionByName(
        _region_checks("region_income", income, extra=[
            checks.between("household_income", "family_income", "individual_earnings",
                           lo=0, hi=float("inf"))]))


def check_rent_index(spark: SparkSession, root: str) -> DataFrame:
    """Annual rents, ZIP ratios and carried missing shares of the rent index chain."""
    annual = zip_annual_rent(spark, root)
    links = tract_zip_crosswalk(spark, root)
    parts = [
        checks.run_checks(annual, [
            checks.not_null(*annual.columns),
            checks.between("year", lo=2014, hi=2021),
            checks.between("annual_mean_rent", lo=0, hi=float("inf"), lo_exclusive=True),
        ], "zip_annual_rent"),
        checks.run_checks(links, [
            checks.not_null(*links.columns),
            checks.between("year", lo=2014, hi=2019),
            checks.between("res_ratio", lo=0, hi=1),
        ], "tract_zip_crosswalk"),
        checks.run_checks(tract_rent_index(spark, root), [
            checks.not_null("tract_share_na_rent"),
            checks.between("tract_share_na_rent", lo=0, hi=1.00001),
        ], "tract_rent_index"),
        checks.run_checks(region_rent_index(spark, root), [
            checks.not_null("coc_share_na_rent_zillow"),
            checks.between("coc_share_na_rent_zillow", lo=0, hi=1.00001),
        ], "region_rent_index"),
    ]
    return reduce(DataFrame.unionByName, parts)


# Choice of measures and periods ---------------------------------------------------------

def survey_variables(spark: SparkSession, root: str, geography: str = "county",
                     years: list[int] | None = None,
                     variables: dict[str, str] | None = None) -> DataFrame:
    """Named survey variables of one geography as a wide table, one row per area and year."""
    return rollup.survey_variables(_t(spark, root, "acs_estimates"), geography,
                                   variables or rollup.HOUSEHOLDS_AND_INCOMES, years)


def region_unemployment_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Unemployment per region and year for every month and the annual mean (``M13``)."""
    return rollup.region_unemployment_by_period(
        build_county_crosswalk(spark, root), ingest_labour_series(spark, root))


def region_survey_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Every tract and county survey variable rolled up to regions."""
    values = _t(spark, root, "acs_estimates")
    tracts = build_tract_crosswalk(spark, root).filter(F.col("coc_number").isNotNull())
    by_tract = rollup.roll_up(
        tracts, rollup.survey_measures(values, "tract"), "tract_fips",
        F.col("pct_coc_pop_from_tract"), F.lit(1.0))
    by_county = rollup.roll_up(
        build_county_crosswalk(spark, root), rollup.survey_measures(values, "county"),
        "county_fips", F.col("pct_coc_pop_from_county"), F.col("pct_county_pop_in_coc"))
    return (by_tract.select(F.lit("tract").alias("geography"), "*")
            .unionByName(by_county.select(F.lit("county").alias("geography"), "*")))


def estimate_errors(spark: SparkSession, root: str) -> DataFrame:
    """Survey-based region rates and incomes, each with its own margin of error."""
    acs, keys = _t(spark, root, "acs_estimates"), ["coc_number", "year"]
    rates = region_populations(spark, root).join(region_rent_burden(spark, root), keys, "full")
    rates = rates.join(region_vacancy(spark, root), keys, "full").join(region_program_use(spark, root), keys, "full")
    by_tract = margins.rate_margins(
        build_tract_crosswalk(spark, root), tract_survey(spark, root),
        margins.margin_table(acs, "tract", survey.TRACT_CODES), rates)
    by_county = margins.mean_margins(
        build_county_crosswalk(spark, root), county_survey(spark, root),
        margins.margin_table(acs, "county", survey.COUNTY_CODES), region_income(spark, root))
    return by_tract.unionByName(by_county)


# Boundaries over time and coverage ------------------------------------------------------

def region_boundary_changes(spark: SparkSession, root: str) -> DataFrame:
    """Tracts and people that passed between regions from each boundary year to the next."""
    total = F.col("variable") == xw.TRACT_POPULATION_VARIABLES["tract_pop"]
    people = rollup.survey_measures(_t(spark, root, "acs_estimates").filter(total), "tract")
    return boundary_changes.region_boundary_changes(point_in_polygon_join(spark, root), people)


def harmonized_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every year's counts and rates restated on the latest region boundaries, written once."""
    def build() -> DataFrame:
        year = region_list(spark, root).agg(F.max("year")).first()[0]
        latest = point_in_polygon_join(spark, root).filter(
            (F.col("year") == year) & F.col("coc_number").isNotNull())
        return boundary_changes.harmonized_counts(build_tract_crosswalk(spark, root), latest,
                                                  pit_counts_long(spark, root))
    return shared_table(spark, root, "harmonized_counts", build)


def homelessness_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Adjacent regions with unusually high or low homelessness, on the latest boundaries."""
    latest = region_list(spark, root).agg(F.max("year")).first()[0]
    rates = harmonized_counts(spark, root).filter(F.col("category") == pit.OVERALL_CATEGORY)
    return clusters.homelessness_clusters(
        rates, region_neighbours(spark, root).filter(F.col("year") == latest))


def region_source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each region's people that every source covers."""
    rents = fmr.county_fair_rent(fair_rent_normalize(spark, root),
                                 split_county_fair_rent(spark, root))
    income = survey_variables(spark, root, variables={"value": "S1901_C01_012"})
    county_sources = {
        "fair_rent": rents.select(F.col("fips5").alias("county_fips"), "year",
                                  F.col("fmr0").alias("value")),
        "unemployment": county_unemployment(spark, root).withColumnRenamed(
            "unemployment_rate", "value"),
        "evictions": scan_evictions(spark, root).withColumnRenamed("evictions", "value"),
        "income": income.withColumnRenamed("fips", "county_fips"),
    }
    cover = coverage.rent_index_cover(tract_zip_crosswalk(spark, root),
                                      zip_annual_rent(spark, root))
    return coverage.region_source_coverage(build_tract_crosswalk(spark, root), cover,
                                           county_sources)


def check_known_values(spark: SparkSession, root: str) -> DataFrame:
    """Published rates and totals against the counts that stand beside them."""
    return known_values.check_published_figures(
        *(_t(spark, root, name) for name in ("eviction_counties", "laus_county", "pit_cells")))
