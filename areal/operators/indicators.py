"""Tract- and county-level measures and their roll-ups to regions.

Every roll-up keeps all crosswalk rows and left-joins the measure on area and year,
so an absent source row acts as a null value. Region-level roll-ups use only
assigned crosswalk rows and return one row per ``(coc_number, year)``. Each is one
``groupBy().agg()`` of the kernels in ``areal.functions.kernels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areal.functions.kernels import (allocate, carried_missing, missing_weight,
                                     ratio_of_sums, weighted_mean, zero_sum)
from areal.sources.fair_rent import BEDROOMS
from areal.sources.survey import (COUNTY_HOUSEHOLD_VARIABLES, HOUSING_UNIT_VARIABLES,
                                  INCOME_VARIABLES,
                                  MEDICAID_FIRST_YEAR, MEDICAID_VARIABLES,
                                  PROGRAM_USE_VARIABLES, RENT_BURDEN_VARIABLES,
                                  survey_view)

REGION_KEYS = ("coc_number", "year")


def _assigned(tract_xw: DataFrame) -> DataFrame:
    return tract_xw.filter(F.col("coc_number").isNotNull())


# Tract measures ---------------------------------------------------------------

def tract_rent_burden(tracts: DataFrame) -> DataFrame:
    """Rent-burden counts and median burden (as a fraction) per national tract-year.

    ``tracts`` is a tract survey table (``areal.sources.survey.tract_table``).
    """
    v = survey_view(tracts, RENT_BURDEN_VARIABLES, id_name="tract_fips")
    c = F.col
    return v.select(
        "tract_fips", "year",
        (c("count_30_35") + c("count_35_40") + c("count_40_50") + c("count_50_plus"))
        .alias("count_30_plus"),
        c("count_50_plus"),
        (c("total") - c("not_computed")).alias("total_computed"),
        (c("median_rent_burden") / 100).alias("median_rent_burden"))


def survey_wide(tracts: DataFrame) -> DataFrame:
    """Housing-unit counts per national tract-year in wide form, from a tract table."""
    return survey_view(tracts, HOUSING_UNIT_VARIABLES, id_name="fips")


def tract_program_use(tracts: DataFrame) -> DataFrame:
    """Public programme use counts per national tract-year; Medicaid from 2012."""
    variables = {**PROGRAM_USE_VARIABLES, **MEDICAID_VARIABLES}
    v = survey_view(tracts, variables, id_name="fips")
    medicaid_year = F.col("year") >= MEDICAID_FIRST_YEAR
    return v.select(
        "fips", "year", *PROGRAM_USE_VARIABLES,
        *[F.when(medicaid_year, F.col(a)).alias(a) for a in MEDICAID_VARIABLES])


def tract_rent_index(tract_zip: DataFrame, zip_rent: DataFrame) -> DataFrame:
    """ZIP rent index carried to tracts by residential ratio, with the missing share."""
    joined = tract_zip.join(zip_rent.select("zip", "year", "annual_mean_rent"),
                            ["zip", "year"], "left")
    return (joined.groupBy("year", "tract_fips")
            .agg(weighted_mean("annual_mean_rent", "res_ratio").alias("tract_annual_mean_rent"),
                 zero_sum(F.when(F.col("annual_mean_rent").isNull(), F.col("res_ratio")))
                 .alias("tract_share_na_rent")))


# Region roll-ups over the tract crosswalk --------------------------------------

def region_rent_burden(tract_xw: DataFrame, burden: DataFrame) -> DataFrame:
    """Pooled shares paying over 30% and 50% of income, mean median burden."""
    joined = _assigned(tract_xw).join(burden.hint("merge"), ["tract_fips", "year"], "left")
    return joined.groupBy(*REGION_KEYS).agg(
        ratio_of_sums("count_30_plus", "total_computed").alias("share_rent_over_30_pct_inc"),
        ratio_of_sums("count_50_plus", "total_computed").alias("share_rent_over_50_pct_inc"),
        weighted_mean("median_rent_burden", "pct_coc_pop_from_tract")
        .alias("median_rent_burden"))


def region_vacancy(tract_xw: DataFrame, housing: DataFrame) -> DataFrame:
    """Gross and rental vacancy rates pooled over each region's tracts."""
    joined = _assigned(tract_xw).join(
        housing.withColumnRenamed("fips", "tract_fips").hint("merge"), ["tract_fips", "year"], "left")
    rental_stock = (zero_sum("occupied_rental_units") + zero_sum("for_rent")
                    + zero_sum("rented_not_occupied"))
    return joined.groupBy(*REGION_KEYS).agg(
        ratio_of_sums("vacant_housing_units", "total_housing_units").alias("gross_vacancy_rate"),
        F.try_divide(zero_sum("for_rent"), rental_stock).alias("rental_vacancy_rate"))


def region_rent_index(tract_xw: DataFrame, tract_rent: DataFrame) -> DataFrame:
    """Tract rent index carried to regions, with the carried missing share."""
    joined = _assigned(tract_xw).join(tract_rent.hint("merge"), ["year", "tract_fips"], "left")
    return joined.groupBy(*REGION_KEYS).agg(
        weighted_mean("tract_annual_mean_rent", "pct_coc_pop_from_tract")
        .alias("coc_rent_zillow"),
        carried_missing("pct_coc_pop_from_tract", "tract_share_na_rent")
        .alias("coc_share_na_rent_zillow"))


def region_program_use(tract_xw: DataFrame, program: DataFrame) -> DataFrame:
    """Pooled shares of households on each programme and adults on Medicaid."""
    joined = _assigned(tract_xw).join(
        program.withColumnRenamed("fips", "tract_fips").hint("merge"), ["tract_fips", "year"], "left")
    medicaid = zero_sum("male_19_64_with_medicaid") + zero_sum("female_19_64_with_medicaid")
    adults = zero_sum("total_male_19_64") + zero_sum("total_female_19_64")
    return joined.groupBy(*REGION_KEYS).agg(
        ratio_of_sums("hh_with_snap", "total_hh_snap").alias("shr_hh_with_snap"),
        ratio_of_sums("hh_with_pub_assist", "total_hh_pub_assist").alias("shr_hh_with_pub_assist"),
        ratio_of_sums("hh_with_snap_or_pub_assist", "total_hh_snap_or_pub_assist")
        .alias("shr_hh_with_snap_or_pub_assist"),
        ratio_of_sums("hh_with_ssi", "total_hh_ssi").alias("shr_hh_with_ssi"),
        F.try_divide(medicaid, adults).alias("shr_with_medicaid"))


# Region roll-ups over the county crosswalk -------------------------------------

def region_renter_share(county_xw: DataFrame, renter_share: DataFrame) -> DataFrame:
    """County renter share averaged per region by population share."""
    joined = county_xw.join(renter_share, ["county_fips", "year"], "left")
    return joined.groupBy(*REGION_KEYS).agg(
        weighted_mean("share_renters", "pct_coc_pop_from_county").alias("avg_renter_share"))


def region_fair_rent(county_xw: DataFrame, county_rents: DataFrame) -> DataFrame:
    """Mean fair rents by bedrooms per region, and the share lacking a rent."""
    rents = county_rents.withColumnRenamed("fips5", "county_fips")
    joined = county_xw.join(rents, ["county_fips", "year"], "left")
    w = "pct_coc_pop_from_county"
    return joined.groupBy(*REGION_KEYS).agg(
        *[weighted_mean(f"fmr{n}", w).alias(f"avg_fmr{n}") for n in BEDROOMS],
        missing_weight("fmr0", w).alias("pct_coc_na_fmr"))


def region_unemployment(county_xw: DataFrame, unemployment: DataFrame) -> DataFrame:
    """County unemployment averaged per region, with the share lacking a rate."""
    joined = county_xw.join(unemployment, ["county_fips", "year"], "left")
    w = "pct_coc_pop_from_county"
    return joined.groupBy(*REGION_KEYS).agg(
        weighted_mean("unemployment_rate", w).alias("coc_unemployment_rate"),
        missing_weight("unemployment_rate", w).alias("share_na_coc_unemployment_rate"))


def region_income(county_xw: DataFrame, income: DataFrame) -> DataFrame:
    """County incomes averaged per region by population share, rounded half to even."""
    joined = county_xw.join(income, ["county_fips", "year"], "left")
    w = "pct_coc_pop_from_county"
    return joined.groupBy(*REGION_KEYS).agg(
        *[F.bround(weighted_mean(a, w), 0).alias(a) for a in INCOME_VARIABLES])


def region_evictions(county_xw: DataFrame, evictions: DataFrame) -> DataFrame:
    """Filings and evictions allocated to regions, with rates over covered renters.

    Counts are split by each county's share of renters in the region. The rates
    divide by the region's renter households in counties that have data; they are
    null when no county of the region has eviction data.
    """
    joined = county_xw.join(evictions, ["county_fips", "year"], "left")
    agg = joined.groupBy(*REGION_KEYS).agg(
        missing_weight("evictions", "pct_coc_renting_hh_from_county")
        .alias("missing_evictions_rate"),
        allocate("eviction_filings", "pct_county_renting_hh_in_coc").alias("eviction_filings"),
        allocate("evictions", "pct_county_renting_hh_in_coc").alias("evictions"),
        F.max("coc_renting_hh").alias("_renting_hh"),
        F.count("evictions").alias("_with_data"))
    covered = F.col("_renting_hh") * (1 - F.col("missing_evictions_rate"))
    has_data = F.col("_with_data") > 0
    return agg.select(
        *REGION_KEYS, "missing_evictions_rate", "eviction_filings", "evictions",
        F.when(has_data, F.try_divide("eviction_filings", covered)).alias("eviction_filing_rate"),
        F.when(has_data, F.try_divide("evictions", covered)).alias("eviction_rate"))


# Counts and rates ---------------------------------------------------------------

def region_homeless_rates(populations: DataFrame, overall: DataFrame) -> DataFrame:
    """Homelessness rates over total and poverty population, also per 1,000."""
    joined = populations.join(overall, ["coc_number", "year"], "left")
    total = F.try_divide("overall_homeless", "coc_pop")
    poverty = F.try_divide("overall_homeless", "coc_poverty_pop")
    return joined.select(
        "coc_number", "year", "overall_homeless",
        total.alias("homeless_rate_total_pop"), poverty.alias("homeless_rate_in_poverty"),
        (total * 1000).alias("homeless_per_1000_total_pop"),
        (poverty * 1000).alias("homeless_per_1000_in_poverty"))


# Many indicators in one pass -------------------------------------------------------

def _code(variables: dict[str, str], alias: str) -> F.Column:
    return F.col(f"v_{variables[alias]}")


def tract_region_measures(tract_xw: DataFrame, tracts: DataFrame, tract_rent: DataFrame
                          ) -> DataFrame:
    """Every tract-based region indicator with one join and one aggregate.

    Same values as ``region_populations``, ``region_rent_burden``,
    ``region_vacancy``, ``region_program_use`` and ``region_rent_index`` of the
    crosswalk module and this one: those join the crosswalk to a view of the tract
    survey table each, and a missing view row behaves exactly like a row of nulls,
    so one left join to the whole table serves them all.
    """
    measures = tracts.withColumnRenamed("geoid", "tract_fips")
    joined = (_assigned(tract_xw).join(measures.hint("merge"), ["tract_fips", "year"], "left")
              .join(tract_rent.hint("merge"), ["tract_fips", "year"], "left"))
    b, h, p, m = (RENT_BURDEN_VARIABLES, HOUSING_UNIT_VARIABLES, PROGRAM_USE_VARIABLES,
                  MEDICAID_VARIABLES)
    count_30_plus = (_code(b, "count_30_35") + _code(b, "count_35_40")
                     + _code(b, "count_40_50") + _code(b, "count_50_plus"))
    total_computed = _code(b, "total") - _code(b, "not_computed")
    medicaid_year = F.col("year") >= MEDICAID_FIRST_YEAR

    def medicaid(alias: str) -> F.Column:
        return F.when(medicaid_year, _code(m, alias))

    w_tract = "pct_coc_pop_from_tract"
    agg = joined.groupBy(*REGION_KEYS).agg(
        F.max("coc_pop").alias("coc_pop"),
        F.max("coc_poverty_pop").alias("coc_poverty_pop"),
        ratio_of_sums(count_30_plus, total_computed).alias("share_rent_over_30_pct_inc"),
        ratio_of_sums(_code(b, "count_50_plus"), total_computed)
        .alias("share_rent_over_50_pct_inc"),
        weighted_mean(_code(b, "median_rent_burden") / 100, w_tract).alias("median_rent_burden"),
        ratio_of_sums(_code(h, "vacant_housing_units"), _code(h, "total_housing_units"))
        .alias("gross_vacancy_rate"),
        F.try_divide(zero_sum(_code(h, "for_rent")),
                     zero_sum(_code(h, "occupied_rental_units")) + zero_sum(_code(h, "for_rent"))
                     + zero_sum(_code(h, "rented_not_occupied"))).alias("rental_vacancy_rate"),
        ratio_of_sums(_code(p, "hh_with_snap"), _code(p, "total_hh_snap"))
        .alias("shr_hh_with_snap"),
        ratio_of_sums(_code(p, "hh_with_pub_assist"), _code(p, "total_hh_pub_assist"))
        .alias("shr_hh_with_pub_assist"),
        ratio_of_sums(_code(p, "hh_with_snap_or_pub_assist"),
                      _code(p, "total_hh_snap_or_pub_assist"))
        .alias("shr_hh_with_snap_or_pub_assist"),
        ratio_of_sums(_code(p, "hh_with_ssi"), _code(p, "total_hh_ssi")).alias("shr_hh_with_ssi"),
        F.try_divide(zero_sum(medicaid("male_19_64_with_medicaid"))
                     + zero_sum(medicaid("female_19_64_with_medicaid")),
                     zero_sum(medicaid("total_male_19_64"))
                     + zero_sum(medicaid("total_female_19_64"))).alias("shr_with_medicaid"),
        weighted_mean("tract_annual_mean_rent", w_tract).alias("coc_rent_zillow"),
        carried_missing(w_tract, "tract_share_na_rent").alias("coc_share_na_rent_zillow"))
    return agg.withColumn("coc_poverty_rate", F.try_divide("coc_poverty_pop", "coc_pop"))


def county_region_measures(county_xw: DataFrame, counties: DataFrame,
                           unemployment: DataFrame, evictions: DataFrame) -> DataFrame:
    """Renter share, unemployment, evictions and incomes with one join chain and one
    aggregate; every joined table has at most one row per county and year."""
    measures = counties.withColumnRenamed("geoid", "county_fips")
    joined = (county_xw.join(measures, ["county_fips", "year"], "left")
              .join(unemployment, ["county_fips", "year"], "left")
              .join(evictions, ["county_fips", "year"], "left"))
    w = "pct_coc_pop_from_county"
    share_renters = F.try_divide(_code(COUNTY_HOUSEHOLD_VARIABLES, "renting_households"),
                                 _code(COUNTY_HOUSEHOLD_VARIABLES, "total_households"))
    agg = joined.groupBy(*REGION_KEYS).agg(
        weighted_mean(share_renters, w).alias("avg_renter_share"),
        weighted_mean("unemployment_rate", w).alias("coc_unemployment_rate"),
        missing_weight("unemployment_rate", w).alias("share_na_coc_unemployment_rate"),
        missing_weight("evictions", "pct_coc_renting_hh_from_county")
        .alias("missing_evictions_rate"),
        allocate("eviction_filings", "pct_county_renting_hh_in_coc").alias("eviction_filings"),
        allocate("evictions", "pct_county_renting_hh_in_coc").alias("evictions"),
        F.max("coc_renting_hh").alias("_renting_hh"),
        F.count("evictions").alias("_with_data"),
        *[F.bround(weighted_mean(_code(INCOME_VARIABLES, a), w), 0).alias(a)
          for a in INCOME_VARIABLES])
    covered = F.col("_renting_hh") * (1 - F.col("missing_evictions_rate"))
    has_data = F.col("_with_data") > 0
    return (agg.withColumn("eviction_filing_rate",
                           F.when(has_data, F.try_divide("eviction_filings", covered)))
            .withColumn("eviction_rate", F.when(has_data, F.try_divide("evictions", covered)))
            .drop("_renting_hh", "_with_data"))
