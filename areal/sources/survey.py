"""Stored survey extracts (long form) and their wide, aliased views.

The extract table holds one row per geography id, survey variable and year, and
repeated pulls of the same variable give exact copies. A survey value
``V(geoid, code, year)`` is the estimate of those rows, null when absent. Wide views
are one conditional aggregate per ``(geoid, year)``: copies collapse in the partial
aggregation before the shuffle, and the filter on variable codes and geography is
pushed into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areal.functions.kernels import clean_double

# Territories have state codes of 60 and above; national jobs exclude them.
TERRITORY_STATE_CODE = 60

# Survey variable codes by alias, per use.
TRACT_POPULATION_VARIABLES = {
    "tract_pop": "B01003_001",
    "tract_poverty_pop": "B17001_002",
    "tract_renting_hh": "B25003_003",
}
COUNTY_HOUSEHOLD_VARIABLES = {
    "total_households": "B25003_001",
    "renting_households": "B25003_003",
}
RENT_BURDEN_VARIABLES = {
    "total": "B25070_001",
    "count_30_35": "B25070_007",
    "count_35_40": "B25070_008",
    "count_40_50": "B25070_009",
    "count_50_plus": "B25070_010",
    "not_computed": "B25070_011",
    "median_rent_burden": "B25071_001",
}
HOUSING_UNIT_VARIABLES = {
    "total_housing_units": "B25002_001",
    "vacant_housing_units": "B25002_003",
    "occupied_rental_units": "B25003_003",
    "for_rent": "B25004_002",
    "rented_not_occupied": "B25004_003",
}
PROGRAM_USE_VARIABLES = {
    "total_hh_snap": "B22001_001",
    "hh_with_snap": "B22001_002",
    "total_hh_pub_assist": "B19057_001",
    "hh_with_pub_assist": "B19057_002",
    "total_hh_snap_or_pub_assist": "B19058_001",
    "hh_with_snap_or_pub_assist": "B19058_002",
    "total_hh_ssi": "B19056_001",
    "hh_with_ssi": "B19056_002",
}
# Medicaid variables exist from 2012 on.
MEDICAID_VARIABLES = {
    "total_male_19_64": "C27007_006",
    "male_19_64_with_medicaid": "C27007_007",
    "total_female_19_64": "C27007_016",
    "female_19_64_with_medicaid": "C27007_017",
}
MEDICAID_FIRST_YEAR = 2012
INCOME_VARIABLES = {
    "household_income": "S1901_C01_012",
    "family_income": "S1901_C02_012",
    "individual_earnings": "S2001_C01_002",
}
SUBDIVISION_VARIABLES = {"renting_households": "B25003_003"}

# Length of a geography id for each geography level.
GEOID_LENGTHS = {"tract": 11, "county": 5, "county subdivision": 10}


def state_number(geoid: str | F.Column = "geoid") -> F.Column:
    """First two characters of a geography id as a number (null if not numeric)."""
    g = F.col(geoid) if isinstance(geoid, str) else geoid
    return F.substring(g, 1, 2).try_cast("int")


def is_national(geoid: str | F.Column = "geoid") -> F.Column:
    """True for states, false for territories (state code of 60 or more)."""
    return state_number(geoid) < TERRITORY_STATE_CODE


def survey_table(acs: DataFrame, geography: str, codes: list[str],
                 national_only: bool = False) -> DataFrame:
    """Every listed code of one geography in one wide row per ``(geoid, year)``.

    For each code: ``v_<code>`` is ``V(geoid, code, year)`` and ``p_<code>`` tells
    whether a row of that code exists (its estimate may still be null). Built with
    one scan and one aggregate, so many views can share a single pass over the
    extracts.
    """
    codes = sorted(set(codes))
    rows = acs.filter((F.col("geography") == geography) & F.col("variable").isin(codes))
    if national_only:
        rows = rows.filter(is_national("geoid"))
    estimate = clean_double("estimate")
    aggs = []
    for code in codes:
        hit = F.col("variable") == code
        aggs.append(F.max(F.when(hit, estimate)).alias(f"v_{code}"))
        aggs.append(F.max(hit).alias(f"p_{code}"))
    return rows.groupBy("geoid", F.col("year").cast("int").alias("year")).agg(*aggs)


def survey_view(table: DataFrame, variables: Mapping[str, str],
                id_name: str = "geoid") -> DataFrame:
    """Rows of a survey table having any of ``variables``, values named by alias."""
    present = F.lit(False)
    for code in variables.values():
        present = present | F.coalesce(F.col(f"p_{code}"), F.lit(False))
    return table.filter(present).select(
        F.col("geoid").alias(id_name), "year",
        *[F.col(f"v_{code}").alias(alias) for alias, code in variables.items()])


def survey_values(acs: DataFrame, geography: str, variables: Mapping[str, str],
                  national_only: bool = False, id_name: str = "geoid") -> DataFrame:
    """Wide view: one row per ``(geoid, year)`` having any of the variables.

    Each alias column is ``V(geoid, code, year)``. Repeated equal rows collapse.
    """
    table = survey_table(acs, geography, list(variables.values()), national_only)
    return survey_view(table, variables, id_name)


def ingest_survey_extracts(acs: DataFrame) -> DataFrame:
    """Typed extracts, repeated pulls collapsed; ``quarantined`` rows have a ``reason``.

    A row whose geoid length does not match its geography has a reason; the rest have
    none and form one row per ``(geoid, variable, year)``. Of quarantined rows only
    exact repeats collapse.
    """
    expected = F.lit(None).cast("int")
    for geography, length in GEOID_LENGTHS.items():
        expected = F.when(F.col("geography") == geography, F.lit(length)).otherwise(expected)
    typed = acs.select(
        F.col("geoid").cast("string"), F.col("name").cast("string"),
        F.col("variable").cast("string"), clean_double("estimate").alias("estimate"),
        clean_double("moe").alias("moe"), F.col("year").cast("int"),
        F.col("geography").cast("string"))
    reason = (F.when(expected.isNull(), F.concat(F.lit("unknown geography: "),
                                                F.coalesce(F.col("geography"), F.lit("null"))))
              .when(F.length("geoid") != expected,
                    F.concat(F.lit("geoid length "), F.length("geoid").cast("string"),
                             F.lit(" does not match geography "), F.col("geography"))))
    # As text, since Spark rewrites numbers within keys and then sorts twice; adding 0 makes -0 a 0.
    bad_row = F.when(F.col("reason").isNotNull(), F.to_json(F.struct(
        "name", (F.col("estimate") + 0.0).alias("estimate"), (F.col("moe") + 0.0).alias("moe"), "geography")))
    # Dealt out by year and place, repeats meet in one partition and each year fills few of them.
    # The dedupe sorts by its keys in this order, which also suits a write by year, so that rows
    # move once and are sorted once.
    keys = ["quarantined", "year", "geoid", "variable", "reason", "_bad_row"]
    return (typed.withColumn("reason", reason).withColumn("_bad_row", bad_row)
            .withColumn("quarantined", F.col("reason").isNotNull())
            .repartitionByRange("quarantined", "year", "geoid").dropDuplicates(keys).drop("_bad_row"))


def state_codes(acs: DataFrame) -> DataFrame:
    """Distinct state codes present in the extracts, territories excluded."""
    return (acs.select(F.substring("geoid", 1, 2).alias("state_code"))
            .filter(is_national("state_code"))
            .distinct())


# Codes read per geography by the national panel: one shared table each.
TRACT_CODES = sorted({*TRACT_POPULATION_VARIABLES.values(), *RENT_BURDEN_VARIABLES.values(),
                      *HOUSING_UNIT_VARIABLES.values(), *PROGRAM_USE_VARIABLES.values(),
                      *MEDICAID_VARIABLES.values()})
COUNTY_CODES = sorted({*COUNTY_HOUSEHOLD_VARIABLES.values(), *INCOME_VARIABLES.values()})


def county_table(acs: DataFrame) -> DataFrame:
    """All county codes of the panel in one wide table (see ``survey_table``)."""
    return survey_table(acs, "county", COUNTY_CODES)


def tract_table(acs: DataFrame) -> DataFrame:
    """All national tract codes of the panel in one wide table (see ``survey_table``)."""
    return survey_table(acs, "tract", TRACT_CODES, national_only=True)


def county_renter_households(counties: DataFrame) -> DataFrame:
    """Renter households per county and year, from a county survey table."""
    return survey_view(counties, {"renting_households": "B25003_003"}, id_name="fips")


def county_renter_share(counties: DataFrame) -> DataFrame:
    """Share of households renting, per county and year, from a county survey table."""
    wide = survey_view(counties, COUNTY_HOUSEHOLD_VARIABLES, id_name="county_fips")
    return wide.select("county_fips", "year",
                       F.try_divide("renting_households", "total_households")
                       .alias("share_renters"))


def county_income(counties: DataFrame) -> DataFrame:
    """County median household, family and individual incomes per year."""
    return survey_view(counties, INCOME_VARIABLES, id_name="county_fips")


def subdivision_households(acs: DataFrame, split_states: DataFrame) -> DataFrame:
    """Renter households per county subdivision in the given states."""
    wide = survey_values(acs, "county subdivision", SUBDIVISION_VARIABLES, id_name="fips10")
    states = split_states.select(F.col("state").try_cast("int").alias("_state")).distinct()
    return (wide.join(states, state_number("fips10") == F.col("_state"), "left_semi")
            .select("fips10", "year", "renting_households"))
