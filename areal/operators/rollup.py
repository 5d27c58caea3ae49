"""Roll-ups of any measures from tracts or counties to regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areal.functions import kernels as K

HOUSEHOLDS_AND_INCOMES = {
    "total_households": "B25003_001",
    "renting_households": "B25003_003",
    "household_income": "S1901_C01_012",
    "family_income": "S1901_C02_012",
    "individual_earnings": "S2001_C01_002",
}


def survey_variables(estimates: DataFrame, geography: str, variables: dict[str, str],
                     years: list[int] | None = None) -> DataFrame:
    """Survey estimates in wide form: ``fips``, ``year`` and a column per named variable."""
    rows = estimates.filter((F.col("geography") == geography)
                            & F.col("variable").isin(*variables.values()))
    if years is not None:
        rows = rows.filter(F.col("year").isin(*years))
    named = [F.max(F.when(F.col("variable") == code, F.col("estimate"))).alias(name)
             for name, code in variables.items()]
    return rows.groupBy(F.col("geoid").alias("fips"), "year").agg(*named)


def survey_measures(estimates: DataFrame, geography: str) -> DataFrame:
    """Long measure table (area, year, variable, value); repeated rows count once."""
    return (estimates.filter(F.col("geography") == geography)
            .groupBy(F.col("geoid").alias("area"), "year", "variable")
            .agg(F.max("estimate").alias("value")))


def roll_up(crosswalk: DataFrame, measures: DataFrame, area: str, weight: Column,
            share: Column) -> DataFrame:
    """Weighted mean, total and share without data of each measure per region and year.

    ``measures`` has columns area, year, variable and value, and ``area`` names the
    crosswalk's column with the same codes. ``weight`` is the area's share of the region,
    ``share`` the part of the area's count that falls to the region. Every region and year
    of the crosswalk gets a row for every variable, also without any value.
    """
    names = [r["variable"] for r in measures.select("variable").distinct().collect()]
    wanted = crosswalk.select(
        F.col(area).alias("area"), "year", "coc_number", weight.alias("_w"), share.alias("_s"),
        F.explode(F.array(*[F.lit(n) for n in sorted(names)]).cast("array<string>"))
        .alias("variable"))
    return (wanted.join(measures, ["area", "year", "variable"], "left")
            .groupBy("variable", "coc_number", "year")
            .agg(K.weighted_mean("value", "_w").alias("weighted_mean"),
                 K.allocate("value", "_s").alias("total"),
                 K.missing_weight("value", "_w").alias("missing_share")))


def region_unemployment_by_period(crosswalk: DataFrame, lines: DataFrame) -> DataFrame:
    """County unemployment rates averaged per region, year and month code."""
    rates = lines.select(F.substring("series", 6, 5).alias("area"), "year",
                         F.col("month").alias("variable"), (F.col("value") / 100).alias("value"))
    once = rates.groupBy("area", "year", "variable").agg(F.max("value").alias("value"))
    rolled = roll_up(crosswalk, once, "county_fips", F.col("pct_coc_pop_from_county"), F.lit(1.0))
    return rolled.select("coc_number", "year", F.col("variable").alias("period"),
                         F.col("weighted_mean").alias("coc_unemployment_rate"),
                         F.col("missing_share").alias("share_na_coc_unemployment_rate"))
