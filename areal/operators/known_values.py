"""Figures compared with those that the sources publish beside the counts they come from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areal.functions.kernels import clean_double
from areal.sources.counts import count_rows
from areal.sources.labour import parse_labour_lines

#: How far a published rate, rounded to two decimals or one, may lie from the computed one.
EVICTION_RATE_ROUNDING, UNEMPLOYMENT_ROUNDING = 0.006, 0.06


def compare_known(cases: DataFrame, column: str, allowed: float = 0.0) -> DataFrame:
    """One check row: in how many of ``cases`` do ``actual`` and ``known`` lie further apart than allowed?

    Cases that lack one of the two are not counted.
    """
    apart = F.abs(F.col("actual") - F.col("known"))
    return (cases.agg(F.count(apart).alias("rows_checked"),
                      F.count_if(apart > allowed).alias("rows_failed"))
            .select(F.lit("known_value").alias("check"), F.lit(column).alias("column"),
                    "rows_checked", "rows_failed",
                    ((F.col("rows_checked") > 0) & (F.col("rows_failed") == 0)).alias("passed")))


def eviction_rates(evictions: DataFrame, count: str, rate: str) -> DataFrame:
    """Published eviction rates beside the count per 100 renter households."""
    once = evictions.dropDuplicates(["geoid", "year"])
    homes = clean_double("renter_occupied_households")
    return once.select(F.try_divide(100 * clean_double(count), homes).alias("actual"),
                       clean_double(rate).alias("known"))


def unemployment_rates(lines: DataFrame) -> DataFrame:
    """Published unemployment rates beside the unemployed per 100 people in the labour force."""
    series = F.col("series")

    def measure(code: str):
        return F.max(F.when(series.endswith(code), F.col("value")))

    area = F.substring(series, F.lit(1), F.length(series) - 2).alias("area")
    return parse_labour_lines(lines).groupBy(area, "year", "month").agg(
        F.try_divide(100 * measure("04"), measure("06")).alias("actual"),
        measure("03").alias("known"))


def homeless_totals(cells: DataFrame) -> DataFrame:
    """Overall homeless counts beside the sum of sheltered and unsheltered people."""
    def of(category: str):
        return F.max(F.when(F.col("category") == category, F.col("count")))

    return count_rows(cells).groupBy("sheet", "row_num").agg(
        (of("Sheltered Total Homeless") + of("Unsheltered Homeless")).alias("actual"),
        of("Overall Homeless").alias("known"))


def check_published_figures(evictions: DataFrame, lines: DataFrame, cells: DataFrame) -> DataFrame:
    """All published rates and totals against the counts beside them, one row per figure."""
    return reduce(DataFrame.unionByName, [
        compare_known(eviction_rates(evictions, "evictions", "eviction_rate"),
                      "eviction_rate", EVICTION_RATE_ROUNDING),
        compare_known(eviction_rates(evictions, "eviction_filings", "eviction_filing_rate"),
                      "eviction_filing_rate", EVICTION_RATE_ROUNDING),
        compare_known(unemployment_rates(lines), "unemployment_rate", UNEMPLOYMENT_ROUNDING),
        compare_known(homeless_totals(cells), "overall_homeless"),
    ])
