"""Margins of error of the survey-based region measures.

The survey publishes a margin with every estimate. A region's rate is a ratio of sums of such
estimates, its income a weighted mean, and their margins follow from the squared margins of all
estimates that enter. Both need one join to the crosswalk and one aggregate for all measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areal.functions.kernels import zero_sum
from areal.sources import survey

# Codes whose estimates count only if all are present, with the sign of each.
Term = dict[str, int]


def _plus(*codes: str) -> Term:
    return dict.fromkeys(codes, 1)


# Numerator and denominator of each pooled rate.
RATES: dict[str, tuple[list[Term], list[Term]]] = {
    "coc_poverty_rate": ([_plus("B17001_002")], [_plus("B01003_001")]),
    "share_rent_over_30_pct_inc": (
        [_plus("B25070_007", "B25070_008", "B25070_009", "B25070_010")],
        [{"B25070_001": 1, "B25070_011": -1}]),
    "share_rent_over_50_pct_inc": ([_plus("B25070_010")], [{"B25070_001": 1, "B25070_011": -1}]),
    "gross_vacancy_rate": ([_plus("B25002_003")], [_plus("B25002_001")]),
    "rental_vacancy_rate": (
        [_plus("B25004_002")],
        [_plus("B25003_003"), _plus("B25004_002"), _plus("B25004_003")]),
    "shr_hh_with_snap": ([_plus("B22001_002")], [_plus("B22001_001")]),
    "shr_hh_with_pub_assist": ([_plus("B19057_002")], [_plus("B19057_001")]),
    "shr_hh_with_snap_or_pub_assist": ([_plus("B19058_002")], [_plus("B19058_001")]),
    "shr_hh_with_ssi": ([_plus("B19056_002")], [_plus("B19056_001")]),
    "shr_with_medicaid": (
        [_plus("C27007_007"), _plus("C27007_017")], [_plus("C27007_006"), _plus("C27007_016")]),
}


def _with_margins(table: DataFrame, margins: DataFrame, area: str) -> DataFrame:
    """A wide survey table with each code's margin as ``m_<code>`` beside its value."""
    named = [F.col(c).alias(f"m_{c[2:]}") for c in margins.columns if c.startswith("v_")]
    return (table.join(margins.select("geoid", "year", *named).hint("merge"), ["geoid", "year"])
            .withColumnRenamed("geoid", area))


def margin_table(acs: DataFrame, geography: str, codes: Sequence[str]) -> DataFrame:
    """Wide table like ``survey.survey_table``, with margins of error for values."""
    return survey.survey_table(acs.withColumn("estimate", F.col("moe")), geography, list(codes))


def _entering(term: Term) -> Column:
    present = F.lit(True)
    for code in term:
        present = present & F.col(f"v_{code}").isNotNull()
    return present


def _squares(terms: list[Term]) -> Column:
    """Sum of squared margins of all estimates that enter; null if one of them has none."""
    total, unknown = F.lit(0.0), F.lit(False)
    for term in terms:
        squares = sum((F.col(f"m_{code}") * F.col(f"m_{code}") for code in term), F.lit(0.0))
        total = total + F.coalesce(F.when(_entering(term), squares), F.lit(0.0))
        unknown = unknown | (_entering(term) & squares.isNull())
    return F.when(~F.coalesce(F.max(unknown), F.lit(False)), zero_sum(total))


def _total(terms: list[Term]) -> Column:
    return sum((zero_sum(sum((sign * F.col(f"v_{code}") for code, sign in term.items()), F.lit(0.0)))
                for term in terms), F.lit(0.0))


def rate_margins(tract_xw: DataFrame, tracts: DataFrame, margins: DataFrame, rates: DataFrame
                 ) -> DataFrame:
    """Each pooled rate with its margin, long form: coc_number, year, measure, estimate, margin.

    ``tracts`` and ``margins`` are wide survey tables of values and of their margins, ``rates``
    has a column for each measure of ``RATES``. For R = N/D the margin is
    sqrt(a - R^2 b) / D, where a and b add up the squared margins behind N and D; if that is
    no number, sqrt(a + R^2 b) / D.
    """
    joined = (tract_xw.filter(F.col("coc_number").isNotNull()).select("tract_fips", "year", "coc_number")
              .join(_with_margins(tracts, margins, "tract_fips").hint("merge"), ["tract_fips", "year"], "left"))
    parts = [F.struct(_squares(above).alias("a"), _squares(below).alias("b"), _total(below).alias("d")).alias(f"_{name}")
             for name, (above, below) in RATES.items()]
    found = joined.groupBy("coc_number", "year").agg(*parts)
    rows = rates.join(found, ["coc_number", "year"]).select("coc_number", "year", F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(name).alias("estimate"), F.col(f"_{name}").alias("of"))
        for name in RATES])).alias("m")).select("coc_number", "year", "m.*")
    from_below = F.col("estimate") * F.col("estimate") * F.col("of.b")
    square = F.when(F.col("of.a") >= from_below, F.col("of.a") - from_below).otherwise(F.col("of.a") + from_below)
    return rows.select("coc_number", "year", "measure", "estimate",
                       F.try_divide(F.sqrt(square), F.col("of.d")).alias("margin"))


def mean_margins(county_xw: DataFrame, counties: DataFrame, margins: DataFrame, means: DataFrame
                 ) -> DataFrame:
    """The same for county incomes averaged by population share; the shares count as exact."""
    joined = county_xw.select("county_fips", "year", "coc_number", F.col("pct_coc_pop_from_county").alias("w")).join(
        _with_margins(counties, margins, "county_fips"), ["county_fips", "year"], "left")
    parts = []
    for name, code in survey.INCOME_VARIABLES.items():
        present, margin = F.col(f"v_{code}").isNotNull(), F.col("w") * F.col(f"m_{code}")
        known = ~F.coalesce(F.max(present & F.col(f"m_{code}").isNull()), F.lit(False))
        parts.append(F.when(known, F.try_divide(F.sqrt(F.sum(F.when(present, margin * margin))),
                                                F.sum(F.when(present, F.col("w"))))).alias(f"_{name}"))
    found = joined.groupBy("coc_number", "year").agg(*parts)
    return means.join(found, ["coc_number", "year"]).select("coc_number", "year", F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(name).cast("double").alias("estimate"),
                 F.when(F.col(name).isNotNull(), F.col(f"_{name}")).alias("margin"))
        for name in survey.INCOME_VARIABLES])).alias("m")).select("coc_number", "year", "m.*")
