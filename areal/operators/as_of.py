"""The rent index for every year with rents, on the latest links and boundaries known by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areal.operators.indicators import tract_rent_index


def served_years(versions: DataFrame, keys: list[str], years: list[int], name: str = "serves") -> DataFrame:
    """For each key and version year, the years that use it: from its own until the next version's."""
    following = F.lead("year").over(Window.partitionBy(*keys).orderBy("year"))
    every = F.array(*[F.lit(y) for y in years]).cast("array<int>")
    return (versions.select(*keys, "year").distinct().withColumn("_next", following)
            .select(*keys, "year", F.explode(F.filter(every, lambda y: (y >= F.col("year")) & (
                F.col("_next").isNull() | (y < F.col("_next"))))).alias(name)))


def rent_index_as_of(tract_xw: DataFrame, tract_zip: DataFrame, zip_rent: DataFrame) -> DataFrame:
    """Mean rent index per region and rent year, with the share of people lacking a rent and the links' age.

    A year uses the latest boundaries and, for each tract, the latest tract-to-ZIP links that
    are not later than it. A tract without links has no rent.
    """
    # One entry per year of rents, whatever the amount of data.
    years = sorted(r["year"] for r in zip_rent.select("year").distinct().collect())
    links = served_years(tract_zip, ["tract_fips"], years)
    dated = tract_zip.join(links, ["tract_fips", "year"])
    rents = tract_rent_index(dated.select("zip", "tract_fips", "res_ratio", F.col("serves").alias("year")), zip_rent)
    ages = links.select("tract_fips", F.col("serves").alias("year"), (F.col("serves") - F.col("year")).alias("age"))
    held = tract_xw.filter(F.col("coc_number").isNotNull())
    boundaries = served_years(held.select(F.lit(1).alias("all"), "year").distinct(), ["all"], years).drop("all")
    people = F.coalesce("tract_pop", F.lit(0.0)).alias("w")
    # One row per boundary year and year served.
    regions = (held.select("coc_number", "tract_fips", "year", people).join(F.broadcast(boundaries), "year")
               .select("coc_number", "tract_fips", F.col("serves").alias("year"), "w"))
    joined = regions.join(rents, ["tract_fips", "year"], "left").join(ages, ["tract_fips", "year"], "left")
    rent, age, w = F.col("tract_annual_mean_rent"), F.col("age"), F.col("w")
    lacking = F.when(age.isNull(), F.lit(1.0)).otherwise(F.col("tract_share_na_rent"))
    return joined.groupBy("coc_number", "year").agg(
        F.try_divide(F.sum(rent * w), F.sum(F.when(rent.isNotNull(), w))).alias("rent_index"),
        F.try_divide(F.sum(lacking * w), F.sum(w)).alias("share_na_rent"),
        F.try_divide(F.sum(age * w), F.sum(F.when(age.isNotNull(), w))).alias("link_age"))
