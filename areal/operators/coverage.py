"""How much of each region's population every source covers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RENT_INDEX = "rent_index"


def rent_index_cover(links: DataFrame, annual_rents: DataFrame) -> DataFrame:
    """Share of each tract and year whose ZIP codes have an annual rent."""
    return (links.join(annual_rents.select("zip", "year"), ["zip", "year"], "left_semi")
            .groupBy("tract_fips", "year").agg(F.sum("res_ratio").alias(RENT_INDEX)))


def region_source_coverage(crosswalk: DataFrame, rent_cover: DataFrame,
                           county_sources: dict[str, DataFrame]) -> DataFrame:
    """Covered share of the population per region, year and source.

    ``county_sources`` names each source's table of ``county_fips, year`` with a ``value``;
    a county counts as covered if it has one. Areas that a source lacks count as missing.
    """
    flags = reduce(DataFrame.unionByName, [
        table.filter(F.col("value").isNotNull())
        .select("county_fips", "year", F.lit(name).alias("source"))
        for name, table in county_sources.items()])
    counties = flags.groupBy("county_fips", "year").agg(*[
        F.max((F.col("source") == name).cast("double")).alias(name) for name in county_sources])
    sources = [RENT_INDEX, *county_sources]
    people = F.coalesce("tract_pop", F.lit(0.0))
    rows = (crosswalk.filter(F.col("coc_number").isNotNull())
            .select("coc_number", "year", "tract_fips", people.alias("people"),
                    F.substring("tract_fips", 1, 5).alias("county_fips"))
            .join(rent_cover, ["tract_fips", "year"], "left")
            .join(counties, ["county_fips", "year"], "left"))
    shares = rows.groupBy("coc_number", "year").agg(*[
        F.try_divide(F.sum(F.col("people") * F.coalesce(name, F.lit(0.0))), F.sum("people"))
        .alias(name) for name in sources])
    return shares.unpivot(["coc_number", "year"], sources, "source", "covered_share")
