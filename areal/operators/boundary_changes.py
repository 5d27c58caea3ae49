"""Regions over time: where their tracts went, and counts restated on one year's boundaries.

Both work on the assignment of tract points to regions, which has a row for every tract
and boundary year. Few regions hold one point, so sets of them stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areal.functions.kernels import zero_sum

def _nowhere() -> Column:
    return F.array(F.lit(None).cast("string"))


def _region_sets(assignments: DataFrame) -> DataFrame:
    """The set of regions that hold each tract in each boundary year."""
    return (assignments.groupBy("tract_fips", "year")
            .agg(F.collect_set("coc_number").alias("regions")))


def _moves(before: Column, after: Column) -> Column:
    """Pairs of regions a tract moved between; a region in both sets pairs with itself."""
    def pair(a: Column, b: Column) -> Column:
        return F.struct(a.alias("from_coc"), b.alias("to_coc"))

    left, joined = F.array_except(before, after), F.array_except(after, before)
    sources = F.when(F.size(left) > 0, left).otherwise(_nowhere())
    targets = F.when(F.size(joined) > 0, joined).otherwise(_nowhere())
    moved = F.flatten(F.transform(sources, lambda a: F.transform(targets, lambda b: pair(a, b))))
    stayed = F.transform(F.array_intersect(before, after), lambda c: pair(c, c))
    return F.when(F.size(left) + F.size(joined) > 0, F.concat(stayed, moved)).otherwise(stayed)


def region_boundary_changes(assignments: DataFrame, populations: DataFrame) -> DataFrame:
    """Tracts and people that passed between regions from each boundary year to the next.

    ``populations`` has one row per ``area`` (tract) and ``year`` with its ``value``; tracts
    without one count no people. A null region stands for land that no region holds.
    """
    following = Window.partitionBy("tract_fips").orderBy("year")
    people = populations.select(F.col("area").alias("tract_fips"), "year", "value")
    tracts = (_region_sets(assignments)
              .withColumn("to_year", F.lead("year").over(following))
              .withColumn("next_regions", F.lead("regions").over(following))
              .filter(F.col("to_year").isNotNull())
              .join(people.hint("merge"), ["tract_fips", "year"], "left")
              .withColumn("people", F.coalesce("value", F.lit(0.0))))
    pairs = (tracts.select(F.col("year").alias("from_year"), "to_year", "people",
                           F.explode(_moves(F.col("regions"), F.col("next_regions"))).alias("m"))
             .groupBy("from_year", "to_year", "m.from_coc", "m.to_coc")
             .agg(F.count(F.lit(1)).alias("n_tracts"), F.sum("people").alias("population")))
    held = (tracts.select(F.col("year").alias("from_year"), "people",
                          F.explode("regions").alias("from_coc"))
            .groupBy("from_year", "from_coc").agg(F.sum("people").alias("held")))
    return (pairs.join(held, ["from_year", "from_coc"], "left")
            .select("from_year", "to_year", "from_coc", "to_coc", "n_tracts", "population",
                    F.try_divide("population", "held").alias("share_of_from")))


def harmonized_counts(crosswalk: DataFrame, latest: DataFrame, counts: DataFrame) -> DataFrame:
    """Every year's counts and rates restated on the boundaries behind ``latest``.

    A region's count follows its people: each tract of ``crosswalk`` hands its population to
    the regions that hold it in ``latest`` (tract assignments of one boundary year), to its
    own region alone if that is among them, else in equal parts. ``counts`` are long counts
    per region, year and category. A region whose people all lived where no count was taken
    has no restated count.
    """
    own, holders = F.col("coc_number"), F.coalesce("regions", F.array().cast("array<string>"))
    targets = (F.when(F.array_contains(holders, own), F.array(own))
               .when(F.size(holders) > 0, holders).otherwise(_nowhere()))
    parts = (crosswalk.filter(own.isNotNull())
             .join(_region_sets(latest).select("tract_fips", "regions").hint("merge"), "tract_fips", "left")
             .select("year", own.alias("old"), targets.alias("targets"),
                     F.coalesce("tract_pop", F.lit(0.0)).alias("people"))
             .select("year", "old", (F.col("people") / F.size("targets")).alias("people"),
                     F.explode("targets").alias("new"))
             .groupBy("year", "old", "new").agg(F.sum("people").alias("people")))
    totals = parts.groupBy("year", "old").agg(F.sum("people").alias("total"))
    # One row per year, whatever the amount of data.
    categories = counts.groupBy("year").agg(F.collect_set("category").alias("categories"))
    known = (counts.filter(F.col("count").isNotNull())
             .groupBy("year", F.col("coc_number").alias("old"), "category")
             .agg(F.sum("count").alias("count")))
    rows = (parts.filter(F.col("new").isNotNull()).join(totals, ["year", "old"])
            .join(F.broadcast(categories), "year")
            .withColumn("category", F.explode("categories"))
            .join(known.hint("merge"), ["year", "old", "category"], "left"))
    restated = rows.groupBy(F.col("new").alias("coc_number"), "year", "category").agg(
        F.sum("people").alias("population"),
        zero_sum(F.when(F.col("count").isNotNull(), F.col("people"))).alias("covered_population"),
        F.sum(F.try_divide(F.col("count") * F.col("people"), F.col("total"))).alias("homeless"))
    return restated.withColumn(
        "per_1000", F.try_divide(1000 * F.col("homeless"), F.col("covered_population")))
