"""Population and household crosswalks between tracts, counties and regions.

Weights run in two directions and must not be mixed up:

* ``pct_coc_*_from_*`` - the share of the *region* that comes from a source area;
  these add to 1 per region and year and weight means.
* ``pct_county_*_in_coc`` - the share of the *source* that lies in a region; these
  split counts.

Region totals are sums over a window on region and year, so the tables are joined once.
A window holds one region's tracts of one year, a few thousand at most.

Tables of tracts are written with few bytes a row, by which Spark judges their size. Joins
between two of them are therefore merge joins by hint, here and in the roll-ups: a broadcast
would pass every tract through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areal.functions.kernels import strict_sum
from areal.sources.survey import TRACT_POPULATION_VARIABLES, survey_view

TRACT_CROSSWALK_COLUMNS = (
    "tract_fips", "coc_number", "coc_name", "year", "tract_pop", "tract_poverty_pop",
    "tract_renting_hh", "coc_pop", "coc_poverty_pop", "coc_renting_hh",
    "pct_coc_pop_from_tract", "pct_coc_renting_hh_from_tract",
)
COUNTY_CROSSWALK_COLUMNS = (
    "county_fips", "coc_number", "year", "coc_name", "coc_pop", "coc_renting_hh",
    "county_pop_in_coc", "county_renting_hh_in_coc", "county_pop", "county_renting_hh",
    "pct_coc_pop_from_county", "pct_coc_renting_hh_from_county", "pct_county_pop_in_coc",
    "pct_county_renting_hh_in_coc",
)


def tract_populations(tracts: DataFrame) -> DataFrame:
    """Population, poverty population and renter households per national tract-year.

    ``tracts`` is a tract survey table (``areal.sources.survey.tract_table``).
    """
    return survey_view(tracts, TRACT_POPULATION_VARIABLES, id_name="tract_fips")


def tract_crosswalk(populations: DataFrame, assignments: DataFrame) -> DataFrame:
    """Tract-to-region rows with region totals and each tract's shares.

    Every tract-year of ``populations`` gets one row per region assigned to it in
    ``assignments`` (``tract_fips, year, coc_number, coc_name``) for that year, or one
    row with a null region. Totals and shares are null on unassigned rows.
    """
    rows = populations.join(
        assignments.select("tract_fips", "year", "coc_number", "coc_name").hint("merge"),
        ["tract_fips", "year"], "left")
    # Unassigned rows have a null region, often many per year; the tract code keeps them apart.
    region = Window.partitionBy("coc_number", "year",
                                F.when(F.col("coc_number").isNull(), F.col("tract_fips")))
    assigned = F.col("coc_number").isNotNull()
    complete = {c: F.count(c).over(region) == F.count(F.lit(1)).over(region)
                for c in ("tract_pop", "tract_renting_hh")}
    totals = rows.withColumns({
        "coc_pop": F.when(assigned & complete["tract_pop"], F.sum("tract_pop").over(region)),
        "coc_poverty_pop": F.when(assigned, F.coalesce(
            F.sum("tract_poverty_pop").over(region), F.lit(0.0))),
        "coc_renting_hh": F.when(assigned & complete["tract_renting_hh"],
                                 F.sum("tract_renting_hh").over(region))})
    return totals.select(
        "tract_fips", "coc_number", "coc_name", "year", "tract_pop", "tract_poverty_pop",
        "tract_renting_hh", "coc_pop", "coc_poverty_pop", "coc_renting_hh",
        F.try_divide("tract_pop", "coc_pop").alias("pct_coc_pop_from_tract"),
        F.try_divide("tract_renting_hh", "coc_renting_hh").alias("pct_coc_renting_hh_from_tract"))


def county_crosswalk(tract_xw: DataFrame) -> DataFrame:
    """County-to-region rows with shares in both directions.

    Unassigned tract pieces count in county totals and are dropped afterwards.
    """
    pieces = (tract_xw.withColumn("county_fips", F.substring("tract_fips", 1, 5))
              .groupBy("county_fips", "coc_number", "year")
              .agg(F.max("coc_name").alias("coc_name"),
                   F.max("coc_pop").alias("coc_pop"),
                   F.max("coc_renting_hh").alias("coc_renting_hh"),
                   strict_sum("tract_pop").alias("county_pop_in_coc"),
                   strict_sum("tract_renting_hh").alias("county_renting_hh_in_coc")))
    county = Window.partitionBy("county_fips", "year")

    def county_total(c: str) -> F.Column:
        return F.when(F.count(c).over(county) == F.count(F.lit(1)).over(county),
                      F.sum(c).over(county))

    with_totals = (pieces.withColumn("county_pop", county_total("county_pop_in_coc"))
                   .withColumn("county_renting_hh", county_total("county_renting_hh_in_coc")))
    return (with_totals.filter(F.col("coc_number").isNotNull())
            .select(
                "county_fips", "coc_number", "year", "coc_name", "coc_pop", "coc_renting_hh",
                "county_pop_in_coc", "county_renting_hh_in_coc", "county_pop",
                "county_renting_hh",
                F.try_divide("county_pop_in_coc", "coc_pop").alias("pct_coc_pop_from_county"),
                F.try_divide("county_renting_hh_in_coc", "coc_renting_hh")
                .alias("pct_coc_renting_hh_from_county"),
                F.try_divide("county_pop_in_coc", "county_pop").alias("pct_county_pop_in_coc"),
                F.try_divide("county_renting_hh_in_coc", "county_renting_hh")
                .alias("pct_county_renting_hh_in_coc")))


def region_populations(tract_xw: DataFrame) -> DataFrame:
    """Total and poverty population and poverty rate per region and year."""
    return (tract_xw.filter(F.col("coc_number").isNotNull())
            .groupBy("coc_number", "year")
            .agg(F.max("coc_pop").alias("coc_pop"),
                 F.max("coc_poverty_pop").alias("coc_poverty_pop"))
            .withColumn("coc_poverty_rate", F.try_divide("coc_poverty_pop", "coc_pop")))


def double_assigned_tracts(tract_xw: DataFrame) -> DataFrame:
    """Tract-years assigned to two or more regions, with the sorted region codes."""
    return (tract_xw.filter(F.col("coc_number").isNotNull())
            .groupBy("tract_fips", "year")
            .agg(F.count(F.lit(1)).cast("int").alias("n_regions"),
                 F.array_sort(F.collect_list("coc_number")).alias("regions"))
            .filter(F.col("n_regions") >= 2))


def double_count_impact(tract_xw: DataFrame) -> DataFrame:
    """Population and renter households counted more than once, per county and year.

    A tract whose point lies in k overlapping regions adds its population k times to
    its county's total; the excess is ``(k - 1)`` times the tract's values. Counties
    without double-assigned tracts are left out. ``excess_share`` relates the excess
    to the county's population counted once per tract.
    """
    per_tract = (tract_xw.filter(F.col("coc_number").isNotNull())
                 .groupBy("tract_fips", "year")
                 .agg(F.count(F.lit(1)).alias("_k"), F.max("tract_pop").alias("_pop"),
                      F.max("tract_renting_hh").alias("_hh")))
    county = F.substring("tract_fips", 1, 5)
    return (per_tract.groupBy(county.alias("county_fips"), "year")
            .agg(F.count_if(F.col("_k") >= 2).cast("long").alias("double_assigned_tracts"),
                 F.sum((F.col("_k") - 1) * F.col("_pop")).alias("excess_pop"),
                 F.sum((F.col("_k") - 1) * F.col("_hh")).alias("excess_renting_hh"),
                 F.sum("_pop").alias("county_pop_once"))
            .filter(F.col("double_assigned_tracts") > 0)
            .withColumn("excess_share", F.try_divide("excess_pop", "county_pop_once")))
