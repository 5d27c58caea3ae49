"""Fair market rent workbooks, stored one row per cell, normalised to one table.

Header spelling changes between years (``FIPS2010``/``fips``, ``FMR0``/``fmr_0``,
optional ``fips2000`` and rent-change columns), so cells are matched on lower-cased
header patterns. A row is the cells sharing ``(file_path, row_num)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areal.functions.kernels import first_number, weighted_mean

BEDROOMS = (0, 1, 2, 3, 4)
TEXT_FIELDS = ("state", "county", "metro_code", "areaname", "metro")
OLD_FIPS_HEADER = "fips2000"
UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: F.Column | str) -> F.Column:
    """Lower-case ASCII letters only.

    Workbook headers are ASCII; folding them with ``translate`` avoids loading the
    JVM's Unicode case tables, a one-time cost of several seconds per executor.
    """
    return F.translate(F.col(c) if isinstance(c, str) else c, UPPER_ASCII, LOWER_ASCII)


def fair_rent_normalize(cells: DataFrame) -> DataFrame:
    """Typed rents per area and year with the row count per (year, state, county).

    A row's cells are gathered once into a map from lower-cased header to value (a
    row is a few dozen cells), and each field is looked up in it. Headers are ASCII.
    """
    rows = (cells.groupBy("file_path", "row_num")
            .agg(F.map_from_entries(F.collect_list(F.struct(ascii_lower("header"), "value")))
                 .alias("_cells"))
            .withColumn("year", first_number("file_path").cast("int")))
    cell = F.col("_cells")

    def field(*names: str) -> F.Column:
        value = F.lit(None).cast("string")
        for name in reversed(names):
            value = F.coalesce(F.try_element_at(cell, F.lit(name)), value)
        return value

    fips = F.map_values(F.map_filter(cell, lambda k, v: k.startswith("fips") & (k != OLD_FIPS_HEADER)))
    typed = rows.select(
        F.array_max(fips).alias("fips10"), "year",
        *[F.trim(field(f"fmr{n}", f"fmr_{n}")).try_cast("double").alias(f"fmr{n}")
          for n in BEDROOMS],
        *[field(name).alias(name) for name in TEXT_FIELDS])
    # Rows per (year, state, county), nulls forming their own group. An aggregate
    # joined back (null-safe) rather than a window, so a large null group is counted
    # with partial aggregation instead of in one task; the counts table has one row
    # per county and year, small enough for adaptive execution to broadcast.
    keys = ["year", "state", "county"]
    counts = (typed.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
              .select(*[F.col(k).alias(f"_{k}") for k in keys], "count"))
    on = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return typed.join(counts, on, "inner").select(
        "fips10", "year", *[f"fmr{n}" for n in BEDROOMS],
        F.substring("fips10", 1, 5).alias("fips5"), *TEXT_FIELDS, "count")


def split_county_states(normalized: DataFrame) -> DataFrame:
    """States whose counties are split into several rent areas in any year."""
    return normalized.filter(F.col("count") > 1).select("state").distinct()


def split_county_fair_rent(normalized: DataFrame, subdivisions: DataFrame) -> DataFrame:
    """Rents of split counties averaged over their areas by renter households."""
    split = normalized.filter(F.col("count") > 1)
    weights = subdivisions.select("fips10", "year", "renting_households")
    joined = (split.join(weights, ["fips10", "year"], "left")
              .withColumn("_w", F.coalesce(F.col("renting_households"), F.lit(0.0))))
    return joined.groupBy("fips5", "year").agg(
        *[weighted_mean(f"fmr{n}", "_w").alias(f"fmr{n}") for n in BEDROOMS])


def county_fair_rent(normalized: DataFrame, split_rents: DataFrame) -> DataFrame:
    """Whole-county rents stacked with the averaged rents of split counties."""
    whole = normalized.filter(F.col("count") == 1).select(
        "fips5", "year", *[f"fmr{n}" for n in BEDROOMS])
    return whole.unionByName(split_rents)
