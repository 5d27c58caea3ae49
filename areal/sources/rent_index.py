"""Monthly ZIP rent index and the tract-to-ZIP residential ratios."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areal.functions.kernels import clean_double

MONTH_COLUMN = re.compile(r"^m(\d{4})_(\d{2})$")


def month_columns(rents: DataFrame) -> list[str]:
    """Names of the monthly value columns, ``mYYYY_MM``."""
    return [c for c in rents.columns if MONTH_COLUMN.match(c)]


def zip_annual_rent(rents: DataFrame) -> DataFrame:
    """Plain mean of each ZIP's present monthly values per year."""
    months = month_columns(rents)
    long = (rents.select(F.col("region_name").cast("string").alias("zip"), *months)
            .unpivot("zip", months, "month", "rent")
            .withColumn("rent", clean_double("rent")))
    return (long.filter(F.col("rent").isNotNull())
            .withColumn("year", F.substring("month", 2, 4).cast("int"))
            .groupBy("zip", "year").agg(F.avg("rent").alias("annual_mean_rent")))


def file_stem(path: F.Column) -> F.Column:
    """File name without folders and extension."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(name, r"\.[^.]*$", "")


def tract_zip_crosswalk(links: DataFrame) -> DataFrame:
    """Typed residential ratios; rows whose ratio is not above 0 are dropped."""
    stem = file_stem(F.col("file_path"))
    ratio = F.trim(F.col("res_ratio")).try_cast("double")
    return (links.select(F.col("zip"), F.col("tract").alias("tract_fips"),
                         F.substring(stem, -4, 4).cast("int").alias("year"),
                         ratio.alias("res_ratio"))
            .filter(F.col("res_ratio") > 0))
