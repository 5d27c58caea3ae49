"""Delimited text inputs: CSV files and the tab-separated labour series.

Text files are read with every column as a string, because type inference drops
leading zeros from codes such as ``01752``; declared columns are then converted with
``try_cast`` so that an unparsable cell becomes null instead of failing the job.
Empty cells and ``NA`` are missing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areal.sources.labour import LABOUR_COLUMNS

MISSING_TOKENS = ("", "NA")


def scan_csv(spark: SparkSession, path: str, types: Mapping[str, str] | None = None,
             rename: Mapping[str, str] | None = None) -> DataFrame:
    """CSV with a header row; ``types`` maps column names to Spark types to cast to.

    Columns keep their text otherwise. ``rename`` renames columns after reading
    (for example ``{"eviction.filings": "eviction_filings"}``).
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    out = raw.select(*[F.when(~F.trim(F.col(f"`{c}`")).isin(*MISSING_TOKENS),
                              F.col(f"`{c}`")).alias(c) for c in raw.columns])
    for name, new in (rename or {}).items():
        out = out.withColumnRenamed(name, new)
    for name, spark_type in (types or {}).items():
        out = out.withColumn(name, F.trim(F.col(f"`{name}`")).try_cast(spark_type))
    return out


def scan_labour_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated labour lines (header skipped) in the five raw labour columns."""
    raw = spark.read.option("sep", "\t").option("header", True).csv(path)
    if len(raw.columns) != len(LABOUR_COLUMNS):
        raise ValueError(f"labour file must have {len(LABOUR_COLUMNS)} columns, got {raw.columns}")
    named = raw.toDF(*LABOUR_COLUMNS)
    return named.withColumn("year", F.trim(F.col("year")).try_cast("int"))


def discover_inputs(spark: SparkSession, folder: str, extensions: tuple[str, ...] = (".shp", ".gdb"),
                    exclude: str | None = "metadata") -> DataFrame:
    """Manifest of input files under ``folder`` (recursively) with the year in their path.

    Lists files with the ``binaryFile`` source without reading their content, keeps
    the given extensions (a ``.gdb`` folder counts as one input) and drops paths
    containing ``exclude``. ``year`` is the first
    number in the path below ``folder``, null unless it has four digits.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(folder).select("path", "length", "modificationTime"))
    # A file geodatabase is a folder: its files stand for the folder itself.
    folder_entry = F.regexp_extract("path", r"^(.*?\.gdb)/", 1)
    listing = (listing.withColumn("path", F.when(folder_entry != "", folder_entry)
                                  .otherwise(F.col("path")))
               .groupBy("path").agg(F.sum("length").alias("length"),
                                    F.max("modificationTime").alias("modificationTime")))
    path = F.col("path")
    keep = F.lit(False)
    for ext in extensions:
        keep = keep | path.endswith(ext)
    if exclude:
        keep = keep & ~path.contains(exclude)
    base = folder.rstrip("/").split("://")[-1]
    relative = F.regexp_replace(path, r"^.*?" + _regex_escape(base) + "/?", "")
    digits = F.regexp_extract(relative, r"(\d+)", 1)
    return listing.filter(keep).select(
        "path", F.when(F.length(digits) == 4, digits.cast("int")).alias("year"),
        "length", "modificationTime")


def _regex_escape(text: str) -> str:
    import re
    return re.escape(text)
