"""County labour-force series and the eviction file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areal.functions.kernels import clean_double

LABOUR_COLUMNS = ("series_id", "year", "period", "value", "footnote_codes")
# Series ending in this measure code hold the unemployment rate.
RATE_MEASURE = "03"
LABOUR_MIN_YEAR = 2010
JANUARY = "M01"


def validate_labour_layout(raw: DataFrame) -> None:
    """Fail unless the table has exactly the five labour-series columns."""
    if tuple(raw.columns) != LABOUR_COLUMNS:
        raise ValueError(f"labour series must have columns {LABOUR_COLUMNS}, got {raw.columns}")


def parse_labour_lines(raw: DataFrame) -> DataFrame:
    """Trimmed, typed lines of every series; '-' and empty values become null."""
    value = F.trim(F.col("value"))
    footnote = F.trim(F.col("footnote_codes"))
    return raw.select(
        F.trim(F.col("series_id")).alias("series"),
        F.trim(F.col("year").cast("string")).cast("int").alias("year"),
        F.trim(F.col("period")).alias("month"),
        F.when((value == "-") | (value == ""), None).otherwise(value.try_cast("double"))
        .alias("value"),
        F.when(footnote != "", footnote).alias("footnote"))


def ingest_labour_series(raw: DataFrame, min_year: int = LABOUR_MIN_YEAR) -> DataFrame:
    """Unemployment-rate lines from ``min_year`` on; repeated lines stay."""
    validate_labour_layout(raw)
    lines = parse_labour_lines(raw)
    return lines.filter(F.col("series").endswith(RATE_MEASURE) & (F.col("year") >= min_year))


def county_unemployment(series: DataFrame, month: str = JANUARY) -> DataFrame:
    """One month's rate per county and year as a fraction; repeated lines once."""
    picked = series.filter(F.col("month") == month).select(
        F.substring("series", 6, 5).alias("county_fips"), "year", "value")
    return (picked.groupBy("county_fips", "year")
            .agg((F.max("value") / 100).alias("unemployment_rate")))


def scan_evictions(evictions: DataFrame) -> DataFrame:
    """Eviction counts per county and year; repeated equal rows collapse."""
    return (evictions.select(F.col("geoid").cast("string").alias("county_fips"),
                             F.col("year").cast("int").alias("year"),
                             clean_double("evictions").alias("evictions"),
                             clean_double("eviction_filings").alias("eviction_filings"))
            .dropDuplicates(["county_fips", "year"]))
