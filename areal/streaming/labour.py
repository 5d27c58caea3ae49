"""County January unemployment maintained while labour lines arrive as a stream.

Lines are parsed and filtered exactly as in the batch job, then deduplicated on
``(county_fips, year)`` with streaming state, so a repeated line - in the same or a
later batch - is counted once, and a late line for an earlier year still lands.
The state holds one key per county and year. Output is appended to a Parquet file
sink, which commits each batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areal.sources.labour import JANUARY, LABOUR_MIN_YEAR, RATE_MEASURE, parse_labour_lines
from areal.streaming.common import input_table, run_available, stream_locations, table_stream

UNEMPLOYMENT_SCHEMA = "county_fips string, year int, unemployment_rate double"


def county_unemployment_stream(lines: DataFrame, month: str = JANUARY) -> DataFrame:
    """Streaming county rates: one row per county and year, repeats dropped."""
    parsed = parse_labour_lines(lines)
    picked = parsed.filter(F.col("series").endswith(RATE_MEASURE)
                           & (F.col("year") >= LABOUR_MIN_YEAR) & (F.col("month") == month))
    return (picked.select(F.substring("series", 6, 5).alias("county_fips"), "year",
                          (F.col("value") / 100).alias("unemployment_rate"))
            .dropDuplicates(["county_fips", "year"]))


def run_unemployment_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available and return the sink's contents."""
    stream = county_unemployment_stream(table_stream(spark, source, max_files_per_trigger))
    run_available(stream.writeStream.format("parquet").outputMode("append")
                  .option("path", sink), checkpoint)
    return spark.read.schema(UNEMPLOYMENT_SCHEMA).parquet(sink)


def stream_labour_unemployment(spark: SparkSession, root: str) -> DataFrame:
    """County January unemployment rates from the labour lines read as a stream."""
    sink, checkpoint = stream_locations(spark, root, "labour_unemployment")
    return run_unemployment_stream(spark, input_table(root, "laus_county"), sink, checkpoint)
