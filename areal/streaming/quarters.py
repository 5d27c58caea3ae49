"""Quarterly county unemployment kept current while monthly labour lines arrive as a stream.

The state of a county's quarter is six numbers: unemployed people and labour force of its three
months. A repeated line changes none of them, so it counts once without its being remembered,
and a late line corrects its quarter however late it comes.

Each batch appends the quarters that it changed to the sink, with its own number; the latest
row of a quarter counts. A batch that is repeated after a failure appends equal rows, so the
result stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areal.sources.labour import LABOUR_MIN_YEAR, parse_labour_lines
from areal.streaming.common import input_table, run_available, stream_locations, table_stream

# Last two characters of a series: what it measures.
MEASURES = {"unemployed": "04", "labour_force": "06"}
KEYS = ["county_fips", "year", "quarter"]
QUARTERS_SCHEMA = ("county_fips string, year int, quarter int, months int, unemployed double, "
                   "labour_force double, unemployment_rate double")


def quarter_months(lines: DataFrame) -> DataFrame:
    """Both measures of each month of a quarter, from raw labour lines: static or a stream."""
    parsed = parse_labour_lines(lines).filter(
        F.right("series", F.lit(2)).isin(list(MEASURES.values()))
        & (F.col("year") >= LABOUR_MIN_YEAR) & F.col("month").rlike("^M(0[1-9]|1[0-2])$"))
    month = F.substring("month", 2, 2).cast("int") - 1
    values = [F.max(F.when((F.right("series", F.lit(2)) == code) & (month % 3 == place), F.col("value"))).alias(f"{name}_{place}")
              for name, code in MEASURES.items() for place in range(3)]
    return parsed.groupBy(F.substring("series", 6, 5).alias("county_fips"), "year",
                          (F.floor(month / 3) + 1).cast("int").alias("quarter")).agg(*values)


def finish_quarters(months: DataFrame) -> DataFrame:
    """Means over the months that have both measures, and their ratio."""
    places = range(3)
    whole = [F.col(f"unemployed_{p}").isNotNull() & F.col(f"labour_force_{p}").isNotNull() for p in places]
    count = sum((has.cast("int") for has in whole), F.lit(0))

    def mean(name: str) -> F.Column:
        parts = (F.when(whole[p], F.col(f"{name}_{p}")).otherwise(0.0) for p in places)
        return F.try_divide(sum(parts, F.lit(0.0)), count)

    return months.select(*KEYS, count.alias("months"), *[mean(name).alias(name) for name in MEASURES],
                         F.try_divide(mean("unemployed"), mean("labour_force")).alias("unemployment_rate"))


def run_quarters_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available and return the current quarters."""
    months = quarter_months(table_stream(spark, source, max_files_per_trigger))

    def append_changes(batch: DataFrame, number: int) -> None:
        finish_quarters(batch).withColumn("batch", F.lit(number).cast("long")).write.mode("append").parquet(sink)

    run_available(months.writeStream.outputMode("update").foreachBatch(append_changes), checkpoint)
    changes = spark.read.schema(f"{QUARTERS_SCHEMA}, batch long").parquet(sink)
    values = [c for c in changes.columns if c not in (*KEYS, "batch")]
    latest = changes.groupBy(*KEYS).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
    return latest.select(*KEYS, "latest.*")


def labour_quarters(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly unemployment per county from labour lines read as a stream."""
    sink, checkpoint = stream_locations(spark, root, "labour_quarters")
    return run_quarters_stream(spark, input_table(root, "laus_county"), sink, checkpoint)
