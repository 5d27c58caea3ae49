"""Region populations kept current while survey rows arrive as a stream.

Survey rows are filtered to national tracts and the three population variables and
deduplicated with streaming state, so a repeated row counts once whichever batch it
comes in. A second deduplication on ``(tract, year)`` emits one marker per
tract-year, which lets the aggregate tell whether every tract-year of a region has
a population (the region total is null otherwise) without a distinct count. Rows
join the static tract-to-region assignment, and one streaming aggregate per region
and year keeps the totals. The complete result (one row per region-year) replaces
the sink on every batch, so a rerun of a batch rewrites the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areal.sources.survey import TRACT_POPULATION_VARIABLES, is_national
from areal.streaming.common import input_table, run_available, stream_locations, table_stream

POPULATIONS_SCHEMA = ("coc_number string, year int, coc_pop double, coc_poverty_pop double, "
                      "coc_poverty_rate double")


def region_populations_stream(survey_rows: DataFrame, assignments: DataFrame) -> DataFrame:
    """Streaming region totals from survey rows and a static tract assignment."""
    codes = TRACT_POPULATION_VARIABLES
    rows = (survey_rows
            .filter((F.col("geography") == "tract") & F.col("variable").isin(list(codes.values()))
                    & is_national("geoid"))
            .select(F.col("geoid").alias("tract_fips"), F.col("year").cast("int").alias("year"),
                    "variable", F.col("estimate").cast("double").alias("estimate")))
    values = rows.dropDuplicates(["tract_fips", "variable", "year"]).withColumn(
        "marker", F.lit(0))
    markers = (rows.dropDuplicates(["tract_fips", "year"])
               .select("tract_fips", "year", F.lit(None).cast("string").alias("variable"),
                       F.lit(None).cast("double").alias("estimate"), F.lit(1).alias("marker")))
    assigned = assignments.filter(F.col("coc_number").isNotNull()).select(
        "tract_fips", "year", "coc_number")
    joined = values.unionByName(markers).join(assigned, ["tract_fips", "year"])
    var = F.col("variable")
    pop = F.when(var == codes["tract_pop"], F.col("estimate"))
    poverty = F.when(var == codes["tract_poverty_pop"], F.col("estimate"))
    return joined.groupBy("coc_number", "year").agg(
        F.sum("marker").alias("tract_years"),
        F.count(pop).alias("tract_years_with_pop"),
        F.sum(pop).alias("pop_sum"),
        F.sum(poverty).alias("poverty_sum"))


def finish_populations(totals: DataFrame) -> DataFrame:
    """Region populations from the streaming totals."""
    coc_pop = F.when(F.col("tract_years") == F.col("tract_years_with_pop"), F.col("pop_sum"))
    coc_poverty = F.coalesce(F.col("poverty_sum"), F.lit(0.0))
    return totals.select("coc_number", "year", coc_pop.alias("coc_pop"),
                         coc_poverty.alias("coc_poverty_pop"),
                         F.try_divide(coc_poverty, coc_pop).alias("coc_poverty_rate"))


def run_populations_stream(spark: SparkSession, source: str, assignments: DataFrame,
                           sink: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available and return the current table."""
    totals = region_populations_stream(table_stream(spark, source, max_files_per_trigger),
                                       assignments)

    def replace_sink(batch: DataFrame, _epoch: int) -> None:
        finish_populations(batch).write.mode("overwrite").parquet(sink)

    run_available(totals.writeStream.outputMode("complete").foreachBatch(replace_sink),
                  checkpoint)
    return spark.read.schema(POPULATIONS_SCHEMA).parquet(sink)


def stream_region_populations(spark: SparkSession, root: str) -> DataFrame:
    """Region populations from survey rows read as a stream."""
    from areal.plans.jobs import point_in_polygon_join
    sink, checkpoint = stream_locations(spark, root, "region_populations")
    return run_populations_stream(spark, input_table(root, "acs_estimates"),
                                  point_in_polygon_join(spark, root), sink, checkpoint)
