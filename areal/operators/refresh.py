"""A stored panel that late deliveries bring up to date year by year.

Under the store's folder, ``rows`` holds the panel's rows by refresh and year, and ``years``
says for each refresh which earlier one wrote each year's rows. A refresh adds the years that
changed and then its list of years. It replaces nothing, so readers always see a whole panel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

TOLERANCE = 1e-9
YEARS = "year int, written_by int, refresh int"


def store_panel(panel: DataFrame, store: str) -> None:
    """Store a panel by year in a new folder."""
    _add(panel, panel.select("year").distinct().withColumn("written_by", F.lit(0)), store, 0)


def _add(rows: DataFrame, years: DataFrame, store: str, refresh: int) -> None:
    rows.write.partitionBy("year").parquet(f"{store}/rows/refresh={refresh}")
    years.coalesce(1).write.parquet(f"{store}/years/refresh={refresh}")


def _latest_years(spark: SparkSession, store: str) -> DataFrame:
    years = spark.read.schema(YEARS).parquet(f"{store}/years")
    return years.filter(F.col("refresh") == _last_refresh(spark, store))


def _last_refresh(spark: SparkSession, store: str) -> int:
    return spark.read.schema(YEARS).parquet(f"{store}/years").agg(F.max("refresh")).first()[0] or 0


def stored_panel(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """The panel as the last refresh left it, with the columns of ``schema``."""
    fields = [f for f in schema.fields if f.name != "year"]
    layout = StructType([*fields, StructField("refresh", IntegerType()), StructField("year", IntegerType())])
    rows = spark.read.schema(layout).parquet(f"{store}/rows")
    # One row per year, whatever the panel's size.
    current = F.broadcast(_latest_years(spark, store).select(F.col("year").alias("_year"), "written_by"))
    on = F.col("year").eqNullSafe(F.col("_year")) & (F.col("refresh") == F.col("written_by"))
    return rows.join(current, on, "left_semi").select(*schema.names)


def _same(schema: StructType) -> Column:
    """Whether rows ``a`` and ``b`` agree in all columns, numbers up to rounding."""
    def agree(field: StructField) -> Column:
        a, b = F.col(f"a.{field.name}"), F.col(f"b.{field.name}")
        if not isinstance(field.dataType, DoubleType):
            return a.eqNullSafe(b)
        near = F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b))
        return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))
    return reduce(Column.__and__, map(agree, schema.fields))


def refresh_panel(panel: DataFrame, store: str) -> DataFrame:
    """Bring the stored panel up to date with ``panel``, rewriting only years that changed.

    One row per year of the new panel: its rows, how many of them the stored panel did not
    have, and whether the year was written again. A year is also written again if the stored
    panel has rows of it that the new one lacks.
    """
    spark, schema = panel.sparkSession, panel.schema
    old = stored_panel(spark, store, schema)
    same = _same(schema)

    def per_year(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("year").agg(F.count(F.lit(1)).alias(name))

    counts = [
        per_year(panel, "total_rows"), per_year(old, "old_rows"),
        per_year(panel.alias("a").join(old.alias("b"), same, "left_anti"), "changed_rows"),
        per_year(old.alias("a").join(panel.alias("b"), same, "left_anti"), "lost_rows"),
    ]
    stacked = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), counts)
    merged = stacked.groupBy("year").agg(*[
        F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c)
        for c in ("total_rows", "old_rows", "changed_rows", "lost_rows")])
    stale = ((F.col("changed_rows") > 0) | (F.col("lost_rows") > 0)
             | (F.col("total_rows") != F.col("old_rows")))
    refresh = _last_refresh(spark, store) + 1
    # One row per year of the panel; kept, since the comparison must precede the writing.
    found = [tuple(r) for r in merged.withColumn("rewritten", stale).select(
        "year", "total_rows", "changed_rows", "rewritten").collect()]
    report = spark.createDataFrame(
        found, "year int, total_rows long, changed_rows long, rewritten boolean")
    if any(r[3] for r in found):
        again = F.broadcast(report.filter("rewritten").select(F.col("year").alias("_year")))
        rows = panel.join(again, F.col("year").eqNullSafe(F.col("_year")), "left_semi")
        before = _latest_years(spark, store).select(F.col("year").alias("_year"), "written_by")
        years = (report.filter("total_rows > 0")
                 .join(before, F.col("year").eqNullSafe(F.col("_year")), "left")
                 .select("year", F.when(F.col("rewritten"), F.lit(refresh))
                         .otherwise(F.col("written_by")).alias("written_by")))
        _add(rows, years, store, refresh)
    return report.filter("total_rows > 0")
