"""Homeless counts per state and for the nation, with changes among regions counted twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NATION = "US"


def state_count_trends(counts: DataFrame) -> DataFrame:
    """Totals per area, year and category, and the change since the year before.

    ``counts`` are long counts per region. Only regions counted in both years enter the change,
    so one that is missing in a year never shows up as a change.
    """
    known = (counts.filter(F.col("count").isNotNull() & F.col("coc_number").isNotNull())
             .groupBy("coc_number", "year", "category").agg(F.sum("count").cast("double").alias("n")))
    in_order = Window.partitionBy("coc_number", "category").orderBy("year")
    before = F.when(F.lag("year").over(in_order) == F.col("year") - 1, F.lag("n").over(in_order))
    areas = F.explode(F.array(F.substring("coc_number", 1, 2), F.lit(NATION)))
    rows = known.withColumn("before", before).withColumn("area", areas)
    change = F.sum(F.when(F.col("before").isNotNull(), F.col("n") - F.col("before")))
    return rows.groupBy("area", "year", "category").agg(
        F.sum("n").alias("homeless"), F.count(F.lit(1)).alias("regions"), change.alias("matched_change"),
        F.try_divide(change, F.sum("before")).alias("matched_change_rate"))


def counts_wide(counts: DataFrame) -> DataFrame:
    """One row per region and year with a column for each category, as in the source workbook."""
    # Categories are the workbook's column headers, a few dozen at most.
    names = sorted(r["category"] for r in counts.select("category").distinct().collect() if r["category"] is not None)
    columns = [F.max(F.when(F.col("category") == name, F.col("count"))).alias(name) for name in names]
    return counts.groupBy("coc_number", "coc_name", "year").agg(*(columns or [F.count(F.lit(1)).alias("rows")]))
