"""Homelessness count workbook, stored one row per cell.

Each sheet of the workbook is one year; a sheet row is the cells that share
``(sheet, row_num)``. Rows carry ``CoC Number``, ``CoC Name``, ``CoC Category``
(latest year only) and one count column per category named ``<Category>, <year>``.
Footnote rows have text under ``CoC Number`` and no name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUMBER_HEADER = "CoC Number"
NAME_HEADER = "CoC Name"
CATEGORY_HEADER = "CoC Category"
ID_HEADERS = (NUMBER_HEADER, NAME_HEADER, CATEGORY_HEADER)
CODE_LENGTH = 6
OVERALL_CATEGORY = "Overall Homeless"
# Region code prefixes of territories left out of the category table, and one code
# the category table excludes by name.
CATEGORY_EXCLUDED_PREFIXES = ("GU", "MP", "VI", "PR")
CATEGORY_EXCLUDED_CODE = "MO-604a"


def sheet_year() -> F.Column:
    """The sheet name as a year when it parses as a number, else null."""
    return F.trim(F.col("sheet")).try_cast("double").cast("int")


def year_sheets(cells: DataFrame) -> DataFrame:
    """Year sheets in ascending code-point order of their names, with positions."""
    sheets = (cells.select("sheet").distinct()
              .filter(F.trim(F.col("sheet")).try_cast("double").isNotNull()))
    return sheets.select("sheet", F.row_number().over(Window.orderBy("sheet"))
                         .cast("int").alias("position"))


def _sheet_rows(cells: DataFrame) -> DataFrame:
    """Year-sheet cells with their row's code, name and category attached."""
    row = Window.partitionBy("sheet", "row_num")
    header, value = F.col("header"), F.col("value")
    return (cells.withColumn("year", sheet_year())
            .filter(F.col("year").isNotNull())
            .withColumn("_number", F.max(F.when(header == NUMBER_HEADER, value)).over(row))
            .withColumn("_name", F.max(F.when(header == NAME_HEADER, value)).over(row))
            .withColumn("_category", F.max(F.when(header == CATEGORY_HEADER, value)).over(row))
            .filter(F.col("_name").isNotNull())
            .withColumn("coc_number", F.substring("_number", 1, CODE_LENGTH)))


def category_name(header: F.Column, year: F.Column) -> F.Column:
    """Header with a trailing ``, <year>`` removed."""
    return F.regexp_replace(header, F.concat(F.lit(", "), year.cast("string"), F.lit("$")),
                            F.lit(""))


def counts_long(rows: DataFrame, *keep: str) -> DataFrame:
    """Long counts from cells that already carry their row's code and name."""
    return (rows.filter(~F.col("header").isin(*ID_HEADERS))
            .select(*keep, "coc_number", F.col("_name").alias("coc_name"), "year",
                    category_name(F.col("header"), F.col("year")).alias("category"),
                    F.trim(F.col("value")).try_cast("double").alias("count")))


def pit_counts_long(cells: DataFrame) -> DataFrame:
    """One row per region row, year and count category of the year sheets."""
    return counts_long(_sheet_rows(cells))


def count_rows(cells: DataFrame) -> DataFrame:
    """Long counts with the sheet and row they stand in."""
    return counts_long(_sheet_rows(cells), "sheet", "row_num")


def region_categories(cells: DataFrame) -> DataFrame:
    """Region codes with their category, territories left out, no de-duplication."""
    rows = (_sheet_rows(cells).filter(F.col("header") == NAME_HEADER)
            .filter(F.col("_category").isNotNull()))
    excluded = F.substring("coc_number", 1, 2).isin(*CATEGORY_EXCLUDED_PREFIXES)
    return (rows.filter(~excluded & (F.col("coc_number") != CATEGORY_EXCLUDED_CODE))
            .select("coc_number", F.col("_category").alias("coc_category")))


def overall_counts(long_counts: DataFrame) -> DataFrame:
    """Overall homeless count per region code and year; repeats stay."""
    return (long_counts.filter(F.col("category") == OVERALL_CATEGORY)
            .select("coc_number", "year", F.col("count").alias("overall_homeless")))
