"""Long homelessness counts built while workbook cells arrive as a stream.

Cells of one sheet row may arrive in different batches. A stateful operator keyed by
``(sheet, row_num)`` keeps the row's code and name once seen, and holds count cells
that arrive before both are known. When code and name are both present, held and
later count cells are emitted once each; a row whose name cell is empty (a footnote)
emits nothing. State per row is the code, the name and the cells still waiting, so
it stays small however long the stream runs. Typing, the category name and the code
cut happen afterwards in built-in expressions.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from areal.sources.counts import (CATEGORY_HEADER, CODE_LENGTH, NAME_HEADER, NUMBER_HEADER,
                                  category_name, sheet_year)
from areal.streaming.common import input_table, run_available, stream_locations, table_stream

_CELL_SCHEMA = ("sheet string, row_num bigint, year int, header string, value string, "
                "number string, name string")
_STATE_SCHEMA = "number string, has_number boolean, name string, has_name boolean, pending string"
LONG_COUNTS_SCHEMA = ("coc_number string, coc_name string, year int, category string, "
                      "count double")


def row_completer():
    """Per-row state function for ``applyInPandasWithState``.

    Built inside a factory so that it is shipped to executors by value and needs
    nothing of this package installed there.
    """
    number_header, name_header, category_header = NUMBER_HEADER, NAME_HEADER, CATEGORY_HEADER

    def complete_rows(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
                      ) -> Iterator[pd.DataFrame]:
        """Emit each count cell of a sheet row once its code and name are known."""
        sheet, row_num = key
        if state.exists:
            number, has_number, name, has_name, pending_text = state.get
            pending = json.loads(pending_text)
        else:
            number, has_number, name, has_name, pending = None, False, None, False, []
        for pdf in batches:
            for header, value, cell_year in zip(pdf["header"], pdf["value"], pdf["year"]):
                if header == number_header:
                    number, has_number = value, True
                elif header == name_header:
                    name, has_name = value, True
                elif header != category_header:
                    pending.append([header, value, int(cell_year)])
        out = []
        if has_number and has_name:
            if name is not None:
                out = [(sheet, row_num, y, h, v, number, name) for h, v, y in pending]
            pending = []
        state.update((number, has_number, name, has_name, json.dumps(pending)))
        if out:
            yield pd.DataFrame(out, columns=["sheet", "row_num", "year", "header", "value",
                                             "number", "name"])
    return complete_rows


def long_counts_stream(cells: DataFrame) -> DataFrame:
    """Streaming long counts from a stream of workbook cells."""
    year_cells = (cells.withColumn("year", sheet_year()).filter(F.col("year").isNotNull())
                  .select("sheet", "row_num", "year", "header", "value"))
    rows = year_cells.groupBy("sheet", "row_num").applyInPandasWithState(
        row_completer(), _CELL_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return rows.select(
        F.substring("number", 1, CODE_LENGTH).alias("coc_number"), F.col("name").alias("coc_name"),
        "year", category_name(F.col("header"), F.col("year")).alias("category"),
        F.trim(F.col("value")).try_cast("double").alias("count"))


def run_counts_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available and return the sink's contents."""
    stream = long_counts_stream(table_stream(spark, source, max_files_per_trigger))
    run_available(stream.writeStream.format("parquet").outputMode("append")
                  .option("path", sink), checkpoint)
    return spark.read.schema(LONG_COUNTS_SCHEMA).parquet(sink)


def stream_count_cells(spark: SparkSession, root: str) -> DataFrame:
    """Long homelessness counts from the workbook cells read as a stream."""
    sink, checkpoint = stream_locations(spark, root, "count_cells")
    return run_counts_stream(spark, input_table(root, "pit_cells"), sink, checkpoint)
