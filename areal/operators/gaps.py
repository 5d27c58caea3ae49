"""Estimates for cells that a panel lacks, and how far off such estimates are.

A cell is seen as its distance from the year's median, in standard deviations of its measure. Two
things tell about it: the other measures of the same region and year, and the same measure in the
region's other years. How each goes with the cell is learned from all regions as one matrix of
correlations. Its size depends on the number of measures only, so it is the one thing that
every task gets; the panel itself stays in Spark.

To measure the error, a tenth of the known cells, chosen by a hash of their keys, is hidden and
estimated from the rest, beside the estimates for the whole panel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areal.operators.profile import correlation_columns, long_values

CELL = ["coc_number", "year", "measure"]
HIDDEN_SHARE = 10
# Correlations count as if this many rows without any had been seen too.
DOUBT = 20.0
# Share of a cell's variance, relative to its correlations, that nothing else explains.
NOISE = 1.0


def panel_cells(panel: DataFrame) -> DataFrame:
    """``coc_number, year, measure, value``: repeated panel rows make one cell, their mean."""
    measures = [c for c in correlation_columns(panel) if c != "year"]
    keyed = panel.filter(F.col("coc_number").isNotNull() & F.col("year").isNotNull())
    return (long_values(keyed, measures, ["coc_number", "year"]).withColumnRenamed("variable", "measure")
            .groupBy(*CELL).agg(F.avg("value").alias("value")))


def _distances(cells: DataFrame) -> DataFrame:
    """Each cell twice, without (``trial``) and with the hidden cells, and how far it is from its median."""
    hidden = F.pmod(F.xxhash64(*CELL), F.lit(HIDDEN_SHARE)) == 0
    both = cells.withColumn("trial", F.explode(F.array(F.lit(False), F.lit(True))))
    seen = both.withColumn("seen", F.when(~(F.col("trial") & hidden), F.col("value")))
    whole = seen.groupBy("trial", "measure").agg(
        F.median("seen").alias("middle"), F.avg("seen").alias("average"), F.min("seen").alias("lowest"),
        F.max("seen").alias("highest"), F.stddev_pop("seen").alias("spread"))
    yearly = seen.groupBy("trial", "measure", "year").agg(F.median("seen").alias("year_middle"), F.avg("seen").alias("year_average"))
    # One row per measure and year, whatever the number of regions.
    known = seen.join(F.broadcast(yearly.join(whole, ["trial", "measure"])), ["trial", "measure", "year"])
    own = Window.partitionBy("trial", "coc_number", "measure")
    gap = F.when(F.col("lowest") < F.col("highest"), (F.col("seen") - F.col("centre")) / F.col("spread"))
    others = F.sum("gap").over(own) - F.coalesce("gap", F.lit(0.0))
    count = F.count("gap").over(own) - F.col("gap").isNotNull().cast("int")
    return (known.withColumn("centre", F.coalesce("year_middle", "middle"))
            .withColumn("plain", F.coalesce("year_average", "average"))
            .withColumn("gap", gap).withColumn("elsewhere", F.try_divide(others, count)))


def _arrays(rows: pd.DataFrame) -> np.ndarray:
    """Per row the gaps of all measures, then those of the region's other years; NaN where unknown."""
    return np.array([[*a, *b] for a, b in zip(rows["gaps"], rows["elsewhere"])], dtype=float)


def _partial_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[bool, np.ndarray] = {}
    for rows in batches:
        for trial, part in rows.groupby("trial"):
            values = _arrays(part)
            known = (~np.isnan(values)).astype(float)
            values = np.nan_to_num(values)
            sums[trial] = sums.get(trial, 0) + np.stack([values.T @ values, known.T @ known])
    for trial, (products, counts) in sums.items():
        i, j = np.indices(products.shape).reshape(2, -1)
        yield pd.DataFrame({"trial": trial, "i": i, "j": j, "product": products.ravel(), "n": counts.ravel()})


def _correlations(rows: DataFrame, size: int) -> dict[bool, np.ndarray]:
    """How the known values go together, per trial; ``size`` squared numbers each."""
    sums = (rows.mapInPandas(_partial_products, "trial boolean, i int, j int, product double, n double")
            .groupBy("trial", "i", "j").agg((F.sum("product") / (F.sum("n") + DOUBT)).alias("c")).toPandas())
    found = {}
    for trial, part in sums.groupby("trial"):
        matrix = np.zeros((size, size))
        matrix[part["i"], part["j"]] = part["c"]
        # Pairs are known in different rows; without negative parts the matrix fits together.
        weights, axes = np.linalg.eigh((matrix + matrix.T) / 2)
        found[bool(trial)] = (axes * np.maximum(weights, 0)) @ axes.T
    return found


def cell_estimates(cells: DataFrame) -> DataFrame:
    """An estimate for every cell, from all other cells: with and without the hidden ones.

    Columns: ``trial, coc_number, year, measure, value, seen, estimate, plain``. In a trial the
    hidden cells have no ``seen`` value. ``plain`` is the year's mean. Estimates stay within the
    measure's known range and are null for a measure without any value.
    """
    distances = _distances(cells)
    row = ["trial", "coc_number", "year"]
    # All rows of the panel have the same measures, so places in the sorted lists agree.
    listed = F.array_sort(F.collect_list(F.struct("measure", "gap", "elsewhere")))
    rows = distances.groupBy(*row).agg(listed.alias("cells")).select(
        *row, F.col("cells.measure").alias("measures"), F.col("cells.gap").alias("gaps"), F.col("cells.elsewhere").alias("elsewhere"))
    measures = cells.select("measure").distinct().count()
    correlations = _correlations(rows, 2 * measures)

    def estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            expected = []
            for trial, values in zip(part["trial"], _arrays(part)):
                # A known cell needs no estimate, so it may take part in its own.
                matrix, known = correlations[trial], ~np.isnan(values)
                inner = matrix[np.ix_(known, known)] + NOISE * np.eye(known.sum())
                expected.append(matrix[:measures, known] @ np.linalg.solve(inner, values[known]))
            yield part[[*row, "measures"]].assign(expected=expected)

    expected = (rows.mapInPandas(estimate, "trial boolean, coc_number string, year int, measures array<string>, expected array<double>")
                .select(*row, F.explode(F.arrays_zip("measures", "expected")).alias("e"))
                .select(*row, F.col("e.measures").alias("measure"), "e.expected"))
    value = F.col("centre") + F.col("expected") * F.coalesce("spread", F.lit(0.0))
    return distances.join(expected, [*row, "measure"]).select(
        *row, "measure", "value", "seen", _within(value).alias("estimate"), "plain")


def _within(value: Column) -> Column:
    return F.when(F.col("lowest").isNotNull(), F.greatest("lowest", F.least(F.col("highest"), value)))


def hidden_errors(estimates: DataFrame) -> DataFrame:
    """Mean absolute error on the hidden cells per measure, beside that of the year's mean."""
    hidden = estimates.filter(F.col("trial") & F.col("seen").isNull() & F.col("value").isNotNull())
    return hidden.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n_hidden"), F.avg(F.abs(F.col("estimate") - F.col("value"))).alias("typical_error"),
        F.avg(F.abs(F.col("plain") - F.col("value"))).alias("error_of_mean"))


def fill_panel_gaps(panel: DataFrame) -> DataFrame:
    """Every cell of the panel, estimated where it has no value.

    Columns: ``coc_number, year, measure, value, filled, typical_error``; the last is the mean
    absolute error of such estimates in the measure's unit, null if none of its cells was hidden.
    """
    estimates = cell_estimates(panel_cells(panel))
    return (estimates.filter(~F.col("trial"))
            .join(F.broadcast(hidden_errors(estimates)), "measure", "left")
            .select("coc_number", "year", "measure", F.coalesce("value", "estimate").alias("value"),
                    F.col("value").isNull().alias("filled"), "typical_error"))
