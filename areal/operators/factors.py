"""Least squares of one panel measure on others, with an intercept for each year.

Subtracting each year's means from every measure gives the same coefficients as a separate
intercept per year. What is left to solve is one row of sums, whatever the panel's size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areal.functions.tables import literal_table

OUTCOME = "homeless_per_1000_total_pop"
TERMS = ("avg_fmr2", "rental_vacancy_rate", "coc_unemployment_rate", "coc_poverty_rate")
#: Measures whose scaled cross products have a smaller eigenvalue than this depend on each other.
LEAST_EIGENVALUE = 1e-10


def year_effects_regression(panel: DataFrame, outcome: str = OUTCOME,
                            terms: tuple[str, ...] = TERMS) -> DataFrame:
    """Coefficient and classical standard error per term, over rows with all values present.

    All are null where the data do not determine the coefficients, the errors also where no
    degree of freedom is left.
    """
    names = [*terms, outcome]
    rows = panel.select("year", *[F.col(c).cast("double").alias(c) for c in names]).dropna()
    means = rows.groupBy("year").agg(*[F.avg(c).alias(f"_{c}") for c in names])
    # One row of means per year, whatever the amount of data.
    centred = rows.join(F.broadcast(means), "year").select(
        "year", *names, *[(F.col(c) - F.col(f"_{c}")).alias(f"_{c}") for c in names])
    products = [F.sum(F.col(f"_{a}") * F.col(f"_{b}")) for a in names for b in names]
    sums = centred.agg(F.count(F.lit(1)), F.count_distinct("year"), F.array(*products),
                       F.array(*[F.sum(F.col(c) * F.col(c)) for c in names])).first()
    coefficients, errors = _solve(sums[0], sums[1], sums[2], sums[3])
    return literal_table(panel.sparkSession,
                         [(t, b, e, sums[0]) for t, b, e in zip(terms, coefficients, errors)],
                         "term string, coefficient double, std_error double, n_rows bigint")


def _solve(n: int, years: int, products: list, squares: list) -> tuple[list, list]:
    """Coefficients and errors from the centred cross products; the outcome comes last."""
    size = len(squares)
    unknown = [None] * (size - 1)
    free = n - years - (size - 1)
    if free < 0 or n == 0:
        return unknown, unknown
    table = np.array(products, float).reshape(size, size)
    spread = np.sqrt(np.diag(table)[:-1])
    if (spread <= 1e-10 * np.sqrt(np.array(squares[:-1], float))).any():
        return unknown, unknown
    scaled = table[:-1, :-1] / np.outer(spread, spread)
    if np.linalg.eigvalsh(scaled)[0] < LEAST_EIGENVALUE:
        return unknown, unknown
    inverse = np.linalg.inv(scaled) / np.outer(spread, spread)
    found = inverse @ table[:-1, -1]
    if free == 0:
        return found.tolist(), unknown
    left = max(0.0, table[-1, -1] - found @ table[:-1, -1])
    return found.tolist(), np.sqrt(left / free * np.diag(inverse)).tolist()
