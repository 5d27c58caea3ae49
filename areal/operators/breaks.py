"""Years in which a region's homeless count moves to a new level."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# What a further level costs, in units of the yearly noise times the logarithm of the years.
PENALTY = 3.0
# Costs this close to each other, relatively, count as equal.
EQUAL = 1e-9


def level_starts(counts: Sequence[float]) -> list[int]:
    """First places of the runs of near-equal counts whose cut costs least.

    A run costs its counts' squared distances from their mean and a penalty that grows with
    the noise: half the mean squared step from one count to the next. The best cut of what
    follows a place doesn't depend on what came before, so all cuts are compared in n squared
    steps. Of equally good cuts the one with fewer runs counts, then the one that changes earlier.
    """
    n = len(counts)
    steps = [(b - a) ** 2 for a, b in zip(counts, counts[1:])]
    penalty = PENALTY * (sum(steps) / len(steps) / 2 if steps else 0.0) * math.log(n)
    best: list[tuple[float, int, int]] = [(0.0, 0, n)] * (n + 1)
    for first in range(n - 1, -1, -1):
        chosen, mean, spread = None, 0.0, 0.0
        for end in range(first + 1, n + 1):
            gap = counts[end - 1] - mean
            mean += gap / (end - first)
            spread += gap * (counts[end - 1] - mean)
            cost, runs, _ = best[end]
            offer = (spread + penalty + cost, runs + 1, end)
            if chosen is None or not math.isclose(offer[0], chosen[0], rel_tol=EQUAL) and offer[0] < chosen[0]:
                chosen = offer
            elif math.isclose(offer[0], chosen[0], rel_tol=EQUAL) and offer[1] < chosen[1]:
                chosen = offer
        best[first] = chosen
    starts, place = [], 0
    while place < n:
        starts.append(place)
        place = best[place][2]
    return starts


def count_breaks(overall: DataFrame) -> DataFrame:
    """Runs of years with a steady count per region: coc_number, from_year, to_year, level, change.

    ``overall`` has ``coc_number, year, overall_homeless``. Years without a count are skipped;
    ``change`` is relative to the level before.
    """
    known = (overall.filter(F.col("coc_number").isNotNull() & F.col("overall_homeless").isNotNull())
             .groupBy("coc_number", "year").agg(F.sum("overall_homeless").cast("double").alias("n")))

    def runs(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("year")
        starts = level_starts(rows["n"].tolist())
        parts = [rows.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(rows)])]
        return pd.DataFrame({"coc_number": rows["coc_number"].iloc[0], "from_year": [p["year"].iloc[0] for p in parts],
                             "to_year": [p["year"].iloc[-1] for p in parts], "level": [p["n"].mean() for p in parts]})

    levels = known.groupBy("coc_number").applyInPandas(runs, "coc_number string, from_year int, to_year int, level double")
    before = F.lag("level").over(Window.partitionBy("coc_number").orderBy("from_year"))
    return levels.withColumn("change", F.try_divide("level", before) - 1)
