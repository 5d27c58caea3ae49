"""For each region the others most alike in housing and economic conditions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONDITIONS = ("avg_fmr2", "rental_vacancy_rate", "share_rent_over_30_pct_inc",
              "coc_unemployment_rate", "coc_poverty_rate", "shr_hh_with_snap")
PEERS = 5
# Regions with fewer conditions in common are not compared.
FEWEST_SHARED = 3
# Distances this close to each other count as equal.
EQUAL = 1e-9


def nearest_rows(values: np.ndarray, count: int = PEERS) -> list[list[tuple[int, float]]]:
    """For each row the ``count`` nearest others with their distances, nearest first.

    Columns are divided by their standard deviation; those without any are left out. The
    distance is the root of the mean squared difference over the columns that both rows have.
    Of equally near rows the first comes first.
    """
    known = ~np.isnan(values)
    usable = [c for c in range(values.shape[1]) if np.unique(values[known[:, c], c]).size > 1]
    known = known[:, usable]
    scaled = np.where(known, values[:, usable] / np.nanstd(values[:, usable], axis=0), 0.0)
    found = []
    for i in range(len(values)):
        both = known & known[i]
        shared = both.sum(axis=1)
        squares = np.where(both, scaled - scaled[i], 0.0) ** 2
        far = np.sqrt(squares.sum(axis=1) / np.maximum(shared, 1))
        far[(shared < FEWEST_SHARED) | (np.arange(len(values)) == i)] = np.inf
        chosen = []
        while len(chosen) < count and np.isfinite(far.min()):
            best = int(np.flatnonzero(far <= far.min() + EQUAL)[0])
            chosen.append((best, float(far[best])))
            far[best] = np.inf
        found.append(chosen)
    return found


def region_peers(panel: DataFrame) -> DataFrame:
    """The nearest regions of the same year: ``coc_number, year, rank, peer, distance``.

    ``panel`` has ``coc_number``, ``year`` and the ``CONDITIONS``; repeated rows of a region and
    year count once. One task compares the regions of one year, row by row against all.
    """
    rows = (panel.filter(F.col("coc_number").isNotNull() & F.col("year").isNotNull())
            .groupBy("coc_number", "year").agg(*[F.max(F.col(c).cast("double")).alias(c) for c in CONDITIONS]))

    def compare(year: pd.DataFrame) -> pd.DataFrame:
        year = year.sort_values("coc_number", ignore_index=True)
        codes, found = year["coc_number"], nearest_rows(year[list(CONDITIONS)].to_numpy(float))
        return pd.DataFrame([(codes[i], year["year"][0], rank, codes[j], distance) for i, peers in enumerate(found)
                             for rank, (j, distance) in enumerate(peers, 1)],
                            columns=["coc_number", "year", "rank", "peer", "distance"])

    return rows.groupBy("year").applyInPandas(compare, "coc_number string, year int, rank int, peer string, distance double")
