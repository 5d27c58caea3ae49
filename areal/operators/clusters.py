"""Groups of adjacent regions where a rate is unusually high or low.

Each region is judged together with its neighbours: the sum of their rates is compared with what
as many regions drawn at random from the same year would give.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Standard scores from here on are unusual: one in twenty in a year without any pattern.
UNUSUAL = 1.96


def local_scores(rates: DataFrame, pairs: DataFrame) -> DataFrame:
    """Standard score ``z`` of each region and its neighbours within a year.

    ``rates``: ``coc_number, year, per_1000``, one row per region and year; rows without a rate
    are left out. ``pairs``: ``coc_a, coc_b``, each pair once. ``z`` is null where a year has
    one rate only, where all its rates are equal or where a region borders on all others.
    """
    keys = ["coc_number", "year"]
    year = Window.partitionBy("year")
    known = (rates.filter(F.col("per_1000").isNotNull()).select(*keys, "per_1000")
             .withColumn("n", F.count(F.lit(1)).over(year))
             .withColumn("gap", F.col("per_1000") - F.avg("per_1000").over(year))
             .withColumn("spread", F.when(F.min("per_1000").over(year) < F.max("per_1000").over(year),
                                          F.stddev_pop("per_1000").over(year))))
    beside = pairs.select(F.explode(F.array(
        F.struct(F.col("coc_a").alias("coc_number"), F.col("coc_b").alias("of")),
        F.struct(F.col("coc_b").alias("coc_number"), F.col("coc_a").alias("of")))).alias("p")).select("p.*")
    around = (known.select(*keys, "gap").join(beside, "coc_number")
              .groupBy(F.col("of").alias("coc_number"), "year")
              .agg(F.count(F.lit(1)).alias("others"), F.sum("gap").alias("gaps")))
    k, n = F.coalesce("others", F.lit(0)) + 1, F.col("n")
    chance = F.col("spread") * F.sqrt(F.try_divide(k * (n - k), n - 1))
    return (known.join(around, keys, "left")
            .select(*keys, "per_1000", F.try_divide(F.col("gap") + F.coalesce("gaps", F.lit(0.0)), chance).alias("z")))


def _name_clusters(links: pd.DataFrame) -> pd.DataFrame:
    """The smallest code that each region of one year reaches over the given links."""
    leader: dict[str, str] = {}

    def find(code: str) -> str:
        while leader.setdefault(code, code) != code:
            leader[code] = code = leader[leader[code]]
        return code

    for a, b in zip(links["coc_a"], links["coc_b"]):
        low, high = sorted((find(a), find(b)))
        leader[high] = low
    codes = sorted(leader)
    return pd.DataFrame({"coc_number": codes, "year": links["year"].iloc[0], "cluster": [find(c) for c in codes]})


def homelessness_clusters(rates: DataFrame, pairs: DataFrame) -> DataFrame:
    """Scores of all regions and the clusters of adjacent high or low ones, year by year.

    Takes what ``local_scores`` takes. A cluster has the smallest code among its regions as its
    name. One task links the unusual regions of one year, which are at most the map's regions.
    """
    z = F.col("z")
    scored = local_scores(rates, pairs).withColumn(
        "kind", F.when(z >= UNUSUAL, "high").when(z <= -UNUSUAL, "low"))
    unusual = scored.filter(F.col("kind").isNotNull())
    ends = [unusual.select("year", "kind", F.col("coc_number").alias(c)) for c in ("coc_a", "coc_b")]
    links = pairs.select("coc_a", "coc_b").join(ends[0], "coc_a").join(ends[1], ["year", "kind", "coc_b"])
    clusters = (links.select("year", "coc_a", "coc_b").groupBy("year")
                .applyInPandas(_name_clusters, "coc_number string, year int, cluster string"))
    return (scored.join(clusters, ["coc_number", "year"], "left")
            .select("coc_number", "year", "per_1000", "z", "kind",
                    F.when(F.col("kind").isNotNull(), F.coalesce("cluster", "coc_number")).alias("cluster")))
