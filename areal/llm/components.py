"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areal.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """The lowest member of each node's component, for every node of `links` (columns a, b).

    Each round gives a node the lowest label among its neighbours and then that label's own
    label, which halves the distance to go. Labels are stored after each round.
    """
    once = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = written(once.select(F.explode(F.expr("array(struct(a, b), struct(b as a, a as b))")).alias("x")).select("x.a", "x.b"), "links")
    labels = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near.withColumnRenamed("a", "node"), "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        of_label = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        jumped = written(lower.join(of_label, "label", "left").select("node", "old", F.least("label", F.coalesce("next", "label")).alias("label")), "labels")
        labels = jumped.drop("old")
        if jumped.where("old <> label").isEmpty():
            return labels
