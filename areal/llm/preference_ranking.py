"""Document quality learned from pairs: which of two documents is the better one."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from areal.llm.storage import written
from areal.llm.texts import map_texts

#: What a score is made of; shares enter by their square root, so that small ones still tell.
FEATURES = (
    "symbols", "bars", "exclamations", "capitals", "digits", "stops", "repeated_neighbours",
    "repeated_lines", "distinct_words", "word_length", "longest_word", "length",
)


def _features(text: bytes) -> tuple[float, ...]:
    words = text.split()
    n = len(words)
    if not n:
        return (0.0,) * len(FEATURES)
    joined = b"".join(words)
    size = len(joined)
    share = lambda chars: math.sqrt((size - len(joined.translate(None, chars))) / size)
    lines = [line for line in text.split(b"\n") if line.strip()]
    neighbours = sum(map(bytes.__eq__, words, words[1:]))
    return (
        share(b"#*$%&@^~_=+<>{}[]\\/"),
        share(b"|"),
        share(b"!?"),
        share(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        share(b"0123456789"),
        share(b".,;:"),
        math.sqrt(neighbours / n),
        math.sqrt(1 - len(set(lines)) / len(lines)),
        math.log(len(set(words))) / math.log(n) if n > 1 else 1.0,
        size / n / 10,
        min(3.0, len(max(words, key=len)) / 30),
        math.log1p(n) / 10,
    )


def text_features(records: DataFrame, keep: dict[str, Column], text: Column) -> DataFrame:
    """The columns of `keep` and one double for each of FEATURES; all 0 for a text without words."""
    fields = StructType([StructField(f"f_{name}", DoubleType()) for name in FEATURES])
    return map_texts(records, keep, text, fields, lambda: _features)


def preference_pairs(rated: DataFrame, partners: int = 8) -> DataFrame:
    """Pairs of a better and a worse row of `rated` (columns features, label 0 or 1), as `better` and `worse`.

    Rows meet where a hash deals them to the same slot. The number of slots grows with the
    larger class, so each row of the smaller class meets about `partners` of the larger one
    and no slot grows with the data.
    """
    counts = {x.label: x["count"] for x in rated.groupBy("label").count().collect()}
    slots = max(1, max(counts.get(0, 0), counts.get(1, 0)) // partners)
    dealt = rated.withColumn("slot", F.pmod(F.xxhash64("features", "tie"), F.lit(slots)))
    side = lambda label, name: dealt.where(F.col("label") == label).select("slot", F.col("features").alias(name))
    return side(1, "better").join(side(0, "worse"), "slot").drop("slot")


def fit_ranking(pairs: DataFrame) -> list[float]:
    """Bradley-Terry weights: the odds that one document beats another are exp(difference of scores).

    That is logistic regression without intercept on the differences of features. Each pair
    enters both ways round. Without pairs every weight is 0.
    """
    way = lambda x, y, label: F.struct(F.zip_with(x, y, lambda a, b: a - b).alias("features"), F.lit(label).alias("label"))
    both = pairs.select(F.explode(F.array(way("better", "worse", 1.0), way("worse", "better", 0.0))).alias("x"))
    rows = written(both.select("x.features", "x.label"), "preference-pairs").withColumn("features", array_to_vector("features"))
    if rows.isEmpty():
        return [0.0] * len(FEATURES)
    model = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=40, tol=1e-5).fit(rows)
    return [float(w) for w in model.coefficients]


def score_quality(records: DataFrame, keep: dict[str, Column], text: Column, doc_id: Column, labels: DataFrame) -> DataFrame:
    """Score every text by weights learned from `labels` (columns doc_id and quality: 1 better, 0 worse).

    Labels meet the features of the texts, never the texts, so no text is shuffled. The raw score that cuts off the worse rows' share of all labelled rows becomes 0.5. Returns
    the columns of `keep`, score (0 to 1) and predicted (1 from 0.5 on). Null and empty texts are
    scored like a text without any word. Without labels of both kinds every score is 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("rated_id"), F.col("quality").cast("int").alias("label"))
    rated = text_features(records, {"own_id": doc_id}, text).join(known, F.col("own_id") == F.col("rated_id"))
    features = F.array(*[F.col(f"f_{name}") for name in FEATURES])
    rated = written(rated.select("label", features.alias("features"), F.monotonically_increasing_id().alias("tie")), "rated-features")
    weights = F.array(*[F.lit(w) for w in fit_ranking(preference_pairs(rated))])

    def raw(features: Column) -> Column:
        return F.aggregate(F.zip_with(features, weights, lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)

    worse = rated.agg(F.avg(1 - F.col("label")).alias("share")).first().share or 0.0
    cut = rated.agg(F.percentile_approx(raw(F.col("features")), F.lit(worse), F.lit(10_000)).alias("cut")).first().cut or 0.0
    rows = text_features(records, {"kept_columns": F.struct(*[c.alias(name) for name, c in keep.items()])}, text)
    score = 1 / (1 + F.exp(cut - raw(features)))
    return rows.select("kept_columns.*", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
