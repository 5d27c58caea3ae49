"""From raw documents to token files: quality, near copies, benchmark leaks, source mix, tokens.

Each stage takes what the one before it kept, as a table with the columns of `documents`, and
its result is stored before the next one starts. So a lost executor repeats part of one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areal.llm import queries
from areal.llm.decontaminate import find_test_items
from areal.llm.mixing import count_words, mix_sources
from areal.llm.preference_ranking import score_quality
from areal.llm.similar_texts import alike_texts
from areal.llm.storage import written

#: A document of which test items cover more than this share goes; others lose the shared words.
MOST_COVERED = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality ranking puts below its cut."""
    labels = queries.training_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = score_quality(docs, {"row": F.struct("*")}, F.col("text"), F.col("doc_id"), labels)
    return scored.where("predicted = 1").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies: the one with the lowest id."""
    mark = F.xxhash64(*docs.columns)
    classes = alike_texts(docs, {"of": F.col("doc_id"), "mark": mark}, F.col("doc_id"), F.col("text"))
    leaders = classes.groupBy("of", "mark").agg(F.max("leader").alias("leader"), F.count("*").alias("same")).where("leader")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", mark.alias("own"))
    kept = rows.join(leaders, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("own") == F.col("mark")))
    once = kept.where("same > 1").dropDuplicates(["of", "mark"])
    return kept.where("same = 1").unionByName(once).select("row.*")


def remove_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark; drop documents that are mostly benchmark."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    others = F.struct(*[c for c in docs.columns if c != "text"])
    found = find_test_items(docs, {"row": others}, F.col("text"), items, F.col("item_id"), F.col("text"), clean=True)
    left = found.where(F.col("n_hit") <= MOST_COVERED * F.col("n_words"))
    text = F.col("text_clean")
    new = {"text": text, "n_chars": F.when(F.col("n_hit") > 0, F.length(text)).otherwise(F.col("row.n_chars")).cast("long")}
    return left.select(*[new.get(c, F.col("row").getField(c) if c != "text" else text).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    mixed = mix_sources(docs, count_words(F.col("text")), F.col("source"), F.col("doc_id"), queries.MIX_WEIGHTS, queries.MIX_SHARE, queries.MIX_MOST)
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids to files and say where each one lies."""
    return queries.tokenize_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark", remove_test_items),
    ("mix", mix),
    ("tokens", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
