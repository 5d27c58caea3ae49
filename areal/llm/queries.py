"""Corpus jobs with production parameters: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areal.llm.decontaminate import find_test_items
from areal.llm.kd_shards import kd_shards
from areal.llm.license_scan import find_licenses
from areal.llm.masked_model import score_texts
from areal.llm.mixing import count_words, mix_sources
from areal.llm.preference_ranking import score_quality
from areal.llm.quality_rules import judge_quality
from areal.llm.repeated_passages import remove_repeats
from areal.llm.similar_texts import alike_texts
from areal.llm.token_files import read_token_files, token_folder, write_token_files

SHARDS = 16
#: Source weights in order of the sources' names, repeating.
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_MOST = 2.0
TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot: 16 shards of near-equal bytes, near in source, language and size."""
    docs = _table(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    keep = {"doc_id": F.col("doc_id"), "size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(text)}
    shards = kd_shards(docs, keep, keep["size"], [F.col("source"), F.col("lang"), F.log(keep["size"])], shards=SHARDS)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    docs = _table(spark, root, "documents").select("doc_id", "source", "text")
    mix = mix_sources(
        docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), F.col("size"), F.col("source"), F.col("doc_id"), MIX_WEIGHTS, MIX_SHARE, MIX_MOST
    )
    return mix.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = _fold(F.col("doc_id")) == 1
    return score_quality(docs, {"doc_id": F.col("doc_id"), "held_out": held_out}, F.col("text"), F.col("doc_id"), training_labels(labels))


def _fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 3


def training_labels(labels: DataFrame) -> DataFrame:
    """One quality label for each document outside the held-out fold; a document labelled both ways has none."""
    rows = labels.where((_fold(F.col("doc_id")) != 1) & F.col("quality").isin(0, 1))
    both = rows.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
    return both.where(F.col("quality") == F.col("other")).drop("other")


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Text counts, base rules and the voted quality verdict of every document."""
    return judge_quality(_table(spark, root, "documents"), {"doc_id": F.col("doc_id")}, F.col("text"))


def find_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents share windows of ten words with which benchmark items."""
    bench = _table(spark, root, "benchmark")
    found = find_test_items(_table(spark, root, "documents"), {"doc_id": F.col("doc_id")}, F.col("text"), bench, F.col("item_id"), F.col("text"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def store_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to seekable files and read back where each lies."""
    return tokenize_documents(_table(spark, root, "documents"))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token files of `docs`, read back; the tokenizer's folder defaults to TOKENIZER_DIR."""
    tokenizer = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER}"
    return read_token_files(write_token_files(docs, F.col("doc_id"), F.col("text"), tokenizer, END_ID, token_folder(docs)))


def link_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near copies (five-word shingles, similarity 0.8) and its number of links."""
    docs = _table(spark, root, "documents")
    return alike_texts(docs, {"doc_id": F.col("doc_id")}, F.col("doc_id"), F.col("text"))


def cut_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the sentences and lines that an earlier one has, and where they stood."""
    docs = _table(spark, root, "documents")
    return remove_repeats(docs, {"doc_id": F.col("doc_id")}, F.col("doc_id"), F.col("text"))


def score_fluency(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pseudo-likelihood under a network trained on all documents."""
    return score_texts(_table(spark, root, "documents"), {"doc_id": F.col("doc_id")}, F.col("text"))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of every document: how many places, the first and last, and all labels."""
    found = find_licenses(_table(spark, root, "documents"), {"doc_id": F.col("doc_id")}, F.col("text"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base = F.col("phrases.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").cast("long").alias("first_word"),
        F.array_max("phrases.word").cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"),
    )
