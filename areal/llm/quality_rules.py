"""Quality rules that vote or abstain, weighed by how accurate each proves over the corpus.

Most rules look for one kind of fault: they vote bad where they find it and else abstain, so a
text full of symbols isn't excused by its lack of repeated lines. Only plain words speak for a text.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ByteType, LongType, StructField, StructType

from areal.llm.storage import written
from areal.llm.texts import covered, map_texts, window_hashes

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: A word of letters with at most the first one a capital, or a number, in its usual punctuation.
PLAIN_WORD = re.compile(rb"""[('"]*(?:[A-Za-z\x80-\xff][a-z\x80-\xff'-]*|[0-9][0-9.,:/%-]*)[.,;:!?)'"]*""")

#: Each rule: what it measures, up to which value it votes good (if ever), beyond which it votes bad.
#: Else it abstains, as it does where the measure has no value.
RULES: dict[str, tuple[float | None, float]] = {
    "odd_word_share": (0.15, 0.5),
    "symbol_share": (None, 0.04),
    "capital_share": (None, 0.4),
    "repeated_line_share": (None, 0.4),
    "repeated_word_share": (None, 0.2),
    "commonest_word_share": (None, 0.3),
    "mean_word_length": (None, 20.0),
    "exclamation_share": (None, 0.15),
}


def count_repeated_words(words: list[bytes]) -> int:
    """Words inside windows of eight that occur twice or more in the text, the first included."""
    hashes = window_hashes(words, WINDOW)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    if not same.any():
        return 0
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    return int(covered(starts, WINDOW, len(words)).sum())


def _measure(text: bytes) -> tuple:
    words = text.split()
    n = len(words)
    joined = b"".join(words)
    chars = len(joined.decode("utf-8", "replace"))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated_lines = len(lines) - len(set(lines))
    repeated_words = count_repeated_words(words)
    counts = (n, chars, symbols, repeated_lines, repeated_words)
    if not n:
        return (*counts, [0] * len(RULES))
    letters = joined.translate(None, b"0123456789.,;:!?'\"()-" + SYMBOLS)
    capitals = len(letters) - len(letters.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    numbered = np.unique(np.fromiter(map(hash, words), np.int64, n), return_counts=True)[1]
    measures = {
        "odd_word_share": 1 - sum(map(bool, map(PLAIN_WORD.fullmatch, words))) / n,
        "symbol_share": symbols / chars,
        "capital_share": capitals / max(1, len(letters)),
        "repeated_line_share": repeated_lines / len(lines) if len(lines) > 2 else None,
        "repeated_word_share": repeated_words / n,
        "commonest_word_share": int(numbered.max()) / n if n >= MIN_WORDS else None,
        "mean_word_length": chars / n,
        "exclamation_share": text.count(b"!") / n,
    }
    return (*counts, [_vote(measures[rule], *bounds) for rule, bounds in RULES.items()])


def _vote(value: float | None, good: float | None, bad: float) -> int:
    if value is None:
        return 0
    return -1 if value > bad else int(good is not None and value <= good)


def rule_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over distinct vote patterns; no labels are needed.

    `votes` has a row for each pattern and a column for each rule (1 good, -1 bad, 0 abstains),
    `counts` the number of documents with each. Returns the posterior probability of good for
    each pattern and each rule's accuracy: how often it is right where it votes. Abstaining is
    no evidence. A rule gains weight where others agree with it and loses weight where they
    don't. In the start any bad vote counts against a document, which fixes the good group.
    """
    good = np.where((votes == -1).any(axis=1), 0.1, 0.95)
    for _ in range(rounds):
        right = (good * counts) @ (votes == 1) + ((1 - good) * counts) @ (votes == -1)
        accuracy = np.clip((right + 0.9) / (counts @ (votes != 0) + 1), 0.001, 0.999)
        good = 1 / (1 + np.exp(-votes @ np.log(accuracy / (1 - accuracy))))
    return good, accuracy


def judge_quality(records: DataFrame, keep: dict[str, Column], text: Column) -> DataFrame:
    """Counts, the base rules' verdict and the probability that a text is good.

    The rules' votes form at most 2 * 2 ** len(RULES) patterns. Their counts over the whole corpus
    go to the driver, which estimates the rules' accuracies; each document then gets the
    probability of its pattern. Null and empty texts have no words and fail the base rules. Texts
    of any length are measured whole, repeated rows are judged alike, and an empty table gives an
    empty one.
    Returns the columns of `keep`, COUNTS, base_failed, probability and kept.
    """
    fields = StructType([*[StructField(name, LongType()) for name in COUNTS], StructField("votes", ArrayType(ByteType()))])
    wrapped = {"kept_columns": F.struct(*[c.alias(name) for name, c in keep.items()])}
    start: Callable = lambda: _measure
    rows = written(map_texts(records, wrapped, text, fields, start).withColumn("pattern", F.concat_ws(",", "votes")).drop("votes"), "votes")
    patterns = rows.groupBy("pattern").count().orderBy("pattern").collect()
    posterior = F.lit(None).cast("double")
    if patterns:
        votes = np.array([[int(v) for v in x.pattern.split(",")] for x in patterns])
        good, _ = rule_accuracies(votes, np.array([x["count"] for x in patterns], float))
        table = F.create_map(*[F.lit(v) for x, p in zip(patterns, good, strict=True) for v in (x.pattern, float(p))])
        posterior = table[F.col("pattern")]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rows.select("kept_columns.*", *COUNTS, failed.alias("base_failed"), posterior.alias("probability")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("probability") >= 0.5)
    )
