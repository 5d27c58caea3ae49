"""Language-model scores from a small network that predicts each word from both sides.

All words of the corpus are counted in a table of its own, which grows with the corpus. The
network gives the probability of a word's class from the words around it. The most frequent words
have classes of their own, other frequent ones share a class with words of like frequency, and
rare ones with words of like form; the number of classes grows with the vocabulary. Within a class,
words have their corpus frequencies. So the probabilities of all words add up to 1.

Tasks hold the frequent words only: at most FREQUENT of them, since each makes up at least that
part of all words. The counts of rare words are joined to the texts that hold them; no rare word
is frequent enough to crowd one task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from areal.llm.storage import written
from areal.llm.texts import map_texts

#: A word is frequent if it is at least one in so many words of the corpus.
FREQUENT = 2**20
#: Classes for each doubling of the vocabulary; half of all hold one frequent word each.
CLASSES_PER_DOUBLING = 8
#: Classes of rare words, by their form.
FORMS = 8
#: Different words that a task remembers or counts before it starts anew.
REMEMBERED = 500_000
#: Words on each side that the network sees.
REACH = 2
WIDTH = 16
#: One word in so many is masked and predicted in training.
MASKED = 8
ROUNDS = 3
BATCH = 512
RATE = 0.5


def word_key(word: bytes) -> int:
    """A signed 64-bit hash of a word."""
    key = xxhash.xxh3_64_intdigest(word)
    return key - 2**64 if key >= 2**63 else key


def form_of(word: bytes) -> int:
    """One of FORMS groups, by the kinds of characters and the length."""
    if word.isalpha():
        return 4 + min(len(word) // 4, 3)
    if any(48 <= c <= 57 for c in word):
        return 0
    if max(word) > 127:
        return 1 if word[-1] > 127 else 2
    return 3


@dataclass
class Vocabulary:
    """The frequent words, most frequent first, and after them the forms of rare ones."""

    keys: np.ndarray
    #: The class of each frequent word and each form.
    classes: np.ndarray
    #: Log of a frequent word's share of its class; for a form, of one occurrence's share.
    shares: np.ndarray
    n_classes: int


class _Places(dict):
    """Remembers each word's place in the vocabulary, up to a bound."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.frequent = dict(zip(vocabulary.keys.tolist(), range(len(vocabulary.keys)), strict=True))

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        place = self.frequent.get(word_key(word))
        self[word] = place = len(self.frequent) + form_of(word) if place is None else place
        return place

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def split_words(text: bytes) -> list[bytes]:
    return text.lower().split()


class MaskedModel:
    """Embeddings for each place of the window, and weights and biases of the classes."""

    def __init__(self, n_classes: int, weights: np.ndarray | None = None):
        #: One class more stands for the edge of a text.
        self.n_classes = n_classes
        rng = np.random.default_rng(0)
        n_inputs = 2 * REACH * (n_classes + 1)
        shape = (n_inputs + n_classes, WIDTH + 1)
        self.weights = (rng.standard_normal(shape) * 0.1).astype(np.float32) if weights is None else weights.astype(np.float32)
        self.inputs = self.weights[:n_inputs]
        self.outputs = self.weights[n_inputs:]
        if weights is None:
            self.outputs[:, WIDTH] = 0

    def _around(self, labels: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Rows of `inputs` for the words on both sides of each place."""
        edge = np.full(REACH, self.n_classes, np.int64)
        padded = np.concatenate([edge, labels, edge])
        steps = [k for k in range(2 * REACH + 1) if k != REACH]
        return np.stack([padded[places + step] + at * (self.n_classes + 1) for at, step in enumerate(steps)], axis=1)

    def _predict(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hidden layer and each class's log-probability."""
        hidden = self.inputs[around[:, 0]].copy()
        for k in range(1, around.shape[1]):
            hidden += self.inputs[around[:, k]]
        np.tanh(hidden, out=hidden)
        hidden[:, WIDTH] = 1
        scores = hidden @ self.outputs.T
        scores -= scores.max(axis=1, keepdims=True)
        return hidden, scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def learn(self, around: np.ndarray, wanted: np.ndarray) -> None:
        """One step of gradient descent on masked words."""
        hidden, scores = self._predict(around)
        error = np.exp(scores)
        error[np.arange(len(wanted)), wanted] -= 1
        error *= RATE / len(wanted) * 8
        back = (error @ self.outputs) * (1 - hidden * hidden)
        self.outputs -= error.T @ hidden
        np.subtract.at(self.inputs, around.ravel(), np.repeat(back, around.shape[1], axis=0))

    def log_likelihood(self, labels: np.ndarray) -> float:
        """Sum over the text's words of the log-probability of each word's class given all others near it."""
        total = 0.0
        for first in range(0, len(labels), 4096):
            places = np.arange(first, min(first + 4096, len(labels)))
            _, scores = self._predict(self._around(labels, places))
            total += float(scores[np.arange(len(places)), labels[places]].sum(dtype=np.float64))
        return total


def count_words(rows: DataFrame) -> DataFrame:
    """How often each word of the column `text` occurs: word (its key), form, n."""

    def table(counts: Counter[bytes]) -> pa.RecordBatch:
        columns = [map(word_key, counts), map(form_of, counts), counts.values()]
        kinds = [(np.int64, "word"), (np.int32, "form"), (np.int64, "n")]
        return pa.RecordBatch.from_arrays([pa.array(np.fromiter(c, kind, len(counts))) for c, (kind, _) in zip(columns, kinds, strict=True)], names=[name for _, name in kinds])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(split_words(text.as_py()))
                if len(counts) > REMEMBERED:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    return rows.select("text").mapInArrow(run, "word long, form int, n long").groupBy("word").agg(F.min("form").alias("form"), F.sum("n").alias("n"))


def classes_of(counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Classes of words in order of frequency: half hold one word each, the others equal parts of what is left."""
    own = min(len(counts), n_classes // 2)
    classes = np.arange(len(counts))
    before = np.cumsum(counts[own:]) - counts[own:]
    classes[own:] = own + before * (n_classes - own) // max(1, int(counts[own:].sum()))
    return classes


def vocabulary_of(counts: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary of a stored table of word counts, and the part of that table with the rare words."""
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = F.col("n") >= math.ceil(total / FREQUENT)
    table = counts.where(frequent).select("word", "n").toPandas().sort_values(["n", "word"], ascending=[False, True])
    n = table["n"].to_numpy(np.int64)
    rare = np.zeros(FORMS, np.int64)
    for form, found in counts.where(~frequent).groupBy("form").agg(F.sum("n")).collect():
        rare[form] = found
    grouped = CLASSES_PER_DOUBLING * math.ceil(math.log2(different + 2))
    classes = np.concatenate([classes_of(n, grouped), grouped + np.arange(FORMS)])
    in_class = np.bincount(classes, np.concatenate([n, rare]), grouped + FORMS)
    shares = np.log(np.concatenate([n, np.ones(FORMS)])) - np.log(np.maximum(in_class[classes], 1))
    # Only classes with words take part.
    numbers = np.maximum(np.cumsum(in_class > 0) - 1, 0)
    return Vocabulary(table["word"].to_numpy(np.int64), numbers[classes], shares, int(numbers[-1]) + 1), counts.where(~frequent).select("word", "n")


def masked_places(text: bytes, n_words: int) -> np.ndarray:
    """Every MASKED-th place, from a start that depends on the text; at least one in any text with words."""
    start = xxhash.xxh3_64_intdigest(text) % max(1, min(MASKED, n_words))
    return np.arange(start, n_words, MASKED)


def train(rows: DataFrame, vocabulary: Vocabulary) -> MaskedModel:
    """Train on every text of the column `text`, each in one of ROUNDS rounds.

    In a round each task trains a copy of the model on its own texts. Spark then averages the
    copies' weights row by row, by the number of words that each has learned from.
    """
    model = MaskedModel(vocabulary.n_classes)
    columns = [f"w{k}" for k in range(WIDTH + 1)]
    for turn in range(ROUNDS):
        before = model.weights.copy()

        def run(batches: Iterable[pa.RecordBatch], before: np.ndarray = before) -> Iterator[pa.RecordBatch]:
            own, places_of = MaskedModel(vocabulary.n_classes, before.copy()), _Places(vocabulary)
            waiting, learned = [], 0

            def step(least: int) -> None:
                nonlocal waiting, learned
                if waiting and sum(len(w) for _, w in waiting) >= least:
                    around, wanted = (np.concatenate(x) for x in zip(*waiting, strict=True))
                    for k in range(0, len(wanted), BATCH):
                        own.learn(around[k : k + BATCH], wanted[k : k + BATCH])
                    learned += len(wanted)
                    waiting = []

            for batch in batches:
                for text in batch.column(0):
                    content = text.as_py()
                    labels = vocabulary.classes[places_of.of(split_words(content))]
                    places = masked_places(content, len(labels))
                    if len(places):
                        waiting.append((own._around(labels, places), labels[places]))
                    step(8 * BATCH)
            step(1)
            if learned:
                table = own.weights.astype(np.float64) * learned
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(table), dtype=np.int32)), pa.array(np.full(len(table), learned)), *[pa.array(x) for x in table.T]], names=["row", "learned", *columns])

        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        copies = part.mapInArrow(run, "row int, learned long, " + ", ".join(f"{c} double" for c in columns))
        summed = copies.groupBy("row").agg(F.sum("learned").alias("learned"), *[F.sum(c).alias(c) for c in columns]).orderBy("row").toPandas()
        if len(summed):
            model = MaskedModel(vocabulary.n_classes, summed[columns].to_numpy() / summed[["learned"]].to_numpy())
    return model


def score_texts(records: DataFrame, keep: dict[str, Column], text: Column) -> DataFrame:
    """Score every text by how well its words follow from the words on both sides.

    Returns the columns of `keep`, n_words, log_likelihood (the sum of all words' conditional
    log-probabilities) and per_word (its mean). Null and empty texts have no words, the sum 0 and
    no mean. Repeated rows get equal scores.
    """
    texts = records.select(F.coalesce(text.cast("binary"), F.lit(b"")).alias("text"))
    vocabulary, rare_counts = vocabulary_of(written(count_words(texts), "word-counts"))
    weights = train(texts, vocabulary).weights
    n_frequent = len(vocabulary.keys)

    def start() -> Callable[[bytes], tuple]:
        own, places_of = MaskedModel(vocabulary.n_classes, weights), _Places(vocabulary)

        def of_text(content: bytes) -> tuple:
            words = split_words(content)
            places = places_of.of(words)
            total = own.log_likelihood(vocabulary.classes[places]) + float(vocabulary.shares[places].sum())
            return len(words), total, [word_key(words[k]) for k in np.flatnonzero(places >= n_frequent)]

        return of_text

    fields = StructType([StructField("n_words", LongType()), StructField("known", DoubleType()), StructField("rare", ArrayType(LongType()))])
    row = {"kept": F.struct(*[c.alias(name) for name, c in keep.items()]), "row": F.monotonically_increasing_id()}
    scored = written(map_texts(records, row, text, fields, start), "scored-texts")
    # What a rare word's own count adds to the score of each text that holds it.
    added = scored.select("row", F.explode("rare").alias("word")).join(rare_counts, "word").groupBy("row").agg(F.sum(F.log("n")).alias("added"))
    total = F.col("known") + F.coalesce("added", F.lit(0.0))
    return scored.drop("rare").join(added, "row", "left").select("kept.*", "n_words", total.alias("log_likelihood"), F.try_divide(total, "n_words").alias("per_word"))
