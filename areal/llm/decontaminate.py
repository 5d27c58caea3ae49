"""Benchmark passages in training documents, found by a suffix automaton of the test items."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areal.llm.storage import worker_address, written

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WINDOW = 10
#: Words of test items that one automaton holds; more items take more passes over the documents.
AUTOMATON_WORDS = 500_000


def split_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters in lower case, digits and all non-ASCII characters."""
    return WORD.findall(text.lower())


class SuffixAutomaton:
    """All substrings of several word sequences, with the items that hold each window of words."""

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int = WINDOW):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = []
        for name, text in items:
            if sequence := [self.numbers.setdefault(w, len(self.numbers)) for w in split_words(text)]:
                sequences.append((name, sequence))
                last = 0
                for word in sequence:
                    last = self._extend(last, word)
        self.holders: list[set[str]] = [set() for _ in self.link]
        self.whole: dict[int, set[str]] = {}
        for name, sequence in sequences:
            state = 0
            for word in sequence:
                state = self.steps[state][word]
                above = state
                while above > 0 and name not in self.holders[above]:
                    self.holders[above].add(name)
                    above = self.link[above]
            if len(sequence) < window:
                self.whole.setdefault(state, set()).add((len(sequence), name))

    def _new(self, length: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the strings of `target` that end `state` + `word` a state of their own, if they need one."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, dict(self.steps[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if (there := self.steps[last].get(word)) is not None:
            return self._split(last, word, there)
        state = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word, self.steps[last][word])
        return state

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words inside occurring windows, in order and apart, and the items that hold those windows.

        An item of fewer words than a window counts as one window.
        """
        steps, link, length, window, whole = self.steps, self.link, self.length, self.window, self.whole
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        state = matched = 0
        for end, word in enumerate(map(self.numbers.get, words), 1):
            if word is None:
                state = matched = 0
                continue
            while (after := steps[state].get(word)) is None and state:
                state = link[state]
                matched = length[state]
            if after is None:
                continue
            state = after
            matched += 1
            if matched >= window or whole:
                above, size = state, 0
                while above > 0:
                    if matched >= window and length[link[above]] < window <= length[above]:
                        size = window
                        found |= self.holders[above]
                    for short, name in whole.get(above, ()):
                        if short <= matched:
                            size = max(size, short)
                            found.add(name)
                    above = link[above]
                start = end - size
                while size and spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                if size:
                    spans.append((start, end))
        return spans, found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    places = [m.span() for m in WORD.finditer(text.lower())]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def find_test_items(records: DataFrame, keep: dict[str, Column], text: Column, benchmark: DataFrame, item: Column, item_text: Column, clean: bool = False) -> DataFrame:
    """Find every window of ten words that a text shares with a test item.

    Test items are dealt by hash to blocks of about AUTOMATON_WORDS words and stored. Each task
    reads the block of its pass, and results are stored between passes, so a task holds one
    automaton at a time whatever the number of items. Each step through a document follows the
    longest match that ends at the current word. Returns the columns of `keep`, n_words, n_hit (words inside occurring
    windows), items (sorted names, as strings) and, if `clean`, the text without those words.
    Null and empty texts have no words; null and wordless items match nothing; items without a
    name share the name ''. Repeated items and documents count like any other. Texts of any length
    are searched whole; empty tables give no rows or no matches.
    """
    items = benchmark.select(F.coalesce(item.cast("string"), F.lit("")).alias("name"), item_text.cast("binary").alias("text")).where(F.col("text").isNotNull()).distinct()
    size = items.agg(F.sum(F.octet_length("text")).alias("bytes")).first().bytes or 0
    blocks = max(1, -(-size // (6 * AUTOMATON_WORDS)))
    folder = worker_address(records.sparkSession, "test-items")
    items.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(blocks))).repartition("block").write.partitionBy("block").parquet(folder)
    number = F.array().cast("array<int>")
    rows = records.select(
        F.struct(*[c.alias(name) for name, c in keep.items()]).alias("kept"),
        F.coalesce(text.cast("binary"), F.lit(b"")).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        number.alias("starts"),
        number.alias("ends"),
        F.array().cast("array<string>").alias("items"),
    )
    for block in range(blocks):
        last = block == blocks - 1
        rows = _searched(rows, f"{folder}/block={block}", clean, last)
        rows = rows if last else written(rows, "searched-texts")
    n_hit = F.aggregate(F.zip_with("ends", "starts", lambda end, start: (end - start).cast("long")), F.lit(0).cast("long"), lambda a, b: a + b)
    cleaned = [F.col("text").cast("string").alias("text_clean")] if clean else []
    return rows.select("kept.*", "n_words", n_hit.alias("n_hit"), F.array_sort("items").alias("items"), *cleaned)


def _read_items(folder: str) -> list[tuple[str, bytes]]:
    """Names and texts of one stored block; none if it has no folder."""
    store, path = fs.FileSystem.from_uri(folder)
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return []
    held = pq.read_table(path, columns=["name", "text"], filesystem=store, partitioning=None)
    return list(zip(held["name"].to_pylist(), held["text"].to_pylist(), strict=True))


def _searched(rows: DataFrame, items: str, clean: bool, last: bool) -> DataFrame:
    """Add the matches of the test items in a folder; the last pass also drops or cleans the text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton(_read_items(items))
        for batch in batches:
            texts, counts, all_starts, all_ends, names = [], [], [], [], []
            for text, starts, ends, earlier in zip(*(batch.column(k) for k in (1, 3, 4, 5)), strict=True):
                content = text.as_py()
                words = split_words(content)
                spans, found = automaton.matches(words)
                spans = _merged([*spans, *zip(starts.as_py(), ends.as_py(), strict=True)])
                texts.append(content if not last else _cut(content, spans) if clean and spans else content if clean else b"")
                counts.append(len(words))
                all_starts.append([x for x, _ in spans])
                all_ends.append([x for _, x in spans])
                names.append(sorted(found.union(earlier.as_py())))
            kinds = (pa.binary(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.string()))
            made = [pa.array(x, kind) for x, kind in zip((texts, counts, all_starts, all_ends, names), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=batch.schema.names)

    return rows.mapInArrow(run, rows.schema)
