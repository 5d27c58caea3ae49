"""Removal of sentences and lines that an earlier document, or the same one, already holds."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areal.llm.storage import written

#: Marks that end a sentence, in Latin, East Asian, Indic, Arabic, Ethiopic, Khmer and Burmese writing.
ENDS = ".!?\u3002\uff01\uff1f\uff61\u0964\u061f\u06d4\u1362\u17d4\u104b"
#: A unit ends with its line or after such marks.
UNIT = re.compile(f"[^\n{ENDS}]+[{ENDS}]*")
#: Fewer words repeat by chance. Shorter units count as repeats together with their neighbours.
MIN_WORDS = 20
#: A unit of fewer words, such as a name or date between two cut passages, goes if it is repeated too.
SHORT = 6
#: Writing without spaces, by the number of characters that count as a word.
UNSPACED = {2: re.compile("[\u3000-\u30ff\u3400-\u9fff\uf900-\ufaff\uff00-\uffef\U00020000-\U0003ffff]"), 4: re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff]")}


def count_words(words: list[str], content: str) -> float:
    """Words between spaces; where a script has none, characters count as parts of a word."""
    if content.isascii():
        return len(words)
    total = 0.0
    for length, script in UNSPACED.items():
        content, n = script.subn(" ", content)
        total += n / length
    return total + len(content.split())


def split_units(text: str) -> list[tuple[int, int, float, int]]:
    """Start, end, number of words and digest of each sentence or line.

    The digest is of the words alone: lower case, single spaces, no marks at the end.
    """
    units = []
    for found in UNIT.finditer(text):
        if words := found[0].lower().split():
            content = " ".join(words)
            units.append((*found.span(), count_words(words, content), xxhash.xxh3_64_intdigest(content.rstrip(",;:" + ENDS).encode())))
    return units


def find_runs(units: list[tuple[int, int, float, int]], least: int = MIN_WORDS) -> set[tuple[int, int, int]]:
    """First unit, end and digest of each run of units that counts as a repeat if it occurs earlier.

    A unit of `least` words or more is a run of its own. A shorter one is in the shortest runs of
    so many words that begin and that end with it. So whatever passage of so many words two texts
    share, each of its units is in a run that lies within the passage. Units under SHORT words
    are runs of their own too, for find_cuts.
    """
    totals = [0, *accumulate(n for _, _, n, _ in units)]
    runs = set()
    for k, (_, _, n, _) in enumerate(units):
        if n >= least or n < SHORT:
            runs.add((k, k + 1))
        if n >= least:
            continue
        if totals[-1] - totals[k] >= least:
            runs.add((k, bisect_left(totals, totals[k] + least)))
        if totals[k + 1] >= least:
            runs.add((bisect_right(totals, totals[k + 1] - least) - 1, k + 1))
    return {(*run, digest) for run, digest in zip(runs, run_digests(units, runs), strict=True)}


def run_digests(units: list[tuple[int, int, float, int]], runs: Iterable[tuple[int, int]]) -> Iterator[int]:
    digests = np.array([digest for *_, digest in units], np.uint64).tobytes()
    return (xxhash.xxh3_64_intdigest(digests[8 * first : 8 * end]) - 2**63 for first, end in runs)


def find_cuts(units: list[tuple[int, int, float, int]], repeated: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Places of the text's repeated runs, joined where they touch.

    A short unit that is repeated alone goes only if fewer than SHORT words stand between
    the cuts on both sides of it.
    """
    alone = {first for first, end in repeated if end == first + 1 and units[first][2] < SHORT}
    gone = sorted({k for first, end in repeated if end > first + 1 or first not in alone for k in range(first, end)})
    for last, after in list(pairwise(gone)):
        if sum(n for _, _, n, _ in units[last + 1 : after]) < SHORT:
            gone.extend(alone.intersection(range(last + 1, after)))
    cuts: list[tuple[int, int]] = []
    before = None
    for k in sorted(gone):
        start, end = units[k][:2]
        if before == k - 1 and cuts:
            cuts[-1] = (cuts[-1][0], end)
        else:
            cuts.append((start, end))
        before = k
    return cuts


def remove_repeats(records: DataFrame, keep: dict[str, Column], rank: Column, text: Column, least: int = MIN_WORDS) -> DataFrame:
    """Keep each passage of whole sentences or lines where it occurs first, by rank and then by place, and cut it elsewhere.

    A passage has `least` words or more, in units of any length. The runs' digests are grouped
    over all documents, so one that stands in a third of them still is one partial sum per task. The 64-bit digests of a trillion different units would
    mistake about one in forty million for another.

    Returns the columns of `keep`, text_kept, and removed: the cut spans as (start, end) in
    characters of the original text, from which every kept character's original place follows.
    Null texts stay null and have no runs; rows that repeat a rank and text count as one
    document and keep the same runs; a null rank comes first. Texts of any length are cut as a
    whole, and an empty table gives an empty one.
    """
    rows = records.select(F.struct(*[c.alias(name) for name, c in keep.items()]).alias("kept"), F.coalesce(rank.cast("long"), F.lit(-(2**63)).cast("long")).alias("rank"), text.alias("text"))
    runs = written(_runs(rows, least), "runs")
    firsts = runs.groupBy("digest").agg(F.min(F.struct("rank", "first")).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    repeated = written(firsts.select(F.col("digest").alias("of"), "earliest"), "repeated-runs")
    later = runs.join(repeated, F.col("digest") == F.col("of")).where(F.struct("rank", "first") != F.col("earliest"))
    spans = later.groupBy("rank").agg(F.collect_set(F.struct("first", "end", "digest")).alias("spans"))
    joined = rows.join(spans.withColumnRenamed("rank", "of"), F.col("rank") == F.col("of"), "left")
    empty = F.array().cast("array<struct<first:int,end:int,digest:bigint>>")
    return _cut(joined.select("kept", "text", F.coalesce("spans", empty).alias("spans")))


def _runs(rows: DataFrame, least: int) -> DataFrame:
    """One row for each run: rank of its text, first unit, end and digest."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(find_runs(split_units(text.as_py() or ""), least)) for text in batch.column(1)]
            ranks = np.repeat(batch.column(0).to_numpy(), [len(x) for x in found])
            flat = np.array([run for runs in found for run in runs], np.int64).reshape(-1, 3)
            kinds = (pa.int32(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(ranks), *[pa.array(flat[:, k].astype(t.to_pandas_dtype()), t) for k, t in enumerate(kinds)]], names=["rank", "first", "end", "digest"])

    return rows.select("rank", "text").mapInArrow(run, "rank long, first int, end int, digest long")


def _cut(rows: DataFrame) -> DataFrame:
    def cut(text: str | None, spans: list[tuple[int, int, int]]) -> tuple[str | None, list[dict]]:
        if not text or not spans:
            return text, []
        units = split_units(text)
        runs = [(first, end) for first, end, _ in spans]
        own = run_digests(units, runs)  # rows with the same rank can have other texts
        gone = find_cuts(units, [run for run, (*_, digest), held in zip(runs, spans, own, strict=True) if digest == held and run[1] <= len(units)])
        edges = [0, *(place for span in gone for place in span), len(text)]
        return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), [{"start": a, "end": b} for a, b in gone]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            spans = list(zip(*(x.to_pylist() for x in lists.flatten().flatten()), strict=True))
            ends = np.cumsum(lists.value_lengths().to_numpy()).tolist()
            made = [cut(text.as_py(), spans[a:b]) for text, a, b in zip(batch.column(1), [0, *ends], ends, strict=False)]
            places = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([t for t, _ in made], pa.string()), pa.array([s for _, s in made], places)], names=["kept", "text_kept", "removed"])

    schema = f"kept {rows.schema['kept'].dataType.simpleString()}, text_kept string, removed array<struct<start:int,end:int>>"
    return rows.mapInArrow(run, schema).select("kept.*", "text_kept", "removed")
