"""License notices found by an exact set-similarity join between blocks of text and templates.

A block matches a template if it holds a given share of the template's distinct words. The words
of all templates are ordered by how rare they are in the whole corpus. A matching block can lack
only a few of a template's words, so it holds one of its rarest: only these are looked up
(prefix filter). Blocks are as long as the template needs (length filter), and a match must still
be possible with the words that follow in the order (positional filter). Everything is built-in
functions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areal.llm.storage import written

#: What stands between words: ASCII characters other than letters and digits.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A word character outside ASCII whose lower case is an ASCII letter, and one that stays outside.
KELVIN, ANGSTROM = "\u212a", "\u212b"
#: Share of a template's distinct words that a block must hold.
CONTAINED = 0.9

#: Known words of a text that are looked at together, so that work grows with a text's length and not its square.
TOGETHER = 200

#: More than the blocks that any text has.
BLOCKS = 2**32

#: Phrases that count wherever their words stand one after another.
PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))
#: First sentences of well-known license notices.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("public-domain", "This is free and unencumbered software released into the public domain"),
)


class Template(NamedTuple):
    """A text to find: `tokens` are the ranks of its distinct words, rarest first, of which a block must hold `need`."""

    template: int
    label: str
    phrase: bool
    words: list[str]
    tokens: list[int]
    need: int
    prefix: int


def split_words(text: str) -> list[str]:
    """A template's words; its letters are ASCII."""
    return [w for w in re.split(NOT_WORD, text.lower()) if w]


def find_licenses(
    records: DataFrame, keep: dict[str, Column], text: Column, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES, contained: float = CONTAINED
) -> DataFrame:
    """Phrases and license notices of every text.

    Returns the columns of `keep`, n_words, phrases (label and first word of each place where a
    phrase stands, in order) and notices (label and containment of the blocks that hold
    a notice). Null and empty texts have no words and no matches; texts of any length are
    scanned whole; repeated rows are scanned each by itself; an empty table gives an empty one.
    """
    texts = [(label, split_words(words), True) for label, words in phrases] + [(label, split_words(words), False) for label, words in notices]
    vocabulary = sorted({w for _, words, _ in texts for w in words})
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN), F.lit(ANGSTROM)))
    words = F.filter(F.split(lower, NOT_WORD), lambda w: w != "")
    split = records.select(F.struct(*[c.alias(name) for name, c in keep.items()]).alias("kept"), words.alias("words"))
    known = F.transform("words", lambda w, place: F.when(w.isin(vocabulary), F.struct(w.alias("word"), place.alias("place"))))
    hits = F.filter(known, lambda h: h.isNotNull()).alias("hits")
    rows = written(split.select("kept", F.monotonically_increasing_id().alias("row"), F.size("words").cast("long").alias("n_words"), hits), "license-words")
    ordered = _rarest_first(rows, vocabulary)
    matches = _matches(rows, [_template(k, *t, ordered, contained) for k, t in enumerate(texts)], ordered)
    places = F.collect_set(F.when(F.col("phrase"), F.struct(F.col("start").alias("word"), "label")))
    notices = F.array_sort(F.collect_set(F.when(~F.col("phrase"), F.struct("label", "containment"))))
    found = matches.groupBy("row").agg(F.array_sort(places).alias("phrases"), notices.alias("notices"))
    return rows.drop("hits").join(found, "row", "left").select("kept.*", "n_words", *[F.coalesce(F.col(c), F.array()).alias(c) for c in ("phrases", "notices")])


def _rarest_first(rows: DataFrame, vocabulary: list[str]) -> list[str]:
    """The templates' words by their number in the whole corpus; there are no more than the templates have."""
    counted = rows.select(F.explode("hits.word").alias("word")).groupBy("word").count().collect()
    counts = {x.word: x["count"] for x in counted}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _template(number: int, label: str, words: list[str], phrase: bool, ordered: list[str], contained: float) -> Template:
    tokens = sorted({ordered.index(w) for w in words})
    need = len(tokens) if phrase else math.ceil(contained * len(tokens))
    return Template(number, label, phrase, words, tokens, need, len(tokens) - need + 1)


def _matches(rows: DataFrame, templates: list[Template], ordered: list[str]) -> DataFrame:
    """Blocks that hold enough of a template: row, label, phrase, containment and start (of each place where a phrase stands).

    Block b of a template with n words covers its words b * n to (b + 2) * n, so that every run of
    n words lies within the block in whose first half it begins.
    """
    prefixes = {ordered[k]: [t for t in templates if k in t.tokens[: t.prefix]] for t in templates for k in t.tokens[: t.prefix]}
    reach = 2 * max(len(t.words) for t in templates)
    parts = F.sequence(F.lit(0), F.floor((F.size("hits") - 1) / TOGETHER).cast("int"))

    def blocks_at(hit: Column) -> Column:
        """The blocks around a rare word, as numbers: template * BLOCKS + block."""
        found = F.when(F.lit(False), F.array().cast("array<long>"))
        for word, own in prefixes.items():
            at = [(t.template * BLOCKS, F.floor(hit.place / len(t.words))) for t in own]
            found = found.when(hit.word == word, F.array(*[first + F.greatest(block - k, F.lit(0)) for first, block in at for k in (0, 1)]))
        return found

    def part(k: Column) -> Column:
        first, before = k * TOGETHER + 1, F.least(k * TOGETHER, F.lit(reach))
        rare = F.filter(F.slice("hits", first, TOGETHER), lambda h: h.word.isin(list(prefixes)))
        near = F.slice("hits", first - before, before + TOGETHER + reach)
        return F.struct(F.array_distinct(F.flatten(F.transform(rare, blocks_at))).alias("blocks"), near.alias("hits"))

    # A row for each template that was asked for, so small enough for every task.
    index = rows.sparkSession.createDataFrame(templates, "template int, label string, phrase boolean, words array<string>, tokens array<int>, need int, prefix int")
    cut = rows.where(F.size("hits") > 0).select("row", F.explode(F.transform(parts, part)).alias("part")).where(F.size("part.blocks") > 0)
    near = cut.select("row", "part.hits", F.explode("part.blocks").alias("at")).withColumn("template", F.floor(F.col("at") / BLOCKS).cast("int"))
    length = F.size("words")
    start = (F.col("at") % BLOCKS) * length
    held = F.filter("hits", lambda h: (h.place >= start) & (h.place < start + 2 * length))
    blocks = near.join(F.broadcast(index), "template").select("row", "label", "phrase", "words", "tokens", "need", start.alias("start"), held.alias("held"))
    rank = F.create_map(*[F.lit(x) for k, w in enumerate(ordered) for x in (w, k)])
    ranked = blocks.withColumn("block_tokens", F.array_sort(F.array_distinct(F.transform("held", lambda h: rank[h.word]))))
    common = F.array_intersect("tokens", "block_tokens")
    after = F.least(*[F.size(c) - F.array_position(c, F.get(common, F.lit(0))) + 1 for c in (F.col("tokens"), F.col("block_tokens"))])
    enough = ranked.where((F.size("block_tokens") >= F.col("need")) & (after >= F.col("need"))).withColumn("common", F.size(common)).where("common >= need")
    first_half = F.filter("held", lambda h: (h.word == F.get("words", F.lit(0))) & (h.place < F.col("start") + length))
    stands = F.filter(first_half, lambda h: F.forall(F.sequence(F.lit(0), length - 1), lambda k: F.array_contains("held", F.struct(F.get("words", k).alias("word"), (h.place + k).alias("place")))))
    found = enough.withColumn("starts", F.when(F.col("phrase"), F.transform(stands, lambda h: h.place)))
    return found.select("row", "label", "phrase", F.explode_outer("starts").alias("start"), (F.col("common") / F.size("tokens")).alias("containment")).where("not phrase or start is not null")
