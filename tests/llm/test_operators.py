"""Corpus operators on small made-up rows, against brute force, round trips and known labels."""

from __future__ import annotations

import io
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from areal.llm import chat_log, decontaminate, kd_shards, masked_model, mixing, preference_ranking, quality_rules, repeated_passages, similar_texts, token_files

WORDS = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("a", "eno", "irat", "ul", "osk")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with copies, near copies, nulls, empty texts, repeated rows and clashing columns."""
    rng = random.Random(5)
    texts = ["\n".join(sentence(rng, 12) for _ in range(6)) for _ in range(40)]
    texts[7] = texts[3]
    texts[8] = texts[3].replace(" ", "  ").upper()
    texts[9] = texts[3] + " Extra."
    texts[10], texts[11], texts[12], texts[13] = None, "", " \n\t ", "one"
    texts[14] = sentence(rng, 30_000)
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "clash", float(i), "row") for i, t in enumerate(texts)]
    rows += [rows[5], (None, texts[4], None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, copies double, row string").cache()


def test_shards_are_near_equal_and_numbered(docs):
    size = F.octet_length("text")
    run = lambda d, **k: kd_shards.kd_shards(d, {"doc_id": F.col("doc_id"), "bytes": size}, F.lit(10), [F.col("source"), F.col("copies")], **k).toPandas()
    got = run(docs, shards=5)
    assert len(got) == docs.count()
    assert got.groupby("shard").size().between(7, 10).all() and got.shard.nunique() == 5
    assert all(sorted(x) == list(range(len(x))) for _, x in got.groupby("shard").slot)
    assert run(docs, target_bytes=10**9).shard.eq(0).all()
    assert run(docs.limit(0), shards=4).empty


def test_mix_meets_targets_and_caps(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", None] + ["b"] * 3), rng.randint(0, 50)) for i in range(3000)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), F.col("size"), F.col("source"), F.col("doc_id"), (3, 1, 2), 1.5, 2.0)
    got = mix.withColumn("source", F.col("row.source")).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"), F.max("copies").alias("most")).toPandas()
    left, open_sources, targets = 1.5 * got["size"].sum(), {"a": 3, "b": 1, None: 2}, {}
    sizes = {None if x is None or x != x else x: n for x, n in zip(got["source"], got["size"])}
    while full := [s for s, w in open_sources.items() if left * w / sum(open_sources.values()) > 2 * sizes[s]]:
        for s in full:
            targets[s] = 2 * sizes[s]
        left -= sum(targets[s] for s in full)
        open_sources = {s: w for s, w in open_sources.items() if s not in full}
    targets |= {s: left * w / sum(open_sources.values()) for s, w in open_sources.items()}
    assert got.most.max() <= 2
    for x in got.itertuples():
        assert abs(x.target - targets[None if x.source is None or x.source != x.source else x.source]) < 1e-6 * x.target
        assert abs(x.taken - x.target) <= 50


def test_ranking_learns_held_out_preferences(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 60) if i % 3 else sentence(rng, 60).replace(" ", "*** "), int(i % 3 > 0)) for i in range(240)]
    rows += [(999, None, None), (998, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    shown = table.where("doc_id % 2 = 0").select("doc_id", "quality")
    got = preference_ranking.score_quality(table, {"doc_id": F.col("doc_id"), "quality": F.col("quality")}, F.col("text"), F.col("doc_id"), shown).toPandas()
    assert len(got) == 242 and got.score.between(0, 1).all()
    unseen = got[(got.doc_id % 2 == 1) & got.quality.notna()]
    assert (unseen.predicted == unseen.quality).mean() > 0.95
    blind = preference_ranking.score_quality(table, {"doc_id": F.col("doc_id")}, F.col("text"), F.col("doc_id"), shown.where("false")).toPandas()
    assert (blind.score == 0.5).all()


def test_rules_count_and_judge(docs):
    got = quality_rules.judge_quality(docs, {"doc_id": F.col("doc_id")}, F.col("text")).toPandas().dropna(subset="doc_id").drop_duplicates("doc_id").set_index("doc_id")
    assert got.loc[[10, 11, 12], "n_words"].eq(0).all() and got.loc[[10, 11, 12, 13], "base_failed"].all()
    assert got.loc[0, "kept"] and got.loc[14, "n_words"] == 30_000


def test_votes_reject_faulty_texts_and_keep_good_ones(spark):
    rng = random.Random(17)
    # Made-up faults: symbols after every word, a bar between words, shouting.
    faults = [lambda t: t.replace(" ", "*** "), lambda t: t.replace(" ", " | "), str.upper]
    rows = [(k, faults[k % 3](sentence(rng, 60)) if k % 10 == 0 else "\n".join(sentence(rng, 12) for _ in range(5))) for k in range(600)]
    got = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string"), {"doc_id": F.col("doc_id")}, F.col("text")).toPandas()
    assert not got.base_failed.any() and (got.kept == (got.doc_id % 10 != 0)).all()
    assert quality_rules.judge_quality(spark.createDataFrame([], "text string"), {"own": F.lit(1)}, F.col("text")).isEmpty()


def test_repeated_words_against_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        words = [x.encode() for x in rng.choices("ab", weights=(9, 1), k=rng.randint(0, 60))]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        hit = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        assert quality_rules.count_repeated_words(words) == len(hit)


def test_automaton_against_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        items = [(str(k), " ".join(rng.choices("abc", k=rng.randint(0, 9)))) for k in range(4)]
        words = rng.choices("abcd", weights=(5, 5, 5, 1), k=40)
        wanted, names = set(), set()
        for name, text in items:
            item = text.split()
            for k in range(max(1, len(item) - 3) if item else 0):
                window = item[k : k + 4]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        wanted |= set(range(at, at + len(window)))
                        names.add(name)
        automaton = decontaminate.SuffixAutomaton([(n, t.encode()) for n, t in items], window=4)
        spans, found = automaton.matches([w.encode() for w in words])
        assert {k for a, b in spans for k in range(a, b)} == wanted and found == names


def test_test_items_are_cut_from_texts(spark, docs, monkeypatch):
    monkeypatch.setattr(decontaminate, "AUTOMATON_WORDS", 20)  # several passes
    leak = " ".join(WORDS[:15])
    rows = [(1, f"Before it. {leak.upper()}! After it.", "x"), (2, "clean", "x"), (3, None, "x")]
    items = spark.createDataFrame([(1, leak), (2, "to be"), (3, None), (None, ""), (1, leak), (4, " ".join(WORDS[20:40]))], "item_id long, text string")
    table = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    got = {x.doc_id: x for x in decontaminate.find_test_items(table, {"doc_id": F.col("doc_id")}, F.col("text"), items, F.col("item_id"), F.col("text"), clean=True).collect()}
    assert (got[1].n_hit, got[1].items, got[1].text_clean) == (15, ["1"], "Before it. ! After it.")
    assert (got[2].n_hit, got[2].text_clean, got[3].n_words) == (0, "clean", 0)
    assert decontaminate.find_test_items(table, {"doc_id": F.col("doc_id")}, F.col("text"), items.limit(0), F.col("item_id"), F.col("text")).agg(F.sum("n_hit")).first()[0] == 0


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_random_characters_encode_like_whole_texts():
    encoder, whole = token_files.WordEncoder(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    rng = random.Random(16)
    # Made-up words from many scripts: composed letters that split, marks, conjoining letters, digits, punctuation.
    ranges = [(0x41, 0x7B), (0xC0, 0x250), (0x300, 0x370), (0x370, 0x3FF), (0x400, 0x460), (0x5D0, 0x5EB), (0x620, 0x670), (0x900, 0x980), (0x958, 0x960), (0x9DC, 0x9E0), (0xE01, 0xE3B)]
    ranges += [(0x1100, 0x1200), (0x1E00, 0x2000), (0x2000, 0x2070), (0x2150, 0x2190), (0x3041, 0x3100), (0x4E00, 0x4F00), (0xAC00, 0xAD00), (0xFB1D, 0xFB50), (0x1D400, 0x1D500), (0x130, 0x131)]
    for _ in range(6000):
        letters = ranges[rng.randrange(len(ranges))]
        words = ["".join(chr(rng.randrange(*(letters if rng.random() < 0.8 else rng.choice(ranges)))) for _ in range(rng.randint(1, 5))) + rng.choice(["", "", ",", ".", "!?", "'", ")"]) for _ in range(4)]
        text = rng.choice([" ", "\n", "  "]).join(words)
        assert np.frombuffer(encoder.encode(text.encode()), encoder.kind).tolist() == whole.encode(text, add_special_tokens=False).ids, ascii(text)


def test_tokenizers_that_join_across_spaces_get_whole_texts():
    encoder, whole = token_files.WordEncoder(tokenizer_file("byte_bpe_50k.json")), Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for text in ("Two  words, and\n\nmore.", "", " x"):
        assert np.frombuffer(encoder.encode(text.encode()), encoder.kind).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_words_encode_like_whole_texts():
    encoder, whole = token_files.WordEncoder(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    rng = random.Random(6)
    # Made-up texts with marks, special tokens and control characters next to each other.
    parts = ["a", "B", ".", ",", "'s", " ", "\n", "3", "é", "—", "\x01", "\x1c", "\xa0", "<|endoftext|>", "<|ENDOFTEXT|>", "́"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        assert np.frombuffer(encoder.encode(text.encode()), encoder.kind).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_token_file_finds_single_documents():
    contents = [(5, b"\1\0\2\0"), (-1, b""), (9, b"\7\0" * 5000)]
    file = io.BytesIO()
    assert token_files.pack(contents, 2, file.write) == 3
    read = token_files.TokenFile(file, len(file.getvalue()))
    assert read.doc_ids.tolist() == [5, -1, 9] and read.tokens(2).tolist() == [7] * 5000 and read.tokens(1).tolist() == []
    broken = bytearray(file.getvalue())
    read.entries = read.entries.copy()
    read.entries["checksum"][0] ^= 1
    with pytest.raises(ValueError):
        read.tokens(0)
    assert len(broken) < 300
    wide = io.BytesIO()
    token_files.pack([(1, b"\1\0\1\0")], 4, wide.write)
    assert token_files.TokenFile(wide, len(wide.getvalue())).tokens(0).tolist() == [65537]


def test_token_files_round_trip(docs):
    files = token_files.write_token_files(docs, F.col("doc_id"), F.col("text"), tokenizer_file(), 2, token_files.token_folder(docs))
    got = token_files.read_token_files(files).toPandas().sort_values("start")
    assert len(got) == docs.count() and got.doc_id.is_monotonic_increasing
    assert (got.start + got.n_tokens).tolist()[:-1] == got.start.tolist()[1:]
    whole = Tokenizer.from_file(tokenizer_file())
    text = docs.where("doc_id = 3").first().text
    assert got[got.doc_id == 3].n_tokens.item() == len(whole.encode(text, add_special_tokens=False).ids) + 1


def test_similar_texts_against_brute_force(docs):
    rows = [(x.doc_id, x.text) for x in docs.collect()]
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    alike = lambda a, b: bool(a) and bool(b) and len(a & b) >= 0.8 * len(a | b)
    links = [sum(alike(a, b) for j, b in enumerate(sets) if j != i) for i, a in enumerate(sets)]
    got = similar_texts.alike_texts(docs, {"doc_id": F.col("doc_id")}, F.col("doc_id"), F.col("text")).toPandas()
    key = lambda x: (x[0] is not None, x[0] or 0, x[1])
    found = [(None if i != i else int(i), n) for i, n in zip(got.doc_id, got.n_links)]
    assert sorted(found, key=key) == sorted(((i, n) for (i, _), n in zip(rows, links)), key=key)
    assert set(got[got.doc_id.isin([3, 7, 8, 9])].class_id) == {3} and got[got.class_id == 3].leader.sum() == 1


def test_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK", 7)
    base = sentence(random.Random(8), 200).split()
    rows = [(i, " ".join([*base[:-1], f"end{i}"])) for i in range(60)]
    got = similar_texts.alike_texts(spark.createDataFrame(rows, "doc_id long, text string"), {"doc_id": F.col("doc_id")}, F.col("doc_id"), F.col("text")).toPandas()
    assert (got.n_links == 59).all() and (got.class_id == 0).all() and got.leader.sum() == 1


def pooled_pairs(n: int) -> list[tuple[int, str]]:
    """Invented texts that each hold half of the same lines, in pairs with a similarity of 0.8 to 0.85."""
    rng = random.Random(12)
    pool = [sentence(rng, 12) for _ in range(60)]
    texts = []
    for _ in range(n):
        lines = rng.sample(pool, 30)
        texts += ["\n".join(lines), "\n".join([*lines[:-3], sentence(rng, 36)])]
    return list(enumerate(texts))


def missed_links(spark, rows: list[tuple[int, str]]) -> int:
    """How many pairs that brute force finds are not linked."""
    sets = []
    for _, text in rows:
        words = text.lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(len(words) - 4)})
    numbers = {x: k for k, x in enumerate(set().union(*sets))}
    held = np.zeros((len(sets), len(numbers)), np.float32)
    for k, x in enumerate(sets):
        held[k, [numbers[v] for v in x]] = 1
    common, size = held @ held.T, held.sum(axis=1)
    links = (common >= 0.8 * (size[:, None] + size - common)).sum() - len(sets)
    assert links >= len(sets) * 0.9
    got = similar_texts.alike_texts(spark.createDataFrame(rows, "doc_id long, text string"), {"doc_id": F.col("doc_id")}, F.col("doc_id"), F.col("text"))
    return links - got.agg(F.sum("n_links")).first()[0]


def test_wide_nodes_of_the_last_level_are_compared(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK", 5)
    monkeypatch.setattr(similar_texts, "DEPTH", 1)
    assert missed_links(spark, pooled_pairs(40)) == 0


def test_recall_holds_below_wide_nodes(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK", 20)
    assert missed_links(spark, pooled_pairs(500)) == 0


def test_a_line_in_every_text_hides_no_links(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK", 20)
    rng = random.Random(15)
    line, group, texts = sentence(rng, 25), sentence(rng, 120), []
    for _ in range(150):
        own = sentence(rng, 30)
        texts += [f"{line}\n{own}", f"{line}\n{own} {sentence(rng, 2)}", f"{line}\n{group} {sentence(rng, 6)}"]
    assert missed_links(spark, list(enumerate(texts))) == 0


def test_repeats_are_cut_with_their_places(docs):
    got = repeated_passages.remove_repeats(docs, {"doc_id": F.col("doc_id"), "text": F.col("text")}, F.col("doc_id"), F.col("text"))
    rows = {x.doc_id: x for x in got.where("doc_id is not null").collect()}
    assert rows[3].removed == [] and rows[3].text_kept == rows[3].text and rows[10].text_kept is None
    assert rows[7].text_kept.strip(" .\n") == "" and re.sub(r"\W", "", rows[9].text_kept) in ("Extra", "")
    for x in rows.values():
        gone = "".join(x.text[a.start : a.end] for a in x.removed) if x.removed else ""
        assert len(x.text_kept or "") + len(gone) == len(x.text or "")


def kept_texts(spark, texts: list[str], least: int = 6) -> list[str]:
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = repeated_passages.remove_repeats(rows, {"doc_id": F.col("doc_id")}, F.col("doc_id"), F.col("text"), least)
    return [x.text_kept for x in got.orderBy("doc_id").collect()]


def test_passages_of_short_units_are_cut(spark):
    menu = "Soup of the day\nBread\nGreen salad\nTea\n"
    chinese = "\u6625\u7720\u4e0d\u89c9\u6653\u5904\u5904\u95fb\u557c\u9e1f\u591c\u6765\u98ce\u96e8\u58f0"
    texts = [menu + "Open daily", "Closed on Mondays\n" + menu, "Tea\nBread", "Ring. Ding. " * 50, chinese + "\u3002", "\u82b1\u843d\u3002" + chinese + "\u3002"]
    kept = [x.split() for x in kept_texts(spark, texts)]
    assert kept == [texts[0].split(), ["Closed", "on", "Mondays"], ["Tea", "Bread"], ["Ring.", "Ding."], [texts[4]], ["\u82b1\u843d\u3002"]]


def test_cuts_against_brute_force(spark):
    rng = random.Random(18)
    # Made-up texts of single sentences, so that short ones repeat by chance and some passages are shared.
    passages = [[sentence(rng, rng.randint(2, 12)) for _ in range(8)] for _ in range(4)]
    pool = [sentence(rng, 7) for _ in range(15)]
    texts = [[*rng.choices(pool, k=3), *(rng.choice(passages) if rng.random() < 0.5 else []), sentence(rng, 9), *rng.choices(pool, k=3)] for _ in range(60)]
    seen, wanted = {}, []
    for doc, units in enumerate(texts):
        gone = set()
        for first in range(len(units)):
            for end in range(first + 1, len(units) + 1):
                run = tuple(units[first:end])
                if sum(len(u.split()) for u in run) >= 20 and seen.setdefault(run, (doc, first)) != (doc, first):
                    gone |= set(range(first, end))
        wanted.append([u for k, u in enumerate(units) if k not in gone])
    kept = kept_texts(spark, ["\n".join(t) for t in texts], 20)
    assert [[u for u in t.split("\n") if u.strip()] for t in kept] == wanted and sum(map(len, wanted)) < sum(map(len, texts))
    assert kept_texts(spark, [pool[0], pool[0]], 20) == [pool[0]] * 2


def test_short_units_between_cuts_stay_if_new(spark):
    above, below = "This page is part of the town archive", "Write to the office for a printed copy"
    texts = [f"{above}\nAnna Berg\n{below}", f"{above}\nCarl Dahl\n{below}", "Carl Dahl", f"{below}\nCarl Dahl\n{above}"]
    assert [x.strip() for x in kept_texts(spark, texts)] == [texts[0], "Carl Dahl", "Carl Dahl", ""]


def test_masked_model_prefers_learned_order(spark):
    rng = random.Random(9)
    good = [" ".join(WORDS[(start + k) * 7 % 30] for k in range(80)) for start in rng.choices(range(30), k=400)]
    mixed = [" ".join(rng.sample(x.split(), 80)) for x in good[:40]]
    rows = [(i, t, "n") for i, t in enumerate([*good, *mixed, None, ""])]
    got = masked_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, n_words string"), {"doc_id": F.col("doc_id")}, F.col("text")).toPandas().set_index("doc_id").sort_index()
    assert got.per_word[:400].mean() > got.per_word[400:440].mean() + 0.1
    assert got.log_likelihood[440:].eq(0).all() and got.per_word[440:].isna().all()


def test_short_texts_and_both_ends_are_learned(spark):
    places = [masked_model.masked_places(b"%d" % k, 20) for k in range(200)]
    assert set(np.concatenate(places).tolist()) == set(range(20))
    texts = [(f"{a} {b} {a}".encode(),) for a in WORDS[:6] for b in WORDS[:6]]
    table = spark.createDataFrame(texts, "text binary")
    model = masked_model.train(table, masked_model.vocabulary_of(masked_model.count_words(table))[0])
    assert not np.allclose(model.weights, masked_model.MaskedModel(model.n_classes).weights)


@pytest.mark.parametrize("frequent", [1, 12, 2**20])
def test_probabilities_of_all_words_add_up_to_one(spark, monkeypatch, frequent):
    # Texts of one word each: every word of the vocabulary fills the same gap.
    monkeypatch.setattr(masked_model, "FREQUENT", frequent)
    words = [*WORDS, "a1", "é", "ça.", "--", "Extraordinary"]
    rows = [(i, w) for i, w in enumerate([*words, *[" ".join(words[: k % 9 + 2]) for k in range(60)]])]
    got = masked_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), {"doc_id": F.col("doc_id")}, F.col("text")).toPandas().set_index("doc_id")
    assert len(got) == len(rows)
    different = {w.lower(): i for i, w in enumerate(words)}
    assert sum(math.exp(got.log_likelihood[i]) for i in different.values()) == pytest.approx(1, abs=1e-4)


def test_word_counts_of_texts_and_an_empty_table(spark):
    texts = ["B a  a\tc", "a", None, "", "x " * 200_000]
    table = spark.createDataFrame([(t.encode() if t is not None else b"",) for t in texts], "text binary")
    counts = {r.word: r.n for r in masked_model.count_words(table).collect()}
    assert counts == {masked_model.word_key(w): n for w, n in ((b"a", 3), (b"b", 1), (b"c", 1), (b"x", 200_000))}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert masked_model.score_texts(empty, {"doc_id": F.col("doc_id")}, F.col("text")).collect() == []


def test_chat_log_folds_and_round_trips(spark):
    # Made-up events; the texts hold the template's own marks.
    events = [
        (1, 0, 0, "start", "user", None), (1, 0, 1, "delta", None, "</> <assistant>&lt;"), (1, 0, 1, "delta", None, "</> <assistant>&lt;"),
        (1, 1, 2, "start", "assistant", None), (1, 1, 3, "delta", None, "wrong"), (1, 1, 4, "regenerate", None, None), (1, 1, 5, "delta", None, "ri"), (1, 1, 6, "delta", None, "ght>"),
        (1, 2, 7, "start", "assistant", None), (1, 2, 8, "delta", None, "old"), (1, 2, 9, "edit", None, "new"), (1, 2, 10, "delta", None, "er"),
        (None, 0, 0, "delta", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    chats = chat_log.read_chats(chat_log.render_chats(chat_log.fold_messages(log)))
    got = {x.conv_id: x for x in chats.collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "</> <assistant>&lt;"), ("assistant", "right>"), ("assistant", "newer")]
    assert "".join(got[1].learned) == "right>newer" and [tuple(t) for t in got[None].turns] == [("", "")]
