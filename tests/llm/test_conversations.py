"""Shared beginnings, repairs and license scans against brute force, on made-up rows."""

from __future__ import annotations

import heapq
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from areal.llm import license_scan, list_sums, prefix_tree, repair_chats

TURNS = "conv_id long, turn long, role string, text string, node string, number string"


def test_sums_along_a_shuffled_list(spark, monkeypatch):
    monkeypatch.setattr(list_sums, "AT_ONCE", 5)
    order = random.Random(1).sample(range(1000), 80)
    rows = [(m, *(order[k] if 0 <= k < 80 else None for k in (at + 1, at - 1)), m % 7) for at, m in enumerate(order)]
    got = {x.member: x.n for x in list_sums.sums_to_end(spark.createDataFrame(rows, "member long, next long, prev long, n long"), ["n"]).collect()}
    assert got == {m: sum(x % 7 for x in order[at:]) for at, m in enumerate(order)}


@pytest.fixture(scope="module")
def chats(spark):
    """Made-up conversations with shared beginnings, nulls, repeated rows and turns, columns with clashing names and one very long text."""
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(["Yes.", "No", "", None]), "x", "y") for c in range(60) for t in range(rng.randint(1, 6))]
    rows += rows[:5] + [(3, None, "user", "Yes."[:2], "x", "y"), (61, 0, "user", "long words " * 50_000, "x", "y")]
    return spark.createDataFrame(rows, TURNS).cache()


def in_order(chats) -> dict[int, list[tuple[str, str]]]:
    found = defaultdict(list)
    for x in chats.collect():
        found[x.conv_id].append((x.turn is not None, x.turn or 0, x.role or "", x.text or ""))
    return {c: [(role, text) for _, _, role, text in sorted(v)] for c, v in found.items()}


def test_tree_against_brute_force(spark, chats, monkeypatch):
    monkeypatch.setattr(list_sums, "AT_ONCE", 20)
    monkeypatch.setattr(prefix_tree, "SIBLINGS", 2)
    texts = in_order(chats) | {-5: []}
    members = defaultdict(list)
    for c, turns in texts.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    wanted = []
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p and q for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        wanted.append((min(own), len(path), len(own), sum(q[:-1] == path and q != () for q in members), len(below), len(leaves), saved, sorted(c for c in own if len(texts[c]) == len(path))))
    nodes, ends = prefix_tree.prefix_tree(chats, spark.createDataFrame([(c,) for c in texts], "conv_id long"))
    at = ends.groupBy("node").agg(F.array_sort(F.collect_list("conv_id")).alias("ends"))
    got = nodes.join(at, "node", "left").select("conv_id", "depth", "n_convs", "n_children", "n_nodes", "n_leaves", "saved_tokens", F.coalesce("ends", F.array().cast("array<long>")))
    assert sorted(map(tuple, got.collect())) == sorted(wanted)


def test_tree_without_conversations(spark, chats):
    nodes, ends = prefix_tree.prefix_tree(chats.limit(0), chats.select("conv_id").limit(0))
    assert nodes.isEmpty() and ends.isEmpty() and prefix_tree.ending_digests(ends).isEmpty()


def cheapest(turns: list[str]) -> tuple[int, str]:
    """Cost and letters of the first of the cheapest repairs, by trying all in order of cost and letters."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, letters
        if (at, last) in seen:
            continue
        seen.add((at, last))
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        steps = [("I", 3, at, r) for r in "ua" if r in follows]
        if at < len(turns):
            turn = turns[at]
            steps.append(("D", 4, at + 1, last))
            if not turn.endswith("x"):
                short = 3 * turn.endswith("t")
                steps += [("K", short, at + 1, turn[0])] if turn[0] in follows else []
                steps += [("R", 3 + short, at + 1, r) for r in "ua" if r in follows]
        for letter, more, place, role in steps:
            heapq.heappush(heap, (cost + more, letters + letter, place, role))


def test_auction_finds_the_first_cheapest_repair():
    rng = random.Random(3)
    for _ in range(1500):
        turns = [rng.choice("suaau?") + rng.choice(["", "", "", "x", "t"]) for _ in range(rng.randint(0, 9))]
        prices, ways = repair_chats.solve(turns, None)
        letters = "".join(letter for _, letter, _ in repair_chats.follow(ways, repair_chats.NOTHING)[0])
        assert (prices[repair_chats.NOTHING], letters) == cheapest(turns)


@pytest.mark.parametrize("stretch", [2, 10_000])
def test_repairs_of_whole_conversations(chats, monkeypatch, stretch):
    monkeypatch.setattr(repair_chats, "STRETCH", stretch)
    checked = repair_chats.find_faults(chats)
    edits = repair_chats.repair(checked)
    got = {x.conv_id: (x.cost, x.audit) for x in repair_chats.repair_digests(edits).collect()}
    for c, turns in in_order(chats).items():
        kinds = [(role[:1] or "?") + ("x" if not text.strip() or (role, text) in turns[:k] else "" if text.strip()[-1] in ".!?" else "t") for k, (role, text) in enumerate(turns)]
        assert got[c] == cheapest(kinds)
    left = edits.where("edit <> 'D'").groupBy("conv_id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("number", "step", F.left("role", F.lit(1)).alias("r")))), lambda x: x.r), "").alias("roles"))
    assert all(re.fullmatch("(s?(ua)+)?", x.roles) for x in left.collect())
    assert repair_chats.repair(repair_chats.find_faults(chats.limit(0))).isEmpty()


def test_licenses_against_brute_force(spark):
    rng = random.Random(4)
    # Made-up texts of notice words, in any case and punctuation, with a character whose lower case is the letter k.
    words = ["cc", "by", "general", "public", "license", "all", "rights", "reserved", "oK", "\xc9t\xe9", "x"]
    texts = [rng.choice(["", ". ", "\n"]).join(rng.choice([str.upper, str.lower, str.title])(w) + rng.choice([" ", ", ", "-", "\n"]) for w in rng.choices(words, k=rng.randint(0, 60))) for _ in range(150)]
    texts += [None, "", "cc by " * 30_000, texts[5]]
    table = spark.createDataFrame([(k, t, "clash", "clash") for k, t in enumerate(texts)], "doc_id long, text string, hits string, row string")
    got = {x.doc_id: x for x in license_scan.find_licenses(table, {"doc_id": F.col("doc_id"), "row": F.col("row")}, F.col("text")).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        held = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        places = [(at, label) for at in range(len(held)) for label, phrase in license_scan.PHRASES if held[at : at + len(phrase.split())] == phrase.split()]
        assert (got[k].n_words, [tuple(x) for x in got[k].phrases]) == (len(held), sorted(places))


def test_notices_with_a_word_missing_are_found(spark):
    whole = license_scan.NOTICES[7][1]
    texts = [f"Mine.\n{whole.upper()} ...", f"Intro {'x ' * 37}{whole.replace('charge', 'cost')}", " ".join(whole.split()[:12]), "released the license under mit of"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {x.doc_id: {n.label for n in x.notices} for x in license_scan.find_licenses(rows, {"doc_id": F.col("doc_id")}, F.col("text")).collect()}
    assert got == {0: {"mit"}, 1: {"mit"}, 2: set(), 3: {"mit"}}
    assert license_scan.find_licenses(rows.limit(0), {"doc_id": F.col("doc_id")}, F.col("text")).isEmpty()
