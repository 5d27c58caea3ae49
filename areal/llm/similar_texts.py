"""Chosen-path similarity join: texts whose sets of five-word shingles are alike.

Sets that are alike share many of the tokens sampled from them. Each set walks down a tree in
which every node samples shared tokens, so that alike sets reach a common node with known
probability and others part. Small nodes are compared by brute force. Several runs, with other
samples, bring the chance of missing a pair below a bound. Groups found in this way are then
compared exactly, on their whole sets.

A line that very many texts hold makes a wide node. Most of its sets have enough small nodes
besides, in which every text alike to them is found, and go no further. Only sets made mostly of
such common tokens are split again, by tokens that most of the node lacks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from areal.llm.components import connected_components
from areal.llm.storage import written
from areal.llm.texts import map_texts, rolling

SHINGLE = 5
#: Tokens that stand for a set in the tree: the lowest shingle hash in each of so many ranges.
TOKENS = 64
#: Tokens that one node samples from a set on average.
BRANCHES = 2.0
#: Sets of one node that one task compares with each other; larger nodes are split.
BLOCK = 600
#: Tokens that a wide node samples from a set on average: more, as a path must go on at every level.
CHILDREN = 3.0
#: A node can't be split by sampling if most of its sets hold the same tokens in this share of places.
DENSE = 0.6
#: Levels of the tree below the first samples. Nodes of the last one are compared whole, whatever their size.
DEPTH = 12
#: Rows that a task gets at a time.
TASK_ROWS = 20_000
MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def least_agreeing(similarity: float, recall: float) -> int:
    """Tokens in which sets must agree to be compared exactly: an alike pair has fewer in a quarter of the allowed misses."""
    shares = np.cumsum(_agreement(similarity))
    return int(np.searchsorted(shares, (1 - recall) / 4, side="right"))


def runs_for(similarity: float, recall: float) -> int:
    """Runs after which at most half of the allowed misses are left.

    A pair with n common tokens meets in a run if one of the n is sampled. Pairs with too few
    common tokens count as missed.
    """
    share, common = _agreement(similarity), np.arange(TOKENS + 1)
    apart = (1 - BRANCHES / TOKENS) ** common
    least, runs = least_agreeing(similarity, recall), 1
    if not least:
        raise ValueError("similarity is too low, or recall too high, for this number of tokens")
    while share[:least].sum() + (share * apart**runs)[least:].sum() > (1 - recall) / 2:
        runs += 1
    return runs


def _agreement(similarity: float) -> np.ndarray:
    """Chance of each number of common tokens for a pair of this similarity."""
    return np.array([math.comb(TOKENS, n) * similarity**n * (1 - similarity) ** (TOKENS - n) for n in range(TOKENS + 1)])


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """Another even spread of 64-bit hashes for each seed."""
    x = (values ^ np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * MULTIPLIER
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class _WordHashes(dict):
    """Remembers the hash of each word, up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: bytes, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles; a shorter text is one shingle."""
    words = text.lower().split()
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    return np.unique(mixed(rolling(ids, min(SHINGLE, len(ids))), 0)) if words else ids


def sketch(values: np.ndarray) -> np.ndarray:
    """The lowest hash of each of TOKENS equal ranges, as 32 bits; 0 where a range is empty."""
    edges = np.arange(TOKENS, dtype=np.uint64) * np.uint64(2**64 // TOKENS)
    first = np.searchsorted(values, edges)
    last = np.append(first[1:], len(values))
    return np.where(first < last, values[np.minimum(first, len(values) - 1)] & np.uint64(0xFFFFFFFF), 0).astype(np.uint32)


def sampled(tokens: np.ndarray, node: int, branches: float = BRANCHES) -> np.ndarray:
    """Child nodes that a set enters below `node`: one for each token that the node samples."""
    present = np.flatnonzero(tokens)
    keys = mixed((present.astype(np.uint64) << np.uint64(32)) | tokens[present], node)
    chosen = keys < np.uint64(min(2**64 - 1, int(branches * 2**64 / max(branches, len(present)))))
    return mixed(keys[chosen], node + 1).view(np.int64)


def alike_texts(records: DataFrame, keep: dict[str, Column], doc_id: Column, text: Column, similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """Class and number of links of every text.

    Two rows are linked if the Jaccard similarity of their lower-cased five-word shingles is
    `similarity` or more; linked rows are in one class. Rows with equal sets are joined as one
    and count as linked to each other. Returns the columns of `keep`, class_id (the lowest id of
    the class), n_links (other rows linked to this one) and leader (true for one row of each
    class: the lowest id, of repeated ids one). A text without words, or null, is alone.
    """
    runs = runs_for(similarity, recall)

    def start() -> Callable[[bytes], tuple]:
        hashes = _WordHashes()

        def of_text(content: bytes) -> tuple:
            values = shingles(content, hashes)
            if not len(values):
                return None, b"", []
            tokens = sketch(values)
            nodes = np.concatenate([sampled(tokens, 2 * run) for run in range(runs)])
            return xxhash.xxh3_128_digest(values.tobytes()), tokens.tobytes(), nodes.tolist()

        return of_text

    fields = StructType([StructField("digest", BinaryType()), StructField("tokens", BinaryType()), StructField("nodes", ArrayType(LongType()))])
    kept = {"kept": F.struct(*[c.alias(name) for name, c in keep.items()]), "id": F.coalesce(doc_id.cast("long"), F.lit(-(2**63)).cast("long"))}
    rows = written(map_texts(records, kept, text, fields, start).withColumn("row", F.monotonically_increasing_id()), "text-sets")
    firsts = F.min(F.struct("id", "row")).alias("first")
    sets = rows.where("digest is not null").groupBy("digest").agg(firsts, F.count("*").alias("copies"), F.first("tokens").alias("tokens"), F.first("nodes").alias("nodes"))
    sets = written(sets.select(F.col("first.row").alias("set"), F.col("first.id").alias("id"), "digest", "copies", "tokens", "nodes"), "distinct-sets")
    groups = connected_components(_likely_links(sets, similarity, recall))
    members = groups.withColumnRenamed("node", "set").join(sets.drop("tokens", "nodes"), "set")
    exact = written(_exact_links(records, doc_id, text, members, similarity), "exact-links")
    classes = connected_components(exact.select(F.col("set").alias("a"), F.col("other").alias("b")))
    links = exact.groupBy("set").agg(F.sum("links").alias("links"))
    found = sets.select("set", "digest", "copies").join(links, "set", "left").join(classes.withColumnRenamed("node", "set"), "set", "left")
    found = found.select("digest", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("label", "set").alias("label"))
    return _by_row(rows.select("kept", "id", "row", "digest"), found)


def _by_row(rows: DataFrame, found: DataFrame) -> DataFrame:
    joined = written(rows.join(found, "digest", "left").withColumn("label", F.coalesce("label", "row")), "text-classes")
    leaders = joined.groupBy("label").agg(F.min(F.struct("id", "row")).alias("first"))
    n_links = F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).cast("long")
    return joined.join(leaders, "label").select("kept.*", F.col("first.id").alias("class_id"), n_links.alias("n_links"), (F.col("row") == F.col("first.row")).alias("leader"))


def _likely_links(sets: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links (a, b) between sets that meet in a node and agree in most of their tokens."""
    alike = _agreeing(least_agreeing(similarity, recall) / TOKENS)
    entered = sets.select("set", F.size("nodes").alias("entered"), F.explode("nodes").alias("node"))
    found = None
    for level in range(DEPTH + 1):
        counts = entered.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        met = written(entered.join(counts, "node"), "tree-nodes")
        wide = met.where(F.col("size") > BLOCK)
        if level == 0:
            wide = wide.join(_unsettled(wide, similarity, recall), "set")
            here, split = met.where(F.col("size") <= BLOCK), wide.select("set", "entered", "node")
        else:
            common = written(_common_tokens(wide.join(sets.select("set", "tokens"), "set")), "wide-nodes")
            whole = common.where("dense") if level < DEPTH else common
            here = met.where(F.col("size") <= BLOCK).unionByName(met.join(whole.select("node"), "node"))
            split = met.join(common.join(whole.select("node"), "node", "left_anti"), "node")
        here = here.join(sets.select("set", "tokens"), "set").withColumn("weight", F.lit(0))
        links = written(_compared(here, "node", "tokens", alike), "likely-links").select(F.col("set").alias("a"), F.col("other").alias("b"))
        found = links if found is None else found.union(links)
        if split.isEmpty():
            break
        entered = split if level == 0 else _children(split.join(sets.select("set", "tokens"), "set"))
    return found


def _unsettled(wide: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Sets that entered too few small nodes to have met there with everything alike to them.

    A pair differs in a share of 1 - similarity of all places. At worst all of these are among
    the set's small nodes, which then miss the pair with the chance computed here.
    """
    small = F.col("entered") - F.col("wide")
    missed = F.pow(F.least(F.lit(1.0), (1 - similarity) * F.col("entered") / small), small)
    counts = wide.groupBy("set", "entered").agg(F.count("*").alias("wide"))
    return counts.where((small == 0) | (missed > 1 - recall)).select("set")


def _common_tokens(members: DataFrame) -> DataFrame:
    """For each node (rows set, node, size, tokens) the tokens that most of its sets hold, by place, and whether it is dense."""
    places = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(TOKENS - 1)), lambda k: F.substring("tokens", 4 * k + 1, 4)))
    held = members.select("node", "size", places.alias("place", "token")).where(F.col("token") != F.lit(bytes(4)))
    counts = held.groupBy("node", "size", "place", "token").count()
    filled = counts.groupBy("node").agg(
        F.collect_list(F.when(F.col("count") > F.col("size") / 2, F.struct("place", "token"))).alias("common"),
        F.sum(F.when(F.col("count") > F.col("size") / 2, F.col("count"))).alias("shared"),
        F.sum("count").alias("all"),
    )
    return filled.select("node", F.col("common.place").alias("places"), F.coalesce(F.col("shared") >= DENSE * F.col("all"), F.lit(False)).alias("dense"))


def _children(rows: DataFrame) -> DataFrame:
    """Send the sets of wide nodes on, each to the children that its node samples from the places without a common token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            below = []
            for node, held, places in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)), strict=True):
                tokens = np.frombuffer(held, np.uint32).copy()
                tokens[places] = 0
                below.append(sampled(tokens, node & 0xFFFFFFFF, CHILDREN))
            sets = np.repeat(batch.column(0).to_numpy(), [len(x) for x in below])
            yield pa.RecordBatch.from_arrays([pa.array(sets), pa.array(np.concatenate([np.empty(0, np.int64), *below]))], names=["set", "node"])

    return rows.select("set", "node", "tokens", "places").mapInArrow(run, "set long, node long")


def _agreeing(likely: float) -> Callable[[list[bytes], list[bytes]], np.ndarray]:
    """Which tokens agree in a share of `likely` or more, for all pairs of two lists."""

    def compare(left: list[bytes], right: list[bytes]) -> np.ndarray:
        a, b = (np.frombuffer(b"".join(x), np.uint32).reshape(len(x), TOKENS) for x in (left, right))
        same, filled = np.zeros((len(a), len(b)), np.int16), np.zeros((len(a), len(b)), np.int16)
        for k in range(TOKENS):
            x, y = a[:, k, None], b[None, :, k]
            some = (x | y) != 0
            filled += some
            same += (x == y) & some
        return same >= likely * filled

    return compare


def _overlapping(similarity: float) -> Callable[[list[bytes], list[bytes]], np.ndarray]:
    """Which sets have a Jaccard similarity of `similarity` or more, for all pairs of two lists."""

    def compare(left: list[bytes], right: list[bytes]) -> np.ndarray:
        a, b = ([np.frombuffer(x, np.uint64) for x in side] for side in (left, right))
        n, m = np.array([len(x) for x in a]), np.array([len(x) for x in b])
        values, places = np.unique(np.concatenate([*a, *b]), return_inverse=True)
        owner = np.repeat(np.arange(len(a) + len(b)), np.concatenate([n, m]))
        order = np.argsort(places, kind="stable")
        places, owner = places[order], owner[order]
        common = np.zeros((len(a), len(b)), np.float32)
        step = 8192
        for first in range(0, len(values), step):
            low, high = np.searchsorted(places, (first, first + step))
            held = np.zeros((len(a) + len(b), min(step, len(values) - first)), np.float32)
            held[owner[low:high], places[low:high] - first] = 1
            common += held[: len(a)] @ held[len(a) :].T
        return common >= similarity * (n[:, None] + m[None, :] - common) - 1e-3

    return compare


def _compared(rows: DataFrame, group: str, content: str, alike: Callable[[list[bytes], list[bytes]], np.ndarray]) -> DataFrame:
    """Compare all sets of each group, in pairs of blocks of bounded size.

    For each set and pair of blocks with a link: set, other (the first set that it hangs
    together with there) and links (the weights of the sets it is linked to).
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set"), blocks).cast("int").alias("own")
    dealt = rows.select("set", "weight", F.col(group).alias("group"), F.col(content).alias("content"), own, blocks.alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with")
    pairs = dealt.select("set", "weight", "group", "content", "own", other).select(
        "set", "weight", "content", "own", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"), "group"
    )
    tasks = max(1, rows.count() // TASK_ROWS)
    tasks = max(tasks, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keyed = pairs.withColumn("task", F.pmod(F.xxhash64("group", "low", "high"), F.lit(tasks)))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("low", "ascending"), ("high", "ascending"), ("set", "ascending")])
        sets, weights, owns = (table.column(c).to_numpy() for c in ("set", "weight", "own"))
        keys = np.stack([table.column(c).to_numpy() for c in ("group", "low", "high")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(sets)]
        contents = table.column("content")
        out = []
        for first, last in zip(cuts, cuts[1:], strict=False):
            held = contents.slice(first, last - first).to_pylist()
            low, high = keys[1, first], keys[2, first]
            a = np.flatnonzero(owns[first:last] == low)
            b = np.flatnonzero(owns[first:last] == high)
            if not len(a) or not len(b) or last - first < 2:
                continue
            linked = np.zeros((last - first, last - first), bool)
            linked[np.ix_(a, b)] = alike([held[i] for i in a], [held[i] for i in b])
            linked |= linked.T
            np.fill_diagonal(linked, False)
            if linked.any():
                here = np.flatnonzero(linked.any(axis=1))
                out.append((sets[first:last][here], sets[first:last][_lowest(linked)[here]], (linked @ weights[first:last].astype(np.int64))[here]))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.empty(0, np.int64)] * 3
        return pa.table([pa.array(x, pa.int64()) for x in columns], names=["set", "other", "links"])

    return keyed.groupBy("task").applyInArrow(run, "set long, other long, links long")


def _lowest(linked: np.ndarray) -> np.ndarray:
    """The lowest row that each row of a link matrix hangs together with."""
    labels = np.arange(len(linked))
    while True:
        near = np.minimum(labels, np.where(linked, labels[None, :], len(linked)).min(axis=1))
        near = near[near]
        if (near == labels).all():
            return labels
        labels = near


def _exact_links(records: DataFrame, doc_id: Column, text: Column, members: DataFrame, similarity: float) -> DataFrame:
    """Compare the whole shingle sets within each group of likely links."""
    sizes = members.groupBy("label").agg(F.count("*").alias("size"))
    wanted = members.join(sizes, "label").select("set", "label", "size", "digest", F.col("copies").alias("weight"), F.col("id").alias("of"))
    texts = records.select(F.coalesce(doc_id.cast("long"), F.lit(-(2**63)).cast("long")).alias("id"), text.alias("text"))
    found = texts.join(wanted, F.col("id") == F.col("of"))

    def start() -> Callable[[bytes], tuple]:
        hashes = _WordHashes()

        def of_text(content: bytes) -> tuple:
            values = shingles(content, hashes).tobytes()
            return values, xxhash.xxh3_128_digest(values)

        return of_text

    fields = StructType([StructField("shingles", BinaryType()), StructField("own", BinaryType())])
    keep = {name: F.col(name) for name in ("set", "label", "size", "digest", "weight")}
    whole = map_texts(found, keep, F.col("text"), fields, start).where(F.col("own") == F.col("digest")).dropDuplicates(["set"])
    return _compared(written(whole, "whole-sets"), "label", "shingles", _overlapping(similarity))
