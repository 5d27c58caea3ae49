"""The tree of all beginnings that conversations share, and what sharing them saves.

Every distinct sequence of first turns is a node. Totals of subtrees come from an Euler tour: the
walk around the tree enters and leaves each node once. These arcs form one list, whatever the
shape of the tree. With sums along the list, a node's subtree is what lies between its two arcs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areal.llm.list_sums import sums_to_end
from areal.llm.mixing import count_words
from areal.llm.storage import written

#: Children of one node that are put in order together.
SIBLINGS = 10_000


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes of the tree of conversation beginnings, and the node at which each conversation ends.

    `turns` has conv_id, turn, role and text, `conversations` the conv_id of every conversation,
    also of those without turns. Turns are taken in order of `turn` (nulls first), those of equal
    number by role and text; a row that repeats is a turn of its own. Null roles and texts are
    empty. Texts of any length count whole; other columns are ignored. Without conversations
    there are no nodes.

    Nodes: node, depth, parent (null for the root), conv_id (the lowest of its conversations),
    n_convs, n_children, n_nodes and n_leaves (in its subtree, itself included) and saved_tokens
    (words of the subtree's turns that need not be stored or computed again). Ends: conv_id, node.
    """
    steps = written(_steps(turns, conversations), "tree-steps")
    grouped = steps.groupBy("depth", "path").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("before").alias("before"), F.first("words").alias("words")
    )
    nodes = written(grouped.withColumn("node", F.monotonically_increasing_id()), "tree-nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("path").alias("before"), F.col("node").alias("parent"))
    placed = nodes.join(parents, ["depth", "before"], "left")
    children = placed.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    saved = ((F.col("n_convs") - 1) * F.col("words")).alias("saved")
    tree = placed.join(children, "node", "left").select("node", "depth", "path", "parent", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), saved)
    tree = written(tree, "tree")
    sums = sums_to_end(written(_tour(tree), "tour"), ["arcs", "leaves", "saved"])
    sign = F.when(F.col("member") % 2 == 0, 1).otherwise(-1)
    between = sums.groupBy(F.floor(F.col("member") / 2).cast("long").alias("node")).agg(*[F.sum(sign * F.col(v)).alias(v) for v in ("arcs", "leaves", "saved")])
    totals = between.select("node", F.floor((F.col("arcs") + 1) / 2).cast("long").alias("n_nodes"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    ends = steps.where("last").join(tree.select("depth", "path", "node"), ["depth", "path"]).select("conv_id", "node")
    return tree.drop("path", "saved").join(totals, "node"), ends


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and depth from 0: the path's hash, that of the path before, words of the last turn, and whether the conversation ends there."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.lit(1).alias("step"))
    roots = conversations.select("conv_id").distinct()
    roots = roots.select("conv_id", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "text")], F.lit(0).alias("step"))
    in_order = Window.partitionBy("conv_id").orderBy("step", F.col("turn").asc_nulls_first(), "role", "text")
    numbered = roots.unionByName(rows).withColumn("depth", F.row_number().over(in_order).cast("long") - 1)
    by_depth = Window.partitionBy("conv_id").orderBy("depth")

    def path(*parts: Column) -> Column:
        return F.sum(F.when(F.col("depth") > 0, F.xxhash64(*parts)).otherwise(0).cast("decimal(20,0)")).over(by_depth)

    hashed = numbered.withColumn("path", F.struct(path("depth", "role", "text"), path("text", "depth", "role")).cast("string"))
    return hashed.select(
        "conv_id",
        "depth",
        "path",
        F.lag("path").over(by_depth).alias("before"),
        count_words(F.col("text")).alias("words"),
        F.lead("depth").over(by_depth).isNull().alias("last"),
    )


def _tour(tree: DataFrame) -> DataFrame:
    """The arcs in the order of the walk: member (2 * node on entering, 2 * node + 1 on leaving), next, prev and values."""
    buckets = F.ceil(F.col("n_siblings") / SIBLINGS)
    of_parent = tree.select(F.col("node").alias("parent"), F.col("n_children").alias("n_siblings"))
    dealt = tree.where("parent is not null").select("node", "parent").join(of_parent, "parent")
    dealt = dealt.select("parent", "node", F.pmod(F.xxhash64("node"), buckets).alias("bucket"))
    within = Window.partitionBy("parent", "bucket").orderBy("node")
    beside = dealt.select("parent", "node", "bucket", F.lead("node").over(within).alias("right"), F.lag("node").over(within).alias("left"))
    across = Window.partitionBy("parent").orderBy("bucket")
    edges = dealt.groupBy("parent", "bucket").agg(F.min("node").alias("first"), F.max("node").alias("end"))
    edges = written(edges.select("parent", "bucket", "first", "end", F.lead("first").over(across).alias("after"), F.lag("end").over(across).alias("before")), "siblings")
    linked = beside.join(edges.select("parent", "bucket", "after", "before"), ["parent", "bucket"])
    linked = linked.select("node", F.coalesce("right", "after").alias("right"), F.coalesce("left", "before").alias("left"))
    ends = edges.groupBy(F.col("parent").alias("node")).agg(F.min_by("first", "bucket").alias("first_child"), F.max_by("end", "bucket").alias("last_child"))
    known = tree.join(linked, "node", "left").join(ends, "node", "left")
    enter, leave = lambda c: F.col(c) * 2, lambda c: F.col(c) * 2 + 1
    leaf = (F.col("n_children") == 0).cast("long")
    nothing, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def arc(member: Column, following: Column, previous: Column, leaves: Column, saved: Column) -> Column:
        return F.struct(member.alias("member"), following.alias("next"), previous.alias("prev"), one.alias("arcs"), leaves.alias("leaves"), saved.alias("saved"))

    entering = arc(enter("node"), F.coalesce(enter("first_child"), leave("node")), F.coalesce(leave("left"), enter("parent")), leaf, F.col("saved"))
    leaving = arc(leave("node"), F.coalesce(enter("right"), leave("parent")), F.coalesce(leave("last_child"), enter("node")), nothing, nothing)
    return known.select(F.explode(F.array(entering, leaving)).alias("arc")).select("arc.*")


def ending_digests(ends: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ids of all conversations that end there, ascending and comma-joined.

    The ids of a node pass one by one through a task, as the digest needs them in order; none are gathered.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            nodes, texts = [], []
            for node, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if node == current:
                    digest.update(b",%d" % conv_id)
                    continue
                if current is not None:
                    nodes.append(current)
                    texts.append(digest.hexdigest())
                current, digest = node, hashlib.sha256(b"%d" % conv_id)
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(texts, pa.string())], names=["node", "sha256"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], names=["node", "sha256"])

    return ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(run, "node long, sha256 string")
