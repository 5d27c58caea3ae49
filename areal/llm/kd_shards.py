"""Shards of near-equal bytes, cut as the leaves of a k-d tree over document metadata."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areal.llm.storage import written

#: Each coordinate has this many bits; as many more break ties between equal coordinates.
BITS = 31
#: Most histogram rows that one search step returns to the driver, over all leaves.
HISTOGRAM_ROWS = 65_536
#: A cut is exact enough once the documents it can't tell apart hold this share of the leaf.
TOLERANCE = 1e-4
#: About as many rows of a shard are numbered together by one task.
ROWS_PER_RUN = 50_000


@dataclass
class _Cut:
    """The search for one leaf's weighted median along its widest dimension."""

    dimension: int
    low: int
    high: int
    wanted: float
    weight: float
    below: float = 0.0
    done: bool = False

    def narrow(self, step: int, sums: Mapping[int, float]) -> None:
        """Keep only the histogram bin in which the running weight passes the wanted one."""
        for position in sorted(sums):
            if self.below + sums[position] >= self.wanted:
                break
            self.below += sums[position]
        start = self.low + position * step
        self.low, self.high = start, min(self.high, start + step)
        if step == 1 or sums[position] <= TOLERANCE * self.weight:
            self.done = True
            if self.wanted - self.below > self.below + sums[position] - self.wanted:
                self.low = self.high


def kd_shards(
    records: DataFrame,
    keep: Mapping[str, Column],
    size: Column,
    dimensions: Sequence[Column],
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Deal every record to a shard; give `shards`, or `target_bytes` for as many as the total needs.

    The whole table is one leaf at first. Each leaf of more than one shard is cut along the
    dimension in which it is widest, where the sizes below the cut match the shards on that
    side. Cuts come from histograms of summed sizes that are refined in the cut's own bin, so
    no rows are sorted or gathered. Records that agree in every dimension are told apart by a
    hash of the kept columns, so a hot value is cut as well as any other.

    Returns the columns of `keep`, `shard` (int from 0) and `slot` (long, gapless from 0 in
    each shard). Null sizes count as 0 and null coordinates as lowest. An empty table gives an
    empty result; repeated rows are all kept. Other columns of `records` play no part.
    """
    coordinates = [F.hash(c) if dict(records.select(c.alias("c")).dtypes)["c"] == "string" else c for c in dimensions]
    rows = written(
        records.select(
            F.struct(*[c.alias(name) for name, c in keep.items()]).alias("kept"),
            F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
            F.array(*[F.coalesce(F.nanvl(c.cast("double"), F.lit(None)), F.lit(float("-inf"))) for c in coordinates]).alias("at"),
        ),
        "shard-sizes",
    )
    places = range(len(coordinates))
    finite = [F.when(F.col("at")[i] > float("-inf"), F.col("at")[i]) for i in places]
    whole = rows.agg(F.sum("size").alias("size"), *[f(finite[i]).alias(f"{n}{i}") for i in places for n, f in (("low", F.min), ("high", F.max))]).first()
    if shards is None:
        shards = max(1, -(-(whole.size or 0) // target_bytes))
    tie = F.xxhash64("kept").bitwiseAND(F.lit(2**BITS - 1))

    def key(i: int) -> Column:
        low, high = whole[f"low{i}"] or 0.0, whole[f"high{i}"] or 0.0
        scaled = (F.col("at")[i] - low) / ((high - low) or 1.0) * (2**BITS - 1)
        return F.shiftleft(F.greatest(scaled, F.lit(0.0)).cast("long"), BITS) + tie

    rows = rows.select("kept", "size", F.array(*[key(i) for i in places]).alias("keys"), F.lit(0).alias("shard"))
    leaves = {0: shards}
    while max(leaves.values()) > 1:
        rows, leaves = _cut(rows, leaves, len(coordinates))
        rows = written(rows, "shard-leaves")
    return _numbered(rows)


def _cut(rows: DataFrame, leaves: dict[int, int], n_dimensions: int) -> tuple[DataFrame, dict[int, int]]:
    """Halve every leaf of more than one shard. A leaf goes by its first shard's number."""
    places = range(n_dimensions)
    ends = [f(F.col("keys")[i]).alias(f"{n}{i}") for i in places for n, f in (("low", F.min), ("high", F.max))]
    cuts = {}
    for leaf in rows.groupBy("shard").agg(F.sum("size").alias("size"), *ends).collect():
        if leaves[leaf.shard] > 1:
            widest = max(places, key=lambda i: leaf[f"high{i}"] - leaf[f"low{i}"])
            share = (leaves[leaf.shard] // 2) / leaves[leaf.shard]
            cuts[leaf.shard] = _Cut(widest, leaf[f"low{widest}"], leaf[f"high{widest}"] + 1, share * leaf["size"], leaf["size"])
    while searching := {leaf: cut for leaf, cut in cuts.items() if not cut.done}:
        bins = max(2, HISTOGRAM_ROWS // len(searching))
        steps = {leaf: -(-(cut.high - cut.low) // bins) for leaf, cut in searching.items()}
        key = F.col("keys")[_by_leaf({leaf: cut.dimension for leaf, cut in searching.items()})]
        low, high = (_by_leaf({leaf: getattr(cut, end) for leaf, cut in searching.items()}) for end in ("low", "high"))
        position = F.call_function("div", key - low, _by_leaf(steps)).alias("bin")
        histogram: dict[int, dict[int, float]] = {leaf: {} for leaf in searching}
        for x in rows.where((key >= low) & (key < high)).groupBy("shard", position).agg(F.sum("size").alias("size")).collect():
            histogram[x.shard][x.bin] = x["size"]
        for leaf, cut in searching.items():
            cut.narrow(steps[leaf], histogram[leaf])
    if not cuts:
        return rows, dict.fromkeys(leaves, 1)
    key = F.col("keys")[_by_leaf({leaf: cut.dimension for leaf, cut in cuts.items()})]
    upper = key >= _by_leaf({leaf: cut.low for leaf, cut in cuts.items()})
    halves = {leaf: n // 2 for leaf, n in leaves.items() if n > 1}
    moved = F.when(upper, F.col("shard") + _by_leaf(halves)).otherwise(F.col("shard")).cast("int")
    grown = {leaf: max(1, n // 2) for leaf, n in leaves.items()} | {leaf + n // 2: n - n // 2 for leaf, n in leaves.items() if n > 1}
    return rows.withColumn("shard", moved), grown


def _by_leaf(values: Mapping[int, int]) -> Column:
    """A value looked up by the row's leaf; null for leaves that have none."""
    pairs = [F.lit(x) for leaf, value in values.items() for x in (int(leaf), value)]
    return F.create_map(*pairs)[F.col("shard")]


def _numbered(rows: DataFrame) -> DataFrame:
    """Number each shard's rows from 0, in runs of bounded size that tasks number apart."""
    runs = max(1, rows.count() // ROWS_PER_RUN)
    run = F.pmod(F.xxhash64("kept"), F.lit(runs)).alias("run")
    rows = rows.select("kept", "shard", run)
    counts = rows.groupBy("shard", "run").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - F.col("count")
    starts = counts.select("shard", "run", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("kept")) - 1
    return (
        rows.withColumn("place", place)
        .join(starts, ["shard", "run"])
        .select("kept.*", "shard", (F.col("before") + F.col("place")).alias("slot"))
    )
