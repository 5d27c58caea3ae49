"""Mixing of sources to target weights by hash thresholds, without sorting documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areal.llm.storage import written

#: Bits of the hash that one histogram resolves.
BITS = 10
#: Bits of the hash in all: a multiple of BITS.
HASH_BITS = 60
#: A threshold is exact enough once its boundary bucket holds this share of the source's target.
TOLERANCE = 1e-4

#: Words between ASCII white space.
WORDS = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target size of each source: `share` of all sizes dealt by weight, at most `most` times its own.

    What a full source can't take goes to the others by weight. The fixed point of that is one
    level L with target = min(most * size, L * weight). With the sources in the order in which
    they fill up, L is the largest of the levels that remain after filling the ones before.
    Columns: source, source_size, target.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    limit = most * F.col("source_size")
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    left = share * F.sum("source_size").over(all_rows) - (F.sum(limit).over(filling) - limit)
    open_weight = F.sum("weight").over(all_rows) - (F.sum("weight").over(filling) - F.col("weight"))
    levels = sources.withColumn("level", left / open_weight)
    target = F.least(limit, F.max("level").over(all_rows) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    records: DataFrame, size: Column, source: Column, key: Column, weights: Sequence[float], share: float = 1.0, most: float = 2.0
) -> DataFrame:
    """Say how often the mix takes each record, so that every source comes near its target.

    A source whose target is k times its size or more is taken k times over. The rest of the
    target goes to the records whose hash lies under the source's threshold. A histogram of
    sizes by the hash's first bits finds the bucket where the budget ends; only that bucket is
    resolved by further bits. A larger budget raises the threshold, so it keeps all that a
    smaller one took, and the same key always gets the same hash.

    Returns the columns of `records` in the struct `row`, and size, source_size, target and
    copies (long). A null size counts as 0; a null source is one more source, ordered last.
    """
    ready = records.select(F.struct("*").alias("row"), F.coalesce(size.cast("long"), F.lit(0)).alias("size"), source.alias("source"), _spread(key).alias("hash"))
    slim = written(ready.select("source", "size", "hash"), "mix-sizes")
    targets = written(source_targets(slim, weights, share, most), "mix-targets")
    thresholds = _thresholds(slim, targets)
    plan = thresholds.withColumnRenamed("source", "of")
    copies = F.col("whole") + (F.col("hash") < F.col("threshold")).cast("long")
    return ready.join(plan, F.col("source").eqNullSafe(F.col("of"))).select("row", "size", "source_size", "target", copies.alias("copies"))


def _spread(key: Column) -> Column:
    """The key's hash as a whole number of HASH_BITS bits."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS)


def _thresholds(slim: DataFrame, targets: DataFrame) -> DataFrame:
    """Columns source, source_size, target, whole (full rounds) and threshold (for one copy more)."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("whole", whole).select(
        "*", (F.col("target") - F.col("whole") * F.col("source_size")).alias("need"), F.lit(0).cast("long").alias("threshold"), F.lit(False).alias("done")
    )
    for shift in range(HASH_BITS - BITS, -1, -BITS):
        inside = state.where(~F.col("done")).select(F.col("source").alias("of"), "threshold")
        bucket = F.shiftright("hash", shift)
        boundary = F.shiftright("hash", shift + BITS) == F.shiftright("threshold", shift + BITS)
        sums = (
            slim.join(inside, F.col("source").eqNullSafe(F.col("of")) & boundary)
            .groupBy("source", bucket.alias("bucket"))
            .agg(F.sum("size").alias("sum"))
        )
        state = written(_refined(state, sums, shift), "mix-thresholds")
        if state.where(~F.col("done")).isEmpty():
            break
    return state.drop("need", "done")


def _refined(state: DataFrame, sums: DataFrame, shift: int) -> DataFrame:
    """Move each threshold to the start of the bucket in which the source's budget ends."""
    upto = F.sum("sum").over(Window.partitionBy("source").orderBy("bucket"))
    steps = sums.select(F.col("source").alias("of"), "bucket", "sum", (upto - F.col("sum")).alias("before"))
    joined = state.join(steps, F.col("source").eqNullSafe(F.col("of")), "left")
    over = F.col("before") + F.col("sum") > F.col("need")
    ends = F.min(F.when(over, F.struct("bucket", "before", "sum")))
    keys = ["source", "source_size", "target", "whole", "need", "threshold", "done"]
    found = joined.groupBy(*keys).agg(ends.alias("end"))
    left = F.col("need") - F.col("end.before")
    fine = (F.col("end.sum") <= TOLERANCE * F.col("target")) | F.lit(shift == 0)
    take_last = fine & (left > F.col("end.sum") - left)
    start = F.shiftleft(F.col("end.bucket") + take_last.cast("long"), shift)
    past_all = F.lit(2**HASH_BITS).cast("long")
    return found.select(
        "source",
        "source_size",
        "target",
        "whole",
        F.when(F.col("done"), F.col("need")).otherwise(F.coalesce(left, F.lit(0.0))).alias("need"),
        F.when(F.col("done"), F.col("threshold")).when(F.col("end").isNull(), F.when(F.col("need") > 0, past_all).otherwise(0)).otherwise(start).alias("threshold"),
        (F.col("done") | F.col("end").isNull() | fine).alias("done"),
    )
