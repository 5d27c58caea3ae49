"""Sums along a linked list whose members are rows, without walking it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areal.llm.storage import written

#: A list of at most so many members is summed in one task.
AT_ONCE = 10_000


def sums_to_end(members: DataFrame, values: list[str]) -> DataFrame:
    """For each member of one list the sums of all values from it to the list's end, itself included.

    Columns: member, next and prev (neighbours, null at the ends) and the long columns `values`.
    Each round takes out about a quarter of the members, no two of them neighbours, and adds
    their values to the member before. What is left in the end is small. Then the members come
    back in reverse order: each has its own value and the sum of the one after it. So the work
    of all rounds together grows with the list. Returns member and `values`.
    """
    gone = []
    while members.count() > AT_ONCE:
        coin = lambda member, seed=len(gone): F.pmod(F.xxhash64(member, F.lit(seed)), F.lit(2)) == 1
        out = coin(F.col("member")) & ~coin(F.col("prev")) & F.col("prev").isNotNull() & F.col("next").isNotNull()
        dealt = members.withColumn("out", F.coalesce(out, F.lit(False)))
        left, taken = dealt.where("not out").drop("out"), dealt.where("out").drop("out")
        none = F.lit(None).cast("long")
        news = [left.withColumns({"new_next": none, "new_prev": none})]
        news.append(taken.select(F.col("prev").alias("member"), none.alias("next"), none.alias("prev"), *values, F.col("next").alias("new_next"), none.alias("new_prev")))
        news.append(taken.select(F.col("next").alias("member"), none.alias("next"), none.alias("prev"), *[F.lit(0).cast("long").alias(v) for v in values], none.alias("new_next"), F.col("prev").alias("new_prev")))
        joined = news[0].unionByName(news[1]).unionByName(news[2]).groupBy("member")
        links = [F.coalesce(F.max(f"new_{c}"), F.max(c)).alias(c) for c in ("next", "prev")]
        gone.append(taken)
        members = written(joined.agg(*links, *[F.sum(v).alias(v) for v in values]), "list")
    summed = written(members.select("member", "next", *values).repartition(1).mapInArrow(_sums_at_once, f"member long, {', '.join(f'{v} long' for v in values)}"), "list-sums")
    for taken in reversed(gone):
        after = summed.select(F.col("member").alias("next"), *[F.col(v).alias(f"{v}_after") for v in values])
        back = taken.join(after, "next").select("member", *[(F.col(v) + F.col(f"{v}_after")).alias(v) for v in values])
        summed = written(summed.unionByName(back), "list-sums")
    return summed


def _sums_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same for a short list: each step adds the sum of the member that many places on and doubles the distance."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    member = table.column("member").to_numpy()
    order = np.argsort(member)
    end = len(member)
    following = table.column("next").fill_null(-1).to_numpy()
    ahead = np.append(np.where(following < 0, end, order[np.minimum(np.searchsorted(member, following, sorter=order), end - 1)]), end)
    sums = np.stack([np.append(table.column(k).to_numpy(), 0) for k in range(2, table.num_columns)])
    while (ahead < end).any():
        sums = sums + sums[:, ahead]
        ahead = ahead[ahead]
    yield pa.RecordBatch.from_arrays([pa.array(member), *[pa.array(x[:-1]) for x in sums]], names=["member", *table.column_names[2:]])
