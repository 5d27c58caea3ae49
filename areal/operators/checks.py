"""Data-quality checks over built tables.

A check is declared with a kind, columns and an optional precondition (a filter
applied first). ``run_checks`` evaluates many checks on one table with a handful of
aggregates - all row-wise checks share one pass - and returns one row per check and
column: ``(check, column, rows_checked, rows_failed, passed)``. A check that sees no
rows fails.

Kinds:

* ``not_null`` / ``is_null`` - null cells fail / non-null cells fail.
* ``between(lo, hi)``        - values outside ``[lo, hi]`` fail (bounds may be made
  exclusive); nulls fail unless ``na_pass``.
* ``distinct(keys)``         - every row of a key seen twice fails; ``column`` lists
  the keys comma-joined.
* ``sums_to_1(col, by)``     - per-group strict sum must lie in [0.99999, 1.00001]; a
  null sum fails; ``rows_checked`` counts groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areal.functions.kernels import strict_sum
from areal.functions.tables import literal_table

SUM_TOLERANCE = 0.00001
RESULT_SCHEMA = "check string, column string, rows_checked bigint, rows_failed bigint, " \
                "passed boolean"


@dataclass(frozen=True)
class Check:
    kind: str
    columns: tuple[str, ...]
    where: Column | None = None
    lo: float | None = None
    hi: float | None = None
    na_pass: bool = False
    lo_exclusive: bool = False
    by: tuple[str, ...] = field(default_factory=tuple)


def not_null(*columns: str, where: Column | None = None) -> Check:
    return Check("not_null", columns, where)


def is_null(*columns: str, where: Column | None = None) -> Check:
    return Check("is_null", columns, where)


def between(*columns: str, lo: float, hi: float, na_pass: bool = False,
            lo_exclusive: bool = False, where: Column | None = None) -> Check:
    return Check("between", columns, where, lo=lo, hi=hi, na_pass=na_pass,
                 lo_exclusive=lo_exclusive)


def distinct(*keys: str, where: Column | None = None) -> Check:
    return Check("distinct", keys, where)


def sums_to_1(*columns: str, by: Sequence[str], where: Column | None = None) -> Check:
    return Check("sums_to_1", columns, where, by=tuple(by))


def _failure(check: Check, c: str) -> Column:
    x = F.col(c)
    if check.kind == "not_null":
        return x.isNull()
    if check.kind == "is_null":
        return x.isNotNull()
    low_ok = (x > check.lo) if check.lo_exclusive else (x >= check.lo)
    inside = low_ok & (x <= check.hi)
    return ~F.coalesce(inside, F.lit(check.na_pass))


def _result(name: str, column: Column | str, checked: Column, failed: Column) -> list[Column]:
    return [F.lit(name).alias("check"), F.lit(column).alias("column"),
            checked.cast("long").alias("rows_checked"), failed.cast("long").alias("rows_failed")]


def run_checks(df: DataFrame, checks: Sequence[Check], prefix: str = "") -> DataFrame:
    """Evaluate ``checks`` on ``df``; ``prefix`` names the table in each check name."""
    spark = df.sparkSession
    parts: list[DataFrame] = []
    row_aggs: list[Column] = []
    row_outputs: list[tuple[str, str, str, str]] = []
    for i, check in enumerate(checks):
        name = f"{prefix}:{check.kind}" if prefix else check.kind
        cond = check.where if check.where is not None else F.lit(True)
        if check.kind in ("not_null", "is_null", "between"):
            for j, c in enumerate(check.columns):
                tag = f"_c{i}_{j}"
                row_aggs.append(F.count_if(cond).alias(f"{tag}_n"))
                row_aggs.append(F.count_if(cond & _failure(check, c)).alias(f"{tag}_f"))
                row_outputs.append((name, c, f"{tag}_n", f"{tag}_f"))
        elif check.kind == "distinct":
            keys = list(check.columns)
            groups = df.filter(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("_k"))
            parts.append(groups.agg(*_result(
                name, ",".join(keys), F.coalesce(F.sum("_k"), F.lit(0)),
                F.coalesce(F.sum(F.when(F.col("_k") > 1, F.col("_k"))), F.lit(0)))))
        elif check.kind == "sums_to_1":
            grouped = df.filter(cond).groupBy(*check.by).agg(
                *[strict_sum(c).alias(f"_s{j}") for j, c in enumerate(check.columns)])
            for j, c in enumerate(check.columns):
                total = F.col(f"_s{j}")
                bad = ~F.coalesce(total.between(1 - SUM_TOLERANCE, 1 + SUM_TOLERANCE),
                                  F.lit(False))
                parts.append(grouped.agg(*_result(name, c, F.count(F.lit(1)), F.count_if(bad))))
        else:
            raise ValueError(f"unknown check kind {check.kind}")
    if row_aggs:
        agg = df.agg(*row_aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(n).alias("check"), F.lit(c).alias("column"),
                     F.col(k).cast("long").alias("rows_checked"),
                     F.col(f).cast("long").alias("rows_failed"))
            for n, c, k, f in row_outputs]))
        parts.insert(0, agg.select(stacked.alias("r")).select("r.*"))
    if not parts:
        return literal_table(spark, [], RESULT_SCHEMA)
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", (F.col("rows_checked") > 0) & (F.col("rows_failed") == 0))


def check_values(df: DataFrame, expected: DataFrame, keys: Sequence[str],
                 columns: Sequence[str], digits: int | None = None,
                 name: str = "values") -> DataFrame:
    """Chosen cells equal known values.

    ``expected`` holds the key columns and the expected value of each checked
    column. Every expected row is checked; a row fails when no row of ``df`` has its
    key or any value differs (nulls equal nulls; optional rounding half to even).
    One result row per checked column.
    """
    def rounded(c: Column) -> Column:
        return F.bround(c, digits) if digits is not None else c

    actual = df.select(*keys, *[F.col(c).alias(f"_a_{c}") for c in columns]) \
        .withColumn("_found", F.lit(True))
    joined = expected.select(*keys, *[F.col(c).alias(f"_e_{c}") for c in columns]) \
        .join(actual, list(keys), "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        same = rounded(F.col(f"_a_{c}")).eqNullSafe(rounded(F.col(f"_e_{c}")))
        aggs.append(F.count_if(~(found & same)).alias(f"_f{i}"))
    agg = joined.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f"{name}:equals").alias("check"), F.lit(c).alias("column"),
                 F.col("_n").cast("long").alias("rows_checked"),
                 F.col(f"_f{i}").cast("long").alias("rows_failed"))
        for i, c in enumerate(columns)]))
    return (agg.select(stacked.alias("r")).select("r.*")
            .withColumn("passed", (F.col("rows_checked") > 0) & (F.col("rows_failed") == 0)))
