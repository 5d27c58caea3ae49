"""Aggregate kernels with the missing-value rules of the panel.

Every roll-up in the library is built from these expressions, so the null rules
live in one place. All of them are ordinary built-in aggregates, which keeps the
partial (map-side) aggregation stage and whole-stage code generation.

Rules:

* ``zero_sum``     - sum that skips nulls and gives 0 when nothing is present.
* ``strict_sum``   - sum that is null as soon as one input is null.
* ``weighted_mean``- mean of ``x`` weighted by ``w`` over rows where ``x`` is present,
  renormalised over those rows; null when no row has ``x``, when their weights add to
  0, or when a present ``x`` has a null weight.
* ``missing_weight`` - weight of the rows whose value is missing (strict sum).
* ``carried_missing`` - a missing share carried over one more hop: zero-sum of
  ``w * share``.
* ``ratio_of_sums`` - pooled rate: zero-sum over zero-sum, null on a zero divisor.
* ``allocate``      - count split among targets by the source's share in each.
* ``share_of_group`` - each row's share of its group's strict total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_sum(x: Column | str) -> Column:
    """``sum`` skipping nulls; 0 when every input is null."""
    return F.coalesce(F.sum(_col(x)), F.lit(0.0))


def strict_sum(x: Column | str) -> Column:
    """``sum`` that is null if any input is null."""
    x = _col(x)
    return F.when(F.count(x) == F.count(F.lit(1)), F.sum(x))


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """Division that is null on a zero or null divisor."""
    return F.try_divide(_col(num), _col(den))


def weighted_mean(x: Column | str, w: Column | str) -> Column:
    """Weighted mean over rows with ``x`` present; see the module rules."""
    x, w = _col(x), _col(w)
    present = x.isNotNull()
    num = F.sum(F.when(present, x * w))
    den = F.sum(F.when(present, w))
    unweighted = F.max(F.when(present & w.isNull(), F.lit(1)))
    return F.when(unweighted.isNull(), F.try_divide(num, den))


def missing_weight(x: Column | str, w: Column | str) -> Column:
    """Sum of ``w`` over rows where ``x`` is null; null if such a weight is null."""
    x, w = _col(x), _col(w)
    return strict_sum(F.when(x.isNull(), w).otherwise(F.lit(0.0)))


def carried_missing(w: Column | str, share: Column | str) -> Column:
    """Missing share carried over a hop: zero-sum of ``w * share``."""
    return zero_sum(_col(w) * _col(share))


def ratio_of_sums(num: Column | str, den: Column | str) -> Column:
    """Pooled rate: zero-sum of ``num`` over zero-sum of ``den``; null on 0."""
    return F.try_divide(zero_sum(num), zero_sum(den))


def allocate(x: Column | str, share: Column | str) -> Column:
    """Count split by the source's share in each target: zero-sum of ``x * share``."""
    return zero_sum(_col(x) * _col(share))


def share_of_group(x: Column | str, keys: Sequence[str]) -> Column:
    """Row's share of the strict total of its group, keeping every row."""
    x = _col(x)
    win = Window.partitionBy(*keys)
    total = F.when(F.count(x).over(win) == F.count(F.lit(1)).over(win), F.sum(x).over(win))
    return F.try_divide(x, total)


def clean_double(c: Column | str) -> Column:
    """Cast to double and read NaN as null."""
    c = _col(c).cast("double")
    return F.when(~F.isnan(c), c)


def first_number(text: Column | str) -> Column:
    """First maximal run of digits in a string, as text (empty when none)."""
    return F.regexp_extract(_col(text), r"(\d+)", 1)
