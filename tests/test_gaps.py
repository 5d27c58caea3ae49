"""Estimates of missing panel cells: errors on hidden cells, ranges and untouched values."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

import pytest

from areal.operators import gaps
from areal.plans import jobs


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.01", "sf0.1"])
def test_estimates_beat_the_yearly_mean(spark, data_root, name):
    cells = gaps.panel_cells(jobs.combined_panel(spark, str(data_root / name)))
    values = defaultdict(list)
    for r in cells.filter("value is not null").collect():
        values[r.measure].append(r.value)
    units = {m: statistics.pstdev(v) for m, v in values.items() if len(set(v)) > 1}
    errors = [r for r in gaps.hidden_errors(gaps.cell_estimates(cells)).collect() if r.measure in units and r.typical_error is not None]
    hidden = sum(r.n_hidden for r in errors)
    assert 0.05 < hidden / sum(map(len, values.values())) < 0.15
    ours, mean = (sum(r[c] / units[r.measure] * r.n_hidden for r in errors) / hidden for c in ("typical_error", "error_of_mean"))
    assert ours < mean


def test_known_cells_stay_and_estimates_keep_the_range(spark, data_root):
    root = str(data_root / "odd")
    cells = {(r.coc_number, r.year, r.measure): r.value for r in gaps.panel_cells(jobs.combined_panel(spark, root)).collect()}
    rows = jobs.fill_panel_gaps(spark, root).collect()
    assert {(r.coc_number, r.year, r.measure) for r in rows} == set(cells) and len(rows) == len(cells)
    known = defaultdict(list)
    for (_, _, measure), value in cells.items():
        if value is not None:
            known[measure].append(value)
    for r in rows:
        own = cells[r.coc_number, r.year, r.measure]
        assert r.filled == (own is None)
        if own is not None:
            assert r.value == pytest.approx(own, rel=1e-12)
        elif known[r.measure]:
            assert min(known[r.measure]) <= r.value <= max(known[r.measure])
        else:
            assert r.value is None and r.typical_error is None


def test_a_made_up_panel_with_a_pattern(spark):
    # b is three times a, c has no value, d is the same everywhere.
    rng = random.Random(3)
    rows = []
    for i in range(40):
        for year in range(2011, 2016):
            a = rng.gauss(10, 2)
            rows.append((f"R{i:02}", year, a, None if (i + year) % 7 == 0 else 3 * a, None, 5.0 if i else None))
    table = spark.createDataFrame([*rows, rows[0], (None, 2011, 1.0, 1.0, 1.0, 1.0)], "coc_number string, year int, a double, b double, c double, d double")
    got = {(r.coc_number, r.year, r.measure): r for r in gaps.fill_panel_gaps(table).collect()}
    assert len(got) == 4 * len(rows)
    off = [abs(got[code, year, "b"].value - 3 * a) for code, year, a, b, *_ in rows if b is None]
    assert statistics.fmean(off) < 0.7 * statistics.fmean(abs(3 * a - 30) for _, _, a, b, *_ in rows if b is None)
    assert got["R05", 2012, "c"].value is None and got["R00", 2012, "d"].value == 5.0 and got["R00", 2012, "d"].filled


def test_an_empty_panel(spark):
    assert gaps.fill_panel_gaps(spark.createDataFrame([], "coc_number string, year int, a double")).collect() == []
