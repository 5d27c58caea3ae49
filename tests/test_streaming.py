"""Streaming jobs equal their batch twins for any batch split and across restarts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from areal.plans import jobs
from areal.streaming import counts, labour, populations, quarters


def _split(src: str, folder, parts: int, name: str) -> str:
    """Write the table as several files, rows shuffled so repeats straddle batches."""
    table = pq.read_table(src)
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    table = table.take(order)
    out = folder / name
    out.mkdir()
    step = (n + parts - 1) // parts
    for k in range(parts):
        pq.write_table(table.slice(k * step, step), out / f"part-{k:03d}.parquet")
    return str(out)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_labour_stream_any_split_and_restart(spark, data_root, tmp_path):
    root = str(data_root / "odd")
    source = _split(f"{root}/laus_county.parquet", tmp_path, 5, "laus")
    sink, cp = str(tmp_path / "sink"), str(tmp_path / "cp")
    got = labour.run_unemployment_stream(spark, source, sink, cp, max_files_per_trigger=1)
    assert _rows(got) == _rows(jobs.county_unemployment(spark, root))
    again = labour.run_unemployment_stream(spark, source, sink, cp, max_files_per_trigger=1)
    assert _rows(again) == _rows(got)


def test_count_stream_any_split_and_restart(spark, data_root, tmp_path):
    root = str(data_root / "odd")
    source = _split(f"{root}/pit_cells.parquet", tmp_path, 4, "cells")
    sink, cp = str(tmp_path / "sink"), str(tmp_path / "cp")
    got = counts.run_counts_stream(spark, source, sink, cp, max_files_per_trigger=1)
    assert _rows(got) == _rows(jobs.pit_counts_long(spark, root))
    again = counts.run_counts_stream(spark, source, sink, cp, max_files_per_trigger=1)
    assert _rows(again) == _rows(got)


def test_population_stream_any_split_and_restart(spark, data_root, tmp_path):
    root = str(data_root / "odd")
    source = _split(f"{root}/acs_estimates.parquet", tmp_path, 3, "acs")
    sink, cp = str(tmp_path / "sink"), str(tmp_path / "cp")
    assignments = jobs.point_in_polygon_join(spark, root)
    got = populations.run_populations_stream(spark, source, assignments, sink, cp,
                                             max_files_per_trigger=1)
    expected = jobs.region_populations(spark, root)
    assert _rows(got) == _rows(expected.select(*got.columns))
    again = populations.run_populations_stream(spark, source, assignments, sink, cp,
                                               max_files_per_trigger=1)
    assert _rows(again) == _rows(got)


def _split_two(src: str, folder, name: str, parts: int = 6) -> tuple[str, list[tuple[str, object]]]:
    """Write the first half of the parts to a source folder; return the rest to add later."""
    table = pq.read_table(src)
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    table = table.take(order)
    out = folder / name
    out.mkdir()
    step = (n + parts - 1) // parts
    later = []
    for k in range(parts):
        piece = table.slice(k * step, step)
        path = out / f"part-{k:03d}.parquet"
        if k < parts // 2:
            pq.write_table(piece, path)
        else:
            later.append((str(path), piece))
    return str(out), later


def test_streams_resume_with_new_files_without_loss_or_double_counting(spark, data_root, tmp_path):
    root = str(data_root / "odd")
    cases = [
        ("laus_county", lambda src, sink, cp: labour.run_unemployment_stream(
            spark, src, sink, cp, max_files_per_trigger=1), jobs.county_unemployment(spark, root)),
        ("pit_cells", lambda src, sink, cp: counts.run_counts_stream(
            spark, src, sink, cp, max_files_per_trigger=1), jobs.pit_counts_long(spark, root)),
    ]
    for name, run, expected in cases:
        source, later = _split_two(f"{root}/{name}.parquet", tmp_path, name)
        sink, cp = str(tmp_path / f"{name}_sink"), str(tmp_path / f"{name}_cp")
        first = run(source, sink, cp)
        assert len(_rows(first)) <= len(_rows(expected))
        for path, piece in later:
            pq.write_table(piece, path)
        resumed = run(source, sink, cp)
        assert _rows(resumed) == _rows(expected), name


def test_population_stream_resumes_with_new_files(spark, data_root, tmp_path):
    root = str(data_root / "odd")
    assignments = jobs.point_in_polygon_join(spark, root)
    source, later = _split_two(f"{root}/acs_estimates.parquet", tmp_path, "acs", parts=4)
    sink, cp = str(tmp_path / "sink"), str(tmp_path / "cp")
    populations.run_populations_stream(spark, source, assignments, sink, cp, max_files_per_trigger=1)
    for path, piece in later:
        pq.write_table(piece, path)
    resumed = populations.run_populations_stream(spark, source, assignments, sink, cp,
                                                 max_files_per_trigger=1)
    expected = jobs.region_populations(spark, root)
    assert _rows(resumed) == _rows(expected.select(*resumed.columns))


def test_quarters_from_late_and_repeated_lines(spark, data_root, tmp_path):
    root = str(data_root / "odd")
    folder, held_back = _split_two(f"{root}/laus_county.parquet", tmp_path, "laus")
    sink, cp = str(tmp_path / "sink"), str(tmp_path / "cp")
    quarters.run_quarters_stream(spark, folder, sink, cp, max_files_per_trigger=1)
    for path, table in held_back:
        pq.write_table(table, path)
    got = quarters.run_quarters_stream(spark, folder, sink, cp, max_files_per_trigger=1).collect()
    months = {}
    for line in pq.read_table(f"{root}/laus_county.parquet").to_pylist():
        series, period, value = (str(line[c] or "").strip() for c in ("series_id", "period", "value"))
        if series[-2:] in ("04", "06") and line["year"] >= 2010 and "M01" <= period <= "M12":
            month = months.setdefault((series[5:10], line["year"], (int(period[1:]) + 2) // 3), {}).setdefault(period, {})
            month[series[-2:]] = None if value in ("", "-") else float(value)
    assert len(got) == len(months)
    for r in got:
        whole = [m for m in months[r.county_fips, r.year, r.quarter].values() if m.get("04") is not None and m.get("06") is not None]
        assert r.months == len(whole)
        if whole:
            people, force = (sum(m[code] for m in whole) / len(whole) for code in ("04", "06"))
            assert (r.unemployed, r.labour_force) == pytest.approx((people, force))
            assert r.unemployment_rate == (pytest.approx(people / force) if force else None)
        else:
            assert (r.unemployed, r.labour_force, r.unemployment_rate) == (None, None, None)
