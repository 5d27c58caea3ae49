"""Invariants of boundary simplification and the display-map jobs."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from areal.operators import maps
from areal.plans import jobs
from brute import rings_of


@pytest.fixture(scope="module")
def scanned(spark, data_root):
    return jobs.scan_boundaries(spark, str(data_root / "odd"))


def _rows(df):
    return sorted(df.collect(), key=lambda r: (r["year"], r["coc_number"], str(r["coc_name"]),
                                               str(r["geometry"])))


def test_keeping_everything_changes_nothing(scanned):
    before, after = _rows(scanned), _rows(maps.simplify_boundaries(scanned, 1.0))
    assert [r["geometry"] for r in before] == [r["geometry"] for r in after]


def test_simplified_rings_are_valid_and_smaller(scanned):
    before = _rows(scanned)
    after = _rows(maps.simplify_boundaries(scanned, 0.05))
    assert len(before) == len(after)
    total_before = total_after = 0
    for a, b in zip(before, after):
        if not a["geometry"]:
            assert b["geometry"] == a["geometry"]
            continue
        assert len(b["geometry"]) == len(a["geometry"])
        for ra, rb in zip(rings_of(a["geometry"]), rings_of(b["geometry"])):
            total_before += len(ra)
            total_after += len(rb)
            assert rb[0] == rb[-1]
            assert len(rb) >= min(len(ra), maps.MIN_RING_VERTICES + 1)
            original = {(p["x"], p["y"]) for p in ra}
            assert all((p["x"], p["y"]) in original for p in rb)
    assert total_after < total_before


def test_shared_borders_stay_aligned(scanned):
    """A vertex shared by two regions of a year is kept by both or by neither."""
    before = _rows(scanned)
    after = _rows(maps.simplify_boundaries(scanned, 0.2))
    shared = defaultdict(set)
    for idx, r in enumerate(before):
        for ring in rings_of(r["geometry"]):
            for p in ring[:-1]:
                shared[(r["year"], p["x"], p["y"])].add(idx)
    kept = defaultdict(set)
    for idx, r in enumerate(after):
        for ring in rings_of(r["geometry"]):
            for p in ring:
                kept[(r["year"], p["x"], p["y"])].add(idx)
    sizes = {idx: sum(len(x) for x in rings_of(r["geometry"])) for idx, r in enumerate(after)}
    checked = 0
    for key, owners in shared.items():
        if len(owners) != 2 or any(sizes[i] <= 2 * (maps.MIN_RING_VERTICES + 1) for i in owners):
            continue
        checked += 1
        assert kept[key] in (set(), owners), key
    assert checked > 0


def test_display_map_drops_territories_and_moves_alaska(spark, data_root, scanned):
    layer = jobs.display_map(spark, str(data_root / "odd")).collect()
    codes = {r["coc_number"][:2] for r in layer}
    assert not codes & set(maps.DISPLAY_EXCLUDED_PREFIXES)
    ak_before = [p["y"] for r in scanned.collect() if r["coc_number"].startswith("AK")
                 for p in (v for ring in rings_of(r["geometry"]) for v in ring)]
    ak_after = [p["y"] for r in layer if r["coc_number"].startswith("AK")
                for p in (v for ring in rings_of(r["geometry"]) for v in ring)]
    assert ak_after and max(ak_after) < min(ak_before)


def test_written_display_maps_hold_every_year(spark, data_root, tmp_path):
    root = str(data_root / "odd")
    stored = jobs.write_display_maps(spark, root, str(tmp_path / "maps"))
    assert _rows(stored) == _rows(jobs.display_map(spark, root))
    years = {r["year"] for r in stored.select("year").distinct().collect()}
    assert {p.name for p in (tmp_path / "maps").glob("year=*")} == {f"year={y}" for y in years}


def test_choropleth_scale(spark, data_root):
    rows = jobs.choropleth_table(spark, str(data_root / "odd"), 2019).collect()
    scaled = [r["scaled"] for r in rows if r["scaled"] is not None]
    assert rows and min(scaled) == 0.0 and max(scaled) == 1.0
    for r in rows:
        lon_lat = [p for ring in rings_of(r["geometry"]) for p in ring]
        assert all(-180 <= p["x"] <= 180 and -90 <= p["y"] <= 90 for p in lon_lat)


def test_enclave_border_stays_aligned(spark):
    """A small made-up region inside another keeps the same vertices as the hole round it."""
    from areal.operators.maps import simplify_boundaries
    ring = lambda r, n: [(r * math.cos(2 * math.pi * k / n), r * (1 + 0.1 * (k % 3)) * math.sin(2 * math.pi * k / n))
                         for k in [*range(n), 0]]
    hole, outer = ring(1.0, 12), ring(9.0, 90)
    rows = [("AA-100", "outer", 2015, [[outer, hole[::-1]]]), ("AA-200", "inner", 2015, [[hole[5:-1] + hole[:6]]])]
    schema = ("coc_number string, coc_name string, year int, "
              "geometry array<array<array<struct<x:double,y:double>>>>")
    for keep in (0.005, 0.05):
        got = {r["coc_number"]: r["geometry"][0] for r in simplify_boundaries(spark.createDataFrame(rows, schema), keep).collect()}
        inside, around = ({(p["x"], p["y"]) for p in x} for x in (got["AA-200"][0], got["AA-100"][1]))
        assert inside == around and len(inside) >= 3
