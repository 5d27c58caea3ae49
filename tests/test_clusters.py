"""High and low groups of adjacent regions, and regions alike, against plain recounts."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import pytest

from areal.operators import clusters, peers
from areal.plans import jobs


def scored(spark, rates, pairs):
    table = spark.createDataFrame(rates, "coc_number string, year int, per_1000 double")
    links = spark.createDataFrame(pairs, "coc_a string, coc_b string")
    return {(r.coc_number, r.year): r for r in clusters.homelessness_clusters(table, links).collect()}


def test_a_made_up_cluster_is_found(spark):
    # A chain of 20 regions; four in a row, and two at the far end, stand out.
    codes = [f"R{i:02}" for i in range(20)]
    pairs = list(zip(codes, codes[1:]))
    high = {3, 4, 5, 6}
    rates = [(c, 2015, 9.0 if i in high else 1.0 + i % 2 / 10) for i, c in enumerate(codes)]
    got = scored(spark, rates, pairs)
    assert {k[0] for k, r in got.items() if r.cluster == "R03" and r.kind == "high"} == {"R03", "R04", "R05", "R06"}
    assert all((r.kind is None) == (r.cluster is None) for r in got.values())
    moved = scored(spark, [(c, y, v + 1000) for c, y, v in rates], pairs)
    assert all(moved[k].z == pytest.approx(r.z, abs=1e-9) for k, r in got.items())


def test_years_without_a_pattern_have_no_score(spark):
    rates = [("A", 2011, 1.0), ("A", 2012, 0.1), ("B", 2012, 0.1), ("C", 2012, 0.1),
             ("A", 2013, 1.0), ("B", 2013, 2.0), ("C", 2013, None), ("A", 2014, None)]
    got = scored(spark, rates, [("A", "B")])
    assert len(got) == 6 and all(r.z is None and r.kind is None and r.cluster is None for r in got.values())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_scores_equal_a_plain_recount(spark, data_root, name):
    root = str(data_root / name)
    got = {(r.coc_number, r.year): r for r in jobs.homelessness_clusters(spark, root).collect()}
    latest = max(r.year for r in jobs.region_list(spark, root).collect())
    beside = defaultdict(set)
    for r in jobs.region_neighbours(spark, root).filter(f"year = {latest}").collect():
        beside[r.coc_a].add(r.coc_b)
        beside[r.coc_b].add(r.coc_a)
    years = defaultdict(dict)
    for r in jobs.harmonized_counts(spark, root).filter("category = 'Overall Homeless' and per_1000 is not null").collect():
        years[r.year][r.coc_number] = r.per_1000
    assert set(got) == {(c, y) for y, x in years.items() for c in x}
    for year, x in years.items():
        n, m, d = len(x), statistics.fmean(x.values()), statistics.pstdev(x.values())
        for code in x:
            near = [x[c] for c in {code} | beside[code] if c in x]
            k = len(near)
            if n == k or d == 0:
                assert got[code, year].z is None
            else:
                z = (sum(near) - k * m) / (d * math.sqrt(k * (n - k) / (n - 1)))
                assert got[code, year].z == pytest.approx(z, abs=1e-6)
                assert got[code, year].kind == ("high" if z >= 1.96 else "low" if z <= -1.96 else None)


def made_up_panel(spark, rows):
    columns = ", ".join(f"{c} double" for c in peers.CONDITIONS)
    return spark.createDataFrame(rows, f"coc_number string, year int, {columns}")


def test_peers_of_a_made_up_panel(spark):
    rows = [("A", 2015, 1.0, 1.0, 1.0, 0.1, None, None), ("A", 2015, 1.0, 1.0, 1.0, 0.1, None, None),
            ("C", 2015, 2.0, 1.0, 1.0, 0.1, 5.0, None), ("B", 2015, 2.0, 1.0, 1.0, 0.1, 5.0, None),
            ("D", 2015, 4.0, 3.0, None, 0.1, 9.0, 1.0), ("E", 2015, 5.0, 4.0, 7.0, 0.1, None, None),
            ("F", 2015, None, None, None, None, None, None), (None, 2015, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)]
    got = defaultdict(list)
    for r in peers.region_peers(made_up_panel(spark, rows)).orderBy("coc_number", "rank").collect():
        got[r.coc_number].append((r["rank"], r.peer))
    # The fourth condition is the same everywhere, so A and D share only two that count.
    assert got["A"] == [(1, "B"), (2, "C"), (3, "E")]
    assert got["B"][0] == (1, "C") and got["C"][0] == (1, "B")
    assert "F" not in got and None not in got


def test_peers_equal_comparing_all_regions(spark, data_root):
    root = str(data_root / "sf0.001")
    years = defaultdict(dict)
    for r in jobs.combined_panel(spark, root).filter("coc_number is not null and year is not null").collect():
        years[r.year][r.coc_number] = [r[c] for c in peers.CONDITIONS]
    got = {(r.year, r.coc_number, r["rank"]): r for r in jobs.region_peers(spark, root).collect()}
    expected = 0
    for year, rows in years.items():
        columns = [[v for v in c if v is not None] for c in zip(*rows.values())]
        units = [statistics.pstdev(c) if len(set(c)) > 1 else None for c in columns]
        for code, own in rows.items():
            near = []
            for other, theirs in rows.items():
                gaps = [((a - b) / u) ** 2 for a, b, u in zip(own, theirs, units) if u and a is not None and b is not None]
                if other != code and len(gaps) >= 3:
                    near.append((math.sqrt(statistics.fmean(gaps)), other))
            for rank, (distance, _) in enumerate(sorted(near)[:5], 1):
                assert got[year, code, rank].distance == pytest.approx(distance, abs=1e-8)
                expected += 1
    assert expected == len(got)
