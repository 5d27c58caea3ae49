"""State trends, wide counts and the as-of rent index against plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from areal.operators.breaks import level_starts
from areal.plans import jobs


@pytest.fixture(scope="module")
def root(data_root):
    return str(data_root / "odd")


def test_state_trends_count_only_matched_regions(spark, root):
    counts = defaultdict(float)
    for r in jobs.pit_counts_long(spark, root).collect():
        if r["coc_number"] is not None and r["count"] is not None:
            counts[r["coc_number"], r["year"], r["category"]] += r["count"]
    wanted = defaultdict(lambda: [0.0, 0, None, 0.0])
    for (coc, year, category), n in counts.items():
        for area in (coc[:2], "US"):
            row = wanted[area, year, category]
            row[0] += n
            row[1] += 1
            if (before := counts.get((coc, year - 1, category))) is not None:
                row[2] = (row[2] or 0.0) + n - before
                row[3] += before
    got = {(r.area, r.year, r.category): r for r in jobs.state_count_trends(spark, root).collect()}
    assert set(got) == set(wanted)
    for key, (homeless, regions, change, before) in wanted.items():
        r = got[key]
        assert (r.homeless, r.regions, r.matched_change) == (homeless, regions, change)
        assert r.matched_change_rate == (pytest.approx(change / before) if change is not None and before else None)


def test_wide_counts_hold_every_count(spark, root):
    wide = {(r["coc_number"], r["coc_name"], r["year"]): r for r in jobs.pit_counts_wide(spark, root).collect()}
    long = jobs.pit_counts_long(spark, root).collect()
    assert set(wide) == {(r["coc_number"], r["coc_name"], r["year"]) for r in long}
    highest = defaultdict(lambda: None)
    for r in long:
        key = (r["coc_number"], r["coc_name"], r["year"], r["category"])
        highest[key] = r["count"] if highest[key] is None else max(highest[key], r["count"] or highest[key])
    assert all(wide[key[:3]][key[3]] == n for key, n in highest.items() if key[3] is not None)


def test_rents_use_no_later_links_or_boundaries(spark, root):
    rents = {(r.zip, r.year): r.annual_mean_rent for r in jobs.zip_annual_rent(spark, root).collect()}
    links, tracts = defaultdict(lambda: defaultdict(list)), defaultdict(list)
    for r in jobs.tract_zip_crosswalk(spark, root).collect():
        links[r.tract_fips][r.year].append((r.zip, r.res_ratio))
    for r in jobs.build_tract_crosswalk(spark, root).filter("coc_number is not null").collect():
        tracts[r.year].append((r.coc_number, r.tract_fips, r.tract_pop or 0.0))
    wanted = {}
    for y in {year for _, year in rents}:
        sums = defaultdict(lambda: [0.0] * 6)
        for coc, tract, w in tracts.get(max((b for b in tracts if b <= y), default=None), []):
            s = sums[coc]
            year = max((k for k in links.get(tract, {}) if k <= y), default=None)
            lacking = 1.0
            if year is not None:
                held = [(ratio, rents.get((z, y))) for z, ratio in links[tract][year]]
                lacking = sum(ratio for ratio, rent in held if rent is None)
                if known := [(ratio, rent) for ratio, rent in held if rent is not None]:
                    s[0] += w * sum(a * b for a, b in known) / sum(a for a, _ in known)
                    s[1] += w
                s[4] += w * (y - year)
                s[5] += w
            s[2] += w * lacking
            s[3] += w
        wanted |= {(coc, y): [a / b if b else None for a, b in zip(s[::2], s[1::2])] for coc, s in sums.items()}
    got = {(r.coc_number, r.year): [r.rent_index, r.share_na_rent, r.link_age] for r in jobs.rent_index_as_of(spark, root).collect()}
    assert set(got) == set(wanted) and any(x[2] for x in got.values())
    for key, row in wanted.items():
        assert got[key] == [None if v is None else pytest.approx(v) for v in row]


def test_display_maps_of_two_runs_stay_readable(spark, root):
    first, second = jobs.write_display_maps(spark, root), jobs.write_display_maps(spark, root)
    assert first.count() == second.count() > 0
    assert first.select("geometry").filter("geometry is not null").count() > 0


def cheapest_cut(counts):
    """The best of all cuts, by trying each."""
    n = len(counts)
    noise = sum((b - a) ** 2 for a, b in zip(counts, counts[1:])) / (n - 1) / 2 if n > 1 else 0
    cuts = []
    for k in range(n):
        for inner in combinations(range(1, n), k):
            edges = [0, *inner, n]
            runs = [counts[a:b] for a, b in zip(edges, edges[1:])]
            cost = sum(sum((x - sum(r) / len(r)) ** 2 for x in r) for r in runs) + 3 * noise * math.log(n) * len(runs)
            cuts.append((cost, len(runs), edges[:-1]))
    least = min(cuts)[0]
    return min((runs, starts) for cost, runs, starts in cuts if math.isclose(cost, least, rel_tol=1e-9, abs_tol=1e-12))[1]


def test_levels_equal_the_best_of_all_cuts():
    rng = random.Random(1)
    for _ in range(300):
        level, counts = 100, []
        for _ in range(rng.randint(1, 10)):
            level += rng.choice([0, 0, 0, 80, -60])
            counts.append(float(level + rng.choice([0, 0, 5, -5, 20])))
        assert level_starts(counts) == cheapest_cut(counts)
    assert level_starts([7.0] * 9) == [0] and level_starts([1.0] * 4 + [9.0] * 4) == [0, 4]


def test_breaks_cover_all_counted_years(spark, root):
    years = defaultdict(set)
    for r in jobs.overall_counts(spark, root).collect():
        if r.coc_number is not None and r.overall_homeless is not None:
            years[r.coc_number].add(r.year)
    held = defaultdict(set)
    for r in jobs.count_breaks(spark, root).collect():
        own = {y for y in years[r.coc_number] if r.from_year <= y <= r.to_year}
        assert own and not own & held[r.coc_number] and {r.from_year, r.to_year} <= own
        assert (r.change is None) == (r.from_year == min(years[r.coc_number])) or r.change is None
        held[r.coc_number] |= own
    assert held == years
