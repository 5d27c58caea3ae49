"""Known answers of the roll-up kernels and the missing-value rules."""

from __future__ import annotations

from areal.functions import kernels as K
from areal.operators import indicators as ind


def approx(rows, digits=6):
    return [tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in rows]


def test_null_rules(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 1.0), ("a", None, 2.0), ("b", None, 1.0), ("c", 2.0, None), ("d", 3.0, 0.0)],
        "g string, x double, w double")
    out = {r["g"]: r for r in df.groupBy("g").agg(
        K.zero_sum("x").alias("zero"), K.strict_sum("x").alias("strict"),
        K.weighted_mean("x", "w").alias("wm"), K.missing_weight("x", "w").alias("miss"),
        K.ratio_of_sums("x", "w").alias("ratio")).collect()}
    assert out["a"]["zero"] == 1.0 and out["a"]["strict"] is None
    assert out["a"]["wm"] == 1.0 and out["a"]["miss"] == 2.0
    assert out["b"]["zero"] == 0.0 and out["b"]["wm"] is None and out["b"]["miss"] == 1.0
    # A present value with a null weight makes the mean null.
    assert out["c"]["wm"] is None
    # Weights adding to zero give null, not an error.
    assert out["d"]["wm"] is None and out["d"]["ratio"] is None


def test_clean_double_reads_nan_as_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "x double")
    assert [r[0] for r in df.select(K.clean_double("x")).collect()] == [None, 1.5, None]


def test_share_of_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 2.0), ("b", None)], "g string, x double")
    got = sorted(df.select("g", "x", K.share_of_group("x", ["g"]).alias("s")).collect(),
                 key=lambda r: (r["g"], r["x"] is None, r["x"] or 0))
    assert [r["s"] for r in got] == [0.25, 0.75, None, None]


def plain_mean(values, weights):
    """Weighted mean over present values, in plain Python."""
    pairs = [(x, w) for x, w in zip(values, weights) if x is not None]
    total = sum(w for _, w in pairs)
    return sum(x * w for x, w in pairs) / total if total else None


def one_region(spark, area, parts, columns):
    """Crosswalk of a single made-up region; ``parts`` has a tuple of weights per area."""
    rows = [(f"{area[0]}{i}", "ZZ-900", 2015, *w) for i, w in enumerate(parts)]
    return spark.createDataFrame(
        rows, f"{area} string, coc_number string, year int, " + ", ".join(f"{c} double" for c in columns))


def test_renter_share_leaves_out_counties_without_a_share(spark):
    shares, weights = [0.31, None, 0.64], [0.2, 0.7, 0.1]
    xw = one_region(spark, "county_fips", [(w,) for w in weights], ["pct_coc_pop_from_county"])
    table = spark.createDataFrame([(f"c{i}", 2015, x) for i, x in enumerate(shares)],
                                  "county_fips string, year int, share_renters double")
    assert approx(ind.region_renter_share(xw, table).collect()) == [
        ("ZZ-900", 2015, round(plain_mean(shares, weights), 6))]


def test_rent_burden_pools_counts_and_averages_medians(spark):
    # Pooled: (7 + 9) / (50 + 14) and (3 + 1) / 64. A mean of the tracts' rates would differ.
    xw = one_region(spark, "tract_fips", [(0.9,), (0.1,)], ["pct_coc_pop_from_tract"])
    burden = spark.createDataFrame(
        [("t0", 2015, 7.0, 3.0, 50.0, None), ("t1", 2015, 9.0, 1.0, 14.0, 0.41)],
        "tract_fips string, year int, count_30_plus double, count_50_plus double, "
        "total_computed double, median_rent_burden double")
    assert approx(ind.region_rent_burden(xw, burden).collect()) == [("ZZ-900", 2015, 0.25, 0.0625, 0.41)]


def test_vacancy_counts_nulls_as_nothing(spark):
    # Rental: 6 for rent over 40 + 6 + 4 units; the tract without rental data adds only housing.
    xw = spark.createDataFrame(
        [("t0", "ZZ-900", 2015), ("t1", "ZZ-900", 2015)], "tract_fips string, coc_number string, year int")
    housing = spark.createDataFrame(
        [("t0", 2015, 80.0, 12.0, 40.0, 6.0, 4.0), ("t1", 2015, 20.0, 3.0, None, None, None)],
        "fips string, year int, total_housing_units double, vacant_housing_units double, "
        "occupied_rental_units double, for_rent double, rented_not_occupied double")
    assert approx(ind.region_vacancy(xw, housing).collect()) == [("ZZ-900", 2015, 0.15, 0.12)]


def test_eviction_rates_leave_out_renters_without_data(spark):
    # County c1 has no data: a quarter of the region's 800 renting households goes uncounted.
    xw = one_region(spark, "county_fips", [(800.0, 0.75, 0.5), (800.0, 0.25, 1.0)],
                    ["coc_renting_hh", "pct_coc_renting_hh_from_county", "pct_county_renting_hh_in_coc"])
    ev = spark.createDataFrame([("c0", 2015, 18.0, 60.0), ("c1", 2015, None, None)],
                               "county_fips string, year int, evictions double, eviction_filings double")
    got = tuple(ind.region_evictions(xw, ev).first())[2:]
    assert approx([got]) == [(0.25, 30.0, 9.0, 0.05, 0.015)]


def test_rent_index_carries_missing_shares_over_both_hops(spark):
    links = spark.createDataFrame(
        [("priced", "t0", 2015, 0.8), ("unpriced", "t0", 2015, 0.2), ("unpriced", "t1", 2015, 1.0)],
        "zip string, tract_fips string, year int, res_ratio double")
    rents = spark.createDataFrame([("priced", 2015, 730.0)], "zip string, year int, annual_mean_rent double")
    tracts = ind.tract_rent_index(links, rents)
    got = {r["tract_fips"]: (r["tract_annual_mean_rent"], round(r["tract_share_na_rent"], 6)) for r in tracts.collect()}
    assert got == {"t0": (730.0, 0.2), "t1": (None, 1.0)}
    xw = one_region(spark, "tract_fips", [(0.6,), (0.4,)], ["pct_coc_pop_from_tract"])
    row = ind.region_rent_index(xw, tracts).first()
    # 0.6 * 0.2 of the people in t0 and all of those in t1 have no rent.
    assert (row["coc_rent_zillow"], round(row["coc_share_na_rent_zillow"], 6)) == (730.0, 0.52)


def test_program_shares_pool_each_programme_over_its_own_total(spark):
    # Made-up tracts: each programme's count is a tenth, a fifth, ... of its own total.
    totals = ["total_hh_snap", "total_hh_pub_assist", "total_hh_snap_or_pub_assist", "total_hh_ssi",
              "total_male_19_64", "total_female_19_64"]
    users = ["hh_with_snap", "hh_with_pub_assist", "hh_with_snap_or_pub_assist", "hh_with_ssi",
             "male_19_64_with_medicaid", "female_19_64_with_medicaid"]
    shares = [0.1, 0.2, 0.25, 0.5, 0.05, 0.15]
    rows = [(f"t{i}", 2015, *[n * (k + 1.0) for k in range(6)], *[n * (k + 1.0) * s for k, s in enumerate(shares)])
            for i, n in enumerate((100.0, 340.0))]
    program = spark.createDataFrame(rows, "fips string, year int, " + ", ".join(f"{c} double" for c in totals + users))
    xw = spark.createDataFrame([("t0", "ZZ-900", 2015), ("t1", "ZZ-900", 2015)],
                               "tract_fips string, coc_number string, year int")
    medicaid = (5 * 0.05 + 6 * 0.15) / 11
    assert approx(ind.region_program_use(xw, program).collect()) == [
        ("ZZ-900", 2015, 0.1, 0.2, 0.25, 0.5, round(medicaid, 6))]


def test_income_rounds_half_to_even(spark):
    xw = spark.createDataFrame([("c1", "A", 2019, 0.5), ("c2", "A", 2019, 0.5)],
                               "county_fips string, coc_number string, year int, "
                               "pct_coc_pop_from_county double")
    income = spark.createDataFrame([("c1", 2019, 1.0, 2.0, 3.0), ("c2", 2019, 2.0, 3.0, 4.0)],
                                   "county_fips string, year int, household_income double, "
                                   "family_income double, individual_earnings double")
    got = ind.region_income(xw, income).collect()[0]
    assert (got["household_income"], got["family_income"], got["individual_earnings"]) == (2.0, 2.0, 4.0)


def test_check_without_rows_fails(spark):
    from areal.operators import checks
    empty = spark.createDataFrame([], "coc_number string, year int, rate double")
    rows = {(r["check"], r["column"]): r for r in checks.run_checks(empty, [
        checks.not_null("rate"), checks.distinct("coc_number", "year"),
        checks.sums_to_1("rate", by=["coc_number"])]).collect()}
    assert all(r["rows_checked"] == 0 and not r["passed"] for r in rows.values())
    assert len(rows) == 3


def test_between_bounds_and_nulls(spark):
    from areal.operators import checks
    df = spark.createDataFrame([(0.0,), (1.0,), (None,), (1.5,)], "x double")
    got = {r["check"]: r["rows_failed"] for r in checks.run_checks(df, [
        checks.between("x", lo=0, hi=1)], "strict").unionByName(checks.run_checks(df, [
            checks.between("x", lo=0, hi=1, na_pass=True)], "lenient")).unionByName(
        checks.run_checks(df, [checks.between("x", lo=0, hi=1, lo_exclusive=True,
                                              na_pass=True)], "open")).collect()}
    assert got == {"strict:between": 2, "lenient:between": 1, "open:between": 2}
