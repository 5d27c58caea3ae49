"""Text readers, value checks, and the variable catalogue."""

from __future__ import annotations

from areal.operators import checks
from areal.operators.catalog import variable_catalog
from areal.plans import jobs
from areal.sources.files import scan_csv, scan_labour_tsv
from areal.sources.labour import ingest_labour_series


def test_scan_csv_keeps_leading_zeros_and_reads_missing(spark, tmp_path):
    path = tmp_path / "evictions.csv"
    # Made-up county rows for the test, with a missing and an unparsable value.
    path.write_text("GEOID,year,evictions,eviction.filings\n"
                    "01752,2016,12,24\n01753,2016,NA,\n01754,2016,x,40\n")
    df = scan_csv(spark, str(path), {"year": "int", "evictions": "double",
                                     "eviction_filings": "double"},
                  rename={"eviction.filings": "eviction_filings"})
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("01752", 2016, 12.0, 24.0), ("01753", 2016, None, None),
                    ("01754", 2016, None, 40.0)]


def test_labour_tsv_round_trip(spark, tmp_path):
    path = tmp_path / "labour.tsv"
    # Made-up labour lines for the test: padding, a dash for missing, another measure.
    path.write_text("series_id\tyear\tperiod\tvalue\tfootnote_codes\n"
                    "LAUCN060010000000003   \t2015\tM01\t     5.1\t\n"
                    "LAUCN060010000000003   \t2009\tM01\t     7.0\t\n"
                    "LAUCN060010000000004   \t2015\tM01\t    4100\tP\n"
                    "LAUCN060030000000003   \t2015\tM01\t       -\tP\n")
    lines = ingest_labour_series(scan_labour_tsv(spark, str(path))).collect()
    assert sorted((r["series"], r["year"], r["value"], r["footnote"]) for r in lines) == [
        ("LAUCN060010000000003", 2015, 5.1, None), ("LAUCN060030000000003", 2015, None, "P")]


def test_check_values(spark):
    table = spark.createDataFrame([("A", 2019, 0.123456), ("B", 2019, None)],
                                  "coc_number string, year int, rate double")
    expected = spark.createDataFrame([("A", 2019, 0.1235), ("B", 2019, None), ("C", 2019, 1.0)],
                                     "coc_number string, year int, rate double")
    row = checks.check_values(table, expected, ["coc_number", "year"], ["rate"], digits=4).first()
    assert (row["rows_checked"], row["rows_failed"], row["passed"]) == (3, 1, False)


def test_catalog(spark, data_root):
    panel = jobs.combined_panel(spark, str(data_root / "odd"))
    cat = {r["variable"]: r for r in variable_catalog(panel, ["coc_name"]).collect()}
    assert len(cat) == 40 and "coc_name" not in cat
    pdf = panel.toPandas()
    assert cat["avg_fmr2"]["n_present"] == int(pdf["avg_fmr2"].notna().sum())
    assert cat["avg_fmr2"]["job"] == "region_fair_rent" and cat["avg_fmr2"]["position"] == 16


def test_discover_inputs(spark, tmp_path):
    from areal.sources.files import discover_inputs
    files = ["national_2014/bnd_fy14.shp", "national_2014/bnd_fy14.dbf",
             "states/2011/CA/CA_100.shp", "states/2011/CA/metadata/CA_100_old.shp",
             "national_2019/bnd.gdb", "national_2018/bnd.gdb/a0001.gdbtable",
             "national_2018/bnd.gdb/a0002.gdbtable"]
    for f in files:
        target = tmp_path / "in2020x" / f
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(b"x")
    rows = discover_inputs(spark, str(tmp_path / "in2020x")).collect()
    got = sorted((r["path"].split("in2020x/")[1], r["year"]) for r in rows)
    assert got == [("national_2014/bnd_fy14.shp", 2014), ("national_2018/bnd.gdb", 2018),
                   ("national_2019/bnd.gdb", 2019),
                   ("states/2011/CA/CA_100.shp", 2011)]


def test_command_line_runner_writes_a_job(spark, data_root, tmp_path):
    from areal.__main__ import available_jobs, main
    assert {"combined_panel", "stream_count_cells", "region_homeless_rates"} <= set(available_jobs())
    out = tmp_path / "rates"
    main(["region_homeless_rates", str(data_root / "sf0.001"), "--out", str(out), "--format", "csv"])
    back = spark.read.option("header", True).option("nullValue", "NA").csv(str(out))
    expected = jobs.region_homeless_rates(spark, str(data_root / "sf0.001"))
    assert back.columns == expected.columns and back.count() == expected.count()
