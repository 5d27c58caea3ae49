"""Parsing rules of the workbook cell tables, on small made-up cells."""

from __future__ import annotations

from areal.sources import counts as pit
from areal.sources import fair_rent as fmr

CELLS = "sheet string, row_num bigint, header string, value string"


def test_count_sheets(spark):
    # Made-up workbook cells for the test: a normal row, a suffixed code, a footnote
    # row, an unparsable count and a non-year sheet.
    cells = spark.createDataFrame([
        ("2015", 2, "CoC Number", "AK-500"), ("2015", 2, "CoC Name", "North"),
        ("2015", 2, "Overall Homeless, 2015", " 120 "), ("2015", 2, "Sheltered Total Homeless, 2015", "."),
        ("2015", 3, "CoC Number", "MO-604a"), ("2015", 3, "CoC Name", "Merged"),
        ("2015", 3, "Overall Homeless, 2015", "7"), ("2015", 3, "CoC Category", "Rural CoCs"),
        ("2015", 4, "CoC Number", "Counts are from late January."),
        ("2015", 4, "Overall Homeless, 2015", "999"),
        ("Notes", 2, "CoC Number", "About this workbook"), ("Notes", 2, "CoC Name", "n/a"),
    ], CELLS)
    rows = sorted(tuple(r) for r in pit.pit_counts_long(cells).collect())
    assert rows == [("AK-500", "North", 2015, "Overall Homeless", 120.0),
                    ("AK-500", "North", 2015, "Sheltered Total Homeless", None),
                    ("MO-604", "Merged", 2015, "Overall Homeless", 7.0)]
    assert [tuple(r) for r in pit.region_categories(cells).collect()] == [("MO-604", "Rural CoCs")]
    assert [tuple(r) for r in pit.year_sheets(cells).collect()] == [("2015", 1)]


def test_fair_rent_headers_and_counts(spark):
    cells = spark.createDataFrame([
        # Made-up rent workbook cells: old and new header spellings, a split county.
        ("rents/fmr_2016.xlsx", 2, "FIPS2010", "0100199999"), ("rents/fmr_2016.xlsx", 2, "FIPS2000", "x"),
        ("rents/fmr_2016.xlsx", 2, "FMR0", "700"), ("rents/fmr_2016.xlsx", 2, "fmr2chg", "0.1"),
        ("rents/fmr_2016.xlsx", 2, "State", "1"), ("rents/fmr_2016.xlsx", 2, "County", "1"),
        ("rents/fmr_2017.xlsx", 2, "fips", "2500100100"), ("rents/fmr_2017.xlsx", 2, "fmr_0", "N/A"),
        ("rents/fmr_2017.xlsx", 2, "state", "25"), ("rents/fmr_2017.xlsx", 2, "county", "1"),
        ("rents/fmr_2017.xlsx", 3, "fips", "2500100200"), ("rents/fmr_2017.xlsx", 3, "fmr_0", "900"),
        ("rents/fmr_2017.xlsx", 3, "state", "25"), ("rents/fmr_2017.xlsx", 3, "county", "1"),
    ], "file_path string, row_num bigint, header string, value string")
    rows = {r["fips10"]: r for r in fmr.fair_rent_normalize(cells).collect()}
    assert rows["0100199999"]["year"] == 2016 and rows["0100199999"]["fmr0"] == 700.0
    assert rows["0100199999"]["fips5"] == "01001" and rows["0100199999"]["count"] == 1
    assert rows["2500100100"]["fmr0"] is None and rows["2500100100"]["count"] == 2
    assert [r["state"] for r in fmr.split_county_states(fmr.fair_rent_normalize(cells)).collect()] == ["25"]
