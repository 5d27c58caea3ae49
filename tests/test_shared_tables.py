"""Written tables follow their inputs, and no result loses the files that it reads."""

from __future__ import annotations

import shutil

from areal.plans import jobs
from areal.plans.materialize import shared_table, write_table
from areal.streaming.common import run_available, table_stream
from areal.sources.tables import read_table


def test_changed_input_is_read_again(spark, tmp_path):
    root = str(tmp_path)
    build = lambda: spark.read.parquet(f"{root}/numbers.parquet")
    spark.range(10).write.parquet(f"{root}/numbers.parquet")
    first = shared_table(spark, root, "numbers", build)
    assert shared_table(spark, root, "numbers", build) is first
    spark.range(3).write.mode("overwrite").parquet(f"{root}/numbers.parquet")
    assert shared_table(spark, root, "numbers", build).count() == 3
    assert first.count() == 10


def test_written_tables_never_replace_each_other(spark, tmp_path):
    one = write_table(spark, spark.range(4), str(tmp_path), "same")
    two = write_table(spark, spark.range(7), str(tmp_path), "same")
    assert (one.count(), two.count()) == (4, 7)


def test_survey_ingest_twice(spark, data_root):
    root = str(data_root / "sf0.001")
    first = jobs.ingest_survey_extracts(spark, root)
    n = first.count()
    assert jobs.ingest_survey_extracts(spark, root).count() == n == first.count()


def test_stream_reads_exactly_the_named_file(spark, tmp_path):
    spark.range(5).coalesce(1).write.parquet(str(tmp_path / "made"))
    part = next((tmp_path / "made").glob("part-*"))
    for name in ("lines.parquet", "lines.parquet.old", "lines.parquet2"):
        shutil.copy(part, tmp_path / name)
    stream = table_stream(spark, str(tmp_path / "lines.parquet"))
    run_available(stream.writeStream.format("parquet").option("path", str(tmp_path / "out")), str(tmp_path / "cp"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


def test_unemployment_by_period_agrees_with_january(spark, data_root):
    root = str(data_root / "sf0.001")
    january = jobs.region_unemployment_by_period(spark, root).filter("period = 'M01'").drop("period")
    key = lambda r: (r[0], r[1])
    got, wanted = (sorted(map(tuple, x.collect()), key=key) for x in (january, jobs.region_unemployment(spark, root)))
    near = lambda a, b: a == b or abs(a - b) < 1e-9
    assert len(got) == len(wanted) > 0
    assert all(near(x, y) for a, b in zip(got, wanted) for x, y in zip(a, b))


def test_rollup_keeps_regions_without_data(spark, data_root):
    root = str(data_root / "odd")
    rows = jobs.region_survey_rollup(spark, root)
    assert rows.count() == rows.select("geography", "variable", "coc_number", "year").distinct().count()
    people = rows.filter("geography = 'tract' and variable = 'B01003_001'")
    totals = {(r.coc_number, r.year): r.total for r in people.collect()}
    known = {(r.coc_number, r.year): r.coc_pop for r in jobs.region_populations(spark, root).collect()}
    assert all(totals[k] == v for k, v in known.items() if v is not None)


def test_survey_variables_for_chosen_years(spark, data_root):
    root = str(data_root / "odd")
    rows = jobs.survey_variables(spark, root, "tract", [2015], {"people": "B01003_001"})
    raw = read_table(spark, root, "acs_estimates").filter("geography = 'tract' and year = 2015 and variable = 'B01003_001'")
    assert rows.columns == ["fips", "year", "people"]
    assert rows.count() == raw.select("geoid").distinct().count()


def test_bad_survey_ids_are_kept_apart_with_a_reason(spark):
    """Made-up extract rows: one pulled twice, two with a code of the wrong length."""
    from areal.sources.survey import ingest_survey_extracts
    rows = [("01001", "A", "V1", 1.0, None, 2015, "county")] * 2
    rows += [("0100", "B", "V1", 2.0, None, 2015, "county"), ("0100", "C", "V1", 3.0, None, 2015, "county")]
    table = spark.createDataFrame(rows, "geoid string, name string, variable string, estimate double, "
                                        "moe double, year int, geography string")
    got = sorted((r["name"], r["reason"] is None) for r in ingest_survey_extracts(table).collect())
    assert got == [("A", True), ("B", False), ("C", False)]
