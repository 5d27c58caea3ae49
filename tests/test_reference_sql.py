"""Each job with reference SQL equals that SQL run on DuckDB over the same tables."""

from __future__ import annotations

import pytest

from areal.plans import jobs
from areal.plans.reference_sql import available, reference_sql
from compare import duckdb_rows, same_rows


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_root, scale, name):
    root = str(data_root / scale)
    columns, expected = duckdb_rows(root, reference_sql(name))
    df = getattr(jobs, name)(spark, root)
    assert df.columns == columns
    ok, message = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, message
