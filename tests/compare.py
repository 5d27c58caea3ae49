"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math

import duckdb

TABLES = ("coc_boundaries", "tract_shapes", "acs_estimates", "pit_cells", "fmr_cells",
          "zip_rent_index", "tract_zip_links", "eviction_counties", "laus_county")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    """Rows as sorted tuples with floats rounded, for order-free comparison."""
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def same_rows(spark_rows, duck_rows, digits: int = 6) -> tuple[bool, str]:
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    return False, (f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {list(sa - sb)[:3]}; "
                   f"only duckdb: {list(sb - sa)[:3]}")
