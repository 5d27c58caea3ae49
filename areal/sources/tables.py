"""Access to the folder of raw input tables.

Each input is one Parquet dataset named ``<root>/<name>.parquet``. Reads are lazy:
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "coc_boundaries", "tract_shapes", "acs_estimates", "pit_cells", "fmr_cells",
    "zip_rent_index", "tract_zip_links", "eviction_counties", "laus_county",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read one input table from ``root``."""
    return spark.read.parquet(table_path(root, name))
