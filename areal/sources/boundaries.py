"""Region boundary features and the boundary file manifest.

Boundary files are stored one row per feature read, tagged with the file they came
from. Before 2013 each region has its own file inside per-state archives, which
also hold stale copies under ``metadata`` folders; from 2013 there is one national
file per year. The year of a feature is the first number in its file path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areal.functions.kernels import first_number

STALE_FOLDER = "metadata"
BOUNDARY_EXTENSIONS = (".shp", ".gdb")


def path_year(path_col: str = "file_path") -> F.Column:
    """First maximal run of digits in the path as an int; null unless four digits."""
    digits = first_number(path_col)
    return F.when(F.length(digits) == 4, digits.cast("int"))


def boundary_input_files(boundaries: DataFrame) -> DataFrame:
    """Distinct boundary file paths (``.shp`` or ``.gdb``, not stale) with their year."""
    path = F.col("file_path")
    is_boundary = path.endswith(BOUNDARY_EXTENSIONS[0])
    for ext in BOUNDARY_EXTENSIONS[1:]:
        is_boundary = is_boundary | path.endswith(ext)
    return (boundaries.select("file_path")
            .filter(is_boundary & ~path.contains(STALE_FOLDER))
            .distinct()
            .select("file_path", path_year().alias("year")))


def scan_boundaries(boundaries: DataFrame) -> DataFrame:
    """Boundary features of all years, stale copies skipped, tagged with their year.

    Fails the job on a path whose first number does not have exactly four digits.
    """
    digits = first_number("file_path")
    year = F.when(F.length(digits) == 4, digits.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("boundary path has no four-digit year: "),
                               F.col("file_path"))).cast("int"))
    return (boundaries
            .filter(~F.col("file_path").contains(STALE_FOLDER))
            .select(F.col("cocnum").alias("coc_number"),
                    F.col("cocname").alias("coc_name"),
                    year.alias("year"),
                    F.col("geometry")))


def region_list(scanned: DataFrame) -> DataFrame:
    """Code, name and year of every boundary feature, without geometry."""
    return scanned.select("coc_number", "coc_name", "year")
