"""Small literal tables built inside the JVM.

Lookup tables derived from a schema (column names, labels, positions) are built as
``inline`` over an array of literal structs, which Catalyst folds into a local
relation: no Python objects are shipped to the JVM as an RDD.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string


def literal_table(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """DataFrame of ``rows`` with the DDL ``schema`` (for example ``"x string, n int"``)."""
    struct = _parse_datatype_string(schema)
    if not isinstance(struct, StructType):
        raise ValueError(f"schema must describe a struct: {schema}")
    fields = struct.fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    items = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)])
             for row in rows]
    return spark.range(1).select(F.inline(F.array(*items)))
