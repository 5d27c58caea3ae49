"""Writing shared intermediate tables once per run.

The tract-to-region assignment and the two crosswalks feed most indicators. Rather
than recomputing them in every branch of a plan, a job writes them as Parquet under
the session's output folder and later jobs of the same process read them back.
Written tables also cut lineage, so a lost executor never forces the spatial join
to run again.
"""

from __future__ import annotations

import hashlib
import os
import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from areal.session import output_dir

_written: dict[tuple[str, str, str, str], DataFrame] = {}


def dataset_tag(root: str) -> str:
    """Short, stable folder name for the input folder ``root``."""
    norm = root.rstrip("/")
    digest = hashlib.sha1(norm.encode()).hexdigest()[:8]
    return f"{os.path.basename(norm) or 'data'}-{digest}"


def table_location(spark: SparkSession, root: str, name: str) -> str:
    return output_dir(spark, f"{dataset_tag(root)}/{name}")


def input_state(spark: SparkSession, root: str) -> str:
    """Digest of the names, sizes and times of all files under ``root``."""
    jvm = spark.sparkContext._jvm
    found, folders = [], [jvm.org.apache.hadoop.fs.Path(root)]
    store = folders[0].getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    while folders:
        for entry in store.listStatus(folders.pop()):
            found.append(entry.toString())
            if "isDirectory=true" in found[-1]:
                folders.append(entry.getPath())
    # Access times change when a file is read.
    text = re.sub(r"access_time=\d+", "", "".join(sorted(found)))
    return hashlib.sha1(text.encode()).hexdigest()


def write_table(spark: SparkSession, df: DataFrame, root: str, name: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a path of its own and read it back.

    No earlier table is replaced, so results that still read one stay whole, also those
    of other applications that share the output folder.
    """
    path = f"{table_location(spark, root, name)}-{uuid4().hex}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def shared_table(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    """Table written earlier in this application from the same input files, or ``build()``.

    The DataFrame read back after writing is kept and handed out again, so later
    jobs skip listing and reading the table's footers.
    """
    key = (spark.sparkContext.applicationId, root, name, input_state(spark, root))
    table = _written.get(key)
    if table is None or table.sparkSession is not spark:
        table = _written[key] = write_table(spark, build(), root, name)
    return table
