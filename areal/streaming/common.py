"""Shared plumbing of the streaming jobs.

Each streaming job reads an append-only folder (or glob) of Parquet files, runs a
Structured Streaming query with a checkpoint, and processes everything available
(``availableNow``). Because progress and state live in the checkpoint, running the
job again resumes where it stopped: files already read are not read again, and
files that arrived meanwhile are processed once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from areal.plans.materialize import table_location
from areal.sources.tables import table_path


def table_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Stream of the Parquet files under ``source`` (a folder, a file or a glob)."""
    static_schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(static_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source.endswith(".parquet") and "*" not in source and not _is_folder(spark, source):
        # Streams read folders: take the file's folder and of it only this name.
        folder, _, name = source.rpartition("/")
        reader = reader.option("pathGlobFilter", re.sub(r"([\\*?\[\]{}])", r"\\\1", name))
        source = folder
    return reader.parquet(source)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def stream_locations(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Sink and checkpoint folders of a streaming job over the inputs in ``root``."""
    base = table_location(spark, root, f"streams/{name}")
    return f"{base}/sink", f"{base}/checkpoint"


def input_table(root: str, name: str) -> str:
    return table_path(root, name)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
