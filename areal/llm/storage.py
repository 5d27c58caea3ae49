"""Intermediate tables in the folder that the driver and every executor share."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; on a single machine without one, a new scratch folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one run's files, never used before."""
    return f"{shared_folder(spark)}/{name}-{uuid4().hex}"


def worker_address(spark: SparkSession, name: str) -> str:
    """A new path like `new_folder`, as a full address that Python workers can open."""
    path = spark._jvm.org.apache.hadoop.fs.Path(new_folder(spark, name))
    address = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return address.replace("file:/", "file:///", 1) if address.startswith("file:/") and not address.startswith("file://") else address


def written(df: DataFrame, name: str) -> DataFrame:
    """Store a table once and read it back, so that lost executors never repeat the work behind it."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
