"""Session helpers and the shared working folder.

Jobs that write tables or cut lineage use one shared folder: the one the cluster
names in ``spark.checkpoint.dir``. An ``areal.output.dir`` setting, when present,
chooses where written tables go instead.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "areal", extra: dict | None = None) -> SparkSession:
    """Session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises if none is set."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Make the SparkContext checkpoint into the configured shared folder, if any."""
    try:
        folder = checkpoint_dir(spark)
    except RuntimeError:
        return None
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_dir(spark: SparkSession, name: str) -> str:
    """Location of a written table.

    Under ``areal.output.dir`` when set, else under the shared checkpoint folder,
    else, on a single machine, under the session's warehouse folder.
    """
    root = spark.conf.get("areal.output.dir", None)
    if not root:
        try:
            root = checkpoint_dir(spark) + "/tables"
        except RuntimeError:
            if not spark.sparkContext.master.startswith("local"):
                raise
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/areal"
    return f"{root.rstrip('/')}/{name}"
