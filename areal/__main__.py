"""Run one named job from the command line and write or show its result.

    python -m areal JOB ROOT [--out PATH] [--format parquet|csv] [--show N]
                             [--master URL] [--checkpoint-dir PATH]

``ROOT`` is the folder of input tables. Under ``spark-submit`` the session of the
submission is used; ``--master`` only matters for a standalone local run.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from areal.plans import jobs
from areal.streaming import counts, labour, populations

STREAMING_JOBS = {
    "stream_labour_unemployment": labour.stream_labour_unemployment,
    "stream_count_cells": counts.stream_count_cells,
    "stream_region_populations": populations.stream_region_populations,
}


def available_jobs() -> dict:
    named = {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
             if fn.__module__ == jobs.__name__ and not name.startswith("_")}
    named.update(STREAMING_JOBS)
    return named


def main(argv: list[str] | None = None) -> None:
    catalog = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m areal", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(catalog), metavar="JOB")
    parser.add_argument("root", help="folder of input tables")
    parser.add_argument("--out", help="write the result here (replacing earlier output)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="master for a standalone run")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared checkpoint folder when the cluster names none")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"areal-{args.job}")
    if args.master:
        builder = builder.master(args.master).config("spark.ui.enabled", "false")
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    result = catalog[args.job](spark, args.root)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).option("nullValue", "NA").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
