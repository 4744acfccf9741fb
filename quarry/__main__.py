"""Command line: list the jobs, or run one over a folder of tables and write its result.

    python -m quarry list
    python -m quarry run top_complaint_per_borough /data/tables /data/out/top_per_borough
    spark-submit --py-files quarry.zip -m quarry run recommend_friends /data/tables /data/out/recs

A job is any public function of (spark, data_dir) returning a DataFrame in ``quarry.plans`` or
``quarry.streaming``. The result is written as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from quarry.plans import baskets, friends, points, requests, weather
from quarry.streaming import baskets as stream_baskets
from quarry.streaming import requests as stream_requests
from quarry.streaming import weather as stream_weather

MODULES = [requests, friends, baskets, points, weather, stream_requests, stream_baskets, stream_weather]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder with one Parquet file per input table")
    run.add_argument("out", help="new folder for the result")
    run.add_argument("--master", default=None, help="Spark master when not started by spark-submit")
    run.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints and side outputs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m quarry list'")
    builder = SparkSession.builder.appName(f"quarry {args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    available[args.job](spark, args.data_dir).write.parquet(args.out)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
