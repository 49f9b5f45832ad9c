"""Run one job from the command line.

    python -m sensorlake JOB DATA_DIR [--output PATH] [--show N]

JOB is a job name from `sensorlake.jobs` (for example metrics_by_species or
gold_refresh_run); DATA_DIR holds the raw tables. With --output the result is written
there as Parquet, otherwise the first rows are printed. Use spark-submit with
`--py-files` for a cluster, or plain python for a local session.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import SparkSession

JOB_MODULES = ["bronze", "layers", "sensor", "dashboard", "metrics", "quality", "telemetry", "snapshots", "refresh",
               "streams"]


def find_job(name: str):
    for m in JOB_MODULES:
        mod = importlib.import_module(f"sensorlake.jobs.{m}")
        fn = getattr(mod, name, None)
        if inspect.isfunction(fn) and fn.__module__ == mod.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sensorlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"sensorlake-{args.job}").getOrCreate()
    df = find_job(args.job)(spark, args.data_dir)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
