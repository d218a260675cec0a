"""Run one casework job from the command line.

    python -m casework JOB TABLE_FOLDER [--output PATH] [--rows N]
    spark-submit --py-files casework.zip casework/__main__.py JOB TABLE_FOLDER --output PATH

Without ``--output`` the first rows are shown; with it the result is written as
Parquet (replacing PATH). ``python -m casework --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from casework import jobs


def available_jobs() -> dict[str, object]:
    """Public job functions of :mod:`casework.jobs` taking (spark, folder)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="casework", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry or not args.folder:
        parser.error("give a job name from --list and a table folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"casework-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
