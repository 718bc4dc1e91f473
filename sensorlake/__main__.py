"""Run one job over a dataset folder and write its result as Parquet.

    python -m sensorlake --list
    python -m sensorlake dashboard_series /data/telemetry /data/out/series
    python -m sensorlake dashboard_series /data/telemetry /data/out/series --master yarn --large-scale
    python -m sensorlake prepare_archive /data/telemetry /data/archive --csv /data/readings.csv

The dataset folder holds one ``<table>.parquet`` per table.  The output
folder is replaced.  ``prepare_archive`` reads a CSV file of readings and
writes one folder of JSON lines per device of the registry.  With ``--large-scale`` the session uses the cluster
settings from :data:`sensorlake.session.LARGE_SCALE_SETTINGS`.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sensorlake.plans import archive, jobs
from sensorlake.session import LARGE_SCALE_SETTINGS, build_session, temporary_work
from sensorlake.sources import tables


def job_names() -> list[str]:
    """Jobs of :mod:`sensorlake.plans.jobs` that take ``(spark, folder)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sensorlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="dataset folder")
    parser.add_argument("output", nargs="?", help="output folder, replaced")
    parser.add_argument("--csv", help="headered CSV file of readings, for prepare_archive")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--large-scale", action="store_true", help="use the cluster settings")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join([*job_names(), "prepare_archive"]))
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("job, folder and output are required")
    preparing = args.job == "prepare_archive"
    if preparing and not args.csv:
        parser.error("prepare_archive needs --csv")
    if not preparing and args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master, f"sensorlake-{args.job}", extra=LARGE_SCALE_SETTINGS if args.large_scale else None)
    try:
        if preparing:
            archive.prepare_archive(spark, args.csv, tables.registry(spark, args.folder), args.output)
            return 0
        with temporary_work(spark):
            getattr(jobs, args.job)(spark, args.folder).write.mode("overwrite").parquet(args.output)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
