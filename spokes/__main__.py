"""Run one job from the command line, for example under ``spark-submit``.

    spark-submit --py-files spokes.zip spokes/__main__.py build_warehouse /data/exports/2022-07-01 \
        --warehouse-dir /data/warehouse
    python -m spokes ride_time_by_weekday /data/exports/2022-07-01 --output /data/reports/weekday

Without ``--output`` the first rows of the result are printed; with it the
result is published there as a new generation. The session comes from the
environment (``spark-submit`` settings). Results do not depend on the
session time zone; only how printed timestamps are shown does.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from spokes import jobs
from spokes.sources.storage import publish


def job_names() -> list[str]:
    """Public job functions of :mod:`spokes.jobs` taking ``(spark, source_dir, ...)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spokes", description="Run one warehouse job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding the raw exports")
    parser.add_argument("--warehouse-dir", help="where publishing jobs write (default: under spark.sql.warehouse.dir)")
    parser.add_argument("--as-of", help="date rider ages are taken on, YYYY-MM-DD")
    parser.add_argument("--output", help="publish the result under this folder instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    session = spark or SparkSession.builder.appName(f"spokes-{args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.warehouse_dir and "warehouse_dir" in params:
        kwargs["warehouse_dir"] = args.warehouse_dir
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    result = fn(session, args.source_dir, **kwargs)
    if args.output:
        print(publish(result, args.output))
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
