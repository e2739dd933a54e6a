"""Run one job from the command line.

    python -m slicecopy JOB FOLDER [--show N] [--out PATH]

FOLDER holds the source tables as ``<name>.parquet``.  The job's result is shown
(``--show``) or written as Parquet (``--out``).  ``python -m slicecopy --list``
lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from slicecopy.jobs import estimates, migration, profiles, quality, reconcile, slices, streams

MODULES = (slices, migration, profiles, quality, reconcile, estimates, streams)


def available_jobs() -> dict:
    """Public functions of the job modules that take (spark, folder)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            takes_folder = [p.name for p in params[:2]] == ["spark", "folder"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if fn.__module__ == module.__name__ and not name.startswith("_") and takes_folder and rest_optional:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m slicecopy", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job or missing folder: {args.job}")
    spark = SparkSession.builder.appName(f"slicecopy-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
