"""Run one job by name and store its result.

    python -m barkeep JOB FOLDER [--out PATH] [--format parquet]

FOLDER holds the loader's tables as Parquet files. Without ``--out`` the
result's row count and schema are printed. Use ``--list`` to see the jobs.
"""

from __future__ import annotations

import argparse
import sys

from barkeep.jobs import analytics_jobs, bar_jobs, history_jobs, landing_jobs, payload_jobs, stream_jobs

JOB_MODULES = (payload_jobs, bar_jobs, history_jobs, landing_jobs, analytics_jobs, stream_jobs)


def find_job(name: str):
    """The job function called ``name``."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def job_names() -> list[str]:
    """Names of all jobs, sorted."""
    names = []
    for module in JOB_MODULES:
        for n, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not n.startswith("_"):
                names.append(n)
    return sorted(names)


def main(argv=None) -> int:
    """Command-line entry point."""
    parser = argparse.ArgumentParser(prog="python -m barkeep", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if not args.folder:
        parser.error("FOLDER is required")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"barkeep-{args.job}").getOrCreate()
    df = find_job(args.job)(spark, args.folder)
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    else:
        print(df.count(), "rows", df.schema.simpleString())
    return 0


if __name__ == "__main__":
    sys.exit(main())
