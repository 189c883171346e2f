"""Run one job from the command line.

    python -m velolake <job> <data_dir> [--out PATH] [--master URL] [--show N]

``data_dir`` holds the input tables as <name>.parquet. With ``--out`` the
result is written there as Parquet; otherwise the first rows are printed.
``python -m velolake --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from velolake import jobs
from velolake.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__ and name != "trips"
    )


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="velolake", description="Run one velolake job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. daily_trip_volume")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--master", help="Spark master URL (default: from spark-submit)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job or missing data_dir: {args.job}")
    spark = build_session(args.master)
    df = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
