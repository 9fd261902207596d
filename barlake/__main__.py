"""Run one job from the command line.

    python -m barlake JOB TABLES_DIR [--out PATH] [--show N]

``JOB`` is a function of :mod:`barlake.plans.jobs` (``python -m barlake
--list`` prints them).  With ``--out`` the result is written as Parquet;
otherwise its first rows are shown.  Under ``spark-submit`` the session's
master and settings come from the submit command.
"""

from __future__ import annotations

import argparse
import inspect

from barlake.plans import jobs
from barlake.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="barlake", description="Run a barlake job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result to this Parquet folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()[0]
            print(f"{name:26s} {doc}")
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}")
    if not args.tables_dir:
        parser.error("tables_dir is required")
    spark = build_session()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
