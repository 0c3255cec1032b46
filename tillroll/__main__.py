"""Run one job from the command line.

    python -m tillroll <job> <tables_dir> [--output PATH] [--format parquet|csv|json] [--show N]
    spark-submit -m tillroll ... (or point spark-submit at this file)

Without ``--output`` the first rows are printed.  ``--list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll import jobs
from tillroll.operators import cleaning
from tillroll.plans import customers, generate, orders, products, propensity, quality, regions, tables, trends
from tillroll.session import build_session
from tillroll.sources import lineitem, raw

DESCRIBED_BY = [customers, orders, products, regions, trends, quality, generate, tables, propensity, cleaning, raw, lineitem]


def describe(name: str, fn) -> str:
    """First docstring line of the job, or of the report function it runs."""
    candidates = [fn, *[getattr(m, name, None) for m in DESCRIBED_BY]]
    for source in [c for c in candidates if callable(c)]:
        doc = (source.__doc__ or "").strip()
        if doc:
            return doc.splitlines()[0]
    return ""


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll", description="Run a tillroll job over a folder of raw tables.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when there is no --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            print(f"{name:38s} {describe(name, registry[name])}")
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")

    spark = build_session(f"tillroll-{args.job}")
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        getattr(writer, args.format)(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
