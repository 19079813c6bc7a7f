"""Run a named job from the command line.

    python -m paperlane list
    python -m paperlane status_digest /data/tables --show 20
    python -m paperlane work_cases /data/tables --out /shared/reports/work_cases
    python -m paperlane answer_questions /data/tables --explain

The session comes from the environment (spark-submit settings); with no
master configured it runs locally.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from paperlane import jobs

# Helpers in paperlane.jobs that are building blocks, not named jobs.
_BUILDING_BLOCKS = {
    "accepted", "parsed", "labeled", "routed", "claims_table", "invoices_table", "latest_invoices",
    "findings_table", "cases_table", "erasable_tables", "erase_documents",
}


def job_names() -> list[str]:
    """Named jobs: public functions of paperlane.jobs taking (spark, root)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or name in _BUILDING_BLOCKS or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m paperlane", description="Run a document analytics job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this folder (replacing it)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan")
    args = parser.parse_args(argv)

    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing table folder; try 'list'")

    from pyspark.sql import SparkSession

    from paperlane.session import build_session

    active = SparkSession.getActiveSession()
    spark = active or build_session(None if _has_master() else "local[*]")
    df = getattr(jobs, args.job)(spark, args.tables)
    if args.explain:
        df.explain("formatted")
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not (args.out or args.show or args.explain):
        df.write.format("noop").mode("overwrite").save()
    return 0


def _has_master() -> bool:
    from pyspark import SparkConf

    return SparkConf().contains("spark.master")


if __name__ == "__main__":
    sys.exit(main())
