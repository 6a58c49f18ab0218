"""Run one job from the command line.

    python -m panel_analytics national_trend /data/panel
    python -m panel_analytics growth_latest /data/panel --output /shared/results/growth
    spark-submit --master yarn panel_analytics/__main__.py dashboard_refresh /data/panel

Without ``--output`` the result is printed; with it, the result is written
as Parquet to that (new) folder.  ``--explain`` prints the formatted
physical plan instead (pushed filters, exchanges, whole-stage code
generation); jobs that write files still run their writes first.
"""

from __future__ import annotations

import argparse

from panel_analytics.plans import delivery_jobs, merge_jobs, panel_queries, refresh, release_jobs, reports, table_jobs
from panel_analytics.session import build_session
from panel_analytics.streaming import jobs as streaming_jobs

MODULES = [panel_queries, delivery_jobs, table_jobs, reports, refresh, merge_jobs, release_jobs, streaming_jobs]


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="panel_analytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. national_trend")
    parser.add_argument("data_dir", help="folder holding the stored tables")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", default=None, help="Spark master (default: the one spark-submit gives)")
    parser.add_argument("--rows", type=int, default=50, help="rows to print without --output")
    parser.add_argument("--explain", action="store_true", help="print the formatted plan instead of rows")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.data_dir)
    if args.explain:
        result.explain("formatted")
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
