"""Run one job from the command line.

    python -m barsmith JOB TABLES_DIR [--show N] [--out PATH]

TABLES_DIR holds the bar_store, quote_feed, fetch_runs, watchlist and
api_lookups tables (Parquet). The job's result is shown (``--show``) or
published as a new version of the Parquet table at ``--out``. Session
settings such as ``spark.checkpoint.dir`` come from ``spark-submit --conf``
or spark-defaults.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from barsmith.plans import analysis, bars, history, ingest, models, refresh, reports
from barsmith.sources.versioned import commit_version


def jobs() -> dict:
    """Every public job of the plan modules: (spark, tables_dir) -> DataFrame."""
    found = {}
    for module in (analysis, bars, history, ingest, reports, models, refresh):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(sig.parameters)[:2] == ["spark", "data_dir"]
                    and sig.return_annotation in ("DataFrame", "'DataFrame'")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and show or publish its result."""
    available = jobs()
    parser = argparse.ArgumentParser(prog="barsmith", description="Run a barsmith job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--out", help="publish the result as a new version of this table")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"barsmith-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        commit_version(spark, result, args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
