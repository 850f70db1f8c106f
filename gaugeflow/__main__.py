"""Run one job over a folder of tables: ``python -m gaugeflow JOB ROOT [--output PATH]``.

Under ``spark-submit`` the session comes from the submit configuration;
run directly, a local session is built.  Without ``--output`` the first
rows are shown.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import session
from gaugeflow.sources.files import CSV_OPTIONS
from gaugeflow.plans import exports, fetching, history, ingest, refresh, regional, runlog, snapshot, store, updates

MODULES = (snapshot, store, ingest, history, regional, exports, runlog, refresh, updates, fetching)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``<name>_job(spark, root)`` of the plans, by name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="gaugeflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("root", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)

    active = SparkSession.getActiveSession()
    spark = session.prepare(active) if active is not None else session.build_session(app_name=f"gaugeflow-{args.job}")
    result = available[args.job](spark, args.root)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.options(**CSV_OPTIONS).csv(args.output)
        else:
            writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
