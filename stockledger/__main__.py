"""Run one job from the command line.

    python -m stockledger JOB DATA_DIR [--out FOLDER] [--show N] [--master URL]

JOB is a job name such as ``fiscal_summary`` (any ``<name>_job`` function of
``stockledger.plans``); DATA_DIR holds the ``<table>.parquet`` inputs.  The
result is written as Parquet to FOLDER when given, else its first N rows are
shown.
"""

from __future__ import annotations

import argparse

from stockledger.plans import (backfill, calendars, checks, drift, environment, headers, items,
                               loads, reports)
from stockledger.session import build_session

MODULES = [reports, checks, calendars, items, loads, headers, backfill, drift, environment]


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            return job
    known = sorted(a[:-4] for m in MODULES for a in dir(m) if a.endswith("_job"))
    raise SystemExit(f"unknown job {name!r}; known jobs: {', '.join(known)}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="stockledger", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", help="Spark master URL, e.g. local[8]")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(f"stockledger-{args.job}", args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
