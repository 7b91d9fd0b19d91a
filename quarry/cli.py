"""Run one job from the command line and print (or write) its result.

    python -m quarry.cli crawler.log_activity_report_job /data/tables
    python -m quarry.cli sketch_study.sketch_accuracy_study_job /data/tables --out /data/out/study

The job is named as ``<plans module>.<function>``; every job takes the
session and a folder of Parquet tables.
"""

from __future__ import annotations

import argparse
import importlib

from quarry.session import local_session


def resolve(name: str):
    module, _, func = name.rpartition(".")
    if not module:
        raise SystemExit("name the job as <plans module>.<function>, e.g. crawler.top_clients_job")
    return getattr(importlib.import_module(f"quarry.plans.{module}"), func)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<plans module>.<function>, e.g. crawler.log_activity_report_job")
    parser.add_argument("tables", help="folder of Parquet tables named <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print (default 50)")
    parser.add_argument("--local", type=int, default=0,
                        help="run on a local session with this many cores (default: the active session)")
    args = parser.parse_args(argv)
    if args.local:
        spark = local_session(cores=args.local)
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.getOrCreate()
    result = resolve(args.job)(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
