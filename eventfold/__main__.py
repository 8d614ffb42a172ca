"""Run a batch job and store its result.

    python -m eventfold list
    python -m eventfold run word_count --tables /data/feeds --out /warehouse/word_count

On a cluster, submit this file with the package shipped to the executors:

    spark-submit --py-files eventfold.zip eventfold/__main__.py run word_count --tables ... --out ...

The result is written to ``--out`` in the chosen format; nothing is collected
to the driver.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from eventfold.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventfold", description="Run eventfold batch jobs.")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding the input tables as <name>.parquet")
    run.add_argument("--out", required=True, help="folder to write the result to")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0

    spark = SparkSession.builder.appName(f"eventfold-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    writer = result.write.mode(args.mode).format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
