"""Run one job over a folder of tables and store (or show) its result.

    python -m diffract rate_comparison /data/tables --out /data/results/rate
    python -m diffract --list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from diffract.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m diffract", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding rp_events.parquet, runs.parquet, ...")
    parser.add_argument("--out", help="store the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables:
        parser.error(f"give a job ({', '.join(sorted(JOBS))}) and a table folder")
    spark = SparkSession.builder.appName(f"diffract {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.format(args.format).mode("errorifexists").save(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
