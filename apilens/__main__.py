"""Command line: run one job over a folder of tables.

    python -m apilens list
    python -m apilens run daily_endpoint_report /data/apilogs --out /reports/daily --show 20

``--out`` writes the result as Parquet (overwriting that folder); ``--show``
prints the first rows.  The master comes from spark-submit or ``--master``.
"""

from __future__ import annotations

import argparse
import sys

from .plans.catalog import JOBS
from .session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="apilens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=0)
    run.add_argument("--master")
    run.add_argument("--shuffle-partitions", type=int)
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    df = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
