"""Run one job from the command line.

    python -m ledgerspark JOB TABLES_DIR [--output PATH] [--csv] [--show N]
    python -m ledgerspark --list

JOB is any job of the form job(spark, tables_dir) in ``ledgerspark.plans``
(for example project_reconciliation or validate_tables). With ``--output``
the result is written as Parquet (or, with ``--csv``, as one CSV file);
otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from ledgerspark.plans import all_jobs
from ledgerspark.session import build_session
from ledgerspark.sources.csv import write_single_csv


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerspark", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--csv", action="store_true")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = all_jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"give a job and a tables folder; jobs: {', '.join(sorted(registry))}")
    spark = build_session(f"ledgerspark-{args.job}")
    df = registry[args.job](spark, args.tables_dir)
    if args.output and args.csv:
        print(f"{write_single_csv(df, args.output)} rows written to {args.output}")
    elif args.output:
        df.write.parquet(args.output)
        print(f"written to {args.output}")
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
