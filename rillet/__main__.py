"""Run one job over a folder of feed tables and write its result.

    python -m rillet JOB TABLES_DIR OUT_DIR [--text] [--master local[8]]

The result is written as Parquet to OUT_DIR; with --text, jobs that have a
text form also write it to OUT_DIR/text.
"""

from __future__ import annotations

import argparse
import sys

from .plans.outputs import TEXT_LINES, write_job_lines
from .plans.registry import jobs
from .session import build_session
from .sinks.text import write_table


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="rillet", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--text", action="store_true", help="also write the text form when the job has one")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"rillet-{args.job}")
    result = known[args.job](spark, args.tables_dir)
    write_table(result, args.out_dir)
    if args.text and args.job in TEXT_LINES:
        write_job_lines(spark.read.parquet(args.out_dir), args.job, args.out_dir.rstrip("/") + "/text")
    return 0


if __name__ == "__main__":
    sys.exit(main())
