"""Command line: ``python -m tillroll <job> <tables folder> [--out PATH] [--show N]``.

Runs one job over a folder of ``<table>.parquet`` tables.  With ``--out``
the result is written as Parquet; otherwise ``--show`` rows are printed.
The main job, ``visit_rules_report``, mines visit baskets for association
rules.  ``store_layout_report --out`` writes all layout tables, ``member_segments --out``
the members and the profiles of their segments.  ``promotion_stream``
takes a folder of till files, and runs until stopped: it appends lines with their
promotions to PATH/table, and resumes there when started again.
"""

from __future__ import annotations

import argparse
import logging
import sys

from tillroll.jobs import JOBS
from tillroll.plans.layout import deliver_store_layout
from tillroll.plans.planning import deliver_member_segments
from tillroll.session import build_session
from tillroll.streaming.feed import start_promotions


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    parser.add_argument("job", nargs="?", default="visit_rules_report", choices=sorted([*JOBS, "promotion_stream"]))
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--csv", action="store_true", help="purchases are CSV files in <folder>/purchases.csv")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: launcher's")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = build_session(master=args.master)
    if args.csv:
        spark.conf.set("tillroll.purchases.format", "csv")
    if args.job == "promotion_stream":
        if not args.out:
            parser.error("promotion_stream needs --out")
        start_promotions(spark, args.tables, f"{args.out}/table", f"{args.out}/checkpoint").awaitTermination()
        return 0
    deliver = {"store_layout_report": deliver_store_layout, "member_segments": deliver_member_segments}.get(args.job)
    if deliver and args.out:
        deliver(spark, args.tables, args.out)
        return 0
    df = JOBS[args.job](spark, args.tables)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
