"""Command line: ``python -m ledgerwise <command> ...``, or with ``spark-submit`` given this
file and the package zipped in ``--py-files``.

Commands:

* ``daily``   - the daily refresh: limits snapshot, rejects and the three reports for a date
* ``trial``   - the same under ``test_`` names, plus a full limits dump
* ``review``  - compare a replay at an earlier date (rule v0) with today's run (rule v1)
* ``ingest``  - validate one tracker (``cheque_ledger``, ``credit_ledger`` or
  ``credit_accounts``) and write its typed table with rejects or conflicts
"""

from __future__ import annotations

import argparse
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from ledgerwise.config import Policy
from ledgerwise.plans import daily, ingest, review
from ledgerwise.sources.tables import load_inputs, read_tracker


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ledgerwise", description="Daily trade-credit and cheque-risk jobs.")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("daily", "trial", "review"):
        c = sub.add_parser(name)
        c.add_argument("--inputs", required=True, help="folder of <table>.parquet inputs")
        c.add_argument("--out", required=True, help="folder the outputs are written under")
        c.add_argument("--as-of", type=date.fromisoformat, required=True,
                       help="run date (review: the date the older run is replayed at)")
        c.add_argument("--rule", choices=("v0", "v1"), default="v0", help="cheque rule")
        c.add_argument("--exclude-store", action="append", default=[], help="store id to leave out")
        c.add_argument("--exclude-buyer", action="append", default=[], help="buyer id to leave out")
    c = sub.add_parser("ingest")
    c.add_argument("tracker", choices=("cheque_ledger", "credit_ledger", "credit_accounts"))
    c.add_argument("--path", required=True, help="tracker file or folder")
    c.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    c.add_argument("--out", required=True)
    c.add_argument("--strict", action="store_true", help="fail on any malformed row")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerwise-{args.command}").getOrCreate()
    if args.command == "ingest":
        raw = read_tracker(spark, args.path, args.tracker, fmt=args.format)
        if args.tracker == "cheque_ledger":
            ingest.ingest_cheque_tracker(spark, raw, args.out, strict=args.strict)
        elif args.tracker == "credit_ledger":
            ingest.ingest_credit_tracker(spark, raw, args.out, strict=args.strict)
        else:
            ingest.ingest_credit_accounts(spark, raw, args.out)
        return
    policy = replace(
        Policy(), cheque_rule=args.rule, excluded_bids=tuple(args.exclude_store),
        excluded_buyers=tuple(args.exclude_buyer),
    )
    inputs = load_inputs(spark, args.inputs)
    if args.command == "daily":
        daily.daily_refresh(spark, inputs, args.out, args.as_of, policy)
    elif args.command == "trial":
        daily.trial_run(spark, inputs, args.out, args.as_of, policy)
    else:
        review.comparison_review(spark, inputs, args.out, args.as_of, args.as_of, policy)


if __name__ == "__main__":
    main()
