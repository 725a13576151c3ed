"""Command line: ``python -m loanmart <command> ...``.

refresh   build and store the daily silver and gold tables and the audit report, then gate
job       run one job and store its result for the business date, leaving other dates alone
checks    run the bronze and satellite checks, save their reports, then fail if any check failed
"""

from __future__ import annotations

import argparse
import datetime as dt
from inspect import signature

from pyspark.sql import SparkSession

from loanmart import jobs
from loanmart.operators.audit import AuditFailed
from loanmart.plans.recon import store_table
from loanmart.session import recommended_conf


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loanmart")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "job", "checks"):
        p = sub.add_parser(name)
        p.add_argument("--bronze", required=True, help="bronze root folder")
        p.add_argument("--as-of", type=_date, default=jobs.AS_OF, help="business date, yyyy-MM-dd")
        p.add_argument("--run-ts", type=_ts, default=jobs.RUN_TS, help="run time (UTC), yyyy-MM-ddTHH:MM:SS")
        p.add_argument("--out", required=True, help="warehouse root; each table is stored in its own folder there, by business date")
        if name == "job":
            p.add_argument("name", help="job name, for example ar_bal or intf_loan_ar")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"loanmart-{args.command}").config(map=recommended_conf()).getOrCreate()
    if args.command == "refresh":
        jobs.refresh_all(spark, args.bronze, args.as_of, args.run_ts, warehouse_root=args.out, gate=True)
    elif args.command == "job":
        fn = getattr(jobs, args.name)
        timed = {"run_ts": args.run_ts} if "run_ts" in signature(fn).parameters else {}
        store_table(fn(spark, args.bronze, as_of=args.as_of, **timed), spark, args.out, args.name, args.as_of)
    else:
        failed = []
        for check in (jobs.bronze_blank_keys, jobs.satellite_layer_checks):
            report = check(spark, args.bronze, args.as_of, args.run_ts, report_root=args.out)
            if report.where("STATUS = 'FAIL'").count():
                failed.append(check.__name__)
        if failed:
            raise AuditFailed(f"{args.as_of}: {', '.join(failed)}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
