"""Comparisons with the source, reports and the loan book, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pytest

from loanmart import jobs
from loanmart.operators.asof import join_as_of
from loanmart.operators.audit import AuditFailed
from loanmart.plans import loan_book, source_checks
from loanmart.sources import reports
from pyspark.sql import functions as F
from tests.test_rules import table

DAY = dt.date(2026, 8, 6)
LOAD = dt.datetime(2026, 8, 7, 2)


def _loads(spark, name, counts):
    """Bronze rows: (batch, hour of the load, rows)."""
    return table(spark, name, [dict(ETL_BATCH_ID=b, BRZ_LOAD_DT=LOAD.replace(hour=h)) for b, h, n in counts for _ in range(n)])


def test_source_counts(spark):
    tables = {"ld_loans": _loads(spark, "ld_loans", [("2026-08-05", 1, 9), ("2026-08-05", 2, 3), ("2026-08-06", 1, 2)]),
              "pd_dues": _loads(spark, "pd_dues", [("2026-08-06", 1, 4)])}
    root = tempfile.mkdtemp(prefix="counts-")
    sent = [("ld_loans", "2026-08-05", "2"), ("ld_loans", "2026-08-05", "1"), ("ld_loans", "2026-08-05", "x"), ("ld_loans", "2026-08-05", None),
            ("ld_loans", "2026-08-06", "3\n"), ("ld_loans", "2026-08-04", "7"), ("LD_LOANS", "2026-08-06", "2"), ("pd_dues", "2026-08-06", "1234567890123456")]
    reported = spark.createDataFrame(sent, "TABLE_NAME string, ETL_BATCH_ID string, SOURCE_ROWS string")
    check = lambda loads: {(r.TABLE_NAME, r.ETL_BATCH_ID): (r.SOURCE_ROWS, r.BRONZE_ROWS, r.VARIANCE, r.STATUS) for r in source_checks.source_count_check(reported, loads).collect()}
    expected = {("ld_loans", "2026-08-05"): (3, 3, 0, "PASS"), ("ld_loans", "2026-08-06"): (0, 2, 2, "FAIL"), ("ld_loans", "2026-08-04"): (7, 0, 7, "FAIL"),
                ("LD_LOANS", "2026-08-06"): (2, 0, 2, "FAIL"), ("pd_dues", "2026-08-06"): (0, 4, 4, "FAIL")}
    assert check(source_checks.store_load_counts(tables, root)) == expected
    # The next run counts the loads of one day; what an older batch now holds isn't read.
    later = {"ld_loans": _loads(spark, "ld_loans", [("2026-08-05", 5, 50), ("2026-08-06", 1, 2), ("2026-08-06", 4, 6)]), "pd_dues": tables["pd_dues"]}
    expected["ld_loans", "2026-08-06"] = (0, 6, 6, "FAIL")
    assert check(source_checks.store_load_counts(later, root, DAY)) == expected


def test_reports_are_saved_once_and_then_fail(spark):
    root = tempfile.mkdtemp(prefix="reports-")
    report = lambda status, extra: spark.createDataFrame([(status, 1)] * 2, f"STATUS string, {extra} int")
    reports.append_report(report("PASS", "A"), spark, "one", DAY, root, gate=True)
    for _ in range(2):
        with pytest.raises(AuditFailed):
            reports.append_report(report("FAIL", "B"), spark, "two", DAY, root, gate=True)
    reports.append_report(report("PASS", "A"), spark, "one", DAY - dt.timedelta(days=1), root)
    rows = reports.read_reports(spark, root).groupBy("REPORT", "RUN_DATE", "STATUS").count().collect()
    assert sorted(map(tuple, rows)) == [("one", "2026-08-05", "PASS", 2), ("one", "2026-08-06", "PASS", 2), ("two", "2026-08-06", "FAIL", 2)]


def test_checks_save_their_report_before_they_fail(spark, data_dir):
    root = tempfile.mkdtemp(prefix="reports-")
    with pytest.raises(AuditFailed):  # the test tables hold blank keys
        jobs.bronze_blank_keys(spark, os.path.join(data_dir, "sf0.001"), report_root=root, gate=True)
    assert reports.read_reports(spark, root).where("STATUS = 'FAIL'").count()


def test_rate_rows(spark):
    rates = spark.createDataFrame([("a",), ("a",), ("b",), ("d",)], "AR_CODE string")
    changes = spark.createDataFrame([("a", 1, 9), ("b", 2, 9), ("c", 0, 9)], "AR_CODE string, N_RATE_CHANGES long, N_VERSIONS long")
    assert sorted(map(tuple, source_checks.rate_row_check(rates, changes).collect())) == [
        ("a", 1, 2, 0, "PASS"), ("b", 2, 1, 2, "FAIL"), ("c", 0, 0, 1, "FAIL"), ("d", 0, 1, 0, "PASS")]


def test_export_against_its_sources(spark):
    ids = lambda name, *codes: table(spark, name, [dict(RECID=c) for c in codes])
    export = spark.createDataFrame([("LD0000000001",), ("LD0000000001",), ("LD0000000009",), ("PDLD0000000008",)], "AR_CODE string")
    found = source_checks.export_source_check(
        ids("ld_loans", "LD0000000001", "LD0000000001", "LD0000000002", "PDLD0000000003"), ids("ld_loans_his", "LD0000000001;1", "LD0000000009;1", "LD0000000009;2"),
        ids("pd_dues", "PDLD0000000003", "PDLD000000000301", "PDLD0000000008", "PDLD0000000007"), export)
    assert sorted(map(tuple, found.collect())) == [("ld_loans", 3, 1, 2, "FAIL"), ("ld_loans_his", 1, 1, 0, "PASS"), ("pd_dues", 2, 1, 1, "FAIL")]
    empty = source_checks.export_source_check(ids("ld_loans"), ids("ld_loans_his"), ids("pd_dues"), export.where("false"))
    assert {r.STATUS for r in empty.collect()} == {"PASS"} and empty.count() == 3


def test_branch_book(spark):
    line = lambda branch, app, code, amount: dict(CO_CODE=branch, APP_CODE=app, APP_ID=code, AMOUNT_LCY=amount)
    ledger = table(spark, "crb_ledger", [line("A", "LD", "LD0000000001", "10.50"), line("A", "PD", "PDLD0000000001", "-0.5"), line("A", "LD", None, "x"), line("A", "LD", None, "3"),
                                         line("A", "AC", "LD0000000005", "99"), line("B", "PD", "PDPD000000000722", "7"), line("B", "PD", "PDPD000000000722", "7")])
    branches = table(spark, "company_branches", [dict(RECID="A", COMPANY_NAME=" Hội sở ")])
    overdue = spark.createDataFrame([("PDLD0000000001",), ("PDLD0000000001",), ("LD0000000077",)], "AR_CODE string")
    found = sorted(map(tuple, loan_book.branch_loan_book(ledger, branches, overdue).collect()))
    assert found == [("A", " Hội sở ", 1, Decimal("13.00"), 1, Decimal("10.00")), ("B", None, 1, Decimal("14.00"), 0, Decimal("0.00"))]


def test_what_was_in_force(spark):
    rnd = random.Random(2)
    rows = [(rnd.choice("aab"), rnd.choice([None, *range(20)])) for _ in range(300)] + [(None, 3)]
    versions = [(rnd.choice("abc"), rnd.choice([None, *range(20)]), i) for i in range(30)]
    found = join_as_of(spark.createDataFrame(rows, "k string, t int"), ["k"], "t", spark.createDataFrame(versions, "k string, s int, v int"), "s", F.struct("s", "v"), "now")
    expected = [(k, t, max(((s, v) for x, s, v in versions if x == k and s is not None and s < t), default=None) if t is not None else None) for k, t in rows]
    assert sorted(((r.k, r.t, r.now and tuple(r.now)) for r in found.collect()), key=str) == sorted(expected, key=str)


def test_entries_at_the_rate_of_their_day(spark):
    entry = lambda i, currency, day, fcy, lcy: dict(RECID=i, CURRENCY=currency, BOOKING_DATE=day, AMOUNT_FCY=fcy, AMOUNT_LCY=lcy)
    entries = table(spark, "stmt_entries", [
        entry("1", "USD", "20260801", "2.00", "50"), entry("2", "USD", "20260803", "0.01", "x"), entry("3", "USD", "20260701", "1", "1"), entry("4", "VND", "20260801", "1", "1"),
        entry("5", None, "20260801", "1", "1"), entry("6", "USD", "junk", "1", "1"), entry("7", "EUR", "20260803", "3", "3"), entry("7", "EUR", "20260803", "3", "3")])
    fx = table(spark, "fx_currency", [dict(ID="USD", DATE_TIME="2608030000", MID_REVAL_RATE="30.5#1")])
    his = table(spark, "fx_currency_his", [dict(ID="USD;2", CURR_NO="2", DATE_TIME="2607310900", MID_REVAL_RATE="20"), dict(ID="USD;1", CURR_NO="1", DATE_TIME="2608012359", MID_REVAL_RATE="10"),
                                           dict(ID="USD;9", CURR_NO="x", DATE_TIME="2607010900", MID_REVAL_RATE="9"), dict(ID="EUR;1", CURR_NO="1", DATE_TIME="2608010000", MID_REVAL_RATE=None)])
    found = {r.RECID: (r.MID_RATE, r.EXPECTED_LCY, r.VARIANCE) for r in loan_book.entry_fx_check(entries, fx, his).collect()}
    assert found == {"1": (20, 40, 10), "2": (Decimal("30.5"), Decimal("0.31"), None), "3": (None, None, None), "6": (None, None, None), "7": (1, 3, 0)}
