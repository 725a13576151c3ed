"""Worked cases of the business rules, on small rows built here (all values are made up)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanmart import config
from loanmart.functions import columns as C
from loanmart.operators import audit
from loanmart.operators.relational import or_left_join
from loanmart.plans import contracts, history, satellites
from loanmart.sources.bronze import bronze_schema
from tests.conftest import rows_of


def table(spark, name, records):
    """A bronze-shaped frame of ``name``: every declared column, unset ones NULL."""
    schema = bronze_schema(name)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in records]
    return spark.createDataFrame(data, schema)


def test_surrogate_key_matches_known_digest(spark):
    df = spark.createDataFrame([("LD0000000001",), (None,)], "k string")
    got = [r[0] for r in df.select(C.loan_key("k")).collect()]
    assert got == ["342e70fe5d7b45e556a02fc5e24d505d4287d029663aeb8e43789c1715ed7673", None]


def test_lenient_parsing(spark):
    df = spark.createDataFrame([("8.5",), (" 7 ",), ("7,5",), ("1e",), ("8.5%",), ("",), ("N/A",), (None,), ("1e5",)], "v string")
    got = [r[0] for r in df.select(C.to_decimal("v", C.RATE)).collect()]
    assert got == [Decimal("8.5000"), Decimal("7.0000"), None, None, None, None, None, None, None]


def test_multi_format_dates(spark):
    df = spark.createDataFrame([("31/12/2021",), ("20211231",), ("2021-12-31",), ("n/a",)], "v string")
    got = [r[0] for r in df.select(C.multi_format_date("v")).collect()]
    assert got == [dt.date(2021, 12, 31)] * 3 + [None]


def _dues(spark):
    items = table(spark, "pd_due_items", [
        dict(RECID="PDLD0000000001", PAY_TYPE="PR", FLAG_STATUS="LIVE", PAY_AMT_OUTS="300", CATEGORY="21050", PAYMENT_DTE_DUE="20260727"),
        dict(RECID="PDLD0000000001", PAY_TYPE="PR", FLAG_STATUS="LIVE", PAY_AMT_OUTS="100", CATEGORY="21050", PAYMENT_DTE_DUE="20260801"),
        dict(RECID="PDLD0000000001", PAY_TYPE="IN", FLAG_STATUS="LIVE", PAY_AMT_OUTS="20", CATEGORY="21050", PAYMENT_DTE_DUE="20260801"),
        dict(RECID="LD0000000001", PAY_TYPE="PR", FLAG_STATUS="LIVE", PAY_AMT_OUTS="5", CATEGORY="21050", PAYMENT_DTE_DUE="20260717"),
        # made-up rows each failing one open-arrears test
        dict(RECID="PDLD0000000001", PAY_TYPE="PR", FLAG_STATUS="HIS", PAY_AMT_OUTS="1", CATEGORY="21050", PAYMENT_DTE_DUE="20200101"),
        dict(RECID="PDLD0000000001", PAY_TYPE="PR", FLAG_STATUS="LIVE", PAY_AMT_OUTS="1", CATEGORY="21050", PAYMENT_DTE_DUE="20200101", PD_TYPE="1"),
        dict(RECID="PDLD0000000001", PAY_TYPE="PR", FLAG_STATUS="LIVE", PAY_AMT_OUTS="1", CATEGORY="21050", PAYMENT_DTE_DUE="20200101", RECORD_STATUS="REVE"),
        dict(RECID="PDLD0000000001", PAY_TYPE="PR", FLAG_STATUS="LIVE", PAY_AMT_OUTS="N/A", CATEGORY="21050", PAYMENT_DTE_DUE="20200101"),
        dict(RECID="PDLD0000000002", PAY_TYPE="PR", FLAG_STATUS="LIVE", PAY_AMT_OUTS="7", CATEGORY=None, PAYMENT_DTE_DUE="20260701"),
        dict(RECID="PDLD0000000003", PAY_TYPE="PR", FLAG_STATUS="LIVE", PAY_AMT_OUTS="9", CATEGORY="21069", PAYMENT_DTE_DUE="20260701"),
    ])
    dues = table(spark, "pd_dues", [dict(RECID="PDLD0000000001", SNQH_CHUYENDOI="4"), dict(RECID="PDLD0000000001", SNQH_CHUYENDOI="x")])
    return items, dues


def test_arrears_take_earliest_date_and_smallest_amount(spark):
    items, dues = _dues(spark)
    dlq = {r["AR_CODE"]: r for r in satellites.ar_dlq_smy(items, dues).collect()}
    r = dlq["PDLD0000000001"]
    assert (r.PNP_PAST_DUE_DT, r.PNP_ARS) == (dt.date(2026, 7, 27), Decimal("100.00"))
    assert (r.INT_PAST_DUE_DT, r.INT_ARS) == (dt.date(2026, 8, 1), Decimal("20.00"))
    assert r.ADDITION_DYS_IN_ARS == 4
    assert dlq["PDLD0000000002"].PNP_PAST_DUE_DT is None and dlq["PDLD0000000002"].INT_PAST_DUE_DT is None
    assert dlq["PDLD0000000003"].PNP_ARS is None and dlq["PDLD0000000003"].INT_ARS == Decimal("9.00")


def test_days_overdue_are_summed_per_parent_loan(spark):
    items, dues = _dues(spark)
    dpd = {r["ORIG_AR_CODE"]: r for r in satellites.days_past_due(satellites.ar_dlq_smy(items, dues)).collect()}
    parent = dpd["LD0000000001"]
    # PDLD...1 principal 10 days + LD...1 principal 20 days, plus one; interest 5 + 1
    assert (parent.DYS_IN_PNP_ARS, parent.DYS_IN_INT_ARS, parent.SONGAY_QHAN_CAONHAT) == (31, 6, 31)
    assert parent.SNQH_CHUYENDOI == 4
    no_dates = dpd["LD0000000002"]
    assert (no_dates.DYS_IN_PNP_ARS, no_dates.DYS_IN_INT_ARS, no_dates.SONGAY_QHAN_CAONHAT) == (0, 0, 1)


def test_repaid_interest_repeats_on_every_ledger_line(spark):
    ledger = table(spark, "crb_ledger", [
        dict(APP_ID="LD0000000009", APP_CODE="LD", AMOUNT_CUR="-40", SBV_CODE="3941"),
        dict(APP_ID="LD0000000009", APP_CODE="LD", AMOUNT_CUR="-10", SBV_CODE="9410"),
        dict(APP_ID="MM0000000009", APP_CODE="MM", AMOUNT_CUR="-10", SBV_CODE="9410"),
    ])
    entries = table(spark, "stmt_entries", [
        dict(RECID="1", OUR_REFERENCE="LD0000000009", TRANSACTION_CODE="750", CRF_PROD_CAT="21069", CURRENCY="VND", AMOUNT_LCY="-25"),
        dict(RECID="F2", OUR_REFERENCE="LD0000000009", TRANSACTION_CODE="750", CRF_PROD_CAT="21069", CURRENCY="VND", AMOUNT_LCY="-99"),
        dict(RECID="3", OUR_REFERENCE="LD0000000009", TRANSACTION_CODE="750", CRF_PROD_CAT="21050", CURRENCY="VND", AMOUNT_LCY="-99"),
        dict(RECID="4", OUR_REFERENCE="LD0000000009", TRANSACTION_CODE="420", CRF_PROD_CAT="21069", CURRENCY=None, AMOUNT_LCY="-99", AMOUNT_FCY="-1"),
    ])
    ast = satellites.ast_ar_int_smy(ledger, entries)
    assert ast.count() == 2
    tot = satellites.interest_totals(ast).collect()[0]
    assert tot.TOT_ACR_INT_AMT_FCY == Decimal("50.00")
    assert tot.TOT_INT_PAID_AMT_FCY == Decimal("52.00")
    assert tot.TOT_INT_DUE_AMT_FCY == Decimal("40.00")
    assert tot.TOT_INT_ODUE_AMT_FCY == Decimal("10.00")


def test_exchange_rate_versions(spark):
    fx = table(spark, "fx_currency", [dict(ID="USD", MID_REVAL_RATE="25000.5#25010", DATE_TIME="2608050900")])
    his = table(spark, "fx_currency_his", [
        dict(ID="USD;7", MID_REVAL_RATE="24000", DATE_TIME="2608050900", CURR_NO="7"),
        dict(ID="EUR;9", MID_REVAL_RATE="1", DATE_TIME="2608050900", CURR_NO="9"),
        dict(ID="EUR;10", MID_REVAL_RATE="2", DATE_TIME="2608040900", CURR_NO="10"),
        dict(ID="JPY;1a", MID_REVAL_RATE="3", DATE_TIME="2608040900", CURR_NO="1a"),
    ])
    got = {r.FRST_CCY_CODE: r.MID_RATE for r in satellites.exg_rate(fx, his).collect()}
    assert got == {"USD": Decimal("25000.500000"), "EUR": Decimal("2.000000"), "JPY": Decimal("3.000000")}


def test_first_branch_breaks_ties_by_branch_code(spark):
    loans = table(spark, "ld_loans", [
        dict(RECID="LD1", VALUE_DATE="20260102", CO_CODE="B"),
        dict(RECID="LD1", VALUE_DATE="20260101", CO_CODE="C"),
        dict(RECID="LD1", VALUE_DATE="20260101", CO_CODE="A"),
        dict(RECID="LD2", VALUE_DATE=None, CO_CODE="Z"),
        dict(RECID="LD2", VALUE_DATE="20200101", CO_CODE="Y"),
    ])
    got = {r.AR_CODE: r.FRST_OU_CODE for r in contracts.first_branch(loans).collect()}
    assert got == {"LD1": "A", "LD2": "Z"}


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_or_join_rewrite_equals_plain_or_join(spark, seed):
    rnd = random.Random(seed)

    def val():
        return rnd.choice(["a", "b", "c", None])

    left = spark.createDataFrame([(val(), val(), i % 3) for i in range(25)], "l1 string, l2 string, lp int")
    right = spark.createDataFrame([(val(), val(), i) for i in range(15)], "r1 string, r2 string, rp int")

    def c1(a, b):
        return a["l1"] == b["r1"]

    def c2(a, b):
        return a["l2"] == b["r2"]

    plain = left.join(right, (left["l1"] == right["r1"]) | (left["l2"] == right["r2"]), "left")
    rewritten = or_left_join(left, right, c1, c2)
    assert rows_of(rewritten.collect()) == rows_of(plain.select(*rewritten.columns).collect())
    plan = rewritten._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_control_total_thresholds(spark):
    statuses = []
    for diff in ("0", "0.01", "9.99", "10"):
        src = spark.createDataFrame([(Decimal("100.00"),)], "v decimal(18,2)")
        trg = spark.createDataFrame([(Decimal("100.00") + Decimal(diff),)], "v decimal(18,2)")
        rep = audit.check_control_total(spark, src, trg, F.col("v"), F.col("v"), "2026-08-06", "S", "SUM",
                                        config.DEFAULT_RUN_TS)
        statuses.append(rep.collect()[0].STATUS)
    assert statuses == ["PASS", "WARN", "WARN", "FAIL"]


def test_blank_and_missing_keys(spark):
    keys = spark.createDataFrame([(None,), ("",), (" ",), ("A",)], "k string")
    blank = audit.check_blank_keys(spark, keys, "k", "2026-08-06", "S", config.DEFAULT_RUN_TS).collect()[0]
    assert (blank.TRG_METRIC_VAL, blank.STATUS) == (3.0, "FAIL")
    src = spark.createDataFrame([("A",), ("A",), ("B",), (None,)], "k string")
    trg = spark.createDataFrame([("A",), ("C",), (None,)], "k string")
    miss = audit.check_missing_keys(spark, src, trg, "k", "k", "2026-08-06", "S", config.DEFAULT_RUN_TS).collect()[0]
    assert (miss.TRG_METRIC_VAL, miss.STATUS) == (1.0, "FAIL")
    assert audit.missing_table(spark, "2026-08-06", "S", "X", config.DEFAULT_RUN_TS).collect()[0].STATUS == "FAIL"


def test_scd2_merge_closes_changed_and_vanished_keys(spark):
    d1, d2 = dt.date(2026, 8, 5), dt.date(2026, 8, 6)
    day1 = spark.createDataFrame([("A", "1"), ("B", "1")], "k string, v string")
    day2 = spark.createDataFrame([("A", "2"), ("C", "1")], "k string, v string")
    h = history.scd2_merge(history.open_history(day1, d1), day2, ["k"], ["v"], d2)
    end = config.OPEN_END_DATE
    assert rows_of(h.collect()) == rows_of([
        ("A", "1", d1, d2), ("B", "1", d1, d2), ("A", "2", d2, end), ("C", "1", d2, end),
    ])
    again = history.scd2_merge(h, day2, ["k"], ["v"], d2)
    assert rows_of(again.collect()) == rows_of(h.collect())
    assert history.validity_overlaps(h, ["k"]).count() == 0
    bad = h.unionByName(spark.createDataFrame([("A", "9", d1, end)], h.schema))
    assert history.validity_overlaps(bad, ["k"]).count() == 2


def test_scd1_merge_overwrites_expires_and_opens(spark):
    d1, d2 = dt.date(2026, 8, 5), dt.date(2026, 8, 6)
    cur = history.open_history(spark.createDataFrame([("A", "old"), ("B", "b")], "k string, v string"), d1)
    snap = spark.createDataFrame([("A", "new"), ("C", "c")], "k string, v string")
    got = history.scd1_merge(cur, snap, ["k"], d2, config.DEFAULT_RUN_TS).drop("SYS_UDT_DT")
    end = config.OPEN_END_DATE
    assert rows_of(got.collect()) == rows_of([("A", "new", d1, end), ("B", "b", d1, d2), ("C", "c", d2, end)])
