"""Delinquency, interest and exchange-rate tables against rules applied row by row in plain Python, over whole tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from loanmart import config, jobs
from loanmart.sources.bronze import load_current
from tests.conftest import rows_of

DAY = config.DEFAULT_AS_OF


def number(text, places=2):
    found = text is not None and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)\s*", text, re.ASCII)
    return Decimal(text.strip()).quantize(Decimal(10) ** -places, ROUND_HALF_UP) if found else None


def whole(text):
    return int(text) if text is not None and re.fullmatch(r"\s*[+-]?\d{1,9}\s*", text, re.ASCII) else None


def date(text):
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date() if text and re.fullmatch(r"\d{8}", text, re.ASCII) else None
    except ValueError:
        return None


def least(values):
    return min((v for v in values if v is not None), default=None)


def most(values):
    return max((v for v in values if v is not None), default=None)


def parent(code):
    return code[2:14] if code and code.startswith("PDLD") else code


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    return lambda name: load_current(spark, folder, name, DAY).collect()


def overdue(items, headers):
    """code -> (principal due, interest due, least principal, least interest, days carried over)"""
    carried = defaultdict(list)
    for h in headers:
        carried[h.RECID].append(whole(h.SNQH_CHUYENDOI))
    found = defaultdict(lambda: ([], [], [], [], []))
    for r in items:
        owed = number(r.PAY_AMT_OUTS)
        if r.FLAG_STATUS != "LIVE" or r.PAY_TYPE not in ("PR", "IN") or whole(r.PD_TYPE) == 1 or r.RECORD_STATUS == "REVE" or not owed or owed < 0:
            continue
        own = found[r.RECID and r.RECID[:14]]
        own[4].extend(carried[r.RECID] if r.RECID is not None else [])
        if r.PAY_TYPE == "PR" and r.CATEGORY is None:
            continue  # neither principal nor interest, yet the contract is listed
        kind = 1 if r.PAY_TYPE == "IN" or r.CATEGORY == "21069" else 0
        own[kind].append(date(r.PAYMENT_DTE_DUE))
        own[2 + kind].append(owed)
    return {code: (*map(least, v[:4]), most(v[4])) for code, v in found.items()}


def newest(items):
    groups = defaultdict(list)
    for r in items:
        groups[r.RECID, r.PAY_TYPE].append(r)
    for own in groups.values():
        stamp, version = most(r.DATE_TIME for r in own), most(whole(r.CURR_NO) for r in own)
        yield from (r for r in own if r.RECORD_STATUS is None and None not in (stamp, version) and (r.DATE_TIME, whole(r.CURR_NO)) == (stamp, version))


DUE = ["AR_CODE", "PNP_PAST_DUE_DT", "INT_PAST_DUE_DT", "PNP_ARS", "INT_ARS", "ADDITION_DYS_IN_ARS"]


def test_delinquency(spark, folder, rows):
    items, headers = rows("pd_due_items"), rows("pd_dues")
    expected = overdue(items, headers)
    assert rows_of(jobs.ar_dlq_smy(spark, folder).select(*DUE).collect()) == rows_of((k, *v) for k, v in expected.items())
    latest = overdue(newest(items), headers)
    assert rows_of(jobs.ar_dlq_smy_latest_versions(spark, folder).select(*DUE).collect()) == rows_of((k, *v) for k, v in latest.items())

    loans = defaultdict(list)
    for code, values in expected.items():
        loans[parent(code)].append(values)
    days = []
    for code, own in loans.items():
        late = [[(DAY - v[i]).days for v in own if v[i]] for i in (0, 1)]
        days.append((code, *[sum(x) + 1 if x else 0 for x in late], max(map(sum, late)) + 1, sum(v[4] or 0 for v in own)))
    columns = ["ORIG_AR_CODE", "DYS_IN_PNP_ARS", "DYS_IN_INT_ARS", "SONGAY_QHAN_CAONHAT", "SNQH_CHUYENDOI"]
    assert rows_of(jobs.days_past_due(spark, folder).select(*columns).collect()) == rows_of(days)

    edges = [None, 1, 10, 91, 181, 361, None]
    buckets = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for principal, interest, *amounts, _ in expected.values():
        if since := least([principal, interest]):
            i = sum((DAY - since).days >= e for e in edges[1:-1])
            buckets[edges[i], edges[i + 1]][0] += 1
            for n, amount in enumerate(amounts, 1):
                buckets[edges[i], edges[i + 1]][n] += amount or 0
    assert rows_of(jobs.overdue_buckets(spark, folder).collect()) == rows_of((*k, *v) for k, v in buckets.items())


def test_interest(spark, folder, rows):
    repaid, listed = defaultdict(Decimal), set()
    for r in rows("stmt_entries"):
        ref = r.OUR_REFERENCE
        if ref is None or (r.RECID or "").startswith("F") or ref[:2] not in ("LD", "PD"):
            continue
        listed.add(ref)
        on_loan = ref.startswith(("LD", "PDLD")) and r.CRF_PROD_CAT == "21069" and r.TRANSACTION_CODE in ("750", "420")
        if on_loan or ref.startswith("PDPD") and r.TRANSACTION_CODE in ("751", "434"):
            repaid[ref] += abs(number(r.AMOUNT_LCY if r.CURRENCY == "VND" else r.AMOUNT_FCY) or 0)
    assert rows_of(jobs.repaid_interest(spark, folder).collect()) == rows_of((ref, repaid[ref]) for ref in listed)

    lines, totals = [], defaultdict(lambda: [Decimal(0)] * 4)
    for r in rows("crb_ledger"):
        if r.APP_CODE in ("LD", "PD"):
            amount, gl = abs(number(r.AMOUNT_CUR) or Decimal(0)), r.SBV_CODE or ""
            values = [amount, repaid.get(r.APP_ID, 0), amount * gl.startswith("394"), amount * gl.startswith("94")]
            lines.append((r.APP_ID, parent(r.APP_ID), *values))
            totals[parent(r.APP_ID)] = [a + b for a, b in zip(totals[parent(r.APP_ID)], values)]
    amounts = ["TOT_ACR_INT_AMT_FCY", "TOT_INT_PAID_AMT_FCY", "TOT_INT_DUE_AMT_FCY", "TOT_INT_ODUE_AMT_FCY"]
    two_places = lambda records: rows_of(tuple(Decimal(v).quantize(Decimal("0.01")) if isinstance(v, (int, Decimal)) else v for v in r) for r in records)
    assert two_places(jobs.ast_ar_int_smy(spark, folder).select("AR_CODE", "ORIG_AR_CODE", *amounts).collect()) == two_places(lines)
    assert two_places(jobs.interest_totals(spark, folder).select("ORIG_AR_CODE", *amounts).collect()) == two_places((k, *v) for k, v in totals.items())


def test_exchange_rates(spark, folder, rows):
    rate = lambda text: number(text.split("#")[0], 6) if text is not None else None
    versions = [(r.ID, 999999, r.DATE_TIME, rate(r.MID_REVAL_RATE)) for r in rows("fx_currency")]
    versions += [(r.ID and r.ID.split(";")[0], whole(r.CURR_NO), r.DATE_TIME, rate(r.MID_REVAL_RATE)) for r in rows("fx_currency_his")]
    columns = ["FRST_CCY_CODE", "VERSION_NO", "RATE_STAMP", "MID_RATE"]
    assert rows_of(jobs.exg_rate_history(spark, folder).select(*columns).collect()) == rows_of(versions)
    best = {}
    for currency, *rank in versions:
        rank = [(v is not None, v) for v in rank]
        best[currency] = max(best.get(currency, []), rank)
    found = jobs.exg_rate(spark, folder)
    assert rows_of(found.select("FRST_CCY_CODE", "MID_RATE").collect()) == rows_of((c, r[2][1]) for c, r in best.items())
    assert {tuple(r) for r in found.select("SNPST_DT", "SRC_STM_CODE", "SCD_CCY_CODE").distinct().collect()} == {(DAY, "T24_CURRENCY", "VND")}


def test_keys_and_clean_layer_checks(spark, folder, rows):
    """Ids are those of the codes beside them, and every satellite agrees with the bronze rows that it comes from."""
    for table, pairs in ((jobs.ar_dlq_smy(spark, folder), [("AR_ID", "AR_CODE")]), (jobs.ast_ar_int_smy(spark, folder), [("AR_ID", "AR_CODE"), ("ORIG_AR_ID", "ORIG_AR_CODE")])):
        for key, code in pairs:
            assert table.where(f"not ({key} <=> sha2(concat('T24_LD_LOANS_AND_DEPOSITS', {code}), 256))").count() == 0
    checks = {r.CHECK_NAME: r for r in jobs.satellite_layer_checks(spark, folder).collect()}
    assert len(checks) == 5 and {(r.VARIANCE, r.STATUS) for r in checks.values()} == {(0.0, "PASS")}
    lines = [r for r in rows("crb_ledger") if r.APP_CODE in ("LD", "PD")]
    balance, accrued = sum(number(r.AMOUNT_LCY) or 0 for r in lines), sum(abs(number(r.AMOUNT_CUR) or 0) for r in lines)
    assert checks["AR_BAL_SUM_LCY"].SRC_METRIC_VAL == float(balance) and checks["AST_AR_INT_SUM_ACR"].SRC_METRIC_VAL == float(accrued)
