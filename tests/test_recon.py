"""The twelve-check audit report against counts computed directly from the tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from loanmart import jobs
from loanmart.functions import columns as C


def test_audit_report(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    report = {(r.CHECK_STAGE, r.CHECK_NAME, i): r for i, r in enumerate(jobs.recon_audit_suite(spark, folder).collect())}
    assert len(report) == 12
    by_name: dict[tuple[str, str], list] = {}
    for (stage, name, _), r in report.items():
        by_name.setdefault((stage, name), []).append(r)
    assert len(by_name[("STAGE_1_BRONZE", "NULL_KEY_CHECK_RECID")]) == 2

    lay = jobs.Layer(spark, folder)
    loan_ar, prfl = lay.loan_ar, lay.loan_ar_prfl
    intf, dim = lay.intf_loan_ar, lay.dim_loan_ar
    n_ar = loan_ar.select("AR_ID").distinct().count()
    n_prfl = prfl.select("AR_ID").distinct().count()
    n_intf = intf.select("AR_CODE").distinct().count()
    n_dim = dim.select("AR_CODE").distinct().count()

    def one(stage, name):
        (r,) = by_name[(stage, name)]
        return r

    r = one("STAGE_2_SILVER_TEMP2", "LOAN_AR_VS_PRFL_DISTINCT_AR_ID")
    assert (r.SRC_METRIC_VAL, r.TRG_METRIC_VAL) == (n_ar, n_prfl)
    r = one("STAGE_3_SILVER_INTF", "LOAN_AR_VS_INTF_LOAN_AR_UNIQUE_CONTRACTS")
    assert (r.SRC_METRIC_VAL, r.TRG_METRIC_VAL, r.STATUS) == (n_ar, n_intf, "PASS" if n_ar == n_intf else "FAIL")
    r = one("STAGE_4_GOLD_DIM", "INTF_VS_GOLD_ROW_COUNT")
    assert (r.SRC_METRIC_VAL, r.TRG_METRIC_VAL) == (n_intf, n_dim)
    missing = intf.select("AR_CODE").subtract(dim.select("AR_CODE")).count()
    assert one("STAGE_4_GOLD_DIM", "MINUS_TEST_AR_CODE_EXCEPT_AR_CODE").TRG_METRIC_VAL == missing
    blank = intf.where(C.is_blank("AR_CODE")).count()
    assert one("STAGE_3_SILVER_INTF", "NULL_KEY_CHECK_AR_CODE").TRG_METRIC_VAL == blank
    master_blank = lay.current("contract_master").where(C.is_blank("CONTRACT_REF_NO")).count()
    assert one("STAGE_1_BRONZE", "NULL_KEY_CHECK_CONTRACT_REF_NO").TRG_METRIC_VAL == master_blank
    assert all(r.CHECK_TIME is not None and r.ETL_DATE == "2026-08-06" for r in report.values())
    assert {r.STATUS for r in report.values()} <= {"PASS", "FAIL"}
    assert loan_ar.where(F.col("AR_ID").isNull()).count() == 0
