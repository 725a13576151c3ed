"""The contract master, worked out by hand for one contract of each branch. All rows are made up
for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

from loanmart import config, jobs
from loanmart.sources.bronze import bronze_schema

LOADED = dt.datetime(2026, 8, 7, 2, 0)


def _bronze(spark, rows: dict[str, list[dict]]) -> str:
    """A bronze folder with the given rows; columns that a row doesn't name are NULL."""
    root = tempfile.mkdtemp(prefix="bronze-contracts-")
    for name in config.CORE_TABLES:
        schema = bronze_schema(name)
        stamps = {"BRZ_LOAD_DT": LOADED, "SRC_SYSTEM": "TEST", "ETL_BATCH_ID": "2026-08-06"}
        data = [tuple((stamps | row).get(f.name) for f in schema.fields) for row in rows.get(name, [])]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_live_history_and_past_due_contracts(spark):
    loan = {"CUSTOMER_ID": "10000001", "CO_CODE": "VN0010001", "CURRENCY": "VND", "AMOUNT": "100", "APPROVE_AMOUNT": "250.50"}
    root = _bronze(spark, {
        "ld_loans": [loan | {"RECID": "LD0000000001", "VALUE_DATE": "20260801"}],
        "ld_loans_his": [
            loan | {"RECID": "LD0000000001;1", "CURR_NO": "1", "VALUE_DATE": "20260701"},  # still live: only the live row counts
            loan | {"RECID": "LD0000000002;1", "CURR_NO": "1", "VALUE_DATE": "20260601", "APPROVE_AMOUNT": "80"},
        ],
        "pd_dues": [{"RECID": "PDLD0000000003", "CUSTOMER": "10000002"}],
        "pd_due_items": [{"RECID": "PDLD0000000003", "PAY_TYPE": "PR", "PAYMENT_DTE_DUE": "20260701", "PAY_AMT_OUTS": "5", "CO_CODE": "VN0010001"}],
    })
    rows = {(r.SRC_STM_CODE, r.AR_CODE.split(";")[0]): r for r in jobs.loan_ar(spark, root).collect()}
    assert set(rows) == {
        (config.SRC_LOANS, "LD0000000001"), (config.SRC_LOANS_HIS, "LD0000000002"), (config.SRC_PAST_DUE, "PDLD0000000003"),
    }
    assert float(rows[config.SRC_LOANS, "LD0000000001"].ORIG_AMT_FCY) == 250.5
    assert float(rows[config.SRC_LOANS_HIS, "LD0000000002"].ORIG_AMT_FCY) == 80
