"""The daily refresh stores each table for its business date; a rerun replaces that date only."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from loanmart import jobs
from loanmart.operators.audit import AuditFailed
from loanmart.plans.recon import SILVER_TABLES
from loanmart.sources import storage


def test_rerun_replaces_the_date(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    wh = tempfile.mkdtemp(prefix="warehouse-")
    day1, day2 = dt.date(2026, 8, 5), dt.date(2026, 8, 6)
    jobs.refresh_all(spark, folder, as_of=day1, warehouse_root=wh)
    jobs.refresh_all(spark, folder, as_of=day2, warehouse_root=wh)
    report = jobs.refresh_all(spark, folder, as_of=day2, warehouse_root=wh)
    assert report.count() == 12
    for name in (*SILVER_TABLES, "intf_loan_ar", "dim_loan_ar", "recon_summary"):
        stored = spark.read.parquet(os.path.join(wh, name))
        dates = {str(r[0]) for r in stored.select("ETL_DATE").distinct().collect()}
        assert dates == {"2026-08-05", "2026-08-06"}, name
    bal = spark.read.parquet(os.path.join(wh, "ar_bal")).where(F.col("ETL_DATE") == "2026-08-06")
    assert bal.count() == jobs.ar_bal(spark, folder, as_of=day2).count()
    stored_report = spark.read.parquet(os.path.join(wh, "recon_summary")).where(F.col("ETL_DATE") == "2026-08-06")
    assert stored_report.count() == 12

    # A damaged dimension shows in the stored report, and then the run fails.
    def dimension_status():
        rows = spark.read.parquet(os.path.join(wh, "recon_summary", "ETL_DATE=2026-08-06")).where("CHECK_STAGE = 'STAGE_4_GOLD_DIM'")
        return {r.CHECK_NAME: r.STATUS for r in rows.collect()}

    missing = "MINUS_TEST_AR_CODE_EXCEPT_AR_CODE"
    assert dimension_status()[missing] == "PASS"
    dim = storage.read_date(spark, os.path.join(wh, "dim_loan_ar"), day2)
    storage.overwrite_date(storage.stage(dim.where("AR_CODE not like '%7'"), spark, "damaged"), os.path.join(wh, "dim_loan_ar"), day2)
    with pytest.raises(AuditFailed):
        jobs.audit_stored(spark, folder, wh, day2)
    assert dimension_status()[missing] == "FAIL"


def test_a_failed_table_stops_only_those_built_on_it(spark):
    root = tempfile.mkdtemp(prefix="together-")
    running = Barrier(2, timeout=60)

    def store(df, name):
        if name in ("a", "b"):  # both must be under way at the same time
            running.wait()
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    number = lambda n: lambda: spark.range(n)
    broken = lambda: spark.range(1).select(F.raise_error(F.lit("made-up failure")))
    tables = {"a": ((), number(2)), "b": ((), number(3)), "bad": ((), broken), "c": (("a", "b"), lambda a, b: a.union(b)),
              "d": (("c", "bad"), lambda c, bad: c), "e": (("d",), lambda d: d)}
    with pytest.raises(ExceptionGroup, match="not stored: bad, d, e"):
        storage.store_together(spark, tables, store)
    assert set(os.listdir(root)) - {"bad"} == {"a", "b", "c"}
    assert spark.read.parquet(f"{root}/c").count() == 5
