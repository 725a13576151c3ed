"""SQL views over the layers, table creation, and the small check helpers (made-up rows)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from loanmart import config, jobs
from loanmart.operators import audit
from loanmart.sources import views
from loanmart.sources.bronze import read_bronze


def test_views_and_sql_to_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    names = views.register_bronze_views(spark, folder, config.DEFAULT_AS_OF)
    assert len(names) == 21
    assert spark.table("saving_multi").count() == 0
    wh = tempfile.mkdtemp(prefix="wh-")
    out = views.sql_to_table(
        spark, "SELECT APP_CODE, count(*) AS n FROM crb_ledger WHERE APP_CODE = :m GROUP BY APP_CODE", wh, "ledger_lines",
        config.DEFAULT_AS_OF, {"m": "LD"},
    )
    assert [r.APP_CODE for r in out.collect()] == ["LD"]
    assert views.register_silver_views(spark, wh, config.DEFAULT_AS_OF, ["ledger_lines", "absent"]) == ["ledger_lines"]
    next_day = config.DEFAULT_AS_OF + dt.timedelta(days=1)
    assert views.register_silver_views(spark, wh, next_day, ["ledger_lines", "absent"], {"absent": out.schema}) == ["ledger_lines", "absent"]
    for name in ("ledger_lines", "absent"):
        assert spark.table(name).schema.names == ["APP_CODE", "n"] and spark.table(name).isEmpty()


def test_contract_total_passes_on_sound_data(spark, data_dir):
    report = jobs.layer_totals_check(spark, os.path.join(data_dir, "sf0.001"))
    rows = [r.asDict() for r in report.collect() if "LOAN_AR_SUM_APPROVE_AMT" in r.asDict().values()]
    assert len(rows) == 1 and "PASS" in rows[0].values()


def test_create_bronze_tables_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="bronze-")
    assert len(views.create_bronze_tables(spark, root)) == 21
    assert views.create_bronze_tables(spark, root) == []
    assert read_bronze(spark, root, "stmt_entries").count() == 0


def test_small_checks(spark):
    src = spark.createDataFrame([("A", "1"), ("A", "1"), ("B", None), (None, "2")], "k string, j string")
    trg = spark.createDataFrame([("A", "1"), (None, "2")], "k string, j string")
    assert audit.count_missing_tuples(src, trg, ["k", "j"]) == 1
    assert audit.counts_match(src, src) and not audit.counts_match(src, trg)
    keys = spark.createDataFrame([(None,), ("",), (" ",), ("A",)], "k string")
    assert audit.count_empty_keys(keys, "k") == 2
    counts = spark.createDataFrame([("t", "d1", 5), ("t", "d2", 3)], "TABLE_NAME string, ETL_BATCH_ID string, ROW_COUNT long")
    bronze = spark.createDataFrame([("t", "d1", 5), ("t", "d3", 1)], "TABLE_NAME string, ETL_BATCH_ID string, ROW_COUNT long")
    status = {r.ETL_BATCH_ID: r.STATUS for r in audit.check_source_counts(counts, bronze).collect()}
    assert status == {"d1": "PASS", "d2": "FAIL", "d3": "FAIL"}
