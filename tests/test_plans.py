"""Physical plans of the builders: no nested-loop join, no Cartesian product, no Python UDF,
and filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from loanmart import jobs
from loanmart.operators import audit
from loanmart.operators.relational import join_bridge, left_join_many, left_lookup, or_bridge
from loanmart.plans import history, interface, recon
from loanmart.plans.contracts import DIM_COLUMNS, dim_loan_ar
from tests.conftest import rows_of

BUILDERS = [
    "ar_bal", "ar_rate_hist", "ar_dlq_smy", "ou", "exg_rate", "ast_ar_int_smy", "loan_ar", "loan_ar_prfl",
    "intf_loan_ar", "dim_loan_ar", "intf_from_balances", "recon_audit_suite", "rate_change_counts",
    "validity_overlap_check", "bronze_duplicate_keys", "late_arrival_rows", "loan_debt_groups", "connected_borrowers",
    "restructured_loans", "unreadable_values", "intf_with_repeats", "rate_overlap_periods",
]
FORBIDDEN = ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BUILDERS)
def test_plan_has_no_slow_operators(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans a {op}"


def test_filters_and_pruning_reach_the_scan(spark, data_dir):
    plan = _plan(jobs.Layer(spark, os.path.join(data_dir, "sf0.001")).ar_bal)  # as built, before it is stored
    assert "PushedFilters: [IsNotNull(ETL_BATCH_ID), LessThanOrEqual(ETL_BATCH_ID,2026-08-06), In(APP_CODE, [LD,PD])" in plan
    assert "ReadSchema: struct<APP_ID:string,APP_CODE:string" in plan
    assert "VAL_DATE" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_growing_tables_are_not_broadcast(spark):
    """However small a table seems from its files, the driver never gathers it."""
    ids = lambda name: spark.range(100).select(F.col("id").cast("string").alias(name))
    contracts = spark.range(100).select(*[F.col("id").cast("string").alias(c) for c in DIM_COLUMNS])
    profiles = spark.range(100).select(*[F.col("id").cast("string").alias(c) for c in ("AR_ID", "AR_LCS_TP_CODE", "PROM_PRGM", "PROM_PRGM_2")])
    joins = [
        left_lookup(ids("a"), ids("b"), [("a", "b")]), left_join_many(ids("a"), ids("b"), "a", "b"), dim_loan_ar(contracts, profiles),
    ]
    for joined in joins:
        assert "SortMergeJoin" in _plan(joined) and "Broadcast" not in _plan(joined)
        assert joined.count() == 100


def _ids(spark, *names):
    return spark.range(100).select(*[F.col("id").cast("string").alias(c) for c in names])


def test_merging_a_day_broadcasts_no_table(spark):
    day = dt.date(2026, 8, 6)
    stored = history.open_history(_ids(spark, "K", "V"), dt.date(2026, 8, 5))
    for merged in (history.scd1_merge(stored, _ids(spark, "K", "V"), ["K"], day, jobs.RUN_TS), history.scd2_merge(stored, _ids(spark, "K", "V"), ["K"], ["V"], day)):
        assert "Broadcast" not in _plan(merged) and merged.count() == 100


def test_schema_check_builds_the_contract_master_once(spark, data_dir):
    # Only the contract master reads this table: it is stored before the dimension is built on it.
    assert "contract_master.parquet" not in _plan(jobs.loan_ar_schema_check(spark, os.path.join(data_dir, "sf0.001")))


def test_keys_of_the_export_are_not_broadcast(spark):
    bridge = or_bridge(_ids(spark, "A", "B"), _ids(spark, "C", "D"), [("A", "C"), ("B", "D")], "x_")
    joined = join_bridge(_ids(spark, "A", "B"), bridge, ["A", "B"], "x_")
    export = interface.intf_from_balances(*[_ids(spark, *columns) for columns in (
        interface.CONTRACT_COLS, interface.BAL_COLS, interface.PRFL_COLS, interface.RATE_COLS, interface.DPD_COLS, interface.INT_COLS)])
    for df in (joined, export):
        assert "Broadcast" not in _plan(df)


def test_matches_by_either_key_read_each_table_once(spark):
    """Made-up keys with repeats, NULLs, and rows that match by one key, by the other, by both or not at all."""
    left = spark.createDataFrame([("a", "1"), ("a", "1"), ("a", "2"), ("b", None), (None, "2"), (None, None), ("1", "a")], "A string, B string")
    right = spark.createDataFrame([("a", "1"), ("a", "2"), ("a", "2"), (None, "2"), ("b", None), (None, None), ("c", "3")], "C string, D string")
    bridge = or_bridge(left, right, [("A", "C"), ("B", "D")], "x_")
    joined = join_bridge(left, bridge, ["A", "B"], "x_").select("A", "B", F.col("x_C").alias("C"), F.col("x_D").alias("D"))
    plain = left.join(right, (left.A == right.C) | (left.B == right.D), "left")
    assert rows_of(joined.collect()) == rows_of(plain.collect())
    assert _plan(bridge).count("SortMergeJoin") == 1


def test_past_due_rows_are_made_once(spark, data_dir):
    # The contract master and the profile both read them as stored.
    layer = jobs.Layer(spark, os.path.join(data_dir, "sf0.001"))
    for table in (layer.loan_ar, layer.loan_ar_prfl):
        assert "pd_due_items.parquet" not in _plan(table)


def test_lookups_of_the_contract_master_shuffle_keys_only(spark, data_dir):
    plan = _plan(jobs.Layer(spark, os.path.join(data_dir, "sf0.001")).loan_ar).splitlines()
    dealt = [below for line, below in zip(plan, plan[1:]) if "Exchange hashpartitioning(_LKEY" in line]
    assert len(dealt) == 4 and not [line for line in dealt if "APPROVE_AMOUNT" in line]


def test_audit_reads_the_keys_for_missing_keys_only(spark):
    """NULL and blank keys, made up for the test, count with all their rows."""
    ids = spark.createDataFrame([("1",), ("1",), (None,), (None,), (" ",), ("",)], "AR_ID string")
    codes = ids.withColumnRenamed("AR_ID", "AR_CODE")
    report = recon.audit_suite(spark, None, None, None, ids, ids.where("AR_ID = '1'"), codes, codes.where("false"))
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")  # whole paths
    try:
        assert len(re.findall(r"FileScan parquet .*/audit_keys/", _plan(report))) == 4
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert [(r.SRC_METRIC_VAL, r.TRG_METRIC_VAL) for r in report.collect()[3:]] == [
        (0, 4), (0, 0), (4, 1), (0, 3), (4, 4), (0, 4), (4, 0), (0, 0), (0, 4)]


def test_missing_keys_are_found_without_a_broadcast(spark):
    """NULL is a key like any other, and a repeated key is missing once."""
    source = _ids(spark, "K").union(spark.createDataFrame([("x",), ("x",), (None,)], "K string"))
    for target, missing in ((_ids(spark, "K"), 2), (_ids(spark, "K").union(spark.createDataFrame([(None,)], "K string")), 1)):
        check = audit.check_missing_keys(spark, source, target, "K", "K", "2026-08-06", "STAGE", jobs.RUN_TS)
        assert "Broadcast" not in _plan(check) and check.first().VARIANCE == missing


def test_null_keys_are_spread_over_tasks(spark):
    left = spark.range(8000).select("id", F.when(F.col("id") % 4 == 0, F.col("id").cast("string")).alias("k"))
    right = spark.createDataFrame([("0", 1), ("4", 2), (None, 3)], "r string, v int")
    before = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = left_lookup(left, right, [("k", "r")]).withColumn("task", F.spark_partition_id())
        rows = joined.where("k is null").groupBy("task").count().collect()
        assert sum(r["count"] for r in rows) == 6000 and max(r["count"] for r in rows) < 2000
        assert sorted(r.v for r in joined.where("v is not null").collect()) == [1, 2]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_versions_of_a_contract_do_not_multiply(spark):
    """A contract with 50 versions and one profile, made up for the test."""
    contract = spark.range(50).select(*[F.lit("1").alias(c) for c in DIM_COLUMNS])
    profile = spark.range(50).select(F.lit("1").alias("AR_ID"), *[F.lit("x").alias(c) for c in ("AR_LCS_TP_CODE", "PROM_PRGM", "PROM_PRGM_2")])
    assert dim_loan_ar(contract, profile).count() == 50
