"""The daily reconciliation suite, the full refresh, and table contract checks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanmart import config
from loanmart.functions import columns as C
from loanmart.operators import audit
from loanmart.plans import bronze_checks, contracts, interface, satellites
from loanmart.sources import storage
from loanmart.sources.bronze import load_current, path_exists

AS_OF = config.DEFAULT_AS_OF
RUN_TS = config.DEFAULT_RUN_TS


def audit_suite(
    spark: SparkSession,
    loans: DataFrame | None,
    master: DataFrame | None,
    customers: DataFrame | None,
    loan_ar: DataFrame | None,
    loan_ar_prfl: DataFrame | None,
    intf: DataFrame | None,
    dim: DataFrame | None,
    as_of: _dt.date = AS_OF,
    run_ts: _dt.datetime = RUN_TS,
) -> DataFrame:
    """Twelve checks across bronze, silver and gold, as one audit report.

    Stage 1: blank keys of the loan, contract-master and customer tables.
    Stage 2: blank contract ids in the master and the profile; distinct ids
    of both compared; ids of the master missing from the profile. Stage 3:
    distinct master ids against distinct interface codes; blank interface
    codes. Stage 4: distinct interface codes against distinct dimension
    codes; blank dimension codes; interface codes missing from the
    dimension. A missing table makes its checks fail.
    """
    d = as_of.isoformat()

    # Rows per key value of each silver and gold table, written once (one job for all four) and
    # read back: every check of those tables reads this summary, or its totals, instead of the table.
    sources = {"loan_ar": (loan_ar, "AR_ID"), "loan_ar_prfl": (loan_ar_prfl, "AR_ID"), "intf": (intf, "AR_CODE"),
               "dim": (dim, "AR_CODE")}
    parts = [
        audit.key_summary(df, key).select(F.lit(tag).alias("_T"), F.col(key).alias("_K"), "N_ROWS")
        for tag, (df, key) in sources.items() if df is not None
    ]
    summary = totals = None
    if parts:
        stacked = parts[0]
        for p in parts[1:]:
            stacked = stacked.unionByName(p)
        summary = storage.stage(stacked, spark, "audit_keys")
        # Two rows per table at most: its blank keys (as NULL) and its others.
        kind = F.when(~C.is_blank("_K"), F.lit("filled")).alias("_K")
        totals = storage.stage(
            summary.groupBy("_T", kind).agg(F.count("*").alias("N_KEYS"), F.sum("N_ROWS").alias("N_ROWS")), spark, "audit_totals"
        )

    def of(tag: str, table: DataFrame | None) -> DataFrame | None:
        df, key = sources[tag]
        if df is None or table is None:
            return None
        return table.where(F.col("_T") == F.lit(tag)).drop("_T").withColumnRenamed("_K", key)

    ar, prfl, intf_k, dim_k = [of(tag, summary) for tag in sources]
    ar_n, prfl_n, intf_n, dim_n = [of(tag, totals) for tag in sources]

    w, n = "N_ROWS", "N_KEYS"
    checks = [
        audit.check_blank_keys(spark, loans, "RECID", d, "STAGE_1_BRONZE", run_ts),
        audit.check_blank_keys(spark, master, "CONTRACT_REF_NO", d, "STAGE_1_BRONZE", run_ts),
        audit.check_blank_keys(spark, customers, "RECID", d, "STAGE_1_BRONZE", run_ts),
        audit.check_blank_keys(spark, ar_n, "AR_ID", d, "STAGE_2_SILVER_LOAN_AR", run_ts, weight=w),
        audit.check_blank_keys(spark, prfl_n, "AR_ID", d, "STAGE_2_SILVER_LOAN_AR_PRFL", run_ts, weight=w),
        audit.check_row_count(spark, ar_n, prfl_n, d,
                              "STAGE_2_SILVER_TEMP2", "LOAN_AR_VS_PRFL_DISTINCT_AR_ID", run_ts, weight=n),
        audit.check_missing_keys(spark, ar, prfl, "AR_ID", "AR_ID", d, "STAGE_2_SILVER_TEMP2", run_ts),
        audit.check_row_count(spark, ar_n, intf_n, d,
                              "STAGE_3_SILVER_INTF", "LOAN_AR_VS_INTF_LOAN_AR_UNIQUE_CONTRACTS", run_ts, weight=n),
        audit.check_blank_keys(spark, intf_n, "AR_CODE", d, "STAGE_3_SILVER_INTF", run_ts, weight=w),
        audit.check_row_count(spark, intf_n, dim_n, d,
                              "STAGE_4_GOLD_DIM", "INTF_VS_GOLD_ROW_COUNT", run_ts, weight=n),
        audit.check_blank_keys(spark, dim_n, "AR_CODE", d, "STAGE_4_GOLD_DIM", run_ts, weight=w),
        audit.check_missing_keys(spark, intf_k, dim_k, "AR_CODE", "AR_CODE", d, "STAGE_4_GOLD_DIM", run_ts),
    ]
    return audit.audit_report(spark, checks)


def layer_totals_check(
    spark: SparkSession,
    ledger: DataFrame,
    branches: DataFrame,
    fx: DataFrame,
    fx_his: DataFrame,
    loans: DataFrame,
    balances: DataFrame,
    interest: DataFrame,
    ou: DataFrame,
    rates: DataFrame,
    loan_ar: DataFrame,
    as_of: _dt.date = AS_OF,
    run_ts: _dt.datetime = RUN_TS,
) -> DataFrame:
    """Silver against bronze: control totals of balances (local and contract currency), accrued
    interest and live contract amounts; missing keys of balances, branches, rates and contracts.

    The contract total counts each approved amount of a live loan once on both
    sides, since lookups repeat a contract in the contract master (several
    front-office versions).
    """
    stage = "STAGE_2_SILVER_LAYER_TOTALS"
    d = as_of.isoformat()
    sat = bronze_checks.satellite_layer_checks(
        spark, ledger, branches, fx, fx_his, balances, interest, ou, rates, as_of, run_ts, stage=stage
    )
    lines = ledger.where(F.col("APP_CODE").isin(*config.LEDGER_MODULES))
    zero = F.lit(0).cast(C.MONEY)
    approved = loans.select("RECID", F.coalesce(C.to_decimal("APPROVE_AMOUNT"), zero).alias("AMOUNT")).distinct()
    live_rows = loan_ar.where(F.col("SRC_STM_CODE") == F.lit(config.SRC_LOANS))
    carried = live_rows.select("AR_CODE", F.coalesce(F.col("ORIG_AMT_FCY"), zero).alias("AMOUNT")).distinct()
    more = [
        audit.check_control_total(
            spark, lines, balances, F.coalesce(C.to_decimal("AMOUNT_CUR"), zero), F.coalesce(F.col("RCVB_AMT_LCY"), zero),
            d, stage, "AR_BAL_SUM_CUR", run_ts,
        ),
        audit.check_control_total(
            spark, approved, carried, F.col("AMOUNT"), F.col("AMOUNT"), d, stage, "LOAN_AR_SUM_APPROVE_AMT", run_ts,
        ),
        audit.check_missing_keys(spark, loans, loan_ar, "RECID", "AR_CODE", d, stage, run_ts,
                                 name="MINUS_TEST_LOANS_EXCEPT_LOAN_AR"),
    ]
    return audit.audit_report(spark, [sat, *more])


# Declared contracts of the published contract master and loan dimension: column, type, non-null.
LOAN_AR_CONTRACT = [
    ("AR_ID", "string", True), ("AR_CODE", "string", False), ("FCC_AR_CODE", "string", False),
    ("ORIG_AMT_FCY", "decimal(18,2)", False), ("CHKER_OFCR_CODE", "string", False), ("PD_CGY_CODE", "string", False),
    ("PPR_CTR_NBR", "string", False), ("CCY_CODE", "string", False), ("CST_ID", "string", False),
    ("CST_CODE", "string", False), ("DSBR_AMT_FCY", "decimal(18,2)", False), ("EXG_RATE_TO_LCL_CCY", "decimal(18,6)", False),
    ("FCC_LMT_CODE", "string", False), ("MAT_DT", "date", False), ("MAKER_OFCR_CODE", "string", False),
    ("LMT_ID", "string", False), ("LMT_CODE", "string", False), ("TERM_CODE", "string", False),
    ("LOS_CTR_NBR", "string", False), ("REFRRER_OFCR_CODE", "string", False), ("VAL_DT", "date", False),
    ("AR_PPS_GRP_CODE", "string", False), ("AR_PPS_TP_CODE", "string", False), ("EFF_DT", "date", False),
    ("FCC_VAL_DT", "date", False), ("FRST_OU_CODE", "string", False), ("PD_CODE", "string", False),
    ("SRC_STM_CODE", "string", False), ("SYS_EFF_DT", "date", False), ("SYS_EXP_DT", "date", False),
    ("SYS_UDT_DT", "timestamp", False),
]
DIM_LOAN_AR_CONTRACT = [
    ("DIM_KEY", "string", True), ("AR_ID", "string", True), ("AR_CODE", "string", False),
    ("FCC_AR_CODE", "string", False), ("PPR_CTR_NBR", "string", False), ("PD_CGY_CODE", "string", False),
    ("AR_PPS_GRP_CODE", "string", False), ("AR_PPS_TP_CODE", "string", False), ("ORIG_AMT_FCY", "decimal(18,2)", False),
    ("TERM_CODE", "string", False), ("VAL_DT", "date", False), ("EFF_DT", "date", False), ("MAT_DT", "date", False),
    ("AR_LCS_TP_CODE", "string", False), ("PROM_CODE", "string", False), ("PROM_CODE_2", "string", False),
    ("SYS_EFF_DT", "date", False), ("SYS_EXP_DT", "date", False), ("SYS_UDT_DT", "timestamp", False),
]


def contract_check(spark: SparkSession, df: DataFrame, table: str, contract: list[tuple[str, str, bool]]) -> DataFrame:
    """A table against its declared columns, types and non-null flags.

    One row per declared or present column: whether it is declared and
    present, declared and actual type, the non-null flag, the NULL count (one
    aggregate over the table; the flag in the schema is not trusted because
    Parquet reads every column as nullable) and PASS or FAIL.
    """
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    declared = {c: (t, nn) for c, t, nn in contract}
    names = [c for c, _, _ in contract] + [c for c in present if c not in declared]
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present]) if present else None
    meta_rows = []
    for c in names:
        t, nn = declared.get(c, (None, False))
        meta_rows.append((table, c, c in declared, c in present, t, present.get(c), nn))
    meta = spark.createDataFrame(meta_rows, T.StructType([
        T.StructField("TABLE_NAME", T.StringType()), T.StructField("COLUMN_NAME", T.StringType()),
        T.StructField("DECLARED", T.BooleanType()), T.StructField("PRESENT", T.BooleanType()),
        T.StructField("DECLARED_TYPE", T.StringType()), T.StructField("ACTUAL_TYPE", T.StringType()),
        T.StructField("NOT_NULL", T.BooleanType()),
    ]))
    if counts is not None:
        stack = ", ".join(f"'{c}', `{c}`" for c in present)
        nulls = counts.selectExpr(f"stack({len(present)}, {stack}) as (COLUMN_NAME, NULL_COUNT)")
        meta = meta.join(nulls, "COLUMN_NAME", "left")
    else:
        meta = meta.withColumn("NULL_COUNT", F.lit(None).cast("bigint"))
    ok = (
        F.col("DECLARED") & F.col("PRESENT") & (F.col("DECLARED_TYPE") == F.col("ACTUAL_TYPE"))
        & (~F.col("NOT_NULL") | (F.coalesce(F.col("NULL_COUNT"), F.lit(0)) == 0))
    )
    return meta.select(
        "TABLE_NAME", "COLUMN_NAME", "DECLARED", "PRESENT", "DECLARED_TYPE", "ACTUAL_TYPE", "NOT_NULL",
        F.col("NULL_COUNT").cast("bigint").alias("NULL_COUNT"),
        F.when(ok, F.lit(audit.PASS)).otherwise(F.lit(audit.FAIL)).alias("STATUS"),
    )


# --- the daily refresh -----------------------------------------------------------------------

SILVER_TABLES = ("ar_bal", "ar_rate_hist", "ar_dlq_smy", "ou", "exg_rate", "ast_ar_int_smy", "loan_ar", "loan_ar_prfl")


def store_table(df: DataFrame, spark: SparkSession, root: str, name: str, as_of: _dt.date) -> DataFrame:
    """Overwrite the table's partition for the business date and read the stored rows back."""
    path = f"{root.rstrip('/')}/{name}"
    storage.overwrite_date(df, path, as_of)
    return storage.read_date(spark, path, as_of, like=df)


def save_report(
    report: DataFrame, spark: SparkSession, warehouse_root: str, name: str, as_of: _dt.date, gate: bool = True
) -> DataFrame:
    """Store any audit report as table ``name`` for its date; with ``gate``, then fail on FAIL rows."""
    saved = store_table(report, spark, warehouse_root, name, as_of)
    if gate:
        audit.audit_gate(saved, f"{name} {as_of}")
    return saved


def audit_stored(
    spark: SparkSession, bronze_root: str, warehouse_root: str, as_of: _dt.date = AS_OF,
    run_ts: _dt.datetime = RUN_TS, gate: bool = True,
) -> DataFrame:
    """The audit suite over the silver and gold tables as stored for ``as_of``, saved as
    ``recon_summary`` before the gate. A table that was not stored makes its checks fail."""

    def stored(name: str) -> DataFrame | None:
        path = f"{warehouse_root.rstrip('/')}/{name}"
        there = path_exists(spark, f"{path}/ETL_DATE={as_of.isoformat()}")
        return storage.read_date(spark, path, as_of) if there else None

    bronze = [load_current(spark, bronze_root, t, as_of) for t in ("ld_loans", "contract_master", "cif_customers")]
    tables = [stored(t) for t in ("loan_ar", "loan_ar_prfl", "intf_loan_ar", "dim_loan_ar")]
    report = audit_suite(spark, *bronze, *tables, as_of, run_ts)
    return save_report(report, spark, warehouse_root, "recon_summary", as_of, gate)


def refresh_all(
    spark: SparkSession,
    bronze_root: str,
    warehouse_root: str,
    as_of: _dt.date = AS_OF,
    run_ts: _dt.datetime = RUN_TS,
    gate: bool = False,
) -> DataFrame:
    """Derive the eight silver tables from bronze, then the interface export and the loan
    dimension from the stored silver tables, store each for the business date, run the audit
    suite and store its report. Returns the stored report. With ``gate``, the run fails after
    storing it when any check failed.

    Each table is written once and read back, so downstream tables start from
    stored files (short lineage, and lost executors only recompute from the
    last stored table). Tables that don't need each other are written at the same time.
    When one fails, the others are stored, and the run ends without an audit.
    """
    from loanmart.jobs import Layer

    lay = Layer(spark, bronze_root, as_of, run_ts)
    tables = {name: ((), lambda name=name: getattr(lay, name)) for name in SILVER_TABLES}
    tables["intf_loan_ar"] = (
        ("loan_ar", "ar_bal", "loan_ar_prfl", "ar_rate_hist", "ar_dlq_smy", "ast_ar_int_smy"),
        lambda loan, balances, profiles, rates, overdue, ast: interface.intf_loan_ar(
            loan, balances, profiles, rates, satellites.days_past_due(overdue, as_of), satellites.interest_totals(ast), as_of, run_ts),
    )
    tables["dim_loan_ar"] = (("loan_ar", "loan_ar_prfl"), lambda loan, profiles: contracts.dim_loan_ar(loan, profiles, as_of, run_ts))
    storage.store_together(spark, tables, lambda df, name: store_table(df, spark, warehouse_root, name, as_of))
    return audit_stored(spark, bronze_root, warehouse_root, as_of, run_ts, gate)
