"""The 49-column interface export of contracts for downstream reporting.

``intf_loan_ar`` starts from the contract master and attaches balances,
profile, rates, delinquency, days overdue and interest totals. Several of its
lookups match on *id or code*; Spark would run an ``OR`` join condition as a
nested-loop join, so each such lookup is resolved once per distinct
(AR_ID, AR_CODE) pair of the contracts (a small "bridge" made of two
equi-joins) and the bridge is joined back with a NULL-safe equi-join.

``intf_from_balances`` is the variant driven by balance lines that keeps only
lines with a contract, a profile and a rate (inner joins on the id).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanmart import config
from loanmart.functions import columns as C
from loanmart.operators.relational import growing, join_bridge, left_lookup, or_bridge
from loanmart.plans import satellites

AS_OF = config.DEFAULT_AS_OF
RUN_TS = config.DEFAULT_RUN_TS

KEYS = ["AR_ID", "AR_CODE"]


def _bridge(contracts: DataFrame, sat: DataFrame, right_id: str, right_code: str, prefix: str) -> DataFrame:
    return or_bridge(contracts, sat, [("AR_ID", right_id), ("AR_CODE", right_code)], prefix)


def _project(df: DataFrame, as_of: _dt.date, run_ts: _dt.datetime, *more: str) -> DataFrame:
    """Map the joined row (b_ contract, a_ balance, c_ profile, d_ rate, e1_ days, k_ interest)
    to the interface columns, and keep the columns ``more``."""
    zero_s = F.lit("0")
    null_s = C.typed_null("string")
    day = C.date_lit(as_of)

    def z(c: str) -> Column:
        return F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint"))

    return df.select(
        day.alias("CDR_DT"),
        F.col("b_AR_CODE").alias("AR_CODE"),
        F.col("b_EFF_DT").alias("EFF_DT"),
        F.coalesce(F.col("a_PD_CGY_CODE"), F.col("b_PD_CODE")).alias("PD_CGY_CODE"),
        F.col("b_PPR_CTR_NBR").alias("PPR_CTR_NBR"),
        F.coalesce(F.col("c_OU_CODE"), F.col("a_OU_CODE")).alias("OU_CODE"),
        F.col("a_SUB_PD_CODE").alias("SUB_PD_CODE"),
        F.coalesce(F.col("a_CST_CODE"), F.col("b_CST_CODE")).alias("CST_CODE"),
        F.col("c_AR_LCS_TP_CODE").alias("AR_LCS_TP_CODE"),
        F.coalesce(F.col("a_MUD_CODE"), F.col("b_AR_PPS_TP_CODE")).alias("MUD_CODE"),
        F.col("c_FNC_ST_CODE").alias("FNC_ST_CODE"),
        F.col("b_CCY_CODE").alias("CCY_CODE"),
        F.col("b_MAT_DT").alias("MAT_DT"),
        F.coalesce(F.col("b_FCC_VAL_DT"), F.col("b_EFF_DT")).alias("VAL_DT"),
        F.col("a_AR_TERM_TP_CODE").alias("AR_TERM_TP_CODE"),
        F.col("b_LMT_CODE").alias("LMT_CODE"),
        F.col("c_INT_LQD_AR_CODE").alias("INT_LQD_AR_CODE"),
        F.col("b_FCC_AR_CODE").alias("FCC_AR_CODE"),
        F.col("d_PNY_RATE").alias("PNY_RATE"),
        F.col("d_ODUE_INT_RATE").alias("ODUE_INT_RATE"),
        F.col("d_MRGN_RATE").alias("MRGN_RATE"),
        F.coalesce(F.col("a_CDR_DT"), day).alias("TXN_DT"),
        F.coalesce(F.col("k_TOT_ACR_INT_AMT_FCY"), F.lit(0).cast(T.DecimalType(28, 2))).cast(T.DecimalType(28, 2)).alias("ODUE_IN_AMT"),
        F.col("b_PD_CODE").alias("PD_CODE"),
        F.col("c_DSBR_PRPSL_OFCR").alias("DSBR_PRPSL_OFCR"),
        F.col("c_DSBR_PRPSL_MGR").alias("DSBR_PRPSL_MGR"),
        F.col("c_MGT_OFCR").alias("MGT_OFCR"),
        F.col("c_MGT_MGR").alias("MGT_MGR"),
        F.col("c_APRV_AHR").alias("APRV_AHR"),
        F.col("c_DBT_WVR_F").alias("DBT_WVR_F"),
        F.col("c_NBR_OF_DBT_RSTC").alias("NBR_OF_DBT_RSTC"),
        F.col("b_AR_PPS_TP_CODE").alias("AR_PPS_BY_PD"),
        z("e1_DYS_IN_PNP_ARS").alias("DYS_IN_PNP_ARS"),
        z("e1_DYS_IN_INT_ARS").alias("DYS_IN_INT_ARS"),
        z("e1_SONGAY_QHAN_CAONHAT").alias("SONGAY_QHAN_CAONHAT"),
        z("e1_SNQH_CHUYENDOI").alias("SNQH_CHUYENDOI"),
        zero_s.alias("APPROVE_AMOUNT"),
        null_s.alias("DRAWDOWN_ACCOUNT"),
        null_s.alias("INT_KEY"),
        null_s.alias("INT_SPRD"),
        zero_s.alias("AMOUNT_CUR"),
        null_s.alias("INT_TP"),
        null_s.alias("INT_BSS"),
        null_s.alias("INT_FIX"),
        null_s.alias("RATE"),
        zero_s.alias("ODUE_PR_AMT"),
        zero_s.alias("ODUE_PE_AMT"),
        zero_s.alias("ODUE_PS_AMT"),
        C.ts_lit(run_ts).alias("SYS_UDT_DT"),
        *more,
    )


def _prefixed(df: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])


BAL_COLS = ["AR_ID", "AR_CODE", "PD_CGY_CODE", "OU_CODE", "SUB_PD_CODE", "CST_CODE", "MUD_CODE", "AR_TERM_TP_CODE", "CDR_DT"]
PRFL_COLS = [
    "AR_ID", "OU_CODE", "AR_LCS_TP_CODE", "FNC_ST_CODE", "INT_LQD_AR_CODE", "DSBR_PRPSL_OFCR", "DSBR_PRPSL_MGR",
    "MGT_OFCR", "MGT_MGR", "APRV_AHR", "DBT_WVR_F", "NBR_OF_DBT_RSTC",
]
RATE_COLS = ["AR_ID", "AR_CODE", "PNY_RATE", "ODUE_INT_RATE", "MRGN_RATE"]
DPD_COLS = ["ORIG_AR_ID", "DYS_IN_PNP_ARS", "DYS_IN_INT_ARS", "SONGAY_QHAN_CAONHAT", "SNQH_CHUYENDOI"]
INT_COLS = ["ORIG_AR_ID", "TOT_ACR_INT_AMT_FCY"]
CONTRACT_COLS = [
    "AR_ID", "AR_CODE", "EFF_DT", "PD_CODE", "PPR_CTR_NBR", "CST_CODE", "AR_PPS_TP_CODE", "CCY_CODE", "MAT_DT",
    "FCC_VAL_DT", "LMT_CODE", "FCC_AR_CODE",
]


def intf_loan_ar(
    contracts: DataFrame,
    balances: DataFrame,
    profiles: DataFrame,
    rates: DataFrame,
    days: DataFrame,
    interest: DataFrame,
    as_of: _dt.date = AS_OF,
    run_ts: _dt.datetime = RUN_TS,
) -> DataFrame:
    """Interface export: every contract row with its days overdue, interest totals, rates, balance
    lines and profiles (left joins). Rows of a lookup that agree in all columns used here count
    once, so many versions of a contract don't multiply each other.

    ``days`` and ``interest`` are the per-parent-loan aggregates
    (``days_past_due`` and ``interest_totals``). Delinquency rows, branches and
    exchange rates would add no column, only repeat rows, and are left out. The
    joins that can repeat a contract come last, so the others shuffle fewer rows.
    """
    b = contracts.select(*KEYS, *[F.col(c).alias("b_" + c) for c in CONTRACT_COLS])
    bal = _bridge(b, balances.select(*BAL_COLS).distinct(), "AR_ID", "AR_CODE", "a_")
    rate = _bridge(b, rates.select(*RATE_COLS).distinct(), "AR_ID", "AR_CODE", "d_")
    dpd = _bridge(b, days.select(*DPD_COLS, F.col("ORIG_AR_ID").alias("ORIG_AR_ID2")), "ORIG_AR_ID", "ORIG_AR_ID2", "e1_")
    intr = _bridge(b, interest.select(*INT_COLS, F.col("ORIG_AR_ID").alias("ORIG_AR_ID2")), "ORIG_AR_ID", "ORIG_AR_ID2", "k_")

    df = b
    for bridge, prefix in ((dpd, "e1_"), (intr, "k_"), (rate, "d_"), (bal, "a_")):
        df = join_bridge(df, bridge, KEYS, prefix)
    c = _prefixed(profiles, "c_", PRFL_COLS).distinct()
    return _project(df.join(growing(c), df["AR_ID"] == c["c_AR_ID"], "left"), as_of, run_ts)


def intf_from_balances(
    contracts: DataFrame,
    balances: DataFrame,
    profiles: DataFrame,
    rates: DataFrame,
    days: DataFrame,
    interest: DataFrame,
    as_of: _dt.date = AS_OF,
    run_ts: _dt.datetime = RUN_TS,
) -> DataFrame:
    """Interface export driven by balance lines: a line is kept only when a contract, a
    profile and a rate row share its AR_ID; days overdue and interest are optional. Contract,
    profile and rate rows that agree in all columns used count once. Same columns as
    ``intf_loan_ar``."""
    df = _prefixed(balances, "a_", BAL_COLS)
    for table, prefix, cols, key, how in (
        (days, "e1_", DPD_COLS, "ORIG_AR_ID", "left"), (interest, "k_", INT_COLS, "ORIG_AR_ID", "left"),
        (rates, "d_", RATE_COLS, "AR_ID", "inner"), (contracts, "b_", CONTRACT_COLS, "AR_ID", "inner"),
        (profiles, "c_", PRFL_COLS, "AR_ID", "inner"),
    ):
        found = _prefixed(table, prefix, cols).distinct()
        df = df.join(growing(found), df["a_AR_ID"] == found[prefix + key], how)
    return _project(df, as_of, run_ts)


def _counted(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").cast("decimal(38,0)").alias(name))


def _counted_bridge(b: DataFrame, lookup: DataFrame, columns: list[str], prefix: str) -> DataFrame:
    """The distinct values of ``columns`` that each contract key matches by id or code, and how many rows hold them."""
    matches = _bridge(b, _counted(lookup, [*KEYS, *columns], "N"), *KEYS, prefix)
    return matches.groupBy(*[prefix + c for c in ("K_AR_ID", "K_AR_CODE", *columns)]).agg(F.sum(prefix + "N").alias(prefix + "N"))


def intf_with_repeats(
    contracts: DataFrame, balances: DataFrame, profiles: DataFrame, rates: DataFrame, overdue: DataFrame, interest: DataFrame,
    exchange_rates: DataFrame, branches: DataFrame, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS,
) -> DataFrame:
    """Interface export with the number of rows (N_ROWS) that each line stands for when every match of every lookup counts.

    A plain join by id or code repeats a contract once per matching balance, profile, rate and delinquency row, exchange
    rate and branch. Here equal matches are counted first and only their number is carried on, so N_ROWS adds up to the
    rows of that join, while its repeats are never made. ``overdue`` is the delinquency table.
    """
    b = _counted(contracts.select(*KEYS, *[F.col(c).alias("b_" + c) for c in CONTRACT_COLS]), [*KEYS, *["b_" + c for c in CONTRACT_COLS]], "b_N")
    own = lambda columns: [c for c in columns if c not in KEYS]
    days = satellites.days_past_due(overdue, as_of).select(*DPD_COLS, F.col("ORIG_AR_ID").alias("ORIG_AR_ID2"))
    totals = interest.select(*INT_COLS, F.col("ORIG_AR_ID").alias("ORIG_AR_ID2"))
    df = b
    for bridge, prefix in (
        (_bridge(b, days, "ORIG_AR_ID", "ORIG_AR_ID2", "e1_"), "e1_"), (_bridge(b, totals, "ORIG_AR_ID", "ORIG_AR_ID2", "k_"), "k_"),
        (_counted_bridge(b, overdue, [], "e_"), "e_"), (_counted_bridge(b, rates, own(RATE_COLS), "d_"), "d_"),
        (_counted_bridge(b, balances, own(BAL_COLS), "a_"), "a_"),
    ):
        df = join_bridge(df, bridge, KEYS, prefix)
    df = left_lookup(df, _counted(_prefixed(profiles, "c_", PRFL_COLS), ["c_" + c for c in PRFL_COLS], "c_N"), [("AR_ID", "c_AR_ID")])
    df = left_lookup(df, _counted(_prefixed(exchange_rates, "f_", ["FRST_CCY_CODE"]), ["f_FRST_CCY_CODE"], "f_N"), [("b_CCY_CODE", "f_FRST_CCY_CODE")], spread_by=KEYS)
    df = df.withColumn("OU", F.coalesce("a_OU_CODE", "c_OU_CODE"))
    df = left_lookup(df, _counted(_prefixed(branches, "i_", ["OU_CODE"]), ["i_OU_CODE"], "i_N"), [("OU", "i_OU_CODE")], spread_by=KEYS)
    repeats = F.col("b_N")
    for prefix in ("a_", "c_", "d_", "e_", "f_", "i_"):
        repeats = (repeats * F.coalesce(F.col(prefix + "N"), F.lit(1))).cast("decimal(38,0)")
    return _project(df.withColumn("N_ROWS", repeats), as_of, run_ts, "N_ROWS")
