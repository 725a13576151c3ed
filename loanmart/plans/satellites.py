"""Silver satellites: balances, rates, delinquency, branches, exchange rates and interest.

Every builder takes the *current* bronze rows as DataFrames plus an explicit
business date (``as_of``) and run time (``run_ts``), so a rerun or a backfill
gives the same answer as the original run.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanmart import config
from loanmart.functions import columns as C
from loanmart.functions import rules
from loanmart.operators.relational import growing, keep_max, top_by

AS_OF = config.DEFAULT_AS_OF
RUN_TS = config.DEFAULT_RUN_TS


def _validity(as_of: _dt.date, run_ts: _dt.datetime) -> list:
    return [
        C.date_lit(as_of).alias("SYS_EFF_DT"),
        C.date_lit(config.OPEN_END_DATE).alias("SYS_EXP_DT"),
        C.ts_lit(run_ts).alias("SYS_UDT_DT"),
    ]


def ledger_loan_lines(ledger: DataFrame) -> DataFrame:
    """Ledger lines of the loan and past-due modules."""
    return ledger.where(F.col("APP_CODE").isin(*config.LEDGER_MODULES))


# --- balances ----------------------------------------------------------------

def ar_bal(ledger: DataFrame, run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Balance satellite: one keyed, typed row per loan or past-due ledger line."""
    return ledger_loan_lines(ledger).select(
        C.loan_key("APP_ID").alias("AR_ID"),
        C.customer_key("CUS_ID").alias("CST_ID"),
        C.to_decimal("AMOUNT_CUR").alias("RCVB_AMT_LCY"),
        C.to_decimal("AMOUNT_LCY").alias("CLS_BAL_LCY"),
        F.col("APP_CODE").alias("MUD_CODE"),
        F.col("APP_ID").alias("AR_CODE"),
        F.col("ASSET_TYPE").alias("AST_TP_CODE"),
        F.col("CATEG_CODE").alias("PD_CGY_CODE"),
        F.col("CO_CODE").alias("OU_CODE"),
        F.col("CURR").alias("CCY_CODE"),
        F.col("CUS_ID").alias("CST_CODE"),
        F.col("LOC_TERM").alias("AR_TERM_TP_CODE"),
        F.col("SBV_CODE").alias("GL_ITM_CODE"),
        F.col("SBV_CODE").alias("GL_ITM_ID"),
        F.col("SUB_PRO").alias("SUB_PD_CODE"),
        C.ledger_date("TXN_DATE").alias("CDR_DT"),
        C.ts_lit(run_ts).alias("SYS_UDT_DT"),
    )


# --- rates -------------------------------------------------------------------

def start_date() -> "F.Column":
    """A loan's start date as text: ORIG_VAL_DATE, else VALUE_DATE."""
    return F.coalesce(F.col("ORIG_VAL_DATE"), F.col("VALUE_DATE"))


def ar_rate_hist(
    loans: DataFrame, terms: DataFrame, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS
) -> DataFrame:
    """Rate satellite: each live loan row with the origination terms of its start date."""
    t = terms.select(
        F.col("CONTRACT_REF_NO").alias("_T_REF"),
        F.col("MOV_DATE").alias("_T_DATE"),
        F.col("BIEN_DO_THAY_DOI_LS_THEO_HDTD").alias("_T_MARGIN"),
    )
    l = loans.select(
        "RECID", "INT_RATE_TYPE", "INT_VALUE_DATE", "INTEREST_RATE", "INTEREST_SPREAD", "PE_RATE", "PS_RATE",
        start_date().alias("_START"),
    )
    joined = l.join(growing(t), (F.col("RECID") == F.col("_T_REF")) & (F.col("_START") == F.col("_T_DATE")), "left")
    return joined.select(
        C.loan_key("RECID").alias("AR_ID"),
        F.col("RECID").alias("AR_CODE"),
        F.col("INT_RATE_TYPE").alias("INT_RATE_VARIABLITY_TP_CODE"),
        C.compact_date("INT_VALUE_DATE").alias("INT_RATE_EFF_DT"),
        C.to_decimal("INTEREST_RATE", C.RATE).alias("EFF_RATE_PCT"),
        C.to_decimal("INTEREST_SPREAD", C.RATE).alias("SPRD_RATE_PCT"),
        C.to_decimal("PE_RATE", C.RATE).alias("PNY_RATE"),
        C.to_decimal("PS_RATE", C.RATE).alias("ODUE_INT_RATE"),
        C.to_decimal("_T_MARGIN", C.RATE).alias("MRGN_RATE"),
        *_validity(as_of, run_ts),
    )


def ar_rate_all_terms(loans: DataFrame, terms: DataFrame) -> DataFrame:
    """Simpler rate table: every live loan row with every terms row of its contract, raw text,
    and a 32-bit hash key."""
    t = terms.select(F.col("CONTRACT_REF_NO").alias("_T_REF"), F.col("BIEN_DO_THAY_DOI_LS_THEO_HDTD").alias("_T_MARGIN"))
    l = loans.select("RECID", "INT_RATE_TYPE", "INT_VALUE_DATE", "INTEREST_RATE", "INTEREST_SPREAD", "PE_RATE", "PS_RATE")
    joined = l.join(growing(t), F.col("RECID") == F.col("_T_REF"), "left")
    return joined.select(
        C.int_hash_key(config.NS_LOAN, "RECID").alias("AR_ID"),
        F.col("RECID").alias("AR_CODE"),
        F.col("INT_RATE_TYPE").alias("INT_RATE_VARIABLITY_TP_CODE"),
        F.col("INT_VALUE_DATE").alias("INT_RATE_EFF_DT"),
        F.col("INTEREST_RATE").alias("EFF_RATE_PCT"),
        F.col("INTEREST_SPREAD").alias("SPRD_RATE_PCT"),
        F.col("PE_RATE").alias("PNY_RATE"),
        F.col("PS_RATE").alias("ODUE_INT_RATE"),
        F.col("_T_MARGIN").alias("MRGN_RATE"),
    )


# --- delinquency -------------------------------------------------------------

def latest_dues(due_items: DataFrame) -> DataFrame:
    """Latest unreversed version of each past-due item and pay type.

    Per (RECID, PAY_TYPE) the highest DATE_TIME (as text) and the highest
    integer CURR_NO are taken over all rows, whatever their status; a row is
    kept when its status is NULL and it holds both maxima.
    """
    cols = list(config.table("pd_due_items").columns)
    keys = ["RECID", "PAY_TYPE"]
    maxima = due_items.groupBy(*keys).agg(
        F.max("DATE_TIME").alias("_MAX_DT"), F.max(C.to_int("CURR_NO")).alias("_MAX_CN")
    )
    rows = due_items.where(F.col("RECORD_STATUS").isNull())
    cond = (
        rows["RECID"].eqNullSafe(maxima["RECID"])
        & rows["PAY_TYPE"].eqNullSafe(maxima["PAY_TYPE"])
        & (rows["DATE_TIME"] == maxima["_MAX_DT"])
        & (C.to_int(rows["CURR_NO"]) == maxima["_MAX_CN"])
    )
    return rows.join(growing(maxima), cond, "left_semi").select(*cols)


def ar_dlq_smy(due_items: DataFrame, dues: DataFrame, run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Delinquency satellite: per 14-character past-due contract, the earliest open principal and
    interest due dates, the smallest open amounts and the largest carried-over days.

    Each open due row would pair with every header of its RECID; minima and
    maxima do not change under such repetition, so both sides are reduced
    per RECID before the join (a hot RECID is absorbed by partial
    aggregation) and the join is one-to-one.
    """
    open_items = due_items.where(rules.is_open_arrear(due_items)).select(
        "RECID",
        rules.is_principal_due().alias("_PNP"),
        rules.is_interest_due().alias("_INT"),
        C.compact_date("PAYMENT_DTE_DUE").alias("_DUE"),
        C.to_decimal("PAY_AMT_OUTS").alias("_AMT"),
    )
    per_id = open_items.groupBy("RECID").agg(
        F.min(F.when(F.col("_PNP"), F.col("_DUE"))).alias("_PNP_DT"),
        F.min(F.when(F.col("_PNP"), F.col("_AMT"))).alias("_PNP_AMT"),
        F.min(F.when(F.col("_INT"), F.col("_DUE"))).alias("_INT_DT"),
        F.min(F.when(F.col("_INT"), F.col("_AMT"))).alias("_INT_AMT"),
    )
    carried = dues.groupBy("RECID").agg(F.max(C.to_int("SNQH_CHUYENDOI")).alias("_SNQH"))
    joined = per_id.join(growing(carried), "RECID", "left").withColumn("AR_CODE", C.prefix("RECID", 14))
    per_code = joined.groupBy("AR_CODE").agg(
        F.min("_PNP_DT").alias("PNP_PAST_DUE_DT"),
        F.min("_INT_DT").alias("INT_PAST_DUE_DT"),
        F.min("_PNP_AMT").alias("PNP_ARS"),
        F.min("_INT_AMT").alias("INT_ARS"),
        F.max("_SNQH").alias("ADDITION_DYS_IN_ARS"),
    )
    return per_code.select(
        C.loan_key("AR_CODE").alias("AR_ID"),
        "AR_CODE",
        C.loan_key(C.parent_contract("AR_CODE")).alias("ORIG_AR_ID"),
        "PNP_PAST_DUE_DT",
        "INT_PAST_DUE_DT",
        F.col("PNP_ARS").cast(C.MONEY).alias("PNP_ARS"),
        F.col("INT_ARS").cast(C.MONEY).alias("INT_ARS"),
        F.col("ADDITION_DYS_IN_ARS").cast(T.IntegerType()).alias("ADDITION_DYS_IN_ARS"),
        C.ts_lit(run_ts).alias("SYS_UDT_DT"),
    )


def ar_dlq_smy_latest_versions(due_items: DataFrame, dues: DataFrame, run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Delinquency summary over the latest unreversed version of each due item only."""
    return ar_dlq_smy(latest_dues(due_items), dues, run_ts)


def days_past_due(dlq: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Days overdue per parent loan: principal, interest, the higher of the two, carried-over days.

    Days are summed over all of a loan's past-due records (not maximised),
    each sum plus one; the higher of the two treats a missing sum as 0.
    """
    day = C.date_lit(as_of)
    g = dlq.select(
        "ORIG_AR_ID",
        C.parent_contract("AR_CODE").alias("ORIG_AR_CODE"),
        F.datediff(day, F.col("PNP_PAST_DUE_DT")).alias("_P"),
        F.datediff(day, F.col("INT_PAST_DUE_DT")).alias("_I"),
        F.coalesce(F.col("ADDITION_DYS_IN_ARS"), F.lit(0)).alias("_C"),
    ).groupBy("ORIG_AR_ID", "ORIG_AR_CODE").agg(
        F.sum("_P").alias("_SP"), F.sum("_I").alias("_SI"), F.sum("_C").alias("_SC")
    )
    return g.select(
        "ORIG_AR_CODE",
        "ORIG_AR_ID",
        F.coalesce(F.col("_SP") + 1, F.lit(0)).cast("bigint").alias("DYS_IN_PNP_ARS"),
        F.coalesce(F.col("_SI") + 1, F.lit(0)).cast("bigint").alias("DYS_IN_INT_ARS"),
        (C.greatest_or_zero("_SP", "_SI") + 1).cast("bigint").alias("SONGAY_QHAN_CAONHAT"),
        F.coalesce(F.col("_SC"), F.lit(0)).cast("bigint").alias("SNQH_CHUYENDOI"),
    )


def overdue_buckets(
    dlq: DataFrame, as_of: _dt.date = AS_OF, edges: Sequence[int] = config.DEFAULT_BUCKET_EDGES
) -> DataFrame:
    """Open arrears per days-overdue bucket [E_i, E_i+1); below the first edge is one more bucket."""
    edges = sorted(int(e) for e in edges)
    days = F.datediff(C.date_lit(as_of), F.least(F.col("PNP_PAST_DUE_DT"), F.col("INT_PAST_DUE_DT")))
    lo = F.lit(None).cast("int")
    hi = F.lit(edges[0]) if edges else F.lit(None).cast("int")
    for i, e in enumerate(edges):
        nxt = F.lit(edges[i + 1]) if i + 1 < len(edges) else F.lit(None).cast("int")
        lo = F.when(F.col("_DAYS") >= e, F.lit(e)).otherwise(lo)
        hi = F.when(F.col("_DAYS") >= e, nxt).otherwise(hi)
    rows = dlq.select(days.alias("_DAYS"), "PNP_ARS", "INT_ARS").where(F.col("_DAYS").isNotNull())
    return rows.select(
        lo.cast("int").alias("BUCKET_LO"), hi.cast("int").alias("BUCKET_HI"), "PNP_ARS", "INT_ARS"
    ).groupBy("BUCKET_LO", "BUCKET_HI").agg(
        F.count(F.lit(1)).alias("N_CONTRACTS"),
        F.sum(F.coalesce(F.col("PNP_ARS"), F.lit(0).cast(C.MONEY))).cast(T.DecimalType(28, 2)).alias("PNP_ARS_TOTAL"),
        F.sum(F.coalesce(F.col("INT_ARS"), F.lit(0).cast(C.MONEY))).cast(T.DecimalType(28, 2)).alias("INT_ARS_TOTAL"),
    )


# --- branches ----------------------------------------------------------------

def ou(branches: DataFrame, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Branch satellite: one keyed row per branch row, valid from the business date."""
    return branches.select(
        C.company_key("RECID").alias("OU_ID"),
        F.col("RECID").alias("OU_CODE"),
        F.col("COMPANY_NAME").alias("OU_NM"),
        *_validity(as_of, run_ts),
    )


def ou_int_key(branches: DataFrame, run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Simpler branch table with a 32-bit hash key and timestamp validity."""
    return branches.select(
        C.int_hash_key(config.NS_COMPANY, "RECID").alias("OU_ID"),
        F.col("RECID").alias("OU_CODE"),
        F.col("COMPANY_NAME").alias("OU_NM"),
        C.ts_lit(run_ts).alias("SYS_EFF_DT"),
        C.ts_lit(config.OPEN_END_TS).alias("SYS_EXP_DT"),
        C.ts_lit(run_ts).alias("SYS_UDT_DT"),
    )


# --- exchange rates ----------------------------------------------------------

def rate_versions(fx: DataFrame, fx_his: DataFrame) -> DataFrame:
    """Every rate record to VND as (currency, version, stamp, rate): live rows get the live
    version, history rows their CURR_NO as an integer (NULL when not one)."""
    live = fx.select(
        F.col("ID").alias("FRST_CCY_CODE"),
        F.lit(config.LIVE_RATE_VERSION).cast("int").alias("VERSION_NO"),
        F.col("DATE_TIME").alias("RATE_STAMP"),
        C.first_item("MID_REVAL_RATE").alias("MID_RATE"),
    )
    his = fx_his.select(
        C.strip_version("ID").alias("FRST_CCY_CODE"),
        C.to_int("CURR_NO").alias("VERSION_NO"),
        F.col("DATE_TIME").alias("RATE_STAMP"),
        C.first_item("MID_REVAL_RATE").alias("MID_RATE"),
    )
    return live.unionByName(his)


def _rate_header(as_of: _dt.date) -> list:
    return [
        C.date_lit(as_of).alias("SNPST_DT"),
        F.lit(config.SRC_CURRENCY).alias("SRC_STM_CODE"),
        F.col("FRST_CCY_CODE"),
        F.lit(config.LOCAL_CURRENCY).alias("SCD_CCY_CODE"),
    ]


def exg_rate(fx: DataFrame, fx_his: DataFrame, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Latest mid rate to VND per currency: highest version, then latest stamp (as text), then
    highest rate; NULL versions and rates rank last and a NULL winner stays."""
    best = top_by(
        rate_versions(fx, fx_his),
        ["FRST_CCY_CODE"],
        [F.col("VERSION_NO"), F.col("RATE_STAMP"), F.col("MID_RATE")],
        ["MID_RATE"],
    )
    return best.select(*_rate_header(as_of), F.col("MID_RATE").cast(C.FX_RATE).alias("MID_RATE"), C.ts_lit(run_ts).alias("SYS_UDT_DT"))


def exg_rate_history(fx: DataFrame, fx_his: DataFrame, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Every exchange-rate version to VND, live and historical."""
    return rate_versions(fx, fx_his).select(
        *_rate_header(as_of), "VERSION_NO", "RATE_STAMP", F.col("MID_RATE").cast(C.FX_RATE).alias("MID_RATE"),
        C.ts_lit(run_ts).alias("SYS_UDT_DT"),
    )


def exg_rate_as_of(fx: DataFrame, fx_his: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Rate to VND as known at the end of the business day.

    Only records stamped before midnight after ``as_of`` count. Live
    candidates are each currency's latest-stamped counted live rows; history
    candidates are counted rows with an integer version. Per currency the
    candidates of the highest version are kept, ties included; a missing or
    junk rate reads as 1.
    """
    cutoff = C.ts_lit(_dt.datetime.combine(as_of + _dt.timedelta(days=1), _dt.time()))
    live = fx.select(
        F.col("ID").alias("FRST_CCY_CODE"),
        C.compact_stamp("DATE_TIME").alias("_STAMP"),
        "MID_REVAL_RATE",
    ).where(F.col("_STAMP") < cutoff)
    live = keep_max(live, ["FRST_CCY_CODE"], F.col("_STAMP")).select(
        "FRST_CCY_CODE", F.lit(config.LIVE_RATE_VERSION).alias("_VER"), "MID_REVAL_RATE"
    )
    his = fx_his.select(
        C.strip_version("ID").alias("FRST_CCY_CODE"),
        C.to_int("CURR_NO").alias("_VER"),
        C.compact_stamp("DATE_TIME").alias("_STAMP"),
        "MID_REVAL_RATE",
    ).where((F.col("_STAMP") < cutoff) & F.col("_VER").isNotNull()).select("FRST_CCY_CODE", "_VER", "MID_REVAL_RATE")
    kept = keep_max(live.unionByName(his), ["FRST_CCY_CODE"], F.col("_VER"))
    return kept.select(
        *_rate_header(as_of),
        F.coalesce(C.first_item("MID_REVAL_RATE"), F.lit(1).cast(C.FX_RATE)).cast(C.FX_RATE).alias("MID_RATE"),
    )


def exg_rate_live(fx: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Simpler exchange-rate table from live rows only, each whole rate field read as one number."""
    return fx.select(
        F.col("ID").alias("FRST_CCY_CODE"),
        F.lit(config.LOCAL_CURRENCY).alias("SCD_CCY_CODE"),
        C.to_decimal("MID_REVAL_RATE", T.DecimalType(18, 4)).alias("MID_RATE"),
        C.date_lit(as_of).alias("SNPST_DT"),
        F.lit(config.SRC_CURRENCY).alias("SRC_STM_CODE"),
    )


# --- interest ----------------------------------------------------------------

def repaid_interest(entries: DataFrame) -> DataFrame:
    """Interest repaid per loan or past-due reference.

    One row per distinct ``LD…``/``PD…`` reference among counted entries;
    entries that do not repay interest add 0. The aggregate is partial
    map-side, so a reference that carries a large share of all entries is
    reduced before the shuffle.
    """
    ref = F.col("OUR_REFERENCE")
    rows = entries.where(rules.counted_entry() & (ref.startswith("LD") | ref.startswith("PD")))
    zero = F.lit(0).cast(C.MONEY)
    return rows.groupBy(ref.alias("AR_CODE")).agg(
        F.sum(F.when(rules.repays_interest(), rules.entry_amount()).otherwise(zero))
        .cast(T.DecimalType(28, 2))
        .alias("TOT_INT_PAID_AMT_FCY")
    )


def repaid_by_reference(entries: DataFrame) -> DataFrame:
    """Repaid interest per reference, over repaying entries only."""
    rows = entries.where(rules.counted_entry() & rules.repays_interest())
    return rows.groupBy(F.col("OUR_REFERENCE").alias("_REF")).agg(
        F.sum(rules.entry_amount()).cast(T.DecimalType(28, 2)).alias("_PAID")
    )


def ast_ar_int_smy(ledger: DataFrame, entries: DataFrame, run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Interest satellite: per loan ledger line, accrued, due and overdue interest plus the
    interest its contract repaid through statement entries (0 without entries)."""
    paid = repaid_by_reference(entries)
    lines = ledger_loan_lines(ledger).select(
        "APP_ID", "SBV_CODE", F.abs(F.coalesce(C.to_decimal("AMOUNT_CUR"), F.lit(0).cast(C.MONEY))).cast(C.MONEY).alias("_A")
    )
    joined = lines.join(growing(paid), F.col("APP_ID") == F.col("_REF"), "left")
    acr, due, overdue = rules.ledger_interest_classes(F.col("_A"), F.col("SBV_CODE"))
    orig = C.parent_contract("APP_ID")
    return joined.select(
        C.loan_key("APP_ID").alias("AR_ID"),
        F.col("APP_ID").alias("AR_CODE"),
        C.loan_key(orig).alias("ORIG_AR_ID"),
        orig.alias("ORIG_AR_CODE"),
        acr.alias("TOT_ACR_INT_AMT_FCY"),
        F.coalesce(F.col("_PAID"), F.lit(0).cast(T.DecimalType(28, 2))).cast(T.DecimalType(28, 2)).alias("TOT_INT_PAID_AMT_FCY"),
        due.alias("TOT_INT_DUE_AMT_FCY"),
        overdue.alias("TOT_INT_ODUE_AMT_FCY"),
        C.ts_lit(run_ts).alias("SYS_UDT_DT"),
    )


def interest_totals(ast: DataFrame) -> DataFrame:
    """Accrued, repaid, due and overdue interest per parent loan (NULL ids form one group)."""
    return ast.groupBy("ORIG_AR_CODE", "ORIG_AR_ID").agg(
        F.sum("TOT_ACR_INT_AMT_FCY").cast(T.DecimalType(28, 2)).alias("TOT_ACR_INT_AMT_FCY"),
        F.sum("TOT_INT_PAID_AMT_FCY").cast(T.DecimalType(38, 2)).alias("TOT_INT_PAID_AMT_FCY"),
        F.sum("TOT_INT_DUE_AMT_FCY").cast(T.DecimalType(28, 2)).alias("TOT_INT_DUE_AMT_FCY"),
        F.sum("TOT_INT_ODUE_AMT_FCY").cast(T.DecimalType(28, 2)).alias("TOT_INT_ODUE_AMT_FCY"),
    ).select("ORIG_AR_CODE", "ORIG_AR_ID", "TOT_ACR_INT_AMT_FCY", "TOT_INT_PAID_AMT_FCY", "TOT_INT_DUE_AMT_FCY", "TOT_INT_ODUE_AMT_FCY")
