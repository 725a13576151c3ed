"""Contract entities: the contract master, the contract profile and the loan dimension.

Both entities stack three branches: live loans, history versions of loans that
are no longer live, and past-due contracts that are not live loans. The live
and history branches share every lookup, so they are stacked first and
enriched once (one join per lookup instead of one per branch); the columns on
which the branches differ are set before stacking.

Lookups are left joins, and lookups with repeated keys multiply rows exactly
as the source data says: a contract with several front-office versions or
several terms rows on its start date appears once per combination. Duplicate
checks (``duplicate_ar_ids``) report such contracts.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart import config
from loanmart.functions import columns as C
from loanmart.functions import rules
from loanmart.operators.ordered import with_previous
from loanmart.operators.relational import growing, keep_max, left_join_many, left_lookup, or_left_join, top_by
from loanmart.sources import storage
from loanmart.sources.bronze import load_current

AS_OF = config.DEFAULT_AS_OF
RUN_TS = config.DEFAULT_RUN_TS

LIVE, HISTORY = "L", "H"


@dataclass
class ContractInputs:
    """Current bronze rows the contract builders read. Optional lookups may be empty."""

    loans: DataFrame
    loans_his: DataFrame
    master: DataFrame
    terms: DataFrame
    customers: DataFrame
    due_items: DataFrame
    dues: DataFrame
    disbursements: DataFrame
    facilities: DataFrame
    products: DataFrame
    channel_attrs: DataFrame
    contract_attrs: DataFrame
    promotions: DataFrame
    savings: DataFrame
    restructurings: DataFrame
    movements: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF) -> "ContractInputs":
        def cur(name: str, required: bool = True) -> DataFrame:
            return load_current(spark, bronze_root, name, as_of, required=required)

        return cls(
            loans=cur("ld_loans"),
            loans_his=cur("ld_loans_his"),
            master=cur("contract_master"),
            terms=cur("los_terms"),
            customers=cur("cif_customers"),
            due_items=cur("pd_due_items"),
            dues=cur("pd_dues"),
            disbursements=cur("loan_disbursement", required=False),
            facilities=cur("los_facility", required=False),
            products=cur("los_product", required=False),
            channel_attrs=cur("col_udf_value", required=False),
            contract_attrs=cur("contract_udf_map", required=False),
            promotions=cur("contract_udfield_hist", required=False),
            savings=cur("saving_multi", required=False),
            restructurings=cur("rt_contract_udfield_hist", required=False),
            movements=cur("saoke_mvmt", required=False),
        )


# --- small reusable pieces ----------------------------------------------------

def first_branch(loans: DataFrame) -> DataFrame:
    """Branch of each live contract's earliest value-dated row (NULL date first; ties by the
    smallest branch code, NULL last). An aggregate, so a contract with many rows is reduced
    map-side rather than sorted in one task."""
    best = top_by(
        loans,
        ["RECID"],
        [F.col("VALUE_DATE"), F.col("CO_CODE").isNull(), F.col("CO_CODE")],
        ["CO_CODE"],
        descending=False,
    )
    return best.select(F.col("RECID").alias("AR_CODE"), F.col("CO_CODE").alias("FRST_OU_CODE"))


def live_codes(loans: DataFrame) -> DataFrame:
    return loans.select(F.col("RECID").alias("_LIVE_CODE")).distinct()


def history_only(loans_his: DataFrame, loans: DataFrame) -> DataFrame:
    """History rows whose contract (RECID before ';') is not a live loan; all versions kept."""
    his = loans_his.withColumn("_CODE", C.strip_version("RECID"))
    live = live_codes(loans)
    return his.join(growing(live), his["_CODE"] == live["_LIVE_CODE"], "left_anti")


def history_only_contracts(loans_his: DataFrame, loans: DataFrame) -> DataFrame:
    return history_only(loans_his, loans).select(
        "RECID", F.col("_CODE").alias("AR_CODE"), "CURR_NO", "RECORD_STATUS", "STATUS"
    )


def past_due_only(dues: DataFrame, loans: DataFrame) -> DataFrame:
    """Past-due headers whose 14-character prefix is not a live loan id."""
    d = dues.withColumn("_P14", C.prefix("RECID", 14))
    live = live_codes(loans)
    return d.join(growing(live), d["_P14"] == live["_LIVE_CODE"], "left_anti")


def closed_contracts(loans_his: DataFrame, loans: DataFrame) -> DataFrame:
    """Latest version of each contract that exists only in history, unless that version is reversed."""
    his = loans_his.withColumn("AR_CODE", C.strip_version("RECID")).withColumn("VERSION_NO", C.to_int("CURR_NO"))
    latest = keep_max(his.where(F.col("VERSION_NO").isNotNull()), ["AR_CODE"], F.col("VERSION_NO"))
    latest = latest.where(F.col("RECORD_STATUS").isNull() | (F.col("RECORD_STATUS") != F.lit(config.REVERSED)))
    live = live_codes(loans)
    return latest.join(growing(live), latest["AR_CODE"] == live["_LIVE_CODE"], "left_anti").select(
        "AR_CODE", F.col("VERSION_NO").cast("int"), "RECID", "RECORD_STATUS", "STATUS", "CUSTOMER_ID", "CO_CODE",
        "CURRENCY", "AMOUNT", "FIN_MAT_DATE",
    )


def latest_contract_master(master: DataFrame) -> DataFrame:
    """Highest version of each front-office contract, versions compared as numbers."""
    m = master.where(F.col("CONTRACT_REF_NO").isNotNull()).withColumn("_VER", C.to_int("VERSION_NO"))
    kept = keep_max(m, ["CONTRACT_REF_NO"], F.col("_VER"), value_name="_V2")
    return kept.select("CONTRACT_REF_NO", F.col("_VER").cast("int").alias("VERSION_NO"), "BOOKING_DATE").distinct()


def rate_change_counts(loans_his: DataFrame) -> DataFrame:
    """Versions and interest-rate changes per contract across its history versions.

    A change is a version whose rate (decimal(10,4), NULL when junk) differs
    NULL-safely from the previous version's, versions ordered by CURR_NO then
    RECID. Identical rows are first collapsed with their count (a copy follows
    its twin, so it never adds a change); the previous version is then found by
    ``with_previous``, which spreads a contract with very many versions over
    several tasks instead of sorting it in one.
    """
    his = loans_his.select(
        C.strip_version("RECID").alias("AR_CODE"),
        "RECID",
        C.to_int("CURR_NO").alias("_VER"),
        C.to_decimal("INTEREST_RATE", C.RATE).alias("_RATE"),
    ).where(F.col("_VER").isNotNull())
    distinct = his.groupBy("AR_CODE", "_VER", "RECID", "_RATE").agg(F.count(F.lit(1)).alias("_N"))
    ordered = with_previous(distinct, ["AR_CODE"], ["_VER", "RECID"], "_RATE")
    changed = F.col("_HAS_PREV") & ~F.col("_RATE").eqNullSafe(F.col("_PREV"))
    return ordered.groupBy("AR_CODE").agg(
        F.sum("_N").cast("bigint").alias("N_VERSIONS"), F.sum(changed.cast("int")).cast("bigint").alias("N_RATE_CHANGES")
    )


# --- contract master (loan_ar) -------------------------------------------------

def contract_base(inp: ContractInputs) -> DataFrame:
    """Live rows and history-only rows stacked, with branch-specific columns already set.

    ``_ROW`` numbers the rows. The numbers hold only in a stored copy of the table: each computation gives others.
    """
    null_s = C.typed_null("string")
    live = inp.loans.select(
        F.lit(LIVE).alias("_BR"),
        F.col("RECID").alias("_CODE"),
        F.col("RECID").alias("_SRC_ID"),
        "ACC_FCC", "APPROVE_AMOUNT", "AUTHORISER", "CATEGORY", "CRA_LD", "CURRENCY", "CUSTOMER_ID",
        "DRAWDOWN_NET_AMT", "EXCG_RATE", "FCC_LIMIT", "FIN_MAT_DATE", "INPUTTER", "LIMIT_REFERENCE",
        "LOC_TERM", "LOS_FAC_CODE", "MB_RM_BANCHEO", "ORIG_VAL_DATE", "USE_OF_LOAN_CHA", "USE_OF_LOAN",
        "VALUE_DATE", "CO_CODE", "PRODUCTGR_CODE", "INT_LIQ_ACCT", "PRIN_LIQ_ACCT", "STATUS",
    )
    his = history_only(inp.loans_his, inp.loans).select(
        F.lit(HISTORY).alias("_BR"),
        F.col("_CODE"),
        F.col("RECID").alias("_SRC_ID"),
        "ACC_FCC", "APPROVE_AMOUNT", null_s.alias("AUTHORISER"), "CATEGORY", "CRA_LD", "CURRENCY", "CUSTOMER_ID",
        "DRAWDOWN_NET_AMT", "EXCG_RATE", null_s.alias("FCC_LIMIT"), "FIN_MAT_DATE", null_s.alias("INPUTTER"),
        null_s.alias("LIMIT_REFERENCE"), "LOC_TERM", null_s.alias("LOS_FAC_CODE"), null_s.alias("MB_RM_BANCHEO"),
        "ORIG_VAL_DATE", "USE_OF_LOAN_CHA", "USE_OF_LOAN", "VALUE_DATE", "CO_CODE", null_s.alias("PRODUCTGR_CODE"),
        "INT_LIQ_ACCT", "PRIN_LIQ_ACCT", F.col("RECORD_STATUS").alias("STATUS"),
    )
    stacked = live.unionByName(his).withColumn("_START", F.coalesce(F.col("ORIG_VAL_DATE"), F.col("VALUE_DATE")))
    return stacked.withColumn("_ROW", F.monotonically_increasing_id())


def _terms_lookup(terms: DataFrame, cols: list[str]) -> DataFrame:
    return terms.select(
        F.col("CONTRACT_REF_NO").alias("_TD_REF"), F.col("MOV_DATE").alias("_TD_DATE"),
        *[F.col(c).alias("TD_" + c) for c in cols],
    )


def _join_terms(df: DataFrame, terms: DataFrame, cols: list[str]) -> DataFrame:
    td = _terms_lookup(terms, cols)
    return left_lookup(df, td, [("_CODE", "_TD_REF"), ("_START", "_TD_DATE")], spread_by=["_SRC_ID"]).drop("_TD_REF", "_TD_DATE")


def _join_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    cst = customers.select(F.col("RECID").alias("_CST_REF"), F.col("KHOI").alias("_SEGMENT"))
    return left_lookup(df, cst, [("CUSTOMER_ID", "_CST_REF")], spread_by=["_SRC_ID"]).drop("_CST_REF")


def _product_lookup(inp: ContractInputs) -> DataFrame:
    """Disbursement → facility → product, pre-joined on the lookup side (left joins are
    associative here because each condition only refers to the previous lookup)."""
    d = inp.disbursements.where(
        (F.col("AMND_STATE") == F.lit("F")) & F.col("STATUS").isin("A", "U")
    ).select(
        F.col("EXT_REF_NO_1").alias("_DS_REF"), F.col("BOOKING_DATE").alias("_DS_DATE"), F.col("FACILITY_ID").alias("_FAC")
    )
    fac = inp.facilities.select(F.col("ID").alias("_FAC_ID"), F.col("PRODUCT_ID").alias("_PRD"))
    prd = inp.products.select(F.col("ID").alias("_PRD_ID"), F.col("PRODUCT_CODE").alias("_PRODUCT_CODE"))
    chain = d.join(growing(fac), d["_FAC"] == fac["_FAC_ID"], "left").join(prd, F.col("_PRD") == prd["_PRD_ID"], "left")
    return chain.select("_DS_REF", "_DS_DATE", "_PRODUCT_CODE")


def loan_ar(
    inp: ContractInputs, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS,
    base: DataFrame | None = None, past_due: DataFrame | None = None,
) -> DataFrame:
    """Contract master: live loans, history-only versions and past-due contracts, 31 columns.

    ``base`` (``contract_base``) and ``past_due`` (``past_due_rows``) may be
    passed in when they are shared with the profile builder; ``base`` must be a
    stored table.

    Each lookup shuffles the contracts by another key. Only row numbers and keys
    take part in that; the other columns are joined once, at the end.
    """
    base = storage.stage(contract_base(inp), inp.loans.sparkSession, "contract_base") if base is None else base
    keys = base.select("_ROW", "_BR", "_CODE", "_SRC_ID", "_START", "CUSTOMER_ID", "ACC_FCC")
    frst = first_branch(inp.loans).select(F.col("AR_CODE").alias("_FB_CODE"), F.col("FRST_OU_CODE").alias("_FIRST_BRANCH"))
    found = keys.join(growing(frst), (keys["_BR"] == F.lit(LIVE)) & (keys["_CODE"] == frst["_FB_CODE"]), "left").drop("_FB_CODE")
    found = _join_customers(found, inp.customers)
    found = _join_terms(found, inp.terms, ["MDVAY_SP", "SAN_PHAM_CHO_VAY_KHCN", "SAN_PHAM_CHO_VAY_KHDN"])
    prod = _product_lookup(inp)
    found = left_lookup(found, prod, [("_CODE", "_DS_REF"), ("_START", "_DS_DATE")], spread_by=["_SRC_ID"])
    master = inp.master.select(F.col("CONTRACT_REF_NO").alias("_M_REF"), F.col("BOOKING_DATE").alias("_M_BOOKED"))
    found = left_lookup(found, master, [("ACC_FCC", "_M_REF")], spread_by=["_SRC_ID"])
    enriched = base.join(growing(found.drop(*keys.columns[1:])), "_ROW")

    fallback = F.when(F.col("_BR") == F.lit(LIVE), F.coalesce(F.col("_PRODUCT_CODE"), F.col("PRODUCTGR_CODE"))).otherwise(
        F.col("_PRODUCT_CODE")
    )
    pd_code = rules.product_code(
        F.col("ACC_FCC"), F.col("_SEGMENT"), F.col("TD_SAN_PHAM_CHO_VAY_KHCN"), F.col("TD_SAN_PHAM_CHO_VAY_KHDN"), fallback
    )
    is_live = F.col("_BR") == F.lit(LIVE)
    stacked = enriched.select(
        C.loan_key("_CODE").alias("AR_ID"),
        F.col("_CODE").alias("AR_CODE"),
        F.col("ACC_FCC").alias("FCC_AR_CODE"),
        C.to_decimal("APPROVE_AMOUNT").alias("ORIG_AMT_FCY"),
        F.col("AUTHORISER").alias("CHKER_OFCR_CODE"),
        F.col("CATEGORY").alias("PD_CGY_CODE"),
        F.col("CRA_LD").alias("PPR_CTR_NBR"),
        F.col("CURRENCY").alias("CCY_CODE"),
        C.customer_key("CUSTOMER_ID").alias("CST_ID"),
        F.col("CUSTOMER_ID").alias("CST_CODE"),
        C.to_decimal("DRAWDOWN_NET_AMT").alias("DSBR_AMT_FCY"),
        C.to_decimal("EXCG_RATE", C.FX_RATE).alias("EXG_RATE_TO_LCL_CCY"),
        F.col("FCC_LIMIT").alias("FCC_LMT_CODE"),
        C.compact_date("FIN_MAT_DATE").alias("MAT_DT"),
        F.col("INPUTTER").alias("MAKER_OFCR_CODE"),
        F.when(is_live, C.limit_key("LIMIT_REFERENCE")).alias("LMT_ID"),
        F.col("LIMIT_REFERENCE").alias("LMT_CODE"),
        F.col("LOC_TERM").alias("TERM_CODE"),
        F.col("LOS_FAC_CODE").alias("LOS_CTR_NBR"),
        F.col("MB_RM_BANCHEO").alias("REFRRER_OFCR_CODE"),
        C.compact_date("ORIG_VAL_DATE").alias("VAL_DT"),
        F.col("USE_OF_LOAN_CHA").alias("AR_PPS_GRP_CODE"),
        F.coalesce(F.col("TD_MDVAY_SP"), F.col("USE_OF_LOAN")).alias("AR_PPS_TP_CODE"),
        C.compact_date("VALUE_DATE").alias("EFF_DT"),
        C.compact_date("_M_BOOKED").alias("FCC_VAL_DT"),
        F.when(is_live, F.col("_FIRST_BRANCH")).otherwise(F.col("CO_CODE")).alias("FRST_OU_CODE"),
        pd_code.alias("PD_CODE"),
        F.when(is_live, F.lit(config.SRC_LOANS)).otherwise(F.lit(config.SRC_LOANS_HIS)).alias("SRC_STM_CODE"),
    )
    return stacked.unionByName(_past_due_contracts(inp, past_due)).select(
        *stacked.columns,
        C.date_lit(as_of).alias("SYS_EFF_DT"),
        C.date_lit(config.OPEN_END_DATE).alias("SYS_EXP_DT"),
        C.ts_lit(run_ts).alias("SYS_UDT_DT"),
    )


def past_due_rows(inp: ContractInputs) -> DataFrame:
    """Past-due headers not live, each paired with every due item of the same RECID."""
    d = past_due_only(inp.dues, inp.loans)
    items = inp.due_items.select(
        F.col("RECID").alias("_I_RECID"),
        F.col("ACC_FCC").alias("I_ACC_FCC"),
        F.col("APPROVE_AMOUNT").alias("I_APPROVE_AMOUNT"),
        F.col("CATEGORY").alias("I_CATEGORY"),
        F.col("FINAL_DUE_DATE").alias("I_FINAL_DUE_DATE"),
        F.col("CO_CODE").alias("I_CO_CODE"),
    )
    return left_join_many(d, items, "RECID", "_I_RECID")


def _past_due_contracts(inp: ContractInputs, past_due: DataFrame | None = None) -> DataFrame:
    null_s = C.typed_null("string")
    rows = past_due_rows(inp) if past_due is None else past_due
    return rows.select(
        C.loan_key("_P14").alias("AR_ID"),
        F.col("RECID").alias("AR_CODE"),
        F.col("I_ACC_FCC").alias("FCC_AR_CODE"),
        C.to_decimal("I_APPROVE_AMOUNT").alias("ORIG_AMT_FCY"),
        F.col("AUTHORISER").alias("CHKER_OFCR_CODE"),
        F.col("I_CATEGORY").alias("PD_CGY_CODE"),
        F.col("CRA_LD").alias("PPR_CTR_NBR"),
        null_s.alias("CCY_CODE"),
        C.customer_key("CUSTOMER").alias("CST_ID"),
        F.col("CUSTOMER").alias("CST_CODE"),
        C.typed_null(C.MONEY).alias("DSBR_AMT_FCY"),
        C.typed_null(C.FX_RATE).alias("EXG_RATE_TO_LCL_CCY"),
        null_s.alias("FCC_LMT_CODE"),
        C.compact_date("I_FINAL_DUE_DATE").alias("MAT_DT"),
        F.col("INPUTTER").alias("MAKER_OFCR_CODE"),
        C.limit_key("LIMIT_REFERENCE").alias("LMT_ID"),
        F.col("LIMIT_REFERENCE").alias("LMT_CODE"),
        null_s.alias("TERM_CODE"),
        F.col("LOS_FAC_CODE").alias("LOS_CTR_NBR"),
        null_s.alias("REFRRER_OFCR_CODE"),
        C.typed_null("date").alias("VAL_DT"),
        null_s.alias("AR_PPS_GRP_CODE"),
        null_s.alias("AR_PPS_TP_CODE"),
        C.compact_date(C.prefix("PAYMENT_DTE_DUE", 8)).alias("EFF_DT"),
        C.typed_null("date").alias("FCC_VAL_DT"),
        F.col("I_CO_CODE").alias("FRST_OU_CODE"),
        null_s.alias("PD_CODE"),
        F.lit(config.SRC_PAST_DUE).alias("SRC_STM_CODE"),
    )


# --- contract profile (loan_ar_prfl) -------------------------------------------

def _channel_attrs(df: DataFrame, attrs: DataFrame) -> DataFrame:
    """Mandatory-repayment attribute found by contract ref (contract function, ``LD…`` ids only)
    or, for live rows, by limit ref (limit function). Both matching gives two rows."""
    a = attrs.where(F.col("UDF_ID") == F.lit(config.ATTR_MANDATORY_REPAYMENT)).select(
        F.col("COL_REF").alias("_CA_REF"), F.col("FUNCTION_CODE").alias("_CA_FN"), F.col("UDF_VALUE").alias("MAND_REPYMT")
    )

    def by_contract(l: DataFrame, r: DataFrame) -> Column:
        return (r["_CA_REF"] == l["ACC_FCC"]) & (r["_CA_FN"] == F.lit(config.FN_CONTRACT_INFO)) & l["_SRC_ID"].startswith("LD")

    def by_limit(l: DataFrame, r: DataFrame) -> Column:
        return (r["_CA_REF"] == l["FCC_LIMIT"]) & (r["_CA_FN"] == F.lit(config.FN_LIMIT_INFO)) & (l["_BR"] == F.lit(LIVE))

    return or_left_join(df, a, by_contract, by_limit).drop("_CA_REF", "_CA_FN")


def loan_ar_prfl(
    inp: ContractInputs, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS,
    base: DataFrame | None = None, past_due: DataFrame | None = None,
) -> DataFrame:
    """Contract profile: settlement accounts, officers, promotions, restructurings and GL item."""
    base = (contract_base(inp) if base is None else base).select(
        "_BR", "_CODE", "_SRC_ID", "_START", "ACC_FCC", "FCC_LIMIT", "CUSTOMER_ID", "INT_LIQ_ACCT", "PRIN_LIQ_ACCT",
        "STATUS", "CO_CODE", "AUTHORISER", "INPUTTER", "MB_RM_BANCHEO",
    )
    df = _join_customers(_channel_attrs(base, inp.channel_attrs), inp.customers)  # before the terms, which add many columns
    attrs = inp.contract_attrs
    restr = attrs.where(F.col("FIELD_NAME") == F.lit(config.ATTR_RESTRUCTURINGS)).select(
        F.col("CONTRACT_REF_NO").alias("_C_REF"), F.col("FIELD_VAL").alias("_RESTR_VAL")
    )
    sec = attrs.where(F.col("FIELD_NAME") == F.lit(config.ATTR_SECURITY_TYPE)).select(
        F.col("CONTRACT_REF_NO").alias("_C1_REF"), F.col("FIELD_VAL").alias("SCR_TP")
    )
    df = left_lookup(df, restr, [("ACC_FCC", "_C_REF")], spread_by=["_SRC_ID"]).drop("_C_REF")
    df = left_lookup(df, sec, [("ACC_FCC", "_C1_REF")], spread_by=["_SRC_ID"]).drop("_C1_REF")
    term_cols = [
        "SO_LAN_CO_CAU", "CAR_APPLICATION_CODE", "LOS_CONTRACT_CODE", "LOS_CONTRACT_ID", "CO_CAU_NO_MIEN_GIAM_LAI",
        "MDVAY_NKT", "MDVAY_SP", "CAN_BO_DE_XUAT_GN", "TT_PP_DE_XUAT_GN", "CBTD_QL_KHOAN_VAY", "TP_PP_QL_KHOAN_VAY",
        "CAP_PHE_DUYET_GNTL",
    ]
    df = _join_terms(df, inp.terms, term_cols)
    promo = inp.promotions.select(
        F.col("CONTRACT_REF_NO").alias("_E_REF"), F.col("CT_KHUYEN_MAI_CHO_VAY").alias("_PROMO"), F.col("CTKM2").alias("_PROMO2")
    )
    df = left_lookup(df, promo, [("ACC_FCC", "_E_REF")], spread_by=["_SRC_ID"]).drop("_E_REF")
    sav = inp.savings.select(F.col("LD_ID").alias("_F_REF"), F.col("MB_LD_TYPE").alias("_SAVING"))
    df = df.join(growing(sav), df["_CODE"] == sav["_F_REF"], "left").drop("_F_REF")
    rt = inp.restructurings.select(
        F.col("CONTRACT_REF_NO").alias("_G_REF"), F.col("CO_CAU_NO").alias("DBT_RSTC_TP_CODE"), F.col("NGAY_HET_COVID19").alias("_COVID")
    )
    df = left_lookup(df, rt, [("ACC_FCC", "_G_REF")], spread_by=["_SRC_ID"]).drop("_G_REF")
    mv = (
        inp.movements.where(F.col("SBV_CODE").startswith(config.GL_MOVEMENT_PREFIX))
        .select(F.col("TRANS_REF").alias("_H_REF"), F.col("SBV_CODE").alias("_GL"))
        .distinct()
    )
    df = df.join(growing(mv), df["_CODE"] == mv["_H_REF"], "left").drop("_H_REF")

    p1, p2 = rules.promotion_codes(F.col("_PROMO"), F.col("_PROMO2"), F.col("_SEGMENT"), F.col("_SAVING"))
    stacked = df.select(
        C.loan_key("_CODE").alias("AR_ID"),
        F.col("INT_LIQ_ACCT").alias("INT_LQD_AR_CODE"),
        C.account_key("INT_LIQ_ACCT").alias("INT_LQD_AR_ID"),
        F.col("PRIN_LIQ_ACCT").alias("PNP_LQD_AR_CODE"),
        C.account_key("PRIN_LIQ_ACCT").alias("PNP_LQD_AR_ID"),
        F.col("STATUS").alias("AR_LCS_TP_CODE"),
        F.col("CO_CODE").alias("OU_CODE"),
        "MAND_REPYMT",
        F.coalesce(F.col("TD_SO_LAN_CO_CAU"), F.col("_RESTR_VAL")).try_cast(C.COUNT_DEC).alias("NBR_OF_DBT_RSTC"),
        "SCR_TP",
        F.col("TD_CAR_APPLICATION_CODE").alias("CAR_AP_CODE"),
        F.col("TD_LOS_CONTRACT_CODE").alias("LOS_CTR_CODE"),
        F.col("TD_LOS_CONTRACT_ID").alias("LOS_CTR_ID"),
        F.col("TD_CO_CAU_NO_MIEN_GIAM_LAI").alias("DBT_WVR_F"),
        F.col("TD_MDVAY_NKT").alias("AR_PPS_BY_IDY"),
        F.col("TD_MDVAY_SP").alias("AR_PPS_BY_PD"),
        F.col("TD_CAN_BO_DE_XUAT_GN").alias("DSBR_PRPSL_OFCR"),
        F.col("TD_TT_PP_DE_XUAT_GN").alias("DSBR_PRPSL_MGR"),
        F.col("TD_CBTD_QL_KHOAN_VAY").alias("MGT_OFCR"),
        F.col("TD_TP_PP_QL_KHOAN_VAY").alias("MGT_MGR"),
        F.col("TD_CAP_PHE_DUYET_GNTL").alias("APRV_AHR"),
        F.col("AUTHORISER").alias("CHKER_OFCR"),
        F.col("INPUTTER").alias("MAKER_OFCR"),
        F.col("MB_RM_BANCHEO").alias("REFRRER_OFCR"),
        p1.alias("PROM_PRGM"),
        p2.alias("PROM_PRGM_2"),
        "DBT_RSTC_TP_CODE",
        C.multi_format_date("_COVID").alias("COVID19_RSTC_COMPL_DT"),
        F.col("_GL").alias("GL_ITM_CODE"),
        F.col("_GL").alias("GL_ITM_ID"),
        F.lit("1").alias("FNC_ST_CODE"),
    )
    null_s = C.typed_null("string")
    pd_rows = (past_due_rows(inp) if past_due is None else past_due).select(
        C.loan_key("_P14").alias("AR_ID"),
        F.col("REPAYMENT_ACCT").alias("INT_LQD_AR_CODE"),
        C.account_key("REPAYMENT_ACCT").alias("INT_LQD_AR_ID"),
        null_s.alias("PNP_LQD_AR_CODE"),
        null_s.alias("PNP_LQD_AR_ID"),
        F.col("STATUS").alias("AR_LCS_TP_CODE"),
        F.col("I_CO_CODE").alias("OU_CODE"),
        null_s.alias("MAND_REPYMT"),
        C.typed_null(C.COUNT_DEC).alias("NBR_OF_DBT_RSTC"),
        *[null_s.alias(c) for c in [
            "SCR_TP", "CAR_AP_CODE", "LOS_CTR_CODE", "LOS_CTR_ID", "DBT_WVR_F", "AR_PPS_BY_IDY", "AR_PPS_BY_PD",
            "DSBR_PRPSL_OFCR", "DSBR_PRPSL_MGR", "MGT_OFCR", "MGT_MGR", "APRV_AHR"]],
        F.col("AUTHORISER").alias("CHKER_OFCR"),
        F.col("INPUTTER").alias("MAKER_OFCR"),
        null_s.alias("REFRRER_OFCR"),
        null_s.alias("PROM_PRGM"),
        null_s.alias("PROM_PRGM_2"),
        null_s.alias("DBT_RSTC_TP_CODE"),
        C.typed_null("date").alias("COVID19_RSTC_COMPL_DT"),
        null_s.alias("GL_ITM_CODE"),
        null_s.alias("GL_ITM_ID"),
        F.col("CREDIT_STATUS").alias("FNC_ST_CODE"),
    )
    return stacked.unionByName(pd_rows).select(
        *stacked.columns,
        C.date_lit(as_of).alias("SYS_EFF_DT"),
        C.date_lit(config.OPEN_END_DATE).alias("SYS_EXP_DT"),
        C.ts_lit(run_ts).alias("SYS_UDT_DT"),
    )


# --- loan dimension --------------------------------------------------------------

DIM_COLUMNS = (
    "AR_ID", "AR_CODE", "FCC_AR_CODE", "PPR_CTR_NBR", "PD_CGY_CODE", "AR_PPS_GRP_CODE", "AR_PPS_TP_CODE",
    "ORIG_AMT_FCY", "TERM_CODE", "VAL_DT", "EFF_DT", "MAT_DT",
)


def _dim_join(contracts: DataFrame, profiles: DataFrame, extra: list[str]) -> DataFrame:
    """Every contract row with each distinct combination of its id's profile columns used here, so
    n versions of a contract with the same profile give n rows, not n * n."""
    b = profiles.select(F.col("AR_ID").alias("_B_ID"), F.col("AR_LCS_TP_CODE").alias("_B_LCS"), *extra).distinct()
    return contracts.select(*DIM_COLUMNS).join(growing(b), F.col("AR_ID") == F.col("_B_ID"), "left")


def dim_loan_ar(
    contracts: DataFrame, profiles: DataFrame, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS
) -> DataFrame:
    """Gold loan dimension: every contract row with the distinct status and promotions of its id."""
    j = _dim_join(contracts, profiles, [F.col("PROM_PRGM").alias("_B_P1"), F.col("PROM_PRGM_2").alias("_B_P2")])
    return j.select(
        C.dimension_key(as_of, "AR_ID").alias("DIM_KEY"),
        *DIM_COLUMNS,
        F.col("_B_LCS").alias("AR_LCS_TP_CODE"),
        F.col("_B_P1").alias("PROM_CODE"),
        F.col("_B_P2").alias("PROM_CODE_2"),
        C.date_lit(as_of).alias("SYS_EFF_DT"),
        C.date_lit(config.OPEN_END_DATE).alias("SYS_EXP_DT"),
        C.ts_lit(run_ts).alias("SYS_UDT_DT"),
    )


def dim_loan_ar_basic(
    contracts: DataFrame, profiles: DataFrame, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS
) -> DataFrame:
    """Simpler dimension: underscore key, timestamp validity, no promotions or update time."""
    j = _dim_join(contracts, profiles, [])
    return j.select(
        C.dimension_key(as_of, "AR_ID", sep="_").alias("DIM_KEY"),
        *DIM_COLUMNS,
        F.col("_B_LCS").alias("AR_LCS_TP_CODE"),
        C.ts_lit(run_ts).alias("SYS_EFF_DT"),
        C.ts_lit(config.OPEN_END_TS).alias("SYS_EXP_DT"),
    )


def duplicate_ar_ids(contracts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Contract ids that occur more than once in the contract master or the profile."""
    def dups(df: DataFrame, name: str) -> DataFrame:
        return (
            df.groupBy("AR_ID")
            .agg(F.count(F.lit(1)).alias("N_ROWS"), F.count_distinct("AR_CODE").alias("N_CODES") if "AR_CODE" in df.columns else F.lit(None).cast("bigint").alias("N_CODES"))
            .where(F.col("N_ROWS") > 1)
            .select(F.lit(name).alias("TABLE_NAME"), "AR_ID", "N_ROWS", "N_CODES")
        )

    return dups(contracts, "loan_ar").unionByName(dups(profiles, "loan_ar_prfl"))
