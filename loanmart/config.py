"""Business constants and the catalogue of bronze tables.

Everything that must equal the source system's values (namespaces of the
surrogate keys, codes, local currency, source schema names) lives here, in
one place, so that builders read them instead of repeating literals.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Default business date of a run and the time the daily transform runs.
DEFAULT_AS_OF = _dt.date(2026, 8, 6)
DEFAULT_RUN_TS = _dt.datetime(2026, 8, 6, 3, 0, 0)
# Default time the daily ingest runs (the morning after the business date).
DEFAULT_INGEST_TS = _dt.datetime(2026, 8, 7, 2, 0, 0)

# Open-ended validity: the end date of a row that is still valid.
OPEN_END_DATE = _dt.date(9999, 12, 31)
OPEN_END_TS = _dt.datetime(9999, 12, 31, 23, 59, 59)

# Namespaces hashed in front of a natural key to make a surrogate key.
NS_LOAN = "T24_LD_LOANS_AND_DEPOSITS"
NS_CUSTOMER = "T24_CUSTOMER"
NS_LIMIT = "T24_LIMIT"
NS_ACCOUNT = "T24_ACCOUNT"
NS_COMPANY = "T24_COMPANY"

# Source-system tags written into SRC_STM_CODE.
SRC_LOANS = "T24_LD_LOANS_AND_DEPOSITS"
SRC_LOANS_HIS = "T24_LD_LOANS_AND_DEPOSITS_HIS"
SRC_PAST_DUE = "T24_PD_PAYMENT_DUE"
SRC_CURRENCY = "T24_CURRENCY"

LOCAL_CURRENCY = "VND"
# Version given to a live exchange-rate row so it outranks every history version.
LIVE_RATE_VERSION = 999999

# Ledger modules kept by the balance and interest satellites.
LEDGER_MODULES = ("LD", "PD")
# GL item prefixes: interest due, interest overdue, and GL items of a movement.
GL_DUE_PREFIX = "394"
GL_OVERDUE_PREFIX = "94"
GL_MOVEMENT_PREFIX = "39"

# Product category whose principal dues are really interest.
INTEREST_CATEGORY = "21069"
# Statement-entry transaction codes that repay interest: on PDPD references,
# and on PDLD/LD references in the interest category.
PDPD_REPAY_CODES = ("751", "434")
LOAN_REPAY_CODES = ("750", "420")

# Past-due pay types and markers.
PAY_PRINCIPAL = "PR"
PAY_INTEREST = "IN"
LIVE_FLAG = "LIVE"
REVERSED = "REVE"

# Customer segment of individuals (retail).
RETAIL_SEGMENT = "INDIV"

# Attribute names and codes used by the profile lookups.
ATTR_RESTRUCTURINGS = "SO LAN CO CAU"
ATTR_SECURITY_TYPE = "LOAI CHUNG KHOAN"
ATTR_MANDATORY_REPAYMENT = "NHANNO_BATBUOC"
FN_CONTRACT_INFO = "CONTRACT_INFOR"
FN_LIMIT_INFO = "LIMIT_INFOR"

# Default days-overdue bucket edges for the arrears report.
DEFAULT_BUCKET_EDGES = (1, 10, 91, 181, 361)

LOAD_STAMPS = ("BRZ_LOAD_DT", "SRC_SYSTEM", "ETL_BATCH_ID")


@dataclass(frozen=True)
class BronzeTable:
    """One bronze table: where it comes from and how it is loaded.

    ``load_column`` is the column of the one-day scan; ``None`` means the
    table is extracted whole every day (a full snapshot).
    """

    name: str
    source_schema: str
    source_table: str
    load_column: str | None
    columns: tuple[str, ...]

    @property
    def day_scanned(self) -> bool:
        return self.load_column is not None

    @property
    def key(self) -> str:
        return self.columns[0]


def _cols(text: str) -> tuple[str, ...]:
    return tuple(text.split())


# The 21 source tables of the loan book, with the bronze name each is stored
# under, the source schema and table, the one-day scan column (None: full
# extract) and the declared business columns in source order.
CATALOGUE: tuple[BronzeTable, ...] = (
    BronzeTable("ld_loans", "PG_T24CORE", "LD_LOANS_AND_DEPOSITS", "VALUE_DATE", _cols(
        "RECID AMOUNT CUSTOMER_ID CO_CODE PRIN_LIQ_ACCT INT_LIQ_ACCT DRAWDOWN_NET_AMT ORIG_VAL_DATE "
        "VALUE_DATE FIN_MAT_DATE INT_RATE_TYPE INTEREST_SPREAD INTEREST_RATE REAL_RATE CATEGORY "
        "APPROVE_AMOUNT DATE_TIME CURR_NO ACC_FCC CURRENCY RECORD_STATUS INT_VALUE_DATE USE_OF_LOAN "
        "USE_OF_LOAN_CHA CRA_LD EXCG_RATE MB_RM_BANCHEO LOC_TERM COMMIT_ACTION AUTHORISER INPUTTER "
        "LOS_FAC_CODE ORIGINAL_MAT PRODUCTGR_CODE FCC_LIMIT STATUS LIMIT_REFERENCE PE_RATE PS_RATE")),
    BronzeTable("ld_loans_his", "PG_T24CORE", "LD_LOANS_AND_DEPOSITS_HIS", None, _cols(
        "RECID AMOUNT CUSTOMER_ID CO_CODE PRIN_LIQ_ACCT INT_LIQ_ACCT DRAWDOWN_NET_AMT ORIG_VAL_DATE "
        "VALUE_DATE FIN_MAT_DATE INT_RATE_TYPE INTEREST_SPREAD INTEREST_RATE REAL_RATE CATEGORY "
        "APPROVE_AMOUNT DATE_TIME CURR_NO ACC_FCC CURRENCY RECORD_STATUS INT_VALUE_DATE USE_OF_LOAN "
        "USE_OF_LOAN_CHA CRA_LD EXCG_RATE MB_RM_BANCHEO LOC_TERM COMMIT_ACTION AUTHORISER INPUTTER "
        "LOS_FAC_CODE ORIGINAL_MAT PRODUCTGR_CODE FCC_LIMIT STATUS LIMIT_REFERENCE PE_RATE PS_RATE")),
    BronzeTable("contract_master", "PG_FLEXBO", "PGB_LDTB_CONTRACT_MASTER", "BOOKING_DATE", _cols(
        "CONTRACT_REF_NO VERSION_NO BOOKING_DATE")),
    BronzeTable("los_terms", "PG_FLEXBO", "PGB_LOS_CONTRACT_FIELDS_TDATE", "MOV_DATE", _cols(
        "CONTRACT_REF_NO MOV_DATE BIEN_DO_THAY_DOI_LS_THEO_HDTD SAN_PHAM_CHO_VAY_KHCN "
        "SAN_PHAM_CHO_VAY_KHDN MDVAY_SP SO_LAN_CO_CAU CAR_APPLICATION_CODE LOS_CONTRACT_CODE "
        "LOS_CONTRACT_ID CO_CAU_NO_MIEN_GIAM_LAI MDVAY_NKT CAN_BO_DE_XUAT_GN TT_PP_DE_XUAT_GN "
        "CBTD_QL_KHOAN_VAY TP_PP_QL_KHOAN_VAY CAP_PHE_DUYET_GNTL")),
    BronzeTable("loan_disbursement", "PG_LOS_APP", "LOAN_DISBURSEMENT", "BOOKING_DATE", _cols(
        "ID EXT_REF_NO_1 AMND_STATE STATUS FACILITY_ID BOOKING_DATE")),
    BronzeTable("los_facility", "PG_LOS_APP", "FACILITY", None, _cols("ID PRODUCT_ID")),
    BronzeTable("los_product", "PG_LOS_APP", "PRODUCT", None, _cols("ID PRODUCT_CODE")),
    BronzeTable("cif_customers", "PG_T24CORE", "CUSTOMER", None, _cols("RECID KHOI")),
    BronzeTable("col_udf_value", "PG_EBANKING", "COL_UDF_VALUE", None, _cols(
        "COL_REF FUNCTION_CODE UDF_ID UDF_VALUE")),
    BronzeTable("contract_udf_map", "PG_FLEXBO", "PGB_CONTRACT_UDF_MAP", None, _cols(
        "CONTRACT_REF_NO FIELD_NAME FIELD_VAL")),
    BronzeTable("contract_udfield_hist", "PG_FLEXBO", "PGBLD_CONTRACT_UDFIELD_HIST", None, _cols(
        "CONTRACT_REF_NO CT_KHUYEN_MAI_CHO_VAY CTKM2")),
    BronzeTable("saving_multi", "PG_T24CORE", "MB_MG_SAVING_MULTI", None, _cols("LD_ID MB_LD_TYPE")),
    BronzeTable("rt_contract_udfield_hist", "PG_FLEXBO", "PGBLD_RT_CONTRACT_UDFIELD_HIST", None, _cols(
        "CONTRACT_REF_NO CO_CAU_NO NGAY_HET_COVID19")),
    BronzeTable("saoke_mvmt", "PG_SOURCE", "SAOKE_MVMT", None, _cols("TRANS_REF SBV_CODE")),
    BronzeTable("crb_ledger", "PG_SOURCE", "SAOKE_CRB", None, _cols(
        "APP_ID APP_CODE CUSTOMER_ID AMOUNT_CUR AMOUNT_LCY ASSET_TYPE CATEG_CODE CO_CODE CURR CUS_ID "
        "LOC_TERM SBV_CODE SUB_PRO TXN_DATE ACC_FCC VAL_DATE MAT_DATE")),
    BronzeTable("stmt_entries", "PG_T24CORE", "STMT_ENTRY", "BOOKING_DATE", _cols(
        "RECID OUR_REFERENCE TRANSACTION_CODE CRF_PROD_CAT CURRENCY AMOUNT_LCY AMOUNT_FCY BOOKING_DATE")),
    BronzeTable("pd_due_items", "PG_T24CORE", "PD_PAYMENT_DUE_HIS_MV", None, _cols(
        "RECID PAY_TYPE FLAG_STATUS RECORD_STATUS PAY_AMT_OUTS DATE_TIME CURR_NO CATEGORY "
        "PAYMENT_DTE_DUE PD_TYPE ACC_FCC APPROVE_AMOUNT CO_CODE FINAL_DUE_DATE")),
    BronzeTable("pd_dues", "PG_T24CORE", "PD_PAYMENT_DUE", None, _cols(
        "RECID SNQH_CHUYENDOI AUTHORISER CRA_LD CREDIT_STATUS CUSTOMER INPUTTER LIMIT_REFERENCE "
        "LOS_FAC_CODE PAYMENT_DTE_DUE REPAYMENT_ACCT STATUS")),
    BronzeTable("company_branches", "PG_T24CORE", "COMPANY", None, _cols("RECID COMPANY_NAME")),
    BronzeTable("fx_currency", "PG_T24CORE", "CURRENCY", None, _cols("ID MID_REVAL_RATE DATE_TIME")),
    BronzeTable("fx_currency_his", "PG_T24CORE", "CURRENCY_HIS", None, _cols(
        "ID MID_REVAL_RATE DATE_TIME CURR_NO")),
)

TABLES: dict[str, BronzeTable] = {t.name: t for t in CATALOGUE}

# The twelve tables every daily run needs; the other nine only feed optional
# lookups of the contract builders and are read as empty when not loaded.
CORE_TABLES = (
    "ld_loans", "ld_loans_his", "contract_master", "los_terms", "cif_customers", "crb_ledger",
    "stmt_entries", "pd_due_items", "pd_dues", "fx_currency", "fx_currency_his", "company_branches",
)


def table(name: str) -> BronzeTable:
    """Look a bronze table up by its bronze name, source table or ``SCHEMA.TABLE``."""
    if name in TABLES:
        return TABLES[name]
    for t in CATALOGUE:
        if name in (t.source_table, f"{t.source_schema}.{t.source_table}"):
            return t
    raise KeyError(f"unknown bronze table {name!r}")
