"""Reference SQL (DuckDB dialect) for tables and checks that plain SQL states well.

Each constant computes, from the raw bronze tables registered as views under
their bronze names, what the Spark job of the same name returns for the
default business date 2026-08-06 and run time 03:00 UTC. The tests run both
and compare the rows as multisets. The SQL is written independently of the
Spark code: plain joins (including ``OR`` joins), windows and ``QUALIFY``.

DuckDB differs from Spark in a few casts, so the SQL guards them: text is a
number only when it is a plain decimal, an integer only when it is all digits,
and a date only when it has the exact width of its format.
"""

from __future__ import annotations

from loanmart import config

D = "2026-08-06"
RUN = "TIMESTAMP '2026-08-06 03:00:00'"
NS = config.NS_LOAN


def _num(x: str, t: str = "DECIMAL(18,2)") -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim({x}) AS {t}) END)"


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]{{1,9}}') THEN TRY_CAST(trim({x}) AS INTEGER) END)"


def _ymd(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END)"


def _key(ns: str, x: str) -> str:
    return f"sha256('{ns}' || {x})"


def current(table: str, as_of: str = D) -> str:
    """CTE ``<table>_cur``: current rows of a bronze table at ``as_of``."""
    full = not config.table(table).day_scanned
    pick = " ORDER BY b DESC LIMIT 1" if full else ""
    return (
        f"{table}_cur AS (SELECT x.* FROM {table} x JOIN (SELECT ETL_BATCH_ID AS b, max(BRZ_LOAD_DT) AS l "
        f"FROM {table} WHERE ETL_BATCH_ID <= '{as_of}' GROUP BY 1{pick}) s "
        f"ON x.ETL_BATCH_ID = s.b AND x.BRZ_LOAD_DT = s.l)"
    )


def _with(*tables: str, extra: str = "") -> str:
    ctes = [current(t) for t in tables]
    if extra:
        ctes.append(extra)
    return "WITH " + ",\n".join(ctes) + "\n"


AR_BAL_SQL = _with("crb_ledger") + f"""
SELECT {_key(NS, 'APP_ID')} AS AR_ID, {_key(config.NS_CUSTOMER, 'CUS_ID')} AS CST_ID,
  {_num('AMOUNT_CUR')} AS RCVB_AMT_LCY, {_num('AMOUNT_LCY')} AS CLS_BAL_LCY,
  APP_CODE AS MUD_CODE, APP_ID AS AR_CODE, ASSET_TYPE AS AST_TP_CODE, CATEG_CODE AS PD_CGY_CODE, CO_CODE AS OU_CODE,
  CURR AS CCY_CODE, CUS_ID AS CST_CODE, LOC_TERM AS AR_TERM_TP_CODE, SBV_CODE AS GL_ITM_CODE, SBV_CODE AS GL_ITM_ID,
  SUB_PRO AS SUB_PD_CODE,
  CASE WHEN regexp_full_match(TXN_DATE, '[0-9]{{8}}') THEN CAST(try_strptime(TXN_DATE, '%Y%m%d') AS DATE)
       WHEN regexp_full_match(TXN_DATE, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(TXN_DATE, '%Y-%m-%d') AS DATE)
  END AS CDR_DT,
  {RUN} AS SYS_UDT_DT
FROM crb_ledger_cur WHERE APP_CODE IN ('LD', 'PD')
"""

AR_RATE_HIST_SQL = _with("ld_loans", "los_terms") + f"""
SELECT {_key(NS, 'l.RECID')} AS AR_ID, l.RECID AS AR_CODE, l.INT_RATE_TYPE AS INT_RATE_VARIABLITY_TP_CODE,
  {_ymd('l.INT_VALUE_DATE')} AS INT_RATE_EFF_DT,
  {_num('l.INTEREST_RATE', 'DECIMAL(10,4)')} AS EFF_RATE_PCT, {_num('l.INTEREST_SPREAD', 'DECIMAL(10,4)')} AS SPRD_RATE_PCT,
  {_num('l.PE_RATE', 'DECIMAL(10,4)')} AS PNY_RATE, {_num('l.PS_RATE', 'DECIMAL(10,4)')} AS ODUE_INT_RATE,
  {_num('t.BIEN_DO_THAY_DOI_LS_THEO_HDTD', 'DECIMAL(10,4)')} AS MRGN_RATE,
  DATE '{D}' AS SYS_EFF_DT, DATE '9999-12-31' AS SYS_EXP_DT, {RUN} AS SYS_UDT_DT
FROM ld_loans_cur l LEFT JOIN los_terms_cur t
  ON t.CONTRACT_REF_NO = l.RECID AND t.MOV_DATE = coalesce(l.ORIG_VAL_DATE, l.VALUE_DATE)
"""


LATEST_DUES_BODY = f"""latest_dues AS (
  SELECT RECID, PAY_TYPE, FLAG_STATUS, RECORD_STATUS, PAY_AMT_OUTS, DATE_TIME, CURR_NO, CATEGORY, PAYMENT_DTE_DUE,
    PD_TYPE, ACC_FCC, APPROVE_AMOUNT, CO_CODE, FINAL_DUE_DATE
  FROM (SELECT *, max(DATE_TIME) OVER w AS mdt, max({_int('CURR_NO')}) OVER w AS mcn
        FROM pd_due_items_cur WINDOW w AS (PARTITION BY RECID, PAY_TYPE))
  WHERE RECORD_STATUS IS NULL AND DATE_TIME = mdt AND {_int('CURR_NO')} = mcn)"""

LATEST_DUES_SQL = _with("pd_due_items", extra=LATEST_DUES_BODY) + "SELECT * FROM latest_dues\n"

OU_SQL = _with("company_branches") + f"""
SELECT {_key(config.NS_COMPANY, 'RECID')} AS OU_ID, RECID AS OU_CODE, COMPANY_NAME AS OU_NM,
  DATE '{D}' AS SYS_EFF_DT, DATE '9999-12-31' AS SYS_EXP_DT, {RUN} AS SYS_UDT_DT
FROM company_branches_cur
"""

_STAMP = "try_strptime('20' || DATE_TIME, '%Y%m%d%H%M')"

EXG_RATE_AS_OF_SQL = _with("fx_currency", "fx_currency_his", extra=f"""live AS (
  SELECT ID AS ccy, MID_REVAL_RATE AS r, {_STAMP} AS st FROM fx_currency_cur
  WHERE regexp_full_match(DATE_TIME, '[0-9]{{10}}') AND {_STAMP} < TIMESTAMP '2026-08-07 00:00:00'),
c AS (
  SELECT ccy, 999999 AS ver, r FROM live QUALIFY st = max(st) OVER (PARTITION BY ccy)
  UNION ALL
  SELECT split_part(ID, ';', 1), {_int('CURR_NO')}, MID_REVAL_RATE FROM fx_currency_his_cur
  WHERE regexp_full_match(DATE_TIME, '[0-9]{{10}}') AND {_STAMP} < TIMESTAMP '2026-08-07 00:00:00'
    AND {_int('CURR_NO')} IS NOT NULL)""") + f"""
SELECT DATE '{D}' AS SNPST_DT, 'T24_CURRENCY' AS SRC_STM_CODE, ccy AS FRST_CCY_CODE, 'VND' AS SCD_CCY_CODE,
  CAST(coalesce({_num("split_part(r, '#', 1)", 'DECIMAL(18,6)')}, 1) AS DECIMAL(18,6)) AS MID_RATE
FROM c QUALIFY ver = max(ver) OVER (PARTITION BY ccy)
"""

EXG_RATE_LIVE_SQL = _with("fx_currency") + f"""
SELECT ID AS FRST_CCY_CODE, 'VND' AS SCD_CCY_CODE, {_num('MID_REVAL_RATE', 'DECIMAL(18,4)')} AS MID_RATE,
  DATE '{D}' AS SNPST_DT, 'T24_CURRENCY' AS SRC_STM_CODE
FROM fx_currency_cur
"""

FIRST_BRANCH_SQL = _with("ld_loans") + """
SELECT RECID AS AR_CODE, CO_CODE AS FRST_OU_CODE FROM ld_loans_cur
QUALIFY row_number() OVER (PARTITION BY RECID ORDER BY VALUE_DATE ASC NULLS FIRST, CO_CODE ASC NULLS LAST) = 1
"""

HISTORY_ONLY_CONTRACTS_SQL = _with("ld_loans", "ld_loans_his") + """
SELECT h.RECID, split_part(h.RECID, ';', 1) AS AR_CODE, h.CURR_NO, h.RECORD_STATUS, h.STATUS
FROM ld_loans_his_cur h
WHERE NOT EXISTS (SELECT 1 FROM ld_loans_cur l WHERE l.RECID = split_part(h.RECID, ';', 1))
"""

CLOSED_CONTRACTS_SQL = _with("ld_loans", "ld_loans_his") + f"""
, h AS (SELECT *, split_part(RECID, ';', 1) AS code, {_int('CURR_NO')} AS v FROM ld_loans_his_cur WHERE {_int('CURR_NO')} IS NOT NULL)
SELECT code AS AR_CODE, CAST(v AS INTEGER) AS VERSION_NO, RECID, RECORD_STATUS, STATUS, CUSTOMER_ID, CO_CODE, CURRENCY,
  AMOUNT, FIN_MAT_DATE
FROM (SELECT *, max(v) OVER (PARTITION BY code) AS mv FROM h) x
WHERE v = mv AND (RECORD_STATUS IS NULL OR RECORD_STATUS <> 'REVE')
  AND NOT EXISTS (SELECT 1 FROM ld_loans_cur l WHERE l.RECID = x.code)
"""

LATEST_CONTRACT_MASTER_SQL = _with("contract_master") + f"""
SELECT DISTINCT CONTRACT_REF_NO, CAST(v AS INTEGER) AS VERSION_NO, BOOKING_DATE
FROM (SELECT CONTRACT_REF_NO, {_int('VERSION_NO')} AS v, BOOKING_DATE,
        max({_int('VERSION_NO')}) OVER (PARTITION BY CONTRACT_REF_NO) AS mv
      FROM contract_master_cur WHERE CONTRACT_REF_NO IS NOT NULL) x
WHERE v = mv
"""

RATE_CHANGE_COUNTS_SQL = _with("ld_loans_his") + f"""
, h AS (SELECT split_part(RECID, ';', 1) AS code, RECID, {_int('CURR_NO')} AS v,
          {_num('INTEREST_RATE', 'DECIMAL(10,4)')} AS r FROM ld_loans_his_cur WHERE {_int('CURR_NO')} IS NOT NULL),
o AS (SELECT *, row_number() OVER w AS rn, lag(r) OVER w AS pr FROM h WINDOW w AS (PARTITION BY code ORDER BY v, RECID))
SELECT code AS AR_CODE, CAST(count(*) AS BIGINT) AS N_VERSIONS,
  CAST(sum(CASE WHEN rn > 1 AND pr IS DISTINCT FROM r THEN 1 ELSE 0 END) AS BIGINT) AS N_RATE_CHANGES
FROM o GROUP BY code
"""


def _tables() -> tuple[str, ...]:
    return config.CORE_TABLES


def _null_safe_key_count(key: str) -> str:
    return f"(count(DISTINCT {key}) + max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END))"


def _batch_counts(t: str) -> str:
    key = config.table(t).key
    return f"""SELECT '{t}' AS TABLE_NAME, ETL_BATCH_ID, CAST(BRZ_LOAD_DT AS TIMESTAMP) AS BRZ_LOAD_DT,
  CAST(sum(_c) AS BIGINT) AS ROW_COUNT, CAST(count(*) AS BIGINT) AS DISTINCT_ROW_COUNT,
  CAST({_null_safe_key_count(key)} AS BIGINT) AS KEY_COUNT
FROM (SELECT *, count(*) AS _c FROM {t} GROUP BY ALL) g GROUP BY ETL_BATCH_ID, BRZ_LOAD_DT"""


BRONZE_BATCH_COUNTS_SQL = "\nUNION ALL\n".join(_batch_counts(t) for t in _tables())

DISTINCT_KEY_COUNTS_SQL = _with(*_tables()) + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS TABLE_NAME, CAST(count(*) AS BIGINT) AS N_ROWS, "
    f"CAST({_null_safe_key_count(config.table(t).key)} AS BIGINT) AS N_KEYS FROM {t}_cur"
    for t in _tables()
)

BRONZE_DUPLICATE_KEYS_SQL = _with(*_tables()) + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS TABLE_NAME, {config.table(t).key} AS KEY_VALUE, CAST(sum(_c) AS BIGINT) AS N_ROWS, "
    f"CAST(count(*) AS BIGINT) AS N_DISTINCT_ROWS FROM (SELECT *, count(*) AS _c FROM {t}_cur GROUP BY ALL) g "
    f"GROUP BY {config.table(t).key} HAVING sum(_c) > 1"
    for t in _tables()
)

AMOUNT_CONTROL_TOTALS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS TABLE_NAME, '{c}' AS COLUMN_NAME, ETL_BATCH_ID, CAST(BRZ_LOAD_DT AS TIMESTAMP) AS BRZ_LOAD_DT,
  CAST(count(*) AS BIGINT) AS N_ROWS, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS N_NULL,
  CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {_num(c)} IS NULL) AS BIGINT) AS N_UNPARSEABLE,
  CAST(coalesce(sum({_num(c)}), 0) AS DECIMAL(38,2)) AS TOTAL
FROM {t} GROUP BY ETL_BATCH_ID, BRZ_LOAD_DT"""
    for t, c in (("crb_ledger", "AMOUNT_LCY"), ("stmt_entries", "AMOUNT_LCY"), ("pd_due_items", "PAY_AMT_OUTS"))
)


def _late(t: str) -> str:
    spec = config.table(t)
    same = " AND ".join(f"e.{c} IS NOT DISTINCT FROM x.{c}" for c in spec.columns)
    return f"""SELECT '{t}' AS TABLE_NAME, x.ETL_BATCH_ID, x.{spec.key} AS ROW_KEY, x.{spec.load_column} AS LOAD_COLUMN_VALUE,
  CAST(x.BRZ_LOAD_DT AS TIMESTAMP) AS BRZ_LOAD_DT
FROM {t} x JOIN (SELECT ETL_BATCH_ID AS b, max(BRZ_LOAD_DT) AS l FROM {t} GROUP BY 1 HAVING count(DISTINCT BRZ_LOAD_DT) > 1) s
  ON x.ETL_BATCH_ID = s.b AND x.BRZ_LOAD_DT = s.l
WHERE NOT EXISTS (SELECT 1 FROM {t} e WHERE e.ETL_BATCH_ID = x.ETL_BATCH_ID AND e.BRZ_LOAD_DT < s.l AND {same})"""


LATE_ARRIVAL_ROWS_SQL = "\nUNION ALL\n".join(
    _late(t) for t in ("ld_loans", "contract_master", "los_terms", "stmt_entries")
)

BRONZE_BLANK_KEYS_SQL = _with("ld_loans", "contract_master", "cif_customers") + "\nUNION ALL\n".join(
    f"""SELECT '{D}' AS ETL_DATE, 'STAGE_1_BRONZE' AS CHECK_STAGE, 'NULL_KEY_CHECK_{k}' AS CHECK_NAME, '{t}' AS TABLE_NAME,
  CAST(0 AS DOUBLE) AS SRC_METRIC_VAL, CAST(n AS DOUBLE) AS TRG_METRIC_VAL, CAST(n AS DOUBLE) AS VARIANCE,
  CAST(u AS BIGINT) AS UNTRIMMED_COUNT, CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS STATUS, {RUN} AS CHECK_TIME
FROM (SELECT count(*) FILTER (WHERE {k} IS NULL OR trim({k}) = '') AS n,
             count(*) FILTER (WHERE {k} IS NULL OR {k} = '') AS u FROM {t}_cur) s"""
    for t, k in (("ld_loans", "RECID"), ("contract_master", "CONTRACT_REF_NO"), ("cif_customers", "RECID"))
)

# Name of each query with reference SQL, and its SQL.
REFERENCE_SQL: dict[str, str] = {
    "ar_bal": AR_BAL_SQL,
    "ar_rate_hist": AR_RATE_HIST_SQL,
    "latest_dues": LATEST_DUES_SQL,
    "ou": OU_SQL,
    "exg_rate_as_of": EXG_RATE_AS_OF_SQL,
    "exg_rate_live": EXG_RATE_LIVE_SQL,
    "first_branch": FIRST_BRANCH_SQL,
    "history_only_contracts": HISTORY_ONLY_CONTRACTS_SQL,
    "closed_contracts": CLOSED_CONTRACTS_SQL,
    "latest_contract_master": LATEST_CONTRACT_MASTER_SQL,
    "rate_change_counts": RATE_CHANGE_COUNTS_SQL,
    "bronze_batch_counts": BRONZE_BATCH_COUNTS_SQL,
    "distinct_key_counts": DISTINCT_KEY_COUNTS_SQL,
    "bronze_duplicate_keys": BRONZE_DUPLICATE_KEYS_SQL,
    "amount_control_totals": AMOUNT_CONTROL_TOTALS_SQL,
    "late_arrival_rows": LATE_ARRIVAL_ROWS_SQL,
    "bronze_blank_keys": BRONZE_BLANK_KEYS_SQL,
}


# --- branch histories -------------------------------------------------------------------------

D1 = "2026-08-05"


def _branches_at(day: str) -> str:
    return current("company_branches", day).replace("company_branches_cur AS", f"b_{day.replace('-', '')} AS", 1)


OU_SCD1_MERGE_SQL = "WITH " + ",\n".join([_branches_at(D1), _branches_at(D)]) + f"""
SELECT {_key(config.NS_COMPANY, 'coalesce(n.RECID, o.RECID)')} AS OU_ID, coalesce(n.RECID, o.RECID) AS OU_CODE,
  CASE WHEN n.RECID IS NOT NULL THEN n.COMPANY_NAME ELSE o.COMPANY_NAME END AS OU_NM,
  CASE WHEN o.RECID IS NOT NULL THEN DATE '{D1}' ELSE DATE '{D}' END AS SYS_EFF_DT,
  CASE WHEN n.RECID IS NULL THEN DATE '{D}' ELSE DATE '9999-12-31' END AS SYS_EXP_DT, {RUN} AS SYS_UDT_DT
FROM b_20260805 o FULL OUTER JOIN b_20260806 n ON o.RECID = n.RECID
"""

BRANCH_NAME_SCD2_SQL = "WITH " + ",\n".join([_branches_at(D1), _branches_at(D)]) + f"""
SELECT {_key(config.NS_COMPANY, 'o.RECID')} AS OU_ID, o.RECID AS OU_CODE, o.COMPANY_NAME AS OU_NM, DATE '{D1}' AS SYS_EFF_DT,
  CASE WHEN n.RECID IS NOT NULL AND n.COMPANY_NAME IS NOT DISTINCT FROM o.COMPANY_NAME THEN DATE '9999-12-31' ELSE DATE '{D}' END
    AS SYS_EXP_DT
FROM b_20260805 o LEFT JOIN b_20260806 n ON o.RECID = n.RECID
UNION ALL
SELECT {_key(config.NS_COMPANY, 'n.RECID')}, n.RECID, n.COMPANY_NAME, DATE '{D}', DATE '9999-12-31'
FROM b_20260806 n LEFT JOIN b_20260805 o ON o.RECID = n.RECID
WHERE o.RECID IS NULL OR o.COMPANY_NAME IS DISTINCT FROM n.COMPANY_NAME
"""

REFERENCE_SQL.update({
    "ou_scd1_merge": OU_SCD1_MERGE_SQL,
    "branch_name_scd2": BRANCH_NAME_SCD2_SQL,
})
