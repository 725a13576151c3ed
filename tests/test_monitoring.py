"""Bronze monitoring jobs against brute-force computations, and the hash-keyed variants."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from loanmart import config, jobs
from loanmart.plans.reference_sql import AR_RATE_HIST_SQL
from tests.conftest import rows_of
from tests.test_reference_sql import duck


def test_approx_distinct_keys_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {(r.TABLE_NAME, r.ETL_BATCH_ID): (r.N_ROWS, r.N_KEYS_APPROX) for r in jobs.approx_distinct_keys(spark, folder).collect()}
    con = duck(folder)
    for name in config.CORE_TABLES:
        key = config.table(name).key
        exact = con.sql(
            f"SELECT ETL_BATCH_ID, count(*), count(DISTINCT {key}) + max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END) "
            f"FROM {name} GROUP BY 1"
        ).fetchall()
        for batch, n, k in exact:
            rows, approx = got[(name, batch)]
            assert rows == n
            assert abs(approx - k) <= 0.05 * k


def test_bronze_schema_check_matches_file_schemas(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = {(r.TABLE_NAME, r.COLUMN_NAME): r for r in jobs.bronze_schema_check(spark, folder).collect()}
    con = duck(folder)
    for name in config.CORE_TABLES:
        schema = pq.read_schema(os.path.join(folder, f"{name}.parquet"))
        assert {c for (t, c) in rows if t == name} == set(schema.names)
        for field in schema.names:
            r = rows[(name, field)]
            nulls = con.sql(f"SELECT count(*) FROM {name} WHERE {field} IS NULL").fetchall()[0][0]
            assert (r.DECLARED, r.PRESENT, r.TYPE_OK, r.NULL_COUNT) == (True, True, True, nulls)


def test_hash_keyed_variants(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    terms = jobs.ar_rate_all_terms(spark, folder)
    per_code = terms.groupBy("AR_CODE").agg(F.count_distinct("AR_ID").alias("n")).where("n > 1").count()
    assert per_code == 0
    raw = duck(folder).sql(
        AR_RATE_HIST_SQL.split("\nSELECT", 1)[0]
        + "\nSELECT l.RECID, l.INT_RATE_TYPE, l.INT_VALUE_DATE, l.INTEREST_RATE, l.INTEREST_SPREAD, l.PE_RATE, l.PS_RATE,"
        " t.BIEN_DO_THAY_DOI_LS_THEO_HDTD FROM ld_loans_cur l LEFT JOIN los_terms_cur t ON t.CONTRACT_REF_NO = l.RECID"
    ).fetchall()
    assert rows_of(terms.drop("AR_ID").collect()) == rows_of(raw)
    branches = jobs.ou_int_key(spark, folder)
    assert branches.select("OU_ID").where(F.col("OU_ID").isNull()).count() == 0
    assert branches.schema["OU_ID"].dataType.simpleString() == "int"
    assert branches.select("SYS_EXP_DT").distinct().collect()[0][0].year == 9999


def test_published_tables_meet_their_contracts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = jobs.loan_ar_schema_check(spark, folder).collect()
    assert {r.TABLE_NAME for r in rows} == {"loan_ar", "dim_loan_ar"}
    assert len(rows) == 31 + 19
    assert [r for r in rows if r.STATUS != "PASS"] == []
