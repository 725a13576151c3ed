"""The contract builders with all nine optional lookup tables loaded.

The lookup rows are made up for the test and derived from the loans of the
smallest scale, so that every lookup finds matches, repeated matches, misses
and junk: product chains with missing links, attribute rows found by contract
ref, by limit ref or both, promotions with NULL patterns, restructuring dates in
three formats and junk, and GL movements with several codes.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loanmart import config, jobs
from loanmart.sources.bronze import load_current


def _stamp(df):
    return df.select(
        *df.columns,
        F.lit("2026-08-07 02:00:00").cast("timestamp").alias("BRZ_LOAD_DT"),
        F.lit("PG_TEST").alias("SRC_SYSTEM"),
        F.lit("2026-08-06").alias("ETL_BATCH_ID"),
    )


def _pick(h, n, *values):
    """Cycle through ``values`` by the remainder of a hash."""
    e = F.lit(values[-1])
    for i, v in reversed(list(enumerate(values))):
        e = F.when(F.pmod(h, F.lit(n)) == i, F.lit(v)).otherwise(e)
    return e


@pytest.fixture(scope="module")
def root(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="bronze-lookups-")
    for name in config.CORE_TABLES:
        os.symlink(os.path.join(src, f"{name}.parquet"), os.path.join(out, f"{name}.parquet"))
    loans = load_current(spark, src, "ld_loans", config.DEFAULT_AS_OF).select(
        "RECID", "ACC_FCC", "FCC_LIMIT", F.coalesce("ORIG_VAL_DATE", "VALUE_DATE").alias("START")
    )
    h = F.abs(F.hash("RECID"))
    tables = {
        "loan_disbursement": loans.select(
            F.concat(F.lit("D"), "RECID").alias("ID"), F.col("RECID").alias("EXT_REF_NO_1"),
            _pick(h, 5, "F", "F", "F", "X", None).alias("AMND_STATE"), _pick(h, 7, "A", "U", "C", "A", "U", "A", "U").alias("STATUS"),
            F.concat(F.lit("FAC"), F.pmod(h, F.lit(11)).cast("string")).alias("FACILITY_ID"), F.col("START").alias("BOOKING_DATE"),
        ),
        "los_facility": loans.select(
            F.concat(F.lit("FAC"), F.pmod(h, F.lit(11)).cast("string")).alias("ID"),
            F.concat(F.lit("P"), F.pmod(h, F.lit(4)).cast("string")).alias("PRODUCT_ID"),
        ).distinct(),
        "los_product": loans.select(
            F.concat(F.lit("P"), F.pmod(h, F.lit(3)).cast("string")).alias("ID"),
            F.concat(F.lit("PRD-"), F.pmod(h, F.lit(3)).cast("string")).alias("PRODUCT_CODE"),
        ).distinct(),
        "col_udf_value": loans.where(F.col("ACC_FCC").isNotNull()).select(
            F.col("ACC_FCC").alias("COL_REF"), F.lit("CONTRACT_INFOR").alias("FUNCTION_CODE"),
            _pick(h, 4, "NHANNO_BATBUOC", "NHANNO_BATBUOC", "NHANNO_BATBUOC", "OTHER").alias("UDF_ID"),
            F.concat(F.lit("C-"), "RECID").alias("UDF_VALUE"),
        ).unionByName(loans.where(F.col("FCC_LIMIT").isNotNull()).select(
            F.col("FCC_LIMIT").alias("COL_REF"), F.lit("LIMIT_INFOR").alias("FUNCTION_CODE"),
            F.lit("NHANNO_BATBUOC").alias("UDF_ID"), F.concat(F.lit("L-"), "RECID").alias("UDF_VALUE"),
        )).unionByName(loans.where(F.col("ACC_FCC").isNotNull()).select(
            F.col("ACC_FCC").alias("COL_REF"), F.lit("LIMIT_INFOR").alias("FUNCTION_CODE"),
            F.lit("NHANNO_BATBUOC").alias("UDF_ID"), F.lit("wrong-function").alias("UDF_VALUE"),
        )),
        "contract_udf_map": loans.where(F.col("ACC_FCC").isNotNull()).select(
            F.col("ACC_FCC").alias("CONTRACT_REF_NO"),
            F.explode(F.array(F.lit("SO LAN CO CAU"), F.lit("LOAI CHUNG KHOAN"), F.lit("KHAC"))).alias("FIELD_NAME"),
            _pick(h, 4, "2", "x", " 3", None).alias("FIELD_VAL"),
        ),
        "contract_udfield_hist": loans.where(F.col("ACC_FCC").isNotNull()).select(
            F.col("ACC_FCC").alias("CONTRACT_REF_NO"), _pick(h, 3, None, "KM1", "KM2").alias("CT_KHUYEN_MAI_CHO_VAY"),
            _pick(h, 5, None, "K2", None, "K3", None).alias("CTKM2"),
        ),
        "saving_multi": loans.select(F.col("RECID").alias("LD_ID"), _pick(h, 3, "T1", "T2", None).alias("MB_LD_TYPE")),
        "rt_contract_udfield_hist": loans.where(F.col("ACC_FCC").isNotNull()).select(
            F.col("ACC_FCC").alias("CONTRACT_REF_NO"), _pick(h, 2, "CC1", None).alias("CO_CAU_NO"),
            _pick(h, 4, "31/12/2021", "20211231", "2021-12-31", "n/a").alias("NGAY_HET_COVID19"),
        ),
        "saoke_mvmt": loans.select(
            F.col("RECID").alias("TRANS_REF"), F.explode(F.array(F.lit("3941"), F.lit("3942"), F.lit("2111"), F.lit("3941"))).alias("SBV_CODE"),
        ),
    }
    for name, df in tables.items():
        _stamp(df.select(*config.table(name).columns)).coalesce(1).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_lookups_are_exercised(spark, root):
    prfl = jobs.loan_ar_prfl(spark, root)
    filled = prfl.agg(*[F.count(c).alias(c) for c in (
        "MAND_REPYMT", "SCR_TP", "PROM_PRGM", "PROM_PRGM_2", "DBT_RSTC_TP_CODE", "COVID19_RSTC_COMPL_DT", "GL_ITM_CODE",
        "NBR_OF_DBT_RSTC")]).collect()[0]
    assert all(v > 0 for v in filled)
    products = jobs.loan_ar(spark, root).where(F.col("PD_CODE").startswith("PRD-")).count()
    assert products > 0
