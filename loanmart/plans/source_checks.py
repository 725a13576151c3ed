"""Bronze, the rate table and the interface export against what their sources hold."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.functions import columns as C
from loanmart.operators.audit import FAIL, PASS
from loanmart.sources import storage
from loanmart.sources.bronze import BATCH, LOADED

#: A count that a source may report: plain digits that fit a bigint.
COUNT = r"^[0-9]{1,15}\z"


def _compared(rows: DataFrame, left: str, right: str) -> DataFrame:
    """Adds VARIANCE, the difference of two counts, and its STATUS."""
    return rows.withColumn("VARIANCE", F.abs(F.col(left) - F.col(right))).withColumn("STATUS", F.when(F.col("VARIANCE") == 0, PASS).otherwise(FAIL))


def store_load_counts(tables: dict[str, DataFrame], root: str, day: _dt.date | None = None) -> DataFrame:
    """Count the rows of each load of the ``tables`` and keep the counts under ``root``, a folder per batch.

    With ``day``, only the loads of that batch are read and its folder is replaced; the counts of other
    batches stay. Returns all stored counts: ETL_BATCH_ID, TABLE_NAME, BRZ_LOAD_DT, N_ROWS.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = None
    for name, table in tables.items():
        loads = table if day is None else table.where(F.col(BATCH) == day.isoformat())
        one = loads.groupBy(BATCH, LOADED).agg(F.count("*").alias("N_ROWS")).withColumn("TABLE_NAME", F.lit(name))
        counts = one if counts is None else counts.unionByName(one)
    storage.overwrite_batches(counts, root, day)
    schema = f"N_ROWS long, {LOADED} timestamp, TABLE_NAME string, {BATCH} string"
    return spark.read.schema(schema).parquet(root)


def source_count_check(reported: DataFrame, loads: DataFrame) -> DataFrame:
    """Rows that the sources report having sent against the rows of each batch's latest load.

    ``reported`` has TABLE_NAME, ETL_BATCH_ID and SOURCE_ROWS as text per slice of a batch; what isn't a count adds 0.
    ``loads`` is the result of ``store_load_counts``. A batch known to one side only counts 0 on the other.
    """
    keys = ["TABLE_NAME", BATCH]
    sent = reported.groupBy(*keys).agg(F.sum(F.when(F.col("SOURCE_ROWS").rlike(COUNT), F.col("SOURCE_ROWS").cast("long")).otherwise(0)).alias("SOURCE_ROWS"))
    held = loads.groupBy(*keys).agg(F.max_by("N_ROWS", LOADED).alias("BRONZE_ROWS"))
    both = sent.join(held, keys, "full").na.fill(0, ["SOURCE_ROWS", "BRONZE_ROWS"])
    return _compared(both, "SOURCE_ROWS", "BRONZE_ROWS").select(*keys, "SOURCE_ROWS", "BRONZE_ROWS", "VARIANCE", "STATUS")


def rate_row_check(rates: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows per contract in the rate table against its rate changes plus the first rate."""
    rows = rates.groupBy("AR_CODE").agg(F.count("*").alias("N_RATE_ROWS"))
    both = rows.join(changes.select("AR_CODE", "N_RATE_CHANGES"), "AR_CODE", "full").na.fill(0, ["N_RATE_ROWS", "N_RATE_CHANGES"])
    return _compared(both.withColumn("_DUE", F.col("N_RATE_CHANGES") + 1), "N_RATE_ROWS", "_DUE").select(
        "AR_CODE", "N_RATE_CHANGES", "N_RATE_ROWS", "VARIANCE", "STATUS")


def export_source_check(loans: DataFrame, loans_his: DataFrame, dues: DataFrame, export: DataFrame) -> DataFrame:
    """Distinct contracts of each source against those of them that the interface export holds.

    History and past-due contracts count only where the loan itself is no longer live.
    """
    live = loans.select(F.col("RECID").alias("LIVE")).distinct()
    his = loans_his.select(C.strip_version("RECID").alias("CODE"))
    late = dues.select(F.col("RECID").alias("CODE"))
    codes = {
        "ld_loans": live.withColumnRenamed("LIVE", "CODE"),
        "ld_loans_his": his.join(live, F.col("CODE") == F.col("LIVE"), "left_anti"),
        "pd_dues": late.join(live, C.prefix("CODE", 14) == F.col("LIVE"), "left_anti"),
    }
    exported = export.select(F.col("AR_CODE").alias("CODE")).distinct().withColumn("EXPORTED", F.lit(1))
    out = None
    for name, found in codes.items():
        counted = found.distinct().join(exported, "CODE", "left").agg(F.count("*").alias("SOURCE_CONTRACTS"), F.count("EXPORTED").alias("EXPORTED_CONTRACTS"))
        row = counted.withColumn("TABLE_NAME", F.lit(name))
        out = row if out is None else out.unionByName(row)
    return _compared(out, "SOURCE_CONTRACTS", "EXPORTED_CONTRACTS").select("TABLE_NAME", "SOURCE_CONTRACTS", "EXPORTED_CONTRACTS", "VARIANCE", "STATUS")
