"""Reconciliation checks.

Each check is a lazy one-row DataFrame in the audit-report layout, so a report
is a union of checks and is computed by Spark in one job; nothing is collected
to the driver except the final count of failures by the gate.

Control totals are summed as decimals and compared exactly, then reported as
doubles.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanmart.functions import columns as C
from loanmart.operators.relational import growing

AUDIT_SCHEMA = T.StructType([
    T.StructField("ETL_DATE", T.StringType(), True),
    T.StructField("CHECK_STAGE", T.StringType(), True),
    T.StructField("CHECK_NAME", T.StringType(), True),
    T.StructField("SRC_METRIC_VAL", T.DoubleType(), True),
    T.StructField("TRG_METRIC_VAL", T.DoubleType(), True),
    T.StructField("VARIANCE", T.DoubleType(), True),
    T.StructField("STATUS", T.StringType(), True),
    T.StructField("CHECK_TIME", T.TimestampType(), True),
])

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"
# Thresholds of a control-total check: below the first PASS, below the second WARN.
PASS_BELOW = "0.01"
WARN_BELOW = "10"


def _row(
    metrics: DataFrame, etl_date: str, stage: str, name: str, src: Column, trg: Column, variance: Column,
    status: Column, run_ts: _dt.datetime,
) -> DataFrame:
    return metrics.select(
        F.lit(etl_date).alias("ETL_DATE"),
        F.lit(stage).alias("CHECK_STAGE"),
        F.lit(name).alias("CHECK_NAME"),
        src.cast("double").alias("SRC_METRIC_VAL"),
        trg.cast("double").alias("TRG_METRIC_VAL"),
        variance.cast("double").alias("VARIANCE"),
        status.alias("STATUS"),
        C.ts_lit(run_ts).alias("CHECK_TIME"),
    )


def _two_sided(src: DataFrame, trg: DataFrame, src_val: Column, trg_val: Column) -> DataFrame:
    """One row with the aggregate of each side (``_S``, ``_T``), from one global aggregate over
    both sides tagged and stacked; partial aggregation keeps it map-side."""
    zero = F.lit(None).cast("decimal(38,2)")
    s = src.select(src_val.cast("decimal(38,2)").alias("_SV"), zero.alias("_TV"))
    t = trg.select(zero.alias("_SV"), trg_val.cast("decimal(38,2)").alias("_TV"))
    return s.unionByName(t).agg(F.sum("_SV").alias("_S"), F.sum("_TV").alias("_T"))


def check_row_count(
    spark: SparkSession, src: DataFrame | None, trg: DataFrame | None, etl_date: str, stage: str, name: str,
    run_ts: _dt.datetime, weight: str | None = None,
) -> DataFrame:
    """PASS when both tables have the same number of rows; a missing table fails.

    With ``weight``, each row stands for that many rows.
    """
    if src is None or trg is None:
        return missing_table(spark, etl_date, stage, name, run_ts)
    one = F.col(weight) if weight else F.lit(1)
    m = _two_sided(src, trg, one, one)
    s, t = F.coalesce(F.col("_S"), F.lit(0)), F.coalesce(F.col("_T"), F.lit(0))
    var = F.abs(s - t)
    return _row(m, etl_date, stage, name, s, t, var, F.when(var == 0, F.lit(PASS)).otherwise(F.lit(FAIL)), run_ts)


def check_blank_keys(
    spark: SparkSession, df: DataFrame | None, key: str, etl_date: str, stage: str, run_ts: _dt.datetime,
    name: str | None = None, weight: str | None = None,
) -> DataFrame:
    """Counts rows with a NULL or blank (trimmed) key; FAIL if any. Metrics are (0, n, n).

    With ``weight``, each row stands for that many rows (a per-key count summary).
    """
    name = name or f"NULL_KEY_CHECK_{key.upper()}"
    if df is None:
        return missing_table(spark, etl_date, stage, name, run_ts)
    if weight is None:
        m = df.agg(F.count_if(C.is_blank(key)).alias("_N"))
    else:
        m = df.agg(F.coalesce(F.sum(F.when(C.is_blank(key), F.col(weight))), F.lit(0)).alias("_N"))
    n = F.col("_N")
    return _row(m, etl_date, stage, name, F.lit(0), n, n, F.when(n == 0, F.lit(PASS)).otherwise(F.lit(FAIL)), run_ts)


def check_control_total(
    spark: SparkSession, src: DataFrame | None, trg: DataFrame | None, src_val: Column, trg_val: Column,
    etl_date: str, stage: str, name: str, run_ts: _dt.datetime,
) -> DataFrame:
    """Absolute difference of two decimal sums (NULL as 0): below 0.01 PASS, below 10 WARN, else FAIL."""
    if src is None or trg is None:
        return missing_table(spark, etl_date, stage, name, run_ts)
    m = _two_sided(src, trg, src_val, trg_val)
    s, t = F.coalesce(F.col("_S"), F.lit(0)), F.coalesce(F.col("_T"), F.lit(0))
    var = F.abs(s - t)
    status = (
        F.when(var < F.lit(PASS_BELOW).cast("decimal(38,2)"), F.lit(PASS))
        .when(var < F.lit(WARN_BELOW).cast("decimal(38,2)"), F.lit(WARN))
        .otherwise(F.lit(FAIL))
    )
    return _row(m, etl_date, stage, name, s, t, var, status, run_ts)


def check_missing_keys(
    spark: SparkSession, src: DataFrame | None, trg: DataFrame | None, src_key: Column | str, trg_key: Column | str,
    etl_date: str, stage: str, run_ts: _dt.datetime, name: str | None = None,
) -> DataFrame:
    """Distinct source keys absent from the target, NULL matching NULL; FAIL if any. Metrics (0, n, n)."""
    if name is None:
        name = f"MINUS_TEST_{str(src_key).upper()}_EXCEPT_{str(trg_key).upper()}"
    if src is None or trg is None:
        return missing_table(spark, etl_date, stage, name, run_ts)
    # NULL has a column of its own, so that the join finds the keys dealt out as distinct() left them.
    keys = lambda df, key: df.select(F.coalesce(C.col(key), F.lit("")).alias("_KEY"), C.col(key).isNull().alias("_NONE"))
    missing = keys(src, src_key).distinct().join(growing(keys(trg, trg_key)), ["_KEY", "_NONE"], "left_anti")
    m = missing.agg(F.count(F.lit(1)).alias("_N"))
    n = F.col("_N")
    return _row(m, etl_date, stage, name, F.lit(0), n, n, F.when(n == 0, F.lit(PASS)).otherwise(F.lit(FAIL)), run_ts)


def key_summary(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value (NULL is one value): all that the key checks need of a table."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("N_ROWS"))


def missing_table(spark: SparkSession, etl_date: str, stage: str, name: str, run_ts: _dt.datetime) -> DataFrame:
    """A check on a table that does not exist: it fails with zero metrics."""
    one = spark.range(1)
    return _row(one, etl_date, stage, name, F.lit(0), F.lit(0), F.lit(0), F.lit(FAIL), run_ts)


def audit_report(spark: SparkSession, checks: list[DataFrame]) -> DataFrame:
    """All checks as one typed report; an empty list gives an empty report."""
    if not checks:
        return spark.createDataFrame([], AUDIT_SCHEMA)
    report = checks[0]
    for c in checks[1:]:
        report = report.unionByName(c)
    return report.select(*[F.col(f.name).cast(f.dataType) for f in AUDIT_SCHEMA.fields])


class AuditFailed(RuntimeError):
    """Raised by the gate when a saved report holds a FAIL row."""


def audit_gate(report: DataFrame, what: str = "audit") -> None:
    """Raise when any row of the (already saved) report is FAIL; WARN passes."""
    failed = report.where(F.col("STATUS") == F.lit(FAIL)).count()
    if failed:
        raise AuditFailed(f"{what}: {failed} check(s) failed")


# --- boolean and composite-key forms of the checks -------------------------------------------

def counts_match(src: DataFrame, trg: DataFrame) -> bool:
    """True when both tables have the same number of rows (two counts, computed by Spark)."""
    return src.count() == trg.count()


def count_empty_keys(df: DataFrame, key: str) -> int:
    """Rows whose key is NULL or exactly empty (no trimming)."""
    return int(df.agg(F.count_if(C.is_blank(key, trim=False))).collect()[0][0])


def count_missing_tuples(src: DataFrame, trg: DataFrame, key_cols: list[str]) -> int:
    """Distinct key tuples of ``src`` absent from ``trg`` (NULL equals NULL)."""
    return int(src.select(*key_cols).subtract(trg.select(*key_cols)).count())


def check_source_counts(source_counts: DataFrame, bronze: DataFrame) -> DataFrame:
    """Rows read from each source per batch against rows stored in bronze per batch.

    ``source_counts`` has TABLE_NAME, ETL_BATCH_ID and ROW_COUNT (for example
    the results of an ingest run); ``bronze`` has the same columns (for example
    from ``bronze_batch_counts`` at each batch's latest load). Batches present
    on one side only count as 0 on the other. STATUS is PASS when they agree.
    """
    s = source_counts.select("TABLE_NAME", "ETL_BATCH_ID", F.col("ROW_COUNT").alias("SOURCE_ROWS"))
    b = bronze.groupBy("TABLE_NAME", "ETL_BATCH_ID").agg(F.sum("ROW_COUNT").alias("BRONZE_ROWS"))
    j = s.join(b, ["TABLE_NAME", "ETL_BATCH_ID"], "full")
    src_n = F.coalesce(F.col("SOURCE_ROWS"), F.lit(0)).cast("bigint")
    brz_n = F.coalesce(F.col("BRONZE_ROWS"), F.lit(0)).cast("bigint")
    return j.select(
        "TABLE_NAME", "ETL_BATCH_ID", src_n.alias("SOURCE_ROWS"), brz_n.alias("BRONZE_ROWS"),
        F.when(src_n == brz_n, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("STATUS"),
    )
