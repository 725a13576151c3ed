"""The full history of live loans: one row per contract and unbroken period with one state.

The history is stored day by day. A run reads the periods that were open on the last stored day before it and
the batches loaded since; it writes the periods that ended, and all that are open now. Ended periods are
never read or written again. A day that is run twice replaces its own folder, and a run over
many batches gives the same history as one run per batch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanmart import config
from loanmart.functions import columns as C
from loanmart.sources.bronze import BATCH, _fs_path

STATE = ["CO_CODE", "STATUS", "CATEGORY", "APPROVE_AMOUNT", "INTEREST_RATE", "VALUE_DATE", "FIN_MAT_DATE"]
EFF, EXP = "SYS_EFF_DT", "SYS_EXP_DT"
COLUMNS = ["AR_CODE", *STATE, EFF, EXP]
_SCHEMA = ", ".join([f"{c} string" for c in ("AR_CODE", *STATE)] + [f"{EFF} date, {EXP} date, OPEN boolean"])


def batch_states(loans: DataFrame) -> DataFrame:
    """The state of each contract in each batch: the greatest of its rows, column by column, NULL lowest."""
    state = F.max(F.struct(*STATE)).alias("STATE")
    return loans.groupBy(F.col("RECID").alias("AR_CODE"), F.to_date(BATCH).alias(EFF)).agg(state)


def periods(states: DataFrame) -> DataFrame:
    """Runs of equal states (AR_CODE, SYS_EFF_DT, STATE) as half-open periods; the last one stays open.
    A contract has a row per batch at most, so its rows fit in one task."""
    own = Window.partitionBy("AR_CODE").orderBy(EFF)
    begins = F.lag(EFF).over(own).isNull() | ~F.lag("STATE").over(own).eqNullSafe(F.col("STATE"))
    return (states.withColumn("_BEGINS", begins).where("_BEGINS")
            .withColumn(EXP, F.coalesce(F.lead(EFF).over(own), C.date_lit(config.OPEN_END_DATE)))
            .select("AR_CODE", *[F.col(f"STATE.{c}").alias(c) for c in STATE], EFF, EXP))


def stored_days(spark: SparkSession, root: str) -> list[_dt.date]:
    """The days for which a history is stored under ``root``."""
    fs, path = _fs_path(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(_dt.date.fromisoformat(n.removeprefix("AS_OF=")) for n in names if n.startswith("AS_OF="))


def extend_history(loans: DataFrame, root: str, day: _dt.date) -> DataFrame:
    """Bring the history stored under ``root`` up to ``day`` and return all of it.

    ``loans`` holds the current loan rows at ``day``. Only batches after the last stored day before ``day``
    are read; without one, all are. After an older batch was loaded again, run its day and those that follow.
    """
    spark = loans.sparkSession
    before = [d for d in stored_days(spark, root) if d < day]
    states = batch_states(loans.where(F.col(BATCH) > before[-1].isoformat()) if before else loans)
    if before:
        still_open = spark.read.schema(_SCHEMA).parquet(f"{root}/AS_OF={before[-1]}").where("OPEN")
        states = still_open.select("AR_CODE", EFF, F.struct(*STATE).alias("STATE")).unionByName(states)
    rows = periods(states).withColumn("OPEN", F.col(EXP) == C.date_lit(config.OPEN_END_DATE))
    rows.write.mode("overwrite").partitionBy("OPEN").parquet(f"{root}/AS_OF={day}")
    return read_history(spark, root, day)


def read_history(spark: SparkSession, root: str, day: _dt.date) -> DataFrame:
    """The history as it was known on a stored ``day``."""
    days = [d for d in stored_days(spark, root) if d <= day]
    stored = spark.read.schema(f"{_SCHEMA}, AS_OF date").option("basePath", root).parquet(*[f"{root}/AS_OF={d}" for d in days])
    return stored.where((F.col("AS_OF") == C.date_lit(day)) | ~F.col("OPEN")).select(*COLUMNS)
