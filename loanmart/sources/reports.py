"""Stored check reports: one table to which every check appends, and from which a rerun takes nothing away.

The rows of one check and business date have a folder of their own, so running the check again for
that date replaces them, and other checks and dates stay. A report is saved before it can fail a run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from loanmart.operators.audit import audit_gate
from loanmart.sources import storage
from loanmart.sources.bronze import read_as_written

REPORTS = "check_reports"


def append_report(report: DataFrame, spark: SparkSession, name: str, day: _dt.date, root: str | None = None, gate: bool = False) -> DataFrame:
    """Save the rows of check ``name`` for ``day`` under ``root`` and return them as stored. With ``gate``, then
    raise if any row is FAIL. Without ``root``, the report goes to a new folder under the shared one."""
    folder = f"{(root or storage.new_folder(spark, 'reports')).rstrip('/')}/{REPORTS}/REPORT={name}/RUN_DATE={day.isoformat()}"
    report.write.mode("overwrite").parquet(folder)
    stored = spark.read.schema(report.schema).parquet(folder)
    if gate:
        audit_gate(stored, f"{name} {day}")
    return stored


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """All saved rows, with the columns of every check, its name (REPORT) and RUN_DATE as text."""
    return read_as_written(spark, f"{root.rstrip('/')}/{REPORTS}")
