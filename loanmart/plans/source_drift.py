"""Business days whose loaded rows no longer match the source, found by fingerprints and repaired one by one."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.functions import columns as C
from loanmart.sources.bronze import business_columns
from loanmart.sources.storage import stage

DAY = "BUSINESS_DATE"


def business_day(column: str) -> Column:
    """The valid date that a text starts with, as yyyyMMdd or yyyy-MM-dd."""
    text = F.col(column)
    return F.when(text.rlike("^[0-9]{8}"), F.try_to_date(F.substring(text, 1, 8), "yyyyMMdd")).when(
        text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def fingerprints(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per day: the number of rows, and two sums of row hashes. They don't depend on the order of rows, and
    a changed, missing or doubled row alters them."""
    # A hash passes over NULLs, so where they are counts too.
    values = [*columns, F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)"))
    return rows.groupBy(DAY).agg(F.count("*").alias("N"), total(1).alias("A"), total(2).alias("B"))


def source_drift(source: DataFrame, loaded: DataFrame, column: str, as_of: _dt.date) -> DataFrame:
    """Rows missing from and surplus in the loaded table, per day of ``column`` up to ``as_of``, as exact copies count.

    Only days with different fingerprints are compared row by row. STATUS is RELOAD where anything differs.
    """
    columns = business_columns(source)
    dated = lambda table: table.select(*columns, business_day(column).alias(DAY)).where(F.col(DAY) <= C.date_lit(as_of))
    source, loaded = dated(source), dated(loaded)
    prints = fingerprints(source, columns).alias("s").join(fingerprints(loaded, columns).alias("l"), DAY, "full")
    days = stage(prints.select(
        DAY, *[F.coalesce(f"{side}.N", F.lit(0)).alias(name) for side, name in (("s", "SOURCE_ROWS"), ("l", "LOADED_ROWS"))],
        F.expr("s.N <=> l.N and s.A <=> l.A and s.B <=> l.B").alias("EQUAL")), source.sparkSession, "fingerprints")
    open_days = days.where("not EQUAL").select(DAY)
    both = source.withColumn("D", F.lit(1)).unionByName(loaded.withColumn("D", F.lit(-1))).join(open_days, DAY)
    rows = both.groupBy(DAY, *columns).agg(F.sum("D").alias("D")).groupBy(DAY).agg(
        F.sum(F.greatest("D", F.lit(0))).alias("MISSING_ROWS"), F.sum(F.greatest(-F.col("D"), F.lit(0))).alias("SURPLUS_ROWS"))
    found = days.join(rows, DAY, "left").na.fill(0, ["MISSING_ROWS", "SURPLUS_ROWS"])
    status = F.when(F.col("MISSING_ROWS") + F.col("SURPLUS_ROWS") > 0, "RELOAD").otherwise("PASS")
    return found.select(DAY, "SOURCE_ROWS", "LOADED_ROWS", "MISSING_ROWS", "SURPLUS_ROWS", status.alias("STATUS"))


def repaired(source: DataFrame, loaded: DataFrame, column: str, drift: DataFrame) -> DataFrame:
    """The loaded table with the source's rows on RELOAD days; all other rows, undated ones too, stay as loaded."""
    reload = drift.where("STATUS = 'RELOAD'").select(DAY)
    kept = loaded.withColumn(DAY, business_day(column)).join(reload, DAY, "left_anti")
    return kept.unionByName(source.withColumn(DAY, business_day(column)).join(reload, DAY)).select(*loaded.columns)
