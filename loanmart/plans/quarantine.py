"""Source values that the typed tables can't read, and a quarantine for their rows.

Every source column is text. A number or date that can't be read becomes NULL in a typed table, which looks like
a value that was never there. Here such rows are set aside unchanged, so that they can be corrected at the source.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.functions import columns as C
from loanmart.sources import storage

#: The columns that typed tables read as numbers and as dates, per bronze table.
NUMBER_COLUMNS: Mapping[str, tuple[str, ...]] = {
    "ld_loans": ("APPROVE_AMOUNT", "DRAWDOWN_NET_AMT", "EXCG_RATE", "INTEREST_RATE", "INTEREST_SPREAD", "PE_RATE", "PS_RATE"),
    "los_terms": ("BIEN_DO_THAY_DOI_LS_THEO_HDTD", "SO_LAN_CO_CAU"),
    "crb_ledger": ("AMOUNT_CUR", "AMOUNT_LCY"),
    "stmt_entries": ("AMOUNT_LCY", "AMOUNT_FCY"),
    "pd_due_items": ("PAY_AMT_OUTS",),
    "pd_dues": ("SNQH_CHUYENDOI",),
}
DATE_COLUMNS: Mapping[str, tuple[str, ...]] = {
    "ld_loans": ("ORIG_VAL_DATE", "VALUE_DATE", "FIN_MAT_DATE", "INT_VALUE_DATE"),
    "contract_master": ("BOOKING_DATE",),
    "pd_due_items": ("PAYMENT_DTE_DUE",),
    "crb_ledger": ("TXN_DATE",),
}
#: Dates of these columns may also be written with dashes.
DASHED_DATES = {("crb_ledger", "TXN_DATE")}
TABLES = tuple(dict.fromkeys((*NUMBER_COLUMNS, *DATE_COLUMNS)))


def _is_number(c: str) -> Column:
    return F.col(c).rlike(r"\A *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *\z")


def _is_date(c: str, dashed: bool) -> Column:
    compact = F.col(c).rlike(r"\A[0-9]{8}\z") & C.compact_date(c).isNotNull()
    if not dashed:
        return compact
    return compact | (F.col(c).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(F.col(c), "yyyy-MM-dd").isNotNull())


def unreadable(name: str) -> Column:
    """The unreadable values of a row of table ``name``: an array of (COLUMN_NAME, BAD_VALUE). NULL is never unreadable."""
    readable = [(c, _is_number(c)) for c in NUMBER_COLUMNS.get(name, ())]
    readable += [(c, _is_date(c, (name, c) in DASHED_DATES)) for c in DATE_COLUMNS.get(name, ())]
    return F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & ~ok, F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(c).alias("BAD_VALUE"))) for c, ok in readable]))


def unreadable_values(tables: Mapping[str, DataFrame], root: str, day: _dt.date) -> DataFrame:
    """Store the rows with unreadable values per table under ``root`` for ``day``, and count each such value.

    Each table is read once; the counts come from the rows set aside. A rerun replaces those of its own day.
    """
    counts = []
    for name, rows in tables.items():
        path = f"{root.rstrip('/')}/quarantine/{name}"
        storage.overwrite_date(rows.where(F.size(unreadable(name)) > 0), path, day)
        values = storage.read_date(rows.sparkSession, path, day, like=rows).select(F.explode(unreadable(name)).alias("V")).select("V.*")
        counts.append(values.groupBy(F.lit(name).alias("TABLE_NAME"), "COLUMN_NAME", "BAD_VALUE").agg(F.count("*").alias("N_ROWS")))
    report = counts[0]
    for more in counts[1:]:
        report = report.unionByName(more)
    return report
