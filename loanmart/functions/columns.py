"""Column expressions shared by the builders.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanmart import config

ColumnOrName = Column | str

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(10, 4)
FX_RATE = T.DecimalType(18, 6)
COUNT_DEC = T.DecimalType(20, 0)


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- keys -------------------------------------------------------------------

def surrogate_key(namespace: str, c: ColumnOrName) -> Column:
    """Lower-case hex SHA-256 of the namespace followed directly by the key; NULL key gives NULL."""
    return F.sha2(F.concat(F.lit(namespace), col(c)), 256)


def loan_key(c: ColumnOrName) -> Column:
    return surrogate_key(config.NS_LOAN, c)


def customer_key(c: ColumnOrName) -> Column:
    return surrogate_key(config.NS_CUSTOMER, c)


def limit_key(c: ColumnOrName) -> Column:
    return surrogate_key(config.NS_LIMIT, c)


def account_key(c: ColumnOrName) -> Column:
    return surrogate_key(config.NS_ACCOUNT, c)


def company_key(c: ColumnOrName) -> Column:
    return surrogate_key(config.NS_COMPANY, c)


def int_hash_key(namespace: str, c: ColumnOrName) -> Column:
    """32-bit signed hash of the namespace together with the key (Spark's Murmur3 ``hash``)."""
    return F.hash(F.lit(namespace), col(c))


def dimension_key(day: _dt.date, c: ColumnOrName, sep: str = "") -> Column:
    """The business date as ``yyyyMMdd``, an optional separator, then the id."""
    return F.concat(F.lit(day.strftime("%Y%m%d") + sep), col(c))


# --- lenient parsing --------------------------------------------------------

# A plain decimal number: optional sign, digits with an optional fraction, surrounding spaces allowed.
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\s*$"


def to_decimal(c: ColumnOrName, dtype: T.DecimalType = MONEY) -> Column:
    """Text that is a plain number to decimal (rounded half up); junk such as ``7,5``,
    ``8.5%`` or ``1e5``, and overflow, give NULL."""
    c = col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast(dtype))


def to_int(c: ColumnOrName) -> Column:
    """Text to int; junk (including ``1.0``) gives NULL."""
    return col(c).try_cast(T.IntegerType())


def strict_cast(c: ColumnOrName, dtype: T.DataType) -> Column:
    """Plain cast; junk raises under ANSI mode."""
    return col(c).cast(dtype)


def compact_date(c: ColumnOrName) -> Column:
    """``yyyyMMdd`` text to a date; anything else gives NULL."""
    return F.try_to_date(col(c), "yyyyMMdd")


def ledger_date(c: ColumnOrName) -> Column:
    """Eight digits read as ``yyyyMMdd``, anything else as ``yyyy-MM-dd``; invalid gives NULL."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd")).otherwise(
        F.try_to_date(c, "yyyy-MM-dd")
    )


def multi_format_date(c: ColumnOrName, formats: tuple[str, ...] = ("dd/MM/yyyy", "yyyyMMdd", "yyyy-MM-dd")) -> Column:
    """The first of several date formats that parses."""
    c = col(c)
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def compact_stamp(c: ColumnOrName) -> Column:
    """``yyMMddHHmm`` text (years 2000-2099) to a timestamp; unreadable gives NULL."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]{10}$"), F.try_to_timestamp(c, F.lit("yyMMddHHmm")))


def strip_version(c: ColumnOrName) -> Column:
    """The text before the first ``;`` (the whole text when there is none)."""
    return F.substring_index(col(c), ";", 1)


def first_item(c: ColumnOrName, dtype: T.DecimalType = FX_RATE) -> Column:
    """First ``#``-separated item of a list, as a decimal; NULL when not a number."""
    return to_decimal(F.substring_index(col(c), "#", 1), dtype)


def prefix(c: ColumnOrName, n: int) -> Column:
    return F.substring(col(c), 1, n)


def parent_contract(c: ColumnOrName) -> Column:
    """The loan a past-due id belongs to: characters 3-14 of a ``PDLD…`` id, else the id."""
    c = col(c)
    return F.when(c.startswith("PDLD"), F.substring(c, 3, 12)).otherwise(c)


def greatest_or_zero(*cs: ColumnOrName) -> Column:
    """The largest of several values, NULL counting as 0."""
    return F.greatest(*[F.coalesce(col(c), F.lit(0)) for c in cs])


def is_blank(c: ColumnOrName, trim: bool = True) -> Column:
    """True for NULL or empty text (after trimming spaces when ``trim``)."""
    c = col(c)
    return c.isNull() | ((F.trim(c) if trim else c) == F.lit(""))


def date_lit(day: _dt.date) -> Column:
    return F.lit(day).cast(T.DateType())


def ts_lit(ts: _dt.datetime) -> Column:
    """A timestamp literal for a naive UTC wall-clock time (the session runs in UTC)."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")).cast(T.TimestampType())


def typed_null(dtype: T.DataType | str) -> Column:
    return F.lit(None).cast(dtype)
