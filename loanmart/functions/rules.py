"""Business rules of the loan book as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart import config
from loanmart.functions.columns import MONEY, col, to_decimal, to_int


def entry_amount(ccy: str = "CURRENCY", lcy: str = "AMOUNT_LCY", fcy: str = "AMOUNT_FCY") -> Column:
    """Absolute amount of a statement entry: local amount for VND, else (NULL currency too)
    the foreign amount; junk or NULL counts as 0."""
    amount = F.when(col(ccy) == F.lit(config.LOCAL_CURRENCY), to_decimal(lcy)).otherwise(to_decimal(fcy))
    return F.abs(F.coalesce(amount, F.lit(0).cast(MONEY))).cast(MONEY)


def repays_interest(ref: str = "OUR_REFERENCE", code: str = "TRANSACTION_CODE", cat: str = "CRF_PROD_CAT") -> Column:
    """True for an entry that repays interest: a ``PDPD`` reference with code 751 or 434, or a
    ``PDLD``/``LD`` reference in the interest category with code 750 or 420."""
    r, c = col(ref), col(code)
    pdpd = r.startswith("PDPD") & c.isin(*config.PDPD_REPAY_CODES)
    loan = (
        (r.startswith("PDLD") | r.startswith("LD"))
        & (col(cat) == F.lit(config.INTEREST_CATEGORY))
        & c.isin(*config.LOAN_REPAY_CODES)
    )
    return F.coalesce(pdpd | loan, F.lit(False))


def counted_entry(recid: str = "RECID") -> Column:
    """Entries whose own id starts with ``F`` never count towards repaid interest."""
    return ~F.coalesce(col(recid).startswith("F"), F.lit(False))


def is_open_arrear(df: DataFrame) -> Column:
    """A past-due item still owed: flagged LIVE, principal or interest, PD_TYPE not 1 (junk or
    NULL as 0), not reversed, and a positive outstanding amount (junk never passes)."""
    return (
        (F.col("FLAG_STATUS") == F.lit(config.LIVE_FLAG))
        & F.col("PAY_TYPE").isin(config.PAY_PRINCIPAL, config.PAY_INTEREST)
        & (F.coalesce(to_int("PD_TYPE"), F.lit(0)) != F.lit(1))
        & (F.col("RECORD_STATUS").isNull() | (F.col("RECORD_STATUS") != F.lit(config.REVERSED)))
        & (to_decimal("PAY_AMT_OUTS") > F.lit(0))
    )


def is_principal_due() -> Column:
    """Principal: ``PR`` with a category that is present and not the interest category."""
    return (
        (F.col("PAY_TYPE") == F.lit(config.PAY_PRINCIPAL))
        & F.col("CATEGORY").isNotNull()
        & (F.col("CATEGORY") != F.lit(config.INTEREST_CATEGORY))
    )


def is_interest_due() -> Column:
    """Interest: ``IN``, or ``PR`` in the interest category."""
    return (F.col("PAY_TYPE") == F.lit(config.PAY_INTEREST)) | (
        (F.col("PAY_TYPE") == F.lit(config.PAY_PRINCIPAL)) & (F.col("CATEGORY") == F.lit(config.INTEREST_CATEGORY))
    )


def ledger_interest_classes(amount: Column, gl: Column) -> tuple[Column, Column, Column]:
    """Accrued (every line), due (GL starting 394) and overdue (GL starting 94) interest."""
    zero = F.lit(0).cast(MONEY)
    due = F.when(gl.startswith(config.GL_DUE_PREFIX), amount).otherwise(zero).cast(MONEY)
    overdue = F.when(gl.startswith(config.GL_OVERDUE_PREFIX), amount).otherwise(zero).cast(MONEY)
    return amount, due, overdue


def product_code(acc_fcc: Column, segment: Column, retail: Column, corporate: Column, fallback: Column) -> Column:
    """Product of a contract: with a front-office ref, the retail product for segment INDIV and
    the corporate product for any other known segment; otherwise the fallback."""
    has_ref = acc_fcc.isNotNull()
    return (
        F.when(has_ref & (segment == F.lit(config.RETAIL_SEGMENT)), retail)
        .when(has_ref & (segment != F.lit(config.RETAIL_SEGMENT)), corporate)
        .otherwise(fallback)
    )


def promotion_codes(promo: Column, promo2: Column, segment: Column, saving_type: Column) -> tuple[Column, Column]:
    """Promotion 1 is the recorded promotion, else the saving type for INDIV customers.
    Promotion 2 is the saving type only when the second promotion is NULL and the segment is
    known and not INDIV."""
    p1 = F.when(promo.isNull() & (segment == F.lit(config.RETAIL_SEGMENT)), saving_type.cast("string")).otherwise(
        promo.cast("string")
    )
    p2 = F.when(promo2.isNull() & (segment != F.lit(config.RETAIL_SEGMENT)), saving_type.cast("string"))
    return p1, p2
