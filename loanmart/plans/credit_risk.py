"""Credit-risk reports: debt groups, connected borrowers, restructured loans and promotion programmes.

Balances are in VND. Amounts that aren't numbers count as 0, exact repeats of a ledger line each time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart import config
from loanmart.functions import columns as C
from loanmart.operators.components import components
from loanmart.operators.relational import left_lookup
from loanmart.plans.loan_book import contract_of
from loanmart.plans.satellites import ledger_loan_lines, start_date
from loanmart.sources.storage import stage_result

AS_OF = config.DEFAULT_AS_OF
#: The least days overdue of the debt groups 2 to 5.
DEBT_GROUP_DAYS = (10, 91, 181, 361)
#: A disbursement counts when it is final and active or used.
FINAL, IN_USE = "F", ("A", "U")


def _total(dtype: str = "decimal(28,2)") -> Column:
    return F.coalesce(F.sum("BAL"), F.lit(0)).cast(dtype).alias("BAL_VND")


def _amount() -> Column:
    return F.coalesce(C.to_decimal("AMOUNT_LCY"), F.lit(0)).alias("BAL")


def loan_debt_groups(ledger: DataFrame, overdue: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Debt group 1 to 5 of every contract by days overdue, raised to the worst group of its customer.

    ``overdue`` is the delinquency table. Contracts without a customer keep their own group.
    """
    since = F.min(F.least("PNP_PAST_DUE_DT", "INT_PAST_DUE_DT"))
    late = overdue.groupBy(contract_of("AR_CODE").alias("LATE_CODE")).agg(F.datediff(C.date_lit(as_of), since).alias("DAYS"))
    lines = ledger_loan_lines(ledger).select(contract_of("APP_ID").alias("AR_CODE"), F.col("CUSTOMER_ID").alias("CST_CODE"), _amount())
    # One row per contract and customer before any join: a contract with very many lines is summed before the shuffle.
    book = lines.groupBy("AR_CODE", "CST_CODE").agg(_total())
    group = sum((F.coalesce(F.col("DAYS") >= d, F.lit(False)).cast("int") for d in DEBT_GROUP_DAYS), F.lit(1))
    own = left_lookup(book, late, [("AR_CODE", "LATE_CODE")]).withColumn("OWN_GROUP", group)
    # Only customers with a contract above group 1 raise anything.
    worst = own.where("OWN_GROUP > 1").groupBy(F.col("CST_CODE").alias("LATE_CST")).agg(F.max("OWN_GROUP").alias("WORST"))
    raised = left_lookup(own, worst, [("CST_CODE", "LATE_CST")], spread_by=["AR_CODE"])
    return raised.select("AR_CODE", "CST_CODE", "BAL_VND", "OWN_GROUP", F.greatest("OWN_GROUP", "WORST").alias("DEBT_GROUP"))


def connected_borrowers(loans: DataFrame, disbursements: DataFrame, ledger: DataFrame) -> DataFrame:
    """Customers connected through shared credit facilities, over any number of steps, with each group's balance.

    The group's code is its smallest customer. A customer without connections is a group alone. Loans without a
    customer are left out.
    """
    owners = loans.where("CUSTOMER_ID is not null").select("RECID", F.col("CUSTOMER_ID").alias("CST_CODE")).distinct()
    used = disbursements.where((F.col("AMND_STATE") == FINAL) & F.col("STATUS").isin(*IN_USE) & F.col("FACILITY_ID").isNotNull())
    used = used.select(F.col("EXT_REF_NO_1").alias("RECID"), "FACILITY_ID").distinct()
    users = owners.join(used, "RECID").select("FACILITY_ID", "CST_CODE").distinct()
    # Each user of a facility is linked to its smallest one only, so a facility of n customers makes n links.
    first = users.groupBy("FACILITY_ID").agg(F.min("CST_CODE").alias("a"))
    links = users.join(first, "FACILITY_ID").select("a", F.col("CST_CODE").alias("b"))
    groups = stage_result(lambda: components(links), loans.sparkSession, "connected_borrowers")
    customers = owners.select("CST_CODE").distinct().join(groups.withColumnRenamed("node", "CST_CODE"), "CST_CODE", "left")
    balances = ledger_loan_lines(ledger).select(F.col("CUSTOMER_ID").alias("CST_CODE"), _amount()).groupBy("CST_CODE").agg(F.sum("BAL").alias("BAL"))
    members = customers.join(balances, "CST_CODE", "left").select("CST_CODE", F.coalesce("component", "CST_CODE").alias("GROUP_CODE"), "BAL")
    totals = members.groupBy("GROUP_CODE").agg(F.count("*").alias("N_CUSTOMERS"), _total("decimal(38,2)").alias("GROUP_BAL_VND"))
    return members.join(totals, "GROUP_CODE").select("CST_CODE", "GROUP_CODE", "N_CUSTOMERS", "GROUP_BAL_VND")


def restructured_loans(loans: DataFrame, terms: DataFrame, ledger: DataFrame) -> DataFrame:
    """Live loans that were restructured, how often, whether interest was relieved, and their balance.

    The terms of a loan are those agreed for one of its start dates. The largest number counts, rounded to a whole one.
    """
    agreed = terms.groupBy(F.col("CONTRACT_REF_NO").alias("AR_CODE"), F.col("MOV_DATE").alias("START")).agg(
        F.max(C.to_decimal("SO_LAN_CO_CAU", C.COUNT_DEC)).alias("N"), F.max(F.col("CO_CAU_NO_MIEN_GIAM_LAI") == "Y").alias("RELIEF"))
    starts = loans.select(F.col("RECID").alias("AR_CODE"), start_date().alias("START")).distinct()
    found = starts.join(agreed, ["AR_CODE", "START"]).groupBy("AR_CODE").agg(
        F.max("N").alias("N_RESTRUCTURINGS"), F.when(F.max("RELIEF"), "Y").otherwise("N").alias("INT_RELIEF")).where("N_RESTRUCTURINGS > 0")
    balances = ledger.select(F.col("APP_ID").alias("AR_CODE"), _amount()).groupBy("AR_CODE").agg(F.sum("BAL").alias("BAL"))
    balance = F.coalesce("BAL", F.lit(0)).cast("decimal(28,2)").alias("BAL_VND")
    return found.join(balances, "AR_CODE", "left").select("AR_CODE", "N_RESTRUCTURINGS", "INT_RELIEF", balance)


def promotion_loan_book(loans: DataFrame, customers: DataFrame, promotions: DataFrame, loan_types: DataFrame, ledger: DataFrame) -> DataFrame:
    """Contracts and balance per promotion programme; a loan counts under every code that it has, or under NULL.

    A loan has the promotions recorded for its front-office reference. Its own types count as well: for a retail
    customer where no first promotion is recorded, for any other known segment where no second one is. The matches
    of each lookup are reduced to codes and flags before they meet, so they never multiply.
    """
    rows = loans.select("RECID", "ACC_FCC", "CUSTOMER_ID").distinct()
    recorded = promotions.groupBy(F.col("CONTRACT_REF_NO").alias("REF")).agg(
        F.max(F.col("CT_KHUYEN_MAI_CHO_VAY").isNull()).alias("NO_FIRST"), F.max(F.col("CTKM2").isNull()).alias("NO_SECOND"))
    segments = customers.groupBy(F.col("RECID").alias("CST")).agg(
        F.max(F.col("KHOI") == config.RETAIL_SEGMENT).alias("RETAIL"), F.max(F.col("KHOI") != config.RETAIL_SEGMENT).alias("OTHER"))
    known = left_lookup(left_lookup(rows, recorded, [("ACC_FCC", "REF")]), segments, [("CUSTOMER_ID", "CST")])
    missing = lambda flag: F.coalesce(flag, F.lit(True))
    typed = known.where((missing("NO_FIRST") & F.col("RETAIL")) | (missing("NO_SECOND") & F.col("OTHER"))).select("RECID").distinct()
    types = loan_types.where("MB_LD_TYPE is not null").select(F.col("LD_ID").alias("RECID"), F.col("MB_LD_TYPE").alias("PROM_CODE")).distinct()
    programmes = promotions.where("CT_KHUYEN_MAI_CHO_VAY is not null").select(F.col("CONTRACT_REF_NO").alias("ACC_FCC"), F.col("CT_KHUYEN_MAI_CHO_VAY").alias("PROM_CODE")).distinct()
    codes = typed.join(types, "RECID").unionByName(rows.join(programmes, "ACC_FCC").select("RECID", "PROM_CODE")).distinct()
    balances = ledger.select(F.col("APP_ID").alias("RECID"), _amount()).groupBy("RECID").agg(F.sum("BAL").alias("BAL"))
    book = rows.select("RECID").distinct().join(codes, "RECID", "left").join(balances, "RECID", "left")
    return book.groupBy("PROM_CODE").agg(F.count("*").alias("N_CONTRACTS"), _total())
