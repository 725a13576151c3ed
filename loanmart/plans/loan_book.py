"""Reports on the loan book: balances per branch, and entries valued at the rate of their day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanmart import config
from loanmart.functions import columns as C
from loanmart.operators.asof import join_as_of
from loanmart.sources import storage
from loanmart.sources.bronze import BATCH


#: Days up to the business date over which active contracts are counted.
PERIODS = (1, 7, 30)
#: A sketch of 2 ** 15 registers has a standard error of 0.6 %.
SKETCH_BITS = 15


def contract_of(code: str) -> Column:
    """The loan behind a ledger or past-due id: a loan and its past-due record are one contract."""
    return C.prefix(C.parent_contract(code), 14)


def branch_loan_book(ledger: DataFrame, branches: DataFrame, overdue: DataFrame) -> DataFrame:
    """Contracts and balance in VND per branch, and the part of contracts with open arrears.

    ``overdue`` is the delinquency table. Amounts that aren't numbers count as 0, exact repeats each time.
    """
    late = overdue.select(contract_of("AR_CODE").alias("CONTRACT")).distinct().withColumn("LATE", F.lit(True))
    lines = ledger.where(F.col("APP_CODE").isin("LD", "PD")).select(
        F.col("CO_CODE").alias("OU_CODE"), contract_of("APP_ID").alias("CONTRACT"), F.coalesce(C.to_decimal("AMOUNT_LCY"), F.lit(0)).alias("BAL"))
    # One row per branch and contract first: a large branch or contract is summed before it is shuffled.
    contracts = lines.groupBy("OU_CODE", "CONTRACT").agg(F.sum("BAL").alias("BAL")).join(late, "CONTRACT", "left")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("decimal(28,2)")
    book = contracts.groupBy("OU_CODE").agg(
        F.count("CONTRACT").alias("N_CONTRACTS"), total("BAL").alias("BAL_VND"),
        F.count_if("LATE").alias("N_OVERDUE"), total(F.when(F.col("LATE"), F.col("BAL"))).alias("OVERDUE_BAL_VND"))
    names = branches.groupBy(F.col("RECID").alias("OU_CODE")).agg(F.max("COMPANY_NAME").alias("OU_NM"))
    return book.join(names, "OU_CODE", "left").select("OU_CODE", "OU_NM", "N_CONTRACTS", "BAL_VND", "N_OVERDUE", "OVERDUE_BAL_VND")


def entry_fx_check(entries: DataFrame, fx: DataFrame, fx_his: DataFrame) -> DataFrame:
    """Each foreign-currency entry at the exchange rate known at the end of its booking day, against the VND booked.

    The highest version stamped by then counts; between equal ones, the latest stamp, then the highest rate. A rate that
    is missing or no number is 1; without a version by then, the rate and what follows from it are NULL.
    """
    version = lambda table, code, number: table.select(
        code.alias("CURRENCY"), number.alias("VERSION"), C.compact_stamp("DATE_TIME").alias("STAMP"),
        F.coalesce(C.first_item("MID_REVAL_RATE"), F.lit(1)).cast(C.FX_RATE).alias("RATE"))
    versions = version(fx, F.col("ID"), F.lit(config.LIVE_RATE_VERSION)).unionByName(version(fx_his, C.strip_version("ID"), C.to_int("CURR_NO"))).where("VERSION is not null")
    rows = entries.where(F.col("CURRENCY") != config.LOCAL_CURRENCY).select(
        "RECID", "CURRENCY", C.compact_date("BOOKING_DATE").alias("BOOKING_DT"), C.to_decimal("AMOUNT_FCY").alias("AMOUNT_FCY"), C.to_decimal("AMOUNT_LCY").alias("BOOKED_LCY"))
    rows = rows.withColumn("DAY_END", F.date_add("BOOKING_DT", 1).cast("timestamp"))
    rated = join_as_of(rows, ["CURRENCY"], "DAY_END", versions, "STAMP", F.struct("VERSION", "STAMP", "RATE"), "FOUND").withColumn("MID_RATE", F.col("FOUND.RATE"))
    valued = rated.withColumn("EXPECTED_LCY", F.round(F.col("AMOUNT_FCY") * F.col("MID_RATE"), 2).cast("decimal(38,2)"))
    return valued.select("RECID", "CURRENCY", "BOOKING_DT", "AMOUNT_FCY", "MID_RATE", "EXPECTED_LCY", "BOOKED_LCY",
                         (F.col("BOOKED_LCY") - F.col("EXPECTED_LCY")).cast("decimal(38,2)").alias("VARIANCE"))


def store_activity(entries: DataFrame, root: str, day: _dt.date | None = None) -> DataFrame:
    """Summarise account movements per batch and booking day, and keep the summaries under ``root``.

    Each holds the number of entries on loans and past-due records and a sketch of the distinct contracts. With
    ``day``, only entries of that batch are read and its summary is replaced. Returns all summaries.
    """
    if day is not None:
        entries = entries.where(F.col(BATCH) == day.isoformat())
    on_loans = ~F.coalesce(F.col("RECID").startswith("F"), F.lit(False)) & (F.col("OUR_REFERENCE").startswith("LD") | F.col("OUR_REFERENCE").startswith("PD"))
    booked = entries.where(on_loans).withColumn("BUSINESS_DATE", C.compact_date("BOOKING_DATE")).where("BUSINESS_DATE is not null")
    summary = booked.groupBy(BATCH, "BUSINESS_DATE").agg(F.count("*").alias("N_ENTRIES"), F.hll_sketch_agg("OUR_REFERENCE", SKETCH_BITS).alias("CONTRACTS"))
    storage.overwrite_batches(summary, root, day)
    return entries.sparkSession.read.schema(f"BUSINESS_DATE date, N_ENTRIES long, CONTRACTS binary, {BATCH} string").parquet(root)


def active_contracts(summaries: DataFrame, as_of: _dt.date) -> DataFrame:
    """Entries, and about how many distinct contracts had any, over the periods that end on each booking day."""
    days = summaries.where(F.col("BUSINESS_DATE") <= C.date_lit(as_of)).select("BUSINESS_DATE", "N_ENTRIES", "CONTRACTS")
    ends = days.select(F.col("BUSINESS_DATE").alias("END")).distinct()
    # A day counts in the periods that end on it or within the days that follow.
    spread = days.select("*", F.explode(F.array(*map(F.lit, PERIODS))).alias("PERIOD_DAYS")).select(
        "*", F.explode(F.expr("sequence(BUSINESS_DATE, date_add(BUSINESS_DATE, PERIOD_DAYS - 1))")).alias("END"))
    return spread.join(ends, "END").groupBy(F.col("END").alias("BUSINESS_DATE"), F.col("PERIOD_DAYS").cast("int").alias("PERIOD_DAYS")).agg(
        F.sum("N_ENTRIES").alias("N_ENTRIES"), F.hll_sketch_estimate(F.hll_union_agg("CONTRACTS")).cast("double").alias("N_CONTRACTS_APPROX"))


def customer_peak_exposure(loans: DataFrame) -> DataFrame:
    """The largest total of each customer's loans that run at one time, in VND, and when it is reached.

    Of several rows of a loan the latest counts. Loans are swept day by day: a start adds its amount, an end takes
    it off. Starts and ends are first summed per day, so a customer has at most one row per calendar day.
    """
    amount = F.round(C.to_decimal("AMOUNT") * C.to_decimal("EXCG_RATE", C.FX_RATE), 2).cast("decimal(38,2)")
    rows = loans.select("RECID", "CUSTOMER_ID", C.ledger_date("VALUE_DATE").alias("START"), C.ledger_date("FIN_MAT_DATE").alias("END"), amount.alias("AMOUNT"))
    counted = rows.where("AMOUNT > 0 and END > START").groupBy("RECID").agg(F.max(F.struct("START", "END", "AMOUNT", "CUSTOMER_ID")).alias("LOAN")).select("LOAN.*")
    events = counted.select("CUSTOMER_ID", F.explode(F.array(
        F.struct(F.col("START").alias("DAY"), F.col("AMOUNT").alias("AMOUNT"), F.lit(1).alias("N")),
        F.struct(F.col("END").alias("DAY"), (-F.col("AMOUNT")).cast("decimal(38,2)").alias("AMOUNT"), F.lit(-1).alias("N")))).alias("E"))
    days = events.groupBy("CUSTOMER_ID", "E.DAY").agg(
        F.sum("E.AMOUNT").alias("CHANGE"), F.sum("E.N").alias("N"), F.count_if(F.col("E.N") > 0).alias("STARTED"))
    own = Window.partitionBy("CUSTOMER_ID").orderBy("DAY")
    totals = days.withColumn("TOTAL", F.sum("CHANGE").over(own)).withColumn("RUNNING", F.sum("N").over(own))
    # Where the total stays, the period goes on.
    levels = totals.withColumn("LOANS", F.sum("STARTED").over(Window.partitionBy("CUSTOMER_ID"))).where("CHANGE != 0").withColumn("UNTIL", F.lead("DAY").over(own))
    peak = levels.groupBy("CUSTOMER_ID").agg(F.max("LOANS").alias("N_LOANS"), F.max_by(F.struct("TOTAL", "DAY", "UNTIL", "RUNNING"), F.struct("TOTAL", -F.unix_date("DAY"))).alias("P"))
    return peak.select(F.col("CUSTOMER_ID").alias("CST_CODE"), "N_LOANS", F.col("P.TOTAL").cast("decimal(38,2)").alias("PEAK_AMT_VND"), F.col("P.DAY").alias("PEAK_FROM"),
                       F.col("P.UNTIL").alias("PEAK_TO"), F.col("P.RUNNING").alias("PEAK_LOANS"))
