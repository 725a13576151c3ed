"""Jobs: each builds one table or report from a bronze folder for one business date.

Every job takes ``(spark, bronze_root)`` and keyword parameters with the
defaults of the daily run (business date ``as_of``, run time ``run_ts``) and
returns a lazy DataFrame; nothing runs until the caller writes or collects it.
``bronze_root`` holds one Parquet table per bronze table (a file
``<name>.parquet`` or a folder ``<name>/`` partitioned by ``ETL_BATCH_ID``).

``Layer`` memoises the inputs and intermediate tables of one run. Tables
built on other silver tables (the interface export, the dimension, the audit
suite) read those from storage, as the daily refresh does: each silver table
is written once to the session's shared folder and read back, so its plan is
computed once instead of being copied into every join that uses it.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart import config
from loanmart.plans import bronze_checks, contracts, credit_risk, interface, loan_book, loan_history, quarantine, recon, satellites, source_checks
from loanmart.plans import history as hist
from loanmart.sources import storage
from loanmart.sources.bronze import load_current, path_exists, read_bronze
from loanmart.sources.reports import append_report
from loanmart.sources.views import save_keyed_table

AS_OF = config.DEFAULT_AS_OF
RUN_TS = config.DEFAULT_RUN_TS
#: The tables for which the sources report how many rows they sent.
COUNTED_TABLES = (*config.CORE_TABLES, "loan_disbursement", "los_facility", "los_product")


class LazyInputs:
    """The contract builders' inputs, each table read and filtered on first use only."""

    TABLES = {
        "loans": "ld_loans", "loans_his": "ld_loans_his", "master": "contract_master", "terms": "los_terms",
        "customers": "cif_customers", "due_items": "pd_due_items", "dues": "pd_dues",
        "disbursements": "loan_disbursement", "facilities": "los_facility", "products": "los_product",
        "channel_attrs": "col_udf_value", "contract_attrs": "contract_udf_map", "promotions": "contract_udfield_hist",
        "savings": "saving_multi", "restructurings": "rt_contract_udfield_hist", "movements": "saoke_mvmt",
    }

    def __init__(self, layer: "Layer"):
        self._layer = layer

    def __getattr__(self, attr: str) -> DataFrame:
        if attr not in LazyInputs.TABLES:
            raise AttributeError(attr)
        return self._layer.current(LazyInputs.TABLES[attr])


class Layer:
    """Current bronze rows and the silver/gold tables derived from them, for one business date."""

    def __init__(self, spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS):
        self.spark, self.root, self.as_of, self.run_ts = spark, bronze_root, as_of, run_ts
        self._cur: dict[str, DataFrame] = {}
        self._stored: dict[str, DataFrame] = {}
        self._storing = RLock()

    def stored(self, name: str) -> DataFrame:
        """Silver table ``name`` written once to the shared folder and read back, also when several threads need it."""
        with self._storing:
            if name not in self._stored:
                self._stored[name] = storage.stage(getattr(self, name), self.spark, name)
            return self._stored[name]

    def current(self, name: str) -> DataFrame:
        if name not in self._cur:
            required = name in config.CORE_TABLES
            self._cur[name] = load_current(self.spark, self.root, name, self.as_of, required=required)
        return self._cur[name]

    @cached_property
    def inputs(self) -> "LazyInputs":
        return LazyInputs(self)

    @cached_property
    def ar_bal(self) -> DataFrame:
        return satellites.ar_bal(self.current("crb_ledger"), self.run_ts)

    @cached_property
    def ar_rate_hist(self) -> DataFrame:
        return satellites.ar_rate_hist(self.current("ld_loans"), self.current("los_terms"), self.as_of, self.run_ts)

    @cached_property
    def ar_dlq_smy(self) -> DataFrame:
        return satellites.ar_dlq_smy(self.current("pd_due_items"), self.current("pd_dues"), self.run_ts)

    @cached_property
    def ou(self) -> DataFrame:
        return satellites.ou(self.current("company_branches"), self.as_of, self.run_ts)

    @cached_property
    def exg_rate(self) -> DataFrame:
        return satellites.exg_rate(self.current("fx_currency"), self.current("fx_currency_his"), self.as_of, self.run_ts)

    @cached_property
    def ast_ar_int_smy(self) -> DataFrame:
        return satellites.ast_ar_int_smy(self.current("crb_ledger"), self.current("stmt_entries"), self.run_ts)

    @cached_property
    def days_past_due(self) -> DataFrame:
        return satellites.days_past_due(self.ar_dlq_smy, self.as_of)

    @cached_property
    def interest_totals(self) -> DataFrame:
        return satellites.interest_totals(self.ast_ar_int_smy)

    @cached_property
    def contract_base(self) -> DataFrame:
        return contracts.contract_base(self.inputs)

    @cached_property
    def past_due_rows(self) -> DataFrame:
        return contracts.past_due_rows(self.inputs)

    @cached_property
    def loan_ar(self) -> DataFrame:
        return contracts.loan_ar(
            self.inputs, self.as_of, self.run_ts, base=self.stored("contract_base"), past_due=self.stored("past_due_rows")
        )

    @cached_property
    def loan_ar_prfl(self) -> DataFrame:
        return contracts.loan_ar_prfl(
            self.inputs, self.as_of, self.run_ts, base=self.stored("contract_base"), past_due=self.stored("past_due_rows")
        )

    @cached_property
    def dim_loan_ar(self) -> DataFrame:
        loan_ar = self._stored.get("loan_ar", self.loan_ar)
        return contracts.dim_loan_ar(loan_ar, self.loan_ar_prfl, self.as_of, self.run_ts)

    @cached_property
    def intf_loan_ar(self) -> DataFrame:
        st = self.stored
        return interface.intf_loan_ar(
            st("loan_ar"), self.ar_bal, self.loan_ar_prfl, self.ar_rate_hist,
            satellites.days_past_due(st("ar_dlq_smy"), self.as_of), satellites.interest_totals(self.ast_ar_int_smy),
            self.as_of, self.run_ts,
        )


# --- satellites ------------------------------------------------------------------

def _store(layer: Layer, name: str, warehouse_root: str | None) -> DataFrame:
    """Overwrite a daily table for the layer's business date and return its stored rows. Without a
    warehouse, the table goes to a new folder under the shared one."""
    root = warehouse_root or storage.new_folder(layer.spark, "warehouse")
    return recon.store_table(getattr(layer, name), layer.spark, root, name, layer.as_of)


def ar_bal(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS,
           warehouse_root: str | None = None) -> DataFrame:
    """Balance satellite (one row per LD/PD ledger line)."""
    return _store(Layer(spark, bronze_root, as_of, run_ts), "ar_bal", warehouse_root)


def ar_rate_hist(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS,
                 warehouse_root: str | None = None) -> DataFrame:
    """Rate satellite (live loans matched to the terms of their start date)."""
    return _store(Layer(spark, bronze_root, as_of, run_ts), "ar_rate_hist", warehouse_root)


def ar_dlq_smy(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS,
               warehouse_root: str | None = None) -> DataFrame:
    """Delinquency satellite (one row per past-due contract with open arrears)."""
    return _store(Layer(spark, bronze_root, as_of, run_ts), "ar_dlq_smy", warehouse_root)


def ou(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS,
       warehouse_root: str | None = None) -> DataFrame:
    """Branch satellite."""
    return _store(Layer(spark, bronze_root, as_of, run_ts), "ou", warehouse_root)


def exg_rate(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS,
             warehouse_root: str | None = None) -> DataFrame:
    """Exchange-rate satellite (latest rate per currency)."""
    return _store(Layer(spark, bronze_root, as_of, run_ts), "exg_rate", warehouse_root)


def ast_ar_int_smy(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS,
                   warehouse_root: str | None = None) -> DataFrame:
    """Interest satellite (one row per LD/PD ledger line)."""
    return _store(Layer(spark, bronze_root, as_of, run_ts), "ast_ar_int_smy", warehouse_root)


def repaid_interest(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Interest repaid per loan or past-due reference."""
    return satellites.repaid_interest(load_current(spark, bronze_root, "stmt_entries", as_of))


def days_past_due(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Days overdue per parent loan."""
    return Layer(spark, bronze_root, as_of, run_ts).days_past_due


def interest_totals(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Interest totals per parent loan."""
    return Layer(spark, bronze_root, as_of, run_ts).interest_totals


def overdue_buckets(
    spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, edges=config.DEFAULT_BUCKET_EDGES
) -> DataFrame:
    """Open arrears per days-overdue bucket."""
    return satellites.overdue_buckets(Layer(spark, bronze_root, as_of).ar_dlq_smy, as_of, edges)


def latest_dues(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Latest unreversed version of each past-due item and pay type."""
    return satellites.latest_dues(load_current(spark, bronze_root, "pd_due_items", as_of))


def ar_dlq_smy_latest_versions(
    spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS
) -> DataFrame:
    """Delinquency summary from latest unreversed due-item versions only."""
    lay = Layer(spark, bronze_root, as_of, run_ts)
    return satellites.ar_dlq_smy_latest_versions(lay.current("pd_due_items"), lay.current("pd_dues"), run_ts)


def exg_rate_history(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Every exchange-rate version to VND."""
    lay = Layer(spark, bronze_root, as_of, run_ts)
    return satellites.exg_rate_history(lay.current("fx_currency"), lay.current("fx_currency_his"), as_of, run_ts)


def exg_rate_as_of(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Exchange rate to VND as known at the end of the business day."""
    lay = Layer(spark, bronze_root, as_of)
    return satellites.exg_rate_as_of(lay.current("fx_currency"), lay.current("fx_currency_his"), as_of)


def exg_rate_live(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Simpler exchange-rate table from live rows only."""
    return satellites.exg_rate_live(load_current(spark, bronze_root, "fx_currency", as_of), as_of)


def ar_rate_all_terms(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Simpler rate table: every live loan with every terms row of the contract."""
    lay = Layer(spark, bronze_root, as_of)
    return satellites.ar_rate_all_terms(lay.current("ld_loans"), lay.current("los_terms"))


def ou_int_key(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Simpler branch table with an integer key and timestamp validity."""
    return satellites.ou_int_key(load_current(spark, bronze_root, "company_branches", as_of), run_ts)


# --- contracts ---------------------------------------------------------------------

def first_branch(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Branch that first booked each live contract."""
    return contracts.first_branch(load_current(spark, bronze_root, "ld_loans", as_of))


def history_only_contracts(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """History versions of contracts that are no longer live."""
    lay = Layer(spark, bronze_root, as_of)
    return contracts.history_only_contracts(lay.current("ld_loans_his"), lay.current("ld_loans"))


def closed_contracts(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Latest unreversed version of contracts that exist only in history."""
    lay = Layer(spark, bronze_root, as_of)
    return contracts.closed_contracts(lay.current("ld_loans_his"), lay.current("ld_loans"))


def latest_contract_master(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Highest numeric version of each front-office contract."""
    return contracts.latest_contract_master(load_current(spark, bronze_root, "contract_master", as_of))


def rate_change_counts(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Interest-rate changes across each contract's history versions."""
    return contracts.rate_change_counts(load_current(spark, bronze_root, "ld_loans_his", as_of))


def loan_ar(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Contract master (live, history-only and past-due contracts)."""
    return Layer(spark, bronze_root, as_of, run_ts).loan_ar


def loan_ar_prfl(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Contract profile."""
    return Layer(spark, bronze_root, as_of, run_ts).loan_ar_prfl


def dim_loan_ar(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Gold loan dimension."""
    return Layer(spark, bronze_root, as_of, run_ts).dim_loan_ar


def dim_loan_ar_basic(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Simpler gold dimension with an underscore key and timestamp validity."""
    lay = Layer(spark, bronze_root, as_of, run_ts)
    return contracts.dim_loan_ar_basic(lay.loan_ar, lay.loan_ar_prfl, as_of, run_ts)


def intf_loan_ar(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Wide interface export per contract."""
    return Layer(spark, bronze_root, as_of, run_ts).intf_loan_ar


def intf_from_balances(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Interface export driven by balance lines with a contract, a profile and a rate."""
    lay = Layer(spark, bronze_root, as_of, run_ts)
    return interface.intf_from_balances(
        lay.loan_ar, lay.ar_bal, lay.loan_ar_prfl, lay.ar_rate_hist,
        satellites.days_past_due(lay.stored("ar_dlq_smy"), as_of), satellites.interest_totals(lay.ast_ar_int_smy),
        as_of, run_ts,
    )


def intf_from_keyed_tables(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS,
                           prefix: str = "loan_keyed_") -> DataFrame:
    """``intf_from_balances`` over catalog tables kept in buckets by contract id, so that its joins need no shuffle.

    The tables, named with ``prefix``, are stored first and serve any further join by contract."""
    lay = Layer(spark, bronze_root, as_of, run_ts)
    keyed = lambda table, name, key="AR_ID": save_keyed_table(table, prefix + name, key)
    return interface.intf_from_balances(
        keyed(lay.loan_ar, "loan_ar"), keyed(lay.ar_bal, "ar_bal"), keyed(lay.loan_ar_prfl, "loan_ar_prfl"), keyed(lay.ar_rate_hist, "ar_rate_hist"),
        keyed(lay.days_past_due, "days_past_due", "ORIG_AR_ID"), keyed(lay.interest_totals, "interest_totals", "ORIG_AR_ID"), as_of, run_ts,
    )


def intf_with_repeats(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Interface export with the number of rows that each line stands for when every match of every lookup counts."""
    lay = Layer(spark, bronze_root, as_of, run_ts)
    st = lay.stored
    return interface.intf_with_repeats(st("loan_ar"), lay.ar_bal, lay.loan_ar_prfl, lay.ar_rate_hist, st("ar_dlq_smy"), lay.interest_totals,
                                       lay.exg_rate, lay.ou, as_of, run_ts)


def duplicate_ar_ids(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Contract ids that occur more than once in the contract master or profile."""
    lay = Layer(spark, bronze_root, as_of)
    return contracts.duplicate_ar_ids(lay.loan_ar, lay.loan_ar_prfl)


# --- bronze checks -------------------------------------------------------------------

def _all(spark: SparkSession, root: str, names=config.CORE_TABLES) -> dict[str, DataFrame]:
    return {n: read_bronze(spark, root, n) for n in names}


def _cur(spark: SparkSession, root: str, as_of: _dt.date, names=config.CORE_TABLES) -> dict[str, DataFrame]:
    return {n: load_current(spark, root, n, as_of) for n in names}


def bronze_batch_counts(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Per-load row, distinct-row and key counts of every bronze table."""
    return bronze_checks.bronze_batch_counts(_all(spark, bronze_root))


def bronze_schema_check(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Declared against present columns, types and NULL counts of every bronze table."""
    return bronze_checks.bronze_schema_check(spark, bronze_root, config.CORE_TABLES)


def bronze_blank_keys(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS,
                      report_root: str | None = None, gate: bool = False) -> DataFrame:
    """Missing or blank keys of the loan, contract-master and customer tables, as saved in the check reports."""
    names = [n for n, _ in bronze_checks.BLANK_KEY_TABLES]
    report = bronze_checks.bronze_blank_keys(_cur(spark, bronze_root, as_of, names), as_of, run_ts)
    return append_report(report, spark, "bronze_blank_keys", as_of, report_root, gate)


def bronze_duplicate_keys(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Key values on more than one current row."""
    return bronze_checks.bronze_duplicate_keys(_cur(spark, bronze_root, as_of))


def distinct_key_counts(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Rows and distinct keys of each table's current rows."""
    return bronze_checks.distinct_key_counts(_cur(spark, bronze_root, as_of))


def approx_distinct_keys(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Estimated distinct keys per table and batch."""
    return bronze_checks.approx_distinct_keys(_all(spark, bronze_root))


def amount_control_totals(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Amount control totals per bronze load."""
    return bronze_checks.amount_control_totals(_all(spark, bronze_root, tuple(bronze_checks.AMOUNT_COLUMNS)))


def late_arrival_rows(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Rows that a reload of a day-scanned batch picked up and its earlier load missed."""
    names = [t.name for t in config.CATALOGUE if t.day_scanned and t.name in config.CORE_TABLES]
    return bronze_checks.late_arrival_rows(_all(spark, bronze_root, names))


def satellite_layer_checks(
    spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS,
    report_root: str | None = None, gate: bool = False,
) -> DataFrame:
    """Balance, interest, branch and exchange-rate satellites against bronze, as saved in the check reports."""
    lay = Layer(spark, bronze_root, as_of, run_ts)
    c = lay.current
    report = bronze_checks.satellite_layer_checks(
        spark, c("crb_ledger"), c("company_branches"), c("fx_currency"), c("fx_currency_his"), lay.ar_bal,
        lay.ast_ar_int_smy, lay.ou, lay.exg_rate, as_of, run_ts,
    )
    return append_report(report, spark, "satellite_layer_checks", as_of, report_root, gate)


def source_count_check(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, counts_root: str | None = None,
                       report_root: str | None = None, gate: bool = False) -> DataFrame:
    """Rows that each source reports having sent against the rows in bronze, per table and batch.

    Counts per load are kept under ``counts_root``: after the first run, only the loads of ``as_of`` are read."""
    first = counts_root is None or not path_exists(spark, counts_root)
    counts_root = counts_root or storage.new_folder(spark, "load_counts")
    loads = source_checks.store_load_counts(_all(spark, bronze_root, COUNTED_TABLES), counts_root, None if first else as_of)
    reported = spark.read.parquet(f"{bronze_root.rstrip('/')}/source_counts.parquet")
    return append_report(source_checks.source_count_check(reported, loads), spark, "source_count_check", as_of, report_root, gate)


def rate_row_check(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Rows per contract in the rate table against the rate changes in its source versions."""
    lay = Layer(spark, bronze_root, as_of)
    return source_checks.rate_row_check(lay.ar_rate_hist, contracts.rate_change_counts(lay.current("ld_loans_his")))


def export_source_check(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS,
                        report_root: str | None = None, gate: bool = False) -> DataFrame:
    """Contracts of the three contract sources against those that reach the interface export."""
    lay = Layer(spark, bronze_root, as_of, run_ts)
    report = source_checks.export_source_check(lay.current("ld_loans"), lay.current("ld_loans_his"), lay.current("pd_dues"), lay.stored("intf_loan_ar"))
    return append_report(report, spark, "export_source_check", as_of, report_root, gate)


# --- loan book reports -------------------------------------------------------------------

def branch_loan_book(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Contracts and balance per branch, and how much of it belongs to loans with open arrears."""
    lay = Layer(spark, bronze_root, as_of)
    return loan_book.branch_loan_book(lay.current("crb_ledger"), lay.current("company_branches"), lay.ar_dlq_smy)


def entry_fx_check(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Foreign-currency entries valued at the exchange rate of their own booking day."""
    lay = Layer(spark, bronze_root, as_of)
    return loan_book.entry_fx_check(lay.current("stmt_entries"), lay.current("fx_currency"), lay.current("fx_currency_his"))


def active_contracts(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, summary_root: str | None = None) -> DataFrame:
    """About how many contracts had account movements in the last 1, 7 and 30 days, for each business day.

    Summaries per batch are kept under ``summary_root``: after the first run, only the entries of ``as_of`` are read."""
    first = summary_root is None or not path_exists(spark, summary_root)
    summary_root = summary_root or storage.new_folder(spark, "activity")
    entries = load_current(spark, bronze_root, "stmt_entries", as_of)
    return loan_book.active_contracts(loan_book.store_activity(entries, summary_root, None if first else as_of), as_of)


def customer_peak_exposure(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """The largest amount that each customer's live loans reach at one time, and when."""
    return loan_book.customer_peak_exposure(load_current(spark, bronze_root, "ld_loans", as_of))


# --- credit risk -------------------------------------------------------------------------

def loan_debt_groups(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Every contract in a debt group by days overdue, raised to the worst group of its customer."""
    lay = Layer(spark, bronze_root, as_of)
    return credit_risk.loan_debt_groups(lay.current("crb_ledger"), lay.ar_dlq_smy, as_of)


def connected_borrowers(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Customers connected through shared credit facilities, with each group's total balance."""
    c = Layer(spark, bronze_root, as_of).current
    return credit_risk.connected_borrowers(c("ld_loans"), c("loan_disbursement"), c("crb_ledger"))


def restructured_loans(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Restructured live loans with their number of restructurings, interest relief and balance."""
    c = Layer(spark, bronze_root, as_of).current
    return credit_risk.restructured_loans(c("ld_loans"), c("los_terms"), c("crb_ledger"))


def unreadable_values(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, quarantine_root: str | None = None) -> DataFrame:
    """Source values that typed tables would turn into NULL. Their rows are kept under ``quarantine_root``."""
    root = quarantine_root or storage.new_folder(spark, "quarantine")
    return quarantine.unreadable_values(_cur(spark, bronze_root, as_of, quarantine.TABLES), root, as_of)


# --- history ---------------------------------------------------------------------------

def loan_history_all_days(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, history_root: str | None = None) -> DataFrame:
    """Full history of live loans, each state with its validity, brought up to ``as_of``.

    The history stored under ``history_root`` is extended by the batches since its last day. Without one, it is built
    in a new folder: up to the batch before the last, then extended by the last."""
    loans = load_current(spark, bronze_root, "ld_loans", as_of)
    if history_root is None:
        history_root = storage.new_folder(spark, "loan_history")
        days = [r[0] for r in loans.select("ETL_BATCH_ID").distinct().orderBy("ETL_BATCH_ID").collect()]
        for day in days[-2:-1]:
            loan_history.extend_history(loans.where(F.col("ETL_BATCH_ID") <= day), history_root, _dt.date.fromisoformat(day))
    return loan_history.extend_history(loans, history_root, as_of)


def ou_scd1_merge(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, previous: _dt.date | None = None,
                  run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Branch table kept current by key from the previous business day to ``as_of``."""
    return hist.branch_scd1(spark, bronze_root, previous or as_of - _dt.timedelta(days=1), as_of, run_ts)


def branch_name_scd2(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, previous: _dt.date | None = None) -> DataFrame:
    """Full history of branch names over the previous business day and ``as_of``."""
    return hist.branch_scd2(spark, bronze_root, previous or as_of - _dt.timedelta(days=1), as_of)


def validity_overlap_check(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, previous: _dt.date | None = None) -> DataFrame:
    """Overlapping validity intervals in the branch-name history (none when correct)."""
    h = branch_name_scd2(spark, bronze_root, as_of, previous)
    return hist.validity_overlaps(h, ["OU_CODE"], "SYS_EFF_DT", "SYS_EXP_DT").select(
        "OU_CODE", "SYS_EFF_DT", "SYS_EXP_DT", "OTHER_EFF_DT", "OTHER_EXP_DT"
    )


def _previous(as_of: _dt.date, previous: _dt.date | None) -> _dt.date:
    return previous or as_of - _dt.timedelta(days=1)


def loan_ar_scd1_merge(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, previous: _dt.date | None = None,
                       run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Contract master kept current by contract id: the stored table of the previous business
    day merged with the contracts of ``as_of`` (all rows of a contract are replaced together),
    written to a new location."""
    day1 = _previous(as_of, previous)
    stored = storage.stage(Layer(spark, bronze_root, day1, run_ts).loan_ar, spark, "loan_ar")
    snapshot = Layer(spark, bronze_root, as_of, run_ts).loan_ar
    merged = hist.scd1_merge(stored.drop("SYS_UDT_DT"), snapshot.drop("SYS_EFF_DT", "SYS_EXP_DT", "SYS_UDT_DT"),
                             ["AR_ID"], as_of, run_ts)
    return storage.stage(merged, spark, "loan_ar_scd1").select(*snapshot.columns)


DIM_TRACKED = list(contracts.DIM_COLUMNS[1:]) + ["AR_LCS_TP_CODE", "PROM_CODE", "PROM_CODE_2"]
RATE_TRACKED = [
    "AR_CODE", "INT_RATE_VARIABLITY_TP_CODE", "INT_RATE_EFF_DT", "EFF_RATE_PCT", "SPRD_RATE_PCT", "PNY_RATE",
    "ODUE_INT_RATE", "MRGN_RATE",
]


def _row_version_history(snapshot_of, id_col: str, tracked: list[str], previous: _dt.date, as_of: _dt.date,
                         spark: SparkSession, purpose: str, stored: DataFrame | None) -> DataFrame:
    if stored is None:
        first = hist.row_versions(snapshot_of(previous), id_col, tracked)
        stored = storage.stage(hist.open_history(first, previous), spark, purpose)
    snapshot = hist.row_versions(snapshot_of(as_of), id_col, tracked)
    merged = hist.scd2_merge(stored, snapshot, [id_col, "ROW_HASH"], tracked, as_of)
    return storage.stage(merged, spark, purpose).select(id_col, "ROW_HASH", *tracked, "SYS_EFF_DT", "SYS_EXP_DT")


def dim_loan_ar_scd2(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, previous: _dt.date | None = None,
                     run_ts: _dt.datetime = RUN_TS, stored: DataFrame | None = None) -> DataFrame:
    """History of the loan dimension: each distinct dimension row of a contract is a version; one
    that changed or vanished is closed on ``as_of`` and its successor opened.

    ``stored`` is the history so far (an earlier result), which keeps growing day by day; without
    it, a history is started from the dimension of the ``previous`` business day."""
    return _row_version_history(lambda d: Layer(spark, bronze_root, d, run_ts).dim_loan_ar, "AR_ID", DIM_TRACKED,
                                _previous(as_of, previous), as_of, spark, "dim_loan_ar_hist", stored)


def rate_hist_scd2(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, previous: _dt.date | None = None,
                   run_ts: _dt.datetime = RUN_TS, stored: DataFrame | None = None) -> DataFrame:
    """History of contract rates: a rate row is closed on ``as_of`` when any of its rates changed,
    and its successor opened. ``stored`` is the history so far, as in ``dim_loan_ar_scd2``."""
    return _row_version_history(lambda d: Layer(spark, bronze_root, d, run_ts).ar_rate_hist, "AR_ID", RATE_TRACKED,
                                _previous(as_of, previous), as_of, spark, "rate_hist", stored)


def rate_overlap_periods(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, stored: DataFrame | None = None) -> DataFrame:
    """Periods in which a contract has several rates at once, in the rate history of ``rate_hist_scd2``."""
    return hist.overlap_periods(rate_hist_scd2(spark, bronze_root, as_of, stored=stored), ["AR_CODE"])


def loan_ar_schema_check(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Contract master and loan dimension against their declared columns, types and non-null flags."""
    lay = Layer(spark, bronze_root, as_of, run_ts)
    # The dimension is built on the stored contract master, so that this is computed once.
    return recon.contract_check(spark, lay.stored("loan_ar"), "loan_ar", recon.LOAN_AR_CONTRACT).unionByName(
        recon.contract_check(spark, lay.dim_loan_ar, "dim_loan_ar", recon.DIM_LOAN_AR_CONTRACT)
    )


def layer_totals_check(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Silver against bronze: control totals and missing keys."""
    lay = Layer(spark, bronze_root, as_of, run_ts)
    c = lay.current
    return recon.layer_totals_check(
        spark, c("crb_ledger"), c("company_branches"), c("fx_currency"), c("fx_currency_his"), c("ld_loans"),
        lay.ar_bal, lay.ast_ar_int_smy, lay.ou, lay.exg_rate, lay.loan_ar, as_of, run_ts,
    )


def recon_audit_suite(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS,
                      report_root: str | None = None, gate: bool = False) -> DataFrame:
    """The twelve-check audit report over bronze, silver and gold for one business date, as saved in the check reports.

    It builds the tables that it checks; ``audit_stored`` reads those of a warehouse instead."""
    lay = Layer(spark, bronze_root, as_of, run_ts)
    c = lay.current
    report = recon.audit_suite(
        spark, c("ld_loans"), c("contract_master"), c("cif_customers"), lay.stored("loan_ar"), lay.loan_ar_prfl,
        lay.intf_loan_ar, lay.dim_loan_ar, as_of, run_ts,
    )
    return append_report(report, spark, "recon_audit_suite", as_of, report_root, gate)


def refresh_all(spark: SparkSession, bronze_root: str, as_of: _dt.date = AS_OF, run_ts: _dt.datetime = RUN_TS,
                warehouse_root: str | None = None, gate: bool = False) -> DataFrame:
    """Build and store all ten silver and gold tables for ``as_of``, then the audit report.

    Without ``warehouse_root`` the tables go to a new folder under the
    session's shared folder. Returns the stored audit report; with ``gate``, fails
    after storing it if any row is FAIL.
    """
    root = warehouse_root or storage.new_folder(spark, "warehouse")
    return recon.refresh_all(spark, bronze_root, root, as_of, run_ts, gate)


def audit_stored(spark: SparkSession, bronze_root: str, warehouse_root: str, as_of: _dt.date = AS_OF,
                 run_ts: _dt.datetime = RUN_TS, gate: bool = True) -> DataFrame:
    """Audit the tables stored for ``as_of``, store the report, then fail if any check failed."""
    return recon.audit_stored(spark, bronze_root, warehouse_root, as_of, run_ts, gate)
