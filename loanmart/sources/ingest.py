"""Daily ingest of source tables into bronze.

A source table is either *day-scanned* (only rows whose load column falls on
the business day are taken) or a *full extract* (the whole table every day).
Each ingested row is stamped with the load time, the source schema and the
batch (the business day as ``yyyy-MM-dd``). Bronze tables are Parquet folders
partitioned by ``ETL_BATCH_ID``; rerunning a day replaces that day's batch, also
when it now has no rows, and other days are untouched.

Sources are DataFrames, so any Spark source works; ``jdbc_source`` reads a
database table in parallel and pushes the day filter into the database.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanmart import config
from loanmart.functions import columns as C
from loanmart.sources.bronze import BATCH, LOADED, bronze_schema

SourceReader = Callable[[SparkSession, config.BronzeTable, str], DataFrame]


def _day_text(day: _dt.date | str) -> str:
    return day.isoformat() if isinstance(day, _dt.date) else str(day)


def on_day(column: str, day: _dt.date | str) -> Column:
    """Rows whose load column, as text, starts with the day as ``yyyy-MM-dd`` or ``yyyyMMdd``.

    A text test, so other forms and junk never match. NULL dates give NULL, not false, so that
    both tests stay plain enough to reach a JDBC or Parquet scan as pushed filters.
    """
    d = _day_text(day)
    c = F.col(column)
    return c.startswith(d) | c.startswith(d.replace("-", ""))


def audit_stamp(df: DataFrame, source_schema: str, batch: str, load_ts: _dt.datetime) -> DataFrame:
    """Add the three load stamps: load time, source schema and batch."""
    return df.withColumns({
        LOADED: C.ts_lit(load_ts),
        "SRC_SYSTEM": F.lit(source_schema),
        BATCH: F.lit(batch),
    })


def conform(df: DataFrame, spec: config.BronzeTable) -> DataFrame:
    """Select the declared business columns as text, in declared order; a missing column is NULL."""
    present = {c.upper(): c for c in df.columns}
    return df.select(*[
        (F.col(present[c.upper()]).cast(T.StringType()) if c.upper() in present else F.lit(None).cast(T.StringType())).alias(c)
        for c in spec.columns
    ])


def bronze_batch(df: DataFrame, spec: config.BronzeTable, day: _dt.date | str, load_ts: _dt.datetime) -> DataFrame:
    """The bronze rows one run adds for ``day``: the day's rows of a day-scanned table or the
    whole extract of a full table, with the declared columns and the load stamps."""
    d = _day_text(day)
    rows = conform(df, spec)
    if spec.day_scanned:
        rows = rows.where(on_day(spec.load_column, d))
    return audit_stamp(rows, spec.source_schema, d, load_ts)


def bronze_location(bronze_root: str, name: str) -> str:
    return f"{bronze_root.rstrip('/')}/{name}"


@dataclass
class IngestResult:
    table: str
    batch: str
    rows: int


def write_batch(batch_rows: DataFrame, bronze_root: str, name: str, days: Sequence[str]) -> int:
    """Write the batches of ``days`` to the bronze table, replacing those loaded before. A day
    without rows replaces its batch by an empty one.

    Row counts are observed during the write itself, so the data is not read a
    second time to report them.
    """
    obs = Observation(f"ingest_{name}")
    counted = batch_rows.observe(obs, F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(BATCH) == d).alias(d) for d in days])
    (
        counted.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(bronze_location(bronze_root, name))
    )
    found = obs.get
    for day in days:
        if not found.get(day):
            empty = batch_rows.sparkSession.createDataFrame([], batch_rows.drop(BATCH).schema)
            empty.write.mode("overwrite").parquet(f"{bronze_location(bronze_root, name)}/{BATCH}={day}")
    return int(found.get("rows", 0))


def ingest_table(
    spark: SparkSession,
    source: DataFrame,
    name: str,
    day: _dt.date | str,
    bronze_root: str,
    load_ts: _dt.datetime = config.DEFAULT_INGEST_TS,
) -> IngestResult:
    """Ingest one source table for one business day and report the written row count."""
    spec = config.table(name)
    rows = write_batch(bronze_batch(source, spec, day, load_ts), bronze_root, spec.name, [_day_text(day)])
    return IngestResult(spec.name, _day_text(day), rows)


def select_tables(target: str | None = None) -> list[config.BronzeTable]:
    """All catalogue tables, or the one named by its bronze name, source table or ``SCHEMA.TABLE``.
    An unknown name selects nothing."""
    if target is None:
        return list(config.CATALOGUE)
    try:
        return [config.table(target)]
    except KeyError:
        return []


def ingest_sources(
    spark: SparkSession,
    reader: SourceReader,
    day: _dt.date | str,
    bronze_root: str,
    target: str | None = None,
    load_ts: _dt.datetime = config.DEFAULT_INGEST_TS,
    tables: Iterable[config.BronzeTable] | None = None,
) -> list[IngestResult]:
    """Ingest all source tables (or one chosen by name) for a business day.

    Tables are loaded one after the other; the first failure aborts the run
    and propagates, so a partial day is visible and a rerun replaces the
    batches already written.
    """
    d = _day_text(day)
    results = []
    for spec in tables if tables is not None else select_tables(target):
        source = reader(spark, spec, d)
        results.append(ingest_table(spark, source, spec.name, d, bronze_root, load_ts))
    return results


def results_frame(spark: SparkSession, results: list[IngestResult]) -> DataFrame:
    """The per-table written counts of an ingest run, as a DataFrame."""
    schema = T.StructType([
        T.StructField("TABLE_NAME", T.StringType()), T.StructField("ETL_BATCH_ID", T.StringType()),
        T.StructField("ROW_COUNT", T.LongType()),
    ])
    return spark.createDataFrame([(r.table, r.batch, r.rows) for r in results], schema)


# --- backfill ------------------------------------------------------------------------------

def batch_of_day_column(column: str) -> Column:
    """The business day a load-column value starts with, as ``yyyy-MM-dd`` (NULL for other forms)."""
    c = F.col(column)
    dashed = F.substring(c, 1, 10)
    compact = F.substring(c, 1, 8)
    as_dashed = F.concat(F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"), F.substring(c, 7, 2))
    day = (
        F.when(dashed.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), dashed)
        .when(compact.rlike(r"^[0-9]{8}$"), as_dashed)
    )
    return F.when(F.try_to_date(day, "yyyy-MM-dd").isNotNull(), day)


def _days(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    return [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]


def finished_days(spark: SparkSession, progress_path: str) -> set[str]:
    from loanmart.sources.bronze import path_exists

    if not path_exists(spark, progress_path):
        return set()
    return {r[0] for r in spark.read.parquet(progress_path).select("ETL_BATCH_ID").distinct().collect()}


def backfill(
    spark: SparkSession,
    source: DataFrame,
    name: str,
    first: _dt.date,
    last: _dt.date,
    bronze_root: str,
    progress_path: str,
    load_ts: Callable[[_dt.date], _dt.datetime] | None = None,
    days_per_job: int = 31,
) -> list[str]:
    """Backfill a day-scanned table from ``first`` to ``last``, one bronze batch per day.

    Days are loaded in chunks of ``days_per_job``: one Spark job reads the
    source once for the chunk and writes each day as its own ``ETL_BATCH_ID``
    partition (dynamic overwrite, so a day that was written before is
    replaced, never doubled). After each chunk the finished days are appended
    to the progress table at ``progress_path``; a restarted backfill skips
    them. Returns the days loaded by this call.
    """
    spec = config.table(name)
    if not spec.day_scanned:
        raise ValueError(f"{name} is a full extract; backfill applies to day-scanned tables")
    stamp = load_ts or (lambda d: _dt.datetime.combine(d + _dt.timedelta(days=1), _dt.time(2, 0)))
    done = finished_days(spark, progress_path)
    todo = [d for d in _days(first, last) if d.isoformat() not in done]
    loaded: list[str] = []
    rows = conform(source, spec).withColumn("_DAY", batch_of_day_column(spec.load_column))
    for i in range(0, len(todo), days_per_job):
        chunk = todo[i:i + days_per_job]
        texts = [d.isoformat() for d in chunk]
        stamps = F.create_map(*[x for d in chunk for x in (F.lit(d.isoformat()), C.ts_lit(stamp(d)))])
        near = reduce(or_, [on_day(spec.load_column, d) for d in chunk])
        batch_rows = rows.where(near & F.col("_DAY").isin(*texts)).select(
            *spec.columns,
            stamps[F.col("_DAY")].alias(LOADED),
            F.lit(spec.source_schema).alias("SRC_SYSTEM"),
            F.col("_DAY").alias(BATCH),
        )
        write_batch(batch_rows, bronze_root, spec.name, texts)
        marks = spark.createDataFrame([(t,) for t in texts], "ETL_BATCH_ID string")
        marks.write.mode("append").parquet(progress_path)
        loaded.extend(texts)
    return loaded


# --- JDBC ------------------------------------------------------------------------------------

def jdbc_source(
    url: str,
    properties: dict[str, str],
    partitioned: Mapping[str, tuple[str, int, int, int]] | None = None,
    fetch_size: int = 10000,
) -> SourceReader:
    """A reader of ``SCHEMA.TABLE`` over JDBC.

    The day filter of a day-scanned table is a column predicate, which Spark
    pushes into the database query. ``partitioned`` names, per bronze table, a
    numeric column, its lower and upper bound and a number of queries; that
    table is then read by so many queries at once.
    """

    def read(spark: SparkSession, spec: config.BronzeTable, day: str) -> DataFrame:
        reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
        for k, v in properties.items():
            reader = reader.option(k, v)
        reader = reader.option("dbtable", f"{spec.source_schema}.{spec.source_table}")
        for key, value in zip(("partitionColumn", "lowerBound", "upperBound", "numPartitions"), (partitioned or {}).get(spec.name, ())):
            reader = reader.option(key, str(value))
        df = reader.load()
        if spec.day_scanned:
            df = df.where(on_day(spec.load_column, day))
        return df

    return read


def frame_source(frames: dict[str, DataFrame]) -> SourceReader:
    """A reader over DataFrames already at hand, keyed by bronze name."""

    def read(spark: SparkSession, spec: config.BronzeTable, day: str) -> DataFrame:
        if spec.name in frames:
            return frames[spec.name]
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in spec.columns]))

    return read


def read_ingested(spark: SparkSession, bronze_root: str, name: str) -> DataFrame:
    """A bronze table written by this module, with its declared schema."""
    return spark.read.schema(bronze_schema(name)).parquet(bronze_location(bronze_root, name))
