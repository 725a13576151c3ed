"""Reading the bronze layer.

A bronze table is stored as Parquet, either as one file ``<root>/<name>.parquet``
or as a folder ``<root>/<name>/`` partitioned by ``ETL_BATCH_ID``. Tables are
read with their declared schema (every business column is text), so a
date-like partition value stays text and a missing column reads as NULL.

*Current rows* at a business date D are what the builders consume:

* full extracts: the rows of the latest batch not after D;
* day-scanned tables: the rows of every batch not after D;
* in both, a batch loaded more than once counts only with its latest load.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanmart import config

BATCH = "ETL_BATCH_ID"
LOADED = "BRZ_LOAD_DT"


def bronze_schema(name: str) -> T.StructType:
    """The declared schema of a bronze table: text columns plus the load stamps."""
    spec = config.table(name)
    fields = [T.StructField(c, T.StringType(), True) for c in spec.columns]
    fields += [
        T.StructField(LOADED, T.TimestampType(), True),
        T.StructField("SRC_SYSTEM", T.StringType(), True),
        T.StructField(BATCH, T.StringType(), True),
    ]
    return T.StructType(fields)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(hconf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that serves it (local, HDFS, object store)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def table_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Where bronze table ``name`` lives under ``root``, or None when it was never loaded."""
    root = root.rstrip("/")
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        if path_exists(spark, candidate):
            return candidate
    return None


def read_bronze(spark: SparkSession, root: str, name: str, required: bool = True) -> DataFrame:
    """All rows of a bronze table, every batch and load, with the declared schema.

    A table that was never loaded is an error when ``required``; otherwise it
    reads as a typed empty table, so optional lookups simply find no match.
    Any other read error propagates.
    """
    schema = bronze_schema(name)
    path = table_path(spark, root, name)
    if path is None:
        if required:
            raise FileNotFoundError(f"bronze table {name!r} not found under {root!r}")
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_as_written(spark: SparkSession, path: str) -> DataFrame:
    """A table with all columns that any of its files holds; partition values stay text."""
    inference = "spark.sql.sources.partitionColumnTypeInference.enabled"
    before = spark.conf.get(inference)
    spark.conf.set(inference, "false")
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    finally:
        spark.conf.set(inference, before)


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A typed table with no rows that the optimizer knows is empty, so joins against it are
    removed from the plan instead of being executed."""
    cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
    return spark.sql(f"SELECT {cols} WHERE false")


def _as_text(day: _dt.date | str) -> str:
    return day.isoformat() if isinstance(day, _dt.date) else str(day)


def load_index(df: DataFrame, as_of: _dt.date | str, full_extract: bool) -> DataFrame:
    """One row per batch that counts at ``as_of``, with the load time that counts.

    Its size is the number of business days loaded, not the number of rows, so
    it is safe to broadcast.
    """
    day = _as_text(as_of)
    loads = (
        df.where(F.col(BATCH) <= F.lit(day))
        .groupBy(BATCH)
        .agg(F.max(LOADED).alias("_LATEST_LOAD"))
    )
    if full_extract:
        # The per-batch aggregate has one row per business day, so ranking it in one partition is cheap.
        from pyspark.sql.window import Window

        newest = F.max(BATCH).over(Window.partitionBy(F.lit(1)))
        loads = loads.withColumn("_LATEST_BATCH", newest).where(F.col(BATCH) == F.col("_LATEST_BATCH")).drop("_LATEST_BATCH")
    return loads


def current_rows(df: DataFrame, name: str, as_of: _dt.date | str) -> DataFrame:
    """The rows of bronze table ``name`` that are current at business date ``as_of``.

    Exactly repeated rows stay repeated. The batch filter is a plain
    comparison on ``ETL_BATCH_ID`` so it reaches the Parquet scan (and prunes
    partitions of a partitioned table); the choice of latest load is a
    semi join with the tiny per-batch load index.
    """
    spec = config.table(name)
    day = _as_text(as_of)
    scoped = df.where(F.col(BATCH) <= F.lit(day))
    index = load_index(df, day, full_extract=not spec.day_scanned)
    cond = (scoped[BATCH] == index[BATCH]) & (scoped[LOADED] == index["_LATEST_LOAD"])
    return scoped.join(F.broadcast(index), cond, "left_semi")


def load_current(
    spark: SparkSession, root: str, name: str, as_of: _dt.date | str, required: bool = True
) -> DataFrame:
    """Read bronze table ``name`` under ``root`` and keep its current rows at ``as_of``."""
    return current_rows(read_bronze(spark, root, name, required=required), name, as_of)


def business_columns(df: DataFrame) -> list[str]:
    """The columns of a bronze frame without its three load stamps."""
    return [c for c in df.columns if c not in config.LOAD_STAMPS]


def key_column(name: str) -> Column:
    """The key (first) column of a bronze table."""
    return F.col(config.table(name).key)
