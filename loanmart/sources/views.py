"""SQL access to the layers: temp views, SQL-defined tables and empty table creation.

Builders in this library are DataFrame functions, but analysts often write SQL.
These helpers expose the current bronze rows and stored silver tables of a
business date as temporary views, run a SQL query over them and store the
result for the date.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanmart import config
from loanmart.sources import storage
from loanmart.sources.bronze import bronze_schema, empty_table, load_current, path_exists


def register_bronze_views(
    spark: SparkSession, bronze_root: str, as_of: _dt.date, names: Iterable[str] | None = None
) -> list[str]:
    """Register the current rows at ``as_of`` of each bronze table as a temp view named like the
    table. A table that was never loaded becomes an empty typed view; other read errors raise."""
    registered = []
    for name in names or [t.name for t in config.CATALOGUE]:
        load_current(spark, bronze_root, name, as_of, required=False).createOrReplaceTempView(name)
        registered.append(name)
    return registered


def read_table_or_empty(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame | None:
    """A stored table, or ``like``'s empty shape (None without one) when it was never written."""
    if path_exists(spark, path):
        return spark.read.parquet(path)
    if like is None:
        return None
    return empty_table(spark, like.schema)


def register_silver_views(
    spark: SparkSession, warehouse_root: str, as_of: _dt.date, names: Iterable[str], schemas: dict[str, StructType] | None = None
) -> list[str]:
    """Register the stored rows of ``as_of`` of silver or gold tables as temp views.

    A table without that date becomes an empty view with the columns of its other dates, or with
    those in ``schemas`` when it was never stored. Without either it gets no view.
    """
    registered = []
    for name in names:
        table = f"{warehouse_root.rstrip('/')}/{name}"
        df = read_table_or_empty(spark, f"{table}/ETL_DATE={as_of.isoformat()}")
        if df is None and path_exists(spark, table):
            df = empty_table(spark, spark.read.parquet(table).drop("ETL_DATE").schema)
        elif df is None and name in (schemas or {}):
            df = empty_table(spark, schemas[name])
        if df is None:
            continue
        df.createOrReplaceTempView(name)
        registered.append(name)
    return registered


def sql_to_table(
    spark: SparkSession, sql: str, warehouse_root: str, name: str, as_of: _dt.date, args: dict | None = None
) -> DataFrame:
    """Run a SQL query over the registered views (named parameters in ``args``) and overwrite
    table ``name`` for the business date; returns the stored rows."""
    df = spark.sql(sql, args=args or {})
    path = f"{warehouse_root.rstrip('/')}/{name}"
    storage.overwrite_date(df, path, as_of)
    return storage.read_date(spark, path, as_of, like=df)


def create_bronze_tables(spark: SparkSession, bronze_root: str, names: Iterable[str] | None = None) -> list[str]:
    """Create each bronze table that does not exist yet as an empty typed table, partitioned by
    batch, so that readers find every table from the first day on. Existing tables are left alone."""
    created = []
    for name in names or [t.name for t in config.CATALOGUE]:
        path = f"{bronze_root.rstrip('/')}/{name}"
        if path_exists(spark, path) or path_exists(spark, path + ".parquet"):
            continue
        empty_table(spark, bronze_schema(name)).write.partitionBy("ETL_BATCH_ID").parquet(path)
        created.append(name)
    return created


def save_keyed_table(df: DataFrame, table_name: str, key: str, buckets: int | None = None) -> DataFrame:
    """Store ``df`` as a catalog table in buckets by ``key``, sorted within each, and return it as stored.

    Tables with the same number of buckets join on their keys without a shuffle or a sort; by default it is the number
    of shuffle partitions. The files go to a new folder, so whoever still reads the former table can finish. A bucket is
    read by one task: a key that holds a large share of all rows is better joined without buckets.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows are dealt out first, so each bucket is one file.
    writer = df.repartition(n, key).write.mode("overwrite").format("parquet").bucketBy(n, key).sortBy(key)
    writer.option("path", storage.new_folder(spark, table_name.replace(".", "_"))).saveAsTable(table_name)
    return spark.table(table_name)
