"""Writing and re-reading tables.

Silver and gold tables are Parquet folders. A daily table is overwritten for
its business date only, so a rerun of a day
replaces that day and leaves other days alone. Jobs that need scratch space
(history merges, staged inputs) write under the shared folder the cluster
names in ``spark.checkpoint.dir``; it is read from the session and only set
when it is unset.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and staged tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). When none
    is configured, a folder next to the SQL warehouse is used and registered
    as the checkpoint folder, so ``DataFrame.checkpoint`` works as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = warehouse + "/_loanmart_shared"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the shared root for one run of ``purpose``."""
    return f"{shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def overwrite_date(df: DataFrame, path: str, day) -> None:
    """Replace the rows of one business date in a table partitioned by ``ETL_DATE``. The date's own
    folder is written, so a run without rows replaces an earlier one too."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/ETL_DATE={day.isoformat()}")


def read_date(spark: SparkSession, path: str, day, like: DataFrame | None = None) -> DataFrame:
    """The stored rows of one business date of a table partitioned by ``ETL_DATE``: only that
    partition's folder is listed and read, and no partition column is added. A date that
    stored no rows has no folder; it reads as an empty table shaped like ``like``."""
    from loanmart.sources.bronze import empty_table, path_exists

    folder = f"{path.rstrip('/')}/ETL_DATE={day.isoformat()}"
    if like is not None and not path_exists(spark, folder):
        return empty_table(spark, like.drop("ETL_DATE").schema)
    return spark.read.parquet(folder)


def overwrite_batches(df: DataFrame, path: str, day=None) -> None:
    """Keep a small table with a folder per ``ETL_BATCH_ID``. With ``day``, ``df`` holds rows of that batch
    only and replaces its folder; other batches stay."""
    if day is None:
        df.repartition(1, "ETL_BATCH_ID").write.mode("overwrite").partitionBy("ETL_BATCH_ID").parquet(path)
    else:
        df.drop("ETL_BATCH_ID").coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/ETL_BATCH_ID={day.isoformat()}")


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


#: Folders that ``stage`` made in this process and that were not discarded since, innermost collection last.
_staged: list[list[str]] = [[]]


def stage(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back: cuts the lineage and makes the
    result survive lost executors."""
    path = new_folder(spark, purpose)
    _staged[-1].append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def stage_result(build: Callable[[], DataFrame], spark: SparkSession, purpose: str) -> DataFrame:
    """Stage what ``build`` returns, then delete all that was staged to get there."""
    _staged.append([])
    try:
        path = new_folder(spark, purpose)
        build().write.parquet(path)
    finally:
        for folder in _staged.pop():
            _delete(spark, folder)
    _staged[-1].append(path)
    return spark.read.parquet(path)


def discard(df: DataFrame, spark: SparkSession) -> None:
    """Delete the folder that ``stage`` made for ``df`` in this process. Nothing may read it afterwards."""
    for folder in [f for f in _staged[-1] if any(f in file for file in df.inputFiles()[:1])]:
        _staged[-1].remove(folder)
        _delete(spark, folder)


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


class TableNotStored(Exception):
    """A table that could not be stored, or that is built on one."""


def store_together(
    spark: SparkSession, tables: Mapping[str, tuple[Sequence[str], Callable[..., DataFrame]]], store: Callable[[DataFrame, str], DataFrame]
) -> dict[str, DataFrame]:
    """Build and store several tables at the same time and return them as stored.

    ``tables`` gives each table the tables that it is built on, which come before it, and a function that takes those
    as stored. Each is written from a thread and scheduler pool of its own; with ``spark.scheduler.mode=FAIR`` small
    tables don't wait for large ones. A table that fails stops only those built on it; once the others are stored, all
    failures are raised together.
    """
    running: dict[str, Future] = {}

    def run(name: str, needs: Sequence[str], build: Callable[..., DataFrame]) -> DataFrame:
        missing = [n for n in needs if running[n].exception()]
        if missing:
            raise TableNotStored(f"{name} needs {', '.join(missing)}")
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
        return store(build(*[running[n].result() for n in needs]), name)

    # One thread per table: those that wait for others never keep them from running.
    with ThreadPoolExecutor(len(tables)) as threads:
        for name, (needs, build) in tables.items():
            running[name] = threads.submit(inheritable_thread_target(spark)(run), name, needs, build)
    failed = {name: table.exception() for name, table in running.items() if table.exception()}
    if failed:
        raise ExceptionGroup(f"not stored: {', '.join(failed)}", list(failed.values()))
    return {name: table.result() for name, table in running.items()}
