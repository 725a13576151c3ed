"""Reruns and late loads: what a day held before must not survive, and no load may get lost. All
entries are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from loanmart.operators.ordered import with_previous
from loanmart.plans.history import validity_overlaps
from loanmart.sources import ingest, storage


def test_empty_rerun_clears_its_batch_only(spark):
    root = tempfile.mkdtemp(prefix="bronze-")
    source = spark.createDataFrame([("1", "20260805"), ("2", "20260806")], "RECID string, BOOKING_DATE string")
    for day in ("2026-08-05", "2026-08-06"):
        assert ingest.ingest_table(spark, source, "stmt_entries", day, root).rows == 1
    assert ingest.ingest_table(spark, source.where("RECID = '1'"), "stmt_entries", "2026-08-06", root).rows == 0
    assert [r.RECID for r in ingest.read_ingested(spark, root, "stmt_entries").collect()] == ["1"]


def test_empty_result_replaces_its_date(spark):
    path, days = tempfile.mkdtemp(prefix="table-"), (dt.date(2026, 8, 5), dt.date(2026, 8, 6))
    for day in days:
        storage.overwrite_date(spark.range(3), path, day)
    storage.overwrite_date(spark.range(0), path, days[1])
    assert [storage.read_date(spark, path, day).count() for day in days] == [3, 0]


def test_day_filter_reaches_the_source(spark, capsys):
    path = tempfile.mkdtemp(prefix="source-") + "/entries"
    spark.createDataFrame([("1", "20260805")], "RECID string, BOOKING_DATE string").write.parquet(path)
    spark.read.parquet(path).where(ingest.on_day("BOOKING_DATE", "2026-08-05")).explain("formatted")
    pushed = next(x for x in capsys.readouterr().out.splitlines() if "PushedFilters" in x)
    assert "StringStartsWith(BOOKING_DATE,2026-08-05)" in pushed and "StringStartsWith(BOOKING_DATE,20260805)" in pushed


def test_previous_row_of_many_versions(spark):
    rows = spark.range(200_000).select((F.col("id") % 3).alias("k"), F.xxhash64("id").alias("v"), (F.col("id") % 5).alias("x"))
    expected = rows.withColumn("p", F.lag("x").over(Window.partitionBy("k").orderBy("v")))
    found = with_previous(rows, ["k"], ["v"], "x", partitions=16).select("k", "v", "x", "_PREV")
    assert found.exceptAll(expected).isEmpty()


def test_equal_intervals_overlap(spark):
    day = [dt.date(2026, 8, d) for d in (1, 5, 9)]
    history = spark.createDataFrame([("a", day[0], day[1]), ("a", day[0], day[1]), ("b", day[0], day[1]), ("b", day[1], day[2])],
                                    "k string, SYS_EFF_DT date, SYS_EXP_DT date")
    assert [r.k for r in validity_overlaps(history, ["k"]).collect()] == ["a"]
