"""History jobs over two business days of the smallest tables."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from loanmart import config, jobs
from loanmart.plans import history
from tests.conftest import rows_of

DAY2 = config.DEFAULT_AS_OF
DAY1 = DAY2 - dt.timedelta(days=1)
OPEN = config.OPEN_END_DATE


def test_dimension_history(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    h = jobs.dim_loan_ar_scd2(spark, folder)
    assert history.validity_overlaps(h, ["AR_ID", "ROW_HASH"]).count() == 0
    open_now = h.where(F.col("SYS_EXP_DT") == F.lit(OPEN)).drop("SYS_EFF_DT", "SYS_EXP_DT")
    expected = history.row_versions(jobs.dim_loan_ar(spark, folder), "AR_ID", jobs.DIM_TRACKED)
    assert rows_of(open_now.select(*expected.columns).collect()) == rows_of(expected.collect())
    assert h.where(~F.col("SYS_EXP_DT").isin(OPEN, DAY2)).count() == 0
    assert h.where(~F.col("SYS_EFF_DT").isin(DAY1, DAY2)).count() == 0


def test_rate_history_grows_over_three_days(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    two_days = jobs.rate_hist_scd2(spark, folder, as_of=DAY1)
    h = jobs.rate_hist_scd2(spark, folder, stored=two_days)
    starts = {r[0] for r in h.select("SYS_EFF_DT").distinct().collect()}
    assert DAY1 - dt.timedelta(days=1) in starts and starts <= {DAY2, DAY1, DAY1 - dt.timedelta(days=1)}
    assert history.validity_overlaps(h, ["AR_ID", "ROW_HASH"]).count() == 0
    open_now = h.where(F.col("SYS_EXP_DT") == F.lit(OPEN)).select("AR_ID", *jobs.RATE_TRACKED)
    expected = jobs.ar_rate_hist(spark, folder).select("AR_ID", *jobs.RATE_TRACKED).distinct()
    assert rows_of(open_now.collect()) == rows_of(expected.collect())


def test_a_further_copy_of_a_row_is_no_new_version(spark):
    once = spark.createDataFrame([("a", "1")], "k string, v string")
    stored = history.open_history(history.row_versions(once, "k", ["v"]), DAY1)
    merged = history.scd2_merge(stored, history.row_versions(once.union(once), "k", ["v"]), ["k", "ROW_HASH"], ["v"], DAY2)
    assert [(r.v, r.SYS_EFF_DT, r.SYS_EXP_DT) for r in merged.collect()] == [("1", DAY1, OPEN)]


def test_contract_master_type1(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    merged = jobs.loan_ar_scd1_merge(spark, folder)
    day2 = jobs.loan_ar(spark, folder)
    open_rows = merged.where(F.col("SYS_EXP_DT") == F.lit(OPEN)).drop("SYS_EFF_DT", "SYS_EXP_DT", "SYS_UDT_DT")
    assert rows_of(open_rows.collect()) == rows_of(day2.drop("SYS_EFF_DT", "SYS_EXP_DT", "SYS_UDT_DT").collect())
    expired_ids = merged.where(F.col("SYS_EXP_DT") == F.lit(DAY2)).select("AR_ID").distinct()
    assert expired_ids.join(day2.select("AR_ID"), "AR_ID", "left_semi").count() == 0


def test_type2_merge_refuses_repeated_keys_and_past_days(spark):
    def rows(*values):
        return spark.createDataFrame(values, "k string, v string")

    stored = history.open_history(rows(("a", "1"), ("b", None)), DAY1)
    merged = history.scd2_merge(stored, rows(("a", "2"), ("a", "2"), ("b", None)), ["k"], ["v"], DAY2)
    assert sorted((r.k, r.v, r.SYS_EFF_DT, r.SYS_EXP_DT) for r in merged.where("k = 'a'").collect()) == [
        ("a", "1", DAY1, DAY2), ("a", "2", DAY2, OPEN)]
    assert merged.count() == 3
    with pytest.raises(Exception, match="different rows of one key"):
        history.scd2_merge(stored, rows(("a", "2"), ("a", "3")), ["k"], ["v"], DAY2).collect()
    with pytest.raises(Exception, match="from after"):
        history.scd2_merge(stored, rows(("a", "1")), ["k"], ["v"], DAY1 - dt.timedelta(days=1)).collect()


def test_overlap_periods_of_damaged_histories(spark):
    """Made-up versions: 100,000 equal ones of one key, and random ones against a count per day."""
    rnd = random.Random(2)
    day = lambda n: DAY1 + dt.timedelta(n)
    rows = [(rnd.choice(["a", "b", "c", None]), a := rnd.randrange(60), a + rnd.randrange(-1, 6)) for _ in range(60)]
    expected = []
    for key in {k for k, *_ in rows}:
        depth = [sum(k == key and a <= n < b for k, a, b in rows) for n in range(70)]
        for deep, run in groupby(range(70), key=lambda n: depth[n] > 1):
            if deep:
                run = list(run)
                expected.append((key, day(run[0]), day(run[-1] + 1), max(depth[n] for n in run)))
    some = spark.createDataFrame([(k, day(a), day(b)) for k, a, b in rows], "K string, SYS_EFF_DT date, SYS_EXP_DT date")
    equal = spark.range(100_000).select(F.lit("hot"), F.lit(DAY1), F.lit(OPEN))
    found = history.overlap_periods(some.union(equal), ["K"]).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([*expected, ("hot", DAY1, OPEN, 100_000)], key=repr)
