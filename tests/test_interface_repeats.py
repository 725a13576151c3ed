"""The interface export's repeat counts against plain OR joins over made-up rows, and its joins over tables in buckets."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from loanmart import jobs
from loanmart.plans import interface, satellites
from tests.conftest import rows_of

DAY = dt.date(2026, 8, 6)


def test_counts_equal_the_rows_of_plain_joins(spark):
    rnd = random.Random(8)
    keys = [None, "1", "2", "3", "4"]

    def frame(n, columns, **values):
        """``n`` rows of text columns, with few values each; ``values`` names those of other columns."""
        rows = [tuple(rnd.choice(values.get(c, ["x"])) for c in columns) for _ in range(n)]
        kinds = {"EFF_DT": "date", "MAT_DT": "date", "FCC_VAL_DT": "date", "CDR_DT": "date"}
        return spark.createDataFrame(rows, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns))

    ids = dict(AR_ID=keys, AR_CODE=keys, OU_CODE=[None, "b", "c"], EFF_DT=[DAY], MAT_DT=[None], FCC_VAL_DT=[None], CDR_DT=[DAY, None])
    b = frame(14, list(dict.fromkeys([*interface.KEYS, *interface.CONTRACT_COLS])), **ids, CCY_CODE=["USD", "VND", None])
    a = frame(12, interface.BAL_COLS, **ids, MUD_CODE=["LD", "PD"])
    c = frame(8, interface.PRFL_COLS, **ids)
    d = frame(9, interface.RATE_COLS, **ids, PNY_RATE=["1", "2", None])
    f = frame(5, ["FRST_CCY_CODE"], FRST_CCY_CODE=["USD", "EUR", None])
    i = frame(4, ["OU_CODE"], **ids)
    late = [(rnd.choice(keys), rnd.choice(keys), rnd.choice(keys), DAY - dt.timedelta(rnd.randrange(9)), None, rnd.choice([None, 2])) for _ in range(9)]
    e = spark.createDataFrame(late, "AR_ID string, AR_CODE string, ORIG_AR_ID string, PNP_PAST_DUE_DT date, INT_PAST_DUE_DT date, ADDITION_DYS_IN_ARS int")
    k = spark.createDataFrame([("1", 5), ("3", 7), (None, 9)], "ORIG_AR_ID string, TOT_ACR_INT_AMT_FCY int")
    days = satellites.days_past_due(e, DAY)

    plain = b.select(*interface.KEYS, *[F.col(x).alias("b_" + x) for x in interface.CONTRACT_COLS])
    for table, prefix, condition in (
        (a, "a_", "AR_ID = a_AR_ID or AR_CODE = a_AR_CODE"), (c, "c_", "AR_ID = c_AR_ID"), (d, "d_", "AR_ID = d_AR_ID or AR_CODE = d_AR_CODE"),
        (e, "e_", "AR_ID = e_AR_ID or AR_CODE = e_AR_CODE"), (days, "e1_", "AR_ID = e1_ORIG_AR_ID or AR_CODE = e1_ORIG_AR_ID"),
        (k, "k_", "AR_ID = k_ORIG_AR_ID or AR_CODE = k_ORIG_AR_ID"), (f, "f_", "b_CCY_CODE = f_FRST_CCY_CODE"), (i, "i_", "coalesce(a_OU_CODE, c_OU_CODE) = i_OU_CODE"),
    ):
        plain = plain.join(table.select(*[F.col(x).alias(prefix + x) for x in table.columns]), F.expr(condition), "left")
    stamp = dt.datetime(2026, 8, 6, 3)
    expected = Counter(map(tuple, interface._project(plain, DAY, stamp).collect()))
    found, lines = Counter(), interface.intf_with_repeats(b, a, c, d, e, k, f, i, DAY, stamp).collect()
    for r in lines:
        found[tuple(r)[:-1]] += int(r.N_ROWS)
    assert found == expected and len(lines) < expected.total() / 3


def test_tables_in_buckets_join_without_a_shuffle(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    expected = rows_of(jobs.intf_from_balances(spark, folder).collect())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for _ in range(2):  # a rerun replaces the tables
            export = jobs.intf_from_keyed_tables(spark, folder, prefix="bucket_test_")
        plan = export._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert rows_of(export.collect()) == expected and expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
