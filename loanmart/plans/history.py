"""Keeping tables current (type 1) or historised (type 2) across business dates.

Intervals are half-open ``[SYS_EFF_DT, SYS_EXP_DT)``; an open row ends on
9999-12-31. Attributes are compared NULL-safely. Merges are joins and unions,
and every merge is written to a new location instead of over the table it
reads.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanmart import config
from loanmart.functions import columns as C
from loanmart.operators.ordered import with_previous
from loanmart.operators.relational import growing
from loanmart.plans import satellites
from loanmart.sources import storage
from loanmart.sources.bronze import load_current

EFF, EXP, UDT = "SYS_EFF_DT", "SYS_EXP_DT", "SYS_UDT_DT"


def _key_cond(a: DataFrame, b: DataFrame, keys: Sequence[str], b_prefix: str = "") -> Column:
    cond = None
    for k in keys:
        e = a[k].eqNullSafe(b[b_prefix + k])
        cond = e if cond is None else cond & e
    return cond


def scd1_merge(
    current: DataFrame, snapshot: DataFrame, keys: Sequence[str], as_of: _dt.date, run_ts: _dt.datetime
) -> DataFrame:
    """Type-1 merge: keys in the snapshot take the snapshot's rows; keys that vanished expire on
    ``as_of``; new keys start on ``as_of``. A key keeps the earliest start of its current rows.

    ``current`` has the snapshot's columns plus SYS_EFF_DT/SYS_EXP_DT; a key
    may hold several rows (all of them are replaced together), so no row is
    dropped. Every row of the result is stamped with ``run_ts``.
    """
    attrs = [c for c in snapshot.columns if c not in (EFF, EXP, UDT)]
    starts = current.groupBy(*keys).agg(F.min(EFF).alias("_FIRST_EFF"))
    starts = starts.select(*[F.col(k).alias("_S_" + k) for k in keys], "_FIRST_EFF")
    snap = snapshot.select(*attrs)
    kept = snap.join(growing(starts), _key_cond(snap, starts, keys, "_S_"), "left").select(
        *attrs,
        F.coalesce(F.col("_FIRST_EFF"), C.date_lit(as_of)).alias(EFF),
        C.date_lit(config.OPEN_END_DATE).alias(EXP),
    )
    snap_keys = snap.select(*[F.col(k).alias("_N_" + k) for k in keys]).distinct()
    gone = current.join(growing(snap_keys), _key_cond(current, snap_keys, keys, "_N_"), "left_anti").select(
        *attrs,
        F.col(EFF),
        F.least(F.col(EXP), C.date_lit(as_of)).alias(EXP),
    )
    return kept.unionByName(gone).withColumn(UDT, C.ts_lit(run_ts))


def scd2_merge(
    history: DataFrame, snapshot: DataFrame, keys: Sequence[str], tracked: Sequence[str], as_of: _dt.date
) -> DataFrame:
    """Type-2 merge of a snapshot into a history.

    Exactly repeated snapshot rows count once. A key with different rows, or a history that
    already holds versions from after ``as_of``, is an error that fails the job that reads the result.

    Versions effective on ``as_of`` are rolled back first (rows starting on
    ``as_of`` are removed, rows ending on it are reopened), so a rerun of the
    same day replaces that day's versions. Then an open version whose tracked
    columns differ from the snapshot (NULL-safe) is closed on ``as_of`` and its
    successor opens on ``as_of``; a key absent from the snapshot is closed; a
    new key opens; unchanged keys stay open.
    """
    day = C.date_lit(as_of)
    open_end = C.date_lit(config.OPEN_END_DATE)
    cols = list(keys) + [c for c in tracked if c not in keys]
    late = F.raise_error(F.lit(f"the history holds versions from after {as_of}"))
    h = history.where(F.col(EFF) != day).withColumn(
        EXP, F.when(F.col(EFF) > day, late).when(F.col(EXP) == day, open_end).otherwise(F.col(EXP))
    ).select(*cols, EFF, EXP)
    closed = h.where(F.col(EXP) != open_end)
    opened = h.where(F.col(EXP) == open_end)
    values = F.struct(*[F.col(c) for c in cols])
    one = snapshot.groupBy(*keys).agg(F.min(values).alias("_ROW"), F.max(values).alias("_OTHER"))
    repeated = F.raise_error(F.concat(F.lit("the snapshot holds different rows of one key: "), F.to_json("_ROW")))
    snap = one.select(*[F.col("_ROW")[c].alias("_N_" + c) for c in cols],
                      F.when(F.col("_ROW") == F.col("_OTHER"), True).otherwise(repeated).alias("_IN_S"))
    j = opened.join(growing(snap), _key_cond(opened, snap, keys, "_N_"), "full")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col("_N_" + c))
    j = (
        j.withColumn("_IN_H", F.col(EFF).isNotNull())
        .withColumn("_IN_S", F.coalesce(F.col("_IN_S"), F.lit(False)))
        .withColumn("_SAME", same)
    )
    # One pass over the join: each joined row yields its unchanged version, or its closed
    # version and/or its successor, so neither side is computed more than once.
    def version(src: list, eff: Column, exp: Column) -> Column:
        return F.struct(*[F.col(a).alias(c) for a, c in zip(src, cols)], eff.alias(EFF), exp.alias(EXP))

    old, new = cols, ["_N_" + c for c in cols]
    same = F.col("_IN_H") & F.col("_IN_S") & F.col("_SAME")
    candidates = F.array(
        F.when(same, version(old, F.col(EFF), F.col(EXP))),
        F.when(F.col("_IN_H") & ~same, version(old, F.col(EFF), day)),
        F.when(F.col("_IN_S") & ~same, version(new, day, open_end)),
    )
    out = j.select(F.explode(F.filter(candidates, lambda v: v.isNotNull())).alias("_V")).select("_V.*")
    return closed.unionByName(out)


def open_history(snapshot: DataFrame, as_of: _dt.date) -> DataFrame:
    """The first history of a table: every snapshot row open from ``as_of``."""
    return snapshot.withColumn(EFF, C.date_lit(as_of)).withColumn(EXP, C.date_lit(config.OPEN_END_DATE))


def validity_overlaps(history: DataFrame, keys: Sequence[str], eff: str = EFF, exp: str = EXP) -> DataFrame:
    """Pairs of versions of one key whose half-open intervals share a day.

    Keys with any overlap are flagged first: among non-empty intervals sorted
    by start, an overlap exists exactly when some interval starts before the
    end of the one sorted just before it, so only each interval's predecessor
    is needed (``with_previous``, which spreads a key with very many versions
    over several tasks). Only versions of flagged keys are paired, so a correct
    history pairs nothing. Each unordered pair is listed once, the smaller
    (eff, exp) first, with the other version's dates as OTHER_EFF_DT and
    OTHER_EXP_DT.
    """
    spans = history.select(*keys, eff, exp).where(F.col(eff) < F.col(exp))
    flagged = with_previous(spans, list(keys), [eff, exp], exp)
    bad_keys = flagged.where(F.col("_HAS_PREV") & (F.col(eff) < F.col("_PREV"))).select(*keys).distinct()
    same = Window.partitionBy(*keys, eff, exp).orderBy(eff)  # tells versions with one interval apart
    versions = spans.join(bad_keys, list(keys), "left_semi").withColumn("_N", F.row_number().over(same))
    other = versions.select(*[F.col(k).alias("_O_" + k) for k in keys], F.col(eff).alias("OTHER_EFF_DT"), F.col(exp).alias("OTHER_EXP_DT"), F.col("_N").alias("_O_N"))
    cond = _key_cond(versions, other, keys, "_O_")
    first = F.struct(F.col(eff), F.col(exp), F.col("_N")) < F.struct(F.col("OTHER_EFF_DT"), F.col("OTHER_EXP_DT"), F.col("_O_N"))
    overlap = (F.col(eff) < F.col("OTHER_EXP_DT")) & (F.col("OTHER_EFF_DT") < F.col(exp))
    return versions.join(other, cond & first & overlap, "inner").select(*keys, eff, exp, "OTHER_EFF_DT", "OTHER_EXP_DT")


def overlap_periods(history: DataFrame, keys: Sequence[str], eff: str = EFF, exp: str = EXP) -> DataFrame:
    """The periods in which a key has more than one valid version, and how many at most (MAX_VERSIONS).

    Unlike ``validity_overlaps`` this makes no pairs, so it holds for badly damaged histories. Starts and ends are
    summed per day and swept in order: a key has at most one row per calendar day, and any number of equal
    intervals gives one period. Intervals without a day don't count.
    """
    change = lambda day, n: F.struct(F.col(day).alias("DAY"), F.lit(n).alias("N"))
    events = history.where(F.col(eff) < F.col(exp)).select(*keys, F.explode(F.array(change(eff, 1), change(exp, -1))).alias("E"))
    own = Window.partitionBy(*keys).orderBy("DAY")
    levels = events.groupBy(*keys, "E.DAY").agg(F.sum("E.N").alias("N")).withColumn("DEPTH", F.sum("N").over(own)).withColumn("UNTIL", F.lead("DAY").over(own))
    deep = levels.where("DEPTH > 1").withColumn("BEGINS", F.coalesce(F.lag("UNTIL").over(own) != F.col("DAY"), F.lit(True)).cast("int"))
    periods = deep.withColumn("PERIOD", F.sum("BEGINS").over(own)).groupBy(*keys, "PERIOD")
    return periods.agg(F.min("DAY").alias("OVERLAP_FROM"), F.max("UNTIL").alias("OVERLAP_TO"), F.max("DEPTH").alias("MAX_VERSIONS")).drop("PERIOD")


# --- branches ------------------------------------------------------------------------

def branch_scd1(
    spark: SparkSession, bronze_root: str, previous: _dt.date, as_of: _dt.date, run_ts: _dt.datetime
) -> DataFrame:
    """Branch table kept current by key: the stored table of ``previous`` merged with the
    branches current at ``as_of``, written to a new location and read back."""
    day1 = satellites.ou(load_current(spark, bronze_root, "company_branches", previous), previous, run_ts)
    stored = storage.stage(day1, spark, "ou")
    snapshot = satellites.ou(load_current(spark, bronze_root, "company_branches", as_of), as_of, run_ts)
    merged = scd1_merge(stored.drop(UDT), snapshot.drop(EFF, EXP, UDT), ["OU_CODE"], as_of, run_ts)
    out = storage.stage(merged, spark, "ou_scd1")
    return out.select("OU_ID", "OU_CODE", "OU_NM", EFF, EXP, UDT)


def _branch_snapshot(spark: SparkSession, bronze_root: str, day: _dt.date) -> DataFrame:
    b = load_current(spark, bronze_root, "company_branches", day)
    return b.select(C.company_key("RECID").alias("OU_ID"), F.col("RECID").alias("OU_CODE"), F.col("COMPANY_NAME").alias("OU_NM"))


def branch_scd2(spark: SparkSession, bronze_root: str, previous: _dt.date, as_of: _dt.date) -> DataFrame:
    """Full history of branch names over two business days, written to a new location."""
    first = storage.stage(open_history(_branch_snapshot(spark, bronze_root, previous), previous), spark, "branch_hist")
    merged = scd2_merge(first, _branch_snapshot(spark, bronze_root, as_of), ["OU_CODE"], ["OU_ID", "OU_NM"], as_of)
    out = storage.stage(merged, spark, "branch_hist")
    return out.select("OU_ID", "OU_CODE", "OU_NM", EFF, EXP)


# --- row-version histories of multi-row tables -------------------------------------------

def row_versions(df: DataFrame, id_col: str, tracked: Sequence[str]) -> DataFrame:
    """Distinct rows of a table that is not unique on its id, as versions keyed by (id, ROW_HASH).

    How often a row repeats is not part of a version, so a further copy of an
    unchanged row closes nothing.
    """
    row_hash = F.sha2(F.to_json(F.struct(*[F.col(c) for c in tracked])), 256)
    return df.select(id_col, *tracked).distinct().withColumn("ROW_HASH", row_hash)
