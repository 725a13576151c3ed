"""Relational helpers where a single built-in call is not enough.

* ``or_left_join``: a left join on ``c1 OR c2`` rewritten as equi-joins, because
  Spark plans an ``OR`` join condition as a nested-loop join.
* ``keep_max``: rows holding the largest value of their group, computed with an
  aggregate (partial aggregation absorbs hot keys) and a semi join, instead of a
  window that would put a whole group into one task.
* ``top_by``: the single best row per group as an aggregate over a struct.
* ``left_lookup``: a left join whose NULL-keyed rows are spread over many tasks.
* ``growing``: a lookup table that must never be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JoinCond = Callable[[DataFrame, DataFrame], Column]


def growing(table: DataFrame) -> DataFrame:
    """``table``, to be joined by shuffling and sorting whatever its size seems to be.

    Spark takes the size of compressed files for that of their rows. Columns with many repeats are a hundred times
    larger in memory, so it would gather millions of rows on the driver to broadcast them. Use this for every
    table that grows with the loan book.
    """
    return table.hint("merge")


def or_left_join(left: DataFrame, right: DataFrame, c1: JoinCond, c2: JoinCond) -> DataFrame:
    """``left LEFT JOIN right ON c1 OR c2`` as three equi-join parts.

    1. pairs matching ``c1``;
    2. pairs matching ``c2`` where ``c1`` is false or NULL;
    3. left rows matching neither, padded with NULLs.

    The parts are disjoint, so the union equals the plain join, duplicates
    included. ``left`` is referenced three times: apply this to a narrow
    frame (for example the distinct keys of a bigger table, see ``or_bridge``)
    rather than chaining it over wide intermediate results. Column names of
    the two sides must not overlap.
    """
    cond1 = c1(left, right)
    cond2 = c2(left, right)
    found = growing(right)
    part1 = left.join(found, cond1, "inner")
    part2 = left.join(found, cond2 & ~F.coalesce(cond1, F.lit(False)), "inner")
    unmatched = left.join(found, cond1, "left_anti").join(found, cond2, "left_anti")
    padding = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields]
    part3 = unmatched.select(*[F.col(c) for c in left.columns], *padding)
    cols = left.columns + right.columns
    return part1.select(*cols).unionByName(part2.select(*cols)).unionByName(part3)


def or_bridge(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[tuple[str, str]],
    prefix: str,
) -> DataFrame:
    """Matches of ``right`` for each distinct key tuple of ``left`` under an OR of equalities.

    ``pairs`` lists (left column, right column) equalities; a right row matches
    when any holds. The result has the left key columns (renamed
    ``<prefix><col>``) plus the right columns (also prefixed), one row per
    match; key tuples without a match are absent. Join it back to ``left`` with
    a NULL-safe equality on the key columns: a left row then gets every
    matching right row, or one NULL row.
    """
    if len(pairs) != 2:
        raise ValueError("or_bridge takes exactly two equalities")
    key_cols = list(dict.fromkeys(lc for lc, _ in pairs))
    keys = left.select(*[F.col(c).alias(prefix + "K_" + c) for c in key_cols]).distinct()
    r = right.select(*[F.col(c).alias(prefix + c) for c in right.columns])
    (l1, r1), (l2, r2) = pairs

    # Each side has one row per equality, so that both are met in one join and each table is read once.
    by_either = lambda df, first, second: df.select("*", F.posexplode(F.array(first, second)).alias(prefix + "BY", prefix + "VALUE"))
    matches = by_either(keys, prefix + "K_" + l1, prefix + "K_" + l2).join(
        growing(by_either(r, prefix + r1, prefix + r2)), [prefix + "BY", prefix + "VALUE"]
    )
    met_by_first = F.coalesce(F.col(prefix + "K_" + l1) == F.col(prefix + r1), F.lit(False))
    return matches.where((F.col(prefix + "BY") == 0) | ~met_by_first).select(*keys.columns, *r.columns)


def join_bridge(left: DataFrame, bridge: DataFrame, key_cols: Sequence[str], prefix: str) -> DataFrame:
    """Left-join a bridge made by ``or_bridge`` back onto ``left`` on its key columns (NULL-safe)."""
    cond = None
    for c in key_cols:
        e = left[c].eqNullSafe(bridge[prefix + "K_" + c])
        cond = e if cond is None else cond & e
    joined = left.join(growing(bridge), cond, "left")
    return joined.drop(*[prefix + "K_" + c for c in key_cols])


def keep_max(df: DataFrame, keys: Sequence[str], value: Column, value_name: str = "_V") -> DataFrame:
    """Rows whose ``value`` equals the largest value of their group (ties all kept).

    NULL values never win; a group whose values are all NULL keeps nothing.
    The group maximum is an aggregate (with map-side partial aggregation, so a
    hot group is reduced before the shuffle) joined back by a semi join on
    (keys, value).
    """
    with_v = df.withColumn(value_name, value)
    best = with_v.groupBy(*keys).agg(F.max(value_name).alias("_MAXV"))
    cond = None
    for k in keys:
        e = with_v[k].eqNullSafe(best[k])
        cond = e if cond is None else cond & e
    cond = cond & (with_v[value_name] == best["_MAXV"])
    return with_v.join(growing(best), cond, "left_semi")


def top_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], payload: Sequence[str], descending: bool = True) -> DataFrame:
    """One row per group: the payload of the row that sorts first by ``order``.

    Implemented as ``max``/``min`` over a struct whose leading fields are the
    order keys, so it is a plain aggregate: partial aggregation reduces a hot
    group map-side and no task ever holds a whole group. Within struct
    ordering NULL is the smallest value, so with ``descending`` NULLs rank
    last and with ascending order they rank first. Remaining ties are broken by
    the payload itself, which makes the result deterministic.
    """
    fields = [o.alias(f"_O{i}") for i, o in enumerate(order)] + [F.col(p).alias(p) for p in payload]
    agg = F.max if descending else F.min
    best = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("_BEST"))
    return best.select(*keys, *[F.col("_BEST." + p).alias(p) for p in payload])


def count_distinct_with_null(c: str) -> Column:
    """Exact number of distinct values, counting NULL as one value."""
    return F.count_distinct(F.col(c)) + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))


NULL_KEY_SALTS = 64


def left_lookup(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    salts: int = NULL_KEY_SALTS,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """``left LEFT JOIN right`` on equalities of (left column, right column) pairs.

    A left row with a NULL key cannot match, yet a plain outer join would send
    every such row to the one shuffle partition of the NULL hash; a nullable
    lookup key that is empty for a third of the rows would make one task do a
    third of the work. Here both sides join on a struct of the keys and a salt.
    The salt is 0, but for a NULL-keyed left row it comes from a hash of its own
    columns, 1..``salts`` (deterministic, so a retried task sees the same value):
    such rows are spread and still match nothing. One struct is compared, not
    single columns, because the optimizer would remove a salt that is constant
    on one side.
    """
    spread = list(spread_by) if spread_by else list(left.columns)
    any_null = F.greatest(F.lit(False), *[F.col(lc).isNull() for lc, _ in on])
    salt = F.when(any_null, F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(salts)) + 1).otherwise(F.lit(0))

    def key(names: list[str], salt: Column) -> Column:
        return F.struct(*[F.col(c).alias(f"K{i}") for i, c in enumerate(names)], salt.cast("int").alias("SALT"))

    l = left.withColumn("_LKEY", key([lc for lc, _ in on], salt))
    r = right.withColumn("_RKEY", key([rc for _, rc in on], F.lit(0)))
    return l.join(growing(r), l["_LKEY"] == r["_RKEY"], "left").drop("_LKEY", "_RKEY")


def left_join_many(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key`` for a right side with many rows per key.

    In an outer join adaptive execution can split only a skewed left side; a
    key holding a large share of the *right* rows would stay in one task. As
    an inner join (whose skewed side, either one, can be split) plus the left
    rows without a match, found against the distinct right keys (reduced
    map-side before any shuffle), the result is the same rows, duplicates
    included.
    """
    matched = left.join(growing(right), left[left_key] == right[right_key], "inner")
    keys = right.select(F.col(right_key).alias("_RK")).distinct()
    unmatched = left.join(growing(keys), left[left_key] == keys["_RK"], "left_anti")
    padding = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields]
    cols = left.columns + right.columns
    return matched.select(*cols).unionByName(unmatched.select(*[F.col(c) for c in left.columns], *padding))
