"""The previous row in key order, without putting a whole key into one task.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task,
so a key holding a large share of the rows becomes one straggler. Here rows are
range-partitioned on (keys, order): a hot key is spread over as many
partitions as its size needs. ``lag`` is taken within each range partition,
and the first row of every partition takes its predecessor from the last row
of the previous non-empty partition; that table has one row per partition, so
its size is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanmart.sources.storage import stage


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_HAS_PREV`` (a previous row of the same keys exists) and ``_PREV`` (its ``value``).

    Rows are ordered by ``order`` within ``keys``; rows that tie on the whole
    ordering are further ordered by ``value`` (NULL first), so the choice of
    predecessor is the same inside a partition and across a partition boundary.
    """
    sort_cols = list(keys) + list(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range boundaries are sampled anew each time a plan runs, so the partition numbers are stored once.
    ranged = stage(df.repartitionByRange(n, *sort_cols).withColumn("_PART", F.spark_partition_id()), df.sparkSession, "ordered")
    w = Window.partitionBy("_PART").orderBy(*sort_cols, value)
    key_struct = F.struct(*[F.col(k) for k in keys])
    local = (
        ranged.withColumn("_RN", F.row_number().over(w))
        .withColumn("_PREV_LOCAL", F.lag(value).over(w))
        .withColumn("_PREV_KEYS", F.lag(key_struct).over(w))
    )
    lasts = ranged.groupBy("_PART").agg(
        F.max(F.struct(*[F.col(c) for c in sort_cols], F.col(value).alias("_V"))).alias("_LAST")
    )
    chain = Window.orderBy("_PART")
    carry = lasts.select(
        F.col("_PART").alias("_C_PART"),
        F.lag(F.struct(*[F.col("_LAST." + k).alias(k) for k in keys])).over(chain).alias("_C_KEYS"),
        F.lag(F.col("_LAST._V")).over(chain).alias("_C_V"),
    )
    joined = local.join(F.broadcast(carry), local["_PART"] == carry["_C_PART"], "left")
    first = F.col("_RN") == 1
    same_local = F.col("_PREV_KEYS").eqNullSafe(key_struct) & ~first
    same_carry = first & F.col("_C_KEYS").eqNullSafe(key_struct)
    return joined.select(
        *df.columns,
        F.coalesce(same_local | same_carry, F.lit(False)).alias("_HAS_PREV"),
        F.when(same_local, F.col("_PREV_LOCAL")).when(same_carry, F.col("_C_V")).alias("_PREV"),
    )
