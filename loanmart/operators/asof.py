"""What was in force at each row's own time, without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(rows: DataFrame, keys: Sequence[str], before: str, versions: DataFrame, since: str, best: Column, name: str) -> DataFrame:
    """``rows`` with ``name``: the greatest ``best`` among the versions of the same keys whose ``since`` lies
    before the row's ``before``; NULL if there is none, or if a key or the time is NULL.

    For the latest version, start ``best`` with ``since``. Rows mostly share their times (days, say), so
    each distinct pair of keys and time is looked up once, in one sort together with the versions, and
    joined back by equality. A key that most rows have is then an ordinary skewed join, which Spark splits.
    """
    points = rows.select(*keys, F.col(before).alias("_AT")).where(F.col("_AT").isNotNull()).distinct()
    given = versions.where(F.col(since).isNotNull()).select(*keys, F.col(since).alias("_AT"), best.alias("_BEST"))
    both = points.withColumn("_KIND", F.lit(0)).unionByName(given.withColumn("_KIND", F.lit(1)), allowMissingColumns=True)
    # At equal times the point comes first, so only earlier versions count.
    so_far = Window.partitionBy(*keys).orderBy("_AT", "_KIND").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn(name, F.max("_BEST").over(so_far)).where("_KIND = 0").select(*keys, F.col("_AT").alias(before), name)
    return rows.join(found, [*keys, before], "left").select(*rows.columns, name)
