"""Filters that take whole documents and return those that stay, built from the corpus operators.

Rows may lack an id or share one, so filters that compare documents number them first and drop by number. Extra columns
travel in a struct, whatever they are called. What a filter stores on its way is deleted as soon as it isn't
needed; its numbered copy of the documents, which the result reads, goes when the next filter has its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.llm import contamination, exact_copies, mixing, near_copies, toxicity
from loanmart.sources.storage import discard, stage, stage_result

_USED = ("doc_id", "text", "source")
_numbered: list[DataFrame] = []


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text, source (null if there is none) and all columns besides as ``rest``."""
    used = [F.col(c) if c in docs.columns else F.lit(None).cast("string").alias(c) for c in _USED]
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c not in _USED]).alias("rest"))


def _unpacked(rows: DataFrame, docs: DataFrame, *more: str) -> DataFrame:
    """The columns of ``docs`` again; where one has the name of ``more``, the new one stands."""
    return rows.select(*[F.col(c) if c in _USED else F.col("rest")[c].alias(c) for c in docs.columns if c not in more], *more)


def number_rows(docs: DataFrame, spark: SparkSession) -> DataFrame:
    """The packed rows with a stored unique ``row``. ``docs`` may still read the copy of the filter before,
    so that one goes once this one is written."""
    rows = stage(_packed(docs).withColumn("row", F.monotonically_increasing_id()), spark, "rows")
    while _numbered:
        discard(_numbered.pop(), spark)
    _numbered.append(rows)
    return rows


def _by_row(rows: DataFrame) -> DataFrame:
    """The rows with their number in place of their id, as the operators need unique ids."""
    return rows.select(F.col("row").alias("doc_id"), "text")


def _surplus(rows: DataFrame, groups: DataFrame, best: Column) -> DataFrame:
    """The rows of ``groups`` (row, group) but the ``best`` of each group."""
    several = groups.join(rows.select("row", F.col("doc_id").alias("id")), "row")
    return groups.join(several.groupBy("group").agg(best.alias("row")).select("row"), "row", "left_anti").select("row")


def without_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    return _unpacked(toxicity.score_toxicity(_packed(docs), labels).where("toxicity < 0.5"), docs)


def without_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    rows = number_rows(docs, spark)

    def surplus() -> DataFrame:
        groups = exact_copies.find_copies(_by_row(rows)).where("group_size > 1").select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group"))
        return _surplus(rows, stage(groups, spark, "groups"), F.max(F.struct("id", "row"))["row"])

    return _unpacked(rows.join(stage_result(surplus, spark, "surplus"), "row", "left_anti"), docs)


def without_near_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id; a missing id is the largest."""
    rows = number_rows(docs, spark)

    def surplus() -> DataFrame:
        groups = near_copies.group_near_copies(_by_row(rows)).select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
        return _surplus(rows, stage(groups, spark, "groups"), F.min(F.struct(F.isnull("id"), "id", "row"))["row"])

    return _unpacked(rows.join(stage_result(surplus, spark, "surplus"), "row", "left_anti"), docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without a passage of the benchmark."""
    rows = number_rows(docs, spark)
    hit = stage_result(lambda: contamination.find_passages(_by_row(rows), benchmark).where("n_hit > 0").select(F.col("doc_id").alias("row")), spark, "hits")
    return _unpacked(rows.join(hit, "row", "left_anti"), docs)


def with_mix(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """All documents, with their size in words, their source's size and target, and the words that the mix takes
    of each. These four columns replace any of the same name."""
    # Without an id, the text decides on a row's place, so reruns agree.
    placed = _packed(docs).withColumnRenamed("doc_id", "id").withColumn("doc_id", F.coalesce("id", F.xxhash64("text"))).withColumn("row", F.monotonically_increasing_id())
    mixed = mixing.mix_sources(placed, keep=("id", "text", "source", "rest"), row="row").drop("doc_id").withColumnRenamed("id", "doc_id")
    return _unpacked(mixed, docs, "size", "source_size", "target", "taken")
