"""The corpus pipeline: from raw documents to the documents of a training mix.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before
kept and the folder of the other tables, and returns documents with the same columns; the last
adds what the mix takes of each. ``run`` writes every step's result to the shared folder and reads
it back, so a lost executor never repeats an earlier step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanmart.llm import stages
from loanmart.llm.queries import learning_labels, read
from loanmart.sources.storage import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return stages.without_toxic(spark, docs, learning_labels(read(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return stages.without_copies(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return stages.without_near_copies(spark, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return stages.without_benchmark(spark, docs, read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return stages.with_mix(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), spark, name.replace(" ", "_"))
    return docs
