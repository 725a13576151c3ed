"""The corpus operators over the whole tables of one folder, with production parameters.

Each function takes the session and a folder holding the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.llm import contamination, exact_copies, licences, mixing, passages, phrases, quality, suffixes, token_counts, toxicity, url_rules
from loanmart.llm import near_copies as near_copies_of

TOKEN_LIMIT = 1024


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def learning_labels(labels: DataFrame) -> DataFrame:
    """The labels to learn from: those outside the held-out fifth."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document's own sentences declare."""
    return licences.scan_licences(read(spark, sf_dir, "documents")).select("doc_id", "source", "licences", "licence_sentences")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score per document, learned from labels outside a held-out fifth."""
    scored = toxicity.score_toxicity(read(spark, sf_dir, "documents"), learning_labels(read(spark, sf_dir, "labels")))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "neighbours", "cosines")


def document_tokens(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens per document, and whether it exceeds a context of 1024 tokens."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        counted = token_counts.count_tokens(read(spark, sf_dir, "documents"), f.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, the equal document that stays."""
    found = exact_copies.find_copies(read(spark, sf_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that belong to 10-word windows of benchmark items."""
    found = contamination.find_passages(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block per page, by URL rules spread over equivalent addresses."""
    return url_rules.judge_pages(read(spark, sf_dir, "pages")).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1, ... takes."""
    return mixing.mix_sources(read(spark, sf_dir, "documents"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies; the document with the smallest id of each group stays."""
    found = near_copies_of.group_near_copies(read(spark, sf_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without 13-word passages of earlier ones."""
    return passages.remove_passages(read(spark, sf_dir, "documents"), with_text=False)


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings that occur earlier."""
    return suffixes.remove_repeats(read(spark, sf_dir, "documents"), with_text=False)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule counts per document, and whether the fixed rules and the isolation forest keep it."""
    return quality.judge_quality(read(spark, sf_dir, "documents"), learning_labels(read(spark, sf_dir, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.find_phrases(read(spark, sf_dir, "documents"))
