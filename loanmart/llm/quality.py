"""Quality verdicts from rule statistics: fixed rules first, then an isolation forest.

Each text is described by counts that quality rules use: words and their length, symbols, repeated
lines, repeated five-word windows, capitals and punctuation. A forest of random splits is grown on
a sample of all texts. Texts unlike most others are cut off after few splits, so a short mean path
marks an anomaly. The limit between good and anomalous is the one that agrees with most labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.llm import arrays
from loanmart.sources.storage import stage

WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
SYMBOLS, MARKS = (~arrays.byte_class(c) for c in ("#*$%&|<>", ".,;:!?"))
CAPITALS = np.arange(256) != arrays.LOWER
#: The first byte of each character; the others of a character are 10xxxxxx.
LEADING = np.arange(256) >> 6 != 2


def _repeated(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal another one of their text, and which of these are not its first."""
    order = np.argsort(hashes, kind="stable")
    as_before = np.zeros(len(hashes) + 1, bool)
    as_before[1:-1] = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    any_of, later = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    any_of[order], later[order] = as_before[:-1] | as_before[1:], as_before[:-1]
    return any_of, later


def rule_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ``COUNTS`` of each text of a slice (bytes, offsets), one row per text."""
    n = len(offsets) - 1
    starts, ends = arrays.word_spans(data, offsets, arrays.SPACED)
    bounds = np.searchsorted(starts, offsets)
    owner = arrays.owners(bounds)

    def per_text(places: np.ndarray) -> np.ndarray:
        """How many of the ascending ``places`` lie in each text."""
        return np.diff(np.searchsorted(places, offsets))

    cuts = np.union1d(offsets, np.flatnonzero(data == 10) + 1)
    line_starts, line_ends = cuts[:-1], cuts[1:] - (data[cuts[1:] - 1] == 10)
    used = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[used], line_ends[used]
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    again = _repeated(arrays.hash_spans(data, line_starts, line_ends), line_text)[1]

    windows = arrays.window_hashes(arrays.hash_spans(data, starts, ends), WINDOW)
    whole = np.flatnonzero(owner[: len(windows)] == owner[WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
    often = whole[_repeated(windows[whole], owner[whole])[0]]
    edges = np.bincount(often, minlength=len(starts) + 1) - np.bincount(often + WINDOW, minlength=len(starts) + 1)
    repeated = np.flatnonzero(np.cumsum(edges)[: len(starts)] > 0)

    in_words = np.flatnonzero(arrays.SPACED[data] & LEADING[data])
    of_class = [per_text(np.flatnonzero(c[data])) for c in (SYMBOLS, CAPITALS, MARKS)]
    return np.column_stack([np.diff(bounds), per_text(in_words), of_class[0], np.bincount(line_text[again], minlength=n),
                            np.bincount(owner[repeated], minlength=n), *of_class[1:]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in arrays.text_slices(batch.column(1)):
            counts = rule_counts(data, offsets)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(counts)), *map(pa.array, counts.T)], ["doc_id", *COUNTS])


def _features(counts: np.ndarray) -> np.ndarray:
    """Mean word length, and symbols, capitals and punctuation per word. Repetition, which most texts
    have none of, is left to the fixed rules."""
    words, chars, symbols, _, _, capitals, marks = counts.astype(float).T
    return np.column_stack([chars, symbols, capitals, marks]) / np.maximum(words, 1)[:, None]


def _expected_path(n: np.ndarray | float) -> np.ndarray:
    """Mean path length to a value among ``n`` by random splits."""
    n = np.maximum(n, 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1.0)


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays: split feature (-1 for a leaf), split value, left child, and a leaf's path length."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    sample: int

    @classmethod
    def grow(cls, rows: np.ndarray, trees: int, sample: int, seed: int) -> IsolationForest:
        random = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        deepest = int(np.ceil(np.log2(max(sample, 2))))

        def tree():
            nodes = [(random.choice(len(rows), sample, replace=False), 0)]
            split, value, left, path = [], [], [], []
            for members, depth in nodes:  # grows while it is read
                part = rows[members]
                low, high = part.min(axis=0), part.max(axis=0)
                several = np.flatnonzero(low < high)
                leaf = depth == deepest or not len(several)
                by = -1 if leaf else random.choice(several)
                at = 0.0 if leaf else random.uniform(low[by], high[by])
                split.append(by), value.append(at), left.append(len(nodes)), path.append(depth + float(_expected_path(len(members))))
                if not leaf:
                    below = part[:, by] <= at
                    nodes += [(members[below], depth + 1), (members[~below], depth + 1)]
            return tuple(map(np.array, (split, value, left, path)))

        return cls([tree() for _ in range(trees if sample else 0)], sample)

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1 per row; the shorter its mean path, the higher. 1 without trees."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for split, value, left, path in self.trees:
            at = np.zeros(len(rows), np.int64)
            while (inner := split[at] >= 0).any():
                at = np.where(inner, left[at] + (rows[every, split[at]] > value[at]), at)
            total += path[at]
        return 2 ** (-total / max(len(self.trees), 1) / max(float(_expected_path(self.sample)), 1e-9))


def base_failed() -> Column:
    """Fewer than ten words, or more than a fifth of them in repeated five-word windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def judge_quality(documents: DataFrame, labels: DataFrame, max_examples: int = 20_000, trees: int = 100, sample: int = 256, seed: int = 11) -> DataFrame:
    """doc_id, the ``COUNTS``, base_failed, anomaly (0 to 1) and kept for each row of ``documents``.

    The forest grows on at most ``max_examples`` texts that pass the fixed rules, chosen by a seeded
    hash. ``labels`` (doc_id, quality 0 or 1) sets the limit, by all labelled texts that pass them;
    other values and unknown or missing ids are ignored. Without texts labelled 0, the fixed rules decide
    alone. A null text is empty and fails. Repeated rows are judged each; extra columns of both
    tables are ignored.
    """
    spark = documents.sparkSession
    columns = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS)])
    counts = stage(documents.select("doc_id", "text").mapInArrow(_count, columns).withColumn("base_failed", base_failed()), spark, "rule_counts")
    passing = counts.where("not base_failed")
    pool = passing.orderBy(F.xxhash64("doc_id", F.lit(seed)), *COUNTS).limit(max_examples).select(*COUNTS).toPandas()
    forest = spark.sparkContext.broadcast(IsolationForest.grow(_features(pool.to_numpy(np.int64)), trees, sample, seed))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch.column(c).to_numpy() for c in COUNTS])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forest.value.anomaly(_features(rows)))], [*batch.schema.names, "anomaly"])

    def scored(frame: DataFrame) -> DataFrame:
        return frame.mapInArrow(score, ", ".join(f"{name} {kind}" for name, kind in [*frame.dtypes, ("anomaly", "double")]))

    known = passing.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    steps = (scored(known).groupBy(F.ceil(F.col("anomaly") * 1000).alias("step"))
             .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("poor")).orderBy("step").collect())
    limit, best, kept_rightly, kept_wrongly = 1.0, 0, 0, 0
    for step in steps if any(s.poor for s in steps) else []:
        kept_rightly, kept_wrongly = kept_rightly + step.good, kept_wrongly + step.poor
        if kept_rightly - kept_wrongly >= best:
            limit, best = step.step / 1000, kept_rightly - kept_wrongly
    return scored(counts).withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= limit))
