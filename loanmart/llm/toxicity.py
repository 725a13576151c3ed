"""Toxicity scores from the nearest labelled examples, by TF-IDF cosine over terms that lean toxic.

The examples are a bounded, seeded sample of the labelled texts, each distinct text once. Terms
are words and word stems that occur clearly more often in toxic examples; their weights use
document frequencies over all documents. Other words don't count, so a long text with one such
term scores like that term alone. Each document's nearest examples are found exactly with
an inverted index in blocks: a block's largest weight per term bounds the cosine of all its
examples, and a block is opened only for documents whose bound reaches their current k-th best.
The neighbours vote with their cosine as weight, which gives the score and its evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6, 7)


def _terms(word: str) -> list[str]:
    """The word and its stems; a stem ends in a hyphen."""
    return [word, *(f"{word[:n]}-" for n in STEMS if len(word) > n)]


class _Vectors(dict):
    """Word -> indexes of its terms in the vocabulary, filled as words are met."""

    def __init__(self, vocabulary: dict[str, int]):
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = tuple(self.vocabulary[t] for t in _terms(word) if t in self.vocabulary)
        if len(self) > 1_000_000:
            self.clear()
        self[word] = found
        return found

    def counts(self, text: str | None) -> Counter:
        return Counter(t for word in WORD.findall((text or "").lower()) if (found := self[word]) for t in found)


def _select_terms(examples: DataFrame, at_least: float) -> list[str]:
    """Terms with a toxic share clearly above the clean one (two-proportion z-score)."""
    totals = dict(examples.groupBy("toxic").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return []

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(*(column.to_pylist() for column in batch.columns)):
                seen[label].update({t for w in set(WORD.findall(text.lower())) for t in _terms(w)})
            for label, found in enumerate(seen):
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([label] * len(found), pa.int32()),
                                                  pa.array(list(found.values()), pa.int64())], ["term", "toxic", "n"])

    share = F.col("a") / toxic, F.col("b") / clean
    pooled = (F.col("a") + F.col("b")) / (toxic + clean)
    score = (share[0] - share[1]) / F.sqrt(pooled * (1 - pooled) * (1 / toxic + 1 / clean))
    return [r[0] for r in (
        examples.select("text", "toxic").mapInArrow(count, "term string, toxic int, n long")
        .groupBy("term").agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("a"),
                             F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("b"))
        .where((pooled < 1) & (share[0] > 4 * share[1])).withColumn("score", score).where(F.col("score") >= at_least)
        .orderBy(F.desc("score"), "term").select("term").collect())]


def _frequencies(documents: DataFrame, vocabulary: dict[str, int]) -> tuple[int, np.ndarray]:
    """The number of documents, and of those with each term."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors, seen, n = _Vectors(vocabulary), Counter(), 0
        for frame in frames:
            n += len(frame)
            for text in frame["text"]:
                seen.update(vectors.counts(text).keys())
        yield pd.DataFrame({"term": [-1, *seen], "n": [n, *seen.values()]})

    found = dict(documents.select("text").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n")).collect())
    return found.get(-1, 0), np.array([found.get(i, 0) for i in range(len(vocabulary))])


class BlockIndex:
    """Unit vectors of examples in blocks, with the largest weight of each term per block.

    Equal vectors are one entry, with their number and the toxic share among them, so which of them came
    first makes no difference. Entries are ordered by their vectors alone."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, block: int = 64):
        vectors, entry, sizes = np.unique(vectors, axis=0, return_inverse=True, return_counts=True)
        smallest = np.full(len(sizes), np.iinfo(np.int64).max)
        np.minimum.at(smallest, entry.ravel(), ids)
        order = np.argsort(vectors.argmax(axis=1), kind="stable") if len(ids) else np.zeros(0, np.int64)
        self.ids, self.sizes = smallest[order], sizes[order]
        self.labels = (np.bincount(entry.ravel(), weights=labels, minlength=len(sizes)) / np.maximum(sizes, 1))[order]
        self.blocks = []
        for a in range(0, len(order), block):
            part = vectors[order[a : a + block]]
            terms = np.flatnonzero(part.any(axis=0))
            self.blocks.append((a, terms, np.ascontiguousarray(part[:, terms].T)))
        self.largest = np.zeros((vectors.shape[1], len(self.blocks)), np.float32)
        for b, (_, terms, weights) in enumerate(self.blocks):
            self.largest[terms, b] = weights.max(axis=1)

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the k nearest examples of each query; ties by position."""
        best = np.zeros((len(queries), k), np.float32)
        where = np.full((len(queries), k), -1)
        bounds = queries @ self.largest
        for b in np.argsort(-bounds.sum(axis=0), kind="stable"):
            rows = np.flatnonzero((bounds[:, b] > 0) & (bounds[:, b] * 1.0001 >= best[:, -1]))
            if not len(rows):
                continue
            first, terms, weights = self.blocks[b]
            cosine = np.hstack([best[rows], queries[np.ix_(rows, terms)] @ weights])
            at = np.hstack([where[rows], np.broadcast_to(np.arange(first, first + weights.shape[1]), (len(rows), weights.shape[1]))])
            top = np.lexsort((at, -np.round(cosine, 5)), axis=1)[:, :k]
            best[rows], where[rows] = np.take_along_axis(cosine, top, 1), np.take_along_axis(at, top, 1)
        return where, best

    def votes(self, where: np.ndarray, cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Toxic and all votes of the nearest examples. There are as many as columns; the examples behind an
        entry that would pass this number share what is left."""
        if not len(self.ids):
            return np.zeros(len(where)), np.zeros(len(where))
        sizes = np.where(where >= 0, self.sizes[where], 0)
        weights = cosines * np.clip(where.shape[1] - np.cumsum(sizes, axis=1) + sizes, 0, sizes)
        return (weights * self.labels[where]).sum(axis=1), weights.sum(axis=1)


def _weigh(counts: list[Counter], rarity: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors."""
    out = np.zeros((len(counts), len(rarity)), np.float32)
    for row, found in enumerate(counts):
        for term, n in found.items():
            out[row, term] = (1 + np.log(n)) * rarity[term]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def score_toxicity(documents: DataFrame, labels: DataFrame, max_examples: int = 8000, k: int = 15,
                   min_z: float = 7.0, prior_weight: float = 1.0) -> DataFrame:
    """All columns of ``documents`` with toxicity (0 to 1), neighbours and cosines.

    ``labels`` (doc_id, toxic 0 or 1) names the rows to learn from; rows with other values or
    without a document are ignored, and at most ``max_examples`` of them are used, chosen by a
    seeded hash. Equal example texts count once, toxic if most copies are. A text without any
    selected term, such as a null or empty one, gets the toxic share of the examples without one.
    Without usable labels every score is 0. Clashing column names in ``labels`` don't matter.
    """
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id", "toxic").limit(max_examples))
    examples = (documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
                .groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.round(F.avg("toxic")).cast("int").alias("toxic")))
    vocabulary = {t: i for i, t in enumerate(_select_terms(examples, min_z))}
    total, holders = _frequencies(documents, vocabulary) if vocabulary else (0, np.zeros(0))
    rarity = np.log((1 + total) / (1 + holders)) + 1

    def featurise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors = _Vectors(vocabulary)
        for frame in frames:
            found = [vectors.counts(t) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "toxic": frame["toxic"], "terms": [list(c) for c in found], "n": [list(c.values()) for c in found]})

    known = examples.select("doc_id", "toxic", "text").mapInPandas(featurise, "doc_id long, toxic int, terms array<int>, n array<int>").toPandas()
    bare = known[known["terms"].str.len() == 0]
    used = known[known["terms"].str.len() > 0]
    prior = float(bare["toxic"].mean()) if len(bare) else float(known["toxic"].mean()) if len(known) else 0.0
    index = BlockIndex(used["doc_id"].to_numpy(np.int64), used["toxic"].to_numpy(np.int64),
                       _weigh([Counter(dict(zip(t, n))) for t, n in zip(used["terms"], used["n"])], rarity))
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, rarity, index))

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary, rarity, index = shared.value
        vectors = _Vectors(vocabulary)
        for series in texts:
            found = [vectors.counts(t) for t in series]
            out = pd.DataFrame({"toxicity": prior, "neighbours": [[]] * len(found), "cosines": [[]] * len(found)})
            rows = np.array([i for i, c in enumerate(found) if c], np.int64)
            for a in range(0, len(rows), 1000):
                part = rows[a : a + 1000]
                at, cosine = index.nearest(_weigh([found[i] for i in part], rarity), k)
                toxic, votes = index.votes(at, cosine)
                out.loc[part, "toxicity"] = (toxic + prior_weight * prior) / (votes + prior_weight)
                for i, ids, near in zip(part, at, cosine):
                    out.at[i, "neighbours"], out.at[i, "cosines"] = index.ids[ids[ids >= 0]].tolist(), near[ids >= 0].tolist()
            yield out

    judge = F.pandas_udf(score, "toxicity double, neighbours array<long>, cosines array<float>")
    return documents.withColumn("_judged", judge("text")).select(
        *[documents[c] for c in documents.columns], "_judged.toxicity", "_judged.neighbours", "_judged.cosines")
