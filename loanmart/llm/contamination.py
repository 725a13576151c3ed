"""Benchmark passages in training documents: an exact containment join on word windows.

Every run of ``window`` consecutive words of a benchmark item is looked for in every document.
The join is prefix-filtered: since a window must occur whole, it is enough to join documents
with one token of it, the rarest in the corpus. The token's offset in the window (positional
bound) and the words left in the document (length bound) fix the only place where the window
could lie, and all of its words are compared there.

The benchmark is split into blocks of a bounded size and each block is broadcast; documents are
never shuffled for the search. With several blocks the findings per document are merged after.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.llm import arrays
from loanmart.sources.storage import stage

#: Words: letters and digits in any script, A-Z in lower case.
_words = dict(in_word=arrays.LETTERS, lower=True)


def _item_words(items: DataFrame) -> dict:
    """Word hashes of one bounded block of items, on the driver."""
    rows = items.toArrow()
    ids, hashes, bounds = rows["item_id"].to_pylist(), [], [0]
    for _, data, offsets in arrays.text_slices(rows["text"]):
        words, at = arrays.hash_words(data, offsets, **_words)
        hashes.append(words)
        bounds.extend(bounds[-1] + at[1:])
    return {"ids": ids, "words": np.concatenate(hashes or [np.zeros(0, np.uint64)]), "bounds": np.array(bounds)}


def _frequencies(documents: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each benchmark word occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        totals = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, data, offsets in arrays.text_slices(batch.column(0)):
                found, _ = arrays.hash_words(data, offsets, **_words)
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                totals += np.bincount(at[known[at] == found], minlength=len(known))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(totals[seen])], ["word", "n"])

    counts = documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    out = np.zeros(len(words), np.int64)
    for word, n in counts.collect():
        out[word] = n
    return out


def _index(block: dict, window: int, vocabulary: np.ndarray, frequency: np.ndarray) -> dict:
    """Each distinct window once, ordered by its rarest word."""
    words, bounds = block["words"], block["bounds"]
    sizes = np.diff(bounds)
    windows = np.where(sizes == 0, 0, np.maximum(sizes - window + 1, 1))
    item = np.repeat(np.arange(len(sizes)), windows)
    first = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows) + bounds[:-1][item]
    length = np.minimum(window, sizes[item])
    grid = first[:, None] + np.minimum(np.arange(window), length[:, None] - 1)
    content = words[grid] if len(words) else np.zeros((0, window), np.uint64)
    content[np.arange(window) >= length[:, None]] = 0
    rarity = frequency[np.searchsorted(vocabulary, words)] if len(words) else np.zeros(0, np.int64)
    offset = np.argmin(rarity[grid], axis=1) if len(first) else np.zeros(0, np.int64)
    unique, inverse = np.unique(np.column_stack([length.astype(np.uint64), content]), axis=0, return_inverse=True)
    inverse = inverse.reshape(-1)
    rare = np.zeros(len(unique), np.int64)
    rare[inverse] = offset
    token = unique[np.arange(len(unique)), 1 + rare]
    order = np.argsort(token, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    holders = np.unique(np.column_stack([place[inverse], item]), axis=0)
    bits = np.zeros(1 << 20, bool)
    bits[token >> np.uint64(44)] = True
    return {
        "token": token[order], "offset": rare[order], "length": unique[order, 0].astype(np.int64), "words": unique[order, 1:],
        "item": holders[:, 1], "items_of": np.searchsorted(holders[:, 0], np.arange(len(unique) + 1)), "ids": block["ids"], "bits": bits,
    }


def _expand(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of each range first[i]:last[i], and its i."""
    n = last - first
    owner = np.repeat(np.arange(len(first)), n)
    return owner, np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[owner]


def _occurrences(index: dict, words: np.ndarray, bounds: np.ndarray, step: int = 200_000) -> tuple[np.ndarray, np.ndarray]:
    """(first word, window) of every occurrence of an indexed window in one text."""
    near = np.flatnonzero(index["bits"][words >> np.uint64(44)])
    low, high = (np.searchsorted(index["token"], words[near], side) for side in ("left", "right"))
    keep = high > low
    near, low, high = near[keep], low[keep], high[keep]
    text = np.searchsorted(bounds, near, "right") - 1
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for a in range(0, len(near), step):
        hit, window = _expand(low[a : a + step], high[a : a + step])
        hit += a
        start, length = near[hit] - index["offset"][window], index["length"][window]
        fits = (start >= bounds[text[hit]]) & (start + length <= bounds[text[hit] + 1])
        start, window, length = start[fits], window[fits], length[fits]
        for k in range(index["words"].shape[1]):
            same = (k >= length) | (words[np.minimum(start + k, len(words) - 1)] == index["words"][window, k])
            start, window, length = start[same], window[same], length[same]
        found.append((start, window))
    return tuple(np.concatenate(x) for x in zip(*found))


def _scan(documents: DataFrame, index: dict) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for row, data, offsets in arrays.text_slices(batch.column(1)):
                words, bounds = arrays.hash_words(data, offsets, **_words)
                start, window = _occurrences(index, words, bounds)
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + index["length"][window], -1)
                hit = np.cumsum(edges[:-1]) > 0
                turn = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
                cut = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(words))]
                cut = np.unique(cut[hit[cut - 1] & hit[cut]]) if len(cut) else cut
                spans = np.sort(np.concatenate([turn, cut, cut])).reshape(-1, 2)
                text = np.searchsorted(bounds, spans[:, 0], "right") - 1
                spans = spans - bounds[text][:, None]
                owner, at = _expand(index["items_of"][window], index["items_of"][window + 1])
                pairs = np.unique(np.column_stack([np.searchsorted(bounds, start[owner], "right") - 1, index["item"][at]]), axis=0)
                n = len(offsets) - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, n),
                    pa.array(np.diff(bounds)),
                    arrays.list_column(spans[:, 0], np.bincount(text, minlength=n)),
                    arrays.list_column(spans[:, 1], np.bincount(text, minlength=n)),
                    arrays.list_column(np.array(index["ids"], np.int64)[pairs[:, 1]], np.bincount(pairs[:, 0], minlength=n)),
                ], ["doc_id", "n_words", "starts", "ends", "item_ids"])

    kinds = f"doc_id {dict(documents.dtypes)['doc_id']}, n_words long, starts array<long>, ends array<long>, item_ids array<long>"
    return documents.mapInArrow(scan, kinds)


def find_passages(documents: DataFrame, items: DataFrame, window: int = 10, block_bytes: int = 64_000_000) -> DataFrame:
    """Words of each document that lie in a benchmark window, and the items they come from.

    Returns doc_id, n_words, hits (array of start, end: disjoint runs of hit words, in word
    positions), n_hit and item_ids (distinct, unordered), one row per document. A word is a run of
    letters and digits, A-Z in lower case. An item with fewer words than ``window`` is one
    window. Null texts have no words; items without words or without an id match nothing;
    repeated items count once; extra columns are ignored. Each row is judged by itself, whatever its id.
    Items of more than ``block_bytes`` are looked up block by block.
    """
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    if blocks > 1:  # what several blocks find in a row is put together by its number
        numbered = stage(documents.withColumn("row", F.monotonically_increasing_id()), documents.sparkSession, "numbered")
        documents = numbered.select(F.struct("row", "doc_id").alias("doc_id"), "text")
    parts = []
    for k in range(blocks):
        own = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k)
        block = _item_words(own)
        vocabulary = np.unique(block["words"])
        frequency = _frequencies(documents, vocabulary) if len(vocabulary) else vocabulary.astype(np.int64)
        parts.append(_scan(documents, _index(block, window, vocabulary, frequency)))
    found = parts[0]
    if blocks > 1:
        for part in parts[1:]:
            found = found.unionByName(part)
        merged = [F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "ends", "item_ids")]
        found = found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), *merged).withColumn("doc_id", F.col("doc_id.doc_id"))
    joined = """aggregate(array_sort(arrays_zip(starts, ends)), cast(array() as array<struct<start: bigint, end: bigint>>),
        (a, x) -> if(size(a) > 0 and x.starts <= a[size(a) - 1].end,
            concat(slice(a, 1, size(a) - 1), array(named_struct('start', a[size(a) - 1].start, 'end', greatest(a[size(a) - 1].end, x.ends)))),
            concat(a, array(named_struct('start', x.starts, 'end', x.ends)))))"""
    hits = F.expr(joined if blocks > 1 else "transform(arrays_zip(starts, ends), x -> named_struct('start', x.starts, 'end', x.ends))")
    return found.select("doc_id", "n_words", hits.alias("hits"), F.array_distinct("item_ids").alias("item_ids")).withColumn(
        "n_hit", F.expr("aggregate(hits, 0L, (n, x) -> n + x.end - x.start)"))
