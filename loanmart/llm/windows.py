"""Windows of a fixed length that occur more than once in a corpus, found exactly.

A corpus has about as many windows as symbols, far too many to shuffle. But two equal windows
also share their *anchor*: the place in the window where a short run of symbols has the smallest
hash. Neighbouring windows mostly share one anchor, so windows are handled in blocks:

1. Each block (windows in a row with one anchor) is a row with the hash of its anchor and of its
   whole content. Equal blocks hold equal windows, so all but the first occurrence of a block are
   repeats as a whole.
2. Blocks with equal anchors but different content may still share some windows. Only these are
   opened into single windows, which are compared one by one.

Equal blocks within one slice of documents are settled on the spot, so a passage with any number
of copies sends a row per slice to its task, not one per copy. A merged count-min sketch of the
anchors keeps blocks whose anchor occurs once out of the shuffle and spreads out those of very
frequent anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.llm import arrays
from loanmart.sources.storage import stage

#: Cells of a sketch range; a cell's place in its range fits 16 bits.
RANGE = 1 << 16
_ROWS = "key long, content long, doc_id long, start int, n int, mark long"
_NAMES = ["key", "content", "doc_id", "start", "n", "mark"]
#: What tells texts apart: the id and a hash of the text, for ids that several texts have.
_TEXT = ["doc_id", "mark"]


@dataclass(frozen=True)
class Windows:
    """What to compare: ``length`` symbols in a row, anchored by ``gram`` of them.

    ``symbols`` turns a slice (bytes, offsets) into symbols and the bounds of each text in them.
    With ``within``, a window is also a repeat of an earlier one in the same document.
    """

    length: int
    gram: int
    symbols: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    within: bool

    def blocks(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First window, number of windows and anchor hash of each block, in order of place."""
        total = len(symbols) - self.length + 1
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        width = self.length - self.gram + 1
        ends = bounds[1:]
        for a in range(0, total, arrays.CHUNK):
            n = min(arrays.CHUNK, total - a)
            grams = arrays.window_hashes(symbols[a : a + n + self.length - 1], self.gram)
            low = np.uint64(0xFFFFFFFF)
            best = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
            reach = 1
            while 2 * reach <= width:
                best = np.minimum(best[:-reach], best[reach:])
                reach *= 2
            best = np.minimum(best[:n], best[width - reach : width - reach + n]) & low
            crossing = np.zeros(n + 1, np.int32)
            near = ends[(ends > a) & (ends < a + n + self.length - 1)] - a
            np.add.at(crossing, np.maximum(near - self.length + 1, 0), 1)
            np.add.at(crossing, np.minimum(near, n), -1)
            whole = np.cumsum(crossing[:-1]) == 0
            opens, closes = whole.copy(), whole.copy()
            same = (best[1:] == best[:-1]) & whole[1:] & whole[:-1]
            opens[1:] &= ~same
            closes[:-1] &= ~same
            first = np.flatnonzero(opens)
            parts.append((first + a, np.flatnonzero(closes) + 1 - first, grams[best[first].astype(np.int64)]))
        return tuple(np.concatenate(x) for x in zip(*parts))

    def content(self, symbols: np.ndarray, first: np.ndarray, n: np.ndarray) -> np.ndarray:
        return arrays.hash_spans(symbols, first, first + n - 1 + self.length, None)


def _record(*columns: np.ndarray) -> pa.RecordBatch:
    kinds = (np.int64, np.int64, np.int64, np.int32, np.int32, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(c.view(k) if c.dtype == np.uint64 else c.astype(k)) for c, k in zip(columns, kinds)], _NAMES)


def _settled(windows: Windows, key: np.ndarray, content: np.ndarray, doc: np.ndarray, start: np.ndarray, n: np.ndarray,
             mark: np.ndarray) -> pa.RecordBatch:
    """Marks rows whose content occurs earlier among these rows as repeats: they go on with a
    negative ``n`` and their document as key. Rows keep their order of place, which compresses well;
    a content that says no more than the key is left out."""
    if not windows.within and len(key):  # in text like "ha ha ha", equal blocks in a row fare alike
        follows = (content[1:] == content[:-1]) & (doc[1:] == doc[:-1]) & (mark[1:] == mark[:-1]) & (start[1:] == start[:-1] + n[:-1])
        lead = np.flatnonzero(np.concatenate([[True], ~follows]))
        key, content, doc, start, n, mark = key[lead], content[lead], doc[lead], start[lead], np.add.reduceat(n, lead), mark[lead]
    order = np.lexsort((start, doc, content))
    sorted_content, sorted_doc = content[order], doc[order]
    new = np.ones(len(key), bool)
    new[1:] = sorted_content[1:] != sorted_content[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    again = sorted_doc != sorted_doc[first]
    if windows.within:  # the same place in a repeated row is not earlier
        again |= start[order] != start[order][first]
    repeat = np.empty(len(key), bool)
    repeat[order] = again
    return _record(np.where(repeat, arrays.mix(doc.astype(np.uint64)), key), np.where(repeat | (key == content), np.uint64(0), content), doc, start, np.where(repeat, -n, n), mark)


def _sketch(frame: DataFrame, cells_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], ranges: int, least: int,
            frequent: int = 1 << 40) -> tuple[np.ndarray, np.ndarray]:
    """Count-min sketch of hashes, merged from those of all partitions: a bit for each cell counted
    at least ``least`` times, and the cells counted ``frequent`` times or more. The size of the bits
    depends on ``ranges`` alone."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(cells: list[np.ndarray]) -> pa.RecordBatch:
            ordered = np.sort(np.concatenate(cells))
            edges = np.searchsorted(ordered, np.arange(ranges + 1, dtype=np.int64) * RANGE)
            used = np.flatnonzero(np.diff(edges))
            places = (ordered % RANGE).astype(np.uint16)
            return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([places[edges[i] : edges[i + 1]].tobytes() for i in used], pa.binary())], ["range", "cells"])

        held, size = [], 0
        for batch in batches:
            for hashes in cells_of(batch):
                held.append(_cells(hashes, ranges))
                size += len(hashes)
                if size > 4_000_000:
                    yield packed(held)
                    held, size = [], 0
        if size:
            yield packed(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, totals = None, np.zeros(RANGE, np.int64)

        def result() -> pa.RecordBatch:
            often = np.flatnonzero(totals >= frequent) + now * RANGE
            return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([np.packbits(totals >= least).tobytes()], pa.binary()), arrays.list_column(often, np.array([len(often)]))], ["range", "bits", "often"])

        for batch in batches:
            for at, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                if at != now:
                    if now is not None:
                        yield result()
                    now, totals = at, np.zeros(RANGE, np.int64)
                totals += np.bincount(np.frombuffer(cells.as_buffer(), np.uint16), minlength=RANGE)
        if now is not None:
            yield result()

    merged = frame.mapInArrow(count, "range int, cells binary").repartition("range").sortWithinPartitions("range").mapInArrow(merge, "range int, bits binary, often array<long>")
    counted, often = np.zeros((ranges, RANGE // 8), np.uint8), [np.zeros(0, np.int64)]
    for batch in merged.toArrow().to_batches():
        for at, bits, cells in zip(*batch.columns):
            counted[at.as_py()] = np.frombuffer(bits.as_buffer(), np.uint8)
            often.append(cells.values.to_numpy())
    return counted.ravel(), np.sort(np.concatenate(often))


def _cells(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return (hashes % np.uint64(ranges * RANGE)).astype(np.int64)


def _is_set(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1


def split_by_ids(documents: DataFrame, ids: DataFrame, ranges: int = 1024) -> tuple[DataFrame, DataFrame]:
    """``documents`` (doc_id, text) in two parts: those that may be among ``ids``, and the rest, which
    surely are not. Keeps most texts out of a join's shuffle. A sketch of ``ranges`` times 8 KB holds
    the ids; far more ids than it has bits only make the first part larger."""
    hashed = lambda column: arrays.mix(column.fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64))
    bits, _ = _sketch(ids.select("doc_id"), lambda batch: iter([hashed(batch.column(0))]), ranges, 1)
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def part(wanted: bool) -> DataFrame:
        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                inside = _is_set(shared.value, _cells(hashed(batch.column(0)), ranges)) & ~batch.column(0).is_null().to_numpy(zero_copy_only=False)
                yield batch.filter(pa.array(inside == wanted))

        return documents.select("doc_id", "text").mapInArrow(pick, "doc_id long, text string")

    return part(True), part(False)


def _compare(windows: Windows, spread: bool) -> Callable:
    """Reads rows sorted by key, content and place. All but the first occurrence of a content are
    repeats. First occurrences are open when their key has other contents too; with ``spread``,
    also when the content is left out because it is the key, as for blocks of frequent anchors."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the first rows of the last content so far, and whether their key has others
        others = False
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if held is not None:
                columns = [np.concatenate(x) for x in zip(held, columns)]
            key, content, doc, start, n, mark = columns
            if not len(key):
                continue
            index = np.arange(len(key))
            new_key, new = np.ones(len(key), bool), np.ones(len(key), bool)
            new_key[1:] = key[1:] != key[:-1]
            new[1:] = new_key[1:] | (content[1:] != content[:-1])
            first = np.maximum.accumulate(np.where(new, index, 0))
            leads = doc == doc[first]
            if windows.within:
                leads &= start == start[first]
            group = np.cumsum(new_key) - 1
            several = np.bincount(group, weights=new) > 1
            if spread:
                several[group[content == 0]] = True
            if held is not None and others:
                several[0] = True
            known = n < 0
            last = first == first[-1]
            hold = last & leads & ~known
            repeat = (~leads | known)
            is_open = leads & ~known & several[group] & ~hold
            out = repeat | is_open
            yield pa.RecordBatch.from_arrays([pa.array(doc[out]), pa.array(start[out]), pa.array(np.abs(n[out])), pa.array(mark[out]), pa.array(is_open[out])], ["doc_id", "start", "n", "mark", "is_open"])
            others = bool(several[group[-1]]) and hold.any()
            held = [c[hold] for c in columns] if hold.any() else None
        if held is not None and others:
            yield pa.RecordBatch.from_arrays([pa.array(held[2]), pa.array(held[3]), pa.array(held[4]), pa.array(held[5]), pa.array(np.ones(len(held[0]), bool))],
                                             ["doc_id", "start", "n", "mark", "is_open"])

    return compare


def find_repeats(documents: DataFrame, windows: Windows, ranges: int = 4096, frequent: int = 1000) -> DataFrame:
    """doc_id, text, starts, lengths: each document with the stretches of symbols covered by windows that
    also start earlier in the corpus (order of doc_id, then of place); null if there are none.

    ``documents`` has the columns doc_id (long; rows without one take no part) and text. Rows with one id
    are at the same place in the order, so no row loses a window to its own repetition.
    ``ranges`` times 8 KB is the size of the sketch that goes to every task; a corpus with far more
    blocks than ``ranges`` times 65,536 gets the same result with more rows shuffled.
    """
    spark = documents.sparkSession
    mark = F.xxhash64("text").alias("mark")
    named = documents.where("doc_id is not null").select("doc_id", "text")

    def anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, offsets in arrays.text_slices(batch.column(1)):
            yield windows.blocks(*windows.symbols(data, offsets))[2]

    shared = spark.sparkContext.broadcast(_sketch(named, anchors, ranges, 2, frequent))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice, often = shared.value
        for batch in batches:
            ids, marks = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 2))
            for row, data, offsets in arrays.text_slices(batch.column(1)):
                symbols, bounds = windows.symbols(data, offsets)
                first, n, anchor = windows.blocks(symbols, bounds)
                cell = _cells(anchor, ranges)
                near = _is_set(twice, cell)
                content = windows.content(symbols, first, n)[near]
                first, n, anchor, cell = first[near], n[near], anchor[near], cell[near]
                text = np.searchsorted(bounds, first, "right") - 1
                # The blocks of a frequent anchor are dealt out by content.
                key = np.where(np.isin(cell, often), content, anchor)
                yield _settled(windows, key, content, ids[row + text], first - bounds[text], n, marks[row + text])

    order = ["key", "content", "doc_id", "start"]
    found = "doc_id long, start int, n int, mark long, is_open boolean"
    rows = stage(named.select("doc_id", "text", mark).mapInArrow(blocks, _ROWS).repartition("key").sortWithinPartitions(*order).mapInArrow(_compare(windows, True), found), spark, "blocks")

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 2))
            for row, data, offsets in arrays.text_slices(batch.column(1)):
                symbols, bounds = windows.symbols(data, offsets)
                size = len(offsets) - 1
                starts, counts = (batch.column(c).slice(row, size) for c in (3, 4))
                text = np.repeat(np.arange(size), np.diff(starts.offsets.to_numpy()))
                first, n = starts.flatten().to_numpy() + bounds[text], counts.flatten().to_numpy()
                at = np.unique(np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
                text = np.searchsorted(bounds, at, "right") - 1
                key = windows.content(symbols, at, np.ones(len(at), np.int64))
                yield _settled(windows, key, key, ids[row + text], at - bounds[text], np.ones(len(at), np.int64), marks[row + text])

    # Repeated rows find the same places; as sets, these don't add up.
    places = F.collect_set(F.struct("start", "n")).alias("places")
    edges = rows.where("is_open")
    texts = (edges.groupBy(*_TEXT).agg(places).join(split_by_ids(named, edges)[0].select("doc_id", "text", mark), _TEXT)
             .select("doc_id", "text", "mark", F.col("places.start").alias("starts"), F.col("places.n").alias("counts")))
    single = texts.mapInArrow(opened, _ROWS).repartition("key").sortWithinPartitions(*order).mapInArrow(_compare(windows, False), found)
    repeats = stage(rows.where("not is_open").unionByName(single.where("not is_open")), spark, "repeats")
    listed = repeats.groupBy(*_TEXT).agg(places).select(
        *_TEXT, F.col("places.start").alias("starts"), F.transform("places.n", lambda n: n + (windows.length - 1)).alias("lengths"))
    some, none = split_by_ids(documents, repeats)
    return some.select("doc_id", "text", mark).join(listed, _TEXT, "left").drop("mark").unionByName(none, allowMissingColumns=True)


def covered(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which of ``size`` symbols lie in at least one stretch."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:-1]) > 0
