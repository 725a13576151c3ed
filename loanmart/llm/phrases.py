"""Phrases of two to four words that belong together, counted exactly over a whole corpus.

A phrase is at most as frequent as its parts, so texts are read three times: for words, for pairs of
frequent words, and for longer phrases of frequent pairs. Each task counts in a HAT-trie: a shallow
trie over word ids whose branches hold hash tables of phrases. A table that grows too large bursts
into one per next word, and when memory runs short the largest subtree leaves as a sorted run. Runs are
merged by whole phrase rather than by first word, so a very common word doesn't fill one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanmart.llm import arrays
from loanmart.llm.windows import RANGE, _cells, _is_set, _sketch
from loanmart.sources.storage import stage

LONGEST = 4
PIECE_ENDS = ".,;:!?\n\v\f\r"
ENDS_PIECE, IN_WORD = ~arrays.byte_class(PIECE_ENDS), arrays.byte_class(PIECE_ENDS + " \t")
_COUNTED = "lang string, phrase string, n long"


class PhraseTrie:
    """Phrase counts under a trie of word ids, of at most about ``most`` phrases."""

    FAN = 64

    def __init__(self, most: int = 250_000, burst: int = 100_000):
        self.most, self.burst, self.size = most, burst, 0
        #: (branch of the first word, branch of the second or -1) -> parts of a hash table, its size when last merged
        self.tables: dict[tuple[int, int], tuple[list[pa.Table], int]] = {}
        self.deep = np.zeros(self.FAN, bool)

    def add(self, rows: pa.Table, first: np.ndarray, second: np.ndarray) -> Iterator[pa.Table]:
        """Rows (lang, phrase, n) and the ids of their first two words. Gives back what has to leave."""
        first, second = ((w % np.uint64(self.FAN)).astype(np.int64) for w in (first, second))
        self._put(rows.append_column("next", pa.array(second.astype(np.int8))), first, np.where(self.deep[first], second, -1))
        while self.size > self.most:
            sizes = np.zeros(self.FAN)
            for (branch, _), (parts, _) in self.tables.items():
                sizes[branch] += sum(map(len, parts))
            yield self.take(int(sizes.argmax()))

    def _put(self, rows: pa.Table, first: np.ndarray, second: np.ndarray) -> None:
        order = np.lexsort((second, first))
        first, second = first[order], second[order]
        cuts = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))) if len(first) else []
        for a, b in zip(cuts, [*cuts[1:], len(first)]):
            at = int(first[a]), int(second[a])
            parts, merged = self.tables.get(at, ([], 0))
            parts.append(rows.take(pa.array(order[a:b])))  # a slice would keep all rows in memory
            self.tables[at] = parts, merged
            self.size += int(b - a)
            if sum(map(len, parts)) > 2 * merged + self.burst // 4:
                self._merge(at)

    def _merge(self, at: tuple[int, int]) -> None:
        parts, _ = self.tables.pop(at)
        table = pa.concat_tables(parts).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum"), ("next", "min")])
        table = table.rename_columns(["lang", "phrase", "n", "next"])
        self.size -= sum(map(len, parts))
        if at[1] < 0 and len(table) > self.burst:
            self.deep[at[0]] = True
            self._put(table, np.full(len(table), at[0]), table["next"].to_numpy().astype(np.int64))
        else:
            self.tables[at] = [table], len(table)
            self.size += len(table)

    def take(self, branch: int) -> pa.Table:
        """The whole subtree of a branch, in order of phrase."""
        for at in [at for at in self.tables if at[0] == branch]:
            self._merge(at)
        found = [self.tables.pop(at)[0] for at in list(self.tables) if at[0] == branch]
        table = pa.concat_tables([part for parts in found for part in parts])
        self.size -= len(table)
        return table.select(["lang", "phrase", "n"]).sort_by("phrase")

    def rest(self) -> Iterator[pa.Table]:
        while self.tables:
            yield self.take(next(iter(self.tables))[0])


class _Words:
    """The lower-case words of a slice, each followed by one space, with the piece that they are in."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lang: np.ndarray):
        starts, ends = arrays.word_spans(data, offsets, IN_WORD)
        bounds = np.searchsorted(starts, offsets)
        text = arrays.owners(bounds)
        self.piece = np.cumsum(ENDS_PIECE[data])[starts] + text if len(starts) else text
        self.lang = lang[text]
        keep = IN_WORD[data]
        # The separator after a word stays as a space; at the end of a text there may be none.
        after = ends[ends < len(data)]
        keep[after] = True
        self.data = arrays.LOWER[data]
        self.data[after[~IN_WORD[data[after]]]] = 32
        place = np.append(0, np.cumsum(keep))
        self.data, self.starts, self.ends = self.data[keep], place[starts], place[ends]
        self.ids = arrays.hash_spans(self.data, self.starts, self.ends)

    def runs(self, length: int) -> np.ndarray:
        """Where ``length`` words of one piece begin."""
        n = max(len(self.piece) - length + 1, 0)
        return np.flatnonzero(self.piece[:n] == self.piece[length - 1 :]) if n else np.zeros(0, np.int64)

    def hashes(self, at: np.ndarray, length: int, seeds: np.ndarray) -> np.ndarray:
        """A hash of each phrase and its language."""
        return arrays.mix(arrays.hash_spans(self.data, self.starts[at], self.ends[at + length - 1]) ^ seeds[self.lang[at]])

    def phrases(self, at: np.ndarray, length: int) -> pa.Array:
        starts, sizes = self.starts[at], self.ends[at + length - 1] - self.starts[at]
        offsets = np.append(0, np.cumsum(sizes))
        data = self.data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _seed(lang: str) -> int:
    """Mixed once more than words are, which may spell a language: "es" in German isn't "de" in Spanish."""
    raw = np.frombuffer(lang.encode(), np.uint8)
    return int(arrays.mix(arrays.hash_spans(raw, np.array([0]), np.array([len(raw)])), 1)[0])


def _counts(documents: DataFrame, lengths: tuple[int, ...], frequent: tuple[int, np.ndarray] | None) -> DataFrame:
    """Occurrences of all phrases of these lengths whose parts may be frequent; ``frequent`` is the length of
    these parts and their filter."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, langs, seeds = PhraseTrie(), {}, np.zeros(0, np.uint64)

        def named(table: pa.Table) -> list[pa.RecordBatch]:
            names = pa.array(list(langs), pa.string()).take(table["lang"].combine_chunks())
            return table.set_column(0, "lang", names).to_batches(max_chunksize=50_000)

        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                if lang not in langs:
                    langs[lang], seeds = len(langs), np.append(seeds, np.uint64(_seed(lang)))
            of_text = np.array([langs[lang] for lang in batch.column(0).to_pylist()], np.int64)
            for row, data, offsets in arrays.text_slices(batch.column(1)):
                words = _Words(data, offsets, of_text[row:])
                known = np.ones(len(words.ids) + LONGEST, bool)
                if shared.value:
                    part, bits = shared.value
                    known[:] = False
                    at = words.runs(part)
                    known[at] = _is_set(bits, _cells(words.hashes(at, part, seeds), len(bits) * 8 // RANGE))
                for length in lengths:
                    at = words.runs(length)
                    for k in range(length - part + 1 if shared.value else 0):
                        at = at[known[at + k]]
                    keys, first, n = np.unique(words.hashes(at, length, seeds), return_index=True, return_counts=True)
                    at = at[first]
                    rows = pa.table({"lang": pa.array(words.lang[at]), "phrase": words.phrases(at, length), "n": pa.array(n)})
                    for run in trie.add(rows, words.ids[at], words.ids[at + min(length, 2) - 1]):
                        yield from named(run)
        for run in trie.rest():
            yield from named(run)

    return documents.mapInArrow(count, _COUNTED).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _filter(phrases: DataFrame, length: int, most: int = 4096) -> tuple[int, np.ndarray]:
    """Bits that tell which phrases may be among ``phrases``, 16 or more for each, but 32 MB at most:
    beyond that, more phrases are counted in vain."""
    ranges = min(most, 1 << max(0, (phrases.count() * 16 // RANGE).bit_length()))

    def hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        langs = batch.column(0).dictionary_encode()
        seeds = np.array([_seed(lang) for lang in langs.dictionary.to_pylist()], np.uint64)[langs.indices.to_numpy()]
        for row, data, offsets in arrays.text_slices(batch.column(1)):
            yield arrays.mix(arrays.hash_spans(data, offsets[:-1], offsets[1:]) ^ seeds[row : row + len(offsets) - 1])

    return length, _sketch(phrases.select("lang", "phrase"), hashes, ranges, 1)[0]


def find_phrases(documents: DataFrame, at_least: int = 30, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words occur together most, compared with how often their parts do.

    Columns: lang, rank, phrase, a (its occurrences), l and r (those of the two parts it is cut into), n (all
    words of the language) and score = floor(2,000,000 a / (l + r)) of the cut that scores lowest. Phrases occur
    ``at_least`` times; one that mostly occurs within a longer such phrase (80 % or more) is left out.
    The first ``top`` by score, then a, then text are returned.

    A-Z is lower-cased. Words are separated by blanks and tabs; phrases don't cross line breaks or ``.,;:!?``.
    A missing language is ``und``. Null and empty texts have no words; repeated rows count each time; other
    columns, doc_id included, are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stage(_counts(texts, (1,), None), spark, "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    single = words.where(F.col("n") >= at_least)
    pairs = stage(_counts(texts, (2,), _filter(single, 1)).where(F.col("n") >= at_least), spark, "pairs")
    longer = stage(_counts(texts, tuple(range(3, LONGEST + 1)), _filter(pairs, 2)).where(F.col("n") >= at_least), spark, "phrases")

    candidates = pairs.unionByName(longer).withColumn("words", F.split("phrase", " "))
    size = F.size("words")
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    known = single.unionByName(pairs).unionByName(longer)
    of = lambda name, n: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, size - F.col("k")).alias("rest"))
    cuts = cuts.join(of("first", "l"), ["lang", "first"]).join(of("rest", "r"), ["lang", "rest"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r")

    inner = candidates.where(size > 2).select("lang", "n", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length")).select(
        "lang", "n", "words", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
    covered = inner.select("lang", "n", part(F.col("start"), F.col("length")).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(covered, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 80 * a")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within parts of each language, so no task sorts a whole one.
    dealt = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    some = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
