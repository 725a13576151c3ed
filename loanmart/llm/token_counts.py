"""Token counts of whole texts with a byte-level BPE tokenizer, by finite-state transducers.

A byte-level BPE tokenizer first cuts a text into pieces (words with a leading space, numbers,
punctuation, white space, English contractions) and then encodes each piece alone. The cutting
rule is compiled to a deterministic transducer over character classes whose transitions say
where a piece begins. A text is read in chunks: each chunk gives a map from entry state to exit
state, the maps are composed by a parallel prefix scan, and every chunk is then read from its
true entry state. The second transducer is the finite map from a piece to the number of tokens
it emits, compiled from the tokenizer the first time a piece is seen.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.llm import arrays

#: Character classes. An apostrophe that could open a contraction with one or two more letters
#: is a class of its own, and so is white space with a visible character right after it.
LETTER, NUMBER, OTHER, SHORT, LONG, SPACE, BLANK, LAST_SPACE, LAST_BLANK = range(9)
#: States: what the piece being read holds.
CLOSED, IN_LETTERS, IN_NUMBER, IN_OTHER, IN_BLANKS, AFTER_SPACE, ONE_MORE, TWO_MORE = range(8)
STATES, PAD = 8, 18


def _compile() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a piece begins here" by symbol * STATES + state. Symbols from 9 on are the
    same classes at the start of a text; PAD changes nothing."""
    after, begins = np.zeros((PAD + 1, STATES), np.uint8), np.zeros((PAD + 1, STATES), bool)
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBER, OTHER: IN_OTHER}
    for symbol in range(PAD):
        for state in range(STATES):
            kind, was = symbol % 9, CLOSED if symbol >= 9 else state
            if was in (ONE_MORE, TWO_MORE):
                to, new = (CLOSED if was == ONE_MORE else ONE_MORE), False
            elif kind in (SHORT, LONG) and was not in (IN_OTHER, AFTER_SPACE):
                to, new = (ONE_MORE if kind == SHORT else TWO_MORE), True
            elif kind in (SPACE, BLANK):
                to, new = IN_BLANKS, was != IN_BLANKS
            elif kind in (LAST_SPACE, LAST_BLANK):
                to, new = (AFTER_SPACE if kind == LAST_SPACE else CLOSED), True
            else:
                to = runs.get(kind, IN_OTHER)
                new = was not in (to, AFTER_SPACE)
            after[symbol, state], begins[symbol, state] = to, new
    after[PAD] = np.arange(STATES)
    return after.ravel(), begins.ravel()


NEXT, BEGINS = _compile()


def piece_starts(symbols: np.ndarray, chunk: int = 64) -> np.ndarray:
    """Run the transducer over all symbols: True where a piece begins."""
    rows = -(-len(symbols) // chunk)
    grid = np.full(rows * chunk, PAD, np.uint16)
    grid[: len(symbols)] = symbols
    grid = np.ascontiguousarray(grid.reshape(rows, chunk).T) * np.uint16(STATES)
    maps = np.tile(np.arange(STATES, dtype=np.uint8), (rows, 1))
    for column in grid:
        maps = NEXT[column[:, None] + maps]
    reach = 1
    while reach < rows:  # prefix scan: maps[i] becomes the composition of all chunks up to i
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    state = np.concatenate([np.zeros(1, np.uint8), maps[:-1, CLOSED]])
    out = np.empty(grid.shape, bool)
    for i, column in enumerate(grid):
        at = column + state
        out[i], state = BEGINS[at], NEXT[at]
    return out.T.ravel()[: len(symbols)]


class TokenCounter:
    """Counts tokens as the tokenizer in a ``tokenizers`` JSON file gives them, special tokens in
    the text included and none added."""

    #: Pieces remembered at a time.
    REMEMBERED = 3_000_000

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kinds = np.full(0x110000, 255, np.uint8)
        self.pieces, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def _classes(self, codes: np.ndarray) -> np.ndarray:
        """Letter, number, blank or other, as the tokenizer itself cuts an unseen character off a
        letter or a digit."""
        kinds = self.kinds[codes]
        if (kinds == 255).any():
            cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
            for code in np.unique(codes[kinds == 255]).tolist():
                c = chr(code)
                kind = LETTER if len(cut(f"a{c}")) == 1 else NUMBER if len(cut(f"1{c}")) == 1 else OTHER if len(cut(f"!{c}")) == 1 else BLANK
                self.kinds[code] = SPACE if c == " " else kind
            kinds = self.kinds[codes]
        return kinds

    def _symbols(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        kinds = self._classes(codes)
        visible_next = np.zeros(len(codes), bool)
        visible_next[:-1] = (kinds[1:] < SPACE) & ~first[1:]
        kinds = np.where((kinds >= SPACE) & visible_next, kinds + 2, kinds)
        for at in np.flatnonzero(codes == ord("'")).tolist():
            a, b = (int(codes[at + k]) if at + k < len(codes) and not first[at + 1 : at + k + 1].any() else 0 for k in (1, 2))
            if chr(a) in "stmd" and a:
                kinds[at] = SHORT
            elif chr(a) + chr(b) in ("re", "ve", "ll"):
                kinds[at] = LONG
        return kinds + np.where(first, 9, 0).astype(np.uint8)

    def _emitted(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each piece; unseen pieces are encoded once and remembered."""
        hashes = arrays.hash_spans(data, starts, ends)
        unique, where, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.pieces, unique)
        known = np.zeros(len(unique), bool)
        inside = at < len(self.pieces)
        known[inside] = self.pieces[at[inside]] == unique[inside]
        counts = np.zeros(len(unique), np.int32)
        counts[known] = self.counts[at[known]]
        fresh = np.flatnonzero(~known)
        raw = data.tobytes()
        for a in range(0, len(fresh), 5_000):
            part = fresh[a : a + 5_000]
            texts = [raw[starts[i] : ends[i]].decode() for i in where[part].tolist()]
            counts[part] = [len(e) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        if len(self.pieces) > self.REMEMBERED:
            self.pieces, self.counts, at, fresh = unique, counts, None, fresh[:0]
        if len(fresh):
            self.pieces = np.insert(self.pieces, at[fresh], unique[fresh])
            self.counts = np.insert(self.counts, at[fresh], counts[fresh])
        return counts[inverse.reshape(-1)]

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text in a slice of UTF-8 bytes."""
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        text = data.tobytes().decode()
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        byte_of = np.flatnonzero((data & 0xC0) != 0x80)
        edges = np.searchsorted(byte_of, offsets[:-1])
        first = np.zeros(len(codes), bool)
        first[edges[edges < len(codes)]] = True
        own = first.copy()
        whole = []
        for word in self.special:
            at = text.find(word)
            while at >= 0:
                if not own[at + 1 : at + len(word)].any():
                    whole.append((at, at + len(word)))
                    first[[x for x in whole[-1] if x < len(codes)]] = True
                    at += len(word) - 1
                at = text.find(word, at + 1)
        begins = piece_starts(self._symbols(codes, first))
        for a, b in whole:
            begins[a + 1 : b] = False
        starts = byte_of[begins]
        tokens = self._emitted(data, starts, np.append(starts[1:], len(data)))
        total = np.concatenate([[0], np.cumsum(tokens)])
        return np.diff(total[np.searchsorted(starts, offsets)])


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every whole text.

    ``vocabulary`` is the content of a byte-level BPE file of the ``tokenizers`` library without a
    prefix space. Null and empty texts have 0 tokens. Repeated ids and texts each get a row;
    extra columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shared.value)
        for batch in batches:
            for row, data, offsets in arrays.text_slices(batch.column(1)):
                tokens = counter.count(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(tokens)), pa.array(np.diff(offsets)), pa.array(tokens, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
