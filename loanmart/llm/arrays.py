"""Texts as numpy arrays: words, hashes and window hashes of whole Arrow batches.

A batch of texts is one array of UTF-8 bytes and one of text offsets. Words, word hashes and
hashes of word or byte windows are computed for all texts of a slice at once, so no Python
loop runs over words or characters. Memory stays bounded for any text length: a slice holds a
few megabytes of text unless a single text is longer, and 8-byte values per byte exist only for
one chunk of a slice at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000
CHUNK = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1) modulo 2 ** 64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        size = max(n, CHUNK + 1)
        values = np.full(size, base, np.uint64)
        values[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(values)
    return known[:n]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ np.uint64(seed * 0xA0761D6478BD642F % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def byte_class(pattern_excludes: str) -> np.ndarray:
    """Which byte values belong to a word: all but the named ASCII characters."""
    table = np.ones(256, bool)
    table[[ord(c) for c in pattern_excludes]] = False
    return table


#: Words separated by ASCII white space.
SPACED = byte_class(" \t\n\v\f\r")
#: Words of ASCII letters, digits and all non-ASCII characters.
LETTERS = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
#: Byte values with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_slices(texts: pa.Array, size: int = SLICE_BYTES, rows: int = 4096) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices (first row, bytes, offsets from 0) of about ``size`` bytes and at most ``rows`` texts;
    a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    at = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = min(max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1), row + rows)
        yield row, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word; a word never crosses from one text into the next."""
    inside = in_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray | None = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of data[start:end] for spans with ascending starts and ends. ``values`` are those
    of the bytes; None if ``data`` holds 64-bit hashes already."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        a = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, a + CHUNK, "right")))
        part = data[a : int(ends[j - 1])]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part if values is None else values[part]) * _power_table(_BASE, len(part)), out=sums[1:])
        s = starts[i:j] - a
        out[i:j] = (sums[ends[i:j] - a] - sums[s]) * _power_table(_INVERSE, len(part) + 1)[s]
        i = j
    return mix(out)


def window_hashes(symbols: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` consecutive symbols (64-bit hashes themselves)."""
    n = len(symbols) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(n, np.uint64)
    for a in range(0, n, CHUNK):
        part = symbols[a : a + CHUNK + length - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((mix(part, seed) if seed else part) * _power_table(_BASE, len(part)), out=sums[1:])
        m = len(part) - length + 1
        out[a : a + m] = (sums[length:] - sums[:m]) * _power_table(_INVERSE, m)
    return mix(out, seed)


def hash_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a slice, and the index of each text's first word (with the end)."""
    starts, ends = word_spans(data, offsets, in_word)
    hashes = hash_spans(data, starts, ends, BYTE_VALUES[LOWER] if lower else BYTE_VALUES)
    return hashes, np.searchsorted(starts, offsets)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For bounds [b0, b1, ...] of consecutive groups, the group of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def list_column(values: np.ndarray, counts: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """A list column from concatenated values and the length of each row's list."""
    at = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=at[1:])
    return pa.ListArray.from_arrays(pa.array(at), pa.array(values, kind))
