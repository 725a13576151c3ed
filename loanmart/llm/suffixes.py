"""Repeated byte strings: text that already occurs earlier in the corpus, to the byte.

Two equal strings of ``length`` bytes start a common prefix of two suffixes of the corpus. Instead
of all suffixes, only those at anchors are sorted (by an external sort of Spark, which spills to
disk), next to the hash of their context; what holds for an anchor is then induced for all
strings around it, and only strings at the edge of a repeat are compared one by one (see
``windows``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.llm import arrays
from loanmart.llm.windows import Windows, covered, find_repeats


def _bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return arrays.BYTE_VALUES[data], offsets


def _remove(with_text: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, lengths in zip(batch.column(1), batch.column(2), batch.column(3)):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                kept, spans = data, 0
                if starts.is_valid:
                    gone = covered(len(data), starts.values.to_numpy(), lengths.values.to_numpy())
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                    spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                rows.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept if with_text else b""))
            total, removed, spans, digest, kept = (list(x) for x in zip(*rows)) if rows else ([], [], [], [], [])
            columns = [batch.column(0), *(pa.array(x, pa.int64()) for x in (total, removed, spans)), pa.array(digest, pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, *([pa.array(kept, pa.binary())] if with_text else [])],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", *(["kept"] if with_text else [])])

    return remove


def remove_repeats(documents: DataFrame, length: int = 100, with_text: bool = True) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the remaining bytes) per document.

    A byte of a UTF-8 text goes when ``length`` bytes around it also start earlier: in a document with
    a smaller doc_id, or earlier in the same one. Strings are judged on the input, not on what is
    left; they never cross documents and may cut a character in two, so ``kept`` is binary. A null
    text is empty. Rows with one doc_id count as one document, in which equal places are neither earlier
    nor later: repeated rows fare alike. Rows without an id keep all bytes.
    ``with_text=False`` leaves out ``kept``.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    found = find_repeats(documents, Windows(length, min(50, length), _bytes, within=True))
    kinds = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept binary" if with_text else "")
    return found.mapInArrow(_remove(with_text), kinds)
