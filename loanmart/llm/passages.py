"""Repeated passages: runs of words that already occur in an earlier document.

A count-min sketch, merged from the sketches of all partitions, overestimates how often each word
window occurs; a second pass compares exactly the windows estimated to repeat, so none is lost
(see ``windows``). Every word covered by a repeated window is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.llm import arrays
from loanmart.llm.windows import Windows, covered, find_repeats


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return arrays.hash_words(data, offsets, arrays.SPACED, lower=False)


def _remove(with_text: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, lengths in zip(batch.column(1), batch.column(2), batch.column(3)):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                kept = words
                if starts.is_valid:
                    kept = list(compress(words, ~covered(len(words), starts.values.to_numpy(), lengths.values.to_numpy())))
                joined = b" ".join(kept)
                rows.append((len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest(), joined if with_text else b""))
            total, removed, digest, kept = (list(x) for x in zip(*rows)) if rows else ([], [], [], [])
            columns = [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(digest, pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, *([pa.array(kept, pa.binary()).cast(pa.string())] if with_text else [])],
                                             ["doc_id", "n_words", "n_removed", "kept_sha256", *(["kept"] if with_text else [])])

    return remove


def remove_passages(documents: DataFrame, window: int = 13, with_text: bool = True) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 and kept (the words that stay, joined by one space).

    A word goes when a run of ``window`` words around it also starts in a document with a smaller
    doc_id. Windows are judged on the input, not on what is left. Words are runs without ASCII white
    space, compared as they are. A null text has no words. Rows with one doc_id count as
    one document, so repeated rows fare alike. Rows without an id keep all words. ``with_text=False`` leaves out ``kept``.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    found = find_repeats(documents, Windows(window, min(5, window), _words, within=False))
    kinds = "doc_id long, n_words long, n_removed long, kept_sha256 string" + (", kept string" if with_text else "")
    return found.mapInArrow(_remove(with_text), kinds)
