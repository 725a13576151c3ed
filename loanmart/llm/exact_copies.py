"""Exact copies, found with a cuckoo-filter index of live digests.

Every text is reduced to the SHA-256 digest of its normalised content. The digests are dealt out
by bucket, and each bucket keeps an index: a cuckoo filter over 16-bit fingerprints answers
"surely new" for most texts, and a hit is verified against the full digests stored in the
bucket. When a later copy takes over, the old entry is deleted and the new one inserted; when
the filter overflows, it is rebuilt at twice the size from the stored keys.

Copies are first combined within each batch of documents, so a text with millions of copies
sends one row per batch to its bucket, not one per copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.llm import arrays
from loanmart.sources.storage import stage


#: Stands for a missing id while copies are combined; any other id is larger.
NO_ID = -(2**63)


class CuckooFilter:
    """A set of keys (bytes with uniform content, such as digests) that may report a key it lacks,
    never the reverse. Each key has two possible places of ``SLOTS`` fingerprints."""

    SLOTS, KICKS = 4, 200

    def __init__(self, capacity: int = 64):
        self.size = 1 << max(1, (capacity * 5 // 4 // self.SLOTS).bit_length())
        self.places: list[list[int]] = [[] for _ in range(self.size)]

    def _at(self, key: bytes) -> tuple[int, int]:
        mark = int.from_bytes(key[-2:], "big") + 1
        return mark, int.from_bytes(key[-10:-2], "big") % self.size

    def _other(self, place: int, mark: int) -> int:
        return place ^ (mark * 0x5BD1E995 % self.size)

    def __contains__(self, key: bytes) -> bool:
        mark, place = self._at(key)
        return mark in self.places[place] or mark in self.places[self._other(place, mark)]

    def add(self, key: bytes) -> bool:
        """False if no room was found; the filter must then be rebuilt from its keys."""
        mark, place = self._at(key)
        for p in (place, self._other(place, mark)):
            if len(self.places[p]) < self.SLOTS:
                self.places[p].append(mark)
                return True
        for kick in range(self.KICKS):
            slots = self.places[place]
            slots[kick % self.SLOTS], mark = mark, slots[kick % self.SLOTS]
            place = self._other(place, mark)
            if len(self.places[place]) < self.SLOTS:
                self.places[place].append(mark)
                return True
        return False

    def remove(self, key: bytes) -> None:
        """Remove one entry of a key that was added."""
        mark, place = self._at(key)
        self.places[place if mark in self.places[place] else self._other(place, mark)].remove(mark)


class DigestIndex:
    """The live text of each digest: the id that stays and the number of copies."""

    def __init__(self) -> None:
        self.filter = CuckooFilter()
        self.stored: dict[bytes, tuple[int, int]] = {}

    def _insert(self, digest: bytes, entry: tuple[int, int]) -> None:
        self.stored[digest] = entry
        if not self.filter.add(digest):
            size = 2 * self.filter.size * CuckooFilter.SLOTS
            while True:
                self.filter = CuckooFilter(size)
                if all(self.filter.add(key) for key in self.stored):
                    break
                size *= 2

    def delete(self, digest: bytes) -> tuple[int, int]:
        self.filter.remove(digest)
        return self.stored.pop(digest)

    def offer(self, digest: bytes, doc_id: int, copies: int) -> None:
        """Add copies of a text whose largest id is ``doc_id``."""
        if digest in self.filter and digest in self.stored:
            kept, n = self.stored[digest]
            if doc_id > kept:
                self.delete(digest)
                self._insert(digest, (doc_id, n + copies))
            else:
                self.stored[digest] = (kept, n + copies)
        else:
            self._insert(digest, (doc_id, copies))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in arrays.text_slices(batch.column(1)):
            raw, at = data.tobytes().lower(), offsets.tolist()  # bytes.lower() changes A-Z only
            found = [hashlib.sha256(raw[a:b]).digest() for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(found)), pa.array(found, pa.binary())], ["doc_id", "digest"])


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each digest of a batch once, with its largest id and its number of copies."""
    for batch in batches:
        batch = pa.RecordBatch.from_arrays([batch.column(0).fill_null(NO_ID), batch.column(1)], ["doc_id", "digest"])
        found = pa.Table.from_batches([batch]).group_by("digest").aggregate([("doc_id", "max"), ("doc_id", "count")])
        for part in found.select(["digest", "doc_id_max", "doc_id_count"]).rename_columns(["digest", "keep_id", "copies"]).to_batches():
            yield part


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One index per bucket; the rows arrive with each bucket in one piece."""

    def result(index: DigestIndex) -> pa.RecordBatch:
        kept = index.stored
        return pa.RecordBatch.from_arrays([pa.array(list(kept), pa.binary()), pa.array([x[0] for x in kept.values()], pa.int64()),
                                           pa.array([x[1] for x in kept.values()], pa.int64())], ["digest", "keep_id", "group_size"])

    bucket, index = None, DigestIndex()
    for batch in batches:
        for b, digest, doc_id, copies in zip(*(column.to_pylist() for column in batch.columns)):
            if b != bucket:
                if index.stored:
                    yield result(index)
                bucket, index = b, DigestIndex()
            index.offer(digest, doc_id, copies)
    if index.stored:
        yield result(index)


def find_copies(documents: DataFrame) -> DataFrame:
    """doc_id, digest (binary), keep_id (largest id among equal texts) and group_size per document.

    Texts are equal when identical after lower-casing A-Z; a null text equals an empty one.
    A null ``doc_id`` counts as smaller than any other. Rows with one id are copies like any others.
    Extra columns are ignored.
    """
    spark = documents.sparkSession
    digests = stage(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_digests, "doc_id long, digest binary"), spark, "digests")
    bucket = F.conv(F.hex(F.substring("digest", 1, 2)), 16, 10).cast("int") % 4096
    groups = (digests.mapInArrow(_combine, "digest binary, keep_id long, copies long")
              .select(bucket.alias("bucket"), "digest", "keep_id", "copies")
              .repartition("bucket").sortWithinPartitions("bucket")
              .mapInArrow(_settle, "digest binary, keep_id long, group_size long"))
    return digests.join(groups, "digest").select("doc_id", "digest", F.nullif("keep_id", F.lit(NO_ID)).alias("keep_id"), "group_size")
