"""Conversations that start alike, as a trie of their turns.

Each distinct sequence of first turns is a node. Equal conversations enter once, with their number.
Sorted by their turns, they are cut into shards, so every shard covers a stretch of the trie, and a
very common first turn spans as many shards as it needs. A shard numbers its turns densely and packs
its nodes into a double array: node s has a child for turn c if CHECK[BASE[s] + c] = s. Walking all
conversations through it adds up what each node holds. Only the nodes on a shard's first and last
path can also lie in other shards; their sums are merged over all shards. What neighbours count twice
there, because the first conversation of one continues the last of the other, is taken off again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.sources.storage import stage

_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = "node binary, parent binary, parent_conv_id long, conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_EDGE = "first array<long>, last array<long>, bytes array<int>"
#: Ids that differ in their last bits only, this many, go into one text when the digest of a list of ids is taken.
_BLOCK_BITS = 10
#: Parts into which the children of one node are dealt when they look up their parent.
_DEALT = 16


@dataclass
class DoubleArray:
    """BASE and CHECK of a trie; node 0 is the root. CHECK is -1 where a cell is free."""

    base: np.ndarray
    check: np.ndarray

    @classmethod
    def pack(cls, turns: np.ndarray, offsets: np.ndarray, shared: np.ndarray) -> DoubleArray:
        """From sorted sequences of turn ids (``turns`` cut at ``offsets``); ``shared`` is the number of
        first turns that each has in common with the one before."""
        sizes = np.diff(offsets)
        new = np.arange(len(turns)) - np.repeat(offsets[:-1] + shared, sizes) >= 0
        trie = cls(np.zeros(1, np.int64), np.zeros(1, np.int64))
        #: From here on a sequence has its nodes for itself.
        alone = np.maximum(shared, np.append(shared[1:], 0)) + 1
        node, rows, depth = np.zeros(len(sizes), np.int64), np.flatnonzero(sizes), 0
        while len(rows):
            at = offsets[rows] + depth
            trie._add(node[rows][new[at]], turns[at][new[at]])
            node[rows] = trie.base[node[rows]] + turns[at]
            depth += 1
            rows = rows[(sizes[rows] > depth) & (alone[rows] > depth)]
        trie._chains(node, turns, offsets, np.minimum(alone, sizes))
        return trie

    def _grow(self, size: int) -> None:
        more = max(0, size - len(self.base))
        self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1))

    def _add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Children of several nodes; those of one node follow each other."""
        first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1])) if len(parents) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(first, len(parents)))
        for a, n in zip(first[sizes > 1], sizes[sizes > 1]):
            codes = turns[a : a + n]
            places = np.append(np.flatnonzero(self.check < 0)[:100], len(self.check)) - codes.min()
            self._grow(int(places[-1] + codes.max()) + 1)
            fits = (self.check[np.maximum(places[:, None] + codes, 0)] < 0).all(axis=1)
            self.base[parents[a]] = places[fits.argmax()]
            self.check[self.base[parents[a]] + codes] = parents[a]
        only = first[sizes == 1]
        self._grow(len(self.check) + max(0, len(only) - int((self.check < 0).sum())))
        cells = np.flatnonzero(self.check < 0)[: len(only)]
        self.base[parents[only]], self.check[cells] = cells - turns[only], parents[only]

    def _chains(self, node: np.ndarray, turns: np.ndarray, offsets: np.ndarray, start: np.ndarray) -> None:
        """The rest of each sequence from turn ``start`` on, as a chain of nodes below ``node``."""
        left = np.diff(offsets) - start
        rows = np.flatnonzero(left > 0)
        place = np.repeat((offsets[:-1] + start)[rows] - np.cumsum(left[rows]) + left[rows], left[rows]) + np.arange(left[rows].sum())
        free = np.flatnonzero(self.check < 0)[: len(place)]
        cells = np.append(free, len(self.check) + np.arange(len(place) - len(free)))
        self._grow(len(self.check) + len(place) - len(free))
        parents = np.append(0, cells[:-1])[: len(cells)]
        parents[np.cumsum(left[rows]) - left[rows]] = node[rows]
        self.base[parents], self.check[cells] = cells - turns[place], parents

    def walk(self, turns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The node reached by each turn of each sequence."""
        sizes, out = np.diff(offsets), np.zeros(len(turns), np.int64)
        node, rows, depth = np.zeros(len(sizes), np.int64), np.flatnonzero(sizes), 0
        while len(rows):
            at = offsets[rows] + depth
            following = self.base[node[rows]] + turns[at]
            if (self.check[following] != node[rows]).any():
                raise ValueError("a sequence is not in the trie")
            node[rows] = out[at] = following
            depth += 1
            rows = rows[sizes[rows] > depth]
        return out


def _common(turns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The number of first turns that each sequence has in common with the one before."""
    sizes = np.diff(offsets)
    before = np.append(0, sizes[:-1])
    place = np.arange(len(turns)) - np.repeat(offsets[:-1], sizes)
    other = np.repeat(np.append(0, offsets[:-2]), sizes) + place
    differs = (place >= np.repeat(before, sizes)) | (turns != turns[np.minimum(other, max(len(turns) - 1, 0))])
    out, full = sizes.copy(), np.flatnonzero(sizes)
    if len(full):
        out[full] = np.minimum.reduceat(np.where(differs, place, len(turns)), offsets[:-1][full])
    out = np.minimum(out, sizes)
    out[:1] = 0
    return out


def _path_keys(path: np.ndarray) -> list[bytes]:
    """A digest of each prefix of a path (two numbers per turn), the empty one first."""
    running, keys = md5(), [md5().digest()]
    for turn in path.reshape(-1, 2):
        running.update(turn.tobytes())
        keys.append(running.digest())
    return keys


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each shard of sorted sequences, and a row with its first and last path."""
    names = [part.split()[0] for part in f"{_NODE}, {_EDGE}".split(", ")]
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string(), *[pa.list_(pa.int64())] * 2, pa.list_(pa.int32())]
    for batch in batches:
        if not batch.num_rows:
            continue
        path, lengths, conv, n, ends = batch.columns
        pairs = path.flatten().to_numpy().reshape(-1, 2)
        offsets = np.append(0, np.cumsum(path.value_lengths().to_numpy())) // 2
        turns = np.unique(pairs.view([("a", np.int64), ("b", np.int64)]).ravel(), return_inverse=True)[1]
        shared, sizes, n = _common(turns, offsets), np.diff(offsets), n.to_numpy()
        trie = DoubleArray.pack(turns, offsets, shared)
        # Each sequence passes the root and a node for each of its turns.
        row = np.repeat(np.arange(len(sizes)), sizes + 1)
        depth = np.arange(len(row)) - np.repeat(offsets[:-1] + np.arange(len(sizes)), sizes + 1)
        node, size = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
        node[depth > 0], size[depth > 0] = trie.walk(turns, offsets), lengths.flatten().to_numpy()
        final = np.cumsum(sizes + 1) - 1
        total = np.cumsum(size)
        below = total[final][row] - total + size  # bytes from this turn to the end
        own = np.where(depth <= shared[row], (total[final] - total[final - sizes + shared])[row], below)
        leaf = np.append(shared[1:] < sizes[:-1], True)

        used, first, at = np.unique(node, return_index=True, return_inverse=True)
        add = lambda values: np.bincount(at, weights=values, minlength=len(used)).astype(np.int64)
        smallest = np.full(len(used), np.iinfo(np.int64).max)
        np.minimum.at(smallest, at, conv.to_numpy()[row])
        parent = np.searchsorted(used, trie.check[used])
        children = np.bincount(parent[used > 0], minlength=len(used))
        digests = np.full(len(used), None, object)
        digests[at[final]] = ends.to_pylist()
        keys = np.full(len(used), None, object)
        for edge in (0, len(sizes) - 1):
            keys[at[final[edge] - sizes[edge] : final[edge] + 1]] = _path_keys(pairs[offsets[edge] : offsets[edge + 1]])
        above = keys[parent]
        above[used == 0] = None
        nodes = [keys, above, smallest[parent], smallest, depth[first], add(n[row]), children, add(leaf[row]), add(n[row] * below - own), digests]
        columns = [pa.array(c, k) for c, k in zip(nodes, kinds)] + [pa.nulls(len(used), k) for k in kinds[10:]]
        yield pa.RecordBatch.from_arrays(columns, names)
        edge = [path[0].as_py(), path[-1].as_py(), lengths[0].as_py()]
        yield pa.RecordBatch.from_arrays([*(pa.nulls(1, k) for k in kinds[:10]), *(pa.array([v], k) for v, k in zip(edge, kinds[10:]))], names)


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads (first, last, bytes) of all shards in order; takes off what a shard's first sequence
    adds to nodes that the shard before has already."""
    before = None
    for batch in batches:
        for first, last, sizes in zip(*(c.to_pylist() for c in batch.columns)):
            if before is not None:
                a, b = (np.array(x, np.int64) for x in (before, first))
                n = min(len(a), len(b))
                same = int(np.append(a[:n] == b[:n], False).argmin()) // 2
                keys = _path_keys(b[: 2 * same])
                bytes_below = np.append(np.cumsum(sizes[:same][::-1])[::-1], 0)
                bytes_below = np.append(bytes_below[0], bytes_below[:-1])
                none = np.zeros(same + 1, np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys, pa.binary()), pa.array(none), pa.array(-(np.arange(same + 1) < same).astype(np.int64)),
                    pa.array(none - (2 * same == len(a))), pa.array(bytes_below.astype(np.int64))], ["node", *_SUMS])
            before = last


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads (h1, h2, block, ids) sorted; a SHA-256 of each sequence's ids over all its blocks."""
    held, running = None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array([x]) for x in held), pa.array([running.hexdigest()])], ["h1", "h2", "ends_sha256"])

    for batch in batches:
        for h1, h2, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if (h1, h2) == held:
                running.update(b",")
            else:
                if held:
                    yield result()
                held, running = (h1, h2), sha256()
            running.update(ids.encode())
    if held:
        yield result()


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the root (no turn) on.

    conv_id is the smallest conversation that starts so, parent_conv_id that of the sequence without its last
    turn (null for the root); n_convs counts these conversations, n_children the sequences that are one
    turn longer, n_leaves those at or below this one that nothing continues. saved_tokens sums, at and below,
    the UTF-8 bytes of each last text times the conversations that repeat it. ends_sha256 is the digest
    of the ids, ascending and joined by commas, of the conversations that end here.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``, null first; equal numbers
    by a hash of what was said. A null role or text is empty, rows without conv_id take no part.
    ``conversations`` (conv_id) may name further ones that have no turns. No conversation, no node.
    Other columns are ignored. One conversation's turns, at 24 bytes each, must fit in a task.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct(F.col("turn").cast("long").alias("turn"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
                                                F.octet_length(text).alias("bytes")).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null"), allowMissingColumns=True)
    whole = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        "conv_id", F.flatten(F.transform("said", lambda t: F.array(t["a"], t["b"]))).alias("path"), F.col("said.bytes").alias("bytes"))
    whole = stage(whole.select("*", F.xxhash64("path").alias("h1"), F.xxhash64(F.lit(1), "path").alias("h2")), spark, "conversations")

    blocks = whole.groupBy("h1", "h2", F.shiftright("conv_id", _BLOCK_BITS).alias("block")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ends = blocks.repartition("h1", "h2").sortWithinPartitions("h1", "h2", "block").mapInArrow(_ends, "h1 long, h2 long, ends_sha256 string")
    alike = whole.groupBy("h1", "h2").agg(F.first("path").alias("path"), F.first("bytes").alias("bytes"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n"))
    alike = stage(alike.join(ends, ["h1", "h2"]).select("path", "bytes", "conv_id", "n", "ends_sha256"), spark, "distinct_conversations")

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = stage(alike.repartitionByRange(parts, "path").sortWithinPartitions("path").mapInArrow(_shards, f"{_NODE}, {_EDGE}"), spark, "nodes")
    edges = found.where("first is not null").select("first", "last", "bytes")
    twice = edges.repartition(1).sortWithinPartitions("first").mapInArrow(_counted_twice, "node binary, " + ", ".join(f"{c} long" for c in _SUMS))
    nodes = found.where("first is null").drop("first", "last", "bytes")
    merged = nodes.where("node is not null").unionByName(twice, allowMissingColumns=True).groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *[F.sum(c).alias(c) for c in _SUMS], F.max("ends_sha256").alias("ends_sha256"))
    merged = stage(merged, spark, "shared_nodes")

    known = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"), F.explode(F.sequence(F.lit(0), F.lit(_DEALT - 1))).alias("part"))
    open_nodes = nodes.where("node is null and parent is not null").drop("parent_conv_id").unionByName(merged)
    looked_up = open_nodes.withColumn("part", F.pmod(F.hash("conv_id", "depth"), F.lit(_DEALT))).join(known, ["parent", "part"], "left").withColumnRenamed("found", "parent_conv_id")
    closed = nodes.where("node is null and parent is null")
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS]
    return closed.select(*columns, "ends_sha256").unionByName(looked_up.select(*columns, "ends_sha256")).withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
