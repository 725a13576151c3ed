"""The trie of conversations against one made of Python dictionaries. All turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from loanmart.llm import conversation_trie


def expected(conversations: dict) -> list:
    """``conversations``: id -> list of (role, text)."""
    members, below = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    sums, out = {}, []
    for start in sorted(members, key=len, reverse=True):
        saved = (len(members[start]) - 1) * len(start[-1][1].encode()) if start else 0
        sums[start] = sum(sums[b][0] for b in below[start]) or 1, saved + sum(sums[b][1] for b in below[start])
        if start:
            below[start[:-1]].append(start)
        ends = ",".join(str(c) for c in sorted(members[start]) if len(conversations[c]) == len(start))
        out.append((min(members[start]), len(start), min(members[start[:-1]]) if start else None, len(members[start]), len(below[start]), *sums[start],
                    sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard", ["3", "10000"])
def test_prefix_nodes(spark, shard):
    """Small shards end within common beginnings, or between a conversation and its continuation."""
    rnd = random.Random(4)
    turn = lambda: (rnd.choice(["user", "bot", ""]), rnd.choice(["x", "yé", ""]))
    conversations = {i: [turn() for _ in range(rnd.choice([0, 1, 2, 3, 4, 5, 30]))] for i in range(-40, 200)}
    conversations |= {i: [("user", "hello"), ("bot", "hello")] for i in range(5000, 8000, 2)}  # copies over several blocks of ids
    conversations[9000] = [turn() for _ in range(2000)]
    rows = [(i, k or None, role or None, text or None, "x", 1) for i, turns in conversations.items() for k, (role, text) in enumerate(turns)] + [(None, 0, "user", "x", "x", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string, depth int").repartition(4)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", shard)
    try:
        found = conversation_trie.prefix_nodes(turns, spark.createDataFrame([(i,) for i in conversations], "conv_id long")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, found), key=str) == expected(conversations)
    assert conversation_trie.prefix_nodes(turns.where("false")).isEmpty()


def test_repeated_turns_stay(spark):
    turns = spark.createDataFrame([(1, 0, "user", "x")] * 3 + [(2, 0, "user", "x")] * 2, "conv_id long, turn int, role string, text string")
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in conversation_trie.prefix_nodes(turns).collect()) == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (1, 3, 1)]


def test_double_array_packs_tightly():
    rnd = random.Random(8)
    sequences = sorted({tuple(rnd.randrange(50) for _ in range(rnd.randint(1, 6))) for _ in range(2000)})
    turns, offsets = np.array([t for s in sequences for t in s]), np.append(0, np.cumsum([len(s) for s in sequences]))
    trie = conversation_trie.DoubleArray.pack(turns, offsets, conversation_trie._common(turns, offsets))
    nodes = trie.walk(turns, offsets)
    prefixes = {s[: i + 1]: n for s, a in zip(sequences, offsets) for i, n in enumerate(nodes[a : a + len(s)].tolist())}
    assert len(set(prefixes.values())) == len(prefixes) and len(trie.check) < 2 * len(prefixes)
    with pytest.raises(ValueError):
        trie.walk(np.array([sequences[0][0], 49, 49, 49, 49, 49, 49]), np.array([0, 7]))
