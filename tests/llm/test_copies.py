"""Exact copies, near copies and repeated text against brute force."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from loanmart.llm import exact_copies, near_copies, passages, suffixes, windows
from loanmart.operators import components


def test_exact_copies(documents, rows, nothing):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    expected = {i: (max(g), len(g), sha256(t).digest()) for t, g in groups.items() for i in g}
    found = exact_copies.find_copies(documents).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, bytes(r.digest)) for r in found} == expected and len(found) == len(rows)
    assert exact_copies.find_copies(nothing).isEmpty()


def test_exact_copies_without_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "A"), (3, "a"), (3, "a"), (None, "b")], "doc_id long, text string")
    found = [(r.doc_id, r.keep_id, r.group_size) for r in exact_copies.find_copies(docs).collect()]
    assert sorted(found, key=str) == sorted([(None, 3, 4)] * 2 + [(3, 3, 4)] * 2 + [(None, None, 1)], key=str)


def test_cuckoo_filter_loses_nothing():
    rnd = random.Random(1)
    keys = [rnd.randbytes(32) for _ in range(5000)]
    index = exact_copies.DigestIndex()
    for i, key in enumerate(keys):
        index.offer(key, i, 1)
    assert all(key in index.filter for key in keys)
    for key in keys[::2]:
        index.delete(key)
    assert all(key in index.filter for key in keys[1::2])
    assert sum(key in index.filter for key in keys[::2]) < 50


def _shingles(text: str | None) -> frozenset:
    w = (text or "").encode().lower().split()
    return frozenset(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1))))


def _near_groups(texts: dict) -> dict:
    """Set size and smallest id reachable over links, by comparing all pairs."""
    sets = {i: _shingles(t) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    parent, before = {i: i for i in sets}, None
    while parent != before:
        before = dict(parent)
        for a, b in links:
            parent[a] = parent[b] = min(parent[a], parent[b])
    return {i: (len(s), parent[i]) for i, s in sets.items()}


def _found(documents) -> dict:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.group_near_copies(documents).collect()}


def test_near_copies(documents, rows, nothing):
    assert _found(documents) == _near_groups({i: t for i, t, *_ in rows})
    assert near_copies.group_near_copies(nothing).isEmpty()


def test_near_copies_around_the_threshold(spark, monkeypatch):
    """Groups of copies with few to many edits, so that many pairs lie just below the threshold."""
    monkeypatch.setattr(near_copies, "FEW_PAIRS", 0)
    rnd = random.Random(3)
    texts = {}
    for _ in range(3):
        words = [f"w{rnd.randrange(5000)}" for _ in range(rnd.choice([60, 120]))]
        for _ in range(70):
            copy = list(words)
            for at in rnd.sample(range(len(words)), rnd.randint(1, len(words) // 20)):
                copy[at] = f"e{rnd.randrange(4)}"
            texts[len(texts)] = " ".join(copy[rnd.randrange(8):])
    expected = _near_groups(texts)
    assert 6 < len({c for _, c in expected.values()}) < len(texts)
    assert _found(spark.createDataFrame(list(texts.items()), "doc_id long, text string")) == expected


def test_two_groups_just_below_the_threshold(spark):
    """Copies of two similar texts: nearly all pairs across the groups miss the threshold, and few are compared."""
    rnd = random.Random(12)
    words = [f"w{i}" for i in range(200)]
    other = words[:173] + [f"v{i}" for i in range(27)]
    texts = {}
    for i in range(160):
        copy = list(words if i % 4 else other)
        for at in rnd.sample(range(200), rnd.randint(0, 3)):
            copy[at] = f"e{rnd.randrange(10 ** 6)}"
        texts[i] = " ".join(copy)
    sets = {i: _shingles(t) for i, t in texts.items()}
    start = {i: int(i % 4 > 0) for i in texts}  # each group hangs together already
    rows = spark.createDataFrame([(i, start[i], len(s), (1,)) for i, s in sets.items()], "id long, component long, size int, hub struct<id: long>")
    pairs = near_copies._pairs_by_difference(rows, spark.createDataFrame(list(texts.items()), "id long, text string"), 0.75).collect()
    similar = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    linked = any(100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) for a in sets for b in sets if start[a] < start[b])
    assert linked == bool(similar) and len(pairs) < 40 * 120 / 8


def test_components_of_chain_and_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 200)] + [(7, 7), (5, 4), (None, 3)]
    found = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found if r.node != r.component} == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 200)}


def _repeated(texts: dict, length: int, within: bool) -> dict:
    """Which symbols a window covers that starts earlier."""
    first, out = {}, {}
    for doc_id in sorted(texts):
        symbols = texts[doc_id]
        gone = [False] * len(symbols)
        for i in range(len(symbols) - length + 1):
            seen = first.setdefault(tuple(symbols[i : i + length]), (doc_id, i))
            if seen[0] < doc_id or (within and seen != (doc_id, i)):
                gone[i : i + length] = [True] * length
        out[doc_id] = gone
    return out


def test_repeated_passages(documents, rows, nothing):
    texts = {i: (t or "").encode().split() for i, t, *_ in rows}
    gone = _repeated(texts, 13, within=False)
    expected = {i: (len(w), sum(gone[i]), b" ".join(x for x, g in zip(w, gone[i]) if not g).decode()) for i, w in texts.items()}
    found = passages.remove_passages(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected
    assert all(sha256(r.kept.encode()).hexdigest() == r.kept_sha256 for r in found)
    assert passages.remove_passages(nothing).isEmpty()


def test_repeated_bytes(documents, rows, nothing):
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    gone = _repeated(texts, 100, within=True)
    found = suffixes.remove_repeats(documents).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in found} == {
        i: (sum(gone[i]), bytes(x for x, g in zip(t, gone[i]) if not g)) for i, t in texts.items()}
    assert all(r.n_spans == sum(g and not p for p, g in zip([False, *gone[r.doc_id]], gone[r.doc_id])) for r in found)
    assert suffixes.remove_repeats(nothing).isEmpty()


def test_frequent_anchors_and_a_full_sketch_change_nothing(documents, rows):
    compared = windows.Windows(13, 5, passages._words, within=False)
    plain = documents.select("doc_id", "text")
    usual = {r.doc_id: r for r in windows.find_repeats(plain, compared).collect()}
    small = {r.doc_id: r for r in windows.find_repeats(plain, compared, ranges=1, frequent=2).collect()}
    cover = lambda r: {x for s, n in zip(r.starts or [], r.lengths or []) for x in range(s, s + n)}
    assert {i: cover(r) for i, r in usual.items()} == {i: cover(r) for i, r in small.items()}


def test_repeated_text_in_rows_with_one_id(spark):
    text = lambda start, n: " ".join(f"word{i}" for i in range(start, start + n))
    once, long, short = text(0, 60), f"{text(100, 60)} {text(0, 40)}", f"x {text(100, 30)}"
    rows = [(1, once), (1, once), (2, long), (2, short), (2, long), (3, text(100, 30)), (None, once), (None, once)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    words = sorted(((r.doc_id, r.n_words, r.n_removed) for r in passages.remove_passages(docs).collect()), key=str)
    assert words == sorted([(1, 60, 0)] * 2 + [(2, 100, 40)] * 2 + [(2, 31, 0), (3, 30, 30)] + [(None, 60, 0)] * 2, key=str)
    # The short text has its passage two bytes later than the long one, so there it is a repeat.
    removed = sorted(((r.doc_id, r.n_bytes, r.n_removed) for r in suffixes.remove_repeats(docs).collect()), key=str)
    size = lambda t: len(t.encode())
    assert removed == sorted([(1, size(once), 0)] * 2 + [(2, size(long), size(text(0, 40)))] * 2
                             + [(2, size(short), size(short) - 2), (3, size(text(100, 30)), size(text(100, 30)))] + [(None, size(once), 0)] * 2, key=str)
