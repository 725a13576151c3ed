"""Phrases against counting every one of them. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from loanmart.llm import phrases


def _expected(rows: list, least: int, top: int) -> list:
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in often.items():
            for q in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                inside[q] = max(inside[q], a)
        found = []
        for p, a in often.items():
            if 100 * inside[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_phrases(spark, nothing):
    rnd = random.Random(6)
    # "es", "de" and "en" are words as well as languages.
    words = ["es", "de", "en", "Élan", "x", "ÀB", "New", "new", "york", "0"] + [f"w{i}" for i in range(30)]
    fixed = ["New  York\tcity hall", "es de en", "x x x x x x", "w1 w2 w3"]
    text = lambda: "".join(rnd.choice(fixed if rnd.random() < 0.3 else words) + rnd.choice([" ", " ", "\t ", ", ", "\n", ". "]) for _ in range(rnd.randint(0, 60)))
    rows = [(rnd.choice(["es", "de", "en", None]), text()) for _ in range(300)] + [("en", None), ("fr", ""), ("en", "york " * 3000), ("de", "a b"), ("de", "a b")]
    docs = spark.createDataFrame([(*r, 1, 2, "a") for r in rows], "lang string, text string, n int, rank int, phrase string").repartition(3)
    assert sorted(map(tuple, phrases.find_phrases(docs, at_least=6, top=40).collect())) == _expected(rows, 6, 40)
    assert phrases.find_phrases(nothing).isEmpty()


def test_a_small_trie_bursts_and_spills():
    rnd, total, seen = np.random.default_rng(3), Counter(), Counter()
    trie = phrases.PhraseTrie(most=300, burst=40)
    runs = []
    for _ in range(40):
        ids = rnd.integers(0, (5, 90), (50, 2)).astype(np.uint64)
        names = [f"{a} {b}" for a, b in ids]
        total.update(names)
        runs += trie.add(pa.table({"lang": np.zeros(50, np.int64), "phrase": names, "n": np.ones(50, np.int64)}), ids[:, 0], ids[:, 1])
    assert trie.deep.any()
    for run in [*runs, *trie.rest()]:
        assert run["phrase"].to_pylist() == sorted(run["phrase"].to_pylist())
        seen.update(dict(zip(run["phrase"].to_pylist(), run["n"].to_pylist())))
    assert seen == total and trie.size == 0
