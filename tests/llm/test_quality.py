"""Rule counts and quality verdicts. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from loanmart.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(re.findall("[A-Z]", text)), len(re.findall("[.,;:!?]", text)))


def test_rule_counts(spark, documents, rows):
    texts = {i: t for i, t, *_ in rows} | {5000: "a b\n\na b\na b \n\n", 5001: "\n#1 é|é\n\n#1 é|é", 5002: "Yes. " * 9, 5003: "\n"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = quality.judge_quality(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert {r.doc_id: tuple(r[c] for c in quality.COUNTS) for r in found} == {i: _counts(t) for i, t in texts.items()}
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) and r.kept == (not r.base_failed) for r in found)


def test_unusual_texts_go(spark, nothing):
    rnd = random.Random(2)
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 8))) for _ in range(500)]
    plain = lambda: " ".join(rnd.choices(words, k=rnd.randint(30, 200))) + "."
    texts = {i: plain().upper().replace(" ", " ##$$ ") if i % 30 == 0 else plain() for i in range(600)}
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()] + [(600, None, 1, "x")] * 2, "doc_id long, text string, quality int, anomaly string")
    # Every third text has a label; a few labels can't be used.
    labels = [(i, int(i % 30 != 0)) for i in range(0, 600, 3)] + [(None, 1), (3, None), (3, 7), (9999, 0)]
    found = quality.judge_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(found) == 602 and sum(r.doc_id == 600 and not r.kept for r in found) == 2
    assert all(not r.kept for r in found if r.doc_id % 30 == 0)
    assert np.mean([r.kept for r in found if r.doc_id % 30]) > 0.95
    assert quality.judge_quality(nothing, spark.createDataFrame(labels, "doc_id long, quality int")).isEmpty()


def test_lone_points_have_short_paths():
    rows = np.vstack([np.random.default_rng(1).normal(size=(500, 3)), [[9, 9, 9]]])
    scores = quality.IsolationForest.grow(rows, 100, 256, 1).anomaly(rows)
    assert scores.argmax() == 500 and scores[500] > 0.7 > np.quantile(scores[:500], 0.95)
