"""Documents for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(n: int = 120, seed: int = 5) -> list[tuple]:
    """Random texts with shared passages, near and exact copies, and odd rows."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["Élan", "x", "été,"]
    shared = [" ".join(rnd.choices(words, k=30)) for _ in range(3)]
    texts: list[str | None] = [None, "", "   \n", "one", "a b c", "A B C", "ha " * 60, "ha " * 40, "0" * 350, "0" * 250, "word " * 3000]
    while len(texts) < n:
        kind = rnd.random()
        if kind < 0.5 or len(texts) < 30:
            text = " ".join(rnd.choices(words, k=rnd.randint(5, 90)))
        elif kind < 0.65:
            text = f"{' '.join(rnd.choices(words, k=9))} {rnd.choice(shared)}\n{' '.join(rnd.choices(words, k=9))}"
        else:
            parts = (rnd.choice(texts[12:]) or "x").split(" ")
            if kind < 0.9:
                parts[rnd.randrange(len(parts))] = "edited"
            text = " ".join(parts)
        texts.append(text)
    ids = rnd.sample(range(1000), n)
    return [(i, t, "en", rnd.choice(["b", "a", "", None]), None) for i, t in zip(ids, texts)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return corpus()


@pytest.fixture(scope="session")
def documents(spark, rows):
    """With extra columns whose names clash with those the operators use."""
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return frame.selectExpr("*", "'x' as digest", "1 as size", "2 as n", "3 as component_id", "4 as toxic", "5 as start")


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
