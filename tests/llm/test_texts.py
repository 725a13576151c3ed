"""Token counts, licences, toxicity, benchmark passages, URL rules and mixing on small inputs."""

from __future__ import annotations

import os
import random
import textwrap
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loanmart.llm import contamination, licences, mixing, stages, token_counts, toxicity, url_rules
from loanmart.sources import storage
from tests.llm.conftest import SCHEMA


@pytest.fixture(scope="module")
def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_token_counts_equal_the_tokenizer(spark, vocabulary):
    from tokenizers import Tokenizer

    rnd = random.Random(2)
    parts = ["a", "'s", "'re", "'", "S", " ", "  ", "\n", "\t", "12", "²", "é", "漢", "!?", "<|endoftext|>", "<|endo", "🙂", "\x00", "'ll", "　"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 60))) for _ in range(800)] + ["x'" * 5000, None, ""]
    expected = [len(e) for e in Tokenizer.from_str(vocabulary).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    found = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary)
    assert [(r.n_tokens, r.n_bytes) for r in found.orderBy("doc_id").collect()] == [(n, len((t or "").encode())) for n, t in zip(expected, texts)]


def test_licences(spark):
    grant, notice = licences.SENTENCES["mit-grant"][0], licences.SENTENCES["mit-notice"][0]
    texts = ["Some text.\nreleased under the  MIT license\nMore.", f"{grant}\n\n{notice}", f"{notice}\n{grant}", "Licensed under CC BY-NC 4.0. Released under the MIT License.", "", None, "mit"]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licences for r in found] == [["MIT"], ["MIT"], [], ["CC-BY-NC-4.0", "MIT"], [], [], []]
    assert found[0].licence_sentences[0].position == 1


def test_licence_sentences_wrapped_over_lines(spark):
    wrapped = lambda names, width, start: "\n".join(
        "\n".join(start + line for line in textwrap.wrap(licences.SENTENCES[n][0], width)) + f"\n{start}" for n in names)
    mit, gpl = ("mit-grant", "mit-notice"), ("gpl-program", "gpl-hope")
    texts = [wrapped(mit, 70, ""), wrapped(gpl, 76, " * "), wrapped(mit, 20, "# ").replace("\n", "\r\n"), " ".join(licences.SENTENCES[n][0] for n in gpl),
             "Licensed under\n\nthe MIT License.", "This work is\nlicensed under CC BY 4.0.", "Released" + " -" * 2000 + " under the MIT License."]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licences for r in found] == [["MIT"], ["GPL-3.0-or-later"], ["MIT"], ["GPL-3.0-or-later"], [], ["CC-BY-4.0"], ["MIT"]]
    assert [tuple(s) for s in found[5].licence_sentences] == [(0, "cc-by-4")]


def test_toxicity_on_held_out_texts(spark, nothing):
    rnd = random.Random(3)
    plain, bad = [f"word{i}" for i in range(200)], ["nastyone", "nastytwo", "horrid"]
    docs = [(i, " ".join(rnd.choices(plain, k=40) + (rnd.sample(bad, 2) if i % 4 == 0 else [])), None, None, None) for i in range(600)]
    docs += [(1000, None, None, None, None), (1001, "", None, None, None), (1002, "Nastythree!", None, None, None)]
    frame = spark.createDataFrame(docs, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(5, None), (9999, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(frame, labels).collect()}
    assert len(found) == len(docs) and all(0 <= r.toxicity <= 1 for r in found.values())
    assert all((found[i].toxicity >= 0.5) == (i % 4 == 0) for i in range(300, 600))
    assert found[1000].toxicity == found[1001].toxicity < 0.5 and found[300].neighbours
    assert toxicity.score_toxicity(nothing, labels).isEmpty()
    assert {r.toxicity for r in toxicity.score_toxicity(frame, labels.limit(0)).collect()} == {0.0}


def test_nearest_examples_are_exact():
    import numpy as np

    rnd = np.random.default_rng(4)
    vectors = rnd.random((700, 30), np.float32) * (rnd.random((700, 30)) < 0.2)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    index = toxicity.BlockIndex(np.arange(700), np.zeros(700, np.int64), vectors)
    _, cosines = index.nearest(vectors[:50], 10)
    assert np.allclose(cosines, -np.sort(-(vectors[:50] @ vectors.T), axis=1)[:, :10], atol=1e-4)


@pytest.mark.parametrize("block_bytes", [64_000_000, 400])
def test_benchmark_passages(spark, documents, rows, nothing, block_bytes):
    long = [t for _, t, *_ in rows if t and len(t.split()) > 25][:6]
    items = [(i, " ".join(t.split()[3:20])) for i, t in enumerate(long)] + [(7, "ONE"), (8, None), (9, ""), (None, long[0]), (7, "one"), (10, "a-b C")]
    windows: dict[tuple, set] = {}
    split = lambda t: "".join(c if c.isalnum() and c.isascii() or ord(c) > 127 else " " for c in (t or "").lower()).split(" ")
    words = lambda t: [w for w in split(t) if w]
    for i, t in items:
        w = words(t)
        for k in range(max(len(w) - 9, min(len(w), 1)) if i is not None else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(i)
    found = contamination.find_passages(documents, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes).collect()
    expected = {}
    for doc_id, text, *_ in rows:
        w, hit, ids = words(text), set(), set()
        for window, holders in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    ids |= holders
        expected[doc_id] = (len(w), len(hit), ids)
    assert {r.doc_id: (r.n_words, r.n_hit, set(r.item_ids)) for r in found} == expected
    assert contamination.find_passages(nothing, spark.createDataFrame(items, "item_id long, text string")).isEmpty()


def test_url_rules_spread_over_redirects(spark):
    link, refresh = '<link rel="canonical" href="https://a.net/es/1">', '<meta http-equiv="refresh" content="0; url=http://b.org/x">'
    pages = [(1, "https://A.net/es/1?x#y", None), (2, "http://copy.org/1", link), (3, "http://c.org/", refresh), (4, "http://www.b.org/x.html", link), (5, "https://www.example.com/en/2", ""),
             (6, "https://x.example.com/en/2", ""), (7, None, None), (8, "no address", None), (9, "http://free.org/1", None), (9, "http://free.org/1", None)]
    found = url_rules.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block"] * 4 + ["allow", "block", "allow", "allow", "allow", "allow"]
    assert [(r.host, r.path, r.rule) for r in found[:1]] == [("a.net", "/es/1", "net/es/")] and (found[6].host, found[7].path) == ("", "")


def test_url_rules_follow_relative_links(spark):
    link = lambda to: f'<link rel="canonical" href="{to}">'
    pages = [(1, "http://a.net/es/1", None), (2, "http://a.net/old/x", link("/es/1?y")), (3, "http://a.net/old/y/z", link("../.././es/1")), (4, "http://c.org", link("//a.net/es/1")),
             (5, "http://a.net/z", '<meta http-equiv="refresh" content="0; url=es/1">'), (6, "http://a.net/es2", link("mailto:es/1")), (7, None, link("/es/1")), (8, "http://a.net/q", link("#es/1"))]
    found = url_rules.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block"] * 5 + ["allow"] * 3


def test_mixing(documents, rows, nothing):
    found = mixing.mix_sources(documents, block_words=4).collect()
    source = {i: s for i, _, _, s, _ in rows}
    sizes: dict = {}
    for i, text, *_ in rows:
        sizes[source[i]] = sizes.get(source[i], 0) + len((text or "").encode().split())
    weights = dict(zip([*sorted(s for s in sizes if s is not None), None], (5, 2, 1, 5)))
    targets, free, left = {}, dict(weights), sum(sizes.values())
    while over := [s for s in free if left * free[s] / sum(free.values()) > 3 * sizes[s]]:
        targets |= {s: 3 * sizes[s] for s in over}
        left -= sum(targets[s] for s in over)
        free = {s: w for s, w in free.items() if s not in over}
    targets |= {s: left * w / sum(free.values()) for s, w in free.items()}
    taken: dict = {}
    for r in found:
        assert abs(r.target - targets[source[r.doc_id]]) < 1e-6 and 0 <= r.taken <= 3 * r["size"] and r.source_size == sizes[source[r.doc_id]]
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
    assert all(abs(taken[s] - targets[s]) <= 8 for s in sizes)
    assert sorted(found) == sorted(mixing.mix_sources(documents.repartition(3, F.col("text")), block_words=4).collect())
    assert mixing.mix_sources(nothing).isEmpty()


def test_mix_stores_no_copy_of_the_texts(spark, tmp_path):
    """Made-up texts of random digits, which hardly compress."""
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *[F.sha2(F.concat("id", F.lit(f"-{i}")), 256) for i in range(20)]).alias("text"), F.lit("a").alias("source"))
    docs.write.parquet(f"{tmp_path}/documents")
    size = lambda folder: sum(f.stat().st_size for f in Path(folder).rglob("*.parquet"))
    shared = storage.shared_root(spark).removeprefix("file:")
    before = size(shared)
    mixed = stages.with_mix(spark, spark.read.parquet(f"{tmp_path}/documents"))
    assert size(shared) - before < size(f"{tmp_path}/documents") / 4
    assert mixed.select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).isEmpty() and mixed.count() == 2000


def test_pipeline_stages(spark, documents, nothing, tmp_path):
    import corpus_pipeline

    documents.select("doc_id", F.lit(0).alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "w1 w2 w3")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for docs in (documents.select("doc_id", "text", "lang", "source", "n_chars"), nothing):
        kept = docs
        for _, step in corpus_pipeline.STAGES:
            result = step(spark, kept, str(tmp_path))
            assert result.columns[:5] == docs.columns
            assert result.select("doc_id").exceptAll(kept.select("doc_id")).isEmpty()
            kept = spark.createDataFrame(result.collect(), result.schema)


def test_pipeline_with_repeated_rows_and_missing_ids(spark, tmp_path):
    import corpus_pipeline

    text = lambda start: " ".join(f"w{i}" for i in range(start, start + 40))
    rows = [(1, text(0))] * 3 + [(None, text(100))] * 2 + [(None, text(200)), (None, text(300)), (5, text(400)), (5, text(500)), (7, text(200) + " more"), (9, text(300))]
    docs = spark.createDataFrame([(i, t, "en", "a", None) for i, t in rows], SCHEMA).repartition(3)
    spark.createDataFrame([(1, text(500))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for _, step in corpus_pipeline.STAGES[1:]:
        kept = step(spark, kept, str(tmp_path))
    found = kept.collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted(
        [(1, text(0)), (None, text(100)), (7, text(200) + " more"), (9, text(300)), (5, text(400))], key=str)
    assert sum(r["size"] for r in found) == found[0].source_size


def test_pipeline_with_clashing_columns(spark, tmp_path):
    import corpus_pipeline

    docs = spark.createDataFrame([(i, f"{i} " * 30, "a", -1.0, "s", 7, 8, 9) for i in range(5)],
                                 "doc_id long, text string, source string, toxicity double, size string, row_id int, row int, rest int")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "w1 w2 w3")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for _, step in corpus_pipeline.STAGES:
        kept = step(spark, kept, str(tmp_path))
    # The mix's own size replaces the column of that name; all others stay as they were.
    assert kept.columns == ["doc_id", "text", "source", "toxicity", "row_id", "row", "rest", "size", "source_size", "target", "taken"]
    assert {(r.toxicity, r.row_id, r.row, r.rest, r["size"]) for r in kept.collect()} == {(-1.0, 7, 8, 9, 30)} and kept.count() == 5


def test_toxicity_does_not_depend_on_ids(spark):
    """Forty equal examples, half of them toxic, share the votes however they are numbered."""
    texts = ["Nasty one"] * 40 + [f"Nasty and horrid {i}" for i in range(60)] + [f"word{i} plain" for i in range(200)] + ["nasty one"] * 3
    toxic = [i % 2 for i in range(40)] + [1] * 60 + [0] * 200

    def scores(ids: list[int]) -> list[float]:
        # Different spacing keeps equal examples apart; their terms are the same.
        docs = spark.createDataFrame([(i, t + " " * k) for k, (i, t) in enumerate(zip(ids, texts))], "doc_id long, text string")
        found = toxicity.score_toxicity(docs, spark.createDataFrame(list(zip(ids, toxic)), "doc_id long, toxic int"), min_z=3.0)
        by_id = {r.doc_id: r.toxicity for r in found.collect()}
        return [round(by_id[i], 6) for i in ids]

    halves = [i for i in range(40) if i % 2] + [i for i in range(40) if i % 2 == 0]
    other = [halves.index(i) for i in range(40)] + list(range(40, len(texts)))
    first = scores(list(range(len(texts))))
    assert first == scores(other) == scores(list(range(len(texts)))[::-1]) and 0.3 < first[-1] < 0.7


def test_benchmark_blocks_and_repeated_ids(spark):
    text = lambda a: " ".join(f"w{i}" for i in range(a, a + 25))
    docs = spark.createDataFrame([(1, text(0)), (1, text(100)), (None, text(100)), (None, text(200)), (2, f"{text(0)} {text(100)}"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, text(0)), (8, text(100)), (9, text(5))], "item_id long, text string")
    found = lambda size: sorted(((r.doc_id, r.n_words, r.n_hit, tuple(sorted(r.item_ids))) for r in contamination.find_passages(docs, items, block_bytes=size).collect()), key=str)
    assert found(30) == found(64_000_000) and len(found(30)) == 6
