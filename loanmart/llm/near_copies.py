"""Near copies of documents, by HyperMinHash sketches and exact verification.

A document is the set of its distinct word shingles. Its sketch keeps, for each of 72 hash
functions, the smallest hash as leading-zero count and ten mantissa bits. Three registers make a
band, and documents that share a band are candidates: a pair with similarity 0.75 is missed with a
probability of two in a million. Candidates pass an estimate of their similarity, corrected for
chance collisions of registers, and are then confirmed on their full shingle sets.

Documents with equal sets are one class and enter as one. Within a band, documents are compared
with one hub each, not in all pairs: links join documents into components, and only bands that
still hold several components are looked at again. When few pairs are left, all of them are
compared. Else texts that have too little in common with all others leave, more central hubs and
one chosen at random in each band are tried, and of what is left only pairs whose differences from
their hub allow a link are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanmart.llm import arrays
from loanmart.operators.components import components
from loanmart.sources.storage import stage

SHINGLE = 5
BANDS, PER_BAND = 24, 3
_HASH_BITS = np.uint64(52)
_FACTORS = arrays.mix(np.arange(1, BANDS * PER_BAND + 1, dtype=np.uint64), 3) | np.uint64(1)
#: Bands are compared pair by pair once they hold at most this many pairs with a hub per row.
FEW_PAIRS = 4
#: Chance that registers of unrelated sets agree: equal leading zeros (1/3) and mantissa (2 ** -10).
COLLISION = 1 / 3 / 1024


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The distinct shingles of up to 4096 texts: text index in the top 12 bits, hash below, sorted.

    A text of fewer words than a shingle has its whole word sequence as its only one.
    """
    words, bounds = arrays.hash_words(data, offsets, arrays.SPACED, lower=True)
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(words))
    keys = []
    for length in range(1, SHINGLE + 1):
        hashes = arrays.window_hashes(words, length, seed=length)
        own = text[: len(hashes)]
        fits = at[: len(hashes)] + length <= bounds[own + 1]
        fits &= sizes[own] >= length if length == SHINGLE else sizes[own] == length
        keys.append((own[fits].astype(np.uint64) << _HASH_BITS) | (hashes[fits] >> (np.uint64(64) - _HASH_BITS)))
    return np.unique(np.concatenate(keys))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in arrays.text_slices(batch.column(1)):
            keys = shingle_sets(data, offsets)
            n = len(offsets) - 1
            sizes = np.bincount((keys >> _HASH_BITS).astype(np.int64), minlength=n)
            full = np.flatnonzero(sizes)
            first = (np.cumsum(sizes) - sizes)[full]
            hashes = keys & ((np.uint64(1) << _HASH_BITS) - np.uint64(1))
            digest = np.zeros((2, n), np.uint64)
            bands = np.zeros((len(full), BANDS), np.uint64)
            if len(full):
                digest[:, full] = [np.add.reduceat(arrays.mix(hashes, seed), first) for seed in (1, 2)]
                for i, factor in enumerate(_FACTORS):
                    smallest = np.minimum.reduceat(hashes * factor, first).astype(np.float64)
                    register = (smallest.view(np.uint64) >> np.uint64(42)) & np.uint64(0xFFFF)
                    bands[:, i // PER_BAND] |= register << np.uint64(16 * (i % PER_BAND))
                bands |= np.arange(BANDS, dtype=np.uint64) << np.uint64(48)
            lengths = np.where(sizes > 0, BANDS, 0)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, n), pa.array(sizes), pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)),
                arrays.list_column(bands.view(np.int64).ravel(), lengths),
            ], ["doc_id", "n_shingles", "digest1", "digest2", "bands"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row (id, shingle) for each distinct shingle of each text (id, text)."""
    for batch in batches:
        for row, data, offsets in arrays.text_slices(batch.column(1)):
            keys = shingle_sets(data, offsets)
            ids = batch.column(0).slice(row, len(offsets) - 1).take(pa.array((keys >> _HASH_BITS).astype(np.int64)))
            hashes = (keys & ((np.uint64(1) << _HASH_BITS) - np.uint64(1))).view(np.int64)
            yield pa.RecordBatch.from_arrays([ids, pa.array(hashes)], ["id", "shingle"])


def _partner_sizes(sets: DataFrame, threshold: float) -> DataFrame:
    """id, size, largest: the largest set that a partner of each text (id, text, size) can have.

    A shingle that no other text has can't be in an intersection. With c shingles left of s, a
    partner of size p has similarity c / (s + p - c) at most. Texts without a possible partner are
    left out; similarity ``threshold`` also needs p >= threshold * s.
    """
    alone = (sets.select("id", "text").mapInArrow(_shingles, "id long, shingle long")
             .groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1")
             .groupBy("id").agg(F.count("*").alias("alone")))
    common = F.col("size") - F.coalesce("alone", F.lit(0))
    largest = F.floor(common * (1 + threshold) / threshold - F.col("size") + 1e-6)
    return (sets.select("id", "size").join(alone, "id", "left").withColumn("largest", largest)
            .where(F.col("largest") + 1e-6 >= threshold * F.col("size")).select("id", "largest"))


def _set_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Parts of batches of pairs (two ids, two texts), with the shingles of both sides: row in the top bits."""
    for whole in batches:
        for a in range(0, whole.num_rows, 256):
            batch = whole.slice(a, 256)
            yield batch, [np.concatenate([shingle_sets(data, offsets) + (np.uint64(row) << _HASH_BITS) for row, data, offsets in arrays.text_slices(batch.column(c))]) for c in (2, 3)]


def _differences(ratio: float):
    """Reads pairs (id, hub, text, text of the hub, component, size). Gives a row for each shingle that only one of
    them has, and one without a shingle; all carry the text's slack: ``ratio`` of its size less its differences."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _set_pairs(batches):
            keys = np.setxor1d(*sets, assume_unique=True)
            row = (keys >> _HASH_BITS).astype(np.int64)
            slack = batch.column(5).to_numpy() * ratio - np.bincount(row, minlength=batch.num_rows) + 1e-6
            row = np.append(row, np.arange(batch.num_rows))
            hashes = pa.array((keys & ((np.uint64(1) << _HASH_BITS) - np.uint64(1))).view(np.int64))
            own = [batch.column(c).take(pa.array(row)) for c in (0, 1, 4, 5)]
            yield pa.RecordBatch.from_arrays([*own, pa.array(slack[row]), pa.concat_arrays([hashes, pa.nulls(batch.num_rows, pa.int64())])],
                                             ["id", "hub", "component", "size", "slack", "shingle"])

    return compare


def _pairs_by_difference(rows: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of different components that can be linked, by what sets them apart from their bands' hubs.

    Sets of sizes s and p are linked if they differ in at most r (s + p) shingles, r = (1 - t) / (1 + t). Let a text's slack
    be r times its size less its number of differences from the hub. If the slacks of two texts add up to 0 or more, they are
    linked, and both are linked to the text with the most slack too: one pair each will do. Any other linked pair shares at
    least half of what is lacking as common differences, so it shares one of its rarest. Copies of one text mostly differ
    from it in places of their own, so few pairs do.
    """
    spark, ratio = texts.sparkSession, (1 - threshold) / (1 + threshold)
    members = stage(rows.select("id", F.col("hub.id").alias("hub"), "component", F.col("size").cast("long").alias("size")).distinct(), spark, "members")
    both = members.join(texts.withColumnRenamed("text", "text_a"), "id").join(texts.select(F.col("id").alias("hub"), F.col("text").alias("text_b")), "hub")
    found = both.select("id", "hub", "text_a", "text_b", "component", "size").mapInArrow(_differences(ratio), "id long, hub long, component long, size long, slack double, shingle long")
    found = stage(found, spark, "differences")
    slacks, differences = found.where("shingle is null"), found.where("shingle is not null")
    most = slacks.groupBy("hub").agg(F.max_by(F.struct("id", "component", "slack"), F.struct("slack", "id")).alias("best"))
    sure = slacks.join(most, "hub").where("component != best.component and slack + best.slack >= 0").select(F.col("id").alias("a"), F.col("best.id").alias("b"))

    # Differences within one component come first of all; they take their places but find nothing.
    common = differences.groupBy("hub", "shingle").agg(F.count("*").alias("holders"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    own = Window.partitionBy("id", "hub")
    placed = stage(differences.join(common.drop("low", "high"), ["hub", "shingle"]).withColumn(
        "left_after", F.count("*").over(own) - F.row_number().over(own.orderBy("holders", "shingle")) + 1), spark, "placed")
    lacking = "ceil(-(l.slack + r.slack) / 2)"
    shared = placed.alias("l").join(placed.alias("r"), F.expr(
        f"l.hub = r.hub and l.shingle = r.shingle and l.id < r.id and l.component != r.component and l.slack + r.slack < 0"
        f" and l.left_after >= {lacking} and r.left_after >= {lacking} and least(l.size, r.size) + 1e-6 >= {threshold} * greatest(l.size, r.size)"))
    pairs = shared.select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).unionByName(sure)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _overlaps(threshold: float):
    """Keeps the pairs (a, b, text_a, text_b) whose shingle sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _set_pairs(batches):
            count = lambda keys: np.bincount((keys >> _HASH_BITS).astype(np.int64), minlength=batch.num_rows)
            common = count(np.intersect1d(*sets, assume_unique=True))
            union = count(sets[0]) + count(sets[1]) - common
            keep = (common * 100 >= round(threshold * 100) * union) & (union > 0)
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep)) for c in batch.columns[:2]], ["a", "b"])

    return check


def _estimate(x: str, y: str) -> F.Column:
    """Jaccard similarity from the share of equal registers, less chance collisions."""
    equal = " + ".join(f"if(((p ^ q) & {0xFFFF << (16 * i)}L) = 0, 1, 0)" for i in range(PER_BAND))
    share = F.expr(f"aggregate(zip_with({x}, {y}, (p, q) -> {equal}), 0, (n, k) -> n + k)") / (BANDS * PER_BAND)
    return (share - COLLISION) / (1 - COLLISION)


def group_near_copies(documents: DataFrame, threshold: float = 0.75) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable over links) per document.

    Two documents are linked when their sets of distinct five-word shingles have a Jaccard
    similarity of at least ``threshold`` (given to two decimals, 0.75 or more). Words are runs
    without ASCII white space, A-Z in lower case. Documents without words (null, empty or blank)
    are linked with nothing. ``doc_id`` must be unique and not null. Extra columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    sketches = stage(documents.mapInArrow(_sketches, "doc_id long, n_shingles long, digest1 long, digest2 long, bands array<long>"), spark, "sketches")
    same = ["digest1", "digest2", "n_shingles"]
    classes = stage(sketches.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), spark, "classes")

    rows = classes.select("id", F.col("n_shingles").alias("size"), F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    rows = stage(rows.join(shared, "band"), spark, "bands")
    members = rows.select("id").distinct()
    candidates = stage(members.join(classes.select("id", "bands", F.col("n_shingles").alias("size")), "id").join(documents.withColumnRenamed("doc_id", "id"), "id"), spark, "candidates")
    texts, sketch = candidates.select("id", "text"), candidates.select("id", "bands")
    #: Five standard errors below the threshold.
    least = threshold - 5 * (threshold * (1 - threshold) / (BANDS * PER_BAND)) ** 0.5

    def confirm(pairs: DataFrame) -> DataFrame:
        side = lambda table, name: table.select(*[F.col(c).alias(name if c == "id" else f"{c}_{name}") for c in table.columns])
        likely = pairs.join(side(sketch, "a"), "a").join(side(sketch, "b"), "b").where(_estimate("bands_a", "bands_b") >= least).select("a", "b")
        full = likely.join(side(texts, "a"), "a").join(side(texts, "b"), "b").select("a", "b", "text_a", "text_b")
        return stage(full.mapInArrow(_overlaps(threshold), "a long, b long"), spark, "links")

    def still_open(rows: DataFrame, found: DataFrame | None) -> DataFrame:
        """The rows of bands that hold several components, with their component and the band's hub."""
        rows = rows.withColumn("component", F.col("id")) if found is None else (
            rows.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id")))
        # Texts that have most in common with others are the closest to what a group was copied from.
        order = F.xxhash64("id") if "largest" not in rows.columns else F.struct(F.round(F.col("largest") / F.col("size"), 2), F.xxhash64("id"))
        bands = rows.groupBy("band").agg(
            F.count("*").alias("n"), F.min("size").alias("smallest"), F.min("component").alias("low"), F.max("component").alias("high"),
            F.max_by(F.struct("id", "component"), order).alias("hub"),
            F.max_by(F.struct("id", "component"), F.xxhash64("id", "band")).alias("other"),
        ).where("low < high").drop("low", "high")
        return stage(rows.join(bands, "band"), spark, "open_bands")

    links = found = None
    for turn in range(3):
        now = still_open(rows, found)
        if turn == 1:
            sizes = _partner_sizes(candidates.join(now.select("id").distinct(), "id", "left_semi"), threshold)
            # A band without a set that is small enough for a text holds no partner of it.
            rows = now.select("id", "size", "band", "smallest").join(sizes, "id").where("largest >= smallest").drop("smallest")
            rows = stage(rows, spark, "possible_bands")
            now = still_open(rows, found)
        members, pairs = now.agg(F.count("*"), F.sum(F.col("n") - 1)).first()
        if not members:
            break
        few = pairs <= FEW_PAIRS * members
        if few:
            possible = " and l.largest >= r.size and r.largest >= l.size" if turn else ""
            pairs = now.alias("l").join(now.alias("r"), F.expr("l.band = r.band and l.id < r.id and l.component != r.component" + possible))
            pairs = pairs.select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct()
        elif turn == 2:
            pairs = _pairs_by_difference(now, texts, threshold)
        elif turn == 1:
            # Each band also has a hub of its own choice, so a text meets a different member in each.
            pairs = (now.select(F.col("id").alias("a"), "component", F.explode(F.array("hub", "other")).alias("hub"))
                     .where("component != hub.component").select("a", F.col("hub.id").alias("b")).distinct())
        else:
            # Of the hubs in a document's bands, the one in most of them is the most similar.
            pairs = (now.where("component != hub.component").groupBy("id", "hub").agg(F.count("*").alias("shared"))
                     .groupBy(F.col("id").alias("a")).agg(F.max_by("hub.id", F.struct("shared", "hub.id")).alias("b")))
        confirmed = confirm(pairs)
        links = confirmed if links is None else links.unionByName(confirmed)
        found = components(links)
        if few:
            break
    grouped = classes.select(*same, "id")
    if found is not None:
        grouped = grouped.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("id", F.coalesce("component", "id")).drop("component")
    return sketches.drop("bands").join(grouped, same, "left").select("doc_id", "n_shingles", F.coalesce("id", "doc_id").alias("component_id"))
