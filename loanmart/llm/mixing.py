"""Mixing sources to target weights, by Sainte-Lague apportionment of equal-token blocks.

Sources get shares of the corpus in proportion to their weights, but never more than a set number
of passes over their own text; what a capped source leaves is shared among the others. The
target is handed out in equal blocks of words: each next block goes to the source with the highest
quotient target / (2 * blocks so far + 1). A source's documents lie on a line in a seeded random
order, and its blocks are whole passes over that line plus one seeded stretch of it. So every
document knows from its own place how many of its words are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanmart.sources.storage import stage, stage_result

#: A table of cells with at most this many rows (some 20 MB) is sent to all executors.
FEW_CELLS = 1 << 18


def _targets(sources: DataFrame, passes: int) -> DataFrame:
    """Adds target: weight shares of all words, capped at ``passes`` times a source's words, with
    the excess reshared. Sources are taken by how early they reach their cap."""
    order = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        sources.withColumn("cap", F.col("source_size") * float(passes)).withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("level", level)
        .withColumn("open_level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "rank", "level"))).over(everything)["level"])
        .withColumn("target", F.least("cap", F.coalesce(F.col("open_level") * F.col("weight"), F.col("cap"))))
        .drop("level", "open_level")
    )


def _blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Adds blocks: seats of the highest-quotient method for round(total / block_words) blocks.

    A source's seats differ from target / block_words by no more than its share of half the
    number of sources, plus one, so only the quotients in that range compete.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ideal = F.col("target") / block_words
    reach = F.ceil(F.col("target") / F.greatest(F.col("total"), F.lit(1.0)) * F.count("*").over(everything) / 2) + 1
    ranged = (sources.withColumn("house", F.round(F.col("total") / block_words)).withColumn("sure", F.greatest(F.floor(ideal) - reach, F.lit(0)))
              .withColumn("tried", F.floor(ideal) + reach))
    seats = (ranged.withColumn("open", F.col("house") - F.sum("sure").over(everything))
             .withColumn("seat", F.explode(F.expr("sequence(sure, tried)")))
             .withColumn("quotient", F.col("target") / (2 * F.col("seat") + 1))
             .withColumn("place", F.row_number().over(Window.orderBy(F.desc("quotient"), "rank", "seat")))
             .where((F.col("place") <= F.col("open")) & (F.col("target") > 0)).groupBy("rank").agg(F.count("*").alias("won")))
    return ranged.join(seats, "rank", "left").withColumn("blocks", F.col("sure") + F.coalesce("won", F.lit(0))).drop("house", "sure", "tried", "won")


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), passes: int = 3, block_words: int = 16, seed: int = 11,
                keep: tuple[str, ...] = (), row: str | None = None) -> DataFrame:
    """size, source_size, target, taken (words the mix takes, repeats counted) per doc_id.

    Words are runs without ASCII white space; a null text has none. Sources in code-point order,
    null last, get the weights in turn; null is a source of its own, and so is ''. A source's taken
    words differ from its target by a block or so. A document is taken at most ``passes`` times.
    Reruns agree, whatever the partitioning. The columns named in ``keep`` are part of the result; none may have the name of one that this computes.
    Where ids are shared, the column ``row`` puts rows of one id and size in order.

    A source's line is cut into cells. Documents in a cell that the stretch covers wholly, or not at all,
    stay where they are, so texts are not shuffled; only in cells with an end of the stretch are they put in order.
    """
    spark, order = documents.sparkSession, [row] if row else []
    words_of = F.size(F.expr(r"filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w != '')"))
    size = F.when(F.col("text").isNull(), 0).otherwise(words_of).cast("long").alias("size")
    cell = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(4096)).alias("cell")
    until = F.col("from") + F.col("part")  # past the end, the stretch goes on at the start of the line

    def covered(start: Column, length: Column) -> Column:
        """How many of the words from ``start`` on lie in the stretch."""
        within = lambda a, b: F.greatest(F.least(start + length, b) - F.greatest(start, a), F.lit(0))
        return within(F.col("from"), until) + within(F.lit(0), until - F.col("source_size"))

    def places() -> DataFrame:
        """Per source and cell: what the mix takes of the source, and how much of the cell its stretch covers."""
        cells = stage(documents.select("source", cell, size).groupBy("source", "cell").agg(F.sum("size").alias("cell_size")), spark, "cells")
        line = Window.partitionBy("source").orderBy("cell")
        sources = (cells.groupBy("source").agg(F.sum("cell_size").alias("source_size"))
                   .withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
                   .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))))
        plan = _blocks(_targets(sources, passes), block_words)
        words = F.least(F.col("blocks") * block_words, F.col("source_size") * passes).cast("long")
        whole = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long")
        plan = (plan.select(F.col("source").alias("of"), "source_size", "target", whole.alias("whole"), (words - whole * F.col("source_size")).alias("part"))
                .withColumn("from", F.when(F.col("source_size") > 0, F.pmod(F.xxhash64("of", F.lit(seed)), F.col("source_size"))).otherwise(0)))
        cells = cells.withColumn("cell_start", F.sum("cell_size").over(line) - F.col("cell_size"))
        return (cells.join(plan, F.expr("source <=> of")).drop("source").withColumnRenamed("cell", "at")
                .withColumn("covered", covered(F.col("cell_start"), F.col("cell_size"))))

    found = stage_result(places, spark, "places")
    # The table has 4096 rows per source at most, however many documents there are. With few sources, texts needn't move.
    beside = F.broadcast if found.count() <= FEW_CELLS else lambda table: table
    cut = (F.col("covered") > 0) & (F.col("covered") < F.col("cell_size"))

    def taken(where: Column, more: Column) -> DataFrame:
        rows = documents.select("doc_id", "text", "source", *[c for c in keep if c not in ("text", "source")], *order, cell)
        rows = rows.join(beside(found.where(where)), F.expr("source <=> of and cell = at")).withColumn("size", size)
        return rows.withColumn("taken", F.col("whole") * F.col("size") + more).select("doc_id", *keep, "size", "source_size", "target", "taken")

    inside = Window.partitionBy("source", "cell").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size", *order)
    start = F.col("cell_start") + F.sum("size").over(inside) - F.col("size")
    return taken(~cut, F.when(F.col("covered") > 0, F.col("size")).otherwise(0)).unionByName(taken(cut, covered(start, F.col("size"))))
