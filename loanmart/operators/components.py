"""Connected components of a large graph, by large-star and small-star steps.

Each step replaces the edges of a node by edges to its smallest neighbour, until every component
is a star around its smallest node. A node's smallest neighbour is an aggregate, joined back to
its edges, so a hub with a large share of the edges is combined before the shuffle and its join
can be split; no task gathers a node's neighbours. Each round is written to the shared folder,
which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.sources.storage import stage


def _star(pairs: DataFrame) -> DataFrame:
    """pairs (u, v), v a neighbour of u: links each v to the smallest of u and its neighbours."""
    smallest = pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return pairs.join(smallest, "u").select("u", "v", "m")


def components(edges: DataFrame) -> DataFrame:
    """node, component (the smallest node reachable) for every node of ``edges`` (columns a, b).

    Nodes may be of any type with an order. Loops, repeated and reversed edges don't matter; edges
    with a null end are ignored. Nodes without an edge to another one are not returned.
    """
    spark = edges.sparkSession
    links = stage(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), spark, "components")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both).where("v > u and v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _star(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(small.select("u", F.col("m").alias("v")))
        links = stage(small.where("u != v").distinct(), spark, "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
