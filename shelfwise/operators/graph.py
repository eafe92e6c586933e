"""Connected components by alternating large-star and small-star steps.

A large-star step links every node's larger neighbours to the smallest node it can
see; a small-star step does the same with its smaller ones.  Both keep components
intact and shorten paths by halves, so long chains need few rounds.  A step is a
partial minimum per node and one join back to the edges, where a hub is a hot join
key that AQE's skew handling splits, never a group collected into one task.  Edges
are written to the shared checkpoint folder after each round, so a lost executor
repeats one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import discard, work_table


def star_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected edges (a, b) that isn't itself
    the smallest of its component; ``component`` is that smallest node."""
    a, b = F.col("a"), F.col("b")
    now = work_table(edges.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "edges")
    while True:
        # Done when every node either has one smaller neighbour or is one.
        ends = now.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(now.select("lo", F.lit(0), F.lit(1)))
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty():
            return now.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        both = now.union(now.select("lo", "hi"))
        smallest = both.groupBy("hi").agg(F.least("hi", F.min("lo")).alias("root"))
        large = work_table(both.where("lo > hi").join(smallest, "hi").select(F.col("lo").alias("hi"), F.col("root").alias("lo")).distinct(), "edges")
        discard(now)
        roots = large.groupBy("hi").agg(F.min("lo").alias("root"))
        now = work_table(
            large.join(roots, "hi").where("lo > root").select(F.col("lo").alias("hi"), F.col("root").alias("lo")).union(roots).distinct(), "edges"
        )
        discard(large)


def reader_book_components(ratings: DataFrame) -> DataFrame:
    """(node_type, node, component): component is the smallest ISBN reachable."""
    edges = work_table(ratings.select("isbn10", "source_user_id").distinct(), "rating-edges")
    # "b" sorts before "r", so a component's smallest node is its smallest book.
    book, reader = F.concat(F.lit("b"), "isbn10"), F.concat(F.lit("r"), F.collate("source_user_id", "UTF8_BINARY"))
    found = star_components(edges.select(book.alias("a"), reader.alias("b")))
    nodes = found.union(found.select(F.col("component"), F.col("component")).distinct())
    return nodes.select(
        F.when(F.substring("node", 1, 1) == "b", "book").otherwise("reader").alias("node_type"),
        F.expr("substring(node, 2)").alias("node"), F.expr("substring(component, 2)").alias("component"),
    )
