"""Connected components of a large graph, as joins and aggregates over its edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_learn.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id.

    ``links`` has columns ``a`` and ``b``; the result has ``id`` and ``component`` for each id that
    is not the smallest of its component. Alternates two steps until nothing changes: hang every
    larger neighbour of a node on the node's smallest neighbour, then do the same among the smaller
    ones. The number of passes grows with the logarithm of the longest path, and a node with very
    many links only ever meets partial aggregates and joins that can be split.
    """
    tree = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(), "links"
    )
    state = _state(tree)
    while True:
        both = tree.select("u", "v").union(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        hung = both.where("v > u").join(least, "u").select("v", "m").distinct()
        root = hung.groupBy("v").agg(F.min("m").alias("root"))
        joined = hung.join(root, "v")
        tree = stored(
            root.select("v", F.col("root").alias("u"))
            .union(joined.where("m != root").select(F.col("m").alias("v"), F.col("root").alias("u")))
            .distinct(),
            "links",
        )
        before, state = state, _state(tree)
        if state == before:
            return tree.select(F.col("v").alias("id"), F.col("u").alias("component"))


def _state(tree: DataFrame) -> tuple:
    """Equal for equal edge tables."""
    row = tree.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.expr("sum(pmod(xxhash64(v, u), 1000003))"))
    return tuple(row.first())
