"""Connected components of large undirected graphs, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is the smallest node it can reach.

    Each step hangs the larger neighbours of every node on its smallest neighbour, then does the same
    with the smaller ones, until every component is one star around its smallest node.  The number of
    steps grows with the logarithm of the longest path.  Minima are aggregated before they are shuffled,
    and each step is written to the shared folder.  Loops and repeated edges are allowed.
    """
    a, b = F.col("a"), F.col("b")
    tree = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    before = None
    while True:
        both = tree.union(tree.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least(a, F.col("m")).alias("m"))
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(b.alias("a"), F.col("m").alias("b")).where(a != b)
        tree = staged(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "components")
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return tree.select(a.alias("node"), b.alias("root")).union(tree.select(b, b).distinct())
