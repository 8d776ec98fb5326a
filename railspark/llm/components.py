"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; the root is the component's smallest node.

    Each round first ties every node's larger neighbours to its smallest one,
    then ties smaller neighbours together likewise. Components shrink to stars
    within a number of rounds that grows with the logarithm of their size. Each
    round is written to the shared folder, which cuts the lineage.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = materialize(pairs, "components"), None
    while (state := tuple(pairs.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first())) != before:
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = materialize(large, "components")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs, before = materialize(small.union(lowest).distinct(), "components"), state
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
