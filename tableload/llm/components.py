"""Connected components of a graph that may be too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableload.llm.tables import stored


def component_roots(links: DataFrame) -> DataFrame:
    """For links (a, b) between bigint nodes, one row (node, root) per linked node.

    ``root`` is the smallest node of the component; a root itself has no row.
    Each pass hangs every node's larger, then its smaller neighbours under the
    smallest one around (large-star and small-star).  Only links are kept
    between passes, in shared storage, and their number never grows.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    while True:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        # Larger neighbours move to the smallest node around, which may be the node itself.
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = stored(large.distinct(), "links")
        nearest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (
            large.join(nearest, "a")
            .where("b <> root")
            .select(F.col("b").alias("a"), F.col("root").alias("b"))
            .union(nearest.select("a", "root"))
        )
        small = stored(small.distinct(), "links")
        # Finished when every node hangs under one root and no root hangs under another.
        parents = small.groupBy("a").agg(F.count("*").alias("n"))
        roots = small.select(F.col("b").alias("a")).distinct()
        open_nodes = parents.where("n > 1").select("a").union(roots.join(parents, "a", "left_semi"))
        if open_nodes.isEmpty():
            return small.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = small
