"""Connected components of an edge table, with no step that holds a component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); root is the component's smallest node.

    Each pass gives a node the smallest root among its neighbours, then that
    root's own root, so chains shorten by half and the passes grow with the
    logarithm of a chain's length. Passes end when no root changes.
    """
    both = cut_lineage(edges.select("a", "b").union(edges.select("b", "a")).filter("a <> b").distinct())
    roots = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")))
    while True:
        near = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        best = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        moved = cut_lineage(best.join(above, "root").select("node", "old", F.least("root", "above").alias("root")))
        roots = moved.select("node", "root")
        if moved.filter("root <> old").isEmpty():
            return roots
