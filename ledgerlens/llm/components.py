"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (a, b: long); the root is the component's smallest node.

    Large-star and small-star steps in turn hang every node below the smallest
    one it can see, until every node hangs directly below a root.  Each step
    writes a narrow table, so no component is ever gathered in one task.
    """
    tree = written(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .distinct(), "components")
    while not _is_flat(tree):
        both = tree.union(tree.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.least("node", "least").alias("root")))
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        tree = written(small.select("node", F.col("least").alias("root"))
                       .union(small.where("root > least").select("root", "least")).distinct(), "components")
    return tree


def _is_flat(tree: DataFrame) -> bool:
    """Whether every node has one root and no root has another."""
    roles = tree.select("node", F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        tree.select("root", F.lit(0), F.lit(1)))
    return roles.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")).where(
        "below > 0 and below + above > 1").isEmpty()
