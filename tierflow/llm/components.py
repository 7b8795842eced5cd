"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.storage import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``(node, component)`` for every linked node; the component is its smallest node.

    Links whose ends are equal or null are ignored.  Every pass joins each
    node to the smallest node near it, first from above and then from below,
    until every node points straight at the smallest node of its component.
    The number of passes grows with the logarithm of the longest path.  A
    pass is a grouped minimum and a join, so nothing gathers a whole
    component; each pass is written to the shared folder.
    """
    pairs = (links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("component"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") != F.col("component")))
             .distinct())
    pairs = materialize(pairs, "components")
    while not _settled(pairs):
        pairs = materialize(_pull_down(_pull_up(pairs)), "components")
    return pairs


def _settled(pairs: DataFrame) -> bool:
    """True if every node has one smaller neighbour, which has none itself."""
    ends = (pairs.select("node", F.lit(1).alias("below"), F.lit(0).alias("above"))
            .unionAll(pairs.select(F.col("component"), F.lit(0), F.lit(1))))
    per_node = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return per_node.where((F.col("below") > 1) | ((F.col("below") == 1) & (F.col("above") == 1))).isEmpty()


def _pull_up(pairs: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = pairs.unionAll(pairs.select(F.col("component"), F.col("node")))
    lowest = both.groupBy("node").agg(F.min("component").alias("lowest"))
    near = both.join(lowest, "node").where(F.col("component") > F.col("node"))
    return near.select(F.col("component").alias("node"), F.least("node", "lowest").alias("component")).distinct()


def _pull_down(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = pairs.groupBy("node").agg(F.min("component").alias("lowest"))
    moved = (pairs.join(lowest, "node").where(F.col("component") != F.col("lowest"))
             .select(F.col("component").alias("node"), F.col("lowest").alias("component")))
    return moved.unionAll(lowest.select("node", F.col("lowest").alias("component"))).distinct()
