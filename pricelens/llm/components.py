"""Connected components of a large graph by repeated contraction.

Each round every node takes the neighbour (or itself) that is first in a
random but fixed order, the edges move to the nodes taken, and edges inside
one node vanish.  The random order keeps chains short whatever the node
numbers are, so the edges left shrink by a constant factor and the loop ends
after about log(nodes) rounds.  Neighbours are reduced by a grouped minimum
with partial aggregation, so a hub costs no more than its edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): nodes have the same
    root exactly when they are connected."""
    left = stored(edges.select("a", "b").filter("a != b").distinct(), "edges")
    steps = []
    while not left.isEmpty():
        ends = left.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        order = lambda c: F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("node"))
        step = stored(
            ends.select("e.a", "e.b").groupBy("a").agg(F.least(order("a"), F.min(order("b"))).alias("to")).select(F.col("a").alias("node"), "to.node"
            ).toDF("node", "to"),
            "contraction",
        )
        steps.append(step)
        moved = left.join(step.toDF("a", "a_to"), "a").join(step.toDF("b", "b_to"), "b")
        pair = [F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")]
        left = stored(moved.filter("a_to != b_to").select(*pair).distinct(), "edges")
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps.pop()
    while steps:
        # A node taken in one round may have no edges left in the next.
        later = roots.toDF("to", "root")
        roots = steps.pop().join(later, "to", "left").select("node", F.coalesce("root", "to").alias("to"))
    return roots.toDF("node", "root")
