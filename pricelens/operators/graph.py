"""Connected components over DataFrames of edges.

Min-label propagation with pointer jumping: every node starts with its own
text as label; each round a node takes the smallest label among itself and
its neighbours, then jumps to its label's label.  Labels only decrease and
always name a node of the same component, so at the fixed point every node
carries the smallest node text of its component.  Pointer jumping halves
label chains, so rounds grow with the logarithm of the component diameter
rather than the diameter itself.

Each round is two joins and a grouped ``min`` (partially aggregated before
the shuffle, so hub nodes with many edges do not create skewed partitions
of raw rows).  Labels are checkpointed every round to the shared
checkpoint folder, which cuts the lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Components of the undirected graph given by ``edges``.

    Returns one row per node: node, component (smallest node text in its
    component, binary order), size (nodes in the component).
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()

    while True:  # ends: labels only fall
        # Smallest label among the node and its neighbours.
        neighbour = both.join(labels.withColumnRenamed("node", "b"), "b").select(
            F.col("a").alias("node"), "label"
        )
        hooked = labels.unionByName(neighbour).groupBy("node").agg(F.min("label").alias("label"))
        # Pointer jumping: adopt the label's own label when smaller.
        parent = hooked.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = hooked.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")
        )
        new_labels = jumped.checkpoint()
        changed = (
            new_labels.join(labels.withColumnRenamed("label", "old"), "node")
            .filter(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = new_labels
        if changed == 0:
            break

    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")


def isolated_nodes(nodes: DataFrame, node: str = "node") -> DataFrame:
    """Components of nodes without edges: each node alone, size 1."""
    return nodes.select(F.col(node).alias("node"), F.col(node).alias("component"), F.lit(1).cast("bigint").alias("size"))
