"""Connected components of a bipartite link table, by iterative minimum-label propagation.

Links are (node, via) pairs: two nodes are connected when they share a `via` value,
directly or through other nodes. Every node starts labelled by itself; each round,
every `via` takes the smallest label of its nodes and every node the smallest label of
its vias, then the label of its label (pointer jumping, so a long chain needs about
logarithmically many rounds). The loop stops when all nodes of every `via` have the same
label, which is then the smallest node of their component. Links are never expanded into node
pairs, so a `via` shared by many nodes costs one row per node, not one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.catalog import work_root


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links`; component is the smallest node of its component.

    Each round's labels are checkpointed to the session's checkpoint directory, which
    cuts the growing lineage and lets a lost executor's work be recovered from storage.
    """
    work_root(spark)
    edges = links.select("node", "via").where(F.col("node").isNotNull() & F.col("via").isNotNull()).distinct()
    edges = edges.checkpoint()
    labels = edges.select("node", F.col("node").alias("component")).distinct()
    labelled = edges.withColumn("component", F.col("node"))
    while True:
        via_labels = labelled.groupBy("via").agg(F.min("component").alias("_c"), F.max("component").alias("_last")).checkpoint()
        if via_labels.filter("_c <> _last").isEmpty():
            return labels
        # A node's own label is among those of its vias, so it never rises.
        stepped = edges.join(via_labels.select("via", "_c"), "via").groupBy("node").agg(F.min("_c").alias("_c"))
        # Pointer jumping: a node takes its label's label, which halves long chains per round.
        parents = stepped.select(F.col("node").alias("_c"), F.col("_c").alias("component"))
        labels = stepped.join(parents, "_c").select("node", "component").checkpoint()
        labelled = edges.join(labels, "node")
