"""Connected components of an undirected graph held as an edge table.

Minimum-label propagation with pointer jumping: every round, a node takes the
smallest label among itself and its neighbours, then the label of its label.
Each round's labels are written to the shared checkpoint folder, so rounds never
rebuild earlier rounds' lineage.  The loop ends when no label changes; there is
no cap on component size or degree, and no pairs are ever generated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starweave.session import materialize


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of ``edges``; a component is named by
    its smallest node."""
    both = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
                 .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
                 .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
                 .distinct())
    both = materialize(both, "component-edges")
    nodes = (both.select(F.col("a").alias("node"))
                 .unionByName(edges.select(F.col(src).alias("node")))
                 .unionByName(edges.select(F.col(dst).alias("node")))
                 .where(F.col("node").isNotNull()).distinct())
    labels = materialize(nodes.select("node", F.col("node").alias("label")), "component-labels")
    while True:
        nearest = (both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("nl")), "b")
                       .groupBy("a").agg(F.min("nl").alias("nl")))
        step = (labels.join(nearest, labels["node"] == nearest["a"], "left")
                      .select("node", F.col("label").alias("old"),
                              F.least("label", F.coalesce("nl", "label")).alias("label")))
        jumped = (step.join(step.select(F.col("node").alias("l"), F.col("label").alias("ll")),
                            step["label"] == F.col("l"), "left")
                      .select("node", "old", F.least("label", F.coalesce("ll", "label")).alias("label")))
        # The number of changed labels is counted while the round is written.
        progress = Observation(f"component-round-{uuid.uuid4().hex}")
        jumped = jumped.observe(progress, F.count_if(F.col("label") != F.col("old")).alias("changed"))
        labels = materialize(jumped.select("node", "label"), "component-labels")
        if not progress.get["changed"]:
            return labels.withColumnRenamed("label", "component")
