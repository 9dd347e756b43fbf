"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.session import discard, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links(a, b)``; nodes that reach each other share the smallest one.

    Each round every node takes the smallest label among its neighbours and
    then its label's own label, so paths halve.  Rounds are stored, nothing is
    collected, and all steps are minima that combine before the shuffle.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "links")
    stored = labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        step = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        up = labels.select(F.col("node").alias("label"), F.col("label").alias("up"))
        moved = materialize(step.join(up, "label", "left").select("node", "old", F.least("label", F.coalesce("up", "label")).alias("label")), "labels")
        discard(stored)
        stored, labels = moved, moved.select("node", "label")
        if moved.filter("label < old").isEmpty():
            discard(edges)
            return labels
