"""Plants linked through shared owners: connected components of a bipartite graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.session import materialize


def owner_plant_clusters(inventory: DataFrame) -> DataFrame:
    """(plant_id, cluster_id, plants): plants connected through common owners.

    Minimum-label propagation over the plant-owner edges: owners take the
    smallest label of their plants, plants the smallest label of their owners,
    then each plant jumps to its label's label (pointer jumping), which halves
    the remaining path length every round.  All steps are combinable ``min``
    aggregates, so an owner holding a third of all plants is pre-aggregated
    map-side.  Labels are stored in the checkpoint folder every round; the
    loop ends when no label changes.
    """
    edges = materialize(inventory.filter(F.col("entity_id").isNotNull())
                        .select("plant_id", "entity_id").distinct(), "owner-edges")
    labels = edges.select("plant_id").unionByName(inventory.select("plant_id")).distinct() \
        .withColumn("label", F.col("plant_id"))
    while True:
        owner_label = (edges.join(labels, "plant_id")
                       .groupBy("entity_id").agg(F.min("label").alias("label")))
        via_owner = (edges.join(owner_label, "entity_id")
                     .groupBy("plant_id").agg(F.min("label").alias("_via")))
        stepped = (labels.join(via_owner, "plant_id", "left")
                   .select("plant_id", F.least("label", F.coalesce("_via", "label")).alias("label")))
        parent = stepped.select(F.col("plant_id").alias("_p"), F.col("label").alias("_pl"))
        jumped = materialize(stepped.join(parent, stepped["label"] == parent["_p"], "left")
                             .select("plant_id", F.least("label", F.coalesce("_pl", "label")).alias("label")),
                             "owner-labels")
        changed = (jumped.join(labels.withColumnRenamed("label", "_old"), "plant_id")
                   .filter(F.col("label") < F.col("_old")))
        labels = jumped
        if changed.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("plants"))
    return (labels.join(sizes, "label")
            .select("plant_id", F.col("label").alias("cluster_id"), "plants"))
