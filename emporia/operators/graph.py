"""Connected components of a bipartite graph by min-label propagation.

Nodes on one side (items) start labelled with their own id.  Each round,
every group (a basket) takes the smallest label of its items, and every item
the smallest label of its groups.  Labels only decrease, and the loop ends
when a round changes none, at which point each item carries the smallest
item id of its component.  Each round is two aggregations that combine
partial minima on the map side; the label table is checkpointed to the
shared checkpoint folder every round so lineage stays one round deep and a
lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.session import ensure_checkpoint_dir


def bipartite_components(memberships: DataFrame, group: str, item: str) -> DataFrame:
    """Component of each item: (item, component_id, component_size).

    ``memberships`` holds (group, item) pairs; items linked through a shared
    group belong to one component, and an item alone in its groups is its
    own component.
    """
    ensure_checkpoint_dir(memberships.sparkSession)
    pairs = memberships.select(F.col(group).alias("g"), F.col(item).alias("i")).distinct().checkpoint()
    labels = pairs.select("i").distinct().withColumn("label", F.col("i")).checkpoint()
    while True:
        group_labels = pairs.join(labels, "i").groupBy("g").agg(F.min("label").alias("gl"))
        new_labels = (
            pairs.join(group_labels, "g").groupBy("i").agg(F.min("gl").alias("label")).checkpoint()
        )
        changed = new_labels.join(labels.withColumnRenamed("label", "old"), "i").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = new_labels
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("i").alias(item), F.col("label").alias("component_id"), "component_size"
    )
