"""Connected components implemented with DataFrame joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobpack.llm.corpus import Store
from blobpack.operators.joins import salted_join


def connected_components(pairs_df: DataFrame, checkpoint: Store) -> DataFrame:
    """Map each connected ``node`` to its ``component_id``, the smallest reachable node ID.

    ``pairs_df`` is an edge list with two ID columns. Each component's smallest node is omitted.

    Edges point to the smaller ID. Each iteration hooks a node's other parents onto its minimum
    parent, then applies pointer jumping. Paths shrink by a constant factor until every component
    is a star. Joins are salted so the leaves of a large star are not all sent to one task.
    """
    node = F.greatest(*pairs_df.columns)
    parent = F.least(*pairs_df.columns)
    edges_df = pairs_df.where(node != parent).select(
        node.alias("node"), parent.alias("parent")
    )
    edges_df = checkpoint(edges_df.distinct())
    while True:
        min_parent_df = checkpoint(
            edges_df.groupBy("node").agg(F.min("parent").alias("least"))
        )
        needs_hook = F.col("parent") != F.col("least")
        hooked_df = salted_join(edges_df, min_parent_df, ["node"]).select(
            F.when(needs_hook, F.col("parent")).otherwise(F.col("node")).alias("node"),
            F.col("least").alias("parent"),
            needs_hook.alias("moved"),
        )
        edges_df = checkpoint(
            salted_join(
                hooked_df,
                min_parent_df.toDF("parent", "grandparent"),
                ["parent"],
                "left",
            )
            .groupBy("node", F.coalesce("grandparent", "parent").alias("parent"))
            .agg(
                F.bool_or(F.col("moved") | F.col("grandparent").isNotNull()).alias(
                    "moved"
                )
            )
        )
        if edges_df.where("moved").isEmpty():
            return edges_df.select("node", F.col("parent").alias("component_id"))
