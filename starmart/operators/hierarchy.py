"""Resolve levels and roots in a parent-child hierarchy of any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.runtime.scratch import materialize_with_metrics


def walk_hierarchy(nodes_df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return every node reachable from a root, with its parent, `level` and `root_id`.

    A root has a null parent and level 1. Nodes whose ancestry leads to an unknown id or a cycle
    are excluded. `node_col` must be unique.

    Uses pointer jumping: each iteration advances a node's pointer to its ancestor's ancestor, so
    depth d takes about log2(d) joins instead of d. It is safe to stop when an iteration resolves
    no new nodes, because tree levels are contiguous.
    """
    pointers_df = nodes_df.select(
        node_col,
        parent_col,
        F.coalesce(parent_col, node_col).alias("ancestor"),
        F.col(parent_col).isNotNull().cast("bigint").alias("distance"),
        F.col(parent_col).isNull().alias("rooted"),
    )
    resolved_df = pointers_df.where("rooted")
    pending_df = pointers_df.where("NOT rooted")
    while True:
        next_hop_df = resolved_df.unionByName(pending_df).select(
            F.col(node_col).alias("ancestor"),
            F.struct("ancestor", "distance", "rooted").alias("next"),
        )
        updated_df, metrics = materialize_with_metrics(
            lookup(pending_df, next_hop_df, "ancestor", "inner").select(
                node_col,
                parent_col,
                "next.ancestor",
                (F.col("distance") + F.col("next.distance")).alias("distance"),
                "next.rooted",
            ),
            arrived=F.count_if("rooted"),
            moved=F.count("*"),
        )
        resolved_df = resolved_df.unionByName(updated_df.where("rooted"))
        pending_df = updated_df.where("NOT rooted")
        if metrics["arrived"] in (0, metrics["moved"]):
            level = (F.col("distance") + 1).cast("int").alias("level")
            return resolved_df.select(
                node_col, parent_col, level, F.col("ancestor").alias("root_id")
            )
