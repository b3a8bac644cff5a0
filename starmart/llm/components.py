"""Connected components of a graph represented as an edge DataFrame."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import materialize_and_count
from starmart.llm.tasks import Batches, map_batches
from starmart.operators.joins import lookup
from starmart.runtime.scratch import materialize

EDGE_SCHEMA = pa.schema({"left": pa.int64(), "right": pa.int64()})
_LABEL_SCHEMA = pa.schema({"node": pa.int64(), "label": pa.int64()})

LINKS_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, _seed: int = 0) -> DataFrame:
    """Return `node, label` for every node connected to another by `edges` (`left, right`).

    Each component is labelled with one of its nodes. Uses randomized graph contraction: every
    node merges into the neighbour with the smallest hash, which removes a constant fraction of
    the nodes regardless of topology. This repeats until at most `LINKS_PER_TASK` edges remain,
    which are then resolved in a single task.
    """
    edges, edge_count = materialize_and_count(
        edges.where(F.col("left") != F.col("right"))
    )
    if edge_count <= LINKS_PER_TASK:
        return materialize(
            map_batches(edges.repartition(1), _label_local_components, _LABEL_SCHEMA)
        )

    endpoints = F.explode(F.array("left", "right"))
    leaders = materialize(
        edges.withColumn("node", endpoints)
        .withColumn("neighbour", endpoints)
        .groupBy("node")
        .agg(
            F.min_by("neighbour", F.xxhash64(F.lit(_seed), "neighbour")).alias("leader")
        )
    )
    for endpoint in EDGE_SCHEMA.names:
        joined = lookup(
            edges, leaders.withColumnRenamed("node", endpoint), endpoint, "inner"
        )
        edges = materialize(
            joined.withColumn(endpoint, F.col("leader")).drop("leader").distinct()
        )
    labels = connected_components(edges, _seed + 1).withColumnRenamed("node", "leader")
    label = F.coalesce("label", "leader").alias("label")
    return materialize(lookup(leaders, labels, "leader").select("node", label))


def with_component(rows: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add each row's `label` and `component_id`, the minimum `doc_id` reachable from its `node`."""
    labels = connected_components(edges).withColumnRenamed("node", node)
    label = F.coalesce("label", node)
    labelled = materialize(lookup(rows, labels, node).withColumn("label", label))
    component_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    # Materialize the aggregate so that Spark can split the join's skewed partitions.
    return lookup(labelled, materialize(component_ids), "label")


def build_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return a (2, n) edge array connecting every node to the minimum node of its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])


def _label_local_components(batches: Batches) -> Batches:
    edges = [np.stack([batch["left"], batch["right"]]) for batch in batches]
    if edges:
        yield pa.record_batch(
            list(build_star_edges(np.hstack(edges))), schema=_LABEL_SCHEMA
        )
