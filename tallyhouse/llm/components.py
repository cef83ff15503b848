"""Connected components of graphs with 64-bit node ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import Batches, batch_by_weight, map_batches
from tallyhouse.operators.graphs import connected_components
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

EDGES_PER_TASK = 500_000


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` with the smallest id in its `component`, given edges between distinct ids `a` and `b`.

    Tasks first contract chunks of `edges_per_task` edges into star graphs. If all edges fit in one chunk, its stars
    are the final components; otherwise the stars from all chunks are merged with iterative Spark joins.
    """

    def contract_edges(batches: Batches) -> Batches:
        for chunk in batch_by_weight(batches, len, edges_per_task):
            endpoints = np.concatenate(
                [batch[side].to_numpy() for side in ("a", "b") for batch in chunk]
            )
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            roots = find_component_roots(len(nodes), *node_indices.reshape(2, -1))
            yield pa.record_batch({"node": nodes, "component": nodes[roots]})

    materialized, metrics = materialize_with_metrics(
        edges.select("a", "b"), links=F.count("*")
    )
    if metrics["links"] <= edges_per_task:
        return materialize(
            map_batches(
                materialized.coalesce(1), contract_edges, "node long, component long"
            )
        )
    return connected_components(
        map_batches(materialized, contract_edges, "node long, component long").toDF(
            "a", "b"
        )
    )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node connected to each node in `range(num_nodes)` by undirected edges `(src[i], dst[i])`."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
