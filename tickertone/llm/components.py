"""Distributed connected components for graphs of any size.

Edges always point from a node to one with a smaller id. Two steps alternate, as in the star contraction of Kiveris
et al. (2014): each task contracts its edges into stars rooted at their smallest nodes, then pointer jumping
redirects every edge to its grandparent. Each component converges to one star without having to fit in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.batches import rebatch_by_key
from tickertone.llm.staging import left_join_skewed
from tickertone.runtime import materialize

EDGE_SCHEMA = "node long, parent long"

_EDGES_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from ``node`` to a smaller ``parent``.

    The smallest node of each component has no output row.
    """
    edges = _contract_edges(edges)
    while not _is_star_forest(edges):
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        joined = left_join_skewed(edges, grandparents, "parent", "node")
        edges = _contract_edges(
            joined.select("node", F.coalesce("grandparent", "parent").alias("parent"))
        )
    return edges


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Contract edges into stars, with one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for nodes, parents in rebatch_by_key(batches, _EDGES_PER_CHUNK):
            yield to_star_edges(nodes, parents)

    by_node = (
        edges.select("node", "parent").repartition("node").sortWithinPartitions("node")
    )
    return materialize(by_node.mapInArrow(contract_partition, EDGE_SCHEMA))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "id")
    )
    role_counts = endpoints.groupBy("id").agg(
        (F.count_if(F.col("is_parent") == 0) + F.max("is_parent")).alias("duties")
    )
    return role_counts.filter(F.col("duties") > 1).count() == 0
