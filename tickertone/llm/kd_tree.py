"""Per-shard KD-tree for batched maximum inner product search."""

import heapq
import io
import math
from typing import NamedTuple

import numpy as np

# Sentinel for an unfilled top-k slot; lower than any valid score.
NO_SCORE = -(2**63) + 1


class KdTree(NamedTuple):
    """A complete binary tree in which node ``n`` has children ``2n + 1`` and ``2n + 2``.

    Points are stored in leaf order, ``leaf_bounds`` holds the leaf offsets, and ``low`` and ``high`` are the
    corners of each node's minimum bounding box.
    """

    ids: np.ndarray
    points: np.ndarray
    leaf_bounds: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int) -> KdTree:
    """Build a tree by median splits on the widest axis until each leaf has at most ``max(leaf_size, 2)`` points."""
    num_leaves = 2 ** max(0, math.ceil(math.log2(len(ids) / max(leaf_size, 2))))
    order, spans = np.arange(len(ids)), [(0, len(ids))]
    low, high = np.empty((2, 2 * num_leaves - 1, points.shape[1]), np.int64)
    for node in range(2 * num_leaves - 1):
        start, end = spans[node]
        node_points = points[order[start:end]]
        low[node], high[node] = node_points.min(axis=0), node_points.max(axis=0)
        if node < num_leaves - 1:
            half = (end - start) // 2
            order[start:end] = order[start:end][
                np.argpartition(node_points[:, np.argmax(high[node] - low[node])], half)
            ]
            spans += [(start, start + half), (start + half, end)]
    leaf_bounds = np.array([start for start, _ in spans[num_leaves - 1 :]] + [len(ids)])
    storage_dtype = np.min_scalar_type(-_max_abs(points) - 1)
    return KdTree(
        ids[order], points[order].astype(storage_dtype), leaf_bounds, low, high
    )


def serialize_tree(tree: KdTree) -> bytes:
    """Serialize a tree to bytes for storage in a binary column."""
    buffer = io.BytesIO()
    np.savez(buffer, **tree._asdict())
    return buffer.getvalue()


def deserialize_tree(data: bytes) -> KdTree:
    """Deserialize a tree written by :func:`serialize_tree`."""
    return KdTree(**np.load(io.BytesIO(data)))


def search_tree(
    tree: KdTree,
    query_ids: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` scores at or above its minimum score, and their ids, excluding self-matches.

    The best corner of a bounding box gives an upper bound on its points' scores. Nodes are visited best-first by
    that bound, and only for queries whose k-th score it can still reach. Ties are not pruned, as a smaller id may win.
    """
    dim = min(queries.shape[1], tree.points.shape[1])
    dtype = _select_exact_dtype(
        dim * _max_abs(queries) * _max_abs(np.stack([tree.low[0], tree.high[0]]))
    )
    queries, points, low, high = (
        array[:, :dim].astype(dtype)
        for array in (queries, tree.points, tree.low, tree.high)
    )
    signed_parts = np.hstack([queries.clip(min=0), queries.clip(max=0)])
    corners = np.hstack([high, low])
    best_scores = np.full((len(queries), k), NO_SCORE)
    best_ids = np.zeros((len(queries), k), np.int64)
    min_scores, first_leaf, frontier = min_scores.copy(), len(corners) // 2, []

    def enqueue(node: int, active: np.ndarray) -> None:
        upper_bounds = (signed_parts[active] @ corners[node]).astype(np.int64)
        heapq.heappush(frontier, (-upper_bounds.max(), node, active, upper_bounds))

    def scan_leaf(leaf: slice, active: np.ndarray) -> None:
        scores = (queries[active] @ points[leaf].T).astype(np.int64)
        scores[
            (scores < min_scores[active, None])
            | (query_ids[active, None] == tree.ids[leaf])
        ] = NO_SCORE
        has_candidate = scores.max(axis=1) > NO_SCORE
        active = active[has_candidate]
        scores = scores[has_candidate]
        ids = np.hstack(
            [best_ids[active], np.broadcast_to(tree.ids[leaf], scores.shape)]
        )
        scores = np.hstack([best_scores[active], scores])
        top_k = np.lexsort((ids, -scores))[:, :k]
        best_scores[active], best_ids[active] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)
        min_scores[active] = np.maximum(min_scores[active], best_scores[active, -1])

    enqueue(0, np.arange(len(queries)))
    while frontier:
        _, node, active, upper_bounds = heapq.heappop(frontier)
        active = active[upper_bounds >= min_scores[active]]
        if not active.size:
            continue
        if node >= first_leaf:
            scan_leaf(
                slice(*tree.leaf_bounds[node - first_leaf : node - first_leaf + 2]),
                active,
            )
        else:
            enqueue(2 * node + 1, active)
            enqueue(2 * node + 2, active)
    return best_scores, best_ids


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _select_exact_dtype(max_score: int) -> type:
    """Return the fastest dtype that represents every score exactly."""
    if max_score >= -NO_SCORE:
        raise OverflowError(
            "Inner products may not fit into 64 bits; quantise the vectors more coarsely"
        )
    return np.float64 if max_score < 2**53 else np.int64
