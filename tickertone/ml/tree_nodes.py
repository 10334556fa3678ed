"""Array-backed decision trees, grown one level at a time from histograms.

Nodes are sorted by ``path``: the root is 1, and the children of ``p`` are ``2p`` (left) and ``2p + 1`` (right). A row
goes right if its bin for ``input`` exceeds the threshold ``cut``, or if ``input`` is its ticker's indicator. Rows are
aggregated into histogram *cells*, indexed ``(node * width + input) * MAX_BINS + bin``; an indicator has one cell, for
the rows that set it. The first sum is the row count, and the ``moments`` matrix maps the sums to a weight and a
weighted target.
"""

import numpy as np

from tickertone.ml.binning import MAX_BINS, BinnedBlock

LEAF = -1


def make_leaves(paths: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Create one leaf node per path, with the corresponding row of ``sums``."""
    nodes = np.zeros(
        len(paths),
        [
            ("path", "u4"),
            ("input", "i4"),
            ("cut", "u1"),
            ("sums", "f8", sums.shape[1:]),
        ],
    )
    nodes["path"], nodes["input"], nodes["sums"] = paths, LEAF, sums
    return nodes


def tree_depth(nodes: np.ndarray) -> int:
    """Return the depth of the deepest node, with the root at depth 0."""
    return int(nodes["path"][-1]).bit_length() - 1


def first_child_indices(nodes: np.ndarray) -> np.ndarray:
    """Return the index of each node's left child, or the node's own index for a leaf."""
    indices = np.arange(len(nodes))
    is_internal = nodes["input"] != LEAF
    indices[is_internal] = np.searchsorted(
        nodes["path"], 2 * nodes["path"][is_internal]
    )
    return indices


def descend(
    block: BinnedBlock,
    nodes: np.ndarray,
    rows: np.ndarray,
    node_ids: np.ndarray | None = None,
) -> np.ndarray:
    """Return each row's node index one level below ``node_ids``, or its leaf index if ``node_ids`` is omitted."""
    (feature_count, row_count), inputs = block.bins.shape, nodes["input"].astype(
        np.intp
    )
    is_numeric = (inputs != LEAF) & (inputs < feature_count)
    offsets = np.where(is_numeric, inputs * row_count, 0)
    cuts = np.where(is_numeric, nodes["cut"], np.uint8(MAX_BINS))
    left = first_child_indices(nodes)
    split_tickers = nodes["input"] - feature_count
    tickers = block.tickers.take(rows)
    node_ids, steps = (
        (np.zeros(len(rows), np.intp), tree_depth(nodes))
        if node_ids is None
        else (node_ids, 1)
    )
    for _ in range(steps):
        is_above = block.bins.take(offsets.take(node_ids) + rows) > cuts.take(node_ids)
        node_ids = left.take(node_ids) + (
            is_above | (tickers == split_tickers.take(node_ids))
        )
    return node_ids


def route_rows_to_leaves(
    block: BinnedBlock, nodes: np.ndarray, rows_by_path: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Route rows from their current nodes down to the leaves and return them by leaf path, preserving row order."""
    rows_by_path = dict(rows_by_path)
    feature_count = len(block.bins)
    for path, input_index, cut in nodes[["path", "input", "cut"]].tolist():
        if input_index != LEAF and path in rows_by_path:
            rows = rows_by_path.pop(path)
            if input_index < feature_count:
                goes_right = block.bins[input_index].take(rows) > cut
            else:
                goes_right = block.tickers.take(rows) == input_index - feature_count
            rows_by_path[2 * path], rows_by_path[2 * path + 1] = rows.compress(
                ~goes_right
            ), rows.compress(goes_right)
    return rows_by_path


def impurity_decrease(
    left: np.ndarray, right: np.ndarray, moments: np.ndarray
) -> np.ndarray:
    """Return the decrease in weighted squared error from a split. For two classes, the Gini decrease is twice this."""
    (weight_l, total_l), (weight_r, total_r) = (
        np.einsum("ij,jk->ik", moments, sums) for sums in (left, right)
    )
    return (total_l * weight_r - total_r * weight_l) ** 2 / (
        weight_l * weight_r * (weight_l + weight_r)
    )


def node_gains(nodes: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Return the impurity decrease at each node; 0 at a leaf."""
    gains = np.zeros(len(nodes))
    is_internal = nodes["input"] != LEAF
    left = first_child_indices(nodes)[is_internal]
    gains[is_internal] = impurity_decrease(
        nodes["sums"][left].T, nodes["sums"][left + 1].T, moments
    )
    return gains


def node_means(nodes: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Return the weighted mean target of each node."""
    weight, total = np.einsum("ij,kj->ik", moments, nodes["sums"])
    return total / weight


def split_level(
    nodes: np.ndarray,
    cells: np.ndarray,
    sums: np.ndarray,
    shape: tuple[int, int],
    moments: np.ndarray,
    min_rows: int,
) -> np.ndarray:
    """Split each node in the histogram at its highest-gain cell, if the gain is positive. Ties go to the lowest cell.

    ``shape`` is the feature count and the total input count. ``sums`` has one column per cell, and the cells of
    each node and input must be contiguous and in ascending order.
    """
    groups = cells // MAX_BINS
    cumulative = np.cumsum(sums, axis=1)
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    node_ids = groups // shape[1]
    prefix = cumulative - np.repeat(
        cumulative[:, starts] - sums[:, starts],
        np.diff(starts, append=len(cells)),
        axis=1,
    )
    valid = np.flatnonzero(
        (prefix[0] >= min_rows)
        & (nodes["sums"][:, 0].take(node_ids) - prefix[0] >= min_rows)
    )
    return apply_best_splits(
        nodes, cells.take(valid), prefix.take(valid, axis=1), shape, moments
    )


def best_gain_indices(gains: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
    """Return the indices of each node's highest positive gain, including ties."""
    max_gains = np.zeros(node_ids.max(initial=0) + 1)
    np.maximum.at(max_gains, node_ids, gains)
    return np.flatnonzero((gains == max_gains.take(node_ids)) & (gains > 0))


def apply_best_splits(
    nodes: np.ndarray,
    cells: np.ndarray,
    prefix_sums: np.ndarray,
    shape: tuple[int, int],
    moments: np.ndarray,
) -> np.ndarray:
    """Split nodes as in :func:`split_level`, given the valid candidate ``cells`` and their ``prefix_sums``."""
    feature_count, width = shape
    node_ids = cells // (MAX_BINS * width)
    remaining_sums = (
        np.ascontiguousarray(nodes["sums"].T).take(node_ids, axis=1) - prefix_sums
    )
    best = best_gain_indices(
        impurity_decrease(prefix_sums, remaining_sums, moments), node_ids
    )
    best = best[np.argsort(cells[best])]
    best = best[np.unique(node_ids[best], return_index=True)[1]]

    parents = node_ids[best]
    inputs = cells[best] // MAX_BINS % width
    child_sums = np.stack([prefix_sums[:, best].T, remaining_sums[:, best].T], axis=1)
    child_sums[inputs >= feature_count] = child_sums[inputs >= feature_count, ::-1]
    paths = 2 * nodes["path"][parents, None] + np.arange(2)
    grown_tree = np.concatenate(
        [nodes, make_leaves(paths.ravel(), child_sums.reshape(-1, len(prefix_sums)))]
    )
    grown_tree["input"][parents], grown_tree["cut"][parents] = (
        inputs,
        cells[best] % MAX_BINS,
    )
    return grown_tree
