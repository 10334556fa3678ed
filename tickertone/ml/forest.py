"""Random forest training on binned blocks, based on Panda et al., "PLANET" (VLDB 2009).

One Spark job adds a level to all trees: each block builds a histogram per node and candidate feature, and the
histograms are merged per tree. Deep levels have more histogram cells than rows. So if a node is no larger than a
block and its rows take less space than its histograms would, the rows are instead shuffled to a single task, which
builds the entire subtree. A tree's small nodes are shuffled and built together, in batches smaller than two blocks.
All sampling is determined by the seed, the tree and the node, so both strategies give the same result.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import RDD

from tickertone.ml import binning
from tickertone.ml.binning import MAX_BINS, BinnedRows, BinnedBlock
from tickertone.ml.forest_model import ForestModel
from tickertone.ml.tree_nodes import (
    LEAF,
    tree_depth,
    best_gain_indices,
    impurity_decrease,
    make_leaves,
    route_rows_to_leaves,
    apply_best_splits,
    split_level,
)

_FEATURE_SUBSET_STRATEGIES = {
    "sqrt": math.sqrt,
    "log2": math.log2,
    "onethird": lambda width: width / 3,
    "all": lambda width: width,
}
# Each row appears in a bootstrap sample Poisson(1) times. The count is looked up with a random 16-bit integer.
_POISSON_THRESHOLDS = np.cumsum([2**16 / math.e / math.factorial(k) for k in range(10)])
_BRANCH_ROWS_PER_TASK = 1_000_000
# Within a task, a cell's three counts are packed as bit fields of one integer, so a single addition updates them all.
# No row is sampled more than eight times, so the fields hold up to ``_MAX_PACKED_ROWS`` rows without overflow.
_FIELD_BITS = 21
_FIELD_MASK = 2**_FIELD_BITS - 1
_MAX_PACKED_ROWS = _FIELD_MASK // 8
# Large arrays are processed in batches of this many cells, which fit in the CPU cache.
_CELLS_PER_BATCH = 2**15

# Cell IDs and, for each cell, its distinct row count and its bootstrap counts for class 0 and class 1.
_SparseHistogram = tuple[np.ndarray, np.ndarray]
# Group IDs (``node * width + feature``) and, for each group, a row of packed counts per bin.
_HistogramTable = tuple[np.ndarray, np.ndarray]
# Maps node indices and feature indices to a mask of whether each feature is a split candidate for its node.
_FeatureSelector = Callable[[np.ndarray, np.ndarray], np.ndarray]


def feature_subset_size(strategy: str, width: int, tree_count: int) -> int:
    """Return the number of candidate features per node. As in MLlib, ``strategy`` is a name, integer or fraction."""
    strategy = (
        ("sqrt" if tree_count > 1 else "all")
        if strategy.lower() == "auto"
        else strategy.lower()
    )
    if strategy in _FEATURE_SUBSET_STRATEGIES:
        return max(1, math.ceil(_FEATURE_SUBSET_STRATEGIES[strategy](width)))
    if strategy.isdigit() and int(strategy) > 0:
        return min(int(strategy), width)
    if not 0 < float(strategy) <= 1:
        raise ValueError(
            f"A share of the inputs must be above 0 and at most 1, not {strategy}"
        )
    return math.ceil(float(strategy) * width)


def fit_forest(
    rows: BinnedRows,
    class_weights: list[float],
    tree_count: int,
    depth: int,
    min_rows: int,
    tried: int,
    seed: int,
) -> ForestModel:
    """Fit each tree on a bootstrap sample of all rows, splitting by weighted Gini impurity."""
    moments = np.array([[0.0, *class_weights], [0.0, 0.0, class_weights[1]]])
    builder = _TreeBuilder(
        rows.features, rows.width, moments, depth, min_rows, tried, seed % 2**64
    )
    if rows.blocks.getNumPartitions() == 1 and rows.size <= _MAX_PACKED_ROWS:
        # Even the root fits in one block, and its rows are already in a single partition.
        trees_rdd = _each_tree(
            rows.blocks,
            range(tree_count),
            lambda block, i: [(i, builder.whole_tree(block, i))],
        )
        trees = dict(trees_rdd.collect())
    else:
        trees = _grow_by_level(rows.blocks, builder, tree_count)
    return ForestModel.of(
        (trees.pop(tree_no) for tree_no in range(tree_count)), rows, moments
    )


@dataclass(frozen=True)
class _TreeBuilder:
    """Forest hyperparameters and the tree-building steps that run in Spark tasks."""

    features: int
    width: int
    moments: np.ndarray
    depth: int
    min_rows: int
    tried: int
    seed: int

    def draws(self, block: BinnedBlock, tree_no: int) -> np.ndarray:
        """Return how many times each row appears in the tree's bootstrap sample."""
        rng = np.random.default_rng([self.seed, tree_no, block.number, 1])
        lookup = np.repeat(
            np.arange(len(_POISSON_THRESHOLDS)),
            np.diff(np.rint(_POISSON_THRESHOLDS), prepend=0).astype(int),
        )
        return lookup.astype(np.uint8).take(
            rng.integers(2**16, size=len(block.labels), dtype=np.uint16)
        )

    def is_open(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes at the deepest level that can still be split."""
        (rows, negatives, positives), level = nodes["sums"].T, tree_depth(nodes)
        return (
            (nodes["path"] >= 2**level)
            & (level < self.depth)
            & (rows >= 2 * self.min_rows)
            & (negatives * positives > 0)
        )

    def sums(
        self,
        block: BinnedBlock,
        draws: np.ndarray,
        tree_no: int,
        nodes: np.ndarray,
        rows: np.ndarray,
        node_idx: np.ndarray,
    ) -> _SparseHistogram:
        """Build a sparse histogram of ``rows`` per node and candidate feature. ``node_idx`` gives each row's node.

        Rows can be in any order, but this is by far the fastest when they are sorted by node and then by ticker.
        """
        is_run_start = _differs_from_previous(node_idx)
        is_run_start[::_MAX_PACKED_ROWS] = True
        run_nodes = node_idx[is_run_start]
        bounds = np.append(np.flatnonzero(is_run_start), len(node_idx))
        packed = _pack_counts(block.labels.take(rows), draws.take(rows))
        is_candidate = self._choice(
            tree_no, tree_depth(nodes), nodes["path"][run_nodes]
        )
        groups, table = self._feature_sums(block, rows, packed, bounds, is_candidate)
        nonzero_idx = np.flatnonzero(table != 0)
        ticker_cells, ticker_sums = self._ticker_sums(
            block.tickers.take(rows), packed, bounds, is_candidate, 1
        )
        runs, cells = np.divmod(
            np.append(_cell_ids(groups, nonzero_idx), ticker_cells),
            self.width * MAX_BINS,
        )
        sums = _unpack_counts(np.append(table.take(nonzero_idx), ticker_sums))
        return _merge_histograms(
            [(run_nodes.take(runs) * self.width * MAX_BINS + cells, sums)]
        )

    def split(self, nodes: np.ndarray, sums: _SparseHistogram) -> np.ndarray:
        """Return the tree extended by one level."""
        return split_level(
            nodes, *sums, (self.features, self.width), self.moments, self.min_rows
        )

    def branches(
        self,
        block: BinnedBlock,
        draws: np.ndarray,
        tree_no: int,
        rows_by_path: dict[int, np.ndarray],
    ) -> np.ndarray:
        """Build the subtree rooted at each path, given all of its in-bag rows sorted by ticker.

        At each level, rows stay grouped by node: left children, then right children, then that level's subtree roots.
        """
        all_packed = _pack_counts(block.labels, draws)
        finished = []
        nodes = make_leaves(np.arange(0), np.zeros((0, 3)))
        rows = np.arange(0)
        parent_histograms = np.zeros((0, self.features * MAX_BINS), np.int64)
        for level in range(self.depth):
            if paths := [path for path in rows_by_path if path >> level == 1]:
                totals = _unpack_counts(
                    np.array(
                        [all_packed.take(rows_by_path[path]).sum() for path in paths]
                    )
                )
                nodes = np.concatenate([nodes, make_leaves(np.array(paths), totals.T)])
                rows = np.concatenate([rows, *map(rows_by_path.get, paths)])
            if not len(nodes):
                continue
            bounds = np.append(0, np.cumsum(_node_row_counts(nodes)))
            packed = all_packed.take(rows)
            tickers = block.tickers.take(rows)
            is_candidate = self._choice(tree_no, level, nodes["path"])
            if self.tried < self.width:
                groups, table = self._feature_sums(
                    block, rows, packed, bounds, is_candidate
                )
            else:
                groups, table = self._all_feature_sums(
                    block, rows, packed, _node_row_counts(nodes), parent_histograms
                )
            cells, child_sums = self._ticker_sums(
                tickers, packed, bounds, is_candidate, self.min_rows
            )
            is_valid = (
                _node_row_counts(nodes).take(cells // (self.width * MAX_BINS))
                - (child_sums & _FIELD_MASK)
                >= self.min_rows
            )
            candidate_splits = (
                cells[is_valid],
                child_sums[is_valid],
            ), *self._leading_cuts(groups, table)
            cells, child_sums = map(np.concatenate, zip(*candidate_splits))
            expanded = apply_best_splits(
                nodes,
                cells,
                _unpack_counts(child_sums),
                (self.features, self.width),
                self.moments,
            )

            parents = expanded[: len(nodes)]
            siblings = expanded[len(nodes) :].reshape(-1, 2)
            is_active = self.is_open(expanded)[len(nodes) :].reshape(-1, 2).any(axis=1)
            finished += [parents, siblings[~is_active].ravel()]
            active_idx = np.flatnonzero(parents["input"] != LEAF)[is_active]
            nodes = siblings[is_active].T.ravel()
            rows = _partition_rows_by_child(block, parents, active_idx, rows, tickers)
            if self.tried >= self.width:
                parent_histograms = table.reshape(len(parents), -1)[active_idx]
        nodes = np.concatenate(finished)
        return nodes.take(np.argsort(nodes["path"]))

    def whole_tree(self, block: BinnedBlock, tree_no: int) -> np.ndarray:
        """Build an entire tree from a single block."""
        draws = self.draws(block, tree_no)
        return self.branches(block, draws, tree_no, {1: _in_bag_rows(block, draws)})

    def _choice(self, tree_no: int, level: int, paths: np.ndarray) -> _FeatureSelector:
        """Return a selector that gives each node a slice, at a random offset, of a per-level feature permutation."""
        rng = np.random.default_rng([self.seed, tree_no, level, 2])
        ranks = rng.permutation(self.width)
        hashes = paths.astype(np.uint64)
        for factor in rng.integers(2**64, size=2, dtype=np.uint64) | 1:
            hashes = hashes * factor ^ hashes * factor >> 32
        offsets = (hashes % self.width).astype(np.intp)
        return (
            lambda node_idx, feature_idx: (ranks[feature_idx] - offsets[node_idx])
            % self.width
            < self.tried
        )

    def _feature_sums(
        self,
        block: BinnedBlock,
        rows: np.ndarray,
        packed: np.ndarray,
        bounds: np.ndarray,
        is_candidate: _FeatureSelector,
    ) -> _HistogramTable:
        """Build histograms of the candidate numeric features. Consecutive ``bounds`` delimit each node's rows."""
        node_idx, feature_idx = np.nonzero(
            is_candidate(np.arange(len(bounds) - 1)[:, None], np.arange(self.features))
        )
        table = np.zeros((len(node_idx), MAX_BINS), np.int64)
        slices = list(map(slice, bounds.tolist(), bounds[1:].tolist()))
        for sums, node, feature in zip(table, node_idx.tolist(), feature_idx.tolist()):
            np.add.at(
                sums, block.bins[feature].take(rows[slices[node]]), packed[slices[node]]
            )
        return node_idx * self.width + feature_idx, table

    def _all_feature_sums(
        self,
        block: BinnedBlock,
        rows: np.ndarray,
        packed: np.ndarray,
        sizes: np.ndarray,
        parent_histograms: np.ndarray,
    ) -> _HistogramTable:
        """Build histograms of all numeric features, deriving the larger sibling's by histogram subtraction."""
        left, right = np.arange(2 * len(parent_histograms)).reshape(2, -1)
        larger = np.where(sizes[left] > sizes[right], left, right)
        needs_scan = np.ones(len(sizes), bool)
        needs_scan[larger] = False
        table = np.zeros((len(sizes), self.features * MAX_BINS), np.int64)
        scan_idx = np.flatnonzero(needs_scan.repeat(sizes))
        offsets = np.arange(0, table.size, table.shape[1]).repeat(sizes * needs_scan)
        rows = rows.take(scan_idx)
        packed = packed.take(scan_idx)
        for batch in _batch_slices(len(rows), self.features):
            cells = block.row_cells.take(rows[batch], axis=0).ravel() + offsets[
                batch
            ].repeat(self.features)
            np.add.at(table.ravel(), cells, packed[batch].repeat(self.features))
        table[larger] = parent_histograms - table[left + right - larger]
        return (
            np.arange(len(sizes))[:, None] * self.width + np.arange(self.features)
        ).ravel(), table.reshape(-1, MAX_BINS)

    def _ticker_sums(
        self,
        tickers: np.ndarray,
        packed: np.ndarray,
        bounds: np.ndarray,
        is_candidate: _FeatureSelector,
        min_run_length: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return cell IDs and packed counts for (node, candidate ticker) runs of at least ``min_run_length`` rows."""
        is_run_start = np.append(_differs_from_previous(tickers), True)
        is_run_start[bounds] = True
        run_bounds = np.flatnonzero(is_run_start)
        runs = np.flatnonzero(
            (np.diff(run_bounds) >= min_run_length)
            & (tickers.take(run_bounds[:-1]) < self.width - self.features)
        )
        starts = run_bounds.take(runs)
        node_idx = np.searchsorted(bounds, starts, "right") - 1
        feature_idx = self.features + tickers.take(starts)
        selected = np.flatnonzero(is_candidate(node_idx, feature_idx))
        starts = starts.take(selected)
        cumulative = np.cumsum(packed)
        sums = (
            cumulative.take(run_bounds.take(runs.take(selected) + 1) - 1)
            - cumulative.take(starts)
            + packed.take(starts)
        )
        return (node_idx * self.width + feature_idx).take(selected) * MAX_BINS, sums

    def _leading_cuts(
        self, groups: np.ndarray, table: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a shortlist of cells that includes each node's best valid splits, with cumulative packed counts."""
        for batch in _batch_slices(len(table), MAX_BINS):
            cumulative = np.cumsum(table[batch], axis=1)
            rows = cumulative & _FIELD_MASK
            totals = cumulative[:, -1].copy()
            is_valid = (
                (rows >= self.min_rows)
                & (rows <= rows[:, -1:] - self.min_rows)
                & (table[batch] != 0)
            )
            valid_idx = np.flatnonzero(is_valid)
            group_idx = valid_idx // MAX_BINS
            left_sums = cumulative.take(valid_idx)
            gains = impurity_decrease(
                _unpack_counts(left_sums),
                _unpack_counts(totals.take(group_idx) - left_sums),
                self.moments,
            )
            best = best_gain_indices(
                gains, (groups[batch] // self.width).take(group_idx)
            )
            yield _cell_ids(groups[batch], valid_idx.take(best)), left_sums.take(best)


def _pack_counts(labels: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Return each row's contribution to a cell's packed counts."""
    return (draws.astype(np.int64) << (labels + 1) * np.uint8(_FIELD_BITS)) + 1


def _unpack_counts(sums: np.ndarray) -> np.ndarray:
    return np.array(
        [
            sums & _FIELD_MASK,
            sums >> _FIELD_BITS & _FIELD_MASK,
            sums >> 2 * _FIELD_BITS,
        ],
        float,
    )


def _cell_ids(groups: np.ndarray, flat_idx: np.ndarray) -> np.ndarray:
    """Convert indices into a flattened histogram table to cell IDs."""
    return groups.take(flat_idx // MAX_BINS) * MAX_BINS + flat_idx % MAX_BINS


def _node_row_counts(nodes: np.ndarray) -> np.ndarray:
    return nodes["sums"][:, 0].astype(np.intp)


def _batch_slices(count: int, cells_per_item: int) -> Iterator[slice]:
    step = math.ceil(_CELLS_PER_BATCH / cells_per_item)
    return (slice(start, start + step) for start in range(0, count, step))


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def _in_bag_rows(block: BinnedBlock, draws: np.ndarray) -> np.ndarray:
    return block.by_ticker.compress(draws.take(block.by_ticker) > 0)


def _partition_rows_by_child(
    block: BinnedBlock,
    nodes: np.ndarray,
    active_idx: np.ndarray,
    rows: np.ndarray,
    tickers: np.ndarray,
) -> np.ndarray:
    """Given rows grouped by node, return the active nodes' left-child rows followed by their right-child rows."""
    if not len(active_idx):
        return rows[:0]
    (num_features, num_rows), sizes, feature_idx = (
        block.bins.shape,
        _node_row_counts(nodes),
        nodes["input"],
    )
    is_active = np.bincount(active_idx, minlength=len(nodes)) > 0
    is_numeric = is_active & (feature_idx < num_features)
    offsets = is_numeric * feature_idx.astype(np.intp) * num_rows
    split_bins = np.where(is_numeric, nodes["cut"], np.uint8(MAX_BINS))
    is_right = block.bins.take(offsets.repeat(sizes) + rows) > split_bins.repeat(sizes)
    is_right |= tickers == (feature_idx - num_features).repeat(sizes)
    is_active = is_active.repeat(sizes)
    return np.concatenate(
        [rows.compress(is_active & ~is_right), rows.compress(is_active & is_right)]
    )


def _grow_by_level(
    blocks: RDD, builder: _TreeBuilder, tree_count: int
) -> dict[int, np.ndarray]:
    counts_rdd = _each_tree(
        blocks,
        range(tree_count),
        lambda block, i: [(i, _root_counts(block, builder.draws(block, i)))],
    )
    roots = counts_rdd.reduceByKey(np.add, blocks.context.defaultParallelism).collect()
    trees = {tree_no: make_leaves(np.ones(1), sums[None]) for tree_no, sums in roots}
    subtree_roots = {tree_no: [] for tree_no in trees}
    for level in range(builder.depth):
        cells_per_node = builder.tried * (
            1 + (MAX_BINS - 1) * builder.features / builder.width
        )
        max_subtree_rows = min(
            binning.BLOCK_ROWS,
            blocks.getNumPartitions()
            * cells_per_node
            * 2 ** (builder.depth - level - 1),
        )
        large_nodes = {}
        for tree_no, nodes in trees.items():
            is_open = builder.is_open(nodes) & (tree_depth(nodes) == level)
            is_large = nodes["sums"][:, 0] > max_subtree_rows
            subtree_roots[tree_no] += np.flatnonzero(is_open & ~is_large).tolist()
            large_nodes[tree_no] = np.flatnonzero(is_open & is_large).tolist()
        if not any(large_nodes.values()):
            break
        trees |= _split_by_histograms(
            blocks,
            builder,
            {
                i: (trees[i], node_idx)
                for i, node_idx in large_nodes.items()
                if node_idx
            },
        )
    if pending := {
        tree_no: (trees[tree_no], node_idx)
        for tree_no, node_idx in subtree_roots.items()
        if node_idx
    }:
        trees |= _grow_branches(blocks, builder, pending)
    return trees


def _split_by_histograms(
    blocks: RDD, builder: _TreeBuilder, pending: dict[int, tuple]
) -> dict[int, np.ndarray]:
    """Split nodes using merged histograms. ``pending`` maps each tree number to its nodes and the indices to split."""
    pending_bc = blocks.context.broadcast(pending)

    def build_histogram(
        block: BinnedBlock, tree_no: int
    ) -> Iterator[tuple[int, _SparseHistogram]]:
        (nodes, node_idx), draws = pending_bc.value[tree_no], builder.draws(
            block, tree_no
        )
        yield tree_no, builder.sums(
            block,
            draws,
            tree_no,
            nodes,
            *_rows_at_leaves(block, draws, nodes, node_idx),
        )

    num_partitions = min(
        len(pending), max(blocks.getNumPartitions(), blocks.context.defaultParallelism)
    )
    histograms_rdd = _each_tree(blocks, pending, build_histogram).reduceByKey(
        lambda *parts: _merge_histograms(parts), num_partitions
    )
    trees = histograms_rdd.map(
        lambda entry: (entry[0], builder.split(pending_bc.value[entry[0]][0], entry[1]))
    ).collectAsMap()
    pending_bc.unpersist()
    return trees


def _grow_branches(
    blocks: RDD, builder: _TreeBuilder, pending: dict[int, tuple]
) -> dict[int, np.ndarray]:
    """Like :func:`_split_by_histograms`, but shuffle each node's rows to one task and build its entire subtree."""
    pending_bc = blocks.context.broadcast(pending)
    rows_per_batch = binning.BLOCK_ROWS

    def emit_batch_rows(block: BinnedBlock, tree_no: int) -> Iterator[tuple]:
        (nodes, node_idx), draws = pending_bc.value[tree_no], builder.draws(
            block, tree_no
        )
        rows_by_path = route_rows_to_leaves(
            block, nodes, {1: _in_bag_rows(block, draws)}
        )
        for batch_no, paths in enumerate(
            _batch_node_paths(nodes, node_idx, rows_per_batch)
        ):
            if len(rows := np.concatenate([rows_by_path[path] for path in paths])):
                columns = block.bins, block.tickers, block.labels, draws
                yield (tree_no, batch_no), [
                    values.take(rows, axis=-1) for values in columns
                ]

    def build_subtrees(entry: tuple) -> tuple[int, np.ndarray]:
        (tree_no, batch_no), (*columns, draws) = entry[0], map(
            np.hstack, zip(*entry[1])
        )
        (nodes, node_idx), block = pending_bc.value[tree_no], BinnedBlock(0, *columns)
        rows_by_path = route_rows_to_leaves(block, nodes, {1: block.by_ticker})
        paths = _batch_node_paths(nodes, node_idx, rows_per_batch)[batch_no]
        return tree_no, builder.branches(
            block, draws, tree_no, {path: rows_by_path[path] for path in paths}
        )

    def merge_subtrees(entry: tuple) -> tuple[int, np.ndarray]:
        nodes = np.concatenate([*entry[1], pending_bc.value[entry[0]][0]])
        return entry[0], nodes[np.unique(nodes["path"], return_index=True)[1]]

    parallelism = blocks.context.defaultParallelism
    num_shuffled_rows = sum(
        nodes["sums"][idx, 0].sum() for nodes, idx in pending.values()
    )
    batches_rdd = _each_tree(blocks, pending, emit_batch_rows).groupByKey(
        max(parallelism, math.ceil(num_shuffled_rows / _BRANCH_ROWS_PER_TASK))
    )
    trees = (
        batches_rdd.map(build_subtrees)
        .groupByKey(parallelism)
        .map(merge_subtrees)
        .collectAsMap()
    )
    pending_bc.unpersist()
    return trees


def _batch_node_paths(
    nodes: np.ndarray, node_idx: list[int], rows_per_batch: int
) -> list[list[int]]:
    """Group the paths of the nodes at ``node_idx`` into batches covering about ``rows_per_batch`` rows each."""
    sizes = _node_row_counts(nodes)[node_idx]
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // rows_per_batch)) + 1
    return [paths.tolist() for paths in np.split(nodes["path"][node_idx], starts)]


def _each_tree(
    blocks: RDD, numbers: Iterable[int], work: Callable[[BinnedBlock, int], Iterable]
) -> RDD:
    """Flat-map ``work`` over every (block, tree) pair.

    When there are few blocks, each is read by several tasks that handle different trees.
    """
    numbers, num_partitions = sorted(numbers), blocks.getNumPartitions()
    num_copies = min(
        len(numbers), math.ceil(2 * blocks.context.defaultParallelism / num_partitions)
    )

    def process_partition(
        partition_idx: int, partition: Iterator[BinnedBlock]
    ) -> Iterator:
        for block in partition:
            for tree_no in numbers[partition_idx // num_partitions :: num_copies]:
                yield from work(block, tree_no)

    return blocks.context.union([blocks] * num_copies).mapPartitionsWithIndex(
        process_partition
    )


def _rows_at_leaves(
    block: BinnedBlock, draws: np.ndarray, nodes: np.ndarray, leaf_idx: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the in-bag rows routed to the leaves at ``leaf_idx``, and each row's leaf index."""
    rows_by_path = route_rows_to_leaves(block, nodes, {1: _in_bag_rows(block, draws)})
    rows = [rows_by_path[path] for path in nodes["path"][leaf_idx].tolist()]
    return np.concatenate(rows), np.repeat(leaf_idx, list(map(len, rows)))


def _root_counts(block: BinnedBlock, draws: np.ndarray) -> np.ndarray:
    positives = (draws * block.labels).sum()
    return np.array(
        [np.count_nonzero(draws), draws.sum() - positives, positives], float
    )


def _merge_histograms(histograms: Iterable[_SparseHistogram]) -> _SparseHistogram:
    cells, sums = map(np.hstack, zip(*histograms))
    cells, inverse = np.unique(cells, return_inverse=True)
    return cells, np.stack(
        [np.bincount(inverse, values, len(cells)) for values in sums]
    )
