import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from tests.builders import make_signal_table, signals
from tickertone.ml import binning, forest
from tickertone.ml.binning import BinnedBlock
from tickertone.ml.models import Forest
from tickertone.ml.study import combined_study
from tickertone.ml.tree_nodes import LEAF, tree_depth, descend, make_leaves

MOMENTS = np.array([[0, 2.0, 0.5], [0, 0, 0.5]])


def make_random_block(num_rows, features=6, num_tickers=10):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 8, (features, num_rows), np.uint8)
    ticker_ids = rng.integers(0, num_tickers + 1, num_rows, np.int32)
    return BinnedBlock(
        0,
        bins,
        ticker_ids,
        (rng.random(num_rows) < bins[1] / 10 + (ticker_ids == 2)).astype(np.uint8),
    )


def test_every_split_minimises_weighted_gini():
    block = make_random_block(600)
    builder = forest._TreeBuilder(6, 16, MOMENTS, depth=5, min_rows=5, tried=16, seed=1)
    nodes = builder.whole_tree(block, 0)
    bootstrap_counts = builder.draws(block, 0)
    split_masks = {
        (feature, threshold): block.bins[feature] > threshold
        for feature in range(6)
        for threshold in range(8)
    }
    split_masks |= {(6 + ticker, 0): block.tickers == ticker for ticker in range(10)}

    def gini(mask):
        weights = (
            np.bincount(block.labels[mask], bootstrap_counts[mask], 2) * MOMENTS[0, 1:]
        )
        return 2 * weights.prod() / weights.sum() if mask.sum() >= 5 else np.inf

    node_masks = {1: bootstrap_counts > 0}
    for path, feature, threshold, sums in nodes.tolist():
        mask = node_masks[path]
        impurities = {
            split: gini(mask & right_mask) + gini(mask & ~right_mask)
            for split, right_mask in split_masks.items()
        }
        assert sums[0] == mask.sum()
        if feature == LEAF:
            assert path >= 32 or min(impurities.values()) >= gini(mask) - 1e-9
        else:
            assert impurities[feature, threshold] == pytest.approx(
                min(impurities.values())
            )
            node_masks |= {
                2 * path: mask & ~split_masks[feature, threshold],
                2 * path + 1: mask & split_masks[feature, threshold],
            }
    assert tree_depth(nodes) == 5 and (nodes["input"] >= 6).any()
    sampled_rows = np.flatnonzero(bootstrap_counts)
    assert all(
        node_masks[path][row]
        for row, path in zip(
            sampled_rows, nodes["path"][descend(block, nodes, sampled_rows)]
        )
    )


def test_bootstraps_rows_per_tree_and_samples_features_per_node():
    block = make_random_block(50_000)
    builder = forest._TreeBuilder(6, 16, MOMENTS, depth=9, min_rows=1, tried=4, seed=1)
    bootstrap_counts = builder.draws(block, 0)
    rows = np.arange(50_000)
    assert np.cov(bootstrap_counts, builder.draws(block, 1)) == pytest.approx(
        np.eye(2), abs=0.03
    )
    cells, _ = builder.sums(
        block,
        bootstrap_counts,
        0,
        make_leaves(np.arange(64, 128), np.zeros((64, 3))),
        rows,
        rows % 64,
    )
    node_indices, feature_indices = np.divmod(np.unique(cells // binning.MAX_BINS), 16)
    assert np.bincount(node_indices).tolist() == [4] * 64 and set(
        feature_indices
    ) == set(range(16))


def test_distributed_and_local_splitting_produce_identical_trees(spark, monkeypatch):
    study = combined_study(spark.createDataFrame(make_signal_table(signals(1000))))
    fitted_forests = []
    for block_rows in (200, 1, 1000):
        monkeypatch.setattr(binning, "BLOCK_ROWS", block_rows)
        fitted_forests.append(
            [
                nodes.tolist()
                for _, nodes in study.fit(Forest(tree_count=3, max_depth=5)).model.trees
            ]
        )
    assert (
        fitted_forests[0] == fitted_forests[1] == fitted_forests[2]
        and min(map(len, fitted_forests[0])) > 15
    )


def test_peak_memory_with_all_features_stays_near_one_level_of_histograms():
    block = make_random_block(60_000, features=32)
    builder = forest._TreeBuilder(32, 42, MOMENTS, 30, 10, tried=42, seed=1)
    block.bins[2:] = np.random.default_rng(4).integers(
        0, binning.MAX_BINS, block.bins[2:].shape
    )
    builder.whole_tree(block, 0)
    tracemalloc.start()
    try:
        nodes = builder.whole_tree(block, 1)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    max_level_width = np.bincount(np.log2(nodes["path"]).astype(int)).max()
    assert peak_bytes < 5 * max_level_width * 32 * binning.MAX_BINS * 8


def test_histogram_sums_are_exact_for_oversized_block_of_duplicate_rows():
    num_rows = 300_000
    builder = forest._TreeBuilder(1, 2, MOMENTS, depth=1, min_rows=1, tried=2, seed=1)
    block = BinnedBlock(
        0,
        np.zeros((1, num_rows), np.uint8),
        np.zeros(num_rows, np.int32),
        np.zeros(num_rows, np.uint8),
    )
    root = make_leaves(np.ones(1), np.zeros((1, 3)))
    rows = np.arange(num_rows)
    cells, sums = builder.sums(
        block, np.full(num_rows, 8, np.uint8), 0, root, rows, np.zeros_like(rows)
    )
    assert (
        cells.tolist() == [0, binning.MAX_BINS]
        and sums.T.tolist() == [[num_rows, 8 * num_rows, 0]] * 2
    )


def test_small_nodes_are_shuffled_as_one_group_per_tree(spark, monkeypatch):
    block = make_random_block(5000)
    builder = forest._TreeBuilder(6, 16, MOMENTS, depth=7, min_rows=5, tried=8, seed=1)
    partial_tree = replace(builder, depth=4).whole_tree(block, 0)
    shuffled_rdds = []
    original_each_tree = forest._each_tree
    monkeypatch.setattr(
        forest,
        "_each_tree",
        lambda *args: shuffled_rdds.append(original_each_tree(*args))
        or shuffled_rdds[-1],
    )
    open_node_indices = np.flatnonzero(builder.is_open(partial_tree)).tolist()
    trees = forest._grow_branches(
        spark.sparkContext.parallelize([block], 1),
        builder,
        {0: (partial_tree, open_node_indices)},
    )
    np.testing.assert_array_equal(trees[0], builder.whole_tree(block, 0))
    assert len(open_node_indices) > 5 and shuffled_rdds[0].count() == 1
