"""Gradient boosting on binned blocks, with one Spark aggregation per tree level.

Trees follow the same rules as MLlib's ``GBTClassifier`` and can be exported as an MLlib model. MLlib scans every
ticker indicator for each row and level; this implementation reads only the row's features and its ticker index.
"""

import json
from collections.abc import Callable
from functools import cached_property
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.ml.binning import (
    MAX_BINS,
    BinnedRows,
    BinnedBlock,
    input_columns,
    decode_ticker_indices,
)
from tickertone.ml.forest_model import flatten_tree, leaf_values
from tickertone.ml.tree_nodes import (
    LEAF,
    tree_depth,
    descend,
    first_child_indices,
    make_leaves,
    node_gains,
    node_means,
    route_rows_to_leaves,
    split_level,
)
from tickertone.runtime import (
    create_local_df,
    run_concurrently,
    new_scratch_path,
    get_checkpoint_dir,
)
from tickertone.schemas import DOUBLE, INT, STRING, struct

# Node statistics are the row count and residual sum. Every row has weight 1.
_MOMENTS = np.eye(2)
_ROUNDS_PER_CHECKPOINT = 25
# Above this many histogram cells across all blocks, partially aggregate on the executors with treeReduce.
_CELLS_FETCHED_AT_ONCE = 4_000_000

# Takes a tree and the indices of some of its deepest nodes; returns histograms of shape (2, nodes, cells).
_HistogramAggregator = Callable[[np.ndarray, np.ndarray], np.ndarray]


class BoostedTrees:
    """Fitted trees and their step sizes. Scores match the equivalent MLlib model without having to build it."""

    def __init__(
        self,
        rows: BinnedRows,
        estimator: GBTClassifier,
        trees: list[np.ndarray],
        steps: list[float],
    ):
        self._spark = rows.spark
        self._edges = rows.edges
        self._features = rows.features
        self._estimator = estimator
        self._trees = trees
        self._steps = steps

    @cached_property
    def mllib_model(self) -> GBTClassificationModel:
        """The equivalent MLlib model. Built lazily because the conversion takes several Spark jobs."""
        return _to_mllib_model(
            self._spark, self._edges, self._estimator, self._trees, self._steps
        )

    def probability(self) -> Column:
        """Return a column with the probability of class 1 for each standardised row."""
        broadcast_model = self._shared

        @F.arrow_udf("double")
        def predict_probability(
            scaled: pa.Array, indices: pa.Array, values: pa.Array
        ) -> pa.Array:
            trees, ticker_thresholds = broadcast_model.value
            if not len(scaled):
                return pa.array([], pa.float64())
            # Match MLlib's vectors: null is treated as 0, and NaN is greater than every threshold.
            features = np.fmin(
                scaled.flatten().fill_null(0.0).to_numpy(), np.inf
            ).reshape(len(scaled), -1)
            by_feature = np.ascontiguousarray(features.T)
            tickers = decode_ticker_indices(indices, values, ticker_thresholds)
            margins = sum(leaf_values(*tree, by_feature, tickers) for tree in trees)
            return pa.array((1 + np.tanh(margins)) / 2)

        return predict_probability(*input_columns())

    @cached_property
    def _shared(self) -> Broadcast:
        weighted_trees = zip(self._trees, self._steps)
        trees = [
            flatten_tree(tree, self._edges, step * node_means(tree, _MOMENTS))
            for tree, step in weighted_trees
        ]
        return self._spark.sparkContext.broadcast(
            (trees, self._edges[self._features :, 0].copy())
        )


def fit_boosted_trees(rows: BinnedRows, estimator: GBTClassifier) -> BoostedTrees:
    """Fit boosted trees on all rows using the estimator's iteration count, step size, depth and minimum leaf size."""
    steps = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
    depth = estimator.getMaxDepth()
    min_rows = estimator.getMinInstancesPerNode()
    shape = (rows.features, rows.width)
    # Residuals are rounded to multiples of this unit, so their sums are exact and independent of summation order.
    residual_unit = 2.0 ** ((4 * rows.size * (rows.features + 1)).bit_length() - 53)
    histogram_size = rows.features * MAX_BINS + rows.width - rows.features + 1

    def fit_tree(aggregate_histograms: _HistogramAggregator) -> np.ndarray:
        return _grow_tree(aggregate_histograms, shape, depth, min_rows)

    if rows.blocks.getNumPartitions() == 1:
        # A single block needs no cross-partition aggregation, so the whole fit runs in one task.
        [trees] = rows.blocks.map(
            lambda block: _boost_block(
                block, steps, residual_unit, fit_tree, histogram_size
            )
        ).collect()
    else:
        get_checkpoint_dir(rows.spark)
        trees = _boost_blocks(
            rows.blocks, steps, residual_unit, fit_tree, histogram_size
        )
    return BoostedTrees(rows, estimator, trees, steps)


def _boost_blocks(
    blocks: RDD,
    steps: list[float],
    residual_unit: float,
    fit_tree: Callable,
    histogram_size: int,
) -> list[np.ndarray]:
    """Run distributed boosting. Blocks are cached with their margins, and only histograms leave the executors."""

    def aggregate_histograms(nodes: np.ndarray, node_indices: np.ndarray) -> np.ndarray:
        def compute_histograms(block_state: tuple) -> np.ndarray:
            block, _, residuals = block_state
            rows_by_path = route_rows_to_leaves(
                block, nodes, {1: np.arange(len(residuals))}
            )
            return _block_histograms(
                block,
                residuals,
                [rows_by_path[path] for path in nodes["path"][node_indices]],
                histogram_size,
            )

        is_small = (
            blocks.getNumPartitions() * len(node_indices) * histogram_size
            <= _CELLS_FETCHED_AT_ONCE
        )
        return (
            state.map(compute_histograms).reduce(add)
            if is_small
            else state.map(compute_histograms).treeReduce(add)
        )

    def make_margin_updater(tree: np.ndarray, step: float) -> Callable[[tuple], tuple]:
        return lambda block_state: _update_margins(
            *block_state[:2],
            tree,
            _leaf_indices(block_state[0], tree),
            step,
            residual_unit,
        )

    state, previous_state, trees = blocks.map(_init_boosting_state), None, []
    for iteration, step in enumerate(steps, 1):
        state.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if iteration % _ROUNDS_PER_CHECKPOINT == 0 and iteration < len(steps):
            state.checkpoint()
        trees.append(fit_tree(aggregate_histograms))
        if previous_state is not None:
            previous_state.unpersist()
        previous_state, state = state, state.map(make_margin_updater(trees[-1], step))
    previous_state.unpersist()
    return trees


def _boost_block(
    block: BinnedBlock,
    steps: list[float],
    residual_unit: float,
    fit_tree: Callable,
    histogram_size: int,
) -> list[np.ndarray]:
    def aggregate_histograms(nodes: np.ndarray, node_indices: np.ndarray) -> np.ndarray:
        nonlocal rows_by_path
        rows_by_path = route_rows_to_leaves(block, nodes, rows_by_path)
        return _block_histograms(
            block,
            residuals,
            [rows_by_path[path] for path in nodes["path"][node_indices]],
            histogram_size,
        )

    (_, margins, residuals), all_rows, trees = (
        _init_boosting_state(block),
        np.arange(len(block.labels)),
        [],
    )
    leaf_indices = np.empty_like(all_rows)
    for step in steps:
        rows_by_path = {1: all_rows}
        trees.append(tree := fit_tree(aggregate_histograms))
        rows_by_path = route_rows_to_leaves(block, tree, rows_by_path)
        for leaf_index, rows in zip(
            np.searchsorted(tree["path"], list(rows_by_path)), rows_by_path.values()
        ):
            leaf_indices[rows] = leaf_index
        _, margins, residuals = _update_margins(
            block, margins, tree, leaf_indices, step, residual_unit
        )
    return trees


def _init_boosting_state(
    block: BinnedBlock,
) -> tuple[BinnedBlock, np.ndarray, np.ndarray]:
    """Return the initial (block, margins, residuals). The first tree is fitted to labels encoded as -1 and 1."""
    return block, np.zeros(len(block.labels)), 2.0 * block.labels - 1


def _update_margins(
    block: BinnedBlock,
    margins: np.ndarray,
    tree: np.ndarray,
    leaf_indices: np.ndarray,
    step: float,
    residual_unit: float,
) -> tuple[BinnedBlock, np.ndarray, np.ndarray]:
    """Return the boosting state after adding a tree. Margins are half the log odds; the loss is twice the log loss."""
    margins = margins + (step * node_means(tree, _MOMENTS)).take(leaf_indices)
    signed_labels = 2.0 * block.labels - 1
    return (
        block,
        margins,
        np.rint(2 * (signed_labels - np.tanh(margins)) / residual_unit) * residual_unit,
    )


def _leaf_indices(block: BinnedBlock, nodes: np.ndarray) -> np.ndarray:
    return descend(block, nodes, np.arange(len(block.labels)))


def _block_histograms(
    block: BinnedBlock,
    residuals: np.ndarray,
    node_rows: list[np.ndarray],
    histogram_size: int,
) -> np.ndarray:
    """Compute each node's row counts and residual sums per feature bin, followed by those per ticker."""
    histograms = np.zeros((len(node_rows), histogram_size), complex)
    num_feature_bins = len(block.bins) * MAX_BINS
    for histogram, rows in zip(histograms, node_rows):
        # Pack the count and residual into a complex number so that one scatter-add accumulates both.
        row_stats = np.ones(len(rows), complex)
        row_stats.imag = residuals.take(rows)
        np.add.at(histogram[num_feature_bins:], block.tickers.take(rows), row_stats)
        if len(rows) > MAX_BINS**2:
            histogram[:num_feature_bins] = _paired_feature_histograms(
                block, rows, row_stats
            )[:num_feature_bins]
        else:
            cells = (
                block.bins.take(rows, axis=1)
                + np.arange(0, num_feature_bins, MAX_BINS)[:, None]
            )
            np.add.at(histogram, cells.ravel(), np.tile(row_stats, len(cells)))
    return np.stack([histograms.real, histograms.imag])


def _paired_feature_histograms(
    block: BinnedBlock, rows: np.ndarray, row_stats: np.ndarray
) -> np.ndarray:
    """Compute per-feature histograms as the marginals of joint histograms, using one pass per pair of features."""
    joint_histograms = np.zeros((len(block.bin_pairs), MAX_BINS, MAX_BINS), complex)
    for histogram, pairs in zip(joint_histograms, block.bin_pairs):
        np.add.at(
            histogram.ravel(),
            pairs if len(rows) == len(pairs) else pairs.take(rows),
            row_stats,
        )
    return np.hstack(
        [joint_histograms.sum(axis=2), joint_histograms.sum(axis=1)]
    ).ravel()


def _grow_tree(
    aggregate_histograms: _HistogramAggregator,
    shape: tuple[int, int],
    depth: int,
    min_rows: int,
) -> np.ndarray:
    """Grow a tree level by level. Aggregate only the smaller sibling and derive the other by histogram subtraction."""
    num_features, num_inputs = shape
    cell_offsets = np.concatenate(
        [
            np.arange(num_features * MAX_BINS),
            np.arange(num_features, num_inputs) * MAX_BINS,
        ]
    )
    nodes = make_leaves(np.ones(1), np.zeros((1, 2)))
    frontier = np.arange(1)
    histograms = aggregate_histograms(nodes, frontier)
    nodes["sums"] = histograms[:, 0, :MAX_BINS].sum(axis=1)
    while tree_depth(nodes) < depth:
        frontier_indices, bin_indices = np.nonzero(
            histograms[0, :, : len(cell_offsets)]
        )
        cells = (
            frontier[frontier_indices] * num_inputs * MAX_BINS
            + cell_offsets[bin_indices]
        )
        previous_size = len(nodes)
        nodes = split_level(
            nodes,
            cells,
            histograms[:, frontier_indices, bin_indices],
            shape,
            _MOMENTS,
            min_rows,
        )
        if len(nodes) == previous_size or tree_depth(nodes) == depth:
            break
        was_split = nodes["input"][frontier] != LEAF
        left_children = first_child_indices(nodes)[frontier[was_split]]
        right_is_smaller = (
            nodes["sums"][left_children + 1, 0] < nodes["sums"][left_children, 0]
        )
        smaller_histograms = aggregate_histograms(
            nodes, left_children + right_is_smaller
        )
        frontier = np.concatenate(
            [left_children + right_is_smaller, left_children + ~right_is_smaller]
        )
        histograms = np.concatenate(
            [smaller_histograms, histograms[:, was_split] - smaller_histograms], axis=1
        )
    return nodes


def _to_mllib_model(
    spark: SparkSession,
    edges: np.ndarray,
    estimator: GBTClassifier,
    trees: list[np.ndarray],
    steps: list[float],
) -> GBTClassificationModel:
    """Write the trees in MLlib's saved-model format and load them back, as MLlib has no other way to import trees."""
    model_path = new_scratch_path(spark, "boosted-trees")

    def build_metadata(class_name: str, uid: str, params: dict, **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": uid,
        }
        return json.dumps(header | {"paramMap": params, "defaultParamMap": {}} | sizes)

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    sizes = {"numFeatures": len(edges), "numTrees": len(trees)}
    model_metadata = [
        (
            build_metadata(
                "classification.GBTClassificationModel", estimator.uid, params, **sizes
            ),
        )
    ]
    tree_metadata = [
        (
            tree_id,
            build_metadata(
                "regression.DecisionTreeRegressionModel", f"tree_{tree_id}", {}
            ),
            step,
        )
        for tree_id, step in enumerate(steps)
    ]
    tree_metadata_df = create_local_df(
        spark, tree_metadata, struct(treeID=INT, metadata=STRING, weights=DOUBLE)
    )
    run_concurrently(
        spark,
        lambda: create_local_df(spark, model_metadata, struct(value=STRING)).write.text(
            f"{model_path}/metadata"
        ),
        lambda: tree_metadata_df.coalesce(1).write.parquet(
            f"{model_path}/treesMetadata"
        ),
        lambda: _node_table(spark, edges, trees)
        .coalesce(1)
        .write.parquet(f"{model_path}/data"),
    )
    return GBTClassificationModel.load(model_path)


def _node_table(
    spark: SparkSession, edges: np.ndarray, trees: list[np.ndarray]
) -> DataFrame:
    """Build MLlib's node table. Impurities are NaN: squared residuals do not affect splits and are not aggregated."""
    tree_tables = [
        pa.table(
            {
                "tree": np.full(len(tree), tree_id, np.int32),
                "id": np.arange(len(tree), dtype=np.int32),
                "first": first_child_indices(tree).astype(np.int32),
                "input": tree["input"].copy(),
                "edge": edges[tree["input"], tree["cut"]],
                "rows": tree["sums"][:, 0].copy(),
                "mean": node_means(tree, _MOMENTS),
                "gain": node_gains(tree, _MOMENTS),
            }
        )
        for tree_id, tree in enumerate(trees)
    ]
    is_split = F.col("input") != LEAF
    nan = F.lit(float("nan"))
    split = F.struct(
        F.col("input").alias("featureIndex"),
        F.when(is_split, F.array("edge"))
        .otherwise(F.array())
        .alias("leftCategoriesOrThreshold"),
        F.lit(-1).alias("numCategories"),
    )
    node = F.struct(
        "id",
        F.col("mean").alias("prediction"),
        nan.alias("impurity"),
        F.array("rows", F.col("mean") * F.col("rows"), nan).alias("impurityStats"),
        F.col("rows").cast("long").alias("rawCount"),
        F.when(is_split, F.col("gain") / F.col("rows")).otherwise(-1.0).alias("gain"),
        F.when(is_split, F.col("first")).otherwise(-1).alias("leftChild"),
        F.when(is_split, F.col("first") + 1).otherwise(-1).alias("rightChild"),
        split.alias("split"),
    )
    nodes_df = spark.createDataFrame(pa.concat_tables(tree_tables).combine_chunks())
    return nodes_df.select(F.col("tree").alias("treeID"), node.alias("nodeData"))
