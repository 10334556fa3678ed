"""A fitted random forest stored as flat arrays, which stay small enough to broadcast even for deep trees."""

from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from tickertone.ml.binning import (
    BinnedRows,
    to_feature_matrix,
    input_columns,
    decode_ticker_indices,
)
from tickertone.ml.tree_nodes import (
    LEAF,
    tree_depth,
    first_child_indices,
    node_gains,
    node_means,
)
from tickertone.runtime import create_local_df
from tickertone.schemas import DOUBLE, INT, struct

_NODE_DTYPE = np.dtype([("input", "<i4"), ("first_child", "<i4"), ("value", "<f8")])
_SAVED_TREES_SCHEMA = struct(tree_no=INT, depth=INT, nodes=BinaryType())
_SAVED_INPUTS_SCHEMA = struct(
    half_heights=ArrayType(DOUBLE), importances=ArrayType(DOUBLE)
)


class ForestModel:
    """A forest of ``(depth, nodes)`` trees. A node's ``value`` is its split threshold or its leaf probability.

    Attributes shared with MLlib's ensemble models use MLlib's names.
    """

    def __init__(
        self,
        spark: SparkSession,
        trees: list[tuple[int, np.ndarray]],
        half_heights: np.ndarray,
        importances: np.ndarray,
    ):
        self.trees = trees
        self.numFeatures = len(importances)
        self.featureImportances = DenseVector(importances)
        self._spark = spark
        self._half_heights = half_heights

    @classmethod
    def of(
        cls, fitted_trees: Iterable[np.ndarray], rows: BinnedRows, moments: np.ndarray
    ) -> "ForestModel":
        """Build a model from trees fitted on ``rows``."""
        trees, importances = [], np.zeros(rows.width)
        for nodes in fitted_trees:
            trees.append(flatten_tree(nodes, rows.edges, node_means(nodes, moments)))
            is_internal = nodes["input"] != LEAF
            gains = node_gains(nodes, moments)[is_internal]
            np.add.at(importances, nodes["input"][is_internal], gains / gains.sum())
        return cls(
            rows.spark,
            trees,
            rows.edges[rows.features :, 0].copy(),
            importances / (importances.sum() or 1.0),
        )

    @classmethod
    def load(cls, path: str) -> "ForestModel":
        """Load a model written by :meth:`save`."""
        spark = SparkSession.active()
        saved_trees = sorted(
            spark.read.schema(_SAVED_TREES_SCHEMA).parquet(f"{path}/trees").collect()
        )
        input_metadata = (
            spark.read.schema(_SAVED_INPUTS_SCHEMA).parquet(f"{path}/inputs").first()
        )
        return cls(
            spark,
            [
                (tree.depth, np.frombuffer(tree.nodes, _NODE_DTYPE))
                for tree in saved_trees
            ],
            *map(np.array, input_metadata),
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        trees = [
            (tree_no, depth, nodes.tobytes())
            for tree_no, (depth, nodes) in enumerate(self.trees)
        ]
        input_metadata = (
            self._half_heights.tolist(),
            self.featureImportances.toArray().tolist(),
        )
        create_local_df(self._spark, trees, _SAVED_TREES_SCHEMA).write.parquet(
            f"{path}/trees"
        )
        create_local_df(
            self._spark, [input_metadata], _SAVED_INPUTS_SCHEMA
        ).write.parquet(f"{path}/inputs")

    def probability(self) -> Column:
        """Return the class 1 probability of each standardised row, averaged over all trees."""
        model_bc = self._shared

        @F.arrow_udf("double")
        def predict_probability(
            scaled: pa.Array, indicator_idx: pa.Array, indicator_values: pa.Array
        ) -> pa.Array:
            trees, half_heights = model_bc.value
            if not len(scaled):
                return pa.array([], pa.float64())
            features = to_feature_matrix(scaled)
            tickers = decode_ticker_indices(
                indicator_idx, indicator_values, half_heights
            )
            feature_columns = np.ascontiguousarray(features.T)
            return pa.array(
                sum(leaf_values(*tree, feature_columns, tickers) for tree in trees)
                / len(trees)
            )

        return predict_probability(*input_columns())

    @cached_property
    def _shared(self) -> Broadcast:
        return self._spark.sparkContext.broadcast((self.trees, self._half_heights))


def flatten_tree(
    nodes: np.ndarray, bin_edges: np.ndarray, values: np.ndarray
) -> tuple[int, np.ndarray]:
    """Convert a fitted tree to ``(depth, nodes)``, storing thresholds for splits and ``values`` entries for leaves."""
    tree = np.empty(len(nodes), _NODE_DTYPE)
    tree["input"], tree["first_child"] = nodes["input"], first_child_indices(nodes)
    tree["value"] = np.where(
        nodes["input"] != LEAF, bin_edges[nodes["input"], nodes["cut"]], values
    )
    return tree_depth(nodes), tree


def leaf_values(
    depth: int, nodes: np.ndarray, feature_columns: np.ndarray, tickers: np.ndarray
) -> np.ndarray:
    """Route each row through a flattened tree and return its leaf value."""
    (num_features, num_rows), feature_idx = feature_columns.shape, nodes[
        "input"
    ].astype(np.intp)
    is_numeric = (feature_idx != LEAF) & (feature_idx < num_features)
    offsets = np.where(is_numeric, feature_idx * num_rows, 0)
    thresholds = np.where(is_numeric, nodes["value"], np.inf)
    left_children = nodes["first_child"].astype(np.intp)
    split_tickers = nodes["input"] - num_features
    rows = np.arange(num_rows)
    node_idx = np.zeros(num_rows, np.intp)
    for _ in range(depth):
        exceeds_threshold = feature_columns.take(
            offsets.take(node_idx) + rows
        ) > thresholds.take(node_idx)
        node_idx = left_children.take(node_idx) + (
            exceeds_threshold | (tickers == split_tickers.take(node_idx))
        )
    return nodes["value"][node_idx]
