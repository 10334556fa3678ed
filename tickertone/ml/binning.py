"""Bin training rows for tree ensembles into cached blocks, with one byte per feature and one ticker index per row.

Ticker indicators are one-hot, so storing only the active index keeps row size independent of the ticker count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickertone.ml.scaling import Scaler
from tickertone.schemas import LABEL

MAX_BINS = 32
# About 9 MB of binned rows. For smaller blocks, task startup overhead exceeds the aggregation time.
BLOCK_ROWS = 250_000

# As in MLlib, bin edges are quantiles of a sample of about this many rows. All rows are still binned and used for training.
_BIN_EDGE_SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class BinnedBlock:
    """One partition of binned rows. ``bins`` has one row per feature; an out-of-range ticker index means no indicator."""

    number: int
    bins: np.ndarray
    tickers: np.ndarray
    labels: np.ndarray

    @cached_property
    def bin_pairs(self) -> np.ndarray:
        """The combined bin index of each consecutive pair of features. An unpaired last feature is padded with bin 0."""
        pairs = self.bins[::2] * np.uint16(MAX_BINS)
        pairs[: len(self.bins) // 2] += self.bins[1::2]
        return pairs

    @cached_property
    def row_cells(self) -> np.ndarray:
        """The flattened bin index ``feature * MAX_BINS + bin`` for each row and feature."""
        return (
            np.ascontiguousarray(self.bins.T)
            + np.arange(len(self.bins), dtype=np.int32) * MAX_BINS
        )

    @cached_property
    def by_ticker(self) -> np.ndarray:
        """The row indices, stably sorted by ticker."""
        return np.argsort(self.tickers, kind="stable")


@dataclass(frozen=True)
class BinnedRows:
    """A binned dataset of ``size`` rows in cached ``blocks``, with the upper bin edges of each input."""

    spark: SparkSession
    blocks: RDD
    size: int
    features: int
    edges: np.ndarray

    @classmethod
    def of(cls, examples: DataFrame, size: int, scaler: Scaler) -> "BinnedRows":
        """Bin the examples, partitioning and sorting by id so that a seed gives the same model on any cluster."""
        num_features = len(scaler.features)
        edges = _compute_bin_edges(examples, size, scaler)

        def bin_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = []
            for batch in filter(len, batches):
                bins = np.array(
                    list(
                        map(
                            np.searchsorted, edges, to_feature_matrix(batch["scaled"]).T
                        )
                    ),
                    np.uint8,
                )
                tickers = decode_ticker_indices(
                    batch["places"], batch["values"], edges[num_features:, 0]
                )
                chunks.append((bins, tickers, batch[LABEL].to_numpy().astype(np.uint8)))
            if chunks:
                columns = [
                    [np.hstack(column_chunks).tobytes()]
                    for column_chunks in zip(*chunks)
                ]
                yield pa.record_batch(columns, ["bins", "tickers", "labels"])

        def deserialize_blocks(
            index: int, rows: Iterator[Row]
        ) -> Iterator[BinnedBlock]:
            for row in rows:
                bins = np.frombuffer(row.bins, np.uint8).reshape(num_features, -1)
                yield BinnedBlock(
                    index,
                    bins,
                    np.frombuffer(row.tickers, np.int32),
                    np.frombuffer(row.labels, np.uint8),
                )

        partitioned = examples.repartition(math.ceil(size / BLOCK_ROWS), "example_id")
        ordered = partitioned.sortWithinPartitions(
            "example_id", LABEL, "scaled"
        ).select(LABEL, *input_columns())
        serialized = ordered.mapInArrow(
            bin_partition, "bins binary, tickers binary, labels binary"
        )
        blocks = serialized.rdd.mapPartitionsWithIndex(deserialize_blocks).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        blocks.count()
        return cls(examples.sparkSession, blocks, size, num_features, edges)

    @property
    def width(self) -> int:
        """The number of model inputs: the features plus one indicator per ticker."""
        return len(self.edges)


def input_columns() -> list[Column]:
    """Return the model inputs of standardised rows as the array columns ``scaled``, ``places`` and ``values``."""
    return [
        F.col("scaled"),
        F.map_keys("indicators").alias("places"),
        F.map_values("indicators").alias("values"),
    ]


def to_feature_matrix(scaled: pa.Array) -> np.ndarray:
    """Convert a non-empty array of feature vectors to a matrix with one column per feature."""
    return scaled.flatten().to_numpy().reshape(len(scaled), -1)


def decode_ticker_indices(
    indices: pa.Array, values: pa.Array, half_heights: np.ndarray
) -> np.ndarray:
    """Return the index of each row's indicator that exceeds its threshold in ``half_heights``.

    A synthetic row interpolated between two tickers is assigned to the nearer one.
    """
    row_indices = indices.value_parent_indices().to_numpy()
    flat_indices = indices.flatten().to_numpy()
    is_set = values.flatten().to_numpy() > half_heights[flat_indices]
    ticker_indices = np.full(len(indices), len(half_heights), np.int32)
    ticker_indices[row_indices[is_set]] = flat_indices[is_set]
    return ticker_indices


def _compute_bin_edges(examples: DataFrame, size: int, scaler: Scaler) -> np.ndarray:
    sample = (
        examples.filter(F.pmod("example_id", F.lit(size)) < _BIN_EDGE_SAMPLE_ROWS)
        .select("scaled")
        .toArrow()
    )
    edges = np.full((len(scaler.means), MAX_BINS), np.inf)
    edges[len(scaler.features) :, 0] = np.divide(scaler.indicator_heights, 2)
    if len(sample):
        for feature_edges, values in zip(
            edges, to_feature_matrix(sample["scaled"].combine_chunks()).T
        ):
            quantile_edges = _compute_quantile_edges(values)
            feature_edges[: len(quantile_edges)] = quantile_edges
    return edges


def _compute_quantile_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values that form at most ``MAX_BINS`` roughly equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= MAX_BINS:
        return midpoints
    cumulative_counts = np.cumsum(counts).tolist()
    split_indices = []
    for index, (current_count, next_count) in enumerate(
        zip(cumulative_counts, cumulative_counts[1:])
    ):
        target_count = (len(split_indices) + 1) * len(values) / MAX_BINS
        if abs(current_count - target_count) < abs(next_count - target_count):
            split_indices.append(index)
    return midpoints[split_indices]
