"""L2-regularised logistic regression using Newton's method, with one Spark aggregation per iteration.

The four prices are almost collinear with each other and with the ticker indicators. MLlib's first-order
solver therefore needs hundreds of passes, and more as the data grows; Newton's method needs under ten.
The indicators are one-hot encoded, so their block of the Hessian is diagonal, and the aggregates needed
per iteration grow only linearly with the number of tickers.

Coefficients are ordered as: features, intercept, indicators. The first two are the *dense* inputs.
"""

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.schemas import DOUBLE, LABEL, LONG, struct

log = logging.getLogger(__name__)

# The solver stops when a step's predicted improvement is less than this fraction of the objective.
_TOLERANCE = 1e-10


class _DerivativeSums(NamedTuple):
    """The Hessian's dense-input columns, the Hessian diagonal, the gradient and the total loss."""

    with_dense: np.ndarray
    with_itself: np.ndarray
    gradient: np.ndarray
    loss: float


def fit_coefficients(
    train_df: DataFrame,
    num_features: int,
    num_indicators: int,
    l2_penalty: float,
    max_iterations: int,
) -> np.ndarray:
    """Minimise the weighted log loss plus ``l2_penalty / 2`` times the squared coefficients, excluding the intercept.

    ``train_df`` must have ``scaled``, ``indicators``, ``weight`` and label columns. A step that overshoots is halved.
    """
    penalty = np.full(num_features + 1 + num_indicators, float(l2_penalty))
    penalty[num_features] = 0.0
    coefficients = np.zeros_like(penalty)
    step = np.zeros_like(penalty)
    best_objective = np.inf
    for _ in range(max_iterations):
        candidate = coefficients - step
        sums = _sum_derivatives(train_df, candidate, dense=num_features + 1)
        objective = sums.loss + penalty @ candidate**2 / 2
        if objective > best_objective * (1 + _TOLERANCE):
            step = step / 2
            continue
        coefficients = candidate
        best_objective = objective
        gradient = sums.gradient + penalty * candidate
        step = _newton_step(sums, gradient, penalty)
        if gradient @ step <= _TOLERANCE * objective:
            return coefficients - step
    log.warning(
        "The logistic regression did not converge in %d iterations", max_iterations
    )
    return coefficients


def _newton_step(
    sums: _DerivativeSums, gradient: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Solve for the step by eliminating the diagonal block first (a Schur complement)."""
    dense = sums.with_dense.shape[1]
    dense_block = sums.with_dense[:dense] + np.diag(penalty[:dense])
    cross_block = sums.with_dense[dense:]
    diagonal = sums.with_itself[dense:] + penalty[dense:]
    multipliers = cross_block.T / diagonal
    dense_step = np.linalg.solve(
        dense_block - multipliers @ cross_block,
        gradient[:dense] - multipliers @ gradient[dense:],
    )
    return np.concatenate(
        [dense_step, (gradient[dense:] - cross_block @ dense_step) / diagonal]
    )


def _sum_derivatives(
    train_df: DataFrame, coefficients: np.ndarray, dense: int
) -> _DerivativeSums:
    """Aggregate the derivatives and loss in one pass. Each task emits one row per input seen in its partition."""
    sum_cols = [*(f"with_{i}" for i in range(dense)), "with_itself", "gradient", "loss"]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(coefficients), len(sum_cols)))
        for batch in filter(len, batches):
            _accumulate_batch(sums, batch, coefficients, dense)
        nonzero_idx = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_idx, *sums[nonzero_idx].T], ["input_no", *sum_cols]
        )

    indicator_cols = F.map_keys("indicators").alias("places"), F.map_values(
        "indicators"
    ).alias("values")
    totals = (
        train_df.select(LABEL, "weight", "scaled", *indicator_cols)
        .mapInArrow(
            aggregate_partition,
            struct(input_no=LONG, **dict.fromkeys(sum_cols, DOUBLE)),
        )
        .groupBy("input_no")
        .sum(*sum_cols)
        .toArrow()
    )
    input_no, *columns = (column.to_numpy() for column in totals.columns)
    sums = np.zeros((len(coefficients), len(sum_cols)))
    sums[input_no] = np.column_stack(columns)
    return _DerivativeSums(
        sums[:, :dense], sums[:, dense], sums[:, dense + 1], sums[:, dense + 2].sum()
    )


def _accumulate_batch(
    sums: np.ndarray, batch: pa.RecordBatch, coefficients: np.ndarray, dense: int
) -> None:
    num_rows = len(batch)
    labels = batch[LABEL].to_numpy()
    weights = batch["weight"].to_numpy()
    dense_inputs = np.column_stack(
        [batch["scaled"].flatten().to_numpy().reshape(num_rows, -1), np.ones(num_rows)]
    )
    row_idx = batch["places"].value_parent_indices().to_numpy()
    input_idx = batch["places"].flatten().to_numpy() + dense
    values = batch["values"].flatten().to_numpy()

    margins = dense_inputs @ coefficients[:dense] + np.bincount(
        row_idx, values * coefficients[input_idx], num_rows
    )
    probabilities = np.exp(-np.logaddexp(0, -margins))
    residuals = weights * (probabilities - labels)
    hessians = weights * probabilities * (1 - probabilities)
    # A synthetic row may set two indicators. Using the sum of both values for each keeps the block diagonal and
    # only overestimates the Hessian, which shortens steps but does not change the minimum.
    terms = np.column_stack(
        [
            dense_inputs * hessians[:, None],
            np.bincount(row_idx, values, num_rows) * hessians,
            residuals,
        ]
    )
    sums[:dense, :-1] += dense_inputs.T @ terms
    np.add.at(sums[:, :-1], input_idx, values[:, None] * terms[row_idx])
    sums[0, -1] += weights @ (np.logaddexp(0, margins) - labels * margins)
