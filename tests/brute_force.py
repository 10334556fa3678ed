"""Simple, unoptimised single-machine reference implementations of the modelling steps."""

import math

import numpy as np
import pandas as pd

from tickertone.schemas import BASE_FEATURES


def split(
    rows: pd.DataFrame,
    order_by=("ts", "ticker", "target_type", "sample_id"),
    validation=True,
) -> pd.DataFrame:
    """Sort the rows and assign each to the train, validation or test split in ``split_name``."""
    test_size = math.ceil(len(rows) / 5)
    validation_size = math.ceil((len(rows) - test_size) / 4) if validation else 0
    split_names = ["train"] * (len(rows) - test_size - validation_size) + [
        "validation"
    ] * validation_size
    return rows.sort_values(list(order_by), ignore_index=True).assign(
        split_name=split_names + ["test"] * test_size
    )


def inputs(rows: pd.DataFrame, features=BASE_FEATURES, indicators=True) -> pd.DataFrame:
    """Build the dense feature matrix, standardised using statistics from the train split."""
    values = rows[list(features)].astype(float)
    if indicators:
        values = values.join(
            pd.get_dummies(rows["ticker"].str[1:], prefix="ticker", dtype=float)
        )
    train = values[rows["split_name"] == "train"]
    return (values - train.mean()) / train.std(ddof=0).where(
        train.min() < train.max(), 1.0
    )


class LogisticRegressionSolver:
    """Class-balanced, L2-regularised logistic regression, fitted on the train split with Newton's method."""

    def __init__(self, rows: pd.DataFrame, scaled_features: pd.DataFrame):
        self.names = [*scaled_features.columns, "intercept"]
        self._design = scaled_features.assign(intercept=1.0).to_numpy()
        is_train = (rows["split_name"] == "train").to_numpy()
        self._train = self._design[is_train]
        self._labels = rows["target_direction"][is_train].to_numpy(int)
        self._weights = (
            len(self._labels) / (2 * np.bincount(self._labels))[self._labels]
        )
        self._penalty = np.append(np.ones(scaled_features.shape[1]), 0.0)

    def objective(self, coefficients: np.ndarray) -> float:
        margins = self._train @ coefficients * (2 * self._labels - 1)
        return (
            self._weights @ np.logaddexp(0, -margins)
            + self._penalty @ coefficients**2 / 2
        )

    def minimiser(self) -> np.ndarray:
        coefficients = np.zeros(len(self.names))
        for _ in range(30):
            fitted = 1 / (1 + np.exp(-self._train @ coefficients))
            gradient = (
                self._train.T @ (self._weights * (fitted - self._labels))
                + self._penalty * coefficients
            )
            hessian = (
                self._train.T * self._weights * fitted * (1 - fitted)
            ) @ self._train + np.diag(self._penalty)
            coefficients -= np.linalg.solve(hessian, gradient)
        return coefficients

    def probabilities(self) -> np.ndarray:
        return 1 / (1 + np.exp(-self._design @ self.minimiser()))


def compute_logistic_scores(rows: pd.DataFrame, **input_options) -> pd.DataFrame:
    """Fit the exact solver on the train split and add its predicted ``probability`` to every row."""
    return rows.assign(
        probability=LogisticRegressionSolver(
            rows, inputs(rows, **input_options)
        ).probabilities()
    )


def compute_roc_auc(rows: pd.DataFrame) -> float:
    """Compute ROC AUC as the fraction of positive/negative pairs ranked correctly, counting ties as half."""
    positives, negatives = (
        rows.loc[rows["target_direction"] == label, "probability"].to_numpy()
        for label in (1, 0)
    )
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)


def neighbors(points: pd.DataFrame, k: int = 5) -> pd.DataFrame:
    """Find each row's ``k`` nearest neighbors, excluding itself, by brute force. ``points`` is indexed by ID."""
    ids = points.index.to_numpy()
    vectors = points.to_numpy()
    records = []
    for sample_id, vector in zip(ids, vectors):
        distances = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
        nearest = [
            i for i in np.lexsort((ids, distances.round(10))) if ids[i] != sample_id
        ][:k]
        records += [
            (sample_id, rank, ids[i], distances[i]) for rank, i in enumerate(nearest, 1)
        ]
    return pd.DataFrame(
        records, columns=["sample_id", "neighbor_rank", "neighbor_id", "distance"]
    )
