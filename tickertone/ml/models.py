"""The three model families and their hyperparameters.

Logistic regression is the interpretable baseline. The two tree ensembles can capture
interactions of ticker, time, sentiment and volume; validation decides whether that is worth their complexity.
"""

import math
import threading
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.config import SEED
from tickertone.ml.binning import BinnedRows
from tickertone.ml.boosting import fit_boosted_trees
from tickertone.ml.forecasters import LinearForecaster, TreeForecaster
from tickertone.ml.forest import fit_forest, feature_subset_size
from tickertone.ml.logistic import fit_coefficients
from tickertone.ml.neighbors import EXACT_PROBES
from tickertone.ml.resampling import ClassSizes, resample
from tickertone.ml.scaling import Scaler
from tickertone.runtime import materialize
from tickertone.schemas import LABEL

_DEEPEST_TREE = 30


class TrainingSet:
    """Standardised, resampled training rows with class-balancing weights, reusable across fits."""

    def __init__(
        self,
        train_df: DataFrame,
        scaler: Scaler,
        resampling: str,
        probes: int | None = EXACT_PROBES,
    ):
        standardised_df = scaler.standardise(train_df).select(
            "sample_id", LABEL, "scaled", "indicators"
        )
        resampled_df = materialize(
            resample(standardised_df, scaler, resampling, probes=probes)
        )
        self.scaler = scaler
        self.sizes = ClassSizes.of(resampled_df)
        self.examples = resampled_df.withColumn(
            "weight", F.try_divide(F.lit(sum(self.sizes) / 2), self.sizes.for_label())
        )
        self._binned: BinnedRows | None = None
        self._lock = threading.Lock()

    @property
    def has_both_classes(self) -> bool:
        """Whether each class has at least one training row."""
        return min(self.sizes) > 0

    def binned(self) -> BinnedRows:
        """Return the binned examples for tree training, computed on first use and cached."""
        with self._lock:
            if self._binned is None:
                self._binned = BinnedRows.of(
                    self.examples, sum(self.sizes), self.scaler
                )
            return self._binned


@dataclass(frozen=True)
class Logistic:
    """Class-balanced logistic regression with a positive L2 penalty on the standardised coefficients."""

    l2_penalty: float = 1.0
    max_iterations: int = 2000

    def fit(self, training_set: TrainingSet) -> LinearForecaster:
        """Fit the model."""
        num_features = len(training_set.scaler.features)
        num_tickers = len(training_set.scaler.tickers)
        coefficients = fit_coefficients(
            training_set.examples,
            num_features,
            num_tickers,
            self.l2_penalty,
            self.max_iterations,
        ).tolist()
        intercept = coefficients.pop(num_features)
        return LinearForecaster(training_set.scaler, tuple(coefficients), intercept)


@dataclass(frozen=True)
class Forest:
    """A class-balanced random forest. ``max_depth=None`` uses the maximum supported depth of 30."""

    tree_count: int = 250
    max_depth: int | None = 10
    min_leaf_rows: int = 5
    inputs_per_split: str = "sqrt"
    seed: int = SEED

    def fit(self, training_set: TrainingSet) -> TreeForecaster:
        """Fit the model."""
        rows = training_set.binned()
        depth = self.max_depth or _DEEPEST_TREE
        if min(self.tree_count, depth, self.min_leaf_rows) < 1 or depth > _DEEPEST_TREE:
            raise ValueError(
                f"A forest needs positive sizes and at most {_DEEPEST_TREE} levels: {self}"
            )
        class_weights = [
            rows.size / 2 / class_size for class_size in training_set.sizes
        ]
        subset_size = feature_subset_size(
            self.inputs_per_split, rows.width, self.tree_count
        )
        model = fit_forest(
            rows,
            class_weights,
            self.tree_count,
            depth,
            self.min_leaf_rows,
            subset_size,
            self.seed,
        )
        return TreeForecaster(training_set.scaler, model)


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees on binned features, with log loss and unweighted rows.

    Training runs all ``max_rounds`` on the full training set. As in MLlib, trees grow level by level with no penalty
    on leaf values, so two hyperparameters are approximated. ``max_leaves`` maps to the smallest depth that allows
    that many leaves. ``l2_penalty``, which regularises small leaves, raises the minimum leaf size by that fraction.
    """

    learning_rate: float = 0.06
    max_rounds: int = 200
    max_leaves: int = 31
    l2_penalty: float = 0.05
    min_leaf_rows: int = 20
    seed: int = SEED

    def estimator(self) -> GBTClassifier:
        """Build the equivalent MLlib estimator, whose params control training and are kept on the fitted model."""
        return GBTClassifier(
            labelCol=LABEL,
            stepSize=self.learning_rate,
            maxIter=self.max_rounds,
            maxDepth=math.ceil(math.log2(self.max_leaves)),
            minInstancesPerNode=round(self.min_leaf_rows * (1 + self.l2_penalty)),
            seed=self.seed,
        )

    def fit(self, training_set: TrainingSet) -> TreeForecaster:
        """Fit the model."""
        return TreeForecaster(
            training_set.scaler,
            fit_boosted_trees(training_set.binned(), self.estimator()),
        )


ModelSettings = Logistic | Forest | Boosting

BASE_MODELS: dict[str, ModelSettings] = {
    "logistic_regression": Logistic(),
    "random_forest": Forest(),
    "hist_gradient_boosting": Boosting(),
}
