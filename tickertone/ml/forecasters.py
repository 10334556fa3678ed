"""Fitted models, each packaged with the input features and scaler used in training."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.ml.boosting import BoostedTrees
from tickertone.ml.forest_model import ForestModel
from tickertone.ml.metrics import predicted_class
from tickertone.ml.scaling import Scaler
from tickertone.ml.tree_inputs import TreeInputs
from tickertone.runtime import create_local_df, materialize
from tickertone.schemas import DOUBLE, INT, STRING, struct

COEFFICIENTS_SCHEMA = struct(input_name=STRING, coefficient=DOUBLE)
IMPORTANCES_SCHEMA = struct(importance_rank=INT, input_name=STRING, importance=DOUBLE)


@dataclass(frozen=True)
class LinearForecaster:
    """A logistic regression model with one coefficient per scaler input."""

    scaler: Scaler
    slopes: tuple[float, ...]
    intercept: float

    def score(self, signals: DataFrame) -> DataFrame:
        """Add ``probability`` (of an upward move) and ``prediction`` columns to a batch or streaming DataFrame."""
        terms = [
            f"({slope!r}D) * {term}"
            for slope, term in zip(self.slopes, self.scaler.feature_terms(signals))
        ]
        ticker_slopes = self.slopes[len(terms) :]
        ticker_effects = [
            slope * indicator
            for slope, indicator in zip(ticker_slopes, self.scaler.indicator_heights)
        ]
        margin = (
            F.expr(" + ".join(terms)) + F.zeroifnull("_ticker_value") + self.intercept
        )
        return _with_probability(
            self.scaler.join_tickers(signals, ticker_effects),
            1 / (1 + F.exp(-margin)),
            signals.columns,
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients, with the intercept adjusted as if the ticker indicators were also centred."""
        indicators = list(zip(self.slopes, self.scaler.means, self.scaler.scales))[
            len(self.scaler.features) :
        ]
        intercept = self.intercept + sum(
            slope * mean / scale for slope, mean, scale in indicators
        )
        coefficient_rows = [
            *zip(self.scaler.input_names, self.slopes),
            ("intercept", intercept),
        ]
        return create_local_df(spark, coefficient_rows, COEFFICIENTS_SCHEMA)


@dataclass(frozen=True)
class TreeForecaster:
    """A forecaster backed by a random forest, boosted trees or an MLlib tree ensemble."""

    scaler: Scaler
    ensemble: (
        ForestModel
        | BoostedTrees
        | RandomForestClassificationModel
        | GBTClassificationModel
    )

    @property
    def model(
        self,
    ) -> ForestModel | RandomForestClassificationModel | GBTClassificationModel:
        """The model used for saving and inspection. Boosted trees are converted to an MLlib model."""
        return (
            self.ensemble.mllib_model
            if isinstance(self.ensemble, BoostedTrees)
            else self.ensemble
        )

    def score(self, signals: DataFrame) -> DataFrame:
        """Add ``probability`` (of an upward move) and ``prediction`` columns to a batch or streaming DataFrame."""
        if isinstance(self.ensemble, ForestModel | BoostedTrees):
            return _with_probability(
                self.scaler.standardise(signals),
                self.ensemble.probability(),
                signals.columns,
            )
        positive_probability = vector_to_array(F.col("probability"))[1]
        return _with_probability(
            self.model.transform(self._vectors(signals)),
            positive_probability,
            signals.columns,
        )

    def losses_by_round(self, signals: DataFrame) -> list[float]:
        """Return the mean log loss after each boosting iteration. Only applies to boosted models."""
        # MLlib's loss is twice the negative log likelihood.
        return [
            loss / 2
            for loss in self.model.evaluateEachIteration(self._vectors(signals))
        ]

    def importances(self, spark: SparkSession, top_n: int = 20) -> DataFrame:
        """Return the ``top_n`` inputs ranked by feature importance (share of the impurity decrease)."""
        scores = self.model.featureImportances.toArray().tolist()
        top_inputs = sorted(
            zip(self.scaler.input_names, scores),
            key=lambda entry: (-entry[1], entry[0]),
        )[:top_n]
        return create_local_df(
            spark,
            [(rank, *entry) for rank, entry in enumerate(top_inputs, 1)],
            IMPORTANCES_SCHEMA,
        )

    def _vectors(self, signals: DataFrame) -> DataFrame:
        return self.scaler.standardise(signals).withColumn(
            "features", TreeInputs.of(self.scaler).vector()
        )


Forecaster = LinearForecaster | TreeForecaster


def score_if_fitted(forecaster: Forecaster | None, signals: DataFrame) -> DataFrame:
    """Score the signals, or return an empty DataFrame with the same output schema if there is no model."""
    if forecaster is None:
        return _with_probability(
            signals.limit(0), F.lit(None).cast("double"), signals.columns
        )
    return forecaster.score(signals)


def materialize_scores(
    forecasters: Sequence[Forecaster],
    signals: DataFrame,
    passthrough_cols: Sequence[str],
) -> list[DataFrame]:
    """Return one DataFrame per forecaster with ``passthrough_cols`` and ``probability``, materialized in one pass.

    Tree models fitted with the first forecaster's scaler also share the standardised rows.
    """
    scaler = forecasters[0].scaler
    score_cols = [f"_probability_{i}" for i in range(len(forecasters))]
    score_exprs = {}
    for name, forecaster in zip(score_cols, forecasters):
        ensemble = (
            forecaster.ensemble if isinstance(forecaster, TreeForecaster) else None
        )
        if (
            isinstance(ensemble, ForestModel | BoostedTrees)
            and forecaster.scaler is scaler
        ):
            score_exprs[name] = ensemble.probability()
        else:
            signals = (
                forecaster.score(signals)
                .drop("prediction")
                .withColumnRenamed("probability", name)
            )
    scores_df = materialize(
        scaler.standardise(signals)
        .withColumns(score_exprs)
        .select(*passthrough_cols, *score_cols)
    )
    return [
        scores_df.select(*passthrough_cols, F.col(name).alias("probability"))
        for name in score_cols
    ]


def _with_probability(
    df: DataFrame, probability: Column, passthrough_cols: list[str]
) -> DataFrame:
    return df.select(*passthrough_cols, probability.alias("probability")).withColumn(
        "prediction", predicted_class()
    )
