"""Preparation of signals for modelling: splitting, scaling and on-demand resampling."""

import threading
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.config import MODEL_SCOPES, TEST_FRACTION, VALIDATION_FRACTION
from tickertone.ml.forecasters import Forecaster
from tickertone.ml.models import ModelSettings, TrainingSet
from tickertone.ml.neighbors import EXACT_PROBES
from tickertone.ml.resampling import check_resampling
from tickertone.ml.scaling import Scaler, check_inputs, model_tickers
from tickertone.ml.split import (
    SIGNAL_ORDER,
    Fold,
    Split,
    filter_by_scope,
    split_in_order,
)
from tickertone.runtime import map_concurrently
from tickertone.schemas import BASE_FEATURES


class Study:
    """A split and the scaler fitted on its training set. Multiple threads can fit models on it concurrently.

    ``probes`` configures the nearest-neighbour search used by SMOTE.
    """

    def __init__(
        self,
        split: Split,
        features: Sequence[str] = BASE_FEATURES,
        tickers: Sequence[str] = (),
        probes: int | None = EXACT_PROBES,
    ):
        self.split = split
        self._reach = probes
        self.scaler = Scaler.fit(split.train, features, tickers)
        self._training_sets: dict[tuple, TrainingSet] = {}
        self._locks: dict[tuple, threading.Lock] = defaultdict(threading.Lock)

    def fit(
        self,
        settings: ModelSettings,
        resampling: str = "none",
        fold: Fold | None = None,
    ) -> Forecaster | None:
        """Fit a model on the training set or on a fold's training rows. Return ``None`` if a class is missing.

        Resampling happens within the fold, so duplicates of validation rows never leak into training.
        """
        cache_key = (check_resampling(resampling), fold)
        with self._locks[cache_key]:
            if cache_key not in self._training_sets:
                train_df = self.split.fit_rows(fold) if fold else self.split.train
                self._training_sets[cache_key] = TrainingSet(
                    train_df, self.scaler, resampling, self._reach
                )
        training_set = self._training_sets[cache_key]
        return settings.fit(training_set) if training_set.has_both_classes else None

    def trained_until(self) -> str | None:
        """Return the latest outcome timestamp in the training set."""
        return self.split.train.agg(F.max("target_ts").cast("string")).first()[0]


def scope_studies(
    signals: DataFrame,
    scopes: Sequence[str] = MODEL_SCOPES,
    test_share: float = TEST_FRACTION,
    validation_share: float = VALIDATION_FRACTION,
    probes: int | None = EXACT_PROBES,
) -> dict[str, Study]:
    """Build one study per scope, all with the same inputs: the base features and every ticker in ``signals``."""
    check_inputs(signals, BASE_FEATURES)
    tickers = model_tickers(signals)

    def build_study(scope: str) -> Study:
        split = split_in_order(
            filter_by_scope(signals, scope), SIGNAL_ORDER, test_share, validation_share
        )
        return Study(split, BASE_FEATURES, tickers, probes)

    return dict(
        zip(scopes, map_concurrently(signals.sparkSession, build_study, scopes))
    )


def combined_study(signals: DataFrame) -> Study:
    """Build the study for the ``combined`` scope, which covers all signals."""
    return scope_studies(signals, ["combined"])["combined"]
