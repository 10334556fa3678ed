"""Train and save a logistic regression model per scope, and score with the saved models."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickertone.config import MODEL_SCOPES
from tickertone.ml.forecasters import score_if_fitted
from tickertone.ml.metrics import classifier_metrics, confusion_matrix, roc_curve
from tickertone.ml.models import Logistic
from tickertone.ml.saved_models import SavedModel, load_model, retire_model, save_model
from tickertone.ml.split import filter_by_scope, split_in_order, union_scopes
from tickertone.ml.study import scope_studies
from tickertone.plans.reporting import write_reports
from tickertone.runtime import map_concurrently
from tickertone.schemas import FEATURE_ROWS_SCHEMA, HOUR_KEY, LABEL
from tickertone.sources.stored_table import StoredTable
from tickertone.sources.tables import read_input

log = logging.getLogger(__name__)

SCORE_COLUMNS = (
    "sample_id",
    *HOUR_KEY,
    "target_type",
    "target_return",
    LABEL,
    "probability",
    "prediction",
)


def save_logistic_models(
    spark: SparkSession,
    features_path: str,
    models_dir: str,
    scopes: Sequence[str] = MODEL_SCOPES,
) -> None:
    """Fit and save the logistic baseline per scope. Retire a scope's model if its training set lacks a class."""
    studies = scope_studies(
        read_input(spark, features_path, FEATURE_ROWS_SCHEMA), scopes
    )

    def fit_and_save(scope: str) -> None:
        if forecaster := studies[scope].fit(Logistic()):
            candidate = (scope, "logistic_regression", "none")
            trained_until = studies[scope].trained_until()
            save_model(
                spark,
                models_dir,
                SavedModel(*candidate, forecaster, trained_until=trained_until),
            )
        else:
            retire_model(spark, models_dir, scope)
            log.warning(
                "The train rows of the %s scope lack a class, so no model was fitted",
                scope,
            )

    map_concurrently(spark, fit_and_save, scopes)


def rescore(
    spark: SparkSession,
    features_path: str,
    models_dir: str,
    output_dir: str,
    scopes: Sequence[str] = MODEL_SCOPES,
) -> DataFrame:
    """Score each scope's test set with its saved model and scaler, without refitting.

    Scopes without a model are skipped. The scores are written to ``output_dir/scores`` and returned; their
    metrics, confusion matrices and ROC curves are written to ``output_dir/reports``.
    """
    signals_df = read_input(spark, features_path, FEATURE_ROWS_SCHEMA)

    def score_test_rows(scope: str) -> DataFrame:
        saved_model = load_model(spark, models_dir, scope)
        if saved_model is None:
            log.warning("The %s scope has no saved model", scope)
            return score_if_fitted(None, signals_df).select(*SCORE_COLUMNS)
        split = split_in_order(
            filter_by_scope(signals_df, scope),
            test_share=saved_model.test_share,
            validation_share=0,
        )
        return saved_model.forecaster.score(split.test).select(*SCORE_COLUMNS)

    table = score_table(spark, output_dir)
    table.replace(
        union_scopes(
            dict(zip(scopes, map_concurrently(spark, score_test_rows, scopes)))
        )
    )
    scores_df = table.read()
    group_keys = ["model_scope"]
    reports = {
        "metrics": lambda: classifier_metrics(scores_df, group_keys),
        "confusion_matrices": lambda: confusion_matrix(scores_df, group_keys),
        "roc_curves": lambda: roc_curve(scores_df, group_keys),
    }
    write_reports(spark, f"{output_dir}/reports", reports)
    return scores_df


def score_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return a handle to the test score table under ``output_dir``."""
    return StoredTable(spark, f"{output_dir}/scores")
