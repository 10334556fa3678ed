"""Queries for splitting, scaling, resampling, training and tuning on the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.ml import models, neighbors, resampling, tuning
from tickertone.ml.forecasters import (
    COEFFICIENTS_SCHEMA,
    IMPORTANCES_SCHEMA,
    score_if_fitted,
)
from tickertone.ml.split import (
    Split,
    fold_members,
    split_in_order,
    split_scopes,
    union_scopes,
)
from tickertone.ml.study import Study, combined_study, scope_studies
from tickertone.plans.baseline import run_baseline
from tickertone.plans.features import build_features, feature_table
from tickertone.plans.forecasts import issue_hourly_forecasts, run_forecasts
from tickertone.plans.modelling import compare_base_models, train_and_select
from tickertone.plans.scoring import rescore, save_logistic_models
from tickertone.plans.studies import run_ablation, run_backtest, run_learning_curve
from tickertone.runtime import create_local_df, new_scratch_path
from tickertone.schemas import LABEL
from tickertone.sources.tables import read_table, table_path


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each signal a chronological row number and a train, validation or test split per scope."""
    dfs_by_scope = {
        scope: split.places for scope, split in _load_splits(spark, data_dir).items()
    }
    return union_scopes(dfs_by_scope).select(
        "model_scope", "sample_id", "row_no", "split_name"
    )


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expanding-window cross-validation fold assignments for each scope's training rows."""
    dfs_by_scope = {
        scope: fold_members(split)
        for scope, split in _load_splits(spark, data_dir).items()
    }
    return union_scopes(dfs_by_scope).select(
        "model_scope", "fold_no", "sample_id", "fold_role"
    )


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and scale of each feature, fitted on each scope's training set."""
    studies = scope_studies(read_table(spark, data_dir, "feature_rows"))
    trained_scopes = [
        scope for scope, study in studies.items() if study.split.train_size
    ]
    statistics = union_scopes(
        {scope: study.scaler.statistics(spark) for scope, study in studies.items()}
    )
    return statistics.filter(F.col("model_scope").isin(trained_scopes))


def scale_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the base features of all signals using only training set statistics."""
    study = Study(split_in_order(read_table(spark, data_dir, "feature_rows")))
    scaled = study.scaler.standardise(study.split.rows).filter(
        F.lit(study.split.train_size > 0)
    )
    return scaled.select("sample_id", "split_name", LABEL, "scaled")


def resample_upsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples drawn to balance the training classes by upsampling."""
    split = split_in_order(read_table(spark, data_dir, "feature_rows"))
    upsampled = resampling.upsample(split.train.select("sample_id", LABEL))
    return upsampled.select(LABEL, "draw_no", "class_rows", "sample_id")


def minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest same-class neighbours of each minority-class training row."""
    return _minority_neighbors(_load_study(spark, data_dir), neighbors.EXACT_PROBES)


def approx_minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest same-class neighbours of each minority-class training row."""
    return _minority_neighbors(
        _load_study(spark, data_dir), neighbors.APPROXIMATE_PROBES
    )


def resample_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic minority-class samples with SMOTE to balance the training set."""
    study = _load_study(spark, data_dir)
    return resampling.synthetic_minority(
        study.scaler.standardise(study.split.train), study.scaler
    ).drop("indicators")


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic regression baseline and score the holdout set."""
    return _held_out_scores(_load_study(spark, data_dir), models.Logistic())


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and score the holdout set."""
    return _held_out_scores(_load_study(spark, data_dir), models.Forest())


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees and score the holdout set."""
    return _held_out_scores(_load_study(spark, data_dir), models.Boosting())


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression baseline's coefficients on the standardised scale."""
    forecaster = _load_study(spark, data_dir).fit(models.Logistic())
    return (
        forecaster.coefficients(spark)
        if forecaster
        else create_local_df(spark, [], COEFFICIENTS_SCHEMA)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by random forest importance."""
    forecaster = _load_study(spark, data_dir).fit(models.Forest())
    return (
        forecaster.importances(spark)
        if forecaster
        else create_local_df(spark, [], IMPORTANCES_SCHEMA)
    )


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest by random search and report all trials and the best trial's holdout metrics."""
    study = _load_study(spark, data_dir)
    return tuning.search_report(study, tuning.random_search(study, tuning.FOREST_SPACE))


def tune_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune gradient boosting by random search and report all trials and the best trial's holdout metrics."""
    study = _load_study(spark, data_dir)
    return tuning.search_report(
        study, tuning.random_search(study, tuning.BOOSTING_SPACE)
    )


def base_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout metrics for each scope, model family and resampling strategy."""
    return compare_base_models(
        spark,
        table_path(data_dir, "feature_rows"),
        new_scratch_path(spark, "comparison"),
    )


def train_and_select_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train base and tuned models and return their metrics, flagging the best model saved for each scope."""
    return train_and_select(
        spark,
        table_path(data_dir, "feature_rows"),
        new_scratch_path(spark, "experiment"),
    )


def baseline_post_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the post-level baseline and score the holdout posts."""
    return run_baseline(
        spark, table_path(data_dir, "post_archive"), new_scratch_path(spark, "baseline")
    )


def rescore_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload each scope's logistic regression model, then score that scope's test set."""
    features_path = table_path(data_dir, "feature_rows")
    output_dir = new_scratch_path(spark, "scoring")
    save_logistic_models(spark, features_path, f"{output_dir}/models")
    scores = rescore(spark, features_path, f"{output_dir}/models", output_dir)
    return scores.select("model_scope", "sample_id", LABEL, "probability", "prediction")


def posts_to_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, feature engineering and training end to end and return the scored test set."""
    input_paths = [
        table_path(data_dir, name)
        for name in ("search_hits", "price_bars", "post_archive")
    ]
    return run_forecasts(spark, *input_paths, new_scratch_path(spark, "forecasts"))


def hourly_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on features built from the archive and forecast every ticker-hour after the training period."""
    archive_path = table_path(data_dir, "post_archive")
    output_dir = new_scratch_path(spark, "hourly")
    build_features(spark, archive_path, output_dir)
    save_logistic_models(
        spark,
        feature_table(spark, output_dir).location.root,
        f"{output_dir}/models",
        ["combined"],
    )
    return issue_hourly_forecasts(
        spark, archive_path, f"{output_dir}/models", f"{output_dir}/forecasts"
    )


def sentiment_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout metrics for a logistic regression feature ablation.

    Compares all features, no social features, no market features and a naive baseline.
    """
    return run_ablation(
        spark, table_path(data_dir, "feature_rows"), new_scratch_path(spark, "ablation")
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each month's signals with a model trained on outcomes known before that month."""
    return run_backtest(
        spark, table_path(data_dir, "feature_rows"), new_scratch_path(spark, "backtest")
    )


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training and validation loss after each boosting round."""
    return run_learning_curve(
        spark, table_path(data_dir, "feature_rows"), new_scratch_path(spark, "curve")
    )


def _load_splits(spark: SparkSession, data_dir: str) -> dict[str, Split]:
    return split_scopes(read_table(spark, data_dir, "feature_rows"))


def _load_study(spark: SparkSession, data_dir: str) -> Study:
    return combined_study(read_table(spark, data_dir, "feature_rows"))


def _minority_neighbors(study: Study, probes: int | None) -> DataFrame:
    minority = study.scaler.standardise(resampling.minority_rows(study.split.train))
    return neighbors.nearest_neighbors(minority, study.scaler, probes=probes)


def _held_out_scores(study: Study, settings: models.ModelSettings) -> DataFrame:
    scored = score_if_fitted(study.fit(settings), study.split.held_out)
    return scored.select("sample_id", "split_name", LABEL, "probability", "prediction")
