"""Forecasting jobs: the end-to-end collection, feature and training pipeline, and hourly batch inference."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.config import FeatureSettings
from tickertone.ml.forecasters import score_if_fitted
from tickertone.ml.saved_models import load_model
from tickertone.operators.features import open_signal_features
from tickertone.operators.hourly import ticker_hours
from tickertone.plans.collection import collect, seed_archive
from tickertone.plans.features import feature_table, refresh_features
from tickertone.plans.scoring import rescore, save_logistic_models, score_table
from tickertone.schemas import HOUR_KEY, POST_ARCHIVE_SCHEMA
from tickertone.sources.stored_table import StoredTable
from tickertone.sources.tables import read_input

log = logging.getLogger(__name__)

FORECAST_COLUMNS = (
    *HOUR_KEY,
    "target_type",
    "target_ts",
    "reference_price",
    "post_count",
    "probability",
    "prediction",
)


def run_forecasts(
    spark: SparkSession,
    hits_path: str,
    bars_path: str,
    seed_path: str,
    output_dir: str,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Run the pipeline on landed posts and bars, and return the scored test signals.

    Each stage reads the previous stage's output under ``output_dir``. An interrupted run resumes after
    the last completed stage; after a complete run, the next call starts from the first stage.
    """
    archive_path, dataset_dir, models_dir = (
        f"{output_dir}/{name}" for name in ("archive", "dataset", "models")
    )
    features_path = feature_table(spark, dataset_dir).location.root

    def collection() -> None:
        if not collect(spark, hits_path, bars_path, archive_path, seed_path):
            seed_archive(spark, seed_path, archive_path)

    def features() -> None:
        refresh_features(spark, archive_path, dataset_dir, settings)

    def training() -> None:
        save_logistic_models(spark, features_path, models_dir, ["combined"])
        rescore(spark, features_path, models_dir, output_dir, ["combined"])

    stages = (collection, features, training)
    progress_table = StoredTable(spark, f"{output_dir}/progress")
    for stage_index in range(progress_table.notes().get("next_stage", 0), len(stages)):
        log.info("Starting the %s stage", stages[stage_index].__name__)
        stages[stage_index]()
        progress_table.annotate(next_stage=(stage_index + 1) % len(stages))
    return score_table(spark, output_dir).read().drop("model_scope", "sample_id")


def issue_hourly_forecasts(
    spark: SparkSession,
    archive_path: str,
    models_dir: str,
    output_path: str,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Write and return a forecast for every ticker-hour after the last outcome the combined model was trained on.

    No model is fitted and no labels are required; each forecast uses only data available as of its hour. The
    result is empty if there is no saved model.
    """
    saved_model = load_model(spark, models_dir, "combined")
    hourly_df = ticker_hours(
        read_input(spark, archive_path, POST_ARCHIVE_SCHEMA), settings.period
    )
    signals_df = open_signal_features(hourly_df, settings)
    if saved_model and saved_model.trained_until:
        signals_df = signals_df.filter(
            F.col("ts") > F.lit(saved_model.trained_until).cast("timestamp_ntz")
        )
    table = StoredTable(spark, output_path, HOUR_KEY)
    table.replace(
        score_if_fitted(saved_model and saved_model.forecaster, signals_df).select(
            *FORECAST_COLUMNS
        )
    )
    return table.read()
