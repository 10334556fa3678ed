"""Model evaluation jobs: feature ablation, walk-forward backtesting and boosting learning curves."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertone.ml.forecasters import score_if_fitted
from tickertone.ml.metrics import classifier_metrics
from tickertone.ml.models import Boosting, Logistic, TrainingSet
from tickertone.ml.resampling import ClassSizes
from tickertone.ml.saved_models import SavedModel, retire_model, save_model
from tickertone.ml.scaling import Scaler, check_inputs, model_tickers
from tickertone.ml.split import split_scopes
from tickertone.ml.study import Study, combined_study
from tickertone.operators.joins import stack
from tickertone.plans.reporting import write_reports
from tickertone.runtime import create_local_df, map_concurrently, materialize
from tickertone.schemas import (
    BASE_FEATURES,
    BOOLEAN,
    DOUBLE,
    FEATURE_ROWS_SCHEMA,
    INT,
    LABEL,
    LONG,
    struct,
)
from tickertone.sources.stored_table import StoredTable
from tickertone.sources.tables import read_input

_LEARNING_CURVE_SCHEMA = struct(
    round_no=INT,
    train_rows=LONG,
    validation_rows=LONG,
    train_loss=DOUBLE,
    validation_loss=DOUBLE,
    is_best=BOOLEAN,
)


def _exclude_feature_range(first: str, last: str) -> tuple[str, ...]:
    return (
        BASE_FEATURES[: BASE_FEATURES.index(first)]
        + BASE_FEATURES[BASE_FEATURES.index(last) + 1 :]
    )


# Feature sets compared in the ablation. The naive baseline has no model and always predicts "up".
INPUT_SETS = {
    "all": BASE_FEATURES,
    "no_social": _exclude_feature_range("sentiment_mean", "bullishness_index"),
    "no_market": _exclude_feature_range("open_price", "volume_z_24"),
    "always_up": None,
}


def run_ablation(spark: SparkSession, features_path: str, output_dir: str) -> DataFrame:
    """Write and return the held-out metrics of the logistic model per scope and input set.

    ``roc_auc_gain`` is relative to the model without social features. Scopes whose training set lacks a class
    are omitted.
    """
    signals_df = read_input(spark, features_path, FEATURE_ROWS_SCHEMA)
    tickers = model_tickers(signals_df)
    splits = split_scopes(signals_df)

    def score_held_out(variant: tuple[str, str]) -> DataFrame:
        scope, input_set = variant
        split = splits[scope]
        feature_cols = INPUT_SETS[input_set]
        if feature_cols:
            scored_df = score_if_fitted(
                Study(split, feature_cols, tickers).fit(Logistic()), split.held_out
            )
        else:
            has_both_classes = min(ClassSizes.of(split.train)) > 0
            scored_df = split.held_out.filter(F.lit(has_both_classes)).withColumn(
                "probability", F.lit(1.0)
            )
        variant_cols = F.lit(scope).alias("model_scope"), F.lit(input_set).alias(
            "input_set"
        )
        return scored_df.select(*variant_cols, "split_name", LABEL, "probability")

    group_keys = ["model_scope", "input_set", "split_name"]
    scores_df = materialize(
        stack(map_concurrently(spark, score_held_out, product(splits, INPUT_SETS)))
    )
    no_social_auc = F.max(F.when(F.col("input_set") == "no_social", F.col("roc_auc")))
    auc_gain = F.col("roc_auc") - no_social_auc.over(
        Window.partitionBy("model_scope", "split_name")
    )
    results_df = materialize(
        classifier_metrics(scores_df, group_keys).withColumn("roc_auc_gain", auc_gain)
    )
    write_reports(
        spark,
        f"{output_dir}/reports",
        {"ablation": lambda: results_df.orderBy(*group_keys)},
    )
    return results_df


def run_backtest(spark: SparkSession, features_path: str, output_dir: str) -> DataFrame:
    """Forecast each UTC month with a logistic model trained on signals whose outcomes were known before it began.

    The forecasts are written to ``output_dir/forecasts`` and returned, and metrics are reported per month.
    Months whose training set lacks a class have no forecasts.
    """
    signals_df = read_input(spark, features_path, FEATURE_ROWS_SCHEMA)
    check_inputs(signals_df, BASE_FEATURES)
    tickers = model_tickers(signals_df)
    signal_month = F.trunc(F.col("ts").cast("date"), "month")

    def select_forecast_columns(scored_df: DataFrame, train_size: int) -> DataFrame:
        fold_cols = signal_month.alias("month_start"), F.lit(train_size).cast(
            "long"
        ).alias("fit_rows")
        return scored_df.select(
            "sample_id", *fold_cols, LABEL, "probability", "prediction"
        )

    def forecast_month(month: str) -> DataFrame:
        month_start = F.lit(month).cast("timestamp_ntz")
        train_df = signals_df.filter(
            (F.col("ts") < month_start) & (F.col("target_ts") < month_start)
        )
        training_set = TrainingSet(
            train_df, Scaler.fit(train_df, BASE_FEATURES, tickers), "none"
        )
        forecaster = (
            Logistic().fit(training_set) if training_set.has_both_classes else None
        )
        test_df = signals_df.filter(
            (F.col("ts") >= month_start)
            & (F.col("ts") < month_start + F.expr("INTERVAL 1 MONTH"))
        )
        return materialize(
            select_forecast_columns(
                score_if_fitted(forecaster, test_df), sum(training_set.sizes)
            )
        )

    months = [
        month
        for (month,) in signals_df.select(signal_month.cast("string"))
        .distinct()
        .collect()
    ]
    table = StoredTable(spark, f"{output_dir}/forecasts")
    table.replace(
        stack(
            [
                select_forecast_columns(score_if_fitted(None, signals_df), 0),
                *map_concurrently(spark, forecast_month, months),
            ]
        )
    )
    reports = {
        "monthly_metrics": lambda: classifier_metrics(
            table.read(), ["month_start"]
        ).orderBy("month_start")
    }
    write_reports(spark, f"{output_dir}/reports", reports)
    return table.read()


def run_learning_curve(
    spark: SparkSession,
    features_path: str,
    output_dir: str,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Fit and save a boosted model on the full training set, then write and return the mean log loss per round."""
    study = combined_study(read_input(spark, features_path, FEATURE_ROWS_SCHEMA))
    split = study.split
    forecaster = study.fit(settings)
    models_dir = f"{output_dir}/models"
    records = []
    if forecaster is None:
        retire_model(spark, models_dir, "combined")
    else:
        candidate = ("combined", "hist_gradient_boosting", "none")
        save_model(
            spark,
            models_dir,
            SavedModel(*candidate, forecaster, trained_until=study.trained_until()),
        )
        validation_df = split.held_out.filter(F.col("split_name") == "validation")
        train_losses, validation_losses = map_concurrently(
            spark, forecaster.losses_by_round, [split.train, validation_df]
        )
        best_round = validation_losses.index(min(validation_losses)) + 1
        split_sizes = split.train_size, split.validation_size
        records = [
            (round_no, *split_sizes, *losses, round_no == best_round)
            for round_no, losses in enumerate(zip(train_losses, validation_losses), 1)
        ]
    curve_df = create_local_df(spark, records, _LEARNING_CURVE_SCHEMA)
    write_reports(spark, f"{output_dir}/reports", {"learning_curve": lambda: curve_df})
    return curve_df
