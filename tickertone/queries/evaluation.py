"""Queries for evaluating stored predictions and selecting models from experiment results."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.ml import metrics, selection
from tickertone.runtime import new_scratch_path
from tickertone.schemas import RESULT_KEY
from tickertone.sources.csv_files import export_csv, load_csv
from tickertone.sources.tables import read_table


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1, ROC AUC and average precision for each candidate model."""
    return metrics.classifier_metrics(
        read_table(spark, data_dir, "holdout_scores"), RESULT_KEY
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each candidate model."""
    return metrics.confusion_matrix(
        read_table(spark, data_dir, "holdout_scores"), RESULT_KEY
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class metrics, their averages and accuracy for each candidate model."""
    return metrics.classification_report(
        read_table(spark, data_dir, "holdout_scores"), RESULT_KEY
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each candidate model."""
    return metrics.roc_curve(read_table(spark, data_dir, "holdout_scores"), RESULT_KEY)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each candidate model's ROC curve with 101 points and estimate its AUC."""
    return metrics.sketched_roc_curve(
        read_table(spark, data_dir, "holdout_scores"), RESULT_KEY
    )


def results_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank results by F1 within each split to compare the validation and test rankings."""
    return selection.ranked_results(read_table(spark, data_dir, "experiment_results"))


def best_base_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best untuned candidate model for each experiment and scope."""
    return selection.best_base_candidates(
        read_table(spark, data_dir, "experiment_results")
    )


def final_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model and its test metrics for each experiment and scope, after a CSV round trip."""
    summary = selection.final_summary(read_table(spark, data_dir, "experiment_results"))
    path = new_scratch_path(spark, "summary")
    export_csv(summary, path)
    return load_csv(spark, path, summary.schema)
