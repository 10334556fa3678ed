import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.builders import table
from tickertone.ml import metrics
from tickertone.reports.dashboard import metrics_table
from tickertone.schemas import EXPERIMENT_RESULTS_SCHEMA

KEYS = ["candidate"]


def scored(spark, **pairs_by_candidate):
    rows = [
        (name, *pair) for name, pairs in pairs_by_candidate.items() for pair in pairs
    ]
    return spark.createDataFrame(
        rows, "candidate string, target_direction int, probability double"
    )


def test_metrics_handle_ties_missing_classes_and_no_positive_predictions(spark):
    predictions_df = scored(
        spark,
        tied=[(1, 0.9), (0, 0.6), (1, 0.6), (0, 0.5), (1, None)],
        all_up=[(1, 0.5)],
        all_down=[(0, 0.7)],
        unscored=[(1, None)],
    )
    assert {
        row[0]: row[1:]
        for row in metrics.classifier_metrics(predictions_df, KEYS).collect()
    } == {
        "tied": pytest.approx((4, 2 / 3, 1, 0.8, 3.5 / 4, 0.5 + 0.5 * 2 / 3)),
        "all_up": (1, 0, 0, 0, None, 1),
        "all_down": (1, 0, 0, 0, None, None),
    }
    assert metrics.compute_f1(predictions_df.where("candidate = 'tied'")) == 0.8
    assert metrics.compute_f1(predictions_df.limit(0)) == 0


def test_classification_report_averages_only_observed_classes(spark):
    report = metrics.classification_report(
        scored(spark, right=[(1, 0.9), (1, 0.8)]), KEYS
    ).collect()
    row_labels = ("1", "accuracy", "macro avg", "weighted avg")
    assert sorted(row[1:] for row in report) == [
        (label, 1, 1, 1, 2) for label in row_labels
    ]


@pytest.mark.parametrize(
    ("size", "decimals"),
    [(20_000, 9), (5000, 1), (7, 2)],
    ids=["smooth", "heavy ties", "tiny"],
)
def test_approximate_roc_curve_is_close_to_exact_curve(spark, size, decimals):
    labels = np.arange(size) % 3 // 2
    probabilities = (
        1 / (1 + np.exp(-np.random.default_rng(0).normal(labels, 1)))
    ).round(decimals)
    predictions_df = scored(
        spark,
        both=zip(labels.tolist(), probabilities.tolist()),
        one_class=[(1, 0.5), (0, None)],
    )
    approx_roc = (
        metrics.sketched_roc_curve(predictions_df, KEYS)
        .toPandas()
        .sort_values("point_no")
    )
    assert (
        approx_roc["point_no"].tolist() == list(range(101))
        and approx_roc["tpr"].is_monotonic_increasing
    )

    expected_auc = brute_force.compute_roc_auc(
        pd.DataFrame({"target_direction": labels, "probability": probabilities})
    )
    np.testing.assert_allclose(
        approx_roc["approx_roc_auc"], expected_auc, rtol=0, atol=0.002
    )
    exact_roc = (
        metrics.roc_curve(predictions_df.where("candidate = 'both'"), KEYS)
        .toPandas()
        .sort_values(["fpr", "tpr"])
    )
    fpr = np.append(0, exact_roc["fpr"])
    tpr = np.append(0, exact_roc["tpr"])
    interpolated_fpr = np.interp(approx_roc["fpr"] + approx_roc["tpr"], fpr + tpr, fpr)
    np.testing.assert_allclose(approx_roc["fpr"], interpolated_fpr, rtol=0, atol=0.002)


def results(spark, *records):
    defaults = {
        "experiment_id": 1,
        "model_scope": "combined",
        "resampling": "none",
        "split_name": "validation",
    }
    return spark.createDataFrame(
        table(EXPERIMENT_RESULTS_SCHEMA, records, **defaults, f1=0.5)
    )


def test_displayed_metrics_round_half_to_even(spark):
    record = {
        "model_name": "random_forest_tuned",
        "split_name": "test",
        "f1": 0.5005,
        "roc_auc": 0.2675,
    }
    (row,) = metrics_table(results(spark, record)).collect()
    assert row.model_display == "Random Forest Tuned (none)"
    assert (row.f1, row.roc_auc, row.pr_auc) == (0.5, 0.268, None)
