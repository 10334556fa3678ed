"""Test hyperparameter searches and the end-to-end experiment on sample data. Full-size ensembles are opt-in."""

from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force
from tests.builders import sample
from tickertone.ml.models import Boosting, Forest
from tickertone.queries import modelling as queries
from tickertone.schemas import METRICS, RESULT_KEY


@pytest.fixture(
    params=["small", pytest.param("full", marks=pytest.mark.slow)], autouse=True
)
def ensembles(request, monkeypatch):
    if request.param == "small":
        fit_forest = Forest.fit
        fit_boosting = Boosting.fit
        monkeypatch.setattr(
            Forest,
            "fit",
            lambda self, df: fit_forest(replace(self, tree_count=30, max_depth=2), df),
        )
        monkeypatch.setattr(
            Boosting,
            "fit",
            lambda self, df: fit_boosting(
                replace(self, max_rounds=1, max_leaves=4), df
            ),
        )
    return request.param


@pytest.fixture(scope="module")
def baseline(larger_data_dir):
    """Return the exact logistic model's test predictions for each scope with at least 1,000 training rows."""
    features_pdf = sample(larger_data_dir, "feature_rows").to_pandas()
    splits = {
        scope: brute_force.split(scope_pdf)
        for scope, scope_pdf in [
            ("combined", features_pdf),
            *features_pdf.groupby("target_type"),
        ]
    }
    return {
        scope: brute_force.compute_logistic_scores(split_pdf).query(
            "split_name == 'test'"
        )
        for scope, split_pdf in splits.items()
        if (split_pdf["split_name"] == "train").sum() >= 1000
    }


def assert_close_to_baseline(results, baseline, ensembles):
    assert (
        not results.duplicated(list(RESULT_KEY)).any()
        and results[list(METRICS)].stack().between(0, 1).all()
    )
    assert baseline
    for scope, scores in baseline.items():
        test_results = results[
            (results["model_scope"] == scope) & (results["split_name"] == "test")
        ]
        logistic = test_results.query(
            "model_name == 'logistic_regression' and resampling == 'none'"
        ).iloc[0]
        predicted_up = scores["probability"] > 0.5
        baseline_auc = brute_force.compute_roc_auc(scores)
        f1 = (
            2
            * scores.loc[predicted_up, "target_direction"].sum()
            / (predicted_up.sum() + scores["target_direction"].sum())
        )
        assert [logistic["f1"], logistic["roc_auc"]] == pytest.approx(
            [f1, baseline_auc], abs=0.02
        )
        assert (
            ensembles == "small" or test_results["roc_auc"].min() >= baseline_auc - 0.1
        )


@pytest.mark.parametrize(
    "query", [queries.tune_random_forest, queries.tune_gradient_boosting]
)
def test_search_reports_five_trials_with_holdout_metrics_for_best_only(
    spark, larger_data_dir, baseline, ensembles, query
):
    trials = (
        query(spark, larger_data_dir).toPandas().set_index("candidate_no").sort_index()
    )
    best_candidate = trials["mean_f1"].idxmax()
    assert list(trials.index) == [1, 2, 3, 4, 5] and list(
        trials.index[trials["is_best"]]
    ) == [best_candidate]
    np.testing.assert_allclose(
        np.stack(trials["fold_f1"]).sum(axis=1) / 3, trials["mean_f1"]
    )
    assert all(
        trials[name].notna().equals(trials["is_best"])
        for name in ("validation_f1", "test_f1", "test_roc_auc")
    )
    assert (
        ensembles == "small"
        or trials.loc[best_candidate, "test_roc_auc"]
        >= brute_force.compute_roc_auc(baseline["combined"]) - 0.1
    )


def test_comparison_covers_every_scope_model_family_and_resampling_method(
    spark, larger_data_dir, baseline, ensembles
):
    results = queries.base_model_comparison(spark, larger_data_dir).toPandas()
    assert len(results) == 54
    assert_close_to_baseline(results, baseline, ensembles)


def test_experiment_adds_tuned_models_and_selects_one_per_scope(
    spark, larger_data_dir, baseline, ensembles
):
    results = queries.train_and_select_models(spark, larger_data_dir).toPandas()
    assert len(results) == 66 and results["selected"].sum() == 6
    for _, validation_results in results.query("split_name == 'validation'").groupby(
        "model_scope"
    ):
        assert (
            validation_results.loc[validation_results["selected"], "f1"].item()
            == validation_results["f1"].max()
        )
    assert_close_to_baseline(results, baseline, ensembles)
