from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force
from tests.builders import make_data_dir, sample, make_signal_table, signals
from tests.compare import assert_close_probabilities, assert_same_rows
from tickertone.ml import binning, boosting
from tickertone.ml.forecasters import TreeForecaster
from tickertone.ml.metrics import compute_f1
from tickertone.ml.models import Boosting, Forest
from tickertone.ml.study import combined_study
from tickertone.ml.tree_inputs import TreeInputs
from tickertone.queries import modelling as queries


def make_study(spark, signals_pdf):
    return combined_study(spark.createDataFrame(make_signal_table(signals_pdf)))


def test_logistic_probabilities_match_reference_solver(spark, data_dir):
    expected = brute_force.compute_logistic_scores(
        brute_force.split(sample(data_dir, "feature_rows").to_pandas())
    )
    scores_df = queries.train_logistic_regression(spark, data_dir)
    assert_close_probabilities(
        scores_df,
        expected[expected["split_name"] != "train"],
        ["sample_id", "split_name"],
    )


def test_logistic_coefficients_minimise_objective(spark, tmp_path):
    split_pdf = brute_force.split(signals(300))
    split_pdf.loc[299, "ticker"] = "$ZLATE"
    solver = brute_force.LogisticRegressionSolver(
        split_pdf, brute_force.inputs(split_pdf)
    )
    coefficients = dict(
        queries.logistic_coefficients(
            spark, make_data_dir(tmp_path, split_pdf)
        ).collect()
    )
    assert set(coefficients) == set(solver.names)
    assert coefficients["high_low_range"] == coefficients["ticker_ZLATE"] == 0
    actual_loss = solver.objective(
        np.array([coefficients[name] for name in solver.names])
    )
    assert actual_loss == pytest.approx(solver.objective(solver.minimiser()), rel=1e-6)


@pytest.mark.parametrize(
    "query", [queries.train_random_forest, queries.train_gradient_boosting]
)
def test_tree_model_holdout_auc_is_comparable_to_baseline(
    spark, larger_data_dir, query
):
    baseline_pdf = brute_force.compute_logistic_scores(
        brute_force.split(sample(larger_data_dir, "feature_rows").to_pandas())
    )
    scores_pdf = query(spark, larger_data_dir).toPandas()
    assert scores_pdf["probability"].between(0, 1).all()
    aucs = [
        brute_force.compute_roc_auc(pdf[pdf["split_name"] == "test"])
        for pdf in (scores_pdf, baseline_pdf)
    ]
    assert aucs[0] >= aucs[1] - 0.08


@pytest.mark.parametrize(
    "settings",
    [Forest(tree_count=5, max_depth=3), Boosting(max_rounds=3, max_leaves=4)],
)
def test_model_is_independent_of_holdout_labels_and_row_order(spark, settings):
    split_pdf = brute_force.split(signals(300))
    flipped_pdf = split_pdf.assign(
        target_direction=split_pdf["target_direction"]
        ^ (split_pdf["split_name"] != "train")
    )[::-1]
    studies = [make_study(spark, pdf) for pdf in (split_pdf, flipped_pdf)]
    scores = [
        study.fit(settings)
        .score(study.split.held_out)
        .select("sample_id", "probability")
        for study in studies
    ]
    assert_same_rows(*scores)


@pytest.mark.parametrize("size", [200, 30], ids=["enough rows", "too few to split"])
def test_boosting_runs_all_rounds_on_all_training_rows(spark, size):
    study = make_study(spark, signals(size))
    model = study.fit(Boosting(max_rounds=6, max_leaves=2)).model
    assert model.getNumTrees == 6
    assert {
        tree._java_obj.rootNode().impurityStats().rawCount() for tree in model.trees
    } == {study.split.train_size}


def test_random_forest_is_independent_of_parallelism(spark, monkeypatch):
    signals_pdf, scores = signals(10_000), []
    for num_cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        study = combined_study(
            spark.createDataFrame(make_signal_table(signals_pdf)).repartition(num_cores)
        )
        forest = study.fit(Forest(tree_count=3, max_depth=3))
        scores.append(
            forest.score(study.split.train).select("sample_id", "probability")
        )
    assert_same_rows(*scores)


def test_predictive_ticker_has_highest_importance_among_hundreds(spark):
    signals_pdf = signals(3000, tickers=700)
    signals_pdf["target_direction"] = (signals_pdf["ticker"] == "$AAA").astype("int32")
    forecaster = make_study(spark, signals_pdf).fit(Forest(tree_count=40, max_depth=5))
    assert forecaster.model.numFeatures == 32 + signals_pdf["ticker"].nunique() > 632
    assert forecaster.importances(spark).first().input_name == "ticker_AAA"


def test_predictive_feature_has_highest_importance(spark, tmp_path):
    top_features = queries.feature_importance(
        spark, make_data_dir(tmp_path, signals(300))
    ).toPandas()
    top_features = top_features.sort_values("importance_rank")
    assert top_features["importance_rank"].tolist() == list(range(1, 21))
    assert (
        top_features["input_name"].iloc[0] == "sentiment_mean"
        and top_features["input_name"].is_unique
    )
    assert (
        top_features["importance"].is_monotonic_decreasing
        and 20 / 38 <= top_features["importance"].sum() <= 1
    )


@pytest.mark.parametrize("size", [20, 2], ids=["one class", "no train rows"])
def test_results_are_empty_when_training_set_lacks_a_class(spark, tmp_path, size):
    input_dir = make_data_dir(tmp_path, signals(size).assign(target_direction=1))
    assert queries.train_gradient_boosting(spark, input_dir).count() == 0
    assert queries.logistic_coefficients(spark, input_dir).count() == 0


def probabilities(forecaster, df):
    return forecaster.score(df).sort("sample_id").toPandas()["probability"].to_numpy()


@pytest.mark.parametrize(
    "block_rows", [binning.BLOCK_ROWS, 500], ids=["one block", "several blocks"]
)
def test_boosting_matches_mllib(spark, monkeypatch, block_rows):
    monkeypatch.setattr(binning, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(boosting, "_ROUNDS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "_CELLS_FETCHED_AT_ONCE", 5000)
    signals_pdf = signals(3000)
    signals_pdf.loc[signals_pdf["ticker"] == "$AAB", "target_direction"] = 0
    study = make_study(spark, signals_pdf)
    settings = Boosting(max_rounds=4, max_leaves=8)
    features_df = study.scaler.standardise(study.split.train).withColumn(
        "features", TreeInputs.of(study.scaler).vector()
    )
    actual = study.fit(settings)
    expected = TreeForecaster(study.scaler, settings.estimator().fit(features_df))
    np.testing.assert_allclose(
        *[probabilities(model, study.split.rows) for model in (actual, expected)],
        atol=1e-9,
    )
    np.testing.assert_allclose(
        *[
            forecaster.model.featureImportances.toArray()
            for forecaster in (actual, expected)
        ],
        atol=1e-9,
    )


def count_fit_jobs(spark, study, settings):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", repr(settings))
    try:
        study.fit(settings)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(repr(settings)))


def test_small_training_set_runs_fewer_spark_jobs_than_boosting_rounds(spark):
    assert (
        count_fit_jobs(spark, make_study(spark, signals(300)), Boosting(max_rounds=40))
        < 40
    )
