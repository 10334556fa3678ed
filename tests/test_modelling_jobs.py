import pandas as pd
import pytest

from tests import brute_force
from tests.builders import make_data_dir, signals
from tests.compare import assert_close_probabilities, run_sql
from tests.failures import stopped_before_commit
from tickertone.ml.metrics import classifier_metrics
from tickertone.ml.models import Boosting, Forest
from tickertone.plans.collection import open_archive
from tickertone.plans.dashboard import refresh_dashboard
from tickertone.plans.forecasts import run_forecasts
from tickertone.plans.scoring import rescore
from tickertone.queries import sql_for
from tickertone.queries.modelling import baseline_post_model, rescore_saved_model
from tickertone.schemas import BASELINE_FEATURES
from tickertone.sources.tables import table_path

SMALL_FOREST = Forest(tree_count=3, max_depth=2)
SMALL_BOOSTING = Boosting(max_rounds=2, max_leaves=2, min_leaf_rows=5)


def test_saved_logistic_models_score_test_split_per_scope(spark, tmp_path):
    signals_pdf = signals(300)
    scopes = {"combined": signals_pdf} | dict(list(signals_pdf.groupby("target_type")))
    expected = pd.concat(
        brute_force.compute_logistic_scores(brute_force.split(scope_pdf)).assign(
            model_scope=scope
        )
        for scope, scope_pdf in scopes.items()
    )
    scores_df = rescore_saved_model(spark, make_data_dir(tmp_path, signals_pdf))
    assert_close_probabilities(
        scores_df,
        expected[expected["split_name"] == "test"],
        ["model_scope", "sample_id"],
    )


def test_post_level_baseline_matches_reference_solver(spark, data_dir):
    posts_pdf = run_sql(data_dir, sql_for("baseline_next_close")).to_pandas().dropna()
    split_pdf = brute_force.split(
        posts_pdf, ["ticker", "ts", "row_id"], validation=False
    )
    expected = brute_force.compute_logistic_scores(
        split_pdf, features=BASELINE_FEATURES, indicators=False
    )
    scores_df = baseline_post_model(spark, data_dir)
    assert_close_probabilities(
        scores_df, expected[expected["split_name"] == "test"], ["row_id", "ticker"]
    )


def test_forecasts_resume_after_last_completed_stage(spark, data_dir, tmp_path):
    input_paths = [
        table_path(data_dir, name)
        for name in ("search_hits", "price_bars", "post_archive")
    ]
    with stopped_before_commit("features"):
        run_forecasts(spark, *input_paths, str(tmp_path))
    archive_location = open_archive(spark, str(tmp_path / "archive")).location
    version_after_collection = archive_location.current()
    forecasts_df = run_forecasts(spark, *input_paths, str(tmp_path))
    assert archive_location.current() == version_after_collection

    collected_archive = run_sql(data_dir, sql_for("collected_archive"))
    features_pdf = run_sql(
        data_dir, sql_for("build_feature_dataset"), post_archive=collected_archive
    ).to_pandas()
    expected = brute_force.compute_logistic_scores(
        brute_force.split(features_pdf, ["ts", "ticker"])
    )
    assert_close_probabilities(
        forecasts_df,
        expected.query("split_name == 'test'"),
        ["ticker", "ts", "target_direction"],
    )
