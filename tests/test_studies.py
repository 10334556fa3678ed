import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.builders import make_data_dir, signals
from tests.compare import assert_close_probabilities, run_sql
from tickertone.ml.models import Boosting
from tickertone.operators.history import HISTORY_FEATURES
from tickertone.plans.studies import INPUT_SETS
from tickertone.queries import modelling as queries
from tickertone.queries import sql_for
from tickertone.schemas import POST_COUNTS, PRICES


def to_new_york_time(ts):
    return ts.tz_localize("UTC").tz_convert("America/New_York")


def is_open(ts):
    return to_new_york_time(ts).weekday() < 5 and 9 <= to_new_york_time(ts).hour <= 15


def aggregate_overnight_hours(overnight_rows, session_row):
    hours = pd.DataFrame(overnight_rows)
    counts = hours[list(POST_COUNTS)].sum().to_dict()
    return (
        counts
        | dict.fromkeys(PRICES, session_row["close_price"])
        | {
            "volume": session_row["volume"],
            "sentiment_mean": np.average(
                hours["sentiment_mean"], weights=hours["post_count"]
            ),
            "sentiment_median": hours["sentiment_median"].median(),
            "sentiment_std": hours["sentiment_mean"].std() if len(hours) > 1 else 0.0,
            "sentiment_min": hours["sentiment_min"].min(),
            "sentiment_max": hours["sentiment_max"].max(),
            "bullishness_index": (
                counts["positive_post_count"] - counts["negative_post_count"]
            )
            / counts["post_count"],
        }
    )


def compute_point_in_time_signals(ticker_hours, cutoff_ts):
    """Yield one ticker's point-in-time signals after ``cutoff_ts``, in chronological order."""
    session_row, overnight_rows = None, []
    for row in ticker_hours.sort_values("ts").to_dict("records"):
        session_row, overnight_rows = (
            (row, []) if is_open(row["ts"]) else (session_row, [*overnight_rows, row])
        )
        local_ts = to_new_york_time(row["ts"])
        if (
            session_row is None
            or row["ts"] <= cutoff_ts
            or (not overnight_rows and local_ts.hour == 15)
        ):
            continue
        horizon = next(
            step
            for step in range(1, 100)
            if is_open(row["ts"] + pd.Timedelta(hours=step))
        )
        angles = {
            "hour": local_ts.hour / 24 * 2 * np.pi,
            "weekday": local_ts.isoweekday() / 7 * 2 * np.pi,
        }
        encodings = {
            f"signal_{name}_{fn.__name__}": fn(angle)
            for name, angle in angles.items()
            for fn in (np.sin, np.cos)
        }
        yield row | (
            aggregate_overnight_hours(overnight_rows, session_row)
            if overnight_rows
            else {}
        ) | encodings | {
            "target_type": "overnight" if overnight_rows else "intraday",
            "is_overnight": int(bool(overnight_rows)),
            "target_horizon_hours": horizon,
            "target_ts": row["ts"] + pd.Timedelta(hours=horizon),
            "reference_price": session_row["close_price"],
        }


def test_hourly_forecasts_are_point_in_time_correct(spark, data_dir):
    dataset, hours, history = (
        run_sql(data_dir, sql_for(name)).to_pandas()
        for name in ("build_feature_dataset", "clean_hourly", "history_features")
    )
    train = brute_force.split(dataset, ["ts", "ticker"]).query("split_name == 'train'")
    hours = hours.merge(history.fillna(dict.fromkeys(HISTORY_FEATURES, 0.0)))
    holdout = [
        row
        for _, group in hours.groupby("ticker")
        for row in compute_point_in_time_signals(group, train["target_ts"].max())
    ]
    expected = brute_force.compute_logistic_scores(
        pd.concat([train, pd.DataFrame(holdout)], ignore_index=True)
    )[len(train) :]
    keys = ["ticker", "ts", "target_type", "target_ts", "reference_price", "post_count"]
    assert_close_probabilities(
        queries.hourly_forecasts(spark, data_dir), expected, keys
    )


def test_ablation_reports_auc_gain_for_predictive_features(spark, tmp_path):
    signals_pdf = signals(400)
    signals_pdf.loc[signals_pdf["target_type"] == "overnight", "target_direction"] = 1
    results = queries.sentiment_ablation(
        spark, make_data_dir(tmp_path, signals_pdf)
    ).toPandas()
    assert len(results) == 16 and set(results["model_scope"]) == {
        "combined",
        "intraday",
    }
    assert [len(features or ()) for features in INPUT_SETS.values()] == [32, 18, 20, 0]
    test_metrics = results.query(
        "model_scope == 'intraday' and split_name == 'test'"
    ).set_index("input_set")
    split = brute_force.split(signals_pdf.query("target_type == 'intraday'"))
    for name, features in INPUT_SETS.items():
        scores = (
            brute_force.compute_logistic_scores(split, features=features)
            if features
            else split.assign(probability=1.0)
        )
        auc = brute_force.compute_roc_auc(scores.query("split_name == 'test'"))
        assert test_metrics.loc[name, "roc_auc"] == pytest.approx(auc)
        assert test_metrics.loc[name, "roc_auc_gain"] == pytest.approx(
            auc - test_metrics.loc["no_social", "roc_auc"]
        )
    assert (
        test_metrics.loc["all", "roc_auc_gain"] > 0.1
        and test_metrics.loc["always_up", "recall_up"] == 1
    )


def test_backtest_trains_only_on_labels_known_before_each_month(spark, tmp_path):
    signals_pdf = signals(300)
    signals_pdf["ts"] = pd.Timestamp("2024-01-01") + pd.to_timedelta(
        8 * np.arange(300), "h"
    )
    signals_pdf["target_ts"] = signals_pdf["ts"] + pd.Timedelta(days=2)
    signals_pdf.loc[299, "ticker"] = "$LATE"
    expected = []
    for month_start in pd.date_range("2024-02-01", periods=3, freq="MS"):
        train_mask = signals_pdf["target_ts"] < month_start
        scores = brute_force.compute_logistic_scores(
            signals_pdf.assign(split_name=np.where(train_mask, "train", "later"))
        )
        month_scores = scores[scores["ts"].dt.month == month_start.month]
        expected.append(
            month_scores.assign(
                month_start=month_start.date(), fit_rows=train_mask.sum()
            )
        )
    forecasts = queries.walk_forward_backtest(
        spark, make_data_dir(tmp_path, signals_pdf)
    )
    assert_close_probabilities(
        forecasts, pd.concat(expected), ["sample_id", "month_start", "fit_rows"]
    )


@pytest.mark.slow
def test_training_loss_decreases_over_200_boosting_rounds(spark, larger_data_dir):
    curve = (
        queries.boosting_learning_curve(spark, larger_data_dir)
        .toPandas()
        .set_index("round_no")
    )
    assert (
        sorted(curve.index) == list(range(1, 201))
        and curve["validation_loss"].min() < 0.75
    )
    assert (
        np.diff([np.log(2), *curve.loc[[10, 50, 100, 150, 200], "train_loss"]]) < 0
    ).all()
