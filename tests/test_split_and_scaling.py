import re

import numpy as np
import pytest

from tests import brute_force
from tests.builders import make_data_dir, make_signal_table, signals
from tickertone.ml.scaling import Scaler
from tickertone.ml.split import (
    fold_members,
    filter_by_scope,
    split_in_order,
    split_sizes,
)
from tickertone.ml.tree_inputs import TreeInputs
from tickertone.queries.modelling import scale_train_only, scaler_statistics
from tickertone.schemas import BASE_FEATURES, FEATURE_ROWS_SCHEMA, conform_to_schema


@pytest.mark.parametrize(
    ("rows", "shares", "expected"),
    [
        (10, (0.2, 0.2), (6, 2, 2)),
        (13_325, (0.2, 0.2), (7995, 2665, 2665)),
        (2, (0.2, 0.2), (0, 1, 1)),
        (0, (0.2, 0.2), (0, 0, 0)),
        (100, (0.07, 0), (93, 0, 7)),
    ],
)
def test_split_sizes_are_exact(rows, shares, expected):
    assert split_sizes(rows, *shares) == expected


def test_rejects_invalid_split_fractions_and_unknown_scopes(spark):
    with pytest.raises(ValueError, match="room for train"):
        split_sizes(10, 0.5, 0.5)
    with pytest.raises(ValueError, match="weekly"):
        filter_by_scope(spark.range(1), "weekly")


def test_expanding_window_folds_validate_on_later_rows(spark):
    split = split_in_order(spark.range(10), ["id"], 0, 0)
    assert [(fold.fit_end, fold.check_end) for fold in split.folds] == [
        (4, 6),
        (6, 8),
        (8, 10),
    ]
    assert sorted(row.id for row in split.check_rows(split.folds[1]).collect()) == [
        6,
        7,
    ]
    assert fold_members(split_in_order(spark.range(3), ["id"], 0, 0)).count() == 0


def test_scaler_rejects_target_missing_and_null_columns(spark):
    df = spark.createDataFrame(make_signal_table(signals(5)))
    with pytest.raises(ValueError, match="Outcome.*target_return"):
        Scaler.fit(df, [*BASE_FEATURES, "target_return"])
    with pytest.raises(ValueError, match="missing: volume"):
        Scaler.fit(df.drop("volume"))
    with pytest.raises(ValueError, match="nulls: volume"):
        Scaler.fit(conform_to_schema(df.drop("volume"), FEATURE_ROWS_SCHEMA))


def test_scaler_is_fitted_on_training_rows_only(spark, tmp_path):
    signals_pdf = brute_force.split(signals(200))
    signals_pdf.loc[signals_pdf["split_name"] != "train", "high_low_range"] = 1000.1
    scaled = scale_train_only(spark, make_data_dir(tmp_path, signals_pdf)).toPandas()
    scaled = scaled.set_index("sample_id").loc[signals_pdf["sample_id"]]
    assert scaled["split_name"].tolist() == signals_pdf["split_name"].tolist()
    np.testing.assert_allclose(
        np.stack(scaled["scaled"]),
        brute_force.inputs(signals_pdf, indicators=False),
        0,
        1e-9,
    )


def test_scaler_statistics_cover_all_features_for_scopes_with_training_rows(
    spark, tmp_path
):
    pdf = (
        signals(100).sort_values("ts", ignore_index=True).assign(target_type="intraday")
    )
    pdf.loc[99, ["ticker", "target_type"]] = ["$LATE", "overnight"]
    statistics = dict(
        list(
            scaler_statistics(spark, make_data_dir(tmp_path, pdf))
            .toPandas()
            .groupby("model_scope")
        )
    )
    assert set(statistics) == {"combined", "intraday"}
    combined = (
        statistics["combined"]
        .sort_values("input_no")
        .set_index("input_name")[["mean_value", "scale_value"]]
    )
    split = brute_force.split(pdf)
    train = split[split["split_name"] == "train"]
    assert combined.index.tolist() == brute_force.inputs(split).columns.tolist()
    for name, values in {
        "volume": train["volume"],
        "ticker_AAA": train["ticker"] == "$AAA",
    }.items():
        assert combined.loc[name].tolist() == pytest.approx(
            [values.mean(), values.std(ddof=0)], abs=1e-12
        )
    assert combined.loc["high_low_range"].tolist() == [0.1, 1]
    assert combined.loc["ticker_LATE"].tolist() == [0, 1]


def test_unseen_ticker_sets_no_indicator(spark):
    scaler = Scaler(("volume",), ("$A", "$B"), (-1.0, 0.2, 0.8), (2.0, 0.4, 0.4))
    df = spark.createDataFrame([("$B", 3), ("$NEW", 5)], "ticker string, volume long")
    vectors = (
        scaler.standardise(df)
        .sort("ticker")
        .select(TreeInputs.of(scaler).vector())
        .collect()
    )
    assert [list(vector) for (vector,) in vectors] == [[2, 0, 2.5], [3, 0, 0]]


def test_feature_vector_supports_high_cardinality_ticker_indicators(spark):
    layout = TreeInputs(features=1, tickers=30_000)
    df = spark.range(1).selectExpr(
        "array(0.5D) AS scaled", "map(29999, 0.25D, 0, 0.75D) AS indicators"
    )
    (vector,) = df.select(layout.vector()).first()
    assert (vector.size, dict(zip(vector.indices, vector.values))) == (
        30_001,
        {0: 0.5, 1: 0.75, 30_000: 0.25},
    )


def test_training_cutoff_filter_is_pushed_down(spark, tmp_path, capsys):
    split = split_in_order(
        spark.read.parquet(
            make_data_dir(tmp_path, signals(50)) + "/feature_rows.parquet"
        )
    )
    split.train.explain("formatted")
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(ts,", capsys.readouterr().out)
