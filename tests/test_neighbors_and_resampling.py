import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import make_data_dir, make_signal_table, signals
from tests.compare import assert_same_rows
from tickertone.ml import neighbors
from tickertone.ml.neighbors import APPROXIMATE_PROBES, nearest_neighbors
from tickertone.ml.resampling import ClassSizes, resample, synthetic_minority, upsample
from tickertone.ml.scaling import Scaler
from tickertone.ml.tree_inputs import TreeInputs
from tickertone.queries import modelling as queries


def standardise_rows(spark, signals_pdf):
    """Fit a scaler on all rows and return the standardised DataFrame, the scaler and dense reference features."""
    df = spark.createDataFrame(make_signal_table(signals_pdf))
    scaler = Scaler.fit(df, tickers=sorted(set(signals_pdf["ticker"])))
    dense_pdf = brute_force.inputs(signals_pdf.assign(split_name="train")).set_axis(
        signals_pdf["sample_id"]
    )
    return scaler.standardise(df), scaler, dense_pdf


def assert_same_neighbors(actual, expected):
    sort_cols = ["sample_id", "neighbor_rank"]
    actual, expected = (
        pdf.sort_values(sort_cols, ignore_index=True) for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=0, atol=1e-9
    )


@pytest.mark.parametrize(
    ("size", "tickers", "options"),
    [
        (900, 6, {"cell_rows": 30, "tile_rows": 50}),
        (600, 2, {"cell_rows": 15, "tile_rows": 60}),
        (300, 150, {"cell_rows": 4}),
        (4, 3, {}),
        (1, 1, {}),
    ],
    ids=[
        "hot ticker and copies",
        "bundled cells",
        "many tiny tickers",
        "fewer than five",
        "alone",
    ],
)
def test_exact_search_matches_brute_force(spark, size, tickers, options):
    scaled_df, scaler, dense_pdf = standardise_rows(
        spark, signals(size, tickers=tickers)
    )
    assert_same_neighbors(
        nearest_neighbors(scaled_df, scaler, **options).toPandas(),
        brute_force.neighbors(dense_pdf),
    )


def test_pruning_is_exact_with_tied_distances(spark):
    grid = signals(400).iloc[[0] * 400].reset_index(drop=True)
    grid = grid.assign(
        sample_id=np.arange(400)[::-1],
        volume=np.arange(400) % 20,
        post_count=np.arange(400) // 40,
    )
    df = spark.createDataFrame(make_signal_table(grid))
    scaler = Scaler(
        ("volume", "post_count"), (grid["ticker"][0],), (0.0, 0.0, 1.0), (1.0, 1.0, 1.0)
    )
    actual = nearest_neighbors(
        scaler.standardise(df), scaler, cell_rows=12, tile_rows=24
    ).toPandas()
    assert_same_neighbors(
        actual,
        brute_force.neighbors(grid.set_index("sample_id")[["volume", "post_count"]]),
    )


@pytest.mark.parametrize(
    "options",
    [{"cell_rows": 20}, {"cell_rows": 200, "tile_rows": 50}],
    ids=["many cells", "enlarged cells"],
)
def test_approximate_search_reaches_90_percent_recall_with_exact_distances(
    spark, monkeypatch, options
):
    probe_dfs, original_visits = [], neighbors._visits
    monkeypatch.setattr(
        neighbors,
        "_visits",
        lambda *args: probe_dfs.append(original_visits(*args)) or probe_dfs[-1],
    )
    scaled_df, scaler, dense_pdf = standardise_rows(spark, signals(1500, tickers=2))
    actual = nearest_neighbors(
        scaled_df, scaler, probes=APPROXIMATE_PROBES, **options
    ).toPandas()
    assert probe_dfs[0].count() < 1500 * 2 * APPROXIMATE_PROBES
    kth_distances = (
        brute_force.neighbors(dense_pdf).groupby("sample_id")["distance"].max()
    )
    differences = (
        dense_pdf.loc[actual["sample_id"]].to_numpy()
        - dense_pdf.loc[actual["neighbor_id"]].to_numpy()
    )
    np.testing.assert_allclose(
        actual["distance"], np.linalg.norm(differences, axis=1), rtol=0, atol=1e-9
    )
    assert len(actual.drop_duplicates(["sample_id", "neighbor_id"])) == 5 * 1500
    assert (
        actual["distance"] <= actual["sample_id"].map(kth_distances) + 1e-9
    ).mean() >= 0.9


@pytest.mark.parametrize(
    "query", [queries.minority_neighbors, queries.approx_minority_neighbors]
)
def test_neighbor_search_uses_only_minority_training_rows(spark, tmp_path, query):
    split_pdf = brute_force.split(signals(200, up_share=0.3))
    minority_mask = (split_pdf["split_name"] == "train") & (
        split_pdf["target_direction"] == 1
    )
    expected = brute_force.neighbors(
        brute_force.inputs(split_pdf).set_axis(split_pdf["sample_id"])[
            minority_mask.to_numpy()
        ]
    )
    assert_same_neighbors(
        query(spark, make_data_dir(tmp_path, split_pdf)).toPandas(), expected
    )


def test_upsampling_samples_every_training_class_with_replacement(spark, tmp_path):
    split_pdf = brute_force.split(signals(2000, up_share=0.7))
    train_pdf = split_pdf[split_pdf["split_name"] == "train"]
    majority_size = train_pdf["target_direction"].value_counts().max()
    upsampled = queries.resample_upsample(
        spark, make_data_dir(tmp_path / "a", split_pdf)
    ).toArrow()
    assert_same_rows(
        queries.resample_upsample(
            spark, make_data_dir(tmp_path / "b", split_pdf[::-1])
        ),
        upsampled,
    )
    for label, class_pdf in train_pdf.groupby("target_direction"):
        sampled_pdf = upsampled.to_pandas().query(f"target_direction == {label}")
        size = len(class_pdf)
        assert sorted(sampled_pdf["draw_no"]) == list(range(1, majority_size + 1))
        assert set(sampled_pdf["sample_id"]) <= set(class_pdf["sample_id"]) and set(
            sampled_pdf["class_rows"]
        ) == {size}
        assert sampled_pdf["sample_id"].nunique() == pytest.approx(
            size * (1 - (1 - 1 / size) ** majority_size), abs=2 * size**0.5
        )


def test_smote_interpolates_all_features_between_neighbors(spark):
    train_pdf = signals(500, tickers=40, up_share=0.75)
    scaled_df, scaler, dense_pdf = standardise_rows(spark, train_pdf)
    synthetic_df = synthetic_minority(scaled_df, scaler)
    actual = synthetic_df.withColumn(
        "vector", TreeInputs.of(scaler).vector()
    ).toPandas()
    assert sorted(actual["synthetic_no"]) == list(
        range(1, 2 * train_pdf["target_direction"].sum() - 500 + 1)
    )
    assert set(actual["target_direction"]) == {0}
    assert 0.4 < actual["gap"].mean() < 0.6 and actual["gap"].std() > 0.25

    neighbors_pdf = brute_force.neighbors(
        dense_pdf[(train_pdf["target_direction"] == 0).to_numpy()]
    )
    assert set(zip(actual["base_id"], actual["neighbor_id"])) <= set(
        zip(neighbors_pdf["sample_id"], neighbors_pdf["neighbor_id"])
    )
    start = dense_pdf.loc[actual["base_id"]].to_numpy()
    end = dense_pdf.loc[actual["neighbor_id"]].to_numpy()
    centring_offsets = np.where(
        np.arange(len(scaler.means)) < 32, 0, np.divide(scaler.means, scaler.scales)
    )
    vectors = (
        np.stack([vector.toArray() for vector in actual["vector"]]) - centring_offsets
    )
    np.testing.assert_allclose(
        vectors, start + actual[["gap"]].to_numpy() * (end - start), rtol=0, atol=1e-9
    )

    sampling_cols = ["synthetic_no", "base_id", "neighbor_id", "gap"]
    assert_same_rows(
        synthetic_minority(scaled_df.repartition(5), scaler).select(*sampling_cols),
        synthetic_df.select(*sampling_cols),
    )


def test_smote_balances_classes_and_preserves_original_rows(spark):
    scaled_df, scaler, _ = standardise_rows(spark, signals(60, up_share=0.3))
    balanced_df = resample(scaled_df, scaler, "smote").checkpoint()
    assert ClassSizes.of(balanced_df) == (ClassSizes.of(scaled_df).down,) * 2
    assert scaled_df.select("scaled").exceptAll(balanced_df.select("scaled")).isEmpty()


def test_single_class_is_upsampled_but_yields_no_synthetic_rows(spark, tmp_path):
    signals_pdf = signals(30).assign(target_direction=1)
    assert (
        queries.resample_smote(spark, make_data_dir(tmp_path, signals_pdf)).count() == 0
    )
    assert (
        upsample(spark.createDataFrame(make_signal_table(signals_pdf)))
        .where(F.col("target_direction") == 1)
        .count()
        == 30
    )


def test_unknown_resampling_method_raises(spark):
    with pytest.raises(ValueError, match="downsample"):
        resample(spark.range(1), Scaler((), (), (), ()), "downsample")
