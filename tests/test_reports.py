import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import archive, column, hour, sample, make_signal_table, signals
from tests.compare import assert_same_rows
from tickertone.operators.distributions import (
    density_curve,
    histogram,
    pairwise_correlation,
)
from tickertone.operators.hourly import ticker_hours
from tickertone.queries import reports as queries
from tickertone.reports import dashboard, posts, quality
from tickertone.reports.tallies import compute_post_counters
from tickertone.reports.signals import sweep_return_thresholds, with_sentiment_quintile


def test_histogram_edges(spark):
    values = [
        ("spread", 0.0),
        ("spread", 4.0),
        ("spread", None),
        ("flat", 7.0),
        ("void", None),
    ]
    bins = histogram(
        spark.createDataFrame(values, "key string, x double"),
        ["key"],
        "x",
        F.lit(4),
        "rows",
    ).toPandas()
    bins = bins.sort_values(["key", "bin_no"])
    assert bins["rows"].tolist() == [0, 0, 1, 0, 1, 0, 0, 1]
    assert bins["bin_start"].tolist() == [6.5, 6.75, 7, 7.25, 0, 1, 2, 3]


@pytest.mark.parametrize(
    ("size", "expected"), [(7, [1, 1, 2, 3, 4, 5, 5]), (1, [1]), (0, [])]
)
def test_quintiles_break_sentiment_ties_by_id(spark, size, expected):
    tied_df = spark.range(size).selectExpr("id AS sample_id", "0.0D AS sentiment_mean")
    assert column(with_sentiment_quintile(tied_df), "quintile", "sample_id") == expected


def test_correlation_is_stable_for_large_offsets_and_null_for_constants(spark):
    df = spark.range(100).selectExpr(
        "1e12 + id AS far", "-1e-9 * id AS tiny", "0.1D AS flat"
    )
    expected = {
        ("far", "tiny"): pytest.approx(-1),
        ("far", "flat"): None,
        ("tiny", "flat"): None,
    }
    assert {
        row[:2]: row[2] for row in pairwise_correlation(df, df.columns).collect()
    } == expected
    assert {
        row[2] for row in pairwise_correlation(df.limit(0), df.columns).collect()
    } == {None}


def test_fixed_size_reports_return_all_rows_for_empty_archive(spark):
    empty_df = spark.createDataFrame(archive())
    assert column(
        posts.sentiment_buckets(compute_post_counters(empty_df)),
        "post_rows",
        "bucket_order",
    ) == [0, 0, 0]
    assert quality.hourly_reconciliation(empty_df).collect() == [(0,) * 8 + (None,) * 4]
    assert {row[1:] for row in quality.describe(empty_df).collect()} == {
        (0, 0) + (None,) * 9
    }
    assert [
        row[2:] for row in sweep_return_thresholds(ticker_hours(empty_df)).collect()
    ] == [(0, 0, 0, None)] * 10


def test_describe_handles_numeric_only_and_string_only_schemas(spark):
    numeric_stats = quality.describe(spark.range(1, 5)).first()
    assert (
        numeric_stats.p25,
        numeric_stats.p50,
        numeric_stats.p75,
        numeric_stats.min_text,
    ) == (2, 3, 3, None)
    text_stats = quality.describe(
        spark.createDataFrame(archive({"text": "é"}, {"text": "z"})).select("text")
    ).first()
    assert (text_stats.min_text, text_stats.max_text, text_stats.p50) == (
        "z",
        "é",
        None,
    )


def test_hourly_validation_rejects_duplicates_nulls_and_out_of_range_values(spark):
    hourly_df = ticker_hours(spark.createDataFrame(archive({}, {"ts": hour(1)})))
    assert quality.validate_hours(hourly_df).ticker_hours == 2
    null_volume_df = hourly_df.withColumn("volume", F.lit(None).cast("long"))
    for invalid_df in (
        hourly_df.union(hourly_df),
        null_volume_df,
        hourly_df.withColumn("bullishness_index", F.lit(1.5)),
    ):
        with pytest.raises(quality.DataQualityError):
            quality.validate_hours(invalid_df)


def test_signal_validation_reports_missing_features_and_rejects_duplicates(spark):
    signals_df = spark.createDataFrame(make_signal_table(signals(40)))
    with pytest.raises(quality.DataQualityError, match="log_volume, volume_z_24"):
        quality.validate_signals(signals_df.drop("volume_z_24", "log_volume"))
    with pytest.raises(quality.DataQualityError, match="duplicate_signals"):
        quality.validate_signals(signals_df)
    profile = quality.signal_profile(signals_df.drop("volume_z_24")).first()
    assert (profile.missing_base_features, profile.mean_volume_z_24) == (1, None)


def test_chart_samples_have_exact_size_and_are_uniform_and_deterministic(spark):
    df = spark.range(30_000).selectExpr(
        "id AS sample_id",
        "if(id % 1000 = 0, '$FEW', '$MANY') AS ticker",
        "id / 7 AS sentiment_mean",
        "id AS volume",
    )
    samples = dashboard.chart_samples(df).toArrow()
    assert_same_rows(dashboard.chart_samples(df.repartition(5)), samples)
    views = dict(list(samples.to_pandas().groupby("view_name")))
    assert {name: len(view) for name, view in views.items()} == {
        "ALL": 5000,
        "$MANY": 5000,
        "$FEW": 30,
    }
    for view in views.values():
        assert sorted(view["draw_no"]) == list(range(1, len(view) + 1))
        assert view["sample_id"].is_unique and view["sample_id"].equals(view["volume"])
        assert (
            np.abs(
                np.sort(view["sample_id"]) / 30_000 - np.arange(len(view)) / len(view)
            ).max()
            < 0.04
        )


def test_ticker_timeline_is_sorted_by_timestamp(spark):
    signals_pdf = signals(60)
    timelines_df = dashboard.ticker_timelines(
        spark.createDataFrame(make_signal_table(signals_pdf))
    )
    expected = (
        signals_pdf[signals_pdf["ticker"] == "$AAA"]
        .sort_values(["ts", "sample_id"])["sample_id"]
        .tolist()
    )
    assert [
        row.sample_id
        for row in dashboard.get_ticker_timeline(timelines_df, "$AAA").collect()
    ] == expected
    assert dashboard.get_ticker_timeline(timelines_df, "$UNKNOWN").count() == 0


@pytest.mark.parametrize(
    "values",
    [
        np.random.default_rng(0).normal(0, 0.3, 3000),
        np.append(np.random.default_rng(0).normal(0.002, 1e-4, 30_000), [-1, 1]),
        np.array([0.0, 1.0]),
    ],
    ids=["smooth", "spike between two points", "two values"],
)
def test_density_curve_matches_exact_kde_within_one_percent_of_peak(spark, values):
    archive_table = archive(
        {"sentiment": None}, *[{"sentiment": value} for value in values]
    )
    curve = (
        density_curve(spark.createDataFrame(archive_table), "sentiment")
        .toPandas()
        .sort_values("point_no")
    )
    points = np.linspace(values.min(), values.max(), 200)
    bandwidth = len(values) ** -0.2 * values.std(ddof=1)
    exact_kde = (
        np.exp(-0.5 * ((points[:, None] - values) / bandwidth) ** 2).mean(axis=1)
        / bandwidth
        / np.sqrt(2 * np.pi)
    )
    np.testing.assert_allclose(curve["sentiment"], points, rtol=0, atol=1e-9)
    np.testing.assert_allclose(
        curve["density"], exact_kde, rtol=0, atol=0.01 * exact_kde.max()
    )


def test_density_curve_is_empty_for_constant_values(spark):
    assert (
        density_curve(spark.createDataFrame(archive({}, {})), "sentiment").count() == 0
    )


def build_expected_views(data_dir):
    archive_pdf = sample(data_dir, "post_archive").to_pandas()
    return dict(list(archive_pdf.groupby("ticker"))) | {"ALL": archive_pdf}


def test_estimated_coverage_is_within_five_percent(spark, larger_data_dir):
    views = build_expected_views(larger_data_dir)
    estimates = queries.approx_ticker_coverage(spark, larger_data_dir).collect()
    assert sorted(row.ticker for row in estimates) == sorted(views)
    for ticker, post_count, distinct_hours, distinct_posts in estimates:
        assert post_count == len(views[ticker])
        assert distinct_hours == pytest.approx(
            len(views[ticker].drop_duplicates(["ticker", "ts"])), rel=0.05, abs=2
        )
        assert distinct_posts == pytest.approx(
            len(views[ticker].drop_duplicates(["ticker", "ts", "text"])),
            rel=0.05,
            abs=2,
        )


def test_estimated_coverage_distinguishes_null_from_empty_text(spark):
    archive_df = spark.createDataFrame(
        archive({"text": None}, {"text": None}, {"text": ""})
    )
    assert sorted(posts.estimated_coverage(archive_df).collect()) == [
        ("$AAA", 3, 1, 2),
        ("ALL", 3, 1, 2),
    ]


def test_estimated_quartiles_are_within_rank_error_tolerance(spark, larger_data_dir):
    views = build_expected_views(larger_data_dir)
    estimates = queries.approx_quantiles(spark, larger_data_dir).collect()
    assert len(estimates) == 7 * len(views)
    for ticker, col_name, count, *quartiles in estimates:
        values = views[ticker][col_name].dropna()
        assert count == len(values)
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles) if count else ():
            min_rank = (values < value).sum() + 1
            max_rank = (values <= value).sum()
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_estimated_quartiles_are_null_for_all_null_column(spark):
    archive_df = spark.createDataFrame(archive({"volume": None}))
    assert {
        row[2:] for row in posts.estimated_quartiles(archive_df, ["volume"]).collect()
    } == {(0, None, None, None)}
