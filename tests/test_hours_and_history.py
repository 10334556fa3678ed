from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest

from tests.builders import archive, column, hour, make_ohlc_prices
from tests.compare import assert_same_rows
from tickertone.config import Period
from tickertone.operators.features import with_market_calendar, with_ticker_indicators
from tickertone.operators.history import with_anomaly_scores, with_price_history
from tickertone.operators.hourly import ticker_hours, valid_posts, with_bullishness
from tickertone.operators.series import with_emas
from tickertone.sources.tables import read_table


def make_hourly_series(spark, records):
    """Build hourly aggregates from one post per record, spaced three hours apart."""
    rows = archive(*[{"ts": hour(3 * i)} | record for i, record in enumerate(records)])
    return ticker_hours(spark.createDataFrame(rows), median=False)


def test_ticker_hours_aggregates_only_valid_posts(spark):
    posts = archive(
        {"row_id": 9, "sentiment": 0.05},
        {"row_id": 5, "sentiment": -0.05, **make_ohlc_prices(7.0)},
        {"row_id": 7, "sentiment": 0.0500001},
        {"row_id": 8, "sentiment": 0.9, "post_count": 99},
        {"row_id": 1, "sentiment": None},
        {"row_id": 2, "volume": 0},
        {"row_id": 3, "ts": hour(1)},
    )
    multi_post_hour, single_post_hour = (
        ticker_hours(spark.createDataFrame(posts)).sort("ts").collect()
    )
    assert multi_post_hour.close_price == 7.0
    assert (
        multi_post_hour.positive_post_count,
        multi_post_hour.negative_post_count,
        multi_post_hour.neutral_post_count,
    ) == (2, 0, 2)
    assert (multi_post_hour.post_count, multi_post_hour.bullishness_index) == (4, 0.5)
    assert multi_post_hour.sentiment_median == pytest.approx(0.05000005, abs=1e-12)
    assert single_post_hour.sentiment_std == 0


def test_skew_handling_for_viral_hours_matches_default_aggregation(spark, data_dir):
    posts_df = read_table(spark, data_dir, "post_archive")
    assert_same_rows(ticker_hours(posts_df, viral_posts=2), ticker_hours(posts_df))


def test_period_bounds_are_inclusive_in_any_timezone(spark):
    posts_df = spark.createDataFrame(
        archive(*[{"ts": hour(offset)} for offset in range(4)])
    )
    end = hour(4).replace(tzinfo=timezone(timedelta(hours=2)))
    assert column(valid_posts(posts_df, Period(hour(1), end)), "ts", "ts") == [
        hour(1),
        hour(2),
    ]


def test_with_bullishness_is_noop_without_count_columns(spark):
    df = spark.range(1)
    assert with_bullishness(df) is df


def test_market_hours_follow_daylight_saving_time(spark):
    timestamps = [
        datetime(2024, 3, day, utc_hour) for day in (8, 9, 11) for utc_hour in (13, 20)
    ]
    calendar_df = with_market_calendar(
        spark.createDataFrame(archive(*[{"ts": ts} for ts in timestamps]))
    )
    assert column(calendar_df, "is_market_hour", "ts") == [
        False,
        True,
        False,
        False,
        True,
        False,
    ]


@pytest.mark.parametrize("span", [1.5, 4, 24, 500])
def test_ema_matches_pandas_across_multiple_blocks(spark, span):
    values = np.random.default_rng(0).uniform(-1, 1, 1500)
    ema_df = with_emas(
        make_hourly_series(spark, [{"sentiment": value} for value in values]),
        "sentiment_mean",
        {"ema": span},
    )
    expected = pd.Series(values).ewm(span=span, adjust=False).mean()
    np.testing.assert_allclose(
        column(ema_df, "ema", "ts"), expected, rtol=0, atol=1e-13
    )


def test_z_scores_are_zero_without_history_or_variance_and_clipped_otherwise(spark):
    volumes = [100] * 25 + [101, 10**9]
    scored_pdf = with_anomaly_scores(
        make_hourly_series(
            spark, [{"volume": volume, "sentiment": 0.1} for volume in volumes]
        )
    ).toPandas()
    scored_pdf = scored_pdf.sort_values("ts")
    assert scored_pdf["volume_mean_24"].isna().tolist() == [True] * 24 + [False] * 3
    assert scored_pdf["sentiment_std_24"].tolist()[24:] == [0, 0, 0]
    assert scored_pdf["volume_z_24"].tolist() == [0] * 26 + [10]


def test_rolling_window_size_is_configurable(spark):
    scored_df = with_anomaly_scores(
        make_hourly_series(spark, [{"volume": volume} for volume in (1, 2, 3, 5)]),
        rolling_rows=3,
    )
    assert column(scored_df, "volume_z_24", "ts") == [0, 0, 0, 3]


def test_zero_prices_give_null_ratios(spark):
    history_df = with_price_history(
        make_hourly_series(
            spark,
            [
                make_ohlc_prices(0.0),
                make_ohlc_prices(2.0, opening=1.0),
                make_ohlc_prices(3.0),
            ],
        )
    )
    assert column(history_df, "hourly_return", "ts") == [None, 1.0, 0.0]
    assert column(history_df, "close_return_1", "ts") == [None, None, 0.5]


def test_tickers_are_one_hot_encoded(spark):
    df = spark.createDataFrame(
        archive(*[{"ticker": ticker} for ticker in ("$B", "$AB", "$A", "$B")])
    )
    encoded_rows = with_ticker_indicators(df).sort("row_id").collect()
    assert [list(row.ticker_indicators) for row in encoded_rows] == [
        [0, 0, 1],
        [0, 1, 0],
        [1, 0, 0],
        [0, 0, 1],
    ]
    assert [row.indicator_name for row in encoded_rows] == [
        "ticker_B",
        "ticker_AB",
        "ticker_A",
        "ticker_B",
    ]


@pytest.mark.parametrize("size", [3, 60], ids=["written out", "looped"])
def test_rolling_statistics_skip_nulls_and_avoid_stddev_window(spark, size):
    volumes = pd.Series(
        [
            None if offset in (70, 71, 72) else 10**12 + offset**2 % 17
            for offset in range(80)
        ],
        dtype=object,
    )
    hourly_df = spark.createDataFrame(
        archive(
            *[
                {"ts": hour(offset), "volume": volume}
                for offset, volume in volumes.items()
            ]
        )
    )
    scored_df = with_anomaly_scores(
        hourly_df.withColumnRenamed("sentiment", "sentiment_mean"), size
    )
    expected = (
        (volumes.astype(float) - 10**12)
        .rolling(size, min_periods=1)
        .std()
        .shift()
        .where(volumes.index >= size)
    )
    np.testing.assert_allclose(
        np.array(column(scored_df, "volume_std_24", "ts"), float), expected, atol=1e-6
    )
    assert "stddev" not in scored_df._jdf.queryExecution().optimizedPlan().toString()
