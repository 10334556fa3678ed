"""Labelling tests. Offsets are hours from Monday 10:00 New York time, so sessions span -1 to 5 and 23 to 29."""

import pytest
from pyspark.sql import functions as F

from tests.builders import archive, column, hour, make_ohlc_prices
from tickertone.config import LabelRules
from tickertone.operators.hourly import ticker_hours
from tickertone.operators.labels import (
    direction,
    label_posts_by_next_close,
    label_signals,
)


def post(offset, close, opening=None, **overrides):
    return {"ts": hour(offset), **make_ohlc_prices(close, opening), **overrides}


def collect_labelled_signals(spark, posts, **rules):
    return (
        label_signals(
            ticker_hours(spark.createDataFrame(archive(*posts))), LabelRules(**rules)
        )
        .sort("ts")
        .collect()
    )


def test_price_changes_at_threshold_are_neutral(spark):
    labels = [
        direction(F.lit(price_change), 0.001)
        for price_change in (0.001, -0.001, 0.0011, -0.0011)
    ]
    assert tuple(spark.range(1).select(*labels).first()) == (None, None, 1, 0)


def test_negative_threshold_is_rejected():
    with pytest.raises(ValueError, match="threshold"):
        LabelRules(threshold=-0.1)


def test_intraday_target_is_next_observed_hour_of_same_day(spark):
    posts = [post(0, 100), post(1, 100), post(2, 0), post(5, 110), post(23, 50)]
    (signal,) = collect_labelled_signals(spark, posts)
    assert (
        signal.ts,
        signal.target_ts,
        signal.target_return,
        signal.target_direction,
    ) == (hour(1), hour(2), -1, 0)
    signals_with_neutral = collect_labelled_signals(spark, posts, keep_neutral=True)
    assert [(row.ts, row.target_direction) for row in signals_with_neutral] == [
        (hour(0), None),
        (hour(1), 0),
    ]


def test_intraday_horizon_is_configurable(spark):
    signals = collect_labelled_signals(
        spark, [post(0, 100), post(2, 101), post(5, 102)], max_intraday_hours=2
    )
    assert [signal.target_horizon_hours for signal in signals] == [2]


def test_weekend_posts_aggregate_into_one_overnight_signal(spark):
    friday_close = post(-67, 100, volume=7)
    monday_open = post(-1, 90, opening=103)
    saturday_posts = [
        post(-48, 1, sentiment=sentiment) for sentiment in (0.9, 0.6, 0.0)
    ]
    before_first_session = post(-80, 1)
    sunday_post = post(-20, 1, sentiment=-0.5)
    after_last_session = post(9, 1)
    (signal,) = collect_labelled_signals(
        spark,
        [
            before_first_session,
            friday_close,
            *saturday_posts,
            sunday_post,
            monday_open,
            after_last_session,
        ],
    )
    assert signal.target_type == "overnight"
    assert (signal.reference_ts, signal.signal_start, signal.ts) == (
        hour(-67),
        hour(-48),
        hour(-20),
    )
    assert (
        signal.target_horizon_hours,
        signal.low_price,
        signal.volume,
        signal.post_count,
    ) == (19, 100, 7, 4)
    assert (signal.sentiment_mean, signal.sentiment_median) == pytest.approx(
        (0.25, 0.05)
    )
    assert (signal.sentiment_std, signal.bullishness_index) == pytest.approx(
        (0.5**0.5, 0.25)
    )
    assert (signal.target_return, signal.target_direction) == (pytest.approx(0.03), 1)


def test_overnight_signal_beyond_max_horizon_is_dropped(spark):
    posts = [post(5, 100), post(6, 1), post(167, 200)]
    assert collect_labelled_signals(spark, posts) == []
    assert len(collect_labelled_signals(spark, posts, max_overnight_hours=161)) == 1


def test_post_level_labels_use_close_price_of_next_row(spark):
    posts = archive(
        post(1, 11),
        post(0, 10),
        post(0, 10),
        post(2, None),
        post(3, 5),
        post(0, 1, ticker="$B"),
    )
    labels_df = label_posts_by_next_close(spark.createDataFrame(posts))
    assert column(labels_df, "row_id", "row_id") == [2, 3, 4]
    assert column(labels_df, "target_direction", "row_id") == [0, 1, None]


@pytest.mark.parametrize(
    "night, median",
    [([0.5], 0.5), ([1.0, -0.5, 0.25], 0.25), ([1.0, -0.5, 0.25, 0.5], 0.375)],
)
def test_overnight_median_avoids_percentile_aggregate(spark, night, median):
    posts = [
        post(5, 100.0),
        *[post(6 + i, 100.0, sentiment=sentiment) for i, sentiment in enumerate(night)],
        post(23, 110.0),
    ]
    signals_df = label_signals(
        ticker_hours(spark.createDataFrame(archive(*posts))).localCheckpoint()
    )
    assert column(signals_df, "sentiment_median", "ts") == [median]
    assert (
        "percentile" not in signals_df._jdf.queryExecution().optimizedPlan().toString()
    )
