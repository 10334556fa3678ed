from datetime import date, datetime

import pytest

from tests.builders import bars, column, hits, hour, make_ohlc_prices, scores, table
from tickertone.operators.market_context import (
    merge_posts_with_bars,
    nearest_bars,
    posts_with_market_context,
)
from tickertone.schemas import COLLECTION_RUNS_SCHEMA
from tickertone.sources.landing import (
    clean_posts,
    compute_fetch_windows,
    get_latest_hourly_bars,
)


def make_posts(spark, *records):
    return clean_posts(spark.createDataFrame(hits(*records)))


def make_posts_at_offsets(spark, *offsets):
    return make_posts(
        spark, *[{"created_at": hour(offset).isoformat()} for offset in offsets]
    )


def make_hourly_bars(spark, *records):
    return get_latest_hourly_bars(spark.createDataFrame(bars(*records)))


def test_valid_timestamps_are_converted_to_utc(spark):
    expected = {
        "2024-11-04T14:23:11": datetime(2024, 11, 4, 14, 23, 11),
        "2024-11-04T14:23:11.5Z": datetime(2024, 11, 4, 14, 23, 11, 500_000),
        "2024-11-04T14:59:59.999999999Z": datetime(2024, 11, 4, 14, 59, 59, 999_999),
        "2024-01-01T03:00:00+05:30": datetime(2023, 12, 31, 21, 30),
        "2024-02-29T23:45:00.12345-00:30": datetime(2024, 3, 1, 0, 15, 0, 123_450),
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "1969-12-31T23:59:59.9Z": datetime(1969, 12, 31, 23, 59, 59, 900_000),
    }
    posts_df = make_posts(spark, *[{"created_at": raw_ts} for raw_ts in expected])
    assert column(posts_df, "created_ts", "hit_id") == list(expected.values())
    assert column(posts_df, "ts", "hit_id") == [
        t.replace(minute=0, second=0, microsecond=0) for t in expected.values()
    ]


def test_hits_with_missing_text_or_invalid_timestamps_are_dropped(spark):
    invalid_timestamps = [
        *(
            None,
            "",
            "Invalid Date",
            "2024-11-04",
            "2024-11-04 14:23:11",
            "2024-11-04T14:23",
            "0000-00-00T00:00:00Z",
        ),
        *(
            "2023-02-29T10:00:00Z",
            "2024-11-04T24:00:00Z",
            "2024-11-04T14:23:60Z",
            "2024-11-04T14:23:11.Z",
        ),
        *(
            "2024-11-04T14:23:11.1234567890",
            "2024-11-04T14:23:11+0100",
            "2024-11-04T14:23:11Z\n",
        ),
    ]
    posts_df = make_posts(
        spark,
        {"text": None},
        {"text": ""},
        *[{"created_at": raw_ts} for raw_ts in invalid_timestamps],
    )
    assert posts_df.count() == 0


def test_text_cleaning_only_replaces_line_feeds_and_trims_whitespace(spark):
    texts = [
        "a\nb\r\nc",
        "\t\N{NO-BREAK SPACE} a\tb \N{IDEOGRAPHIC SPACE}\r",
        " \n ",
        "\N{ZERO WIDTH SPACE}🚀",
    ]
    cleaned = column(
        make_posts(spark, *[{"text": text} for text in texts]), "text", "hit_id"
    )
    assert cleaned == ["a b\r c", "a\tb", "", texts[3]]


def test_sentiment_is_first_positive_minus_first_negative_score(spark):
    score_lists = [
        scores(neutral=0.1, negative=0.2, positive=0.7),
        scores(positive=None) + scores(positive=0.9, negative=0.25),
        [None, *scores(Positive=0.9)],
        [],
        None,
    ]
    sentiments = column(
        make_posts(spark, *[{"scores": entries} for entries in score_lists]),
        "sentiment",
        "hit_id",
    )
    assert sentiments == [pytest.approx(0.5), -0.25, 0.0, 0.0, None]


def test_bar_deduplication_keeps_latest_record_including_nulls(spark):
    base_record = {
        "local_start": datetime(2024, 11, 18, 9, 30),
        "utc_offset_minutes": -300,
    }
    (bar,) = make_hourly_bars(
        spark, base_record, base_record | {"close_price": None, "volume": 0}
    ).collect()
    assert (bar.ticker, bar.ts, bar.close_price, bar.volume) == (
        "$AAA",
        datetime(2024, 11, 18, 14),
        None,
        0,
    )


def test_fetch_window_is_clamped_to_source_retention(spark):
    runs = table(COLLECTION_RUNS_SCHEMA, [{}, {}, {}], started_at=hour(24))
    raw_hits = hits({"run_id": 1}, {"run_id": 2, "created_at": "1970-01-01T00:00:00Z"})
    raw_bars = bars({}, {}, {"local_start": hour(24)})
    recent, expired = (
        compute_fetch_windows(*map(spark.createDataFrame, (runs, raw_hits, raw_bars)))
        .sort("run_id")
        .collect()
    )
    assert recent[3:] == (date(2024, 11, 18), date(2024, 11, 19), False, 2)
    assert expired[3:] == (date(2022, 12, 20), date(1970, 1, 2), True, 0)


def test_join_on_skewed_hour_preserves_post_count(spark):
    merged_df = merge_posts_with_bars(
        make_posts_at_offsets(spark, *[0] * 500, 1),
        make_hourly_bars(spark, {}, {"local_start": hour(7)}),
    )
    assert sorted(merged_df.groupBy("post_count", "has_bar").count().collect()) == [
        (1, False, 1),
        (500, True, 500),
    ]


def test_gaps_are_forward_filled_then_backfilled_from_hours_with_posts(spark):
    posts_df = make_posts_at_offsets(spark, 0, 1, 2, 4, 5, 6)
    bars_df = make_hourly_bars(
        spark,
        *[
            {"local_start": hour(offset), **make_ohlc_prices(close)}
            for offset, close in ((2, 5), (3, 6), (5, 7))
        ],
    )
    assert column(
        posts_with_market_context(posts_df, bars_df), "close_price", "ts"
    ) == [5, 5, 5, 5, 7, 7]
    assert column(
        posts_with_market_context(posts_df, bars_df, backfill=False),
        "close_price",
        "ts",
    ) == [5, 5, 7, 7]


def test_posts_without_sentiment_or_valid_market_context_are_dropped(spark):
    posts_df = make_posts(
        spark,
        {},
        {"scores": None},
        {"ticker": "$NOBARS"},
        {"created_at": hour(1).isoformat()},
    )
    (valid_post,) = posts_with_market_context(
        posts_df, make_hourly_bars(spark, {}, {"local_start": hour(1), "volume": 0})
    ).collect()
    assert (valid_post.hit_id, valid_post.post_count) == (1, 2)


def test_nearest_bars_include_same_hour_and_skip_null_prices(spark):
    bars_df = make_hourly_bars(
        spark, {"local_start": hour(1)}, {"local_start": hour(2), "open_price": None}
    )
    matched_df = nearest_bars(make_posts_at_offsets(spark, 0, 1, 2), bars_df)
    assert column(matched_df, "previous_ts", "ts") == [None, hour(1), hour(1)]
    assert column(matched_df, "next_ts", "ts") == [hour(1), hour(1), None]
