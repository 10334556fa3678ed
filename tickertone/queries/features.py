"""Queries for hourly aggregation, labelling and feature engineering."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import features, history, hourly, labels
from tickertone.plans.features import build_features, refresh_features
from tickertone.queries.collection import collected_archive
from tickertone.queries.inputs import hours_without_median
from tickertone.runtime import new_scratch_path
from tickertone.schemas import HOUR_KEY
from tickertone.sources.tables import read_table, table_path

# Stored columns that can be derived from ``ts`` and ``ticker_index``.
_DERIVED_ENCODINGS = (
    "sample_id",
    "indicator_name",
    "indicator_count",
    "ticker_indicators",
)


def valid_finance_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the archive to posts with complete values in the period with reliable price data."""
    return hourly.valid_posts(read_table(spark, data_dir, "post_archive"))


def clean_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts to one row per ticker-hour with market values, sentiment statistics and bullishness."""
    return hourly.ticker_hours(read_table(spark, data_dir, "post_archive"))


def market_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add exchange calendar features to each distinct ticker-hour in the archive."""
    return features.with_market_calendar(
        read_table(spark, data_dir, "post_archive").select(*HOUR_KEY).distinct()
    )


def daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's observed trading days with the previous observed day's close."""
    return labels.trading_days(hours_without_median(spark, data_dir))


def assign_overnight_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each off-market hour to the previous close and the next open."""
    return labels.overnight_hours(hours_without_median(spark, data_dir))


def intraday_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label market hours by the return to the next close on the same day."""
    return labels.label_intraday(clean_hourly(spark, data_dir))


def overnight_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label overnight and weekend periods by the price gap at the next open."""
    return labels.label_overnight(clean_hourly(spark, data_dir))


def hybrid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all labelled intraday and overnight signals."""
    return labels.label_signals(clean_hourly(spark, data_dir))


def baseline_next_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each archived post by whether its ticker's next row has a higher close."""
    return labels.label_posts_by_next_close(read_table(spark, data_dir, "post_archive"))


def price_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price bar ratios, log volume and lagged returns per ticker-hour."""
    return history.with_price_history(hours_without_median(spark, data_dir)).select(
        *HOUR_KEY, *history.PRICE_HISTORY
    )


def sentiment_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly sentiment with its short and long exponential moving averages."""
    smoothed = history.with_sentiment_emas(hours_without_median(spark, data_dir))
    return smoothed.select(*HOUR_KEY, "sentiment_mean", *history.SENTIMENT_EMAS)


def rolling_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling z-scores of hourly volume, sentiment and post count for each ticker."""
    return history.with_anomaly_scores(hours_without_median(spark, data_dir)).select(
        *HOUR_KEY, *history.ROLLING_STATS
    )


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all history features per ticker-hour."""
    return history.with_history(hours_without_median(spark, data_dir)).select(
        *HOUR_KEY, *history.HISTORY_FEATURES
    )


def ticker_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active one-hot ticker indicator and the target type flags for each labelled signal."""
    signals = features.with_target_type_flags(
        read_table(spark, data_dir, "feature_rows")
    )
    return features.with_ticker_indicators(signals).select(
        "sample_id",
        "ticker_index",
        "indicator_name",
        "indicator_count",
        "is_overnight",
        "is_intraday",
    )


def build_feature_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job on the archive and return the stored feature table."""
    features_df = build_features(
        spark, table_path(data_dir, "post_archive"), new_scratch_path(spark, "dataset")
    )
    return features_df.drop(*_DERIVED_ENCODINGS)


def refresh_features_after_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the archive, then refresh it after ingesting the search hits."""
    output_dir = new_scratch_path(spark, "dataset")
    build_features(spark, table_path(data_dir, "post_archive"), output_dir)
    return refresh_features(spark, collected_archive(spark, data_dir), output_dir).drop(
        *_DERIVED_ENCODINGS
    )
