"""Queries for data quality checks, exploratory charts and dashboard views."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators.distributions import density_curve
from tickertone.operators.hourly import ticker_hours
from tickertone.operators.joins import stack
from tickertone.operators.labels import label_signals
from tickertone.operators.ordering import first_rows
from tickertone.plans.audit import run_audit
from tickertone.plans.dashboard import refresh_dashboard
from tickertone.plans.publishing import FEATURE_ORDER, publish
from tickertone.queries.inputs import hours_without_median
from tickertone.reports import dashboard, posts, quality, signals, timing
from tickertone.reports.tallies import compute_post_counters
from tickertone.runtime import new_scratch_path
from tickertone.schemas import (
    DOUBLE,
    HOUR_KEY,
    INT,
    LONG,
    STRING,
    TIME,
    conform_to_schema,
    struct,
)
from tickertone.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

_PREVIEW_SCHEMA = struct(
    stage=STRING,
    row_no=INT,
    ticker=STRING,
    ts=TIME,
    target_type=STRING,
    close_price=DOUBLE,
    volume=LONG,
    sentiment=DOUBLE,
    post_count=LONG,
)


def hourly_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile archive row counts with the hourly aggregates and report their data quality."""
    return quality.hourly_reconciliation(_read_archive(spark, data_dir))


def feature_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feature table, reading it with its stored schema so that missing columns are detected."""
    features_df = spark.read.parquet(table_path(data_dir, "feature_rows"))
    if missing_features := quality.missing_base_features(features_df):
        log.warning(
            "The labelled file lacks these base features: %s",
            ", ".join(missing_features),
        )
    return quality.signal_profile(features_df)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each archive column."""
    return quality.null_counts(_read_archive(spark, data_dir).drop("row_id"))


def describe_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each archive column."""
    return quality.describe(_read_archive(spark, data_dir).drop("row_id"))


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by post count."""
    return posts.ticker_coverage(compute_post_counters(_read_archive(spark, data_dir)))


def approx_ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of ticker-hours and posts, per ticker and overall."""
    return posts.estimated_coverage(_read_archive(spark, data_dir))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the archive's numeric columns, per ticker and overall."""
    return posts.estimated_quartiles(_read_archive(spark, data_dir))


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post count, mean sentiment and active ticker count per month."""
    return posts.monthly_activity(compute_post_counters(_read_archive(spark, data_dir)))


def sentiment_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative, neutral and positive posts."""
    return posts.sentiment_buckets(
        compute_post_counters(_read_archive(spark, data_dir))
    )


def post_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of post sentiment and trading volume."""
    return posts.post_histograms(_read_archive(spark, data_dir))


def sentiment_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed density curve for post sentiment."""
    return density_curve(_read_archive(spark, data_dir), "sentiment")


def sentiment_volume_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by ticker, sentiment bin and order of magnitude of volume."""
    return posts.sentiment_volume_grid(_read_archive(spark, data_dir))


def indexed_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest hours with rebased prices and moving averages of sentiment and post count."""
    return posts.indexed_timeline(hours_without_median(spark, data_dir))


def post_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a moving average of post sentiment across each ticker's full history."""
    return posts.smoothed_post_sentiment(_read_archive(spark, data_dir))


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare label counts and class balance across return thresholds."""
    return signals.sweep_return_thresholds(hours_without_median(spark, data_dir))


def target_design_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the class balance of post-level, intraday and overnight labels."""
    return signals.compare_label_designs(
        _read_archive(spark, data_dir), hours_without_median(spark, data_dir)
    )


def target_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count up and down labels per target type."""
    return signals.target_balance(_read_feature_rows(spark, data_dir))


def return_horizon_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distributions of returns and horizons per target type."""
    return signals.returns_and_horizons(_read_feature_rows(spark, data_dir))


def correlation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the main features."""
    return signals.compute_feature_correlations(_read_feature_rows(spark, data_dir))


def up_rate_by_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of upward moves per sentiment quintile."""
    return signals.up_rate_by_quintile(_read_feature_rows(spark, data_dir))


def return_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for returns by target type and sentiment quintile."""
    return signals.return_boxes(_read_feature_rows(spark, data_dir))


def ticker_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and sentiment of each ticker's labelled signals, numbered chronologically."""
    return dashboard.ticker_timelines(_read_feature_rows(spark, data_dir))


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample signals for the overall and per-ticker charts."""
    return dashboard.chart_samples(_read_feature_rows(spark, data_dir))


def dashboard_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of hourly sentiment, per ticker and overall."""
    return dashboard.sentiment_histograms(_read_feature_rows(spark, data_dir))


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each scope's candidate models by test F1 and format them for display."""
    return dashboard.metrics_table(read_table(spark, data_dir, "experiment_results"))


def metric_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model comparison bar chart data, with one row per tested candidate and metric."""
    return dashboard.metric_bars(metrics_table(spark, data_dir))


def data_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit job, which also writes the data for every chart, and return its summary."""
    input_paths = table_path(data_dir, "post_archive"), table_path(
        data_dir, "feature_rows"
    )
    return run_audit(spark, *input_paths, new_scratch_path(spark, "audit"))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard views and menus and return the menus."""
    input_paths = table_path(data_dir, "feature_rows"), table_path(
        data_dir, "experiment_results"
    )
    return refresh_dashboard(spark, *input_paths, new_scratch_path(spark, "dashboard"))


def sentiment_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate market-hour sentiment with returns at leads and lags of up to six market hours."""
    return timing.compute_lead_lag_correlations(hours_without_median(spark, data_dir))


def ordered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each stage: archive, hourly aggregates, labels and features."""
    archive = _read_archive(spark, data_dir)
    hourly_df = ticker_hours(archive)
    stages = {
        "archive": (archive, ["row_id"]),
        "hourly": (hourly_df, HOUR_KEY),
        "labels": (label_signals(hourly_df), HOUR_KEY),
        "features": (read_table(spark, data_dir, "feature_rows"), FEATURE_ORDER),
    }
    previews = [
        first_rows(df, order, 5).withColumn("stage", F.lit(stage))
        for stage, (df, order) in stages.items()
    ]
    return stack(
        [
            conform_to_schema(
                df.withColumnRenamed("sentiment_mean", "sentiment"), _PREVIEW_SCHEMA
            )
            for df in previews
        ]
    )


def publish_ordered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six CSV datasets and return every record with its position in the written output."""
    input_paths = [
        table_path(data_dir, name)
        for name in ("post_archive", "feature_rows", "experiment_results")
    ]
    return publish(spark, *input_paths, new_scratch_path(spark, "published"))


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_archive")


def _read_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows")
