"""Audit the archive and the labelled dataset, and export the data for each exploratory chart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.config import Period
from tickertone.operators.distributions import density_curve
from tickertone.operators.hourly import ticker_hours
from tickertone.plans.reporting import write_reports
from tickertone.reports import posts, quality, signals
from tickertone.reports.tallies import hour_tallies
from tickertone.runtime import stage
from tickertone.schemas import FEATURE_ROWS_SCHEMA, POST_ARCHIVE_SCHEMA
from tickertone.sources.csv_files import load_csv
from tickertone.sources.tables import read_input


def run_audit(
    spark: SparkSession,
    archive_path: str,
    features_path: str,
    output_dir: str,
    example_ticker: str | None = None,
    period: Period = Period(),
) -> DataFrame:
    """Write every report as CSV under ``output_dir`` and return the summary.

    The example timeline shows ``example_ticker``, which defaults to the most discussed ticker. All counts come from
    one archive scan; the distributions then read only sentiment and volume, and the timeline only its ticker.
    """
    archive_df = read_input(spark, archive_path, POST_ARCHIVE_SCHEMA)
    labelled_df = read_input(spark, features_path, FEATURE_ROWS_SCHEMA)
    hourly_counts_df = stage(hour_tallies(archive_df), "hour-tallies")
    summary_df = quality.audit_summary(hourly_counts_df, labelled_df, period)
    coverage_df = posts.ticker_coverage(hourly_counts_df)

    def build_example_timeline() -> DataFrame:
        ticker = (
            example_ticker
            or coverage_df.agg(F.min_by("ticker", "coverage_rank")).first()[0]
        )
        return posts.indexed_timeline(
            ticker_hours(
                archive_df.filter(F.col("ticker") == ticker), period, median=False
            )
        )

    reports = {
        "return_boxes": lambda: signals.return_boxes(labelled_df),
        "summary": lambda: summary_df,
        "histograms": lambda: posts.post_histograms(archive_df),
        "example_timeline": build_example_timeline,
        "up_rate_by_quintile": lambda: signals.up_rate_by_quintile(labelled_df),
        "sentiment_density": lambda: density_curve(archive_df, "sentiment"),
        "monthly_activity": lambda: posts.monthly_activity(
            hourly_counts_df, period
        ).orderBy("month_start"),
        "null_counts": lambda: quality.null_counts_from_aggregates(hourly_counts_df),
        "ticker_coverage": lambda: coverage_df.orderBy("coverage_rank"),
        "sentiment_buckets": lambda: posts.sentiment_buckets(hourly_counts_df),
        "target_balance": lambda: signals.target_balance(labelled_df),
    }
    write_reports(spark, output_dir, reports)
    return load_csv(spark, f"{output_dir}/summary", summary_df.schema)
