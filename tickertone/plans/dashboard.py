"""Publish precomputed dashboard views, so that each interaction is a lookup rather than a full scan."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.reports import dashboard
from tickertone.runtime import run_concurrently
from tickertone.schemas import EXPERIMENT_RESULTS_SCHEMA, FEATURE_ROWS_SCHEMA
from tickertone.sources.stored_table import StoredTable
from tickertone.sources.tables import read_input


def refresh_dashboard(
    spark: SparkSession, features_path: str, results_path: str, output_dir: str
) -> DataFrame:
    """Publish the views as tables under ``output_dir``, then publish and return the menus that reference them.

    A missing input is not an error: its menu and views are empty. Views are sorted by their filter
    columns, so a lookup can skip most of each file.
    """
    signals_df = read_input(spark, features_path, FEATURE_ROWS_SCHEMA, missing_ok=True)
    results_df = read_input(
        spark, results_path, EXPERIMENT_RESULTS_SCHEMA, missing_ok=True
    )

    def publish_view(name: str, df: DataFrame, *sort_cols: str) -> DataFrame:
        StoredTable(spark, f"{output_dir}/{name}").replace(
            df.sortWithinPartitions(*sort_cols)
        )
        return read_view(spark, output_dir, name)

    def publish_metrics() -> DataFrame:
        sort_cols = ("model_scope", "experiment_id", "f1_rank")
        metrics_df = publish_view(
            "metrics", dashboard.metrics_table(results_df), *sort_cols
        )
        return publish_view(
            "metric_bars", dashboard.metric_bars(metrics_df), *sort_cols
        )

    menus_df, *_ = run_concurrently(
        spark,
        lambda: dashboard.menus(signals_df, results_df),
        lambda: publish_view(
            "samples", dashboard.chart_samples(signals_df), "view_name", "draw_no"
        ),
        lambda: publish_view(
            "histograms",
            dashboard.sentiment_histograms(signals_df),
            "view_name",
            "bin_no",
        ),
        lambda: publish_view(
            "timelines", dashboard.ticker_timelines(signals_df), "ticker", "point_no"
        ),
        publish_metrics,
    )
    return publish_view("menus", menus_df, "menu", "menu_position")


def read_view(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a published table: menus, samples, histograms, timelines, metrics or metric_bars."""
    return StoredTable(spark, f"{output_dir}/{name}").read()
