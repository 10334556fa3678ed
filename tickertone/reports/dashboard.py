"""Dashboard menus and the data views for each menu option."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.config import ALL_TICKERS, SEED
from tickertone.functions.numeric import hashed_fraction
from tickertone.operators.distributions import histogram
from tickertone.operators.joins import materialize_lookup, stack
from tickertone.operators.ordering import number_rows, number_within_groups
from tickertone.schemas import METRICS

SAMPLE_ROWS = 5000
CHARTED_METRICS = ("f1", "roc_auc", "precision_up", "recall_up")


def chart_samples(
    signals: DataFrame, sample_size: int = SAMPLE_ROWS, seed: int = SEED
) -> DataFrame:
    """Return a deterministic uniform sample of at most ``sample_size`` signals, per ticker and overall.

    Each row gets a hash-based sort key, and the rows with the smallest keys are selected. A prefilter limits
    the sort to about twice the sample size; the probability that it leaves too few rows is below 1e-80.
    """
    views = _explode_views(
        signals.select("sample_id", "ticker", "sentiment_mean", "volume")
    )
    view_counts = materialize_lookup(
        views.groupBy("view_name").agg(F.count("*").alias("view_rows"))
    )
    return (
        views.join(view_counts, "view_name")
        .withColumn(
            "_lot", hashed_fraction(seed, "chart sample", "view_name", "sample_id")
        )
        .filter(F.col("_lot") * F.col("view_rows") < 2 * sample_size + 300)
        .withColumn(
            "draw_no",
            F.row_number().over(
                Window.partitionBy("view_name").orderBy("_lot", "sample_id")
            ),
        )
        .filter(F.col("draw_no") <= sample_size)
        .select(
            "view_name",
            "draw_no",
            "view_rows",
            "sample_id",
            "ticker",
            "sentiment_mean",
            "volume",
        )
    )


def sentiment_histograms(signals: DataFrame, bins: int = 50) -> DataFrame:
    """Compute histograms of hourly sentiment, per ticker and overall."""
    views = _explode_views(signals.select("ticker", "sentiment_mean"))
    return histogram(views, ["view_name"], "sentiment_mean", F.lit(bins), "row_count")


def ticker_timelines(signals: DataFrame) -> DataFrame:
    """Return each ticker's close price and sentiment time series, with points numbered chronologically."""
    value_cols = ["sample_id", "ts", "close_price", "sentiment_mean"]
    points = number_within_groups(
        signals.select("ticker", *value_cols),
        ["ticker"],
        ["ts", "sample_id"],
        "point_no",
    )
    return points.select("ticker", "point_no", *value_cols)


def get_ticker_timeline(timelines: DataFrame, ticker: str) -> DataFrame:
    """Return a ticker's timeline in chronological order, or an empty DataFrame for an unknown ticker."""
    return timelines.filter(F.col("ticker") == ticker).orderBy("point_no")


def metrics_table(results: DataFrame) -> DataFrame:
    """Rank test results by F1 within each experiment and scope, with display names and rounded metrics."""
    group_cols = ["experiment_id", "model_scope"]
    ranked = number_within_groups(
        _test_results(results), group_cols, [F.col("f1").desc(), "result_id"], "f1_rank"
    )
    display_name = F.initcap(F.translate("model_name", "_", " "))
    return ranked.select(
        "result_id",
        *group_cols,
        F.format_string("%s (%s)", display_name, "resampling").alias("model_display"),
        F.col("f1_rank").cast("int"),
        *[F.bround(metric, 3).alias(metric) for metric in METRICS],
    )


def metric_bars(metrics_df: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`metrics_table` to one row per candidate and charted metric."""
    id_cols = [name for name in metrics_df.columns if name not in METRICS]
    return metrics_df.unpivot(id_cols, list(CHARTED_METRICS), "metric", "score")


def menus(
    signals: DataFrame, results: DataFrame, sample_size: int = SAMPLE_ROWS
) -> DataFrame:
    """Build the ticker and scope menus, with total and displayed row counts for each option."""
    tickers = _explode_views(signals.select("ticker")).select(
        F.col("view_name").alias("choice")
    )
    scopes = _test_results(results).select(F.col("model_scope").alias("choice"))
    return stack(
        [
            _build_menu("ticker", tickers, start=0).withColumn(
                "shown_rows", F.least("row_count", F.lit(sample_size))
            ),
            _build_menu("scope", scopes, start=1).withColumn(
                "shown_rows", F.col("row_count")
            ),
        ]
    )


def _build_menu(name: str, df: DataFrame, start: int) -> DataFrame:
    """Count rows per menu option and number the options: the overall view first, then the rest in ascending order."""
    choice_counts = df.groupBy("choice").agg(F.count("*").alias("row_count"))
    entries = number_rows(
        choice_counts,
        [F.col("choice") != ALL_TICKERS, "choice"],
        "menu_position",
        start,
    ).rows
    return entries.select(
        F.lit(name).alias("menu"),
        "choice",
        F.col("menu_position").cast("int"),
        "row_count",
    )


def _explode_views(signals: DataFrame) -> DataFrame:
    """Explode each signal into two rows: one for the overall view and one for its ticker's view."""
    return signals.withColumn(
        "view_name", F.explode(F.array(F.lit(ALL_TICKERS), "ticker"))
    )


def _test_results(results: DataFrame) -> DataFrame:
    """Filter to the test split. A results file without a split column is read with null splits and yields no rows."""
    return results.filter(F.col("split_name") == "test")
