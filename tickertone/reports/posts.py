"""Reports on ticker coverage, posting activity and sentiment in the post archive.

Reports that only need counts and averages take the pre-aggregated counters from :mod:`tickertone.reports.tallies`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.config import ALL_TICKERS, Period
from tickertone.functions.numeric import clip
from tickertone.operators import sketches
from tickertone.operators.columns import summary_rows
from tickertone.operators.distributions import histogram
from tickertone.operators.hourly import in_period
from tickertone.operators.joins import stack
from tickertone.operators.ordering import number_rows, with_bounded_window
from tickertone.operators.series import (
    ticker_window_asc,
    ticker_window_desc,
    moving_average,
)
from tickertone.reports.quality import numeric_values
from tickertone.runtime import materialize
from tickertone.schemas import HOUR_KEY, MARKET_VALUES, POST_KEY

NUMERIC_POST_COLUMNS = ("sentiment", "post_count", *MARKET_VALUES)


def ticker_coverage(tallies: DataFrame, top: int = 12) -> DataFrame:
    """Rank tickers by post count, with distinct hours and mean sentiment, and flag the first ``top`` tickers."""
    coverage = tallies.groupBy("ticker").agg(
        F.sum("post_rows").alias("post_rows"),
        F.count_distinct("ts").alias("ticker_hours"),
        _average_sentiment(),
    )
    ranked = number_rows(
        coverage, [F.col("post_rows").desc(), "ticker"], "coverage_rank"
    ).rows
    rank = F.col("coverage_rank")
    return ranked.withColumns(
        {"coverage_rank": rank.cast("int"), "is_top": rank <= top}
    )


def estimated_coverage(archive: DataFrame) -> DataFrame:
    """Count rows and estimate distinct ticker-hours and posts, per ticker and overall.

    Uses HyperLogLog sketches to avoid shuffling post text.
    """
    distinct_keys = {
        "approx_ticker_hours": F.struct(*HOUR_KEY),
        "approx_post_keys": F.struct(*POST_KEY),
    }
    estimates = [F.hll_sketch_estimate(name).alias(name) for name in distinct_keys]
    views = _sketch_views(archive, sketches.DISTINCT, distinct_keys)
    return views.select("ticker", F.col("group_rows").alias("post_rows"), *estimates)


def estimated_quartiles(
    archive: DataFrame, columns: Sequence[str] = NUMERIC_POST_COLUMNS
) -> DataFrame:
    """Compute approximate quartiles per ticker and overall. Each is an observed value, not an interpolated one."""
    views = _sketch_views(
        archive, sketches.QUANTILES, {name: F.col(name) for name in columns}
    )
    quartiles = sketches.sketched_quantiles("sketch", (0.25, 0.5, 0.75))
    return views.unpivot("ticker", list(columns), "column_name", "sketch").select(
        "ticker",
        "column_name",
        sketches.sketched_count("sketch").alias("value_count"),
        *[
            F.get(quartiles, index).alias(name)
            for index, name in enumerate(("p25", "p50", "p75"))
        ],
    )


def monthly_activity(tallies: DataFrame, period: Period = Period()) -> DataFrame:
    """Compute post count, mean sentiment and active ticker count per UTC month within ``period``."""
    return (
        tallies.filter(in_period(period))
        .groupBy(F.trunc(F.col("ts").cast("date"), "month").alias("month_start"))
        .agg(
            F.sum("post_rows").alias("post_rows"),
            _average_sentiment(),
            F.count_distinct("ticker").alias("ticker_count"),
        )
    )


def sentiment_buckets(tallies: DataFrame) -> DataFrame:
    """Count negative, neutral and positive posts. Unscored posts count as neutral."""
    total, negative, positive = (
        F.zeroifnull(F.sum(name))
        for name in ("post_rows", "negative_rows", "positive_rows")
    )
    counts = {
        "Negative": negative,
        "Neutral": total - negative - positive,
        "Positive": positive,
    }
    buckets = [
        {"sentiment_bucket": name, "bucket_order": order, "post_rows": row_count}
        for order, (name, row_count) in enumerate(counts.items(), 1)
    ]
    return summary_rows(tallies, buckets)


def post_histograms(
    archive: DataFrame, sentiment_bins: int = 60, volume_bins: int = 50
) -> DataFrame:
    """Compute histograms of post sentiment and trading volume."""
    bins = F.when(F.col("column_name") == "sentiment", sentiment_bins).otherwise(
        volume_bins
    )
    return histogram(
        numeric_values(archive, ["sentiment", "volume"]),
        ["column_name"],
        "value",
        bins,
        "post_rows",
    )


def sentiment_volume_grid(archive: DataFrame, sentiment_bins: int = 50) -> DataFrame:
    """Compute a 2D histogram of sentiment against log volume for each ticker."""
    sentiment_bin = clip(
        F.floor((F.col("sentiment") + 1) * (sentiment_bins / 2)), 0, sentiment_bins - 1
    )
    # Count digits because a floating-point logarithm can be inexact at powers of ten.
    magnitude = F.length(F.col("volume").cast("string")) - 1
    return (
        archive.filter(F.col("sentiment").isNotNull() & (F.col("volume") > 0))
        .groupBy(
            "ticker",
            sentiment_bin.cast("int").alias("sentiment_bin"),
            magnitude.alias("volume_decade"),
        )
        .agg(F.count("*").alias("post_rows"))
    )


def indexed_timeline(
    hourly_df: DataFrame, max_hours: int = 240, window_size: int = 6
) -> DataFrame:
    """Return each ticker's latest hours with close rebased to 100 and moving averages of sentiment and post count."""
    recent = hourly_df.withColumn(
        "_age", F.row_number().over(ticker_window_desc())
    ).filter(F.col("_age") <= max_hours)
    window = ticker_window_asc()
    return recent.select(
        *HOUR_KEY,
        (F.try_divide("close_price", F.first("close_price").over(window)) * 100).alias(
            "close_index"
        ),
        moving_average("sentiment_mean", window, window_size).alias(
            f"sentiment_ma_{window_size}"
        ),
        moving_average("post_count", window, window_size).alias(
            f"post_count_ma_{window_size}"
        ),
    )


def smoothed_post_sentiment(archive: DataFrame, window_size: int = 5) -> DataFrame:
    """Return each archive row with its close and the mean sentiment over its ticker's trailing ``window_size`` rows."""
    return with_bounded_window(
        archive.select("row_id", *HOUR_KEY, "close_price", "sentiment"),
        ["ticker"],
        ["ts", "row_id"],
        lambda window: {
            f"sentiment_ma_{window_size}": moving_average(
                "sentiment", window, window_size
            )
        },
        before=window_size - 1,
    ).drop("sentiment")


def _average_sentiment() -> Column:
    return F.try_divide(F.sum("sentiment_sum"), F.sum("scored_rows")).alias(
        "avg_sentiment"
    )


def _sketch_views(
    archive: DataFrame, kind: sketches.SketchKind, columns: dict[str, Column]
) -> DataFrame:
    """Build per-ticker sketches and append an overall row by merging them."""
    per_ticker = materialize(sketches.sketch_groups(archive, ["ticker"], kind, columns))
    overall = sketches.merge_groups(per_ticker, [], kind, list(columns)).withColumn(
        "ticker", F.lit(ALL_TICKERS)
    )
    return stack([per_ticker, overall])
