"""Lag and rolling-window features computed from each ticker's history.

Lags and windows count observed ticker-hours regardless of time gaps, and never look ahead. All
functions use the same window partitioning, so together they need only one shuffle.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.config import EMA_SPANS, RETURN_LAGS, ROLLING_ROWS, Z_CLIP
from tickertone.functions.numeric import clip
from tickertone.operators.series import ema_memory, ticker_window_asc, with_emas

# Maps each series that gets an anomaly score to its hourly source column.
Z_SCORE_SERIES = {
    "volume": "volume",
    "sentiment": "sentiment_mean",
    "post_count": "post_count",
}

PRICE_HISTORY = (
    "hourly_return",
    "high_low_range",
    "log_volume",
    *(f"close_return_{lag}" for lag in RETURN_LAGS),
)
SENTIMENT_EMAS = tuple(f"sentiment_ema_{span}" for span in EMA_SPANS)
ROLLING_STATS = tuple(
    f"{series}_{stat}_24" for series in Z_SCORE_SERIES for stat in ("mean", "std", "z")
)
HISTORY_FEATURES = (
    *PRICE_HISTORY,
    *SENTIMENT_EMAS,
    *(f"{series}_z_24" for series in Z_SCORE_SERIES),
)

# A standard deviation below this is floating-point noise in a constant window.
_STDDEV_TOLERANCE = 1e-12
# Spark generates code for an unrolled sum but interprets an array aggregate. Longer sums are too large for codegen.
_MAX_UNROLLED_TERMS = 48


def with_price_history(
    hourly_df: DataFrame, lags: Sequence[int] = RETURN_LAGS
) -> DataFrame:
    """Add bar ratios, log volume and lagged returns. A null or zero divisor yields null."""
    opening = F.col("open_price")
    closing = F.col("close_price")
    lagged = {
        f"close_return_{k}": F.try_divide(
            closing, F.lag(closing, k).over(ticker_window_asc())
        )
        - 1
        for k in lags
    }
    return hourly_df.withColumns(
        {
            "hourly_return": F.try_divide(closing - opening, opening),
            "high_low_range": F.try_divide(
                F.col("high_price") - F.col("low_price"), opening
            ),
            "log_volume": F.log1p("volume"),
            **lagged,
        }
    )


def with_sentiment_emas(
    hourly_df: DataFrame, spans: Sequence[int] = EMA_SPANS
) -> DataFrame:
    """Add an exponential moving average of the hourly mean sentiment for each span."""
    return with_emas(
        hourly_df, "sentiment_mean", {f"sentiment_ema_{span}": span for span in spans}
    )


def with_anomaly_scores(
    hourly_df: DataFrame, rolling_rows: int = ROLLING_ROWS, z_clip: float = Z_CLIP
) -> DataFrame:
    """Add each series' mean and standard deviation over the previous ``rolling_rows`` rows, and its z-score.

    The z-score is clipped, and is 0 when the history is too short or constant. Column names end in ``_24``
    regardless of ``rolling_rows``, because saved models look up features by name.
    """
    if rolling_rows < 2:
        raise ValueError(f"A rolling deviation needs at least two rows: {rolling_rows}")
    trailing_window = ticker_window_asc().rowsBetween(-rolling_rows, -1)
    has_full_window = F.row_number().over(ticker_window_asc()) > rolling_rows
    histories = {}
    means = {}
    stddevs = {}
    z_scores = {}
    for series, source in Z_SCORE_SERIES.items():
        past = f"_{series}_past"
        mean = f"{series}_mean_24"
        stddev = f"{series}_std_24"
        histories[past] = F.when(
            has_full_window,
            F.collect_list(F.col(source).cast("double")).over(trailing_window),
        )
        count = F.array_size(past)
        sum_of_squares = _sum_over_array(past, rolling_rows, f"power({{}} - {mean}, 2)")
        means[mean] = F.get(past, 0) + F.try_divide(
            _sum_over_array(past, rolling_rows, f"({{}} - {past}[0])"), count
        )
        stddevs[stddev] = F.when(count > 1, F.sqrt(sum_of_squares / (count - 1)))
        z_score = clip(
            F.try_divide(F.col(source) - F.col(mean), F.col(stddev)), -z_clip, z_clip
        )
        z_scores[f"{series}_z_24"] = F.when(
            F.col(stddev) >= _STDDEV_TOLERANCE, z_score
        ).otherwise(0.0)
    scored_df = (
        hourly_df.withColumns(histories)
        .withColumns(means)
        .withColumns(stddevs)
        .withColumns(z_scores)
    )
    return scored_df.select(
        *dict.fromkeys(chain(hourly_df.columns, *zip(means, stddevs), z_scores))
    )


def with_history(hourly_df: DataFrame, rolling_rows: int = ROLLING_ROWS) -> DataFrame:
    """Add all of ``HISTORY_FEATURES``."""
    features_df = with_sentiment_emas(
        with_price_history(with_anomaly_scores(hourly_df, rolling_rows))
    )
    return features_df.select(*hourly_df.columns, *HISTORY_FEATURES)


def history_lookback_rows(rolling_rows: int = ROLLING_ROWS) -> int:
    """Return the number of preceding rows per ticker that can affect a row's history features."""
    return max(rolling_rows, *RETURN_LAGS, *map(ema_memory, EMA_SPANS))


def _sum_over_array(array_col: str, expected_size: int, term_template: str) -> Column:
    """Sum the SQL expression ``term_template`` over an array, substituting each element for ``{}``."""
    aggregate_sql = f"aggregate({array_col}, 0D, (_total, _value) -> _total + {term_template.format('_value')})"
    if expected_size > _MAX_UNROLLED_TERMS:
        return F.expr(aggregate_sql)
    unrolled_sql = " + ".join(
        term_template.format(f"{array_col}[{index}]") for index in range(expected_size)
    )
    return F.expr(
        f"if(array_size({array_col}) = {expected_size}, {unrolled_sql}, {aggregate_sql})"
    )
