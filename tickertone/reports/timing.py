"""Lead-lag analysis of sentiment and price returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.config import ALL_TICKERS
from tickertone.functions.market_clock import is_market_hour
from tickertone.operators.series import ticker_window_asc

_MIN_PAIRS = 3
# A standard deviation below this is floating-point noise in a constant series.
_MIN_STDDEV = 1e-12


def compute_lead_lag_correlations(hours: DataFrame, max_lag: int = 6) -> DataFrame:
    """Correlate each market hour's sentiment with the return ``lead_rows`` market hours later.

    Returns one row per ticker and lead from ``-max_lag`` to ``max_lag`` that has paired observations, plus the same
    for all tickers pooled. The correlation is null if there are too few pairs or either series is constant.
    """
    close = F.nullif(F.col("close_price"), F.lit(0.0))
    returns_df = hours.filter(is_market_hour("ts")).withColumn(
        "move", close / F.lag(close).over(ticker_window_asc()) - 1
    )
    shifted_returns = F.array(
        *[
            F.lead("move", lead).over(ticker_window_asc())
            for lead in range(-max_lag, max_lag + 1)
        ]
    )
    pairs_df = (
        returns_df.withColumn("moves", shifted_returns)
        .select(
            "ticker", "sentiment_mean", F.posexplode("moves").alias("place", "move")
        )
        .filter(F.col("move").isNotNull())
        .withColumn("ticker", F.explode(F.array("ticker", F.lit(ALL_TICKERS))))
    )
    sentiment_stddev = F.stddev_pop("sentiment_mean")
    return_stddev = F.stddev_pop("move")
    is_defined = (F.count("*") >= _MIN_PAIRS) & (
        F.least(sentiment_stddev, return_stddev) >= _MIN_STDDEV
    )
    correlation = F.try_divide(
        F.covar_pop("sentiment_mean", "move"), sentiment_stddev * return_stddev
    )
    return pairs_df.groupBy(
        "ticker", (F.col("place") - max_lag).alias("lead_rows")
    ).agg(
        F.count("*").alias("pair_count"),
        F.when(is_defined, correlation).alias("correlation"),
    )
