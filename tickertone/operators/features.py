"""Build the feature table: labelled signals with history, calendar and ticker features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.config import FeatureSettings
from tickertone.functions import market_clock
from tickertone.functions.numeric import sparse_vector
from tickertone.functions.text import to_symbol
from tickertone.operators.history import HISTORY_FEATURES, with_history
from tickertone.operators.joins import broadcast_if_small
from tickertone.operators.labels import label_signals, open_signals
from tickertone.operators.ordering import NumberedRows, number_rows

INDICATOR_PREFIX = "ticker_"
INDICATOR_COLUMNS = (
    "ticker_index",
    "indicator_name",
    "indicator_count",
    "ticker_indicators",
)


def with_market_calendar(df: DataFrame) -> DataFrame:
    """Add exchange-local calendar columns, a market-hours flag and cyclic encodings derived from ``ts``."""
    calendar_df = df.withColumns(
        {
            "market_ts": market_clock.to_market_time("ts"),
            "market_date": market_clock.market_date("ts"),
            "market_month": F.month(market_clock.market_date("ts")),
            "market_weekday": market_clock.market_weekday("ts"),
            "market_hour": market_clock.market_hour("ts"),
            "is_market_hour": market_clock.is_market_hour("ts"),
        }
    )
    return calendar_df.withColumns(
        market_clock.cyclic_encodings(F.col("market_hour"), F.col("market_weekday"))
    )


def with_target_type_flags(signals: DataFrame) -> DataFrame:
    """Add ``is_overnight`` and ``is_intraday`` as 0/1 flags."""
    target_types = ("overnight", "intraday")
    return signals.withColumns(
        {
            f"is_{name}": (F.col("target_type") == name).cast("int")
            for name in target_types
        }
    )


def with_calendar_features(signals: DataFrame) -> DataFrame:
    """Add each signal's exchange-local hour, weekday and month, target type flags and cyclic encodings."""
    calendar_df = signals.withColumns(
        {
            "signal_hour": market_clock.market_hour("ts"),
            "signal_weekday": market_clock.market_weekday("ts"),
            "signal_month": F.month(market_clock.market_date("ts")),
        }
    )
    cyclic_cols = market_clock.cyclic_encodings(
        F.col("signal_hour"), F.col("signal_weekday")
    )
    return with_target_type_flags(calendar_df).withColumns(cyclic_cols)


def signal_features(
    hourly_df: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Build labelled signals with history and calendar features.

    History features are computed over all hours before labelling, which avoids a join. Missing history
    values are filled with 0, which a model interprets as "no change".
    """
    signals = label_signals(
        with_history(hourly_df, settings.rolling_rows), settings.labels
    )
    return with_calendar_features(signals).fillna(0.0, subset=list(HISTORY_FEATURES))


def open_signal_features(
    hourly_df: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Build history and calendar features for :func:`open_signals`, whose outcomes may not be known yet."""
    signals = open_signals(with_history(hourly_df, settings.rolling_rows))
    return with_calendar_features(signals).fillna(0.0, subset=list(HISTORY_FEATURES))


def indicator_name(ticker: str) -> str:
    """Return the feature name of a ticker's one-hot indicator."""
    return INDICATOR_PREFIX + ticker.removeprefix("$")


def with_indicator_columns(signals: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Add a 0/1 column per ticker. Intended for exporting a few tickers to tools without sparse vector support."""
    return signals.withColumns(
        {
            indicator_name(ticker): (F.col("ticker") == ticker).cast("int")
            for ticker in tickers
        }
    )


def ticker_vocabulary(df: DataFrame) -> NumberedRows:
    """Return the distinct tickers with a zero-based ``ticker_index`` assigned in ascending order."""
    return number_rows(
        df.select("ticker").distinct(), ["ticker"], "ticker_index", start=0
    )


def with_ticker_indicators(
    signals: DataFrame, vocabulary: NumberedRows | None = None
) -> DataFrame:
    """One-hot encode the ticker against the vocabulary, adding ``INDICATOR_COLUMNS``.

    ``ticker_indicators`` stores the encoding as a sparse vector, so the table stays narrow even
    with tens of thousands of tickers. The other columns describe the active indicator and the vector size.
    """
    tickers, size = vocabulary or ticker_vocabulary(signals)
    index = F.col("ticker_index").cast("int")
    encodings = tickers.select(
        "ticker",
        index.alias("ticker_index"),
        F.concat(F.lit(INDICATOR_PREFIX), to_symbol(F.col("ticker"))).alias(
            "indicator_name"
        ),
        F.lit(size).alias("indicator_count"),
        sparse_vector(size, F.array(index), F.array(F.lit(1.0))).alias(
            "ticker_indicators"
        ),
    )
    return signals.join(broadcast_if_small(encodings, size), "ticker").select(
        *signals.columns, *INDICATOR_COLUMNS
    )
