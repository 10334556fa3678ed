"""Label signals with the direction of the subsequent price move.

During a session, sentiment may affect the next bar, so each market hour is a separate signal (``intraday``).
Outside it, sentiment accumulates until the market opens, so all hours between two sessions are aggregated
into one signal (``overnight``). Sessions are derived from observed data, i.e. hours with posts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickertone.config import LabelRules
from tickertone.functions.market_clock import (
    is_market_hour,
    market_date,
    next_market_hour,
)
from tickertone.functions.times import hours_between
from tickertone.operators.hourly import with_bullishness
from tickertone.operators.ordering import with_bounded_window
from tickertone.operators.series import last_non_null, next_non_null
from tickertone.schemas import (
    BASELINE_FEATURES,
    HOUR_KEY,
    HOUR_VALUES,
    LABEL,
    OUTCOMES,
    POST_COUNTS,
    PRICES,
    SIGNAL_TIMES,
)

LABEL_COLUMNS = (
    "target_type",
    "ticker",
    *SIGNAL_TIMES,
    "target_horizon_hours",
    *HOUR_VALUES,
    *OUTCOMES,
)


def direction(target_return: Column, threshold: float) -> Column:
    """Return 1 for returns above ``threshold``, 0 for those below ``-threshold`` and null for neutral moves."""
    return F.when(target_return > threshold, 1).when(target_return < -threshold, 0)


def trading_days(hourly_df: DataFrame) -> DataFrame:
    """Return the open, close and previous session's close for each ticker and observed session."""
    daily_df = (
        hourly_df.filter(is_market_hour("ts"))
        .groupBy("ticker", market_date("ts").alias("market_date"))
        .agg(
            F.min("ts").alias("open_ts"),
            F.min_by("open_price", "ts").alias("open_price"),
            F.max("ts").alias("close_ts"),
            F.max_by("close_price", "ts").alias("close_price"),
            F.max_by("volume", "ts").alias("close_volume"),
        )
    )
    date_window = Window.partitionBy("ticker").orderBy("market_date")
    return daily_df.withColumns(
        {
            f"reference_{suffix}": F.lag(f"close_{suffix}").over(date_window)
            for suffix in ("ts", "price", "volume")
        }
    )


def overnight_hours(hourly_df: DataFrame) -> DataFrame:
    """Return the off-market hours between two sessions, with the previous close and the next open."""
    overnight_df = _with_price_move(hourly_df).filter(
        F.col("target_type") == "overnight"
    )
    return overnight_df.select(
        *HOUR_KEY,
        "target_ts",
        "target_price",
        "reference_ts",
        "reference_price",
        "reference_volume",
    )


def label_signals(hourly_df: DataFrame, rules: LabelRules = LabelRules()) -> DataFrame:
    """Build labelled intraday and overnight signals, one per ticker and ``ts``.

    Both types are computed in one pass with a single shuffle by ticker. An overnight signal is stored on
    the row of its last hour, so any extra columns of ``hourly_df`` are carried over from that row.
    """
    is_intraday = F.col("target_type") == "intraday"
    horizon = hours_between(F.col("ts"), F.col("target_ts"))
    is_same_day = market_date("ts") == market_date("target_ts")
    within_horizon = F.when(
        is_intraday, is_same_day & (horizon <= rules.max_intraday_hours)
    ).otherwise(horizon <= rules.max_overnight_hours)
    target_return = F.try_divide(
        F.col("target_price") - F.col("reference_price"), F.col("reference_price")
    )
    signals = (
        _aggregate_signal_hours(_with_price_move(hourly_df))
        .filter(within_horizon)
        .withColumns(
            {
                "target_horizon_hours": horizon,
                "target_return": target_return,
                LABEL: direction(target_return, rules.threshold),
            }
        )
        .filter(F.col("target_return" if rules.keep_neutral else LABEL).isNotNull())
    )
    return signals.select(
        *LABEL_COLUMNS,
        *[name for name in hourly_df.columns if name not in LABEL_COLUMNS],
    )


def label_intraday(hourly_df: DataFrame, rules: LabelRules = LabelRules()) -> DataFrame:
    """Label market hours by the return to the next observed close on the same day."""
    return label_signals(hourly_df.filter(is_market_hour("ts")), rules)


def label_overnight(
    hourly_df: DataFrame, rules: LabelRules = LabelRules()
) -> DataFrame:
    """Aggregate off-market hours and label them by the gap from the previous close to the next open."""
    return label_signals(hourly_df, rules).filter(F.col("target_type") == "overnight")


def open_signals(hourly_df: DataFrame) -> DataFrame:
    """Build an unlabelled point-in-time signal for each hour, targeting the next scheduled market hour.

    Off-market hours are aggregated cumulatively since the last close. A session's last hour and any hours
    before the ticker's first session are excluded. There is no look-ahead.
    """
    ts, in_session = F.col("ts"), is_market_hour("ts")
    last_session_bar = last_non_null(
        F.when(in_session, F.struct("ts", "close_price", "volume"))
    )
    candidates = hourly_df.withColumn("_start", last_session_bar).select(
        *hourly_df.columns,
        F.when(in_session, "intraday").otherwise("overnight").alias("target_type"),
        F.col("_start.ts").alias("reference_ts"),
        F.col("_start.close_price").alias("reference_price"),
        F.col("_start.volume").alias("reference_volume"),
        next_market_hour(ts).alias("target_ts"),
    )
    horizon = hours_between(ts, F.col("target_ts"))
    signals = candidates.filter(
        F.col("reference_ts").isNotNull() & (~in_session | (horizon == 1))
    )
    window = Window.partitionBy("ticker", "reference_ts", "target_type").orderBy("ts")
    return with_bullishness(
        signals.withColumns(
            _overnight_overrides(window) | {"target_horizon_hours": horizon}
        )
    )


def label_posts_by_next_close(
    archive: DataFrame, feature_cols: Sequence[str] = BASELINE_FEATURES
) -> DataFrame:
    """Add a naive post-level label: whether the ticker's next archived row has a higher close.

    The next row is often in the same hour with the same price, which is labelled 0. The classes are
    therefore imbalanced, and the label serves only as a baseline for :func:`label_signals`.
    ``feature_cols`` lists the columns to keep and must include ``close_price``.
    """
    posts = with_bounded_window(
        archive.select("row_id", *HOUR_KEY, *feature_cols),
        ["ticker"],
        ["ts", "row_id"],
        lambda window: {"next_close": F.lead("close_price").over(window)},
        after=1,
    )
    closes_higher = F.col("next_close") > F.col("close_price")
    return posts.filter(F.col("next_close").isNotNull()).withColumn(
        LABEL, closes_higher.cast("int")
    )


def _with_price_move(hourly_df: DataFrame) -> DataFrame:
    """Add the reference and target prices used for labelling, dropping hours that lack either bar.

    The reference is the latest in-session close, which for a market hour is its own. The target is the next
    market hour's close for intraday signals, or its open for overnight signals.
    """
    bar = F.struct("ts", "open_price", "close_price", "volume")
    in_session = F.col("_session").isNotNull()
    reference_bar = F.col("_start")
    target_bar = F.col("_end")
    return (
        hourly_df.withColumn("_session", F.when(is_market_hour("ts"), bar))
        .withColumn("_start", last_non_null(F.col("_session")))
        .withColumn("_end", next_non_null(F.col("_session"), strictly_later=True))
        .filter(reference_bar.isNotNull() & target_bar.isNotNull())
        .select(
            *hourly_df.columns,
            F.when(in_session, "intraday").otherwise("overnight").alias("target_type"),
            reference_bar["ts"].alias("reference_ts"),
            reference_bar["close_price"].alias("reference_price"),
            reference_bar["volume"].alias("reference_volume"),
            target_bar["ts"].alias("target_ts"),
            F.when(in_session, target_bar["close_price"])
            .otherwise(target_bar["open_price"])
            .alias("target_price"),
        )
    )


def _aggregate_signal_hours(df: DataFrame) -> DataFrame:
    """Aggregate hours with the same ticker and target, keeping the last row with the aggregated values."""
    window = Window.partitionBy("ticker", "target_ts", "target_type")
    span = {
        "signal_start": F.min("ts").over(window),
        "signal_end": F.max("ts").over(window),
    }
    return with_bullishness(
        df.withColumns(_overnight_overrides(window) | span).filter(
            F.col("ts") == F.col("signal_end")
        )
    )


def _overnight_overrides(window: WindowSpec) -> dict[str, Column]:
    is_overnight = F.col("target_type") == "overnight"
    return {
        name: F.when(is_overnight, agg).otherwise(F.col(name))
        for name, agg in _overnight_aggregates(window).items()
    }


def _overnight_aggregates(window: WindowSpec) -> dict[str, Column]:
    """Build the overnight aggregates. Off-market hours have no bar, so all four prices use the last close."""
    post_count = F.col("post_count")
    return {
        **dict.fromkeys(PRICES, F.col("reference_price")),
        "volume": F.col("reference_volume"),
        "sentiment_mean": F.sum(F.col("sentiment_mean") * post_count).over(window)
        / F.sum(post_count).over(window),
        "sentiment_median": _median(F.collect_list("sentiment_median").over(window)),
        "sentiment_std": F.coalesce(
            F.stddev_samp("sentiment_mean").over(window), F.lit(0.0)
        ),
        "sentiment_min": F.min("sentiment_min").over(window),
        "sentiment_max": F.max("sentiment_max").over(window),
        **{name: F.sum(name).over(window) for name in POST_COUNTS},
    }


def _median(values: Column) -> Column:
    """Compute the median of a short array. Spark's percentile would allocate a hash table for each small group."""

    def median_of_sorted(array: Column) -> Column:
        size = F.array_size(array)
        return (
            F.get(array, F.shiftright(size - 1, 1))
            + F.get(array, F.shiftright(size, 1))
        ) / 2

    return F.transform(F.array(F.sort_array(values)), median_of_sorted)[0]
