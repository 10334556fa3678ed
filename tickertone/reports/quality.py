"""Row counts and data quality checks for the archive, the ticker-hours and the labelled signals."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tickertone.config import Period
from tickertone.operators.columns import summary_rows
from tickertone.operators.hourly import in_period, is_complete, ticker_hours
from tickertone.operators.joins import stack
from tickertone.operators.quantiles import Quantile, exact_quantiles
from tickertone.reports.tallies import get_null_count_columns
from tickertone.schemas import (
    BASE_FEATURES,
    DOUBLE,
    HOUR_KEY,
    LONG,
    SIGNAL_KEY,
    STRING,
    conform_to_schema,
    struct,
)

# Engineered features whose means serve as a sanity check on the lag and rolling-window calculations.
WATCHED_FEATURES = (
    "close_return_1",
    "close_return_24",
    "volume_z_24",
    "sentiment_z_24",
    "post_count_z_24",
)

_QUARTILES = {
    f"p{percent}": Quantile(percent / 100, interpolate=False)
    for percent in (25, 50, 75)
}
_DESCRIBE_SCHEMA = struct(
    column_name=STRING,
    value_count=LONG,
    null_count=LONG,
    **dict.fromkeys(
        ("mean_value", "std_value", "min_value", *_QUARTILES, "max_value"), DOUBLE
    ),
    min_text=STRING,
    max_text=STRING,
)


class DataQualityError(ValueError):
    """Raised when a table fails a data quality check that downstream steps rely on."""


def null_counts(df: DataFrame) -> DataFrame:
    """Return the null count of each column, ranked in descending order with ties broken by column name."""
    return _rank_null_counts(
        df, {name: F.count_if(F.col(name).isNull()) for name in df.columns}
    )


def null_counts_from_aggregates(agg_df: DataFrame) -> DataFrame:
    """Compute the archive's :func:`null_counts` from its pre-aggregated counters."""
    return _rank_null_counts(
        agg_df,
        {
            name: F.zeroifnull(F.sum(count_col))
            for name, count_col in get_null_count_columns(agg_df).items()
        },
    )


def _rank_null_counts(df: DataFrame, count_exprs: Mapping[str, Column]) -> DataFrame:
    entries = [
        F.struct((-count).alias("negated"), F.lit(name).alias("name"))
        for name, count in count_exprs.items()
    ]
    ranked_df = df.agg(F.sort_array(F.array(*entries)).alias("entries")).select(
        F.posexplode("entries")
    )
    return ranked_df.select(
        F.col("col.name").alias("column_name"),
        (-F.col("col.negated")).alias("null_count"),
        (F.col("pos") + 1).alias("null_rank"),
    )


def describe(df: DataFrame) -> DataFrame:
    """Compute exact statistics per column: counts, min and max, plus mean, stddev and quartiles if numeric."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    non_numeric_cols = [name for name in df.columns if name not in numeric_cols]
    # String min/max requires a slower aggregation strategy, so numeric columns are aggregated separately.
    column_groups = (
        (numeric_cols, _numeric_summary),
        (non_numeric_cols, _text_summary),
    )
    summary_df = stack(
        [
            conform_to_schema(
                _summarize_columns(df, names, summary_fn), _DESCRIBE_SCHEMA
            )
            for names, summary_fn in column_groups
            if names
        ]
    )
    if not numeric_cols:
        return summary_df
    # Small enough to broadcast: one row per numeric column.
    quartiles_df = exact_quantiles(
        numeric_values(df, numeric_cols), ["column_name"], "value", _QUARTILES
    ).drop("value_count")
    return conform_to_schema(
        summary_df.drop(*_QUARTILES).join(
            F.broadcast(quartiles_df), "column_name", "left"
        ),
        _DESCRIBE_SCHEMA,
    )


def numeric_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given columns into ``column_name`` and a double ``value``."""
    return df.select(*[F.col(name).cast("double") for name in columns]).unpivot(
        [], None, "column_name", "value"
    )


def audit_summary(
    hours: DataFrame, signals: DataFrame, period: Period = Period()
) -> DataFrame:
    """Compute audit metrics for the archive, using the aggregates in ``hours``, and for the labelled signals."""
    ticker_count = F.count_distinct("ticker")
    archive_checks = [
        _check_result_columns("raw_rows", count=F.zeroifnull(F.sum("post_rows"))),
        _check_result_columns(
            "raw_columns", count=F.lit(len(get_null_count_columns(hours)))
        ),
        _check_result_columns("tickers", count=ticker_count),
        _check_result_columns("ticker_hours", count=F.count("*")),
        _check_result_columns(
            "duplicate_post_keys",
            count=F.zeroifnull(F.sum("post_rows") - F.sum("distinct_posts")),
        ),
        _check_result_columns("ts_min", time=F.min("ts")),
        _check_result_columns("ts_max", time=F.max("ts")),
        _check_result_columns(
            "clean_ticker_hours",
            count=F.count_if(in_period(period) & (F.col("complete_rows") > 0)),
        ),
    ]
    signal_checks = [
        _check_result_columns("labelled_rows", count=F.count("*")),
        _check_result_columns(
            "feature_columns",
            count=ticker_count + len(signals.drop("sample_id").columns),
        ),
    ]
    return stack(
        [summary_rows(hours, archive_checks), summary_rows(signals, signal_checks)]
    )


def hourly_profile(hours: DataFrame) -> DataFrame:
    """Return a one-row profile of a ticker-hour table: row counts, duplicate keys, nulls and value ranges."""
    ticker_stats_df = hours.groupBy("ticker").agg(
        F.sum("post_count").alias("kept_rows"),
        F.count("*").alias("ticker_hours"),
        F.lit(1).alias("tickers"),
        (F.count("*") - F.count_distinct("ts")).alias("duplicate_ticker_hours"),
        F.sum(_row_null_count(hours)).alias("null_cells"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        F.min("bullishness_index").alias("min_bullishness"),
        F.max("bullishness_index").alias("max_bullishness"),
    )
    count_cols = (
        "kept_rows",
        "ticker_hours",
        "tickers",
        "duplicate_ticker_hours",
        "null_cells",
    )
    return ticker_stats_df.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in count_cols],
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
        F.min("min_bullishness").alias("min_bullishness"),
        F.max("max_bullishness").alias("max_bullishness"),
    )


def hourly_reconciliation(archive: DataFrame, period: Period = Period()) -> DataFrame:
    """Return one row that reconciles the archive's row counts and profiles the clean ticker-hours."""
    is_in_period = in_period(period)
    archive_counts_df = archive.agg(
        F.count("*").alias("raw_rows"),
        F.count_if(~is_in_period).alias("early_rows"),
        (F.count_if(is_in_period) - F.count_if(is_in_period & is_complete())).alias(
            "unusable_rows"
        ),
    )
    combined_df = archive_counts_df.unionByName(
        hourly_profile(ticker_hours(archive, period)), allowMissingColumns=True
    )
    return combined_df.agg(*[F.max(name).alias(name) for name in combined_df.columns])


def missing_base_features(signals: DataFrame) -> list[str]:
    """Return the names of the base feature columns missing from ``signals``."""
    existing_cols = set(signals.columns)
    return [name for name in BASE_FEATURES if name not in existing_cols]


def signal_profile(signals: DataFrame) -> DataFrame:
    """Return a one-row profile of the signals: counts, missing features, nulls, duplicates and feature means."""
    missing_features = missing_base_features(signals)
    return signals.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("ticker").alias("ticker_indicators"),
        F.lit(len(missing_features)).cast("long").alias("missing_base_features"),
        F.zeroifnull(F.sum(_row_null_count(signals))).alias("null_cells"),
        (F.count("*") - F.count_distinct(F.struct(*SIGNAL_KEY))).alias(
            "duplicate_signals"
        ),
        *[
            (
                F.lit(None).cast("double") if name in missing_features else F.avg(name)
            ).alias(f"mean_{name}")
            for name in WATCHED_FEATURES
        ],
    )


def validate_hours(hours: DataFrame) -> Row:
    """Return the table's profile, or raise if it has duplicate keys, nulls or bullishness outside [-1, 1]."""
    profile = hourly_profile(hours).first()
    in_range = (
        profile.min_bullishness is None
        or -1 <= profile.min_bullishness <= profile.max_bullishness <= 1
    )
    if profile.duplicate_ticker_hours or profile.null_cells or not in_range:
        raise DataQualityError(
            f"The ticker-hours are not fit for labelling: {profile.asDict()}"
        )
    return profile


def validate_signals(signals: DataFrame) -> Row:
    """Return the table's profile, or raise if it has missing base features, nulls or duplicate signals."""
    if missing_features := missing_base_features(signals):
        raise DataQualityError(
            f"Base features are missing: {', '.join(missing_features)}"
        )
    profile = signal_profile(signals).first()
    if profile.null_cells or profile.duplicate_signals:
        raise DataQualityError(
            f"The signals are not fit for training: {profile.asDict()}"
        )
    return profile


def _row_null_count(df: DataFrame) -> Column:
    return reduce(
        operator.add, [F.col(name).isNull().cast("long") for name in df.columns]
    )


def _check_result_columns(
    name: str, *, count: Column | None = None, time: Column | None = None
) -> dict[str, Column]:
    values = {
        "count_value": F.lit(count).cast("long"),
        "time_value": F.lit(time).cast("timestamp_ntz"),
    }
    return {"check_name": F.lit(name), **values}


def _summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    summary_fn: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Return one row per column with its non-null count, null count and the aggregates from ``summary_fn``."""

    def build_column_stats(name: str) -> dict[str, Column]:
        counts = {
            "value_count": F.count(name),
            "null_count": F.count("*") - F.count(name),
        }
        return {"column_name": F.lit(name), **counts, **summary_fn(name)}

    return summary_rows(df, map(build_column_stats, columns))


def _numeric_summary(name: str) -> dict[str, Column]:
    agg_fns = {
        "mean_value": F.avg,
        "std_value": F.stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }
    return {
        stat_name: agg_fn(F.col(name).cast("double"))
        for stat_name, agg_fn in agg_fns.items()
    }


def _text_summary(name: str) -> dict[str, Column]:
    return {
        "min_text": F.min(name).cast("string"),
        "max_text": F.max(name).cast("string"),
    }
