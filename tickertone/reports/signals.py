"""Reports on label distributions and the relationship between sentiment and labels."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product, starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.config import TARGET_TYPES, LabelRules
from tickertone.operators.columns import summary_rows
from tickertone.operators.distributions import pairwise_correlation
from tickertone.operators.joins import stack
from tickertone.operators.labels import (
    direction,
    label_posts_by_next_close,
    label_signals,
)
from tickertone.operators.ordering import number_rows
from tickertone.operators.quantiles import (
    MAXIMUM,
    MEDIAN,
    MINIMUM,
    Quantile,
    exact_quantiles,
)
from tickertone.schemas import LABEL, MARKET_VALUES

# The main numeric model inputs, which are checked against each other for redundancy.
AUDITED_FEATURES = (
    *MARKET_VALUES,
    "log_volume",
    "hourly_return",
    "high_low_range",
    "close_return_1",
    "close_return_6",
    "close_return_24",
    "volume_z_24",
    "sentiment_mean",
    "sentiment_ema_4",
    "sentiment_ema_24",
    "sentiment_z_24",
    "post_count",
    "post_count_z_24",
    "bullishness_index",
)
HIGH_CORRELATION = 0.95

SWEPT_THRESHOLDS_BP = (0, 5, 10, 20, 50)
QUINTILE_NAMES = ("Lowest", "Low", "Middle", "High", "Highest")

_WHISKER_IQR_MULTIPLIER = 1.5
_THRESHOLD_TOLERANCE = 1e-12


def target_balance(signals: DataFrame) -> DataFrame:
    """Count up and down labels per target type. Neutral moves, if present, are counted separately."""
    direction_name = (
        F.when(F.col(LABEL).isNull(), "Neutral")
        .when(F.col(LABEL) == 1, "Up")
        .otherwise("Down")
    )
    return signals.groupBy("target_type", direction_name.alias("direction")).agg(
        F.count("*").alias("row_count")
    )


def sweep_return_thresholds(
    hours: DataFrame,
    thresholds_bp: Sequence[int] = SWEPT_THRESHOLDS_BP,
    rules: LabelRules = LabelRules(),
) -> DataFrame:
    """Compute class counts and the share of labels retained at each return threshold, given in basis points."""

    def build_threshold_stats(target_type: str, threshold_bp: int) -> dict:
        matches_type = F.col("target_type") == target_type
        label = direction(F.col("target_return"), threshold_bp / 10_000)
        up_count = F.count_if(matches_type & (label == 1))
        down_count = F.count_if(matches_type & (label == 0))
        return {
            "target_type": target_type,
            "threshold_bp": threshold_bp,
            "up_rows": up_count,
            "down_rows": down_count,
            "neutral_rows": F.count_if(matches_type) - up_count - down_count,
            "kept_share": F.try_divide(up_count + down_count, F.count_if(matches_type)),
        }

    candidates_df = label_signals(hours, replace(rules, keep_neutral=True))
    return summary_rows(
        candidates_df,
        starmap(build_threshold_stats, product(TARGET_TYPES, thresholds_bp)),
    )


def compare_label_designs(
    archive: DataFrame, hours: DataFrame, rules: LabelRules = LabelRules()
) -> DataFrame:
    """Compare the class balance of the post-level baseline label with that of the two signal labels."""

    def build_class_stats(design: str, label: int) -> dict:
        matches_design = F.col("design") == design
        row_count = F.count_if(matches_design & (F.col(LABEL) == label))
        share = F.try_divide(row_count, F.count_if(matches_design))
        return {
            "design": design,
            LABEL: label,
            "row_count": row_count,
            "label_share": share,
        }

    post_labels_df = label_posts_by_next_close(archive, ["close_price"]).select(
        F.lit("post_level").alias("design"), LABEL
    )
    signal_labels_df = label_signals(hours, rules).select(
        F.col("target_type").alias("design"), LABEL
    )
    class_stats = starmap(
        build_class_stats, product(("post_level", *TARGET_TYPES), (0, 1))
    )
    return summary_rows(stack([post_labels_df, signal_labels_df]).dropna(), class_stats)


def returns_and_horizons(signals: DataFrame) -> DataFrame:
    """Compute the five-number summary of returns and the min, median and max horizon per target type."""
    quantiles = {
        "min": MINIMUM,
        "p25": Quantile(0.25, interpolate=False),
        "median": MEDIAN,
        "p75": Quantile(0.75, interpolate=False),
        "max": MAXIMUM,
    }
    stats_by_measure = {"return": list(quantiles), "horizon": ["min", "median", "max"]}
    unpivoted_df = signals.select(
        "target_type",
        F.col("target_return").alias("return"),
        F.col("target_horizon_hours").alias("horizon"),
    ).unpivot("target_type", list(stats_by_measure), "measure", "value")
    quantiles_df = exact_quantiles(
        unpivoted_df, ["target_type", "measure"], "value", quantiles
    )
    return quantiles_df.groupBy("target_type").agg(
        F.max("value_count").alias("row_count"),
        *[
            F.max(F.when(F.col("measure") == measure, F.col(name))).alias(
                f"{measure}_{name}"
            )
            for measure, stat_names in stats_by_measure.items()
            for name in stat_names
        ],
    )


def compute_feature_correlations(
    signals: DataFrame,
    features: Sequence[str] = AUDITED_FEATURES,
    threshold: float = HIGH_CORRELATION,
) -> DataFrame:
    """Compute pairwise feature correlations, flagging absolute values at or above ``threshold`` as redundant."""
    abs_correlation = F.abs("correlation")
    return pairwise_correlation(signals, features).withColumns(
        {
            "abs_correlation": abs_correlation,
            "is_high": F.coalesce(abs_correlation >= threshold, F.lit(False)),
        }
    )


def with_sentiment_quintile(signals: DataFrame) -> DataFrame:
    """Add ``quintile`` (1 to 5) by ranking on ``sentiment_mean`` and splitting into five equal-sized buckets.

    Ties are broken by ``sample_id``, so buckets stay balanced when many signals have the same sentiment.
    """
    ranked_df, row_count = number_rows(
        signals, ["sentiment_mean", "sample_id"], "_rank", start=0
    )
    last_rank = max(row_count - 1, 1)
    bucket = F.expr(
        f"(_rank * {len(QUINTILE_NAMES)} + {last_rank - 1}) div {last_rank}"
    )
    return ranked_df.withColumn(
        "quintile", F.greatest(bucket, F.lit(1)).cast("int")
    ).drop("_rank")


def up_rate_by_quintile(signals: DataFrame) -> DataFrame:
    """Compute the share of upward moves per target type and sentiment quintile."""
    bucketed_df = with_sentiment_quintile(
        signals.select("sample_id", "sentiment_mean", "target_type", LABEL)
    )
    quintile_name = F.element_at(F.lit(list(QUINTILE_NAMES)), F.col("quintile"))
    return bucketed_df.groupBy("target_type", "quintile").agg(
        quintile_name.alias("quintile_name"),
        F.count("*").alias("row_count"),
        F.avg(LABEL).alias("up_rate"),
    )


def return_boxes(signals: DataFrame) -> DataFrame:
    """Compute box-plot statistics of returns per target type and sentiment quintile.

    Whiskers extend to the most extreme returns within 1.5 IQR of the quartiles; the rest are outliers.
    """
    group_keys = ["target_type", "quintile"]
    bucketed_df = with_sentiment_quintile(
        signals.select("sample_id", "sentiment_mean", "target_type", "target_return")
    )
    # Small enough to broadcast: at most ten rows (two target types by five quintiles).
    quartiles_df = exact_quantiles(
        bucketed_df,
        group_keys,
        "target_return",
        {"q1": Quantile(0.25), "q2": MEDIAN, "q3": Quantile(0.75)},
    )
    target_return = F.col("target_return")
    q1 = F.col("q1")
    q3 = F.col("q3")
    max_whisker_length = (q3 - q1) * _WHISKER_IQR_MULTIPLIER + _THRESHOLD_TOLERANCE
    is_inlier = target_return.between(q1 - max_whisker_length, q3 + max_whisker_length)
    return (
        bucketed_df.join(F.broadcast(quartiles_df), group_keys)
        .groupBy(*group_keys, "q1", "q2", "q3")
        .agg(
            F.count("*").alias("row_count"),
            F.least(q1, F.min(F.when(is_inlier, target_return))).alias("whisker_low"),
            F.greatest(q3, F.max(F.when(is_inlier, target_return))).alias(
                "whisker_high"
            ),
            F.count_if(~is_inlier).alias("outlier_rows"),
        )
        .select(
            *group_keys,
            "row_count",
            "q1",
            "q2",
            "q3",
            "whisker_low",
            "whisker_high",
            "outlier_rows",
        )
    )
