"""Aggregate archived posts to one row per ticker-hour.

Forecasts are made at ticker-hour grain. Aggregating prevents a viral hour from counting as many
independent examples, while retaining its post count and sentiment spread as features.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.config import SEED, Period
from tickertone.functions.sentiment import is_negative, is_positive
from tickertone.functions.times import utc_literal
from tickertone.operators.joins import materialize_lookup
from tickertone.operators.quantiles import MEDIAN, exact_quantiles
from tickertone.runtime import materialize
from tickertone.schemas import HOUR_KEY, HOUR_VALUES, MARKET_VALUES, POST_COUNTS, PRICES

# Approximate post count above which an hour's median is computed across tasks instead of in a single one.
SKEWED_HOUR_POSTS = 50_000
# Expected number of posts that skew detection samples from an hour at the threshold.
_SAMPLED_POSTS = 500


def in_period(period: Period) -> Column:
    """Check whether ``ts`` falls within the period."""
    on_or_after_start = F.col("ts") >= utc_literal(period.start)
    return (
        on_or_after_start
        if period.end is None
        else on_or_after_start & (F.col("ts") <= utc_literal(period.end))
    )


def is_complete() -> Column:
    """Check whether a post has a sentiment, all four prices and positive volume."""
    condition = F.col("volume") > 0
    for name in (*PRICES, "sentiment"):
        condition &= F.col(name).isNotNull()
    return condition


def valid_posts(archive: DataFrame, period: Period = Period()) -> DataFrame:
    """Filter to complete posts within the period of reliable price coverage."""
    return archive.filter(in_period(period) & is_complete())


def with_bullishness(df: DataFrame) -> DataFrame:
    """Set ``bullishness_index``, the net share of positive posts. No-op if any post count column is missing."""
    if not set(POST_COUNTS) <= set(df.columns):
        return df
    net_posts = F.col("positive_post_count") - F.col("negative_post_count")
    return df.withColumn(
        "bullishness_index", F.try_divide(net_posts, F.col("post_count"))
    )


def ticker_hours(
    archive: DataFrame,
    period: Period = Period(),
    *,
    median: bool = True,
    viral_posts: int = SKEWED_HOUR_POSTS,
) -> DataFrame:
    """Aggregate valid posts into market values, sentiment statistics and counts per ticker-hour.

    Market values come from the hour's lowest ``row_id``. Posts are recounted because the stored count
    goes stale. The median is the only statistic that needs all of an hour's values at once; callers that
    do not use it can pass ``median=False``, which leaves it null and skips the skew detection pass.
    """
    posts = valid_posts(archive, period)
    if not median:
        return _aggregate_posts(posts, F.lit(None).cast("double"))
    skewed_keys = materialize(
        _find_skewed_hours(archive.filter(in_period(period)), viral_posts)
    )
    if skewed_keys.isEmpty():
        return _aggregate_posts(posts, F.median("sentiment"))

    flagged_df = posts.join(
        materialize_lookup(skewed_keys.withColumn("_viral", F.lit(True))),
        list(HOUR_KEY),
        "left",
    )
    hourly_df = _aggregate_posts(
        flagged_df, F.median(F.when(F.col("_viral").isNull(), F.col("sentiment")))
    )
    skewed_medians = exact_quantiles(
        flagged_df.filter("_viral"), HOUR_KEY, "sentiment", {"_median": MEDIAN}
    )
    return (
        hourly_df.join(skewed_medians, list(HOUR_KEY), "left")
        .withColumn("sentiment_median", F.coalesce("_median", "sentiment_median"))
        .select(*hourly_df.columns)
    )


def _find_skewed_hours(archive: DataFrame, viral_posts: int) -> DataFrame:
    """Find skewed ticker-hours by sampling. Sampling error affects how a median is computed, never its value."""
    fraction = min(1.0, _SAMPLED_POSTS / viral_posts)
    counts = (
        archive.select(*HOUR_KEY).sample(fraction, seed=SEED).groupBy(*HOUR_KEY).count()
    )
    return counts.filter(F.col("count") > viral_posts * fraction).drop("count")


def _aggregate_posts(posts: DataFrame, median: Column) -> DataFrame:
    sentiment = F.col("sentiment")
    positive_count = F.count_if(is_positive(sentiment))
    negative_count = F.count_if(is_negative(sentiment))
    hourly_df = posts.groupBy(*HOUR_KEY).agg(
        *[F.min_by(name, "row_id").alias(name) for name in MARKET_VALUES],
        F.avg(sentiment).alias("sentiment_mean"),
        median.alias("sentiment_median"),
        F.coalesce(F.stddev_samp(sentiment), F.lit(0.0)).alias("sentiment_std"),
        F.min(sentiment).alias("sentiment_min"),
        F.max(sentiment).alias("sentiment_max"),
        positive_count.alias("positive_post_count"),
        negative_count.alias("negative_post_count"),
        (F.count("*") - positive_count - negative_count).alias("neutral_post_count"),
        F.count("*").alias("post_count"),
    )
    return with_bullishness(hourly_df).select(*HOUR_KEY, *HOUR_VALUES)
