"""Additive counts and sums over archived posts, so that one scan of the archive can serve many reports.

Reports built on these counters give the same result at post granularity and at ticker-hour granularity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.sentiment import is_negative, is_positive
from tickertone.operators.hourly import is_complete
from tickertone.schemas import HOUR_KEY

_NULL_COUNT_PREFIX = "nulls_in_"


def compute_post_counters(archive: DataFrame) -> DataFrame:
    """Return one row per post with its ticker-hour, the SHA-256 ``digest`` of its text and its additive counters."""
    sentiment = F.col("sentiment")
    counter_conditions = {
        "post_rows": F.lit(True),
        "scored_rows": sentiment.isNotNull(),
        "negative_rows": is_negative(sentiment),
        "positive_rows": is_positive(sentiment),
        "complete_rows": is_complete(),
        **{
            _NULL_COUNT_PREFIX + name: F.col(name).isNull()
            for name in archive.columns
            if name != "row_id"
        },
    }
    return archive.select(
        *HOUR_KEY,
        F.unhex(F.sha2("text", 256)).alias("digest"),
        sentiment.alias("sentiment_sum"),
        *[
            F.when(condition, 1).otherwise(0).alias(name)
            for name, condition in counter_conditions.items()
        ],
    )


def hour_tallies(archive: DataFrame) -> DataFrame:
    """Sum the post counters and count ``distinct_posts`` per ticker-hour, without shuffling the post text."""
    counters_df = compute_post_counters(archive)
    sum_exprs = [
        F.sum(name).alias(name)
        for name in counters_df.drop(*HOUR_KEY, "digest").columns
    ]
    distinct_posts_df = counters_df.groupBy(*HOUR_KEY, "digest").agg(*sum_exprs)
    return distinct_posts_df.groupBy(*HOUR_KEY).agg(
        *sum_exprs, F.count("*").alias("distinct_posts")
    )


def get_null_count_columns(counters_df: DataFrame) -> dict[str, str]:
    """Map each archive column except ``row_id`` to the name of its null count column."""
    return {
        name.removeprefix(_NULL_COUNT_PREFIX): name
        for name in counters_df.columns
        if name.startswith(_NULL_COUNT_PREFIX)
    }
