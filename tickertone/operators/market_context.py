"""Join price bars to posts.

Bars, counts and gap filling are computed per ticker-hour and then joined back to the posts, so post
text never passes through a window operation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.joins import with_group_context
from tickertone.operators.series import asof_join, fill_gaps
from tickertone.schemas import HOUR_KEY, MARKET_VALUES, POST_COLUMNS


def merge_posts_with_bars(posts: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each post to its hour's post count and bar. Unmatched posts are kept with ``has_bar`` set to false."""
    joined_df = with_group_context(
        posts, HOUR_KEY, "hit_id", lambda hourly_df: _with_bar(hourly_df, bars)
    )
    return joined_df.select(
        "hit_id", *POST_COLUMNS, F.col("bar_id").isNotNull().alias("has_bar")
    )


def posts_with_market_context(
    posts: DataFrame, bars: DataFrame, *, backfill: bool = True
) -> DataFrame:
    """Join market data and keep the archivable posts: those with a sentiment, a closing price and positive volume.

    Missing market values are forward-filled from the ticker's earlier hours with posts, so a Saturday
    post gets Friday's close. ``backfill`` also fills the hours before the first value, which introduces
    look-ahead bias. Filled values provide context only; they are not prices traded in that hour.
    """

    def fill_and_filter_hours(hourly_df: DataFrame) -> DataFrame:
        filled_df = fill_gaps(
            _with_bar(hourly_df, bars), MARKET_VALUES, backfill=backfill
        )
        return filled_df.filter(
            F.col("close_price").isNotNull() & (F.col("volume") > 0)
        )

    joined_df = with_group_context(posts, HOUR_KEY, "hit_id", fill_and_filter_hours)
    return joined_df.filter(F.col("sentiment").isNotNull()).select(
        "hit_id", *POST_COLUMNS
    )


def nearest_bars(posts: DataFrame, bars: DataFrame) -> DataFrame:
    """As-of join each post to the last close at or before its hour and the first open at or after it."""
    valid_bars = bars.dropna(subset=["open_price", "close_price"])
    backward = {"previous_ts": "ts", "previous_close": "close_price"}
    forward = {"next_ts": "ts", "next_open": "open_price"}
    joined_df = with_group_context(
        posts.select("hit_id", *HOUR_KEY),
        HOUR_KEY,
        "hit_id",
        lambda hourly_df: asof_join(
            hourly_df, valid_bars, backward=backward, forward=forward
        ),
    )
    return joined_df.select("hit_id", *HOUR_KEY, *backward, *forward)


def _with_bar(hourly_df: DataFrame, bars: DataFrame) -> DataFrame:
    return hourly_df.withColumnRenamed("group_rows", "post_count").join(
        bars, list(HOUR_KEY), "left"
    )
