"""Clean and normalize raw search hits and market data into posts and price bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.config import BAR_HISTORY_DAYS
from tickertone.functions.sentiment import net_sentiment
from tickertone.functions.text import clean_text, to_cashtag
from tickertone.functions.times import truncate_to_hour, parse_instant, to_utc
from tickertone.operators.columns import with_columns_once
from tickertone.operators.dedupe import deduplicate_latest
from tickertone.schemas import HOUR_KEY, MARKET_VALUES


def filter_valid_hits(hits: DataFrame) -> DataFrame:
    """Keep and clean the hits with non-empty text and a valid timestamp. Duplicates are not removed."""
    return (
        with_columns_once(
            hits.filter(F.col("text") != ""),
            {"created_ts": parse_instant(F.col("created_at"))},
        )
        .filter(F.col("created_ts").isNotNull())
        .select(
            "hit_id",
            "run_id",
            "ticker",
            "created_ts",
            truncate_to_hour(F.col("created_ts")).alias("ts"),
            clean_text(F.col("text")).alias("text"),
            net_sentiment(F.col("scores")).alias("sentiment"),
        )
    )


def clean_posts(hits: DataFrame) -> DataFrame:
    """Return the valid hits, deduplicated. Rows that share a ``hit_id`` are identical, so any one can be kept."""
    return filter_valid_hits(hits).dropDuplicates(["hit_id", "ticker"])


def normalize_bars_to_utc(raw_bars: DataFrame) -> DataFrame:
    """Key each raw bar by ticker and UTC hour. Duplicates are not removed."""
    return raw_bars.select(
        to_cashtag(F.col("symbol")).alias("ticker"),
        truncate_to_hour(
            to_utc(F.col("local_start"), F.col("utc_offset_minutes"))
        ).alias("ts"),
        "bar_id",
        *MARKET_VALUES,
    )


def get_latest_hourly_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the latest bar per ticker and UTC hour. The whole row is kept as is, even if it is incomplete."""
    return deduplicate_latest(normalize_bars_to_utc(raw_bars), HOUR_KEY, "bar_id")


def filter_bars_by_date(raw_bars: DataFrame, start: str, end: str) -> DataFrame:
    """Filter bars to exchange dates from ``start`` (inclusive) to ``end`` (exclusive), both ``YYYY-MM-DD``."""
    return raw_bars.filter(
        (_bar_date() >= F.lit(start).cast("date"))
        & (_bar_date() < F.lit(end).cast("date"))
    )


def compute_fetch_windows(
    runs: DataFrame,
    hits: DataFrame,
    raw_bars: DataFrame,
    history_days: int = BAR_HISTORY_DAYS,
) -> DataFrame:
    """Compute the date range of bars to fetch for each run with posts, and count the bars received in that range.

    The window covers the run's posts, but starts at most ``history_days`` before the run did, because
    the source only retains hourly bars that long. The end date is exclusive.
    """
    retention_cutoff = F.col("started_at") - F.make_dt_interval(F.lit(history_days))
    windows_df = (
        filter_valid_hits(hits)
        .groupBy("run_id")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .join(runs, "run_id")
        .select(
            "run_id",
            "first_ts",
            "last_ts",
            F.greatest("first_ts", retention_cutoff).cast("date").alias("start_date"),
            F.date_add(F.col("last_ts").cast("date"), 1).alias("end_date"),
            (retention_cutoff > F.col("first_ts")).alias("clamped"),
        )
    )
    daily_counts_df = raw_bars.groupBy(_bar_date().alias("bar_date")).count()
    # Adding the year as a join key turns the range join into an equi-join.
    bar_date = F.col("bar_date")
    join_conditions = [
        F.year(bar_date) == F.col("year"),
        bar_date >= F.col("start_date"),
        bar_date < F.col("end_date"),
    ]
    return (
        windows_df.withColumn(
            "year", F.explode(F.sequence(F.year("start_date"), F.year("end_date")))
        )
        .join(daily_counts_df, join_conditions, "left")
        .groupBy(*windows_df.columns)
        .agg(F.zeroifnull(F.sum("count")).alias("bar_rows"))
    )


def _bar_date() -> Column:
    return F.col("local_start").cast("date")
