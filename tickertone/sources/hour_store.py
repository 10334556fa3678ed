"""Ticker-hour storage that caches each ticker's latest hours so incremental updates can skip old partitions."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertone.functions.market_clock import is_market_hour
from tickertone.operators.joins import (
    materialize_lookup,
    broadcast_if_small,
    stack,
    null_safe_anti_join,
)
from tickertone.operators.revisions import TouchedHours
from tickertone.operators.series import ticker_window_desc
from tickertone.runtime import materialize
from tickertone.schemas import HOUR_KEY
from tickertone.sources.stored_table import StoredTable


class HourStore:
    """Manages the ``ticker_hours`` table and its bounded ``recent_hours`` cache in an output directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.hours = StoredTable(spark, f"{output_dir}/ticker_hours", HOUR_KEY)
        self._recent = StoredTable(spark, f"{output_dir}/recent_hours")

    def replace(self, hours: DataFrame, **notes) -> None:
        """Overwrite ``ticker_hours``. The ``recent_hours`` cache is rebuilt on the next update."""
        self.hours.replace(hours, build=uuid.uuid4().hex, **notes)

    def update(
        self, fresh: DataFrame, touched: TouchedHours, lead_in_rows: int, **notes
    ) -> DataFrame:
        """Upsert ``fresh`` over the ``touched`` hours and return the history needed to recompute affected rows.

        This covers each changed ticker from ``lead_in_rows`` rows before its last unchanged market hour. A ticker's
        full history is read only for late-arriving changes that the cache cannot cover. The update is idempotent.
        """
        fresh = materialize(fresh)
        retention_rows = 2 * lead_in_rows
        is_initial_load = not self.hours.exists()
        self.hours.upsert(fresh, touched.keys, **notes)
        cache_metadata = {
            "build": self.hours.notes().get("build"),
            "kept_rows": retention_rows,
        }
        if self._recent.notes() == cache_metadata:
            history_df = materialize(
                self._from_recent(fresh, touched, lead_in_rows, retention_rows)
            )
        else:
            history_df = fresh if is_initial_load else materialize(self.hours.read())
        self._recent.replace(
            _get_latest_hours(history_df, retention_rows), **cache_metadata
        )
        return history_df

    def _from_recent(
        self,
        fresh: DataFrame,
        touched: TouchedHours,
        lead_in_rows: int,
        retention_rows: int,
    ) -> DataFrame:
        recent_df = self._recent.read()
        history_df = stack(
            [null_safe_anti_join(recent_df, touched.keys, HOUR_KEY), fresh]
        )
        reload_tickers_df = materialize(
            _find_tickers_needing_history(
                recent_df, fresh, touched, lead_in_rows, retention_rows
            )
        )
        if ticker_count := reload_tickers_df.count():
            reload_tickers_df = broadcast_if_small(reload_tickers_df, ticker_count)
            full_history_df = self.hours.read(
                only=lambda hours: hours.join(reload_tickers_df, "ticker", "left_semi")
            )
            history_df = stack(
                [
                    history_df.join(reload_tickers_df, "ticker", "left_anti"),
                    full_history_df,
                ]
            )
        return history_df


def _get_latest_hours(hours: DataFrame, num_rows: int) -> DataFrame:
    """Return the latest ``num_rows`` hours per ticker. Only the keys are sorted, to find the exclusive cutoff."""
    ranked_df = hours.select(
        "ticker",
        F.col("ts").alias("_too_old"),
        F.row_number().over(ticker_window_desc()).alias("_age"),
    )
    with_cutoff_df = hours.join(
        materialize_lookup(ranked_df.filter(F.col("_age") == num_rows + 1)),
        "ticker",
        "left",
    )
    return with_cutoff_df.filter(
        F.col("_too_old").isNull() | (F.col("ts") > F.col("_too_old"))
    ).select(*hours.columns)


def _find_tickers_needing_history(
    recent_df: DataFrame,
    fresh: DataFrame,
    touched: TouchedHours,
    lead_in_rows: int,
    retention_rows: int,
) -> DataFrame:
    """Return changed tickers whose cache is full but has too short a lookback, or too few rows after the update."""
    sources = {"recent": recent_df, "fresh": fresh, "touched": touched.keys}
    tagged_keys_df = stack(
        [
            df.select(*HOUR_KEY, F.lit(name).alias("part"))
            for name, df in sources.items()
        ]
    )
    source_flags = [F.bool_or(F.col("part") == name).alias(name) for name in sources]
    hours = tagged_keys_df.repartition("ticker").groupBy(*HOUR_KEY).agg(*source_flags)
    ticker_window = Window.partitionBy("ticker")
    ts = F.col("ts")
    with_bounds_df = hours.withColumn(
        "since", F.min(F.when(F.col("touched"), ts)).over(ticker_window)
    )
    with_bounds_df = with_bounds_df.withColumn(
        "start",
        F.max(F.when(is_market_hour(ts) & (ts < F.col("since")), ts)).over(
            ticker_window
        ),
    )
    remaining_count = F.count_if(F.col("fresh") | ~F.col("touched"))
    has_too_few_rows = (F.count_if(ts < F.col("start")) < lead_in_rows) | (
        remaining_count < retention_rows
    )
    needs_history = (
        (F.count_if("recent") == retention_rows)
        & F.bool_or("touched")
        & has_too_few_rows
    )
    return (
        with_bounds_df.groupBy("ticker")
        .agg(needs_history.alias("is_outrun"))
        .filter("is_outrun")
        .select("ticker")
    )
