"""Streaming queries that incrementally update ticker-hour tables as archive rows arrive.

Each query needs its own output directory. Alongside its result it stores an :class:`HourStore` and
``valid_posts`` without the text column, because recomputing an exact median needs all of an hour's values.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickertone.config import FeatureSettings
from tickertone.operators.history import (
    HISTORY_FEATURES,
    history_lookback_rows,
    with_history,
)
from tickertone.operators.hourly import ticker_hours, valid_posts
from tickertone.operators.labels import label_signals
from tickertone.operators.revisions import Tails, TouchedHours
from tickertone.schemas import HOUR_KEY, POST_ARCHIVE_SCHEMA
from tickertone.sources.hour_store import HourStore
from tickertone.sources.stored_table import StoredTable
from tickertone.streaming.micro_batches import (
    TriggerConfig,
    for_each_batch,
    is_batch_uncommitted,
    read_landing_stream,
)

# Called with the ticker-hours needed to process a batch, the per-ticker ranges to recompute, and the batch ID.
_BatchCallback = Callable[[DataFrame, Tails, int], None]


def maintain_ticker_hours(
    spark: SparkSession,
    rows_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    settings: FeatureSettings = FeatureSettings(),
) -> StreamingQuery:
    """Incrementally update the ``ticker_hours`` table, recomputing any hour that receives late data."""
    return _start_hours_stream(spark, rows_dir, output_dir, pace, settings)


def maintain_history(
    spark: SparkSession,
    rows_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    settings: FeatureSettings = FeatureSettings(),
) -> StreamingQuery:
    """Incrementally update the ``history`` table. A late row updates its hour and the ticker's subsequent hours."""
    history = StoredTable(spark, f"{output_dir}/history", HOUR_KEY)

    def upsert_history(hours: DataFrame, affected_ranges: Tails, batch_id: int) -> None:
        if is_batch_uncommitted(history, batch_id):
            hours_with_lookback = affected_ranges.with_lead_in(
                hours, history_lookback_rows(settings.rolling_rows)
            )
            updates = affected_ranges.select(
                with_history(hours_with_lookback, settings.rolling_rows)
            )
            history.upsert(
                updates.select(*HOUR_KEY, *HISTORY_FEATURES), batch_id=batch_id
            )

    return _start_hours_stream(
        spark, rows_dir, output_dir, pace, settings, upsert_history
    )


def maintain_labels(
    spark: SparkSession,
    rows_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    settings: FeatureSettings = FeatureSettings(),
) -> StreamingQuery:
    """Incrementally update the ``labels`` table.

    A signal is written once its target hour has arrived. Late data may move, update or delete it.
    """
    labels = StoredTable(spark, f"{output_dir}/labels", HOUR_KEY)

    def upsert_labels(hours: DataFrame, affected_ranges: Tails, batch_id: int) -> None:
        if is_batch_uncommitted(labels, batch_id):
            relabel_ranges = affected_ranges.from_last_market_hour(hours)
            stale_labels = (
                labels.read(
                    only=relabel_ranges.select, from_day=relabel_ranges.first_day
                )
                if labels.exists()
                else None
            )
            labels.upsert(
                label_signals(relabel_ranges.select(hours), settings.labels),
                stale_labels,
                batch_id=batch_id,
            )

    return _start_hours_stream(
        spark, rows_dir, output_dir, pace, settings, upsert_labels
    )


def _start_hours_stream(
    spark: SparkSession,
    rows_dir: str,
    output_dir: str,
    pace: TriggerConfig,
    settings: FeatureSettings,
    on_batch: _BatchCallback | None = None,
) -> StreamingQuery:
    posts = StoredTable(spark, f"{output_dir}/valid_posts", ["row_id"])
    store = HourStore(spark, output_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_batch_uncommitted(posts, batch_id):
            posts.append(batch, batch_id=batch_id)
        affected_hours = TouchedHours.of(batch)
        updates = ticker_hours(
            posts.read(affected_hours.days, affected_hours.select), settings.period
        )
        if on_batch:
            on_batch(
                store.update(
                    updates,
                    affected_hours,
                    history_lookback_rows(settings.rolling_rows),
                ),
                affected_hours.tails(),
                batch_id,
            )
        else:
            store.hours.upsert(updates)

    stream = valid_posts(
        read_landing_stream(spark, rows_dir, POST_ARCHIVE_SCHEMA, pace), settings.period
    ).drop("text", "post_count")
    return for_each_batch(stream, output_dir, pace, process_batch)
