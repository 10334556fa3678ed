"""Helpers for streaming from landing directories and writing each micro-batch to stored tables exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tickertone.sources.stored_table import StoredTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without an ``interval`` (e.g. ``"5 minutes"``), the query processes available data and stops."""

    files_per_batch: int = 1000
    interval: str | None = None


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Read the Parquet files in a landing directory as a stream with the declared schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", trigger_config.files_per_batch)
        .parquet(landing_dir)
    )


def build_checkpointed_writer(
    stream: DataFrame, output_dir: str, trigger_config: TriggerConfig
) -> DataStreamWriter:
    """Build a writer that checkpoints next to its tables, since batch IDs are only valid for that checkpoint."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return stream.writeStream.option(
        "checkpointLocation", f"{output_dir}/_checkpoint"
    ).trigger(**trigger)


def for_each_batch(
    stream: DataFrame,
    output_dir: str,
    trigger_config: TriggerConfig,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. On restart, Spark replays the unfinished batch with the same batch ID."""
    return (
        build_checkpointed_writer(stream, output_dir, trigger_config)
        .foreachBatch(process_batch)
        .start()
    )


def is_batch_uncommitted(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch is not yet committed to the table. Writers commit ``batch_id`` as metadata with the rows."""
    return table.notes().get("batch_id", -1) < batch_id
