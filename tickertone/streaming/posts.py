"""Streaming queries that incrementally update post-level tables. Each needs its own output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertone.operators.dedupe import deduplicate_latest
from tickertone.operators.joins import stack
from tickertone.operators.market_context import merge_posts_with_bars
from tickertone.operators.revisions import TouchedHours
from tickertone.plans.collection import (
    with_archive_columns,
    next_revision_metadata,
    open_archive,
)
from tickertone.schemas import (
    HOUR_KEY,
    POST_ARCHIVE_SCHEMA,
    POST_KEY,
    PRICE_BARS_SCHEMA,
    SEARCH_HITS_SCHEMA,
)
from tickertone.sources.landing import filter_valid_hits, normalize_bars_to_utc
from tickertone.sources.stored_table import StoredTable
from tickertone.streaming.micro_batches import (
    TriggerConfig,
    for_each_batch,
    is_batch_uncommitted,
    read_landing_stream,
)


def ingest_posts(
    spark: SparkSession,
    hits_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Append each valid hit to the ``posts`` table exactly once, even if it is duplicated or arrives late."""
    posts = StoredTable(spark, f"{output_dir}/posts", ["hit_id"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_batch_uncommitted(posts, batch_id):
            existing_posts = _read_existing_rows(
                posts, TouchedHours.of(batch), like=batch
            )
            posts.append(
                batch.dropDuplicates(["hit_id"]).join(
                    existing_posts, "hit_id", "left_anti"
                ),
                batch_id=batch_id,
            )

    return for_each_batch(
        filter_valid_hits(
            read_landing_stream(spark, hits_dir, SEARCH_HITS_SCHEMA, pace)
        ),
        output_dir,
        pace,
        process_batch,
    )


def upsert_archive(
    spark: SparkSession,
    rows_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Upsert into the ``archive`` table, keeping the highest ``row_id`` per post regardless of arrival order.

    The batch jobs use the same archive: collection can resume from it, and a refresh sees each batch's changes.
    """
    archive = open_archive(spark, f"{output_dir}/archive")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_batch_uncommitted(archive, batch_id):
            existing_posts = _read_existing_rows(
                archive, TouchedHours.of(batch), like=batch
            )
            versions = stack(
                [
                    batch.withColumn("_new", F.lit(True)),
                    existing_posts.withColumn("_new", F.lit(False)),
                ]
            )
            metadata = next_revision_metadata(
                archive.notes(), batch.agg(F.max("row_id")).first()[0]
            )
            updates = (
                deduplicate_latest(versions, POST_KEY, "row_id")
                .filter("_new")
                .drop("_new")
            )
            archive.upsert(
                with_archive_columns(updates, metadata["revision"]),
                batch_id=batch_id,
                **metadata,
            )

    return for_each_batch(
        read_landing_stream(spark, rows_dir, POST_ARCHIVE_SCHEMA, pace),
        output_dir,
        pace,
        process_batch,
    )


def merge_streams(
    spark: SparkSession,
    hits_dir: str,
    bars_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Incrementally update the ``merged`` table: each post with its hour's post count and latest price bar.

    Either side may arrive first, and a corrected bar replaces an earlier one, which a stream-stream join
    cannot retract. Both streams are therefore unioned into one query that recomputes every affected hour.
    """
    bars = StoredTable(spark, f"{output_dir}/bars", ["bar_id"])
    merged = StoredTable(spark, f"{output_dir}/merged", ["hit_id"])
    post_stream = filter_valid_hits(
        read_landing_stream(spark, hits_dir, SEARCH_HITS_SCHEMA, pace)
    ).drop("run_id", "created_ts")
    bar_stream = normalize_bars_to_utc(
        read_landing_stream(spark, bars_dir, PRICE_BARS_SCHEMA, pace)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_batch_uncommitted(bars, batch_id):
            bars.append(
                batch.filter(F.col("bar_id").isNotNull()).select(*bar_stream.columns),
                batch_id=batch_id,
            )
        if is_batch_uncommitted(merged, batch_id):
            affected_hours = TouchedHours.of(batch)
            new_posts = batch.filter(F.col("hit_id").isNotNull()).select(
                *post_stream.columns
            )
            posts = stack(
                [new_posts, _read_existing_rows(merged, affected_hours, like=new_posts)]
            ).dropDuplicates(["hit_id"])
            latest_bars = deduplicate_latest(
                bars.read(affected_hours.days, affected_hours.select),
                HOUR_KEY,
                "bar_id",
            )
            merged.upsert(merge_posts_with_bars(posts, latest_bars), batch_id=batch_id)

    return for_each_batch(
        post_stream.unionByName(bar_stream, allowMissingColumns=True),
        output_dir,
        pace,
        process_batch,
    )


def _read_existing_rows(
    table: StoredTable, affected_hours: TouchedHours, like: DataFrame
) -> DataFrame:
    """Read the table's existing rows for the affected hours, projected to the columns of ``like``."""
    return (
        table.read(affected_hours.days, affected_hours.select).select(*like.columns)
        if table.exists()
        else like.limit(0)
    )
