"""Ingest landed search hits and price bars into the post archive.

The archive holds one row per ticker, hour and text. In addition to the ``POST_ARCHIVE_SCHEMA`` columns, each
row records the scheduled run that ingested it and the archive ``revision`` that last changed it, which
lets downstream jobs process changes incrementally.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.config import BAR_HISTORY_DAYS
from tickertone.operators.dedupe import (
    compute_id_offset,
    deduplicate_latest,
    merge_archives,
)
from tickertone.operators.joins import stack
from tickertone.operators.market_context import posts_with_market_context
from tickertone.runtime import materialize
from tickertone.schemas import (
    COLLECTION_RUNS_SCHEMA,
    POST_ARCHIVE_SCHEMA,
    POST_COLUMNS,
    POST_KEY,
    PRICE_BARS_SCHEMA,
    SEARCH_HITS_SCHEMA,
)
from tickertone.sources import legacy_csv
from tickertone.sources.landing import (
    filter_bars_by_date,
    clean_posts,
    compute_fetch_windows,
    get_latest_hourly_bars,
    filter_valid_hits,
)
from tickertone.sources.stored_table import StoredTable
from tickertone.sources.tables import read_input

log = logging.getLogger(__name__)


def open_archive(spark: SparkSession, archive_path: str) -> StoredTable:
    """Return a handle to the archive table, which may not exist yet."""
    return StoredTable(spark, archive_path, POST_KEY, rebalance=False)


def with_archive_columns(
    df: DataFrame, revision: int, run_id: int | None = None
) -> DataFrame:
    """Add the ``run_id`` and ``revision`` columns to ``POST_ARCHIVE_SCHEMA`` rows."""
    return df.withColumns(
        {"run_id": F.lit(run_id).cast("long"), "revision": F.lit(revision)}
    )


def next_revision_metadata(metadata: dict, max_row_id: int | None) -> dict:
    """Return the archive's commit metadata after a write with row ids up to ``max_row_id``."""
    known_ids = [
        row_id
        for row_id in (metadata.get("last_row_id"), max_row_id)
        if row_id is not None
    ]
    return {
        "revision": metadata.get("revision", 0) + 1,
        "last_row_id": max(known_ids, default=None),
    }


def seed_archive(spark: SparkSession, seed_path: str, archive_path: str) -> None:
    """Initialize the archive from a seed file, keeping the latest version of each post.

    A missing or empty file creates an empty archive. An existing archive is left unchanged.
    """
    archive = open_archive(spark, archive_path)
    if not archive.exists():
        seed_df, metadata = _read_seed(spark, seed_path)
        archive.replace(_deduplicate_posts(seed_df), **metadata)


def collect(
    spark: SparkSession,
    hits_path: str,
    bars_path: str,
    archive_path: str,
    seed_path: str | None = None,
) -> int:
    """Ingest all landed hits as a single run and return the archive's resulting row count.

    A new archive is initialized from the file at ``seed_path``, if that exists. Nothing is written when
    there are no valid posts or no bars. Ingestion is idempotent: reprocessing the same hits leaves the
    archive's posts unchanged.
    """
    archive = open_archive(spark, archive_path)
    hits_df = read_input(spark, hits_path, SEARCH_HITS_SCHEMA, missing_ok=True)
    bars_df = read_input(spark, bars_path, PRICE_BARS_SCHEMA, missing_ok=True)
    if filter_valid_hits(hits_df).isEmpty() or bars_df.isEmpty():
        log.warning(
            "There are no posts or no bars to collect; the archive is unchanged"
        )
    elif seed_path and not archive.exists():
        seed_df, seed_metadata = _read_seed(spark, seed_path)
        increment_df, metadata = _build_archive_increment(
            hits_df, bars_df, seed_metadata
        )
        archive.replace(
            _deduplicate_posts(stack([seed_df, increment_df])),
            **seed_metadata | metadata,
        )
    else:
        increment_df, metadata = _build_archive_increment(
            hits_df, bars_df, archive.notes()
        )
        archive.upsert(_deduplicate_posts(increment_df), **metadata)
    row_count = archive.count() if archive.exists() else 0
    log.info("The archive at %s has %d rows", archive_path, row_count)
    return row_count


def collect_runs(
    spark: SparkSession,
    runs_path: str,
    hits_path: str,
    bars_path: str,
    archive_path: str,
    history_days: int = BAR_HISTORY_DAYS,
) -> list[int]:
    """Apply pending scheduled runs to the archive in order and return their ids.

    Each run reads only its own hits and the bars in its fetch window. It is marked as finished in the same
    commit that adds its rows, so a restart neither repeats nor skips a run.
    """
    archive = open_archive(spark, archive_path)
    finished_ids = archive.notes().get("finished_runs", [])
    runs_df = read_input(spark, runs_path, COLLECTION_RUNS_SCHEMA)
    pending_ids = sorted(
        {run.run_id for run in runs_df.select("run_id").collect()} - set(finished_ids)
    )
    hits_df = read_input(spark, hits_path, SEARCH_HITS_SCHEMA).filter(
        F.col("run_id").isin(pending_ids)
    )
    bars_df = read_input(spark, bars_path, PRICE_BARS_SCHEMA)
    # Collect dates as strings, because a post's timestamp may be outside Python's supported year range.
    date_cols = [F.col(name).cast("string") for name in ("start_date", "end_date")]
    runs_with_bars_df = compute_fetch_windows(
        runs_df, hits_df, bars_df, history_days
    ).filter(F.col("bar_rows") > 0)
    fetch_windows = {
        run_id: window
        for run_id, *window in runs_with_bars_df.select("run_id", *date_cols).collect()
    }
    for run_id in pending_ids:
        finished_ids = [*finished_ids, run_id]
        if run_id in fetch_windows:
            run_bars_df = filter_bars_by_date(bars_df, *fetch_windows[run_id])
            increment_df, metadata = _build_archive_increment(
                hits_df.filter(F.col("run_id") == run_id),
                run_bars_df,
                archive.notes(),
                run_id,
            )
            archive.upsert(
                _deduplicate_posts(increment_df), finished_runs=finished_ids, **metadata
            )
            log.info("Applied run %d", run_id)
        else:
            archive.annotate(finished_runs=finished_ids)
            log.info("Run %d has no posts or no bars", run_id)
    return pending_ids


def load_legacy(lines_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse legacy CSV lines into typed rows. Malformed lines are quarantined and never fail the job."""
    parsed_df = materialize(legacy_csv.parse_lines(lines_df))
    StoredTable(lines_df.sparkSession, quarantine_path).replace(
        legacy_csv.get_malformed_lines(parsed_df)
    )
    return legacy_csv.get_valid_rows(parsed_df)


def merge_legacy(
    lines_df: DataFrame, archive_df: DataFrame, output_dir: str
) -> DataFrame:
    """Merge legacy CSV lines with the archive, write the result to ``output_dir/merged`` and return it.

    Archive rows take precedence. The result can be read as an archive by any job, or used to seed a new one.
    """
    legacy_df = load_legacy(lines_df, f"{output_dir}/quarantine").withColumnRenamed(
        "line_id", "row_id"
    )
    merged_table = StoredTable(lines_df.sparkSession, f"{output_dir}/merged", POST_KEY)
    merged_table.replace(merge_archives({"legacy": legacy_df, "archive": archive_df}))
    return merged_table.read()


def _read_seed(spark: SparkSession, seed_path: str) -> tuple[DataFrame, dict]:
    """Return the seed file's rows as revision 0, along with the archive's initial commit metadata."""
    seed_df = read_input(spark, seed_path, POST_ARCHIVE_SCHEMA, missing_ok=True)
    metadata = {
        "seed_path": seed_path,
        "revision": 1,
        "last_row_id": seed_df.agg(F.max("row_id")).first()[0],
    }
    return with_archive_columns(seed_df, 0), metadata


def _build_archive_increment(
    hits_df: DataFrame, bars_df: DataFrame, metadata: dict, run_id: int | None = None
) -> tuple[DataFrame, dict]:
    """Build archive rows from a batch of hits and return them with the updated commit metadata.

    Row ids are hit ids, offset if needed so that new rows sort after all existing rows.
    """
    min_hit_id, max_hit_id = hits_df.agg(F.min("hit_id"), F.max("hit_id")).first()
    id_offset = compute_id_offset(min_hit_id, after=metadata.get("last_row_id"))
    metadata = next_revision_metadata(metadata, max_hit_id + id_offset)
    # Materialize to parse the posts only once; they supply both the ticker-hours and the output rows.
    posts_df = materialize(
        clean_posts(hits_df).select("hit_id", *POST_KEY, "sentiment")
    )
    row_id = (F.col("hit_id") + id_offset).alias("row_id")
    enriched_df = posts_with_market_context(
        posts_df, get_latest_hourly_bars(bars_df)
    ).select(row_id, *POST_COLUMNS)
    return with_archive_columns(enriched_df, metadata["revision"], run_id), metadata


def _deduplicate_posts(df: DataFrame) -> DataFrame:
    """Keep the latest version of each post. Dropping seed duplicates changes their hour, so it counts as revision 1."""
    revision = F.greatest("revision", (F.col("copies") > 1).cast("int"))
    return (
        deduplicate_latest(df, POST_KEY, "row_id", count_as="copies")
        .withColumn("revision", revision)
        .drop("copies")
    )
