"""Queries for ingesting and merging landing data and maintaining the post archive."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import market_context
from tickertone.operators.dedupe import deduplicate_latest
from tickertone.plans import collection
from tickertone.runtime import new_scratch_path
from tickertone.schemas import POST_COLUMNS, POST_KEY, TABLE_SCHEMAS
from tickertone.sources import landing, legacy_csv
from tickertone.sources.csv_files import export_csv, load_csv
from tickertone.sources.tables import read_table, table_path


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated search hits with their UTC timestamp, cleaned text and sentiment."""
    return landing.clean_posts(read_table(spark, data_dir, "search_hits"))


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently delivered price bar for each ticker and UTC hour."""
    return landing.get_latest_hourly_bars(read_table(spark, data_dir, "price_bars"))


def bar_fetch_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date range of price bars to fetch for each collection run."""
    runs, hits, bars = (
        read_table(spark, data_dir, name)
        for name in ("collection_runs", "search_hits", "price_bars")
    )
    return landing.compute_fetch_windows(runs, hits, bars)


def merge_posts_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each post with its hourly post count and, where available, its price bar."""
    return market_context.merge_posts_with_bars(
        read_posts(spark, data_dir), read_bars(spark, data_dir)
    )


def fill_market_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing market values within each ticker and return the posts with usable values."""
    return market_context.posts_with_market_context(
        read_posts(spark, data_dir), read_bars(spark, data_dir)
    )


def asof_bar_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each post to the nearest preceding and following bars that have a price."""
    return market_context.nearest_bars(
        read_posts(spark, data_dir), read_bars(spark, data_dir)
    )


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archived posts, keeping the latest version of each and counting its copies."""
    return deduplicate_latest(
        read_table(spark, data_dir, "post_archive"),
        POST_KEY,
        "row_id",
        count_as="copies",
    )


def load_merged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse legacy CSV lines into typed rows and quarantine malformed lines."""
    return collection.load_legacy(
        read_table(spark, data_dir, "legacy_lines"),
        new_scratch_path(spark, "quarantine"),
    )


def legacy_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed legacy CSV lines with their location and rejection reason."""
    return legacy_csv.get_malformed_lines(
        legacy_csv.parse_lines(read_table(spark, data_dir, "legacy_lines"))
    )


def upsert_legacy_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive into the legacy CSV records, returning one row per post."""
    lines = read_table(spark, data_dir, "legacy_lines")
    archive = read_table(spark, data_dir, "post_archive")
    return collection.merge_legacy(
        lines, archive, new_scratch_path(spark, "legacy")
    ).drop("row_id")


def export_merged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive to CSV and read it back."""
    return _roundtrip_csv(spark, data_dir, "post_archive")


def feature_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature table to CSV and read it back."""
    return _roundtrip_csv(spark, data_dir, "feature_rows")


def collect_and_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all search hits in a single run and return the updated archive."""
    return (
        collection.open_archive(spark, collected_archive(spark, data_dir))
        .read()
        .select(*POST_COLUMNS)
    )


def collect_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the scheduled runs sequentially and return the archive with each row's source run ID."""
    archive_path = new_scratch_path(spark, "archive")
    collection.seed_archive(spark, table_path(data_dir, "post_archive"), archive_path)
    input_paths = [
        table_path(data_dir, name)
        for name in ("collection_runs", "search_hits", "price_bars")
    ]
    collection.collect_runs(spark, *input_paths, archive_path)
    return (
        collection.open_archive(spark, archive_path)
        .read()
        .select(*POST_COLUMNS, "run_id")
    )


def collected_archive(spark: SparkSession, data_dir: str) -> str:
    """Ingest the search hits in ``data_dir`` into a scratch copy of its archive and return the copy's path."""
    hits_path, bars_path, seed_path = (
        table_path(data_dir, name)
        for name in ("search_hits", "price_bars", "post_archive")
    )
    archive_path = new_scratch_path(spark, "archive")
    if not collection.collect(spark, hits_path, bars_path, archive_path, seed_path):
        collection.seed_archive(spark, seed_path, archive_path)
    return archive_path


def _roundtrip_csv(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    path = new_scratch_path(spark, "export")
    export_csv(read_table(spark, data_dir, table), path)
    return load_csv(spark, path, TABLE_SCHEMAS[table])
