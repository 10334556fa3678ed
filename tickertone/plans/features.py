"""Build, validate and store the feature table from the post archive.

The output directory holds the :class:`HourStore` tables, the ``features`` table and CSV ``reports``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.config import FeatureSettings
from tickertone.functions.times import to_epoch_days
from tickertone.operators.features import (
    INDICATOR_COLUMNS,
    signal_features,
    ticker_vocabulary,
    with_ticker_indicators,
)
from tickertone.operators.history import history_lookback_rows
from tickertone.operators.hourly import ticker_hours
from tickertone.operators.joins import stack, null_safe_anti_join
from tickertone.operators.ordering import NumberedRows
from tickertone.operators.revisions import TouchedHours
from tickertone.plans.collection import open_archive
from tickertone.plans.reporting import write_reports
from tickertone.reports.quality import validate_hours, validate_signals
from tickertone.reports.signals import (
    compute_feature_correlations,
    returns_and_horizons,
    target_balance,
)
from tickertone.runtime import materialize, run_concurrently
from tickertone.schemas import HOUR_KEY, POST_ARCHIVE_SCHEMA
from tickertone.sources.hour_store import HourStore
from tickertone.sources.stored_table import StoredTable
from tickertone.sources.tables import read_commit_metadata, read_input

log = logging.getLogger(__name__)


def feature_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return a handle to the feature table under ``output_dir``."""
    return StoredTable(spark, f"{output_dir}/features", HOUR_KEY, rebalance=False)


def build_features(
    spark: SparkSession,
    archive_path: str,
    output_dir: str,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Build the feature table from the full archive, overwrite the stored table and return it.

    Both the ticker-hours and the signals are validated before anything is overwritten.
    """
    revision = read_commit_metadata(spark, archive_path).get("revision", 0)
    hourly_df = materialize(
        ticker_hours(
            read_input(spark, archive_path, POST_ARCHIVE_SCHEMA), settings.period
        )
    )
    hourly_profile, signals_df = run_concurrently(
        spark,
        lambda: validate_hours(hourly_df),
        lambda: materialize(signal_features(hourly_df, settings)),
    )
    signals_profile, vocabulary = run_concurrently(
        spark,
        lambda: validate_signals(signals_df),
        lambda: ticker_vocabulary(signals_df),
    )
    log.info(
        "Ticker-hours: %s. Signals: %s",
        hourly_profile.asDict(),
        signals_profile.asDict(),
    )

    reports = {
        "target_balance": lambda: target_balance(signals_df),
        "returns_and_horizons": lambda: returns_and_horizons(signals_df),
        "high_correlations": lambda: compute_feature_correlations(signals_df).filter(
            "is_high"
        ),
    }
    table = feature_table(spark, output_dir)
    metadata = _source_metadata(archive_path, revision, settings)
    run_concurrently(
        spark,
        lambda: _overwrite_signals(table, signals_df, vocabulary, metadata),
        lambda: HourStore(spark, output_dir).replace(hourly_df, **metadata),
        lambda: write_reports(spark, f"{output_dir}/reports", reports),
    )
    return table.read()


def refresh_features(
    spark: SparkSession,
    archive_path: str,
    output_dir: str,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Incrementally refresh the feature table from the archive and return it.

    The result matches a full rebuild, but only the hours changed since the last build are reaggregated,
    and only the signals they can affect are recomputed. Tables built from a different archive or with
    different settings are rebuilt in full.
    """
    hour_store = HourStore(spark, output_dir)
    table = feature_table(spark, output_dir)
    archive_metadata = read_commit_metadata(spark, archive_path)
    source_paths = (archive_path, archive_metadata.get("seed_path"))
    last_commits = hour_store.hours.notes(), table.notes()
    can_refresh_incrementally = all(
        commit.get("settings") == repr(settings)
        and commit["archive_path"] in source_paths
        for commit in last_commits
    )
    if not can_refresh_incrementally or "revision" not in archive_metadata:
        return build_features(spark, archive_path, output_dir, settings)
    last_processed_revision = min(commit["archive_revision"] for commit in last_commits)
    if last_processed_revision == archive_metadata["revision"]:
        return table.read()

    archive = open_archive(spark, archive_path)
    metadata = _source_metadata(archive_path, archive_metadata["revision"], settings)
    changed_hours = TouchedHours.of(
        archive.read(
            only=lambda df: df.filter(F.col("revision") > last_processed_revision)
        )
    )
    log.info("Refreshing %d ticker-hours", changed_hours.size)
    hourly_updates_df = ticker_hours(
        archive.read(changed_hours.days, changed_hours.select), settings.period
    )
    lookback_rows = history_lookback_rows(settings.rolling_rows)
    hourly_df = hour_store.update(
        hourly_updates_df, changed_hours, lookback_rows, **metadata
    )

    affected_ranges = changed_hours.tails().from_last_market_hour(hourly_df)
    recomputed_df = materialize(
        affected_ranges.select(
            signal_features(
                affected_ranges.with_lead_in(hourly_df, lookback_rows), settings
            )
        )
    )
    validate_signals(recomputed_df)
    _upsert_signals(
        table,
        table.read(only=affected_ranges.select, from_day=affected_ranges.first_day),
        recomputed_df,
        metadata,
    )
    return table.read()


def _overwrite_signals(
    table: StoredTable, signals_df: DataFrame, vocabulary: NumberedRows, metadata: dict
) -> None:
    """Overwrite the table with the encoded signals and persist the ticker vocabulary used to encode them."""
    vocabulary_dir = table.location.new_folder()
    vocabulary.rows.write.parquet(table.location.path(vocabulary_dir))
    table.replace(
        _encode_signals(signals_df, vocabulary),
        vocabulary=vocabulary_dir,
        tickers=vocabulary.size,
        **metadata,
    )


def _upsert_signals(
    table: StoredTable, stale_df: DataFrame, recomputed_df: DataFrame, metadata: dict
) -> None:
    """Replace ``stale_df`` with ``recomputed_df``, re-encoding all rows if the set of tickers changes."""
    stored_metadata = table.notes()
    vocabulary = NumberedRows(
        table.spark.read.parquet(table.location.path(stored_metadata["vocabulary"])),
        stored_metadata["tickers"],
    )

    def read_unchanged_rows() -> DataFrame:
        return null_safe_anti_join(table.read(), stale_df, HOUR_KEY)

    all_tickers_retained = _covers_tickers(recomputed_df, stale_df) or _covers_tickers(
        read_unchanged_rows(), _missing_tickers(stale_df, recomputed_df)
    )
    if all_tickers_retained and _covers_tickers(vocabulary.rows, recomputed_df):
        table.upsert(_encode_signals(recomputed_df, vocabulary), stale_df, **metadata)
    else:
        signals_df = stack(
            [read_unchanged_rows().select(*recomputed_df.columns), recomputed_df]
        )
        _overwrite_signals(table, signals_df, ticker_vocabulary(signals_df), metadata)


def _missing_tickers(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the tickers in ``df`` that are missing from ``other_df``."""
    return df.select("ticker").subtract(other_df.select("ticker"))


def _covers_tickers(df: DataFrame, required_df: DataFrame) -> bool:
    return _missing_tickers(required_df, df).isEmpty()


def _encode_signals(signals_df: DataFrame, vocabulary: NumberedRows) -> DataFrame:
    """Add the ticker indicators and a ``sample_id`` derived from the epoch hour and ticker index."""
    epoch_hour = to_epoch_days(F.col("ts")).cast("long") * 24 + F.hour("ts")
    sample_id = F.shiftleft(epoch_hour, 31) + F.col("ticker_index")
    return with_ticker_indicators(signals_df, vocabulary).select(
        sample_id.alias("sample_id"), *signals_df.columns, *INDICATOR_COLUMNS
    )


def _source_metadata(
    archive_path: str, revision: int, settings: FeatureSettings
) -> dict:
    return {
        "archive_path": archive_path,
        "archive_revision": revision,
        "settings": repr(settings),
    }
