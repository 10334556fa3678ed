from unittest.mock import patch

import pytest

from tests.builders import (
    archive,
    bars,
    column,
    hits,
    hour,
    write_parquet_files,
    make_ohlc_prices,
)
from tests.compare import assert_same_rows, run_sql
from tests.failures import stopped_before_commit
from tickertone.config import FeatureSettings, LabelRules, Period
from tickertone.operators.hourly import ticker_hours
from tickertone.operators.revisions import TouchedHours
from tickertone.plans.collection import collect, open_archive, seed_archive
from tickertone.plans.features import build_features, feature_table, refresh_features
from tickertone.queries import sql_for
from tickertone.queries.features import refresh_features_after_collection
from tickertone.sources.hour_store import HourStore
from tickertone.streaming.posts import upsert_archive


def make_hourly_posts(ticker, offsets):
    return [
        {
            "ticker": ticker,
            "ts": hour(offset),
            "sentiment": offset % 7 / 7,
            "volume": offset % 11 + 1,
            **make_ohlc_prices(100.0 + offset % 5),
        }
        for offset in offsets
    ]


def test_incremental_refresh_matches_full_rebuild(spark, data_dir):
    collected_archive = run_sql(data_dir, sql_for("collected_archive"))
    expected = run_sql(
        data_dir, sql_for("build_feature_dataset"), post_archive=collected_archive
    )
    assert_same_rows(refresh_features_after_collection(spark, data_dir), expected)


def test_refresh_upserts_and_deletes_signals_and_recovers_from_failure(
    spark, tmp_path, data_dir
):
    archive_path = str(tmp_path / "archive")
    output_dir = str(tmp_path / "dataset")
    seed = (
        make_hourly_posts("$AAA", [0, 1])
        + make_hourly_posts("$LONG", range(-900, 6))
        + make_hourly_posts("$Z", range(30))
    )
    seed_archive(
        spark, write_parquet_files(tmp_path / "seed", archive(*seed)), archive_path
    )
    initial_snapshot = (
        refresh_features(spark, archive_path, output_dir)
        .drop("ticker_indicators")
        .toArrow()
    )

    def ingest_hours(ticker, offsets, **bar_overrides):
        new_hits = hits(
            *[
                {"ticker": ticker, "created_at": hour(offset).isoformat()}
                for offset in offsets
            ]
        )
        new_bars = bars(
            *[
                {"symbol": ticker[1:], "local_start": hour(offset), **bar_overrides}
                for offset in offsets
            ]
        )
        input_paths = write_parquet_files(
            tmp_path / ticker[1:] / "hits", new_hits
        ), write_parquet_files(tmp_path / ticker[1:] / "bars", new_bars)
        collect(spark, *input_paths, archive_path)

    def refresh_and_compare():
        refreshed_df = refresh_features(spark, archive_path, output_dir)
        collected_archive = open_archive(spark, archive_path).read().toArrow()
        expected = run_sql(
            data_dir, sql_for("build_feature_dataset"), post_archive=collected_archive
        )
        assert_same_rows(refreshed_df.select(*expected.column_names), expected)
        return refreshed_df

    features = feature_table(spark, output_dir)
    ingest_hours("$LONG", [-30, 10, 24])
    with stopped_before_commit("features"):
        refresh_features(spark, archive_path, output_dir)
    assert_same_rows(features.read().drop("ticker_indicators"), initial_snapshot)
    refresh_and_compare()
    (changes,) = features.location.current()["changes"]
    assert (
        spark.read.parquet(features.location.path(changes)).count()
        < initial_snapshot.num_rows / 5
    )

    ingest_hours("$AAA", [1], open_price=None)
    vocabulary_df = refresh_and_compare().select("ticker", "indicator_count").distinct()
    assert sorted(vocabulary_df.collect()) == [("$LONG", 2), ("$Z", 2)]
    last_commit = features.location.current()
    refresh_features(spark, archive_path, output_dir)
    assert features.location.current() == last_commit


def test_hour_store_reads_history_only_for_changes_beyond_recent_hours(spark, tmp_path):
    def make_hourly_df(*offsets):
        return ticker_hours(
            spark.createDataFrame(archive(*make_hourly_posts("$AAA", offsets))),
            median=False,
        )

    def update(new_offsets, touched_offsets):
        with patch.object(store.hours, "read", wraps=store.hours.read) as read_spy:
            series_df = store.update(
                make_hourly_df(*new_offsets),
                TouchedHours.of(make_hourly_df(*touched_offsets)),
                lead_in_rows=2,
            )
        return column(series_df, "ts", "ts"), read_spy.called

    store = HourStore(spark, str(tmp_path))
    weekly_offsets = list(range(0, 1680, 168))
    store.replace(make_hourly_df(*weekly_offsets[:8]))
    update(weekly_offsets[8:9], weekly_offsets[8:9])
    assert update(weekly_offsets[9:], weekly_offsets[9:]) == (
        list(map(hour, weekly_offsets[5:])),
        False,
    )
    assert update([1], [1]) == (sorted(map(hour, [*weekly_offsets, 1])), True)
    assert update([], weekly_offsets[9:]) == (
        sorted(map(hour, [*weekly_offsets[:9], 1])),
        True,
    )


def test_streamed_archive_supports_batch_collection_and_incremental_refresh(
    spark, tmp_path, data_dir
):
    archive_path = str(tmp_path / "stream" / "archive")
    output_dir = str(tmp_path / "dataset")
    posts = archive(*make_hourly_posts("$AAA", range(30)))
    upsert_archive(
        spark,
        write_parquet_files(tmp_path / "in", posts.slice(0, 26)),
        str(tmp_path / "stream"),
    ).awaitTermination()
    refresh_features(spark, archive_path, output_dir)
    upsert_archive(
        spark,
        write_parquet_files(tmp_path / "in", posts.slice(26)),
        str(tmp_path / "stream"),
    ).awaitTermination()
    new_hits = hits({"created_at": hour(48).isoformat()})
    new_bars = bars({"local_start": hour(48)})
    assert (
        collect(
            spark,
            write_parquet_files(tmp_path / "hits", new_hits),
            write_parquet_files(tmp_path / "bars", new_bars),
            archive_path,
        )
        == 31
    )
    refreshed_df = refresh_features(spark, archive_path, output_dir)
    collected_archive = open_archive(spark, archive_path).read().toArrow()
    expected = run_sql(
        data_dir, sql_for("build_feature_dataset"), post_archive=collected_archive
    )
    assert_same_rows(refreshed_df.select(*expected.column_names), expected)
    assert feature_table(spark, output_dir).location.current()["changes"]


def test_build_features_applies_settings_and_writes_reports(spark, tmp_path):
    path = write_parquet_files(
        tmp_path / "archive", archive(*make_hourly_posts("$AAA", range(60)))
    )
    settings = FeatureSettings(Period(hour(1), hour(5)), LabelRules(threshold=0.02))
    (signal,) = build_features(
        spark, path, str(tmp_path / "dataset"), settings
    ).collect()
    assert (signal.ts, signal.target_return, list(signal.ticker_indicators)) == (
        hour(4),
        pytest.approx(-4 / 104),
        [1],
    )
    report_names = {
        entry.name for entry in (tmp_path / "dataset" / "reports").iterdir()
    }
    assert report_names >= {
        "target_balance",
        "returns_and_horizons",
        "high_correlations",
    }
