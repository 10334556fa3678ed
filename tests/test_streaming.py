"""Test that streaming output matches batch output despite out-of-order files and restarts after failures."""

import numpy as np
import pytest

from tests.builders import (
    archive,
    bars,
    hits,
    hour,
    write_parquet_files,
    make_ohlc_prices,
    sample,
)
from tests.compare import assert_same_rows, run_sql
from tests.failures import stopped_before_commit
from tickertone.ml.models import Logistic
from tickertone.queries import sql_for
from tickertone.sources.stored_table import StoredTable
from tickertone.streaming.hours import (
    maintain_history,
    maintain_labels,
    maintain_ticker_hours,
)
from tickertone.streaming.micro_batches import TriggerConfig
from tickertone.streaming.posts import ingest_posts, merge_streams, upsert_archive
from tickertone.streaming.scoring import SCORED_SIGNALS_SCHEMA, score_signals

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def split_randomly(table, num_parts):
    return [
        table.take(idx)
        for idx in np.array_split(
            np.random.default_rng(0).permutation(len(table)), num_parts
        )
    ]


def read_stored_table(spark, tmp_path, name):
    return StoredTable(spark, str(tmp_path / "out" / name)).read()


@pytest.mark.parametrize(
    ("start", "source", "result", "batch_query"),
    [
        (ingest_posts, "search_hits", "posts", "read_posts"),
        (upsert_archive, "post_archive", "archive", "dedupe_keep_last"),
        (maintain_ticker_hours, "post_archive", "ticker_hours", "clean_hourly"),
        (maintain_history, "post_archive", "history", "history_features"),
        (maintain_labels, "post_archive", "labels", "hybrid_labels"),
    ],
)
def test_restarted_stream_matches_batch_result(
    spark, data_dir, tmp_path, start, source, result, batch_query
):
    *early, late = split_randomly(sample(data_dir, source), 3)
    with stopped_before_commit(f"/{result}", passing=1):
        start(
            spark,
            write_parquet_files(tmp_path / "in", *early),
            str(tmp_path / "out"),
            ONE_FILE_PER_BATCH,
        ).awaitTermination()
    start(
        spark,
        write_parquet_files(tmp_path / "in", late),
        str(tmp_path / "out"),
        ONE_FILE_PER_BATCH,
    ).awaitTermination()
    expected = run_sql(data_dir, sql_for(batch_query))
    columns = [name for name in expected.column_names if name != "copies"]
    metadata_columns = {"run_id", "revision"} - set(columns)
    assert_same_rows(
        read_stored_table(spark, tmp_path, result).drop(*metadata_columns),
        expected.select(columns),
    )


def test_ingest_deduplicates_hits_across_batches(spark, tmp_path):
    landing_dir = write_parquet_files(
        tmp_path / "in",
        hits({}, {"created_at": "never"}),
        hits({"text": ""}).slice(1),
        hits({}),
    )
    ingest_posts(
        spark, landing_dir, str(tmp_path / "out"), ONE_FILE_PER_BATCH
    ).awaitTermination()
    assert read_stored_table(spark, tmp_path, "posts").count() == 1


def test_posts_join_latest_bars_regardless_of_arrival_order(spark, tmp_path):
    def run_stream(hit_batches, bar_batches):
        input_dirs = write_parquet_files(
            tmp_path / "hits", *hit_batches
        ), write_parquet_files(tmp_path / "bars", *bar_batches)
        merge_streams(spark, *input_dirs, str(tmp_path / "out")).awaitTermination()
        merged = read_stored_table(spark, tmp_path, "merged")
        return sorted(
            merged.select("hit_id", "post_count", "close_price", "has_bar").collect()
        )

    assert run_stream([hits({})], [bars({"local_start": hour(1)})]) == [
        (1, 1, None, False)
    ]
    assert run_stream([], [bars({"bar_id": 9, **make_ohlc_prices(9.0)})]) == [
        (1, 1, 9.0, True)
    ]
    next_hits = hits({}, {}, {"created_at": hour(1).isoformat()})
    assert run_stream([next_hits], [bars({"bar_id": 5})]) == [
        (1, 2, 9.0, True),
        (2, 2, 9.0, True),
        (3, 1, 10.0, True),
    ]


def test_incremental_history_matches_batch_beyond_lookback_window(
    spark, data_dir, tmp_path
):
    posts = archive(
        *[
            {"ts": hour(i), "sentiment": i % 13 / 13, "volume": i % 7 + 1}
            for i in range(1200)
        ]
    )
    for batch in (posts.slice(0, 1190), posts.slice(1190)):
        maintain_history(
            spark, write_parquet_files(tmp_path / "in", batch), str(tmp_path / "out")
        ).awaitTermination()
    expected = run_sql(data_dir, sql_for("history_features"), post_archive=posts)
    assert_same_rows(
        read_stored_table(spark, tmp_path, "history"), expected, tolerance=1e-12
    )


def test_labels_are_inserted_updated_and_deleted(spark, tmp_path):
    def run_stream(*posts):
        batch = archive(
            *[
                {"row_id": row_id, "ts": hour(offset), **make_ohlc_prices(close)}
                for row_id, offset, close in posts
            ]
        )
        maintain_labels(
            spark, write_parquet_files(tmp_path / "in", batch), str(tmp_path / "out")
        ).awaitTermination()
        return (
            read_stored_table(spark, tmp_path, "labels")
            .select("ts", "post_count")
            .collect()
        )

    assert run_stream((10, 5, 100), (11, 7, 100)) == []
    assert run_stream((12, 23, 105)) == [(hour(7), 1)]
    assert run_stream((13, 12, 100)) == [(hour(12), 2)]
    assert run_stream((1, 23, 100)) == []
