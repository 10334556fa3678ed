import pytest

from tests.builders import (
    archive,
    bars,
    column,
    hits,
    hour,
    write_parquet_files,
    make_ohlc_prices,
    scores,
    table,
)
from tests.compare import assert_same_rows
from tests.failures import stopped_before_commit
from tickertone.plans.collection import collect, collect_runs, open_archive
from tickertone.schemas import COLLECTION_RUNS_SCHEMA, POST_COLUMNS


def test_collect_upserts_rows_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "archive")
    seed = archive(
        {"row_id": 500, "text": "again"},
        {"row_id": 501, "text": None},
        {"row_id": 502, "text": None},
    )
    seed_path = write_parquet_files(tmp_path / "seed", seed)
    new_hits = hits(
        {"text": "again"},
        {"text": "again\n", "scores": scores(positive=0.9)},
        {"text": "Again"},
    )
    input_paths = write_parquet_files(tmp_path / "hits", new_hits), write_parquet_files(
        tmp_path / "bars", bars({})
    )

    assert collect(spark, *input_paths, path, seed_path) == 3
    first_run_df = open_archive(spark, path).read()
    assert column(first_run_df, "sentiment", "row_id") == [0.0, 0.9, 0.5]
    assert collect(spark, *input_paths, path, seed_path) == 3
    assert_same_rows(
        open_archive(spark, path).read().select(*POST_COLUMNS),
        first_run_df.select(*POST_COLUMNS),
    )


@pytest.mark.parametrize(
    ("landed", "delivered"), [(hits({"text": ""}), bars({})), (hits({}), bars())]
)
def test_collect_skips_write_without_posts_or_bars(spark, tmp_path, landed, delivered):
    input_paths = write_parquet_files(tmp_path / "hits", landed), write_parquet_files(
        tmp_path / "bars", delivered
    )
    assert collect(spark, *input_paths, str(tmp_path / "archive")) == 0
    assert not (tmp_path / "archive").exists()


def test_missing_seed_is_treated_as_initial_load(spark, tmp_path):
    input_paths = write_parquet_files(tmp_path / "hits", hits({})), write_parquet_files(
        tmp_path / "bars", bars({})
    )
    assert (
        collect(
            spark, *input_paths, str(tmp_path / "archive"), str(tmp_path / "absent")
        )
        == 1
    )


def test_collect_runs_resumes_from_first_uncommitted_run(spark, tmp_path):
    path = str(tmp_path / "archive")
    new_hits = hits(
        {"hit_id": 9, "run_id": 1},
        {"hit_id": 8, "run_id": 1, "text": "only once"},
        {"hit_id": 1, "run_id": 3},
        {"hit_id": 2, "run_id": 4, "created_at": hour(48).isoformat()},
    )
    input_paths = (
        write_parquet_files(
            tmp_path / "runs",
            table(COLLECTION_RUNS_SCHEMA, [{}] * 4, started_at=hour(50)),
        ),
        write_parquet_files(tmp_path / "hits", new_hits),
        write_parquet_files(tmp_path / "bars", bars(make_ohlc_prices(5.0))),
    )

    def read_archive_rows():
        return sorted(
            open_archive(spark, path)
            .read()
            .select("text", "run_id", "post_count")
            .collect()
        )

    with stopped_before_commit("archive", passing=2):
        collect_runs(spark, *input_paths, path)
    assert read_archive_rows() == [("only once", 1, 2), ("post", 1, 2)]
    assert collect_runs(spark, *input_paths, path) == [3, 4]
    assert read_archive_rows() == [("only once", 1, 2), ("post", 3, 1)]
    assert collect_runs(spark, *input_paths, path) == []


def test_collect_runs_handles_extreme_timestamps(spark, tmp_path):
    new_hits = hits(
        {},
        {"created_at": "9999-12-31T23:59:59-05:00"},
        {"created_at": "0001-01-01T00:00:00+09:00"},
    )
    runs_path = write_parquet_files(
        tmp_path / "runs", table(COLLECTION_RUNS_SCHEMA, [{}], started_at=hour(1))
    )
    path = str(tmp_path / "archive")
    collect_runs(
        spark,
        runs_path,
        write_parquet_files(tmp_path / "hits", new_hits),
        write_parquet_files(tmp_path / "bars", bars({})),
        path,
    )
    assert open_archive(spark, path).count() == 3
