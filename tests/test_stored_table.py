from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.builders import archive, column, hour
from tests.compare import assert_same_rows
from tickertone.runtime import new_scratch_path, get_checkpoint_dir
from tickertone.schemas import POST_KEY
from tickertone.sources.location import Location
from tickertone.sources.stored_table import StoredTable


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(archive(*records))


def test_upsert_updates_inserts_and_deletes_by_key(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), POST_KEY)
    table.replace(
        rows({"text": None}, {"text": ""}, {"text": "gone"}, {"text": "back"})
    )
    table.upsert(
        rows(
            {"row_id": 10, "text": None, "sentiment": None},
            {"row_id": 11, "text": "new"},
        )
    )
    table.upsert(
        rows({"row_id": 12, "text": "back"}),
        withdrawn=rows({"text": "gone"}, {"text": "back"}),
    )
    expected = archive(
        {"row_id": 10, "text": None, "sentiment": None},
        {"row_id": 2, "text": ""},
        {"row_id": 11, "text": "new"},
        {"row_id": 12, "text": "back"},
    )
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), expected)
    table.append(rows({"ts": hour(48)}))
    assert table.count() == 5


def test_auto_compaction_preserves_rows_and_metadata(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), ["row_id"], compact_after=3)
    table.upsert(rows({"text": "a"}, {"text": "b"}), first=True)
    table.upsert(rows({"text": "x"}))
    table.upsert(rows({"text": "c"}), second=True)
    assert table.location.current()["changes"] == {}
    assert column(table.read(), "text", "row_id") == ["c", "b"]
    assert table.notes() == {"first": True, "second": True}


def test_read_filters_by_day(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), ["row_id"])
    table.append(rows({}, {"ts": hour(24)}, {"ts": hour(25)}))
    table.upsert(rows(), withdrawn=rows({"row_id": 3, "ts": hour(25)}))
    epoch_day = (hour(24).date() - date(1970, 1, 1)).days
    assert column(table.read([epoch_day]), "row_id", "row_id") == [2]
    assert table.read([]).count() == 0


def test_single_day_batch_reads_merges_and_rewrites_only_its_partition(
    spark, tmp_path, rows
):
    def get_day_files(hour_offset):
        return set(
            table.read(
                [(hour(hour_offset).date() - date(1970, 1, 1)).days]
            ).inputFiles()
        )

    table = StoredTable(spark, str(tmp_path), ["row_id"], compact_after=3)
    table.replace(rows({}, {"ts": hour(-2400)}, {"ts": hour(2400)}))
    other_files = get_day_files(-2400) | get_day_files(2400)
    assert len(other_files) == 2 and not other_files & get_day_files(0)
    table.upsert(rows({"text": "second"}))
    assert len(get_day_files(0)) == 2
    later_df = table.read(from_day=(hour(2000).date() - date(1970, 1, 1)).days)
    assert (
        "Join" not in later_df._jdf.queryExecution().optimizedPlan().toString()
        and later_df.count() == 1
    )
    table.upsert(rows({"text": "third"}))
    assert (
        len(get_day_files(0)) == 1
        and get_day_files(-2400) | get_day_files(2400) == other_files
    )
    assert column(table.read(), "text", "row_id") == ["third", "post", "post"]


@pytest.mark.parametrize("appends", [9, pytest.param(200, marks=pytest.mark.slow)])
def test_appends_keep_active_directory_count_bounded(spark, tmp_path, rows, appends):
    table = StoredTable(spark, str(tmp_path), ["row_id"], compact_after=4)
    for row_id in range(appends):
        table.append(rows({"row_id": row_id}))
        assert len(table.location.current()["settled"]) < 4
    assert column(table.read(), "row_id", "row_id") == list(range(appends))


def test_failed_write_preserves_existing_rows_and_metadata(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path))
    table.replace(rows({}), step=1)
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn("text", F.raise_error("disk full").cast("string")),
            step=2,
        )
    assert_same_rows(table.read(), archive({}))
    assert table.notes() == {"step": 1}


def test_invalid_table_operations_raise(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows({}))
    with pytest.raises(ValueError, match="needs a table with a key"):
        table.upsert(rows({}))
    with pytest.raises(ValueError, match="columns"):
        table.append(rows({}).drop("text"))


def test_conflicting_concurrent_commit_fails(spark, tmp_path):
    location = Location(spark, str(tmp_path))
    for version in range(1, 12):
        previous_commit = location.current()
        location.commit({"number": version}, after=previous_commit)
        assert location.current() == {"number": version, "version": version}
    with pytest.raises(RuntimeError, match="Another job"):
        location.commit({"number": 0}, after=previous_commit)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_current_returns_latest_commit(spark, tmp_path):
    location = Location(spark, str(tmp_path))
    latest_commit = None
    assert location.current() is None
    for version in range(1, 19):
        location.commit({}, after=latest_commit)
        latest_commit = location.current()
        assert latest_commit == {"version": version}


def test_disabling_rebalance_preserves_partitioning_until_compaction(
    spark, tmp_path, rows
):
    table = StoredTable(spark, str(tmp_path), POST_KEY, rebalance=False)
    posts = rows(*[{"text": str(i)} for i in range(30)])
    table.replace(posts.repartition(3, "text"))
    assert len(table.read().inputFiles()) == 3
    table.compact(1)
    assert len(table.read().inputFiles()) == 1
    assert_same_rows(table.read(), posts)
