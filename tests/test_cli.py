import pytest

from tests.builders import (
    bars,
    hits,
    hour,
    write_parquet_files,
    make_ohlc_prices,
    table,
)
from tickertone.cli import main
from tickertone.queries.catalog import all_queries
from tickertone.schemas import FEATURE_ROWS_SCHEMA, TONE_WORDS_SCHEMA
from tickertone.sources.legacy_csv import HEADER
from tickertone.sources.stored_table import StoredTable
from tickertone.sources.tables import read_input


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(command.replace("@", f"{tmp_path}/").split(), spark)


def test_end_to_end_from_legacy_csv_and_unscored_hits_to_feature_export(
    spark, tmp_path, run, capsys
):
    (tmp_path / "old.csv").write_text(
        f"{HEADER}\n$AAA,2024-11-18 15:10:00 UTC,old,0.5,1,10,10,10,10,100.0\nbroken\n"
    )
    write_parquet_files(
        tmp_path / "hits",
        hits({"text": "big\ngain", "scores": None, "created_at": hour(1).isoformat()}),
    )
    write_parquet_files(
        tmp_path / "bars", bars({"local_start": hour(1), **make_ohlc_prices(11.0)})
    )
    write_parquet_files(
        tmp_path / "words",
        table(TONE_WORDS_SCHEMA, [{"word": "gain", "tone": "positive"}]),
    )

    run("merge-legacy --csv @old.csv --archive @none --output @legacy")
    run("score-posts --hits @hits --tone-words @words --output @scored")
    run("collect --hits @scored --bars @bars --seed @legacy/merged --archive @archive")
    run("compact --table @archive")
    run(
        "features --archive @archive --output @dataset --threshold 0.05 --start 2024-11-01"
    )
    run(
        "export --table @dataset/features --schema feature_rows --indicator-columns --output @exchange"
    )
    run("show --table @archive --order text --rows 1")

    stdout = capsys.readouterr().out
    assert "|big gain|0.5 " in stdout and "|old" not in stdout
    assert (
        "target_direction,ticker_AAA\n"
        in next((tmp_path / "exchange").rglob("*.csv")).read_text()
    )
    (signal,) = read_input(
        spark, str(tmp_path / "exchange"), FEATURE_ROWS_SCHEMA
    ).collect()
    assert (signal.ts, signal.target_price, signal.target_direction) == (
        hour(0),
        11.0,
        1,
    )
    assert StoredTable(spark, str(tmp_path / "legacy" / "quarantine")).read().first()[
        :3
    ] == (3, "old.csv", "broken")


def test_stream_command_exits_after_processing_available_data(spark, tmp_path, run):
    write_parquet_files(tmp_path / "hits", hits({}, {}))
    run("stream posts --landing @hits --output @out")
    assert StoredTable(spark, str(tmp_path / "out" / "posts")).read().count() == 2


def test_runs_query_by_name(run, data_dir, capsys):
    run(f"query sentiment_buckets --data {data_dir}")
    assert "Neutral" in capsys.readouterr().out


def test_query_catalog_excludes_helpers():
    assert "hours_without_median" not in all_queries()


def test_invalid_choices_are_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["train", "--features", "a", "--output", "b", "--scopes", "weekly"])
    assert "weekly" in capsys.readouterr().err
