import random
from datetime import datetime

import pytest

from tests.builders import archive, column, table
from tests.compare import assert_same_rows
from tests.failures import stopped_before_commit
from tickertone.queries.collection import legacy_bad_lines, load_merged_csv
from tickertone.schemas import (
    EXPERIMENT_RESULTS_SCHEMA,
    FEATURE_ROWS_SCHEMA,
    LEGACY_LINES_SCHEMA,
    POST_ARCHIVE_SCHEMA,
)
from tickertone.sources import legacy_csv, location
from tickertone.sources.csv_files import export_csv, load_csv
from tickertone.sources.tables import read_input, read_table


def test_round_trip_preserves_arbitrary_text_and_extreme_values(spark, tmp_path):
    # Synthetic, deliberately garbled test strings.
    fragments = [
        *',"\\\n\r\t #a\0\x01',
        "\r\n",
        '""',
        "\N{BYTE ORDER MARK}",
        "🚀",
        "\N{LINE SEPARATOR}",
        "null",
        "\\N",
    ]
    rng = random.Random(1)
    texts = [
        None,
        "",
        *fragments,
        "x" * 50_000,
        *("".join(rng.choices(fragments, k=i % 7)) for i in range(3000)),
    ]
    extreme_rows = [
        {
            "sentiment": 0.1 + 0.2,
            "open_price": 5e-324,
            "volume": 2**63 - 1,
            "ts": datetime(2024, 3, 10, 2),
        },
        {
            "sentiment": None,
            "close_price": 1.7e308,
            "volume": None,
            "ts": datetime(1, 1, 1),
        },
    ]
    rows = archive(*[{"text": text} for text in texts], *extreme_rows)
    export_csv(spark.createDataFrame(rows), str(tmp_path))
    assert_same_rows(
        load_csv(spark, str(tmp_path), POST_ARCHIVE_SCHEMA), rows, tolerance=0
    )


def test_export_overwrites_previous_output_in_exchange_format(spark, tmp_path):
    export_csv(spark.createDataFrame(archive({}, {})), str(tmp_path))
    export_csv(spark.createDataFrame(archive({"text": 'say "hi"'})), str(tmp_path))
    (csv_file,) = tmp_path.rglob("*.csv")
    assert csv_file.parent == tmp_path
    assert csv_file.read_text().splitlines() == [
        ",".join(POST_ARCHIVE_SCHEMA.names),
        '1,$AAA,2024-11-18T15:00:00.000000+0000,"say ""hi""",0.0,1,10.0,10.0,10.0,10.0,100',
    ]


def test_export_from_second_process_leaves_single_sorted_copy(
    spark, tmp_path, monkeypatch
):
    df = spark.createDataFrame(archive(*[{"volume": -i} for i in range(40)]))
    export_csv(df, str(tmp_path))
    monkeypatch.setattr(location, "_own_folders", set())
    export_csv(df.filter("row_id <= 30"), str(tmp_path), ["volume"])
    records = [
        line
        for file in sorted(tmp_path.rglob("*.csv"))
        for line in file.read_text().splitlines()[1:]
    ]
    assert [int(record.partition(",")[0]) for record in records] == list(
        range(30, 0, -1)
    )
    assert spark.read.csv(str(tmp_path), header=True).count() == 30


def test_incomplete_export_is_rejected_until_rerun(spark, tmp_path):
    df = spark.createDataFrame(archive({}))
    with stopped_before_commit(tmp_path.name, passing=1):
        export_csv(df, str(tmp_path))
    with pytest.raises(ValueError, match="not finished"):
        load_csv(spark, str(tmp_path), POST_ARCHIVE_SCHEMA)
    export_csv(df, str(tmp_path))
    assert_same_rows(load_csv(spark, str(tmp_path), POST_ARCHIVE_SCHEMA), df)


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="other files"):
        export_csv(spark.createDataFrame(archive({})), str(tmp_path))
    assert [entry.name for entry in tmp_path.iterdir()] == ["notes.txt"]


def test_missing_and_empty_files_load_as_empty_typed_tables(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    export_csv(
        spark.createDataFrame(table(FEATURE_ROWS_SCHEMA, [])), str(tmp_path / "no_rows")
    )
    for name in ("absent.csv", "empty.csv", "no_rows"):
        assert_same_rows(
            load_csv(spark, str(tmp_path / name), FEATURE_ROWS_SCHEMA),
            table(FEATURE_ROWS_SCHEMA, []),
        )


def test_maps_legacy_headers_and_assigns_missing_ids_in_file_order(spark, tmp_path):
    (tmp_path / "results.csv").write_text(
        "f1,scope,Model,extra\r\n0.5,combined,b,x\r\n0.25,intraday,a,y\r\n"
    )
    df = read_input(spark, str(tmp_path / "results.csv"), EXPERIMENT_RESULTS_SCHEMA)
    assert sorted(
        df.select(
            "result_id", "model_scope", "model_name", "f1", "split_name"
        ).collect()
    ) == [
        (1, "combined", "b", 0.5, None),
        (2, "intraday", "a", 0.25, None),
    ]


def line(
    ticker="$AAA",
    time="2024-11-04T14:23:11Z",
    text="hi",
    sentiment="0.5",
    count="1",
    volume="100",
):
    return f"{ticker},{time},{text},{sentiment},{count},1,2,0.5,1.5,{volume}"


def parse_csv_lines(spark, *lines):
    records = table(
        LEGACY_LINES_SCHEMA, [{"raw_line": text} for text in lines], file_name="old.csv"
    )
    return legacy_csv.parse_lines(spark.createDataFrame(records))


def test_all_timestamp_formats_are_truncated_to_hour(spark):
    timestamps = [
        "2024-03-10 02:23:11 UTC",
        "2024-03-10T02:23:11Z",
        "2024-03-10T02:00:00.000000",
    ]
    timestamps += ["2024-03-10T02:59:59.999999+0000", '"2024-03-10T02:23:11Z"']
    valid_df = legacy_csv.get_valid_rows(
        parse_csv_lines(spark, *[line(time=timestamp) for timestamp in timestamps])
    )
    assert column(valid_df, "ts", "line_id") == [datetime(2024, 3, 10, 2)] * len(
        timestamps
    )


def test_parses_quoted_and_unquoted_text(spark):
    cases = {
        '"a, ""b"""': 'a, "b"',
        '""': None,
        "": None,
        " a\\": " a\\",
        '"\\"': "\\",
        '5" wide': '5" wide',
    }
    cases['"' + 'a""' * 20_000 + '"'] = 'a"' * 20_000
    valid_df = legacy_csv.get_valid_rows(
        parse_csv_lines(spark, *[line(text=raw_value) for raw_value in cases])
    )
    assert column(valid_df, "text", "line_id") == list(cases.values())


def test_integer_fields_accept_decimal_notation(spark):
    cases = {
        "1200.0": 1200,
        "1.2e3": 1200,
        '"+7"': 7,
        "5.": 5,
        "": None,
        '""': None,
        "0e0": 0,
    }
    cases[str(2**63 - 1)] = 2**63 - 1
    valid_df = legacy_csv.get_valid_rows(
        parse_csv_lines(spark, *[line(volume=raw_value) for raw_value in cases])
    )
    assert column(valid_df, "volume", "line_id") == list(cases.values())


def test_malformed_lines_are_quarantined_with_reason(spark):
    # Synthetic, deliberately malformed test lines.
    malformed = [
        line()[:40],
        line() + ",0",
        line(text='"cut'),
        line(text='"a"b'),
        line(sentiment="NaN"),
    ]
    malformed += [
        line(sentiment=" 1"),
        line(time=""),
        line(time="2024-11-04T14:23:11"),
        " ",
    ]
    expected_errors = dict.fromkeys(malformed, "not ten well-formed fields") | {
        line(ticker='""'): "no ticker",
        line(time="2024-02-30T10:00:00Z"): "impossible time",
        line(count="1.5"): "unusable post_count",
        line(volume="1e30"): "unusable volume",
        line(sentiment="1e999"): "unusable sentiment",
    }
    parsed_df = parse_csv_lines(spark, legacy_csv.HEADER, "", *expected_errors)
    assert legacy_csv.get_valid_rows(parsed_df).count() == 0
    assert (
        dict(
            legacy_csv.get_malformed_lines(parsed_df)
            .select("raw_line", "problem")
            .collect()
        )
        == expected_errors
    )


def test_every_sample_data_line_is_loaded_or_quarantined(spark, data_dir):
    input_df = read_table(spark, data_dir, "legacy_lines").filter(
        f"raw_line NOT IN ('', '{legacy_csv.HEADER}')"
    )
    processed_df = (
        load_merged_csv(spark, data_dir)
        .select("line_id")
        .union(legacy_bad_lines(spark, data_dir)[["line_id"]])
    )
    assert_same_rows(processed_df, input_df.select("line_id"))


def test_lines_are_numbered_by_file_name_then_position(spark, tmp_path):
    (tmp_path / "b.csv").write_text("three\nfour\n")
    (tmp_path / "a.csv").write_text("one\r\ntwo\r\n")
    lines = legacy_csv.read_lines(spark, str(tmp_path)).sort("line_id").collect()
    assert lines == [
        (1, "a.csv", "one"),
        (2, "a.csv", "two"),
        (3, "b.csv", "three"),
        (4, "b.csv", "four"),
    ]
