"""Parse legacy CSV exports of the archive, which mix timestamp formats and contain malformed lines.

Spark's CSV reader silently repairs unterminated quotes and pads short lines. Each line is therefore
validated against the ten-field layout first, and lines that do not match are quarantined.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.times import CLOCK_PATTERN, DATE_PATTERN, truncate_to_hour
from tickertone.operators.columns import with_columns_once
from tickertone.schemas import (
    DOUBLE,
    LEGACY_LINES_SCHEMA,
    LONG,
    POST_ARCHIVE_SCHEMA,
    POST_COLUMNS,
    POST_KEY,
)
from tickertone.sources.csv_files import assign_row_ids_in_file_order

HEADER = "Ticker,Timestamp,Text,Sentiment,Post_Count,Open,High,Low,Close,Volume"

_NUMBER_COLUMNS = POST_COLUMNS[len(POST_KEY) :]

# Possessive quantifiers keep matching linear and avoid stack overflows on long texts.
_TEXT_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'
_TIMESTAMP_PATTERN = rf"{DATE_PATTERN}(?: {CLOCK_PATTERN} UTC|T{CLOCK_PATTERN}(?:Z|\.\d{{6}}(?:\+0000)?))"
_NUMBER_PATTERN = r"(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)?"
_LINE_PATTERN = rf'^(?:{_TEXT_PATTERN}),(?:{_TIMESTAMP_PATTERN}|"{_TIMESTAMP_PATTERN}"),(?:{_TEXT_PATTERN})(?:,(?:{_NUMBER_PATTERN}|"{_NUMBER_PATTERN}")){{{len(_NUMBER_COLUMNS)}}}\z'
_LEADING_FIELDS_PATTERN = rf'^({_TEXT_PATTERN}),"?(.{{19}})[^,]*+,({_TEXT_PATTERN})'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as raw lines, assigning ``line_id`` by file path and then by position in the file."""
    lines_df = spark.read.text(path).select(
        F.col("value").alias("raw_line"), F.col("_metadata.file_name")
    )
    return assign_row_ids_in_file_order(lines_df, "line_id").rows.select(
        *LEGACY_LINES_SCHEMA.names
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-empty, non-header lines into archive columns. Malformed ones keep ``raw_line`` and get a ``problem``."""
    line = F.col("raw_line")
    # Numeric fields contain no embedded commas or quotes, so they can be split off from the right.
    numeric_fields = F.split(
        F.replace(F.substring_index(line, ",", -len(_NUMBER_COLUMNS)), F.lit('"')), ","
    )
    fields_df = with_columns_once(
        lines_df.filter(~line.isin("", HEADER, "\N{BYTE ORDER MARK}" + HEADER)),
        {
            "_fits": line.rlike(_LINE_PATTERN),
            "_numbers": numeric_fields,
            **{
                f"_{name}": F.regexp_extract(line, _LEADING_FIELDS_PATTERN, index)
                for index, name in enumerate(POST_KEY, 1)
            },
        },
    )
    raw_numbers = {
        name: F.get("_numbers", index) for index, name in enumerate(_NUMBER_COLUMNS)
    }
    parsers = {LONG: _whole, DOUBLE: _parse_finite_number}
    typed_df = with_columns_once(
        fields_df,
        {
            "ticker": _unquote(F.col("_ticker")),
            "ts": truncate_to_hour(F.col("_ts").try_cast("timestamp_ntz")),
            "text": _unquote(F.col("_text")),
            **{
                name: parsers[POST_ARCHIVE_SCHEMA[name].dataType](text)
                for name, text in raw_numbers.items()
            },
        },
    )
    error_reason = (
        F.when(~F.col("_fits"), "not ten well-formed fields")
        .when(F.col("ticker").isNull(), "no ticker")
        .when(F.col("ts").isNull(), "impossible time")
    )
    for name, text in raw_numbers.items():
        error_reason = error_reason.when(
            (text != "") & F.col(name).isNull(), f"unusable {name}"
        )
    validated_df = typed_df.select(
        *lines_df.columns, *POST_COLUMNS, error_reason.alias("problem")
    )
    return validated_df.withColumn(
        "raw_line", F.when(F.col("problem").isNotNull(), line)
    )


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows for lines that parsed successfully."""
    return parsed_df.filter(F.col("problem").isNull()).select("line_id", *POST_COLUMNS)


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their line ID, file name and error reason."""
    return parsed_df.filter(F.col("problem").isNotNull()).select(
        *LEGACY_LINES_SCHEMA.names, "problem"
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _parse_finite_number(text: Column) -> Column:
    number = F.nullif(text, F.lit("")).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def _whole(text: Column) -> Column:
    """Parse an integer such as ``1200`` or ``1200.0``, casting via decimal to avoid a double's precision loss."""
    number = F.nullif(text, F.lit("")).try_cast("decimal(38, 19)")
    return F.when(number % 1 == 0, number.try_cast("long"))
