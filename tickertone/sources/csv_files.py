"""Lossless CSV export and import for exchanging data with other tools."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.operators.ordering import NumberedRows, Order, number_rows
from tickertone.runtime import create_local_df
from tickertone.schemas import STRING, conform_to_schema, struct
from tickertone.sources.location import Location

CSV_KIND = "csv"

# Text values may span lines and multiline CSV is not splittable in Spark, so cap the rows per file.
ROWS_PER_FILE = 1_000_000

_EXPORTED_FILE_PATTERN = re.compile(r"part-\d{6,}\.csv")
_SPARK_FILE_PATTERN = re.compile(r"part-(\d+)-.*c(\d+)\.csv")

# RFC 4180 quoting, with UTC timestamps such as 2024-11-04T14:00:00.000000+0000.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+0000'",
}

# Maps lowercased legacy headers to current column names.
_LEGACY_HEADER_ALIASES = {
    "timestamp": "ts",
    "target_timestamp": "target_ts",
    "reference_timestamp": "reference_ts",
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "scope": "model_scope",
    "model": "model_name",
    "split": "split_name",
    "precision": "precision_up",
    "recall": "recall_up",
}


def export_csv(df: DataFrame, path: str, order_by: Order = ()) -> None:
    """Write CSV files directly under ``path``. Read in file name order, the rows are sorted by ``order_by``.

    Nulls are written as empty fields and empty strings as ``""``. Once fully written, the new files replace those
    of the previous export, which move to the hidden ``_superseded`` directory. If the job stops during the swap,
    :func:`load_csv` rejects the directory until it is exported again. Raises if ``path`` contains anything else.
    """
    location = Location(df.sparkSession, path)
    previous_commit = location.current()
    existing_files = location.visible_names()
    if previous_commit and previous_commit["kind"] != CSV_KIND:
        raise ValueError(f"{path} holds something other than a CSV export")
    if not all(
        previous_commit and _EXPORTED_FILE_PATTERN.fullmatch(name)
        for name in existing_files
    ):
        raise ValueError(
            f"{path} already holds other files; choose a new or empty folder"
        )
    staging_dir = location.own_folder("_drafts")
    writer = (df.orderBy(*order_by) if order_by else df).write
    writer.options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).csv(
        location.path(staging_dir)
    )
    part_matches = sorted(
        map(_SPARK_FILE_PATTERN.fullmatch, location.visible_names(staging_dir)),
        key=lambda m: (int(m[1]), int(m[2])),
    )

    commit_metadata = {
        "kind": CSV_KIND,
        "when_superseded": location.own_folder("_superseded"),
    }
    location.commit(commit_metadata | {"complete": False}, after=previous_commit)
    for name in existing_files:
        location.move(name, f"{previous_commit['when_superseded']}/{name}.old")
    for index, part_match in enumerate(part_matches):
        location.move(f"{staging_dir}/{part_match[0]}", f"part-{index:06d}.csv")
    location.commit(commit_metadata | {"complete": True}, after=location.current())
    location.discard_if_own(staging_dir)
    if existing_files:
        location.discard_if_own(previous_commit["when_superseded"])


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load an export, or any CSV file or directory with headers, into the given schema.

    Columns are matched by name. If the schema's leading ID column is missing, rows are numbered in file
    order; other missing columns are null. A missing path returns an empty DataFrame, while a value that cannot
    be parsed as its type fails the job.
    """
    location = Location(spark, path)
    if not location.exists():
        return create_local_df(spark, [], schema)
    current_commit = location.current()
    if current_commit and not current_commit.get("complete"):
        raise ValueError(f"The export to {path} was not finished")
    # Spark reads an empty field as nullValue, then converts any string equal to nullValue to null. The
    # default would also turn empty strings into nulls, so use a random sentinel that matches no real value.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    if current_commit:
        reader = reader.option("lineSep", "\n")
    column_types = {field.name: field.dataType for field in schema}
    header = [
        _LEGACY_HEADER_ALIASES.get(name.lower(), name.lower())
        for name in reader.csv(path).columns
    ]
    df = reader.schema(
        struct(**{name: column_types.get(name, STRING) for name in header})
    ).csv(path)
    id_column = schema.names[0]
    if id_column.endswith("_id") and id_column not in header:
        df = assign_row_ids_in_file_order(df, id_column).rows
    return conform_to_schema(df, schema)


def assign_row_ids_in_file_order(df: DataFrame, id_column: str) -> NumberedRows:
    """Assign sequential row IDs from 1 to a file scan, ordered by file path and then by position in the file."""
    sort_keys = {
        "_file": F.col("_metadata.file_path"),
        "_block": F.col("_metadata.file_block_start"),
        "_row": F.monotonically_increasing_id(),
    }
    numbered_df, row_count = number_rows(
        df.withColumns(sort_keys), list(sort_keys), id_column
    )
    return NumberedRows(numbered_df.drop(*sort_keys), row_count)
