"""Shared readers for job inputs in any supported storage format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickertone.runtime import create_local_df
from tickertone.schemas import TABLE_SCHEMAS, conform_to_schema
from tickertone.sources.csv_files import CSV_KIND, load_csv
from tickertone.sources.location import Location
from tickertone.sources.stored_table import StoredTable


def read_input(
    spark: SparkSession, path: str, schema: StructType, *, missing_ok: bool = False
) -> DataFrame:
    """Read a stored table, a CSV export, a ``.csv`` file or plain Parquet with the declared schema.

    Columns missing from the input are filled with nulls. With ``missing_ok``, a missing input returns an
    empty DataFrame with the same schema.
    """
    location = Location(spark, path)
    if not location.exists():
        if missing_ok:
            return create_local_df(spark, [], schema)
        raise FileNotFoundError(path)
    commit = location.current()
    if commit is None:
        return (
            load_csv(spark, path, schema)
            if path.endswith(".csv")
            else spark.read.schema(schema).parquet(path)
        )
    if commit["kind"] == CSV_KIND:
        return load_csv(spark, path, schema)
    table = StoredTable(spark, path)
    return (
        conform_to_schema(table.read(), schema)
        if table.exists()
        else create_local_df(spark, [], schema)
    )


def read_commit_metadata(spark: SparkSession, path: str) -> dict:
    """Return an input's commit metadata, or an empty dict if it is not a stored table."""
    return (Location(spark, path).current() or {}).get("notes", {})


def table_path(data_dir: str, name: str) -> str:
    """Return the path under ``data_dir`` of a table declared in :data:`tickertone.schemas.TABLE_SCHEMAS`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
