"""Helpers for building columns and rows from named expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record(fields: Mapping[str, Column | str | float]) -> Column:
    """Build a struct column from named expressions or literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def summary_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column | str | float]]
) -> DataFrame:
    """Build a summary with one row per entry of ``row_specs``, each made of aggregates over all of ``df``.

    Runs in a single pass and returns every summary row, even if no input row contributes to it.
    """
    return df.agg(F.array(*map(record, row_specs)).alias("lines")).select(
        F.inline("lines")
    )


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns that are evaluated once per row, however often downstream filters reference them.

    Spark pushes a filter below a projection by copying the projected expressions into it, which re-evaluates
    every regular expression and cast. It does not do that with the output of a generator.
    """
    return df.select("*", F.inline(F.array(record(columns))))
