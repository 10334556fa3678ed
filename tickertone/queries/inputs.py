"""Shared query inputs."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators.hourly import ticker_hours
from tickertone.sources.tables import read_table


def hours_without_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts by ticker-hour, skipping the expensive median for queries that do not need it."""
    return ticker_hours(read_table(spark, data_dir, "post_archive"), median=False)
