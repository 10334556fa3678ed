"""Deduplication that keeps the latest record per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.joins import stack
from tickertone.schemas import POST_ARCHIVE_SCHEMA, POST_KEY, conform_to_schema


def deduplicate_latest(
    df: DataFrame, keys: Sequence[str], version_col: str, count_as: str | None = None
) -> DataFrame:
    """Return the entire row with the highest ``version_col`` for each key, including any null values.

    Null keys are treated as equal. Versions must be unique within a key. This uses an aggregation rather than
    a window, so duplicates are combined before the shuffle and hot keys do not cause skew.
    """
    latest_values = [
        F.max_by(name, version_col).alias(name)
        for name in df.columns
        if name not in keys
    ]
    latest = df.groupBy(*keys).agg(*latest_values, F.count("*").alias("_copies"))
    return latest.select(
        *df.columns, *([F.col("_copies").alias(count_as)] if count_as else [])
    )


def merge_archives(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Merge named archives, listed oldest first, into one row per post.

    Each source is cast to the archive schema, and its ids are offset where needed to follow those of the
    previous source. Later sources therefore take precedence, followed by the higher ``row_id`` within a source.
    ``origin`` is the source of the retained row; ``versions`` counts the post's rows across all sources.
    """
    aligned, last_id = [], None
    for origin, df in sources.items():
        conformed = conform_to_schema(df, POST_ARCHIVE_SCHEMA)
        min_id, max_id = conformed.agg(F.min("row_id"), F.max("row_id")).first()
        offset = 0 if min_id is None else compute_id_offset(min_id, after=last_id)
        last_id = last_id if max_id is None else max_id + offset
        aligned.append(
            conformed.withColumns(
                {"row_id": F.col("row_id") + offset, "origin": F.lit(origin)}
            )
        )
    return deduplicate_latest(stack(aligned), POST_KEY, "row_id", count_as="versions")


def compute_id_offset(min_id: int, after: int | None) -> int:
    """Return the smallest non-negative offset that puts ``min_id`` above ``after``, or 0 if ``after`` is ``None``."""
    return 0 if after is None else max(0, after + 1 - min_id)
