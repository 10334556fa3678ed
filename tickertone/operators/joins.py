"""Join helpers that handle skewed keys."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.runtime import materialize

# Lookup tables here are narrow, so this many rows take up tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

_SALTS = 64


def broadcast_if_small(lookup_df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a lookup table if it is within the row limit; otherwise leave it to an adaptive shuffle join."""
    return F.broadcast(lookup_df) if row_count <= MAX_BROADCAST_ROWS else lookup_df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialise a lookup table, count its rows and broadcast it if it is small enough."""
    materialized_df = materialize(df)
    return broadcast_if_small(materialized_df, materialized_df.count())


def with_group_context(
    df: DataFrame,
    keys: Sequence[str],
    row_id: Column | str,
    enrich_groups: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute columns once per group and attach them to the group's rows with a salted join.

    ``enrich_groups`` receives one row per group, with its size as ``group_rows``. It adds columns and may
    filter out groups, which also drops their rows. The join is salted by ``row_id`` to spread hot keys
    across tasks. A bitmask tracks the salts in use, so small groups are not replicated unnecessarily.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.hash(row_id), F.lit(_SALTS)))
    groups_df = salted_df.groupBy(*keys).agg(
        F.count("*").alias("group_rows"),
        F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts_in_use"),
    )
    context_df = (
        enrich_groups(groups_df)
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
        .filter(F.getbit("_salts_in_use", "_salt") == 1)
        .drop("_salts_in_use")
    )
    return salted_df.join(context_df, [*keys, "_salt"]).drop("_salt")


def null_safe_anti_join(
    df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key is not in ``excluded_df``, using null-safe equality."""
    excluded_keys = excluded_df.select(
        *[F.col(key).alias(f"_other_{key}") for key in keys]
    )
    return df.join(
        excluded_keys,
        [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys],
        "left_anti",
    )


def stack(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)
