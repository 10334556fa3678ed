"""Mergeable sketches for approximate quantiles and distinct counts.

Each task emits one sketch per group, so a group present in every partition would make a single reducer
merge one sketch per task. Two-stage aggregation avoids that bottleneck.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of consecutive tasks whose sketches are merged in the first stage.
_TASKS_PER_MERGE = 1000
# Quantiles are exact up to this many values; beyond that, rank error is below 0.04% with 99% confidence.
_KLL_SIZE = 8192
# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14


class SketchKind(NamedTuple):
    """The aggregate functions that build and merge one type of sketch."""

    build: Callable[[Column], Column]
    merge: Callable[[str], Column]


QUANTILES = SketchKind(
    lambda value: F.kll_sketch_agg_double(value.cast("double"), _KLL_SIZE),
    lambda sketch: F.kll_merge_agg_double(sketch, _KLL_SIZE),
)
DISTINCT = SketchKind(
    lambda value: F.hll_sketch_agg(F.xxhash64(value), _HLL_BITS), F.hll_union_agg
)


def sketch_groups(
    df: DataFrame, keys: Sequence[str], kind: SketchKind, values: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group, with its row count in ``group_rows`` and a named sketch of each value."""
    partial_df = (
        df.withColumn("_tasks", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE))
        .groupBy(*keys, "_tasks")
        .agg(
            F.count("*").alias("group_rows"),
            *[kind.build(value).alias(name) for name, value in values.items()],
        )
    )
    return merge_groups(partial_df, keys, kind, list(values))


def merge_groups(
    sketches_df: DataFrame,
    keys: Sequence[str],
    kind: SketchKind,
    sketch_cols: Sequence[str],
) -> DataFrame:
    """Roll up the output of :func:`sketch_groups` into coarser groups, or into one row if ``keys`` is empty."""
    row_count = F.zeroifnull(F.sum("group_rows")).alias("group_rows")
    return sketches_df.groupBy(*keys).agg(
        row_count, *[kind.merge(name).alias(name) for name in sketch_cols]
    )


def sketched_count(sketch: str) -> Column:
    """Return the exact number of values in a quantile sketch."""
    return F.kll_sketch_get_n_double(sketch)


def sketched_quantiles(sketch: str, probabilities: Sequence[float]) -> Column:
    """Return the approximate quantile for each probability, or null if the sketch is empty."""
    ranks = F.expr(
        f"array({', '.join(f'{probability}D' for probability in probabilities)})"
    )
    return F.when(
        sketched_count(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, ranks)
    )
