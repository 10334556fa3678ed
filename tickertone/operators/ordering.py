"""Order-dependent calculations that scale to groups of any size.

A standard window sends each group to a single task. These operators range-partition the data instead,
process the partitions in parallel and exchange only counts, subtotals or a few boundary rows.
Spark samples the range bounds, so the partitions are materialised before anything depends on them.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickertone.runtime import materialize

Order = Sequence[Column | str]

BLOCK_ROWS = 16_384


class NumberedRows(NamedTuple):
    """A consecutively numbered DataFrame and its row count."""

    rows: DataFrame
    size: int


def first_rows(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by``, with ``row_no`` prepended. Each task emits only its top rows."""
    row_no = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_no.alias("row_no"), "*")


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> NumberedRows:
    """Assign consecutive row numbers from ``start`` in one shuffle. ``order_by`` must have no ties."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total_rows = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = start + total_rows - first_id
        total_rows += row_count
    row_number = F.col(output_col) + F.lit(offsets)[F.col("_range")]
    return NumberedRows(
        partitioned_df.withColumn(output_col, row_number).drop("_range"), total_rows
    )


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, value_cols: Sequence[str]
) -> DataFrame:
    """Add each group's running total ``<col>_so_far`` (including the current row) and overall ``<col>_total``.

    ``order_by`` must have no ties within a group, and ``value_cols`` must not contain nulls.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    segment_key = [*keys, "_range"]
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only the first and last group in a range partition can span multiple partitions, so this has at
    # most two rows per shuffle partition.
    offsets_df = (
        partitioned_df.groupBy(*segment_key)
        .agg(*[F.sum(c).alias(c) for c in value_cols])
        .select(
            F.struct(*segment_key).alias("_piece"),
            F.count("*").over(group_window).alias("_pieces"),
            F.struct(
                *[F.sum(c).over(preceding_window).alias(c) for c in value_cols]
            ).alias("_earlier"),
            F.struct(*[F.sum(c).over(group_window).alias(c) for c in value_cols]).alias(
                "_whole"
            ),
        )
        .filter(F.col("_pieces") > 1)
    )
    segment_window = Window.partitionBy(*segment_key).orderBy(*order_by)
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partitioned_df.join(
        F.broadcast(offsets_df), F.struct(*segment_key) == F.col("_piece"), "left"
    ).select(
        *df.columns,
        *[
            (F.sum(c).over(running_window) + F.zeroifnull(f"_earlier.{c}")).alias(
                f"{c}_so_far"
            )
            for c in value_cols
        ],
        *[
            F.coalesce(f"_whole.{c}", F.sum(c).over(unbounded_window)).alias(
                f"{c}_total"
            )
            for c in value_cols
        ],
    )


def number_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Assign row numbers from 1 within each group, ordered by ``order_by``."""
    numbered_df = running_totals(
        df.withColumn("_row", F.lit(1)), keys, order_by, ["_row"]
    )
    return numbered_df.select(*df.columns, F.col("_row_so_far").alias(output_col))


def with_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    before: int = 0,
    after: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add window columns that read at most ``before`` preceding and ``after`` following rows.

    The sorted rows are split into blocks of ``block_rows``. Boundary rows are replicated into the adjacent
    blocks that need them, so the result matches a window over the whole group.
    """
    if max(before, after) > block_rows:
        raise ValueError("A window cannot reach further than one block")
    numbered_df = number_rows(df, [*keys, *order_by], "_place", start=0).rows
    row_index = F.col("_place")
    primary_block = F.floor(row_index / block_rows)
    target_blocks = F.sequence(
        F.floor((row_index - after) / block_rows),
        F.floor((row_index + before) / block_rows),
    )
    return (
        numbered_df.withColumn("_block", F.explode(target_blocks))
        .withColumns(
            dict(build_columns(Window.partitionBy("_block", *keys).orderBy("_place")))
        )
        .filter(F.col("_block") == primary_block)
        .drop("_place", "_block")
    )
