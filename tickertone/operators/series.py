"""Time-series operations on each ticker's hourly rows.

The input has at most one row per ticker and hour (two in an as-of join). Regardless of post volume, a
ticker's series grows by at most 8,784 rows a year, so windows partitioned by ticker cannot become hot
partitions. Post-level rows have no such bound; see :mod:`tickertone.operators.ordering` for those.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickertone.schemas import HOUR_KEY

# A weight of exp(-40) is below double precision relative to a weight of 1.
_NEGLIGIBLE_LOG_WEIGHT = -40.0


def ticker_window_asc() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending timestamp."""
    return Window.partitionBy("ticker").orderBy("ts")


def ticker_window_desc() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by descending timestamp."""
    return Window.partitionBy("ticker").orderBy(F.col("ts").desc())


def last_non_null(value: Column) -> Column:
    """Return the latest non-null value at or before the row's hour."""
    return F.last(value, ignorenulls=True).over(ticker_window_asc())


def next_non_null(value: Column, *, strictly_later: bool = False) -> Column:
    """Return the earliest non-null value at or after the row's hour.

    Uses a preceding frame over a descending window, because Spark recomputes an unbounded following
    frame for every row.
    """
    frame = (
        ticker_window_desc().rowsBetween(Window.unboundedPreceding, -1)
        if strictly_later
        else ticker_window_desc()
    )
    return F.last(value, ignorenulls=True).over(frame)


def moving_average(value_col: str, window: WindowSpec, window_size: int) -> Column:
    """Return the trailing mean over ``window_size`` rows, including this one; null unless all have a value."""
    frame = window.rowsBetween(1 - window_size, Window.currentRow)
    return F.when(
        F.count(value_col).over(frame) == window_size, F.avg(value_col).over(frame)
    )


def fill_gaps(
    hourly_df: DataFrame, columns: Sequence[str], *, backfill: bool = True
) -> DataFrame:
    """Forward-fill nulls per ticker and, with ``backfill``, fill leading nulls with the first non-null value."""

    def fill_nulls(value: Column) -> Column:
        return (
            F.coalesce(last_non_null(value), next_non_null(value))
            if backfill
            else last_non_null(value)
        )

    return hourly_df.withColumns({name: fill_nulls(F.col(name)) for name in columns})


def asof_join(
    hourly_df: DataFrame,
    events_df: DataFrame,
    *,
    backward: Mapping[str, str],
    forward: Mapping[str, str],
) -> DataFrame:
    """Join each ticker-hour to the ticker's nearest event at or before it, and at or after it.

    ``backward`` and ``forward`` map output column names to columns of ``events_df``. Both sides are unioned
    and sorted into one series, which avoids the row explosion of a range join. Unmatched hours get nulls.
    """
    value_cols = sorted({*backward.values(), *forward.values()})
    unioned_df = hourly_df.unionByName(
        events_df.select(*HOUR_KEY, F.struct(*value_cols).alias("_event")),
        allowMissingColumns=True,
    )
    event = F.col("_event")
    return (
        unioned_df.withColumns(
            {"_before": last_non_null(event), "_after": next_non_null(event)}
        )
        .filter(event.isNull())
        .select(
            *hourly_df.columns,
            *[
                F.col("_before")[source].alias(name)
                for name, source in backward.items()
            ],
            *[F.col("_after")[source].alias(name) for name, source in forward.items()],
        )
    )


def ema_memory(span: float) -> int:
    """Return the number of steps after which a value's weight is negligible in an EMA of this span."""
    if span <= 1:
        raise ValueError(f"The span of an exponential average must exceed 1: {span}")
    return math.ceil(_NEGLIGIBLE_LOG_WEIGHT / math.log(1 - 2 / (span + 1)))


def with_emas(
    hourly_df: DataFrame, value_col: str, spans: Mapping[str, float]
) -> DataFrame:
    """Add named exponential moving averages (EMAs), seeded with the first value and updated once per row.

    With ``d = 1 - 2 / (span + 1)`` the recursion unrolls to ``d**t * sum(input[i] / d**i)``, a running
    sum. To avoid overflow, the sum restarts in blocks of at least :func:`ema_memory` rows; each block
    then needs only the final sum of the previous block.
    """
    step = F.col("_step")
    cumulative_bounds = (Window.unboundedPreceding, Window.currentRow)
    block_ids, partial_emas, final_emas = {}, {}, {}
    for name, span in spans.items():
        # Round up to a power of eight so that similar spans share the same blocks and therefore one sort.
        block_size = 8 ** math.ceil(math.log(ema_memory(span), 8))
        block_col = f"_block_of_{block_size}"
        offset = step % block_size
        alpha = 2 / (span + 1)
        decay = F.pow(F.lit(1 - alpha), offset)
        weighted = F.col(value_col) * F.when(step == 0, 1.0).otherwise(alpha) / decay
        block_window = (
            Window.partitionBy("ticker", block_col)
            .orderBy("ts")
            .rowsBetween(*cumulative_bounds)
        )
        preceding_window = (
            Window.partitionBy("ticker")
            .orderBy(block_col, "ts")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prev_block_ema = F.last(
            F.when(offset == block_size - 1, F.col(name)), ignorenulls=True
        ).over(preceding_window)

        block_ids[block_col] = F.floor(step / block_size)
        partial_emas[name] = F.sum(weighted).over(block_window) * decay
        final_emas[name] = F.col(name) + F.zeroifnull(prev_block_ema) * decay * (
            1 - alpha
        )
    indexed_df = hourly_df.withColumn(
        "_step", F.row_number().over(ticker_window_asc()) - 1
    )
    return (
        indexed_df.withColumns(block_ids)
        .withColumns(partial_emas)
        .withColumns(final_emas)
        .drop("_step", *block_ids)
    )
