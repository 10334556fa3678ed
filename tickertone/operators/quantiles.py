"""Compute exact quantiles without collecting a group's values into a single task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.operators.ordering import running_totals


@dataclass(frozen=True)
class Quantile:
    """A quantile, defined as the value at zero-based rank ``(n - 1) * share``.

    A fractional rank is interpolated linearly, or rounded half up if ``interpolate`` is false.
    """

    share: float
    interpolate: bool = True


MINIMUM = Quantile(0.0, interpolate=False)
MEDIAN = Quantile(0.5)
MAXIMUM = Quantile(1.0, interpolate=False)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Quantile],
) -> DataFrame:
    """Compute ``value_count`` and the requested ``quantiles`` for each group that has non-null values.

    Duplicate values are aggregated into counts before the sort, so only distinct values are ranked.
    """
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
    )
    ranked_df = running_totals(counts_df, keys, [value_col], ["copies"])
    return ranked_df.groupBy(*keys).agg(
        F.sum("copies").alias("value_count"),
        *[
            _quantile_value(F.col(value_col), quantile).alias(name)
            for name, quantile in quantiles.items()
        ],
    )


def _quantile_value(value: Column, quantile: Quantile) -> Column:
    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("copies_so_far") > rank, value))

    rank = (F.col("copies_total") - 1) * quantile.share
    if not quantile.interpolate:
        return value_at(F.floor(rank + 0.5))
    lower = value_at(F.floor(rank))
    upper = value_at(F.ceil(rank))
    return lower + (upper - lower) * F.max(rank - F.floor(rank))
