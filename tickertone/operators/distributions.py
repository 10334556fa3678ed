"""Histograms, density curves and correlations."""

import math
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numeric import clip
from tickertone.operators.joins import materialize_lookup
from tickertone.runtime import create_local_df
from tickertone.schemas import DOUBLE, INT, STRING, struct

# The density estimate bins values at 1/64 of a bandwidth and truncates the kernel at 9 bandwidths.
# The combined approximation error is well under 1% of the peak density.
_BINS_PER_BANDWIDTH = 64
_KERNEL_CUTOFF = 9


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, bins: Column, count_col: str
) -> DataFrame:
    """Count values in equal-width bins between each group's min and max, including empty bins.

    ``bins`` may depend on the keys. The maximum falls in the last bin, and a constant group gets
    a range of width 1 centred on its value.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull()).select(
        *keys, F.col(value_col).cast("double").alias("_value")
    )
    margin = F.when(F.min("_value") == F.max("_value"), 0.5).otherwise(0.0)
    bounds_df = materialize_lookup(
        non_null_df.groupBy(*keys)
        .agg(
            (F.min("_value") - margin).alias("_low"),
            (F.max("_value") + margin).alias("_high"),
        )
        .withColumn("_bins", bins)
    )
    low = F.col("_low")
    value_range = F.col("_high") - F.col("_low")
    num_bins = F.col("_bins")
    bin_index = F.least(
        F.floor((F.col("_value") - low) / value_range * num_bins), num_bins - 1
    ).cast("int")
    bin_counts_df = (
        non_null_df.join(bounds_df, list(keys))
        .groupBy(*bounds_df.columns, bin_index.alias("bin_no"))
        .count()
        .groupBy(*bounds_df.columns)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "_count_by_bin"
            )
        )
    )
    bin_no = F.col("bin_no")
    return bin_counts_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), num_bins - 1))
    ).select(
        *keys,
        "bin_no",
        (low + bin_no * value_range / num_bins).alias("bin_start"),
        (low + (bin_no + 1) * value_range / num_bins).alias("bin_end"),
        F.zeroifnull(F.try_element_at("_count_by_bin", bin_no)).alias(count_col),
    )


def density_curve(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth on a uniform grid from min to max.

    Values are binned before the shuffle, so the kernel is evaluated per bin, not per row. The result is
    empty if there are fewer than two distinct values.
    """
    spark = df.sparkSession
    values = df.select(column).dropna()
    count, low, high, stddev = values.agg(
        F.count(column), F.min(column), F.max(column), F.stddev_samp(column)
    ).first()
    if low == high:
        return create_local_df(
            spark, [], struct(point_no=INT, **{column: DOUBLE}, density=DOUBLE)
        )

    bandwidth = stddev * count**-0.2
    step = (high - low) / (points - 1)
    bins = values.groupBy(
        F.floor((F.col(column) - low) / bandwidth * _BINS_PER_BANDWIDTH)
    ).agg(F.avg(column).alias("centre"), F.count("*").alias("weight"))
    pos = (F.col("centre") - low) / step
    radius = _KERNEL_CUTOFF * bandwidth / step
    support = F.sequence(
        F.greatest(F.floor(pos - radius), F.lit(0)),
        F.least(F.ceil(pos + radius), F.lit(points - 1)),
    )
    grid_value = F.col("point_no") * step + low
    kernel = F.exp(-0.5 * ((grid_value - F.col("centre")) / bandwidth) ** 2) / (
        count * bandwidth * math.sqrt(math.tau)
    )
    terms = bins.withColumn("point_no", F.explode(support)).select(
        "point_no", (F.col("weight") * kernel).alias("part")
    )
    grid = spark.range(points, numPartitions=1).select(
        F.col("id").alias("point_no"), F.lit(0.0).alias("part")
    )
    curve = (
        terms.unionByName(grid).groupBy("point_no").agg(F.sum("part").alias("density"))
    )
    return curve.select(
        F.col("point_no").cast("int"), grid_value.alias(column), "density"
    )


class Moments(NamedTuple):
    """A column's mean, population standard deviation and null count."""

    mean: float = 0.0
    deviation: float = 0.0
    nulls: int = 0


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute each column's moments in one pass. A constant column gets an exact mean and zero standard deviation."""
    value = F.col("value")
    has_variance = F.min(value) < F.max(value)
    moments = (
        df.select(
            F.posexplode(F.array(*columns).cast("array<double>")).alias(
                "place", "value"
            )
        )
        .groupBy("place")
        .agg(
            F.when(has_variance, F.avg(value)).otherwise(F.min(value)),
            F.when(has_variance, F.stddev_pop(value)).otherwise(0.0),
            F.count_if(value.isNull()),
        )
    )
    return dict.fromkeys(columns, Moments()) | {
        columns[index]: Moments(*stats) for index, *stats in moments.collect()
    }


def pairwise_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair, dropping rows with a missing value in any of ``columns``.

    The correlation is null for a constant column. The first pass computes means and standard deviations; the
    second averages products of standardised values, which is numerically stable for large values with low variance.
    """
    complete_df = df.select(*columns).dropna()
    standardised = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(None).cast("double")
        for name, (mean, stddev, _) in column_moments(complete_df, columns).items()
    }
    matrix = dict(
        complete_df.withColumns(standardised)
        .select("*", F.posexplode(F.array(*columns)).alias("_row", "_value"))
        .groupBy("_row")
        .agg(F.array(*[F.avg(F.col("_value") * F.col(name)) for name in columns]))
        .collect()
    )
    pairs = [
        (columns[row], columns[column], matrix[row][column] if matrix else None)
        for row, column in combinations(range(len(columns)), 2)
    ]
    pairs_df = create_local_df(
        df.sparkSession,
        pairs,
        struct(feature_1=STRING, feature_2=STRING, correlation=DOUBLE),
    )
    return pairs_df.withColumn("correlation", clip(F.col("correlation"), -1.0, 1.0))
