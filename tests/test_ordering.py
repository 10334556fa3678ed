"""Test that range-partitioned operators match standard window functions, even when a group spans partitions."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import column
from tests.compare import assert_same_rows
from tickertone.operators.joins import with_group_context
from tickertone.operators.ordering import (
    number_rows,
    running_totals,
    with_bounded_window,
)
from tickertone.operators.quantiles import MAXIMUM, MEDIAN, Quantile, exact_quantiles
from tickertone.operators.series import moving_average


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with two hot keys (one null), a few rare keys, and values containing ties and nulls."""
    rng = np.random.default_rng(3)
    keys = rng.choice(
        ["hot", None, "a", "z", "zz"], 600, p=[0.5, 0.45, 0.03, 0.015, 0.005]
    )
    values = pd.array(rng.integers(0, 40, 600) / 4, dtype="Float64")
    values[::17] = None
    pdf = pd.DataFrame(
        {
            "id": rng.permutation(600) * 3,
            "key": keys,
            "value": values,
            "amount": np.arange(600) % 5,
        }
    )
    return spark.createDataFrame(pa.Table.from_pandas(pdf))


def test_row_numbers_follow_sort_order(skewed):
    numbered_df, row_count = number_rows(skewed, [F.col("id").desc()], "no")
    assert row_count == 600
    assert column(numbered_df, "no", "id") == list(range(600, 0, -1))


def test_number_rows_handles_empty_input(skewed):
    numbered_df, row_count = number_rows(skewed.where("id < 0"), ["id"], "no")
    assert (row_count, numbered_df.count(), numbered_df.dtypes[-1]) == (
        0,
        0,
        ("no", "bigint"),
    )


def test_running_totals_match_window_sum(skewed):
    window = Window.partitionBy("key")
    expected = skewed.withColumns(
        {
            "amount_so_far": F.sum("amount").over(window.orderBy("id")),
            "amount_total": F.sum("amount").over(window),
        }
    )
    assert_same_rows(running_totals(skewed, ["key"], ["id"], ["amount"]), expected)


@pytest.mark.parametrize("block_rows", [4, 7, 1000])
def test_bounded_window_spans_block_boundaries(skewed, block_rows):
    def build_columns(window):
        return {
            "ahead": F.lead("value", 2).over(window),
            "smooth": moving_average("value", window, 5),
        }

    actual = with_bounded_window(
        skewed, ["key"], ["id"], build_columns, before=4, after=2, block_rows=block_rows
    )
    assert_same_rows(
        actual,
        skewed.withColumns(build_columns(Window.partitionBy("key").orderBy("id"))),
    )


def test_quantiles_are_exact(skewed):
    quantiles = {
        "low": Quantile(0.25),
        "near": Quantile(0.25, interpolate=False),
        "middle": MEDIAN,
        "top": MAXIMUM,
    }
    rows = skewed.dropna(subset="value").collect()
    for result in exact_quantiles(skewed, ["key"], "value", quantiles).collect():
        values = sorted(row.value for row in rows if row.key == result.key)
        nearest = values[int((len(values) - 1) * 0.25 + 0.5)]
        assert result[1:] == (
            len(values),
            np.quantile(values, 0.25),
            nearest,
            np.median(values),
            values[-1],
        )


def test_group_context_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(3000).withColumn("key", (F.col("id") % 100 == 0).cast("int"))
    joined_df = with_group_context(
        df, ["key"], "id", lambda groups_df: groups_df.hint("merge")
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("group_rows").alias("rows"))
        .collect()
    )
    assert sum(partition.rows for partition in partition_counts) == 3000
    assert max(partition.rows for partition in partition_counts) < 1500
