"""Helpers for comparing tables regardless of row order."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tickertone.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str, **overrides: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir``, substituting any passed in ``overrides``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS.keys() - overrides.keys():
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in overrides.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match. The non-floating-point columns must uniquely identify each row."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], expected.schema
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), 1e-12, tolerance, err_msg=field.name
            )
        elif not left.equals(right):
            mismatches = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{field.name} differs in {len(mismatches)} rows, such as {mismatches[:3]}"
            )


def assert_close_probabilities(
    actual: DataFrame, expected: pd.DataFrame, keys: list[str]
) -> None:
    """Assert that rows join 1:1, probabilities are within 1% of expected, and predictions use a 0.5 threshold."""
    scores = actual.toPandas()
    joined = scores.merge(
        expected[[*keys, "probability"]],
        on=keys,
        suffixes=("", "_expected"),
        validate="1:1",
    )
    assert len(joined) == len(scores) == len(expected) > 0
    np.testing.assert_allclose(
        joined["probability"], joined["probability_expected"], rtol=0.01
    )
    assert (scores["prediction"] == (scores["probability"] > 0.5)).all()
