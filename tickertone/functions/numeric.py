"""Numeric column expressions."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.schemas import struct

_DOUBLE_STEPS = 2**53


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def hashed_choice(
    num_choices: Column | int, seed: int, salt: str, *key_columns: Column | str
) -> Column:
    """Hash the key columns to a uniformly distributed integer in ``[0, num_choices)``.

    Unlike ``rand``, the result is deterministic regardless of partitioning, row order or task retries.
    Different ``salt`` values give independent samples.
    """
    return F.pmod(
        F.xxhash64(F.lit(seed), F.lit(salt), *key_columns), F.lit(num_choices)
    )


def hashed_fraction(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Hash the key columns to a uniform double in ``[0, 1)``, deterministically like :func:`hashed_choice`."""
    return hashed_choice(_DOUBLE_STEPS, seed, salt, *key_columns) / float(_DOUBLE_STEPS)


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector from ascending indices and their values.

    Spark has no built-in function for this. A JSON round trip builds the vector without losing
    precision or requiring a Python worker.
    """
    fields = [
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    ]
    return F.from_json(
        F.to_json(F.struct(F.struct(*fields).alias("vector"))),
        struct(vector=VectorUDT()),
    )["vector"]
