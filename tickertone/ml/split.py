"""Chronological train/validation/test splits of signals.

A random split would introduce look-ahead bias: a model could learn from market regimes later than its test rows.
The validation set lies between the training and test sets, so model selection finishes before test rows are used.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.config import (
    MODEL_SCOPES,
    TARGET_TYPES,
    TEST_FRACTION,
    VALIDATION_FRACTION,
)
from tickertone.operators.joins import stack
from tickertone.operators.ordering import number_rows
from tickertone.runtime import map_concurrently

SIGNAL_ORDER = ("ts", "ticker", "target_type", "sample_id")
FOLDS = 3


class Fold(NamedTuple):
    """A time-series cross-validation fold: train on rows up to ``fit_end``, then validate up to ``check_end``."""

    number: int
    fit_end: int
    check_end: int


@dataclass(frozen=True)
class Split:
    """An ordered train/validation/test split, with expanding-window folds over the training set.

    Only the sort key columns are sorted, into ``numbered``. Each split boundary then becomes a predicate on those
    columns, so the wide rows of ``source`` are filtered and never shuffled.
    """

    source: DataFrame
    numbered: DataFrame
    train_size: int
    validation_size: int
    test_size: int
    folds: list[Fold]
    up_to_row: Mapping[int, Column]

    @property
    def rows(self) -> DataFrame:
        """All rows with their ``split_name``."""
        return self._named(self.source)

    @property
    def places(self) -> DataFrame:
        """The sort key columns with a 1-based ``row_no`` and ``split_name``."""
        return self._named(self.numbered)

    @property
    def train(self) -> DataFrame:
        """The training set: the earliest rows, and the only ones used for fitting."""
        return self.rows.filter(self.up_to_row[self.train_size])

    @property
    def held_out(self) -> DataFrame:
        """The validation and test rows."""
        return self.rows.filter(~self.up_to_row[self.train_size])

    @property
    def test(self) -> DataFrame:
        """The test set: the latest rows."""
        return self.rows.filter(~self.up_to_row[self.train_size + self.validation_size])

    def fit_rows(self, fold: Fold) -> DataFrame:
        """Return the fold's training rows."""
        return self.rows.filter(self.up_to_row[fold.fit_end])

    def check_rows(self, fold: Fold) -> DataFrame:
        """Return the fold's validation rows: the part of the training set directly after ``fit_end``."""
        return self.rows.filter(
            ~self.up_to_row[fold.fit_end] & self.up_to_row[fold.check_end]
        )

    def _named(self, df: DataFrame) -> DataFrame:
        in_train = self.up_to_row[self.train_size]
        before_test = self.up_to_row[self.train_size + self.validation_size]
        split_name = (
            F.when(in_train, "train").when(before_test, "validation").otherwise("test")
        )
        return df.withColumn("split_name", split_name)


def check_scope(scope: str) -> str:
    """Validate the name of a model scope and return it."""
    if scope not in MODEL_SCOPES:
        raise ValueError(
            f"The scope must be one of {', '.join(MODEL_SCOPES)}, not {scope!r}"
        )
    return scope


def filter_by_scope(signals: DataFrame, scope: str) -> DataFrame:
    """Filter signals to the scope's target type, or keep them all for ``combined``."""
    return (
        signals.filter(F.col("target_type") == scope)
        if check_scope(scope) in TARGET_TYPES
        else signals
    )


def split_sizes(
    row_count: int, test_share: float, validation_share: float
) -> tuple[int, int, int]:
    """Return the train, validation and test sizes, rounding up test first, then validation among the remaining rows.

    Shares are parsed as exact decimals, so floating-point error cannot change a size.
    """
    test_frac = Fraction(str(test_share))
    validation_frac = Fraction(str(validation_share))
    if min(test_frac, validation_frac) < 0 or test_frac + validation_frac >= 1:
        raise ValueError(
            f"The shares must leave room for train rows: test {test_share}, validation {validation_share}"
        )
    test_size = math.ceil(row_count * test_frac)
    validation_size = math.ceil(
        (row_count - test_size) * validation_frac / (1 - test_frac)
    )
    return row_count - test_size - validation_size, validation_size, test_size


def expanding_folds(train_size: int, fold_count: int = FOLDS) -> list[Fold]:
    """Build expanding-window folds with equal validation sizes, ending at ``train_size``; none if it is too small."""
    step = train_size // (fold_count + 1)
    fit_ends = [train_size - (fold_count - i) * step for i in range(fold_count)]
    return (
        [Fold(number, end, end + step) for number, end in enumerate(fit_ends, 1)]
        if step
        else []
    )


def split_in_order(
    df: DataFrame,
    sort_keys: Sequence[str] = SIGNAL_ORDER,
    test_share: float = TEST_FRACTION,
    validation_share: float = VALIDATION_FRACTION,
) -> Split:
    """Split ``df`` into sets of exact sizes, ordered by ``sort_keys``, which must be jointly unique and non-null."""
    numbered, row_count = number_rows(df.select(*sort_keys), sort_keys, "row_no")
    train_size, validation_size, test_size = split_sizes(
        row_count, test_share, validation_share
    )
    folds = expanding_folds(train_size)
    ends = [train_size, train_size + validation_size, *(fold.fit_end for fold in folds)]
    # Collect the boundary rows as strings so that timestamps are not converted to Python's time zone.
    cutoffs = numbered.filter(F.col("row_no").isin(ends)).select(
        "row_no", *[F.col(c).cast("string") for c in sort_keys]
    )
    up_to_row = {0: F.lit(False)}
    for row_no, *values in cutoffs.collect():
        cutoff = [
            F.lit(value).cast(df.schema[name].dataType).alias(name)
            for name, value in zip(sort_keys, values)
        ]
        # The predicate on the leading column is redundant, but it can be pushed down to skip files.
        up_to_row[row_no] = (F.col(sort_keys[0]) <= cutoff[0]) & (
            F.struct(*sort_keys) <= F.struct(*cutoff)
        )
    return Split(df, numbered, train_size, validation_size, test_size, folds, up_to_row)


def split_scopes(
    signals: DataFrame,
    scopes: Sequence[str] = MODEL_SCOPES,
    test_share: float = TEST_FRACTION,
    validation_share: float = VALIDATION_FRACTION,
) -> dict[str, Split]:
    """Build a separate chronological split for each scope."""

    def split_scope(scope: str) -> Split:
        return split_in_order(
            filter_by_scope(signals, scope), SIGNAL_ORDER, test_share, validation_share
        )

    return dict(
        zip(scopes, map_concurrently(signals.sparkSession, split_scope, scopes))
    )


def fold_members(split: Split) -> DataFrame:
    """Return each training row's numbered sort key once per fold it belongs to, with ``fold_no`` and ``fold_role``."""
    row_no = F.col("row_no")
    roles = [
        F.when(row_no <= fold.fit_end, "fit").when(row_no <= fold.check_end, "check")
        for fold in split.folds
    ]
    return (
        split.places.select(
            "*",
            F.posexplode(F.array(*roles).cast("array<string>")).alias(
                "fold_no", "fold_role"
            ),
        )
        .filter(F.col("fold_role").isNotNull())
        .withColumn("fold_no", F.col("fold_no") + 1)
    )


def union_scopes(dfs_by_scope: dict[str, DataFrame]) -> DataFrame:
    """Union the DataFrames of all scopes, adding ``model_scope`` as the first column."""
    return stack(
        [
            df.select(F.lit(scope).alias("model_scope"), "*")
            for scope, df in dfs_by_scope.items()
        ]
    )
