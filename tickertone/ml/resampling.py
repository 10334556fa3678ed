"""Class balancing for the training set.

Resampling runs after the split and only on training rows; otherwise duplicates of a training row would
leak into the evaluation data. Random draws are hashes of the seed and the draw number, so they
do not depend on row order, partitioning or task retries.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.config import RESAMPLINGS, SEED
from tickertone.functions.numeric import hashed_choice, hashed_fraction
from tickertone.ml.neighbors import EXACT_PROBES, NEIGHBORS, nearest_neighbors
from tickertone.ml.scaling import Scaler
from tickertone.operators.ordering import number_rows
from tickertone.schemas import LABEL

EXAMPLE_COLUMNS = ("example_id", LABEL, "scaled", "indicators")


class ClassSizes(NamedTuple):
    """Row counts per class, indexed by label."""

    down: int
    up: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassSizes":
        """Count the rows of each class."""
        return cls(
            *df.agg(
                F.count_if(F.col(LABEL) == 0), F.count_if(F.col(LABEL) == 1)
            ).first()
        )

    @property
    def minority(self) -> int:
        """The minority class label; 0 on a tie."""
        return int(self.up < self.down)

    def for_label(self) -> Column:
        """Return an expression for the size of each row's class."""
        return F.when(F.col(LABEL) == 1, self.up).otherwise(self.down).cast("long")


def minority_rows(train_df: DataFrame) -> DataFrame:
    """Return the rows of the minority class."""
    return train_df.filter(F.col(LABEL) == ClassSizes.of(train_df).minority)


def upsample(train_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Sample every class, including the majority, with replacement up to the majority class size.

    Returns the sampled rows with all their columns, plus ``draw_no`` and the original size of their class.
    """
    sizes = ClassSizes.of(train_df)
    numbered = number_rows(train_df, [LABEL, "sample_id"], "_place", start=0).rows
    labels = F.lit([label for label, size in enumerate(sizes) if size]).cast(
        "array<int>"
    )
    class_offset = F.col(LABEL).cast("long") * sizes.down
    draws = (
        train_df.sparkSession.range(1, max(sizes) + 1)
        .select(F.col("id").alias("draw_no"), F.explode(labels).alias(LABEL))
        .select(
            "draw_no",
            sizes.for_label().alias("class_rows"),
            (
                class_offset
                + hashed_choice(sizes.for_label(), seed, "upsample", LABEL, "draw_no")
            ).alias("_place"),
        )
    )
    return draws.join(numbered, "_place").drop("_place")


def synthetic_minority(
    train_df: DataFrame,
    scaler: Scaler,
    seed: int = SEED,
    probes: int | None = EXACT_PROBES,
) -> DataFrame:
    """Generate the synthetic rows that bring the minority class up to the majority class size (SMOTE).

    Each row interpolates a random fraction ``gap`` of the way from a random minority row to one of its nearest
    neighbours, in both the standardised features and the ticker indicators. See Chawla et al., "SMOTE: Synthetic
    Minority Over-sampling Technique", JAIR 16 (2002).
    """
    sizes = ClassSizes.of(train_df)
    minority = train_df.filter(F.col(LABEL) == sizes.minority).select(
        "sample_id", "scaled", "indicators"
    )
    bases, base_count = number_rows(minority, ["sample_id"], "_place", start=0)
    neighbor_count = min(NEIGHBORS, base_count - 1)
    synthetic_count = max(sizes) - base_count if neighbor_count > 0 else 0
    draws = train_df.sparkSession.range(1, synthetic_count + 1).select(
        F.col("id").alias("synthetic_no"),
        hashed_choice(base_count, seed, "base", "id").alias("_place"),
        (hashed_choice(neighbor_count, seed, "neighbor", "id") + 1)
        .cast("int")
        .alias("neighbor_rank"),
        hashed_fraction(seed, "gap", "id").alias("gap"),
    )
    neighbors = bases.select(
        F.col("sample_id").alias("neighbor_id"),
        F.struct("scaled", "indicators").alias("_to"),
    )

    def interpolate(start: Column, end: Column) -> Column:
        return F.zeroifnull(start) + F.col("gap") * (
            F.zeroifnull(end) - F.zeroifnull(start)
        )

    sampled = draws.join(bases, "_place")
    return (
        sampled.join(
            nearest_neighbors(bases, scaler, only=sampled, probes=probes),
            ["sample_id", "neighbor_rank"],
        )
        .join(neighbors, "neighbor_id")
        .select(
            "synthetic_no",
            F.lit(sizes.minority).alias(LABEL),
            F.col("sample_id").alias("base_id"),
            "neighbor_id",
            "gap",
            F.zip_with("scaled", "_to.scaled", interpolate).alias("scaled"),
            F.map_zip_with(
                "indicators", "_to.indicators", lambda _, a, b: interpolate(a, b)
            ).alias("indicators"),
        )
    )


def check_resampling(resampling: str) -> str:
    """Validate the name of a resampling strategy and return it."""
    if resampling not in RESAMPLINGS:
        raise ValueError(
            f"The resampling must be one of {', '.join(RESAMPLINGS)}, not {resampling!r}"
        )
    return resampling


def resample(
    train_df: DataFrame,
    scaler: Scaler,
    resampling: str,
    seed: int = SEED,
    probes: int | None = EXACT_PROBES,
) -> DataFrame:
    """Resample standardised training rows and return the examples with ``EXAMPLE_COLUMNS``.

    Duplicates of a row share an ``example_id``, so they stay on the same side of any later split.
    """
    sampled = (
        upsample(train_df, seed)
        if check_resampling(resampling) == "upsample"
        else train_df
    )
    examples = sampled.withColumn("example_id", F.xxhash64("sample_id")).select(
        *EXAMPLE_COLUMNS
    )
    if resampling != "smote":
        return examples
    synthetic = synthetic_minority(train_df, scaler, seed, probes)
    synthetic = synthetic.withColumn(
        "example_id", F.xxhash64("base_id", "synthetic_no")
    )
    return examples.unionByName(synthetic.select(*EXAMPLE_COLUMNS))
