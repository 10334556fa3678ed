"""Column expressions for computing sentiment from class scores and classifying its polarity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.config import NEUTRAL_BAND


def class_score(scores: Column, label: str) -> Column:
    """Return the score of the first array element matching ``label``, or 0 if it is missing or null."""
    index = (F.array_position(scores["label"], label) - 1).cast("int")
    return F.coalesce(F.get(scores["score"], index), F.lit(0.0))


def net_sentiment(scores: Column) -> Column:
    """Return the positive minus the negative score (-1 to 1), or null if ``scores`` is null (scoring failed)."""
    return F.when(
        scores.isNotNull(),
        class_score(scores, "positive") - class_score(scores, "negative"),
    )


def is_positive(sentiment: Column, neutral_band: float = NEUTRAL_BAND) -> Column:
    """Return whether the sentiment is above the neutral band."""
    return sentiment > neutral_band


def is_negative(sentiment: Column, neutral_band: float = NEUTRAL_BAND) -> Column:
    """Return whether the sentiment is below the neutral band."""
    return sentiment < -neutral_band
