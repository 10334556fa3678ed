"""A text quality classifier trained with positive-unlabeled (PU) learning, so it needs no negative examples.

It is fitted on trusted documents and the unlabeled corpus by minimizing the non-negative risk estimator of
Kiryo et al. (2017). The required class prior, the fraction of high-quality text in the corpus, comes from
best-bin estimation (Garg et al., 2021). A document's score depends only on its text.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.staging import broadcast_if_small, text_or_empty, hashed_uniform
from tickertone.runtime import stage

_BYTE_CLASSES = {
    "capitals": list(string.ascii_uppercase.encode()),
    "digits": list(string.digits.encode()),
    "stops": list(b".,"),
    "symbols": [byte for byte in string.punctuation.encode() if byte not in b".,"],
    "line_ends": list(b"\n"),
    "beyond_ascii": slice(128, 256),
}
SIGNALS = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "commonest_word",
    "repeated_words",
    "repeated_word_pairs",
    "repeated_lines",
)

# Added to every denominator so that very short texts cannot produce extreme ratios.
_SMOOTHING = 5
# A signal's effect saturates beyond about this many standard deviations from the trusted mean.
_SATURATION_LIMIT = 6.0
_TRAINING_STEPS = 600
_LEARNING_RATE = 0.1
_L2_PENALTY = 1e-4
# Quantiles of the trusted documents' scores, used as candidate thresholds when estimating the prior.
_BIN_EDGES = (0.0, 0.005, 0.01, 0.02, 0.03, 0.05, 0.1, 0.2, 0.3, 0.5)
_PRIOR_ERROR_PROBABILITY = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A linear model over each signal's positive and negative deviations from its mean in trusted text."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, signals: Column) -> Column:
        """Score the output of :func:`compute_text_signals` from 0 to 1. Higher means more similar to trusted text."""
        return 1 / (1 + F.exp(-self.margin(signals)))

    def margin(self, signals: Column) -> Column:
        """Return the log odds as a Spark expression: the dot product of :meth:`inputs` and the weights."""
        weights_above, weights_below = self.weights[:-1].reshape(2, -1).tolist()
        margin = F.lit(float(self.weights[-1]))
        for i, (mean, scale) in enumerate(zip(self.mean.tolist(), self.scale.tolist())):
            deviation = F.tanh((signals[i] - mean) / scale)
            margin += deviation * F.when(deviation > 0, weights_above[i]).otherwise(
                weights_below[i]
            )
        return margin

    def inputs(self, signals: np.ndarray) -> np.ndarray:
        """Build the model's feature matrix from a matrix of signals."""
        deviation = np.tanh((signals - self.mean) / self.scale)
        return np.hstack(
            [deviation.clip(min=0), deviation.clip(max=0), np.ones((len(signals), 1))]
        )


def score_quality(
    docs: DataFrame,
    trusted_docs: DataFrame,
    *,
    learn_from: Column | None = None,
    sample_rows: int = 20_000,
    seed: int = 42,
) -> tuple[DataFrame, QualityModel]:
    """Fit the classifier and return a ``doc_id`` and ``score`` for every row of ``docs``, along with the model.

    ``trusted_docs`` holds the ``doc_id`` of known high-quality documents. Only rows matching ``learn_from`` are
    used for training. The weights are fitted on at most ``sample_rows`` rows each of trusted and unlabeled data;
    the prior is estimated from all training rows. Null and empty texts get the same score. Duplicate rows and rows
    with a null id are scored like any other. If there are no trusted documents, every score is 0.5.
    """
    train_filter = F.lit(True) if learn_from is None else learn_from
    signals = docs.select(
        "doc_id",
        train_filter.alias("usable"),
        compute_text_signals(text_or_empty()).alias("signals"),
    )
    signals = stage(signals, "quality-signals")
    labels = broadcast_if_small(
        trusted_docs.select("doc_id", F.lit(True).alias("trusted")).distinct()
    )
    model = _fit_quality_model(
        signals.filter("usable").join(labels, "doc_id", "left"), sample_rows, seed
    )
    return signals.select("doc_id", model.score(F.col("signals")).alias("score")), model


def compute_text_signals(text: Column) -> Column:
    """Compute :data:`SIGNALS` over the full text as an array column. ``text`` must not be null."""

    @F.arrow_udf("array<double>")
    def signals_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_signals(value.as_py()) for value in texts], pa.list_(pa.float64())
        )

    return signals_udf(text.cast("binary"))


def minimise_risk(
    positive: np.ndarray, unlabeled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimize the non-negative PU risk under the sigmoid loss, using Adam.

    The negative-class risk is estimated as the risk on unlabeled examples minus ``prior`` times that on positives.
    An estimate below zero indicates overfitting, so that step performs gradient ascent on the estimate instead.
    """
    weights, momentum, variance = np.zeros((3, positive.shape[1]))
    for step in range(1, _TRAINING_STEPS + 1):
        positive_score, positive_grad = _mean_sigmoid(positive, weights)
        unlabeled_score, unlabeled_grad = _mean_sigmoid(unlabeled, weights)
        negative_risk = unlabeled_score - prior * positive_score
        negative_grad = unlabeled_grad - prior * positive_grad
        grad = (
            negative_grad - prior * positive_grad
            if negative_risk >= 0
            else -negative_grad
        ) + _L2_PENALTY * weights
        momentum += 0.1 * (grad - momentum)
        variance += 0.001 * (grad**2 - variance)
        direction = (
            momentum / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.999**step)) + 1e-8)
        )
        weights -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return weights


def _mean_sigmoid(
    features: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    scores = 0.5 + 0.5 * np.tanh(features @ weights / 2)
    return scores.mean(), (scores * (1 - scores)) @ features / len(features)


def _fit_quality_model(
    train_df: DataFrame, sample_rows: int, seed: int
) -> QualityModel:
    num_rows, num_trusted = train_df.agg(F.count("*"), F.count("trusted")).first()
    if not num_trusted:
        return QualityModel(
            np.zeros(len(SIGNALS)),
            np.ones(len(SIGNALS)),
            np.zeros(2 * len(SIGNALS) + 1),
            0.5,
        )
    trusted_signals = _sample_signals(
        train_df.filter("trusted"), num_trusted, sample_rows, seed
    )
    model = QualityModel(
        trusted_signals.mean(axis=0),
        _SATURATION_LIMIT * (trusted_signals.std(axis=0) + 1e-3),
        np.empty(0),
        0.5,
    )
    positive = model.inputs(trusted_signals)
    unlabeled = model.inputs(_sample_signals(train_df, num_rows, sample_rows, seed))
    # With a prior of 0.5 the risk only separates trusted from unlabeled text, which is sufficient for ranking.
    ranker = replace(model, weights=minimise_risk(positive, unlabeled, 0.5))
    thresholds = np.quantile(positive @ ranker.weights, _BIN_EDGES) - 1e-9
    margins = train_df.select(
        "trusted", ranker.margin(F.col("signals")).alias("margin")
    )
    prior = _estimate_best_bin_prior(
        margins, thresholds.tolist(), num_rows, num_trusted
    )
    return replace(
        model, weights=minimise_risk(positive, unlabeled, prior), prior=prior
    )


def _estimate_best_bin_prior(
    margins: DataFrame, thresholds: list[float], num_rows: int, num_trusted: int
) -> float:
    """Estimate the prior as the ratio of corpus to trusted pass rates at a threshold assumed to exclude negatives."""
    conditions = [F.col("margin") >= threshold for threshold in thresholds]
    counts = margins.agg(
        F.array(*[F.count_if(condition) for condition in conditions]),
        F.array(
            *[F.count_if(condition & F.col("trusted")) for condition in conditions]
        ),
    ).first()
    corpus_rate = np.array(counts[0]) / num_rows
    trusted_rate = np.maximum(counts[1], 1) / num_trusted
    error_bound = sum(
        math.sqrt(math.log(4 / _PRIOR_ERROR_PROBABILITY) / (2 * count))
        for count in (num_rows, num_trusted)
    )
    best_bin = np.argmin((corpus_rate + error_bound) / trusted_rate)
    return min(1.0, float(corpus_rate[best_bin] / trusted_rate[best_bin]))


def _sample_signals(
    df: DataFrame, num_rows: int, sample_size: int, seed: int
) -> np.ndarray:
    hashed_df = df.select(
        hashed_uniform(seed, "doc_id", "signals").alias("draw"), "signals"
    )
    sample_df = (
        hashed_df.filter(F.col("draw") < (1.1 * sample_size + 50) / num_rows)
        .orderBy("draw")
        .limit(sample_size)
    )
    return (
        sample_df.toArrow()["signals"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(SIGNALS))
    )


def _compute_signals(text: bytes) -> list[float]:
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.lower().split()
    word_counts = Counter(words)
    lines = [line for line in text.splitlines() if line.strip()]
    per_word = 1 / (len(words) + _SMOOTHING)
    return [
        *[
            byte_counts[byte_class].sum() / (len(text) + _SMOOTHING)
            for byte_class in _BYTE_CLASSES.values()
        ],
        math.log1p(len(words)),
        math.log1p(len(text) / max(len(words), 1)),
        sum(count for word, count in word_counts.items() if len(word) <= 3) * per_word,
        (max(word_counts.values(), default=1) - 1) * per_word,
        (len(words) - len(word_counts)) * per_word,
        (max(len(words) - 1, 0) - len(set(pairwise(words)))) * per_word,
        (len(lines) - len(set(lines))) / (len(lines) + _SMOOTHING),
    ]
