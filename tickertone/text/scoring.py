"""Sentiment scoring with pluggable scorers.

A scorer takes a DataFrame with a ``text`` column and adds ``scores``, a list of labels and
scores for each text. Sentiment is always the positive score minus the negative score.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickertone.functions.numeric import divide_or_zero
from tickertone.functions.sentiment import class_score, net_sentiment
from tickertone.functions.text import word_count, words
from tickertone.operators.joins import with_group_context
from tickertone.schemas import CLASS_SCORES_TYPE

Scorer = Callable[[DataFrame], DataFrame]
# Maps a batch of texts to one list of {"label": ..., "score": ...} entries per text.
TextModel = Callable[[Sequence[str]], Sequence[Sequence[dict]]]

SENTIMENT_LABELS = ("positive", "negative", "neutral")
MODEL_BATCH_SIZE = 16

# Lexicons up to this size are inlined in the query plan; larger ones are joined.
MAX_IN_MEMORY_WORDS = 10_000


def with_sentiment(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Add ``scores``, one score column per sentiment label, and ``sentiment``."""
    scores = F.col("scores")
    score_columns = {
        f"{label}_score": class_score(scores, label) for label in SENTIMENT_LABELS
    }
    return scorer(posts).withColumns(
        score_columns | {"sentiment": net_sentiment(scores)}
    )


def score_hits(hits: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute the word count and sentiment of each distinct hit that has text. Stored scores are ignored.

    Deduplication runs after scoring, so only numeric columns are shuffled, not the text.
    """
    scored = with_sentiment(
        hits.where(F.col("text") != "").select("hit_id", "text"), scorer
    )
    metric_columns = [
        word_count(F.col("text")).alias("word_count"),
        *[f"{label}_score" for label in SENTIMENT_LABELS],
        "sentiment",
    ]
    return scored.select("hit_id", *metric_columns).dropDuplicates(["hit_id"])


def build_lexicon_scorer(
    lexicon: DataFrame, max_in_memory_words: int = MAX_IN_MEMORY_WORDS
) -> Scorer:
    """Build a scorer that returns the fractions of a text's words listed as positive or negative in the lexicon."""
    lexicon_rows = (
        lexicon.select("word", "tone").limit(max_in_memory_words + 1).collect()
    )

    def score(posts: DataFrame) -> DataFrame:
        tokenised = posts.withColumn("_words", words(F.coalesce("text", F.lit(""))))
        fits_in_memory = len(lexicon_rows) <= max_in_memory_words
        with_counts = (
            _count_by_set_lookup(tokenised, lexicon_rows)
            if fits_in_memory
            else _count_by_join(tokenised, lexicon)
        )
        total = F.size("_words")
        positive = F.zeroifnull("_positive")
        negative = F.zeroifnull("_negative")
        ratios = [divide_or_zero(positive, total), divide_or_zero(negative, total)]
        ratios.append(1 - divide_or_zero(positive + negative, total))
        entries = [
            F.struct(F.lit(label).alias("label"), ratio.alias("score"))
            for label, ratio in zip(SENTIMENT_LABELS, ratios)
        ]
        return with_counts.withColumn("scores", F.array(*entries)).drop(
            "_words", "_positive", "_negative"
        )

    return score


def model_scorer(
    load_model: Callable[[], TextModel], batch_size: int = MODEL_BATCH_SIZE
) -> Scorer:
    """Build a scorer from a Python model. Each task loads it once and scores ``batch_size`` texts at a time."""

    @F.pandas_udf(CLASS_SCORES_TYPE)
    def predict_class_scores(chunks: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for texts in chunks:
            # Batch texts of similar length together to minimize padding for neural models.
            sorted_texts = texts.fillna("").sort_values(
                key=lambda column: column.str.len()
            )
            scores = [
                list(entries)
                for batch in batched(sorted_texts, batch_size)
                for entries in model(list(batch))
            ]
            yield pd.Series(scores, index=sorted_texts.index, dtype=object).sort_index()

    # Mark the UDF nondeterministic so Spark does not inline it into downstream filters and run the model twice.
    return lambda posts: posts.withColumn(
        "scores", predict_class_scores.asNondeterministic()("text")
    )


def _count_by_set_lookup(
    tokenised: DataFrame, lexicon_rows: Sequence[Row]
) -> DataFrame:
    """Count lexicon matches with a literal set lookup, avoiding a shuffle."""

    def count_matches(label: str) -> Column:
        vocabulary = [entry.word for entry in lexicon_rows if entry.tone == label]
        return F.size(F.filter("_words", lambda word: word.isin(vocabulary)))

    return tokenised.withColumns(
        {"_positive": count_matches("positive"), "_negative": count_matches("negative")}
    )


def _count_by_join(tokenised: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count lexicon matches once per distinct token sequence, then attach the counts to all matching posts."""

    def add_match_counts(token_sequences: DataFrame) -> DataFrame:
        with_join_key = token_sequences.withColumn(
            "_wording", F.sha2(F.array_join("_words", " "), 256)
        )
        counts = (
            with_join_key.select("_wording", F.explode("_words").alias("word"))
            .join(lexicon, "word")
            .groupBy("_wording")
            .agg(
                *[
                    F.count_if(F.col("tone") == label).alias(f"_{label}")
                    for label in ("positive", "negative")
                ]
            )
        )
        return with_join_key.join(counts, "_wording", "left").drop(
            "_wording", "group_rows"
        )

    return with_group_context(
        tokenised, ["_words"], F.struct(*tokenised.columns), add_match_counts
    )
