"""Queries for linking posts to tickers and scoring their sentiment."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.schemas import POST_KEY
from tickertone.sources.landing import clean_posts
from tickertone.sources.tables import read_table
from tickertone.text import learned, linking, pretrained, scoring


def link_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each post to the watchlist tickers it mentions, flagging links that a search also found."""
    return linking.link_tickers(
        read_table(spark, data_dir, "search_hits"),
        read_table(spark, data_dir, "watchlist"),
    )


def score_posts_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each search hit using the lexicon."""
    scorer = scoring.build_lexicon_scorer(read_table(spark, data_dir, "tone_words"))
    return scoring.score_hits(read_table(spark, data_dir, "search_hits"), scorer)


def score_posts_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model on posts that already have scores and use it to score all posts."""
    return learned.train_and_score(read_table(spark, data_dir, "search_hits"))


def score_posts_pretrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class scores and sentiment for each cleaned post using the pretrained classifier in ``data_dir``."""
    posts = clean_posts(read_table(spark, data_dir, "search_hits")).select(
        "hit_id", *POST_KEY
    )
    scorer = pretrained.build_scorer_from_files(
        read_table(spark, data_dir, "text_model")
    )
    return scoring.with_sentiment(posts, scorer).drop("text", "scores")
