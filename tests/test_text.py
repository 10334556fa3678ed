"""Tests for ticker linking and sentiment scoring. All post texts are synthetic."""

import pytest

from tests.builders import column, hits, scores
from tickertone.queries.text import score_posts_learned
from tickertone.text.learned import train_and_score
from tickertone.text.linking import link_tickers
from tickertone.text.scoring import model_scorer, score_hits, build_lexicon_scorer


def test_cashtags_match_whole_watchlist_tickers_case_insensitively(spark):
    search_hits = hits(
        {"post_id": 1, "text": "$aaa's rally, x$AB $AB $AAAB AB $$A1"},
        {"post_id": 2, "text": "$AB", "created_at": None},
        {"post_id": 2, "text": None, "ticker": "$AB"},
    )
    watchlist = spark.createDataFrame([("$AAA",), ("$AB",), ("$A",)], "ticker string")
    links = link_tickers(spark.createDataFrame(search_hits), watchlist).collect()
    assert sorted(links) == [
        (1, "$A", False),
        (1, "$AAA", True),
        (1, "$AB", False),
        (2, "$AB", True),
    ]


@pytest.mark.parametrize("in_memory_words", [10, 1], ids=["short list", "long list"])
def test_lexicon_scorer_returns_word_fractions(spark, in_memory_words):
    lexicon_df = spark.createDataFrame(
        [("gain", "positive"), ("weak", "negative")], "word string, tone string"
    )
    texts = [
        "GAIN,gain\tweak_gains",
        "🚀 42",
        "wea\N{KELVIN SIGN}",
        "so " * 5000 + "weak",
        None,
        "",
    ]
    hits_df = spark.createDataFrame(
        hits(*[{"text": text} for text in texts], {"hit_id": 1, "text": texts[0]})
    )
    scored = (
        score_hits(hits_df, build_lexicon_scorer(lexicon_df, in_memory_words))
        .sort("hit_id")
        .collect()
    )
    assert [row[1:] for row in scored] == [
        (4, 0.5, 0.25, 0.25, 0.25),
        (0, 0, 0, 1, 0),
        (1, 0, 0, 1, 0),
        pytest.approx((5001, 0, 1 / 5001, 5000 / 5001, -1 / 5001)),
    ]


def test_model_scorer_runs_custom_model_in_batches(spark):
    def load_model():
        return lambda texts: [
            [
                {"label": "negative", "score": len(texts) / 100},
                {"label": "positive", "score": len(text) / 100},
            ]
            for text in texts
        ]

    lengths = [9, 2, 7, 1, 5]
    hits_df = spark.createDataFrame(
        hits(*[{"text": "x" * length} for length in lengths])
    ).coalesce(1)
    scored = (
        score_hits(hits_df, model_scorer(load_model, batch_size=2))
        .sort("hit_id")
        .collect()
    )
    assert [row.positive_score for row in scored] == [
        length / 100 for length in lengths
    ]
    assert max(row.negative_score for row in scored) == 0.02


def test_learned_scorer_beats_mean_baseline_on_test_set(spark, larger_data_dir):
    posts = score_posts_learned(spark, larger_data_dir).toPandas()
    train, test = (posts[posts["split_name"] == name] for name in ("train", "test"))
    mse = ((test["predicted_sentiment"] - test["given_sentiment"]) ** 2).mean()
    assert (
        mse
        < 0.5
        * ((train["given_sentiment"].mean() - test["given_sentiment"]) ** 2).mean()
    )
    assert posts["post_id"].is_unique and train["post_id"].max() < test["post_id"].min()
    assert posts["predicted_sentiment"].between(-1, 1).all()


def test_learned_scorer_uses_latest_text_and_scores_unlabelled_posts(spark):
    up = {"text": "up", "scores": scores(positive=1.0)}
    down = {"text": "down", "scores": scores(negative=1.0)}
    records = [
        (up if post_id % 2 else down) | {"post_id": post_id} for post_id in range(6)
    ]
    records += [
        {"post_id": 9, "text": "down", "scores": None},
        {"post_id": 9, "text": "up", "scores": None},
    ]
    records += [{"post_id": 9, "text": ""}, {"post_id": 10, "text": None}]
    records += [{"post_id": 11, "text": "🚀", "scores": None}]
    posts = (
        train_and_score(spark.createDataFrame(hits(*records))).sort("post_id").collect()
    )
    assert [post.split_name for post in posts] == ["train"] * 4 + ["test"] * 2 + [
        "unscored"
    ] * 2
    assert posts[6].predicted_sentiment == posts[1].predicted_sentiment > 0.5


@pytest.mark.parametrize(("posts", "expected"), [(1, 0.0), (2, 0.5), (5, 0.5)])
def test_learned_scorer_handles_empty_or_constant_training_data(spark, posts, expected):
    hits_df = spark.createDataFrame(
        hits(*[{"post_id": post_id} for post_id in range(posts)])
    )
    assert (
        column(train_and_score(hits_df), "predicted_sentiment", "post_id")
        == [expected] * posts
    )
