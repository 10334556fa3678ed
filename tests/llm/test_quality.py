import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    generate_text,
    rows_of,
    read_sample_rows,
    with_edge_case_rows,
)
from tickertone.llm.quality import minimise_risk, score_quality
from tickertone.llm.queries import quality_scores


def test_predicts_held_out_labels(spark, larger_data_dir):
    scores = {
        row.doc_id: row for row in quality_scores(spark, larger_data_dir).collect()
    }
    assert len(scores) == len(read_sample_rows(larger_data_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scores.values()
    )
    labels = read_sample_rows(larger_data_dir, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                scores[doc_id].predicted == quality
                for doc_id, quality in labels
                if scores[doc_id].held_out
            ]
        )
        >= 0.95
    )
    assert (
        np.mean(
            [
                scores[doc_id].predicted == 0
                for doc_id, quality in labels
                if quality == 0
            ]
        )
        >= 0.9
    )


def test_estimates_prior_and_detects_low_quality_from_positive_labels_only(spark):
    rng = random.Random(2)
    clean = [generate_text(rng, rng.randint(60, 200)) for _ in range(700)]
    # Synthetic texts, deliberately corrupted for this test.
    corrupted = [
        rng.choice([text.upper(), text.replace(" ", "$$$ "), "buy now " * 50])
        for text in clean[:300]
    ]
    docs = documents(spark, list(enumerate(clean + corrupted)))
    scores, model = score_quality(docs, docs.filter("doc_id < 250"), sample_rows=800)
    accepted = np.array([score >= 0.5 for _, score in sorted(scores.collect())])
    assert model.prior == pytest.approx(0.7, abs=0.03)
    assert accepted[250:700].mean() >= 0.97 and accepted[700:].mean() <= 0.03


def test_negative_class_risk_is_approximately_non_negative():
    rng = np.random.default_rng(3)
    positive = rng.normal(size=(20, 200))
    unlabelled = rng.normal(size=(40, 200))
    weights = minimise_risk(positive, unlabelled, 0.6)
    mean_positive_score, mean_unlabelled_score = (
        np.mean(1 / (1 + np.exp(-x @ weights))) for x in (positive, unlabelled)
    )
    assert mean_unlabelled_score - 0.6 * mean_positive_score > -0.02


def test_scores_edge_cases_and_ignores_excluded_rows_in_training(spark):
    rng = random.Random(4)
    rows = with_edge_case_rows([generate_text(rng, 50) for _ in range(40)])
    docs = documents(spark, rows)
    train_filter = F.col("doc_id") % 2 == 0
    scores, model = score_quality(docs, docs, learn_from=train_filter)
    scores = scores.collect()
    by_text = {text: dict(scores)[doc_id] for doc_id, text in rows}
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert by_text[None] == by_text[""]
    np.testing.assert_allclose(
        model.weights, score_quality(docs.filter(train_filter), docs)[1].weights
    )


def test_empty_trusted_set_and_empty_input(spark):
    empty_df = documents(spark, [])
    assert rows_of(
        score_quality(documents(spark, [(1, "some text")]), empty_df)[0]
    ) == [(1, 0.5)]
    assert score_quality(empty_df, empty_df)[0].count() == 0
