import random
import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    generate_text,
    rows_of,
    read_sample_rows,
    table,
    with_edge_case_rows,
)
from tickertone.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
    hash_ngrams,
)
from tickertone.llm.queries import document_languages

SYLLABLES = {"aa": "ta ne ri so lu", "bb": "sch ü ung ta ke", "cc": "да не ри со лу"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_training_rows(per_language):
    rng = random.Random(5)
    return [
        (n, generate_text(rng, 12, SYLLABLES[lang]), lang)
        for n, lang in enumerate(sorted(SYLLABLES) * per_language)
    ]


def test_predicts_language_of_held_out_documents(spark, larger_data_dir):
    labels = dict(read_sample_rows(larger_data_dir, "documents", "doc_id", "lang"))
    rows = document_languages(spark, larger_data_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows, ridge = make_training_rows(8), 0.01
    model = fit_language_model(table(spark, rows, LABELLED_SCHEMA), ridge=ridge)

    def kernel(text):
        ngrams = set(hash_ngrams(text))
        return [
            len(ngrams & other) / np.sqrt(len(ngrams) * len(other))
            for other in (set(hash_ngrams(r[1])) for r in rows)
        ]

    targets = [
        [1 if lang == name else -1 for name in model.languages] for _, _, lang in rows
    ]
    dual_coefs = np.linalg.solve(
        [kernel(row[1]) for row in rows] + ridge * len(rows) * np.eye(len(rows)),
        targets,
    )
    query_ngrams = hash_ngrams("tane schü да")
    outputs = model.weights[np.isin(model.ngrams, query_ngrams)].sum(axis=0) / np.sqrt(
        len(query_ngrams)
    )
    np.testing.assert_allclose(outputs, kernel("tane schü да") @ dual_coefs, atol=1e-3)


def test_handles_edge_cases_and_does_not_truncate_text(spark):
    training_rows = [
        *make_training_rows(20),
        (None, None, "aa"),
        (900, "123", "zz"),
        (901, "tane", None),
    ]
    model = fit_language_model(
        table(spark, training_rows, LABELLED_SCHEMA), landmarks=16
    )
    digit_prefixed_text = "12 " * 50_000 + generate_text(
        random.Random(6), 40, SYLLABLES["cc"]
    )
    rows = with_edge_case_rows([digit_prefixed_text])
    docs = documents(spark, rows)
    predictions = identify_languages(docs, model).collect()
    by_text = {
        text: row
        for doc_id, text in rows
        for row in predictions
        if row.doc_id == doc_id
    }
    assert model.languages == ("aa", "bb", "cc") and len(predictions) == len(rows)
    assert by_text[digit_prefixed_text].lang_pred == "cc"
    undetermined = {
        text
        for text, row in by_text.items()
        if (row.lang_pred, row.score) == ("und", 0)
    }
    assert undetermined == {None, "", " \t\r\n\x0b\x0c", "12 345 !?"}
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == len(rows) - 4


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert rows_of(identify_languages(documents(spark, [(1, "some text")]), model)) == [
        (1, "und", 0.0)
    ]
    assert identify_languages(documents(spark, []), model).count() == 0
    with pytest.raises(ValueError, match="landmarks"):
        fit_language_model(
            table(spark, make_training_rows(1), LABELLED_SCHEMA), landmarks=2
        )
