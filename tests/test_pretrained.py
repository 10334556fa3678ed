"""Test scoring with the sample classifier, and token windowing and pooling with a stub model."""

import json
from types import SimpleNamespace

import numpy as np
import pytest

from tests.builders import sample
from tests.compare import run_sql
from tickertone.queries import sql_for
from tickertone.queries.text import score_posts_pretrained
from tickertone.text.pretrained import OnnxClassifier

tokenizers = pytest.importorskip("tokenizers")
onnxruntime = pytest.importorskip("onnxruntime")

VOCABULARY = {"[PAD]": 0, "[UNK]": 1, "[CLS]": 2, "gain": 3}
CONTEXT_TOKENS = 4


class StubSentimentModel:
    """Classify a token window as positive if it contains "gain", and neutral otherwise."""

    def get_inputs(self):
        return [
            SimpleNamespace(name=name)
            for name in ("input_ids", "attention_mask", "token_type_ids")
        ]

    def run(self, _output_names, input_feed):
        input_ids = input_feed["input_ids"]
        assert input_ids.shape[1] <= CONTEXT_TOKENS and len(input_ids) <= 2
        assert (input_ids[:, 0] == VOCABULARY["[CLS]"]).all() and (
            input_feed["attention_mask"] == (input_ids != 0)
        ).all()
        is_positive = (input_ids == VOCABULARY["gain"]).any(axis=1)
        return [np.column_stack([~is_positive, is_positive]) * 100.0]


def test_long_text_window_scores_are_weighted_by_length(monkeypatch):
    monkeypatch.setattr(
        onnxruntime, "InferenceSession", lambda *_, **__: StubSentimentModel()
    )
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(VOCABULARY, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 2)]
    )
    config = {
        "id2label": {0: "Neutral", 1: "Positive"},
        "max_position_embeddings": CONTEXT_TOKENS,
    }
    files = {
        "model.onnx": b"",
        "tokenizer.json": tokenizer.to_str().encode(),
        "config.json": json.dumps(config),
    }

    scores = OnnxClassifier(files, batch_size=2)(["gain", "", "a b c d e f gain"])
    assert [entry["label"] for entry in scores[0]] == ["neutral", "positive"]
    assert [entries[1]["score"] for entries in scores] == pytest.approx([1, 0, 2 / 10])


def test_batched_scores_match_per_post_inference(spark, data_dir):
    files = dict(
        zip(
            *sample(data_dir, "text_model")
            .select(["file_name", "content"])
            .to_pydict()
            .values()
        )
    )
    tokenizer = tokenizers.Tokenizer.from_buffer(files["tokenizer.json"])
    session = onnxruntime.InferenceSession(files["model.onnx"])
    label2id = json.loads(files["config.json"])["label2id"]

    def compute_sentiment(text):
        input_ids = np.array([tokenizer.encode(text).ids])
        exp_logits = np.exp(
            session.run(
                None,
                {"input_ids": input_ids, "attention_mask": np.ones_like(input_ids)},
            )[0][0]
        )
        return (
            exp_logits[label2id["positive"]] - exp_logits[label2id["negative"]]
        ) / exp_logits.sum()

    expected = {
        row["hit_id"]: compute_sentiment(row["text"])
        for row in run_sql(data_dir, sql_for("read_posts")).to_pylist()
    }
    scores_df = score_posts_pretrained(spark, data_dir).select("hit_id", "sentiment")
    assert dict(scores_df.collect()) == pytest.approx(expected, abs=1e-4)
