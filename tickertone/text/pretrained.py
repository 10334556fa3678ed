"""Scoring with a pretrained text classifier exported to ONNX.

The model directory contains the three standard export files: ``model.onnx``, ``tokenizer.json`` and
``config.json`` with ``id2label``. Requires ``onnxruntime`` and ``tokenizers`` on the executors.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.text.scoring import MODEL_BATCH_SIZE, Scorer, model_scorer

MODEL_FILES = ("model.onnx", "tokenizer.json", "config.json")
# The files are broadcast to the executors, so their size is checked first.
MAX_MODEL_BYTES = 900 * 2**20

# Prefer the GPU when one is available.
_EXECUTION_PROVIDERS = ("CUDAExecutionProvider", "CPUExecutionProvider")


def load_pretrained_scorer(
    spark: SparkSession, model_dir: str, batch_size: int = MODEL_BATCH_SIZE
) -> Scorer:
    """Load a scorer from the ONNX export in ``model_dir``, which can be on any file system Spark can read."""
    files = spark.read.format("binaryFile").load(
        [f"{model_dir}/{name}" for name in MODEL_FILES]
    )
    return build_scorer_from_files(
        files.select(F.substring_index("path", "/", -1).alias("file_name"), "content"),
        batch_size,
    )


def build_scorer_from_files(
    files: DataFrame, batch_size: int = MODEL_BATCH_SIZE
) -> Scorer:
    """Build a scorer from a DataFrame of ONNX export files with ``file_name`` and ``content`` columns."""
    files = files.filter(F.col("file_name").isin(*MODEL_FILES)).select(
        "file_name", "content"
    )
    total_bytes = files.agg(F.sum(F.length("content"))).first()[0] or 0
    if total_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"The model has {total_bytes} bytes; install it on the executors and use model_scorer instead"
        )
    contents = {name: bytes(content) for name, content in files.collect()}
    if missing := [name for name in MODEL_FILES if name not in contents]:
        raise FileNotFoundError(f"The model lacks {', '.join(missing)}")
    broadcast_files = files.sparkSession.sparkContext.broadcast(contents)
    return model_scorer(
        lambda: OnnxClassifier(broadcast_files.value, batch_size), batch_size
    )


class OnnxClassifier:
    """Predicts class probabilities for texts of any length.

    A text that exceeds the model's maximum sequence length, if any, is split into consecutive windows.
    Each window is scored, and the probabilities are averaged, weighted by token count.
    """

    def __init__(self, files: Mapping[str, bytes], batch_size: int = MODEL_BATCH_SIZE):
        import onnxruntime
        from tokenizers import Tokenizer

        config = json.loads(files["config.json"])
        self._labels = [
            config["id2label"][str(label_id)].lower()
            for label_id in range(len(config["id2label"]))
        ]
        self._pad_id = config.get("pad_token_id") or 0
        self._batch_size = batch_size
        self._tokenizer = Tokenizer.from_buffer(files["tokenizer.json"])
        self._tokenizer.no_padding()
        if self._tokenizer.truncation is None and "max_position_embeddings" in config:
            self._tokenizer.enable_truncation(config["max_position_embeddings"])
        # Use a single thread, since Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        providers = [
            provider
            for provider in _EXECUTION_PROVIDERS
            if provider in onnxruntime.get_available_providers()
        ]
        self._session = onnxruntime.InferenceSession(
            files["model.onnx"], options, providers=providers
        )

    def __call__(self, texts: Sequence[str]) -> list[list[dict]]:
        """Return a list of labels and scores for each text."""
        encoded = map(self._tokenizer.encode, texts)
        windows = [
            (text_index, window)
            for text_index, encoding in enumerate(encoded)
            for window in (encoding, *encoding.overflowing)
        ]
        weighted_sums = np.zeros((len(texts), len(self._labels)))
        for batch in batched(windows, self._batch_size):
            text_indices, encodings = zip(*batch)
            token_counts = np.array([[max(len(window), 1)] for window in encodings])
            np.add.at(
                weighted_sums,
                list(text_indices),
                self._probabilities(encodings) * token_counts,
            )
        probabilities = (
            weighted_sums / weighted_sums.sum(axis=1, keepdims=True)
        ).tolist()
        return [
            [
                {"label": label, "score": score}
                for label, score in zip(self._labels, row)
            ]
            for row in probabilities
        ]

    def _probabilities(self, encodings: Sequence) -> np.ndarray:
        max_length = max(1, *map(len, encodings))
        for window in encodings:
            window.pad(max_length, pad_id=self._pad_id)
        encoding_attrs = {
            "input_ids": "ids",
            "attention_mask": "attention_mask",
            "token_type_ids": "type_ids",
        }
        input_feed = {
            model_input.name: np.array(
                [
                    getattr(window, encoding_attrs[model_input.name])
                    for window in encodings
                ],
                dtype=np.int64,
            )
            for model_input in self._session.get_inputs()
        }
        logits = self._session.run(None, input_feed)[0].astype(np.float64)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
