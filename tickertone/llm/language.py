"""Language identification with a string kernel.

Texts are compared by their sets of byte n-grams of lengths one to four, using the cosine-normalised
blended-spectrum presence kernel. One-versus-rest kernel ridge regression is solved in the span of a few
landmark texts (the Nystroem method), so training only needs to sum small matrices.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertone.llm.staging import text_or_empty, hashed_uniform
from tickertone.runtime import materialize

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
# Map ASCII digits, punctuation and control characters to spaces, as they carry little language signal.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_MATMUL_BATCH_SIZE = 64
_TRAINING_TASKS = 6
# Softmax scale that maps outputs near the targets of 1 and -1 to a confidence near 1.
_CONFIDENCE_SCALE = 3.0


@dataclass(frozen=True)
class LanguageModel:
    """Landmark n-grams, each weighted by the summed regression coefficients of the landmarks that contain it."""

    languages: tuple[str, ...]
    ngrams: np.ndarray
    weights: np.ndarray

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and its confidence ``score``. ``text`` must not be null."""
        labels = np.array([*self.languages, UNDETERMINED])
        broadcast_model = spark.sparkContext.broadcast((self.ngrams, self.weights))

        @F.arrow_udf("lang_pred string, score double")
        def classify(texts: pa.Array) -> pa.Array:
            label_ids = np.full(len(texts), -1)
            scores = np.zeros(len(texts))
            valid_rows = np.flatnonzero(
                pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                    zero_copy_only=False
                )
            )
            if len(valid_rows) and len(labels) > 1:
                ngram_sets = (hash_ngrams(texts[row].as_py()) for row in valid_rows)
                outputs = _project_presence_vectors(ngram_sets, *broadcast_model.value)
                label_ids[valid_rows] = outputs.argmax(axis=1)
                scores[valid_rows] = 1 / np.exp(
                    _CONFIDENCE_SCALE * (outputs - outputs.max(axis=1, keepdims=True))
                ).sum(axis=1)
            return pa.StructArray.from_arrays(
                [pa.array(labels[label_ids]), pa.array(scores)], ["lang_pred", "score"]
            )

        return classify(text)


def fit_language_model(
    docs: DataFrame,
    *,
    rows_per_language: int = 2000,
    landmarks: int = 256,
    ridge: float = 1e-4,
    seed: int = 42,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, sampling about ``rows_per_language`` rows per language.

    Rows with a null language or no letters are ignored. ``landmarks`` is split evenly across languages, so it must
    be at least the number of languages. A model fitted without usable text labels every text as undetermined.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "doc_id", "lang", text_or_empty().alias("text")
    )
    row_counts = materialize(labelled.groupBy("lang").agg(F.count("*").alias("rows")))
    language_count = row_counts.count()
    if language_count > landmarks:
        raise ValueError(
            f"{language_count} languages need more than {landmarks} landmarks"
        )
    sample = materialize(
        labelled.withColumn("draw", hashed_uniform(seed, "doc_id", "text"))
        .join(F.broadcast(row_counts), "lang")
        .filter(
            (F.col("draw") * F.col("rows") < rows_per_language)
            & F.col("text").rlike(_LETTER_PATTERN)
        )
        .select("lang", "text", "draw")
        .repartition(_TRAINING_TASKS)
    )
    landmark_rows = _select_landmarks(sample, landmarks // max(language_count, 1))
    if not landmark_rows:
        return LanguageModel((), np.empty(0, np.int64), np.empty((0, 0), np.float32))
    languages = tuple(sorted({language for language, _ in landmark_rows}))
    ngram_sets = [np.array(ngrams) for _, ngrams in landmark_rows]
    ngrams, basis = _build_landmark_basis(ngram_sets)
    gram, moments, num_rows = _compute_normal_equations(sample, ngram_sets, languages)
    penalty = ridge * num_rows * (basis.T @ basis)
    coefficients = np.linalg.lstsq(gram + penalty, moments, rcond=1e-10)[0]
    return LanguageModel(languages, ngrams, basis @ coefficients.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a confidence ``score`` in [0, 1] for each row, including duplicates.

    Text that is null or has no letters is labelled ``und`` with score 0. Ties are broken by language name.
    """
    prediction = model.predict(docs.sparkSession, text_or_empty())
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def filter_by_language(
    docs: DataFrame, model: LanguageModel, languages: Sequence[str] | None = None
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages``, which defaults to all of the model's languages."""
    allowed = [
        language
        for language in (model.languages if languages is None else languages)
        if language != UNDETERMINED
    ]
    return docs.filter(
        model.predict(docs.sparkSession, text_or_empty())["lang_pred"].isin(allowed)
    )


def hash_ngrams(text: str) -> np.ndarray:
    """Return the sorted, distinct hash buckets of all n-grams in the lower-cased text."""
    data = np.frombuffer(
        f" {text.lower()} ".encode().translate(_LETTERS_ONLY), np.uint8
    ).astype(np.uint32)
    present = np.zeros(1 << _BUCKET_BITS, bool)
    ngrams = data
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        present[
            (ngrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)).astype(np.intp)
        ] = True
        ngrams = ngrams[:-1] << 8 | data[length:]
    return np.flatnonzero(present)


def _project_presence_vectors(
    ngram_sets: Iterable[np.ndarray], ngrams: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply each text's L2-normalised presence vector by ``matrix``, which has one row per entry of ``ngrams``."""
    bucket_to_column = np.full(1 << _BUCKET_BITS, len(ngrams))
    bucket_to_column[ngrams] = np.arange(len(ngrams))
    presence = np.empty((_MATMUL_BATCH_SIZE, len(ngrams) + 1), np.float32)
    products = []
    for batch in batched(ngram_sets, _MATMUL_BATCH_SIZE):
        for row, buckets in zip(presence, batch):
            row.fill(0)
            row[bucket_to_column[buckets]] = len(buckets) ** -0.5
        products.append(presence[: len(batch), :-1] @ matrix)
    return np.vstack(products, dtype=np.float64)


def _build_landmark_basis(
    ngram_sets: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the landmarks' n-gram vocabulary and a matrix with their L2-normalised presence vectors as columns."""
    ngrams = np.unique(np.concatenate(ngram_sets))
    basis = np.zeros((len(ngrams), len(ngram_sets)), np.float32)
    for landmark, buckets in enumerate(ngram_sets):
        basis[np.searchsorted(ngrams, buckets), landmark] = len(buckets) ** -0.5
    return ngrams, basis


def _select_landmarks(
    sample: DataFrame, per_language: int
) -> list[tuple[str, list[int]]]:
    @F.arrow_udf("array<int>")
    def extract_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hash_ngrams(text.as_py()) for text in texts], pa.list_(pa.int32())
        )

    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    landmarks = sample.withColumn("place", rank).filter(F.col("place") <= per_language)
    return sorted(landmarks.select("lang", extract_ngrams("text")).collect())


def _compute_normal_equations(
    sample: DataFrame, ngram_sets: list[np.ndarray], languages: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the sample's K'K, K'Y and row count. K is the kernel against the landmarks; Y holds targets of 1 or -1."""
    broadcast_landmarks = sample.sparkSession.sparkContext.broadcast(ngram_sets)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams, basis = _build_landmark_basis(broadcast_landmarks.value)
        sums = np.zeros((basis.shape[1], basis.shape[1] + len(languages)))
        num_rows = 0
        for batch in batches:
            kernel = _project_presence_vectors(
                (hash_ngrams(text.as_py()) for text in batch["text"]), ngrams, basis
            )
            targets = np.where(
                np.array(batch["lang"].to_pylist())[:, None] == np.array(languages),
                1.0,
                -1.0,
            )
            sums += kernel.T @ np.hstack([kernel, targets])
            num_rows += batch.num_rows
        yield pa.record_batch({"sums": [sums.tobytes()], "rows": [num_rows]})

    partials = sample.mapInArrow(sum_products, "sums binary, rows long").collect()
    sums = sum(np.frombuffer(partial.sums) for partial in partials).reshape(
        len(ngram_sets), -1
    )
    return (
        sums[:, : len(ngram_sets)],
        sums[:, len(ngram_sets) :],
        sum(partial.rows for partial in partials),
    )
