"""Exact token counts for a corpus, computed map-side without shuffling any text."""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.batches import slice_texts
from tickertone.llm.pretokens import (
    DirectEncoder,
    LookupEncoder,
    PretokenTable,
    build_pretoken_table,
)
from tickertone.llm.staging import text_or_empty

TEXT_BYTES_PER_STEP = 2 << 20

# Approximate sample size and maximum text length used to build the broadcast pre-token table. The table only
# warms the caches, so its contents never affect results.
_SAMPLE_TEXTS = 2048
_SAMPLE_TEXT_BYTES = 16 << 10

# Detects whether a tokenizer lowercases text and drops whitespace, as lookup encoding requires.
_PROBE_TEXT = " It's One  Test.\tA\n\nthing: Here, 12,5 e.g... THAT'S Ünï!? (X;y) İ J̌\r\n\x0b\x0c End "


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A tokenizer and its table of frequent pre-tokens, broadcast to the executors once."""

    vocabulary_size: int
    shared: Broadcast

    def encoder(self) -> LookupEncoder | DirectEncoder:
        """Return this worker's encoder. It is stored in the broadcast value so its cache is reused across tasks."""
        state = self.shared.value
        if "encoder" not in state:
            state["encoder"] = _make_encoder(state)
        return state["encoder"]


def broadcast_tokenizer(
    docs: DataFrame,
    path: str,
    *,
    table_entries: int = 1 << 16,
    cache_entries: int = 1 << 20,
) -> BroadcastTokenizer:
    """Load a ``tokenizers`` .json or ``sentencepiece`` .model file and broadcast it for use on ``docs``.

    Only the driver needs the file. Truncation and padding are disabled, and no special tokens are added.
    Tokenizers that preserve case or whitespace cannot use pre-token lookup and encode each text directly.
    """
    model_bytes = Path(path).read_bytes()
    broadcast = docs.sparkSession.sparkContext.broadcast
    if path.endswith(".model"):
        vocab_size = sentencepiece.SentencePieceProcessor(
            model_proto=model_bytes
        ).vocab_size()
        return BroadcastTokenizer(vocab_size, broadcast({"sentencepiece": model_bytes}))
    tokenizer = _load_tokenizer(model_bytes)
    state = {"tokenizer": model_bytes}
    if _supports_lookup_encoding(tokenizer):
        pretoken_table = build_pretoken_table(
            tokenizer, _sample_texts(docs), table_entries
        )
        state |= {"frequent": vars(pretoken_table), "cache_entries": cache_entries}
    return BroadcastTokenizer(max(tokenizer.get_vocab().values()) + 1, broadcast(state))


def count_tokens(docs: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, including duplicates and rows with a null id.

    Null and empty texts count as zero bytes and zero tokens.
    """

    @F.arrow_udf("long")
    def count_text_tokens(texts: pa.Array) -> pa.Array:
        encoder = tokenizer.encoder()
        counts = np.zeros(len(texts), np.int64)
        for row_slice in slice_texts(texts, TEXT_BYTES_PER_STEP):
            counts[row_slice] = encoder.count(texts[row_slice])
        return pa.array(counts)

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    n_bytes = F.octet_length("text").cast("long")
    return texts.select(
        "doc_id", n_bytes.alias("n_bytes"), count_text_tokens("text").alias("n_tokens")
    )


def _make_encoder(state: dict) -> LookupEncoder | DirectEncoder:
    if "sentencepiece" in state:
        return DirectEncoder(
            sentencepiece.SentencePieceProcessor(
                model_proto=state["sentencepiece"]
            ).encode
        )
    tokenizer = _load_tokenizer(state["tokenizer"])
    if "frequent" in state:
        return LookupEncoder(
            tokenizer, PretokenTable(**state["frequent"]), state["cache_entries"]
        )
    return _make_direct_encoder(tokenizer)


def _load_tokenizer(model_bytes: bytes) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_buffer(model_bytes)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _make_direct_encoder(tokenizer: tokenizers.Tokenizer) -> DirectEncoder:
    return DirectEncoder(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    )


def _supports_lookup_encoding(tokenizer: tokenizers.Tokenizer) -> bool:
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probes = pa.array(
        [
            _PROBE_TEXT,
            *[f"a {token} {token.capitalize()} b{token}c" for token in added_tokens],
        ]
    )
    lookup_encoder = LookupEncoder(tokenizer, PretokenTable.with_capacity(0), 0)
    return np.array_equal(
        lookup_encoder.encode(probes)[0],
        _make_direct_encoder(tokenizer).encode(probes)[0],
    )


def _sample_texts(docs: DataFrame) -> pa.Array:
    sample = docs.select("text").sample(
        min(1.0, _SAMPLE_TEXTS / max(docs.count(), 1)), seed=42
    )
    short_texts = sample.filter(F.octet_length("text") <= _SAMPLE_TEXT_BYTES)
    return short_texts.select(text_or_empty()).toArrow().column(0).combine_chunks()
