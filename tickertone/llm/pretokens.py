"""Cached tokenization: a small set of pre-tokens makes up most of a corpus, so each is encoded only once.

Texts are split where a word-level tokenizer always starts a new pre-token: at whitespace, and between a letter
and a punctuation mark. Each piece is looked up in a broadcast table of frequent pieces, then in a worker-local
cache, and is passed to the tokenizer only if both lookups miss.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched, chain, product

import numpy as np
import pyarrow as pa
import tokenizers
import xxhash

from tickertone.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    split_words,
    flatten_bytes,
    concat_ranges,
)

_OTHER, _SPACE, _MARK, _SMALL, _CAPITAL = range(5)
# UTF-8 sequences with a leading byte below this value are never combining marks.
_FIRST_COMBINING_BYTE = 0xCC
_IDS_PER_ENTRY = 6
_PIECES_PER_CALL = 512
_LETTERS = string.ascii_lowercase.encode()


def _classify_byte(byte: bytes) -> int:
    if byte.isalpha():
        return _SMALL if byte.islower() else _CAPITAL
    if byte.isspace():
        return _SPACE
    return _MARK if byte in b".,;:!?" else _OTHER


_BYTE_CLASSES = bytes(_classify_byte(bytes([byte])) for byte in range(256))


@dataclass
class PretokenTable:
    """An open-addressing hash table mapping a piece's 128-bit digest to its token count and token ids.

    Only ``slots`` is sparse: it holds entry indices, or -1 if empty. ``bounds`` holds the entries' offsets in ``ids``.
    """

    slots: np.ndarray
    digests: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray
    entries: int = 0

    @classmethod
    def with_capacity(
        cls, capacity: int, id_dtype: np.dtype = np.int32
    ) -> "PretokenTable":
        """Create an empty table with a maximum load factor of 0.5."""
        slots = np.full(2 * max(capacity, 1), -1, np.int32)
        ids = np.zeros(_IDS_PER_ENTRY * capacity, id_dtype)
        return cls(
            slots,
            np.zeros((capacity, 2), np.uint64),
            np.zeros(capacity + 1, np.int32),
            ids,
        )

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Return the entry index of each digest, or -1 if it is not found."""
        return self.slots[self._slots_of(digests)]

    def add(self, digests: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Insert new, distinct pieces in order, up to capacity. Clear the table first if they would overflow it."""
        if self.entries + len(digests) > len(self.digests) or self.bounds[
            self.entries
        ] + len(ids) > len(self.ids):
            self.slots.fill(-1)
            self.entries = 0
        first_entry = self.entries
        start_offset = int(self.bounds[self.entries])
        end_offsets = start_offset + np.cumsum(lengths)
        num_inserted = min(
            len(self.digests), int(np.searchsorted(end_offsets, len(self.ids), "right"))
        )
        self.entries += num_inserted
        self.digests[first_entry : self.entries] = digests[:num_inserted]
        self.bounds[first_entry + 1 : self.entries + 1] = end_offsets[:num_inserted]
        self.ids[start_offset : self.bounds[self.entries]] = ids[
            : self.bounds[self.entries] - start_offset
        ]
        pending = np.arange(first_entry, self.entries)
        while pending.size:
            slots = self._slots_of(self.digests[pending])
            self.slots[slots] = pending
            pending = pending[self.slots[slots] != pending]

    def _slots_of(self, digests: np.ndarray) -> np.ndarray:
        """Find each digest's slot by linear probing, or the first empty slot if the digest is absent."""
        slots = (digests[:, 0] % len(self.slots)).astype(np.intp)
        pending = np.arange(len(digests))
        while pending.size:
            entries = self.slots[slots[pending]]
            pending = pending[entries >= 0]
            entries = entries[entries >= 0]
            mismatch = self.digests.take(entries, axis=0) != digests.take(
                pending, axis=0
            )
            pending = pending[mismatch[:, 0] | mismatch[:, 1]]
            slots[pending] = (slots[pending] + 1) % len(self.slots)
        return slots


class LookupEncoder:
    """Reproduces a word-level tokenizer's output using the frequent-piece table and a local cache."""

    def __init__(
        self,
        tokenizer: tokenizers.Tokenizer,
        frequent: PretokenTable,
        cache_entries: int,
    ):
        self._tokenizer = tokenizer
        self._frequent = frequent
        self._cache = PretokenTable.with_capacity(cache_entries, frequent.ids.dtype)
        self._plain_words_pass = _preserves_plain_words(tokenizer)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        pieces = pretokenize(texts)
        lengths = self._look_up(pieces.distinct)[2]
        return _sum_segments(lengths[pieces.codes], pieces.counts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        pieces = pretokenize(texts)
        ids, starts, lengths = self._look_up(pieces.distinct)
        lengths = lengths[pieces.codes]
        return ids[concat_ranges(starts[pieces.codes], lengths)], _sum_segments(
            lengths, pieces.counts
        )

    def _look_up(
        self, distinct_pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pieces' token ids, concatenated in arbitrary order, and each piece's start offset and length."""
        pieces = distinct_pieces.to_numpy(zero_copy_only=False)
        digests = _hash_pieces(pieces)
        starts, lengths = np.empty((2, len(pieces)), np.int64)
        misses, order, ids = np.arange(len(pieces)), [], []
        for table in (self._frequent, self._cache):
            entries = table.find(digests[misses])
            hits, entries, misses = (
                misses[entries >= 0],
                entries[entries >= 0],
                misses[entries < 0],
            )
            lengths[hits] = table.bounds[entries + 1] - table.bounds[entries]
            order.append(hits)
            ids.append(table.ids[concat_ranges(table.bounds[entries], lengths[hits])])
        is_plain = np.array(
            [
                self._plain_words_pass and not piece.strip(_LETTERS)
                for piece in pieces[misses]
            ],
            bool,
        )
        plain_misses = misses[is_plain]
        other_misses = misses[~is_plain]
        plain_ids, lengths[plain_misses] = _encode_plain_words(
            self._tokenizer, pieces[plain_misses]
        )
        other_ids, lengths[other_misses] = _encode_pieces(
            self._tokenizer, pieces[other_misses]
        )
        misses, new_ids = np.concatenate([plain_misses, other_misses]), np.concatenate(
            [plain_ids, other_ids]
        )
        self._cache.add(digests[misses], new_ids, lengths[misses])
        order = np.concatenate([*order, misses])
        starts[order] = lengths_to_offsets(lengths[order])[:-1]
        return np.concatenate([*ids, new_ids]), starts, lengths


class DirectEncoder:
    """Encodes each text as a whole, for tokenizers whose output depends on the surrounding whitespace."""

    def __init__(self, encode_text: Callable[[str], list[int]]):
        self._encode_text = encode_text

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return self.encode(texts)[1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        encoded = [self._encode_text(text) for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(encoded), np.int32), np.fromiter(
            map(len, encoded), np.int64
        )


def build_pretoken_table(
    tokenizer: tokenizers.Tokenizer, texts: pa.Array, max_entries: int
) -> PretokenTable:
    """Build a lookup table of up to ``max_entries`` of the most frequent repeated pieces in ``texts``."""
    pieces = pretokenize(texts)
    counts = np.bincount(pieces.codes)
    top_codes = np.argsort(-counts, kind="stable")[
        : min(max_entries, np.count_nonzero(counts > 1))
    ]
    frequent_pieces = pieces.distinct.take(top_codes).to_pylist()
    table = PretokenTable.with_capacity(
        len(frequent_pieces), np.min_scalar_type(max(tokenizer.get_vocab().values()))
    )
    table.add(
        _hash_pieces(frequent_pieces), *_encode_pieces(tokenizer, frequent_pieces)
    )
    return table


def pretokenize(texts: pa.Array) -> EncodedWords:
    """Split texts into pieces that can be encoded independently.

    A piece's leading uppercase letter is lowercased to match the tokenizer, unless a combining mark may follow it.
    """
    data, byte_offsets = flatten_bytes(texts)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    space_before_upper = np.flatnonzero(
        (classes[:-2] == _SPACE)
        & (classes[1:-1] == _CAPITAL)
        & (data[2:] < _FIRST_COMBINING_BYTE)
    )
    data = data.copy()
    data[space_before_upper + 1] += ord("a") - ord("A")
    return split_words(
        data,
        byte_offsets,
        classes != _SPACE,
        np.flatnonzero((classes[:-1] >= _SMALL) & (classes[1:] == _MARK)) + 1,
    )


def _encode_pieces(
    tokenizer: tokenizers.Tokenizer, pieces: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all pieces and the token count of each piece."""
    ids, lengths = [], [np.empty(0, np.int64)]
    for batch in batched(map(bytes.decode, pieces), _PIECES_PER_CALL):
        encoded = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoded.ids
        lengths.append(
            np.bincount(np.array(encoded.word_ids, np.intp), minlength=len(batch))
        )
    return np.array(ids, np.int32), np.concatenate(lengths)


def _preserves_plain_words(tokenizer: tokenizers.Tokenizer) -> bool:
    """Check whether words made of the letters a-z reach the tokenizer's model unsplit and unchanged."""
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    if any(
        normalize(token.content).isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return False
    word = "".join(chain.from_iterable(product(string.ascii_lowercase, repeat=2)))
    parts = (
        [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(word)]
        if tokenizer.pre_tokenizer
        else [word]
    )
    return normalize(word) == word and parts == [word]


def _encode_plain_words(
    tokenizer: tokenizers.Tokenizer, words: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode like :func:`_encode_pieces`, but skip the normalization and pre-tokenization that dominate its runtime."""
    ids, lengths = [], []
    for tokens in map(tokenizer.model.tokenize, map(bytes.decode, words)):
        ids += [token.id for token in tokens]
        lengths.append(len(tokens))
    return np.array(ids, np.int32), np.array(lengths, np.int64)


def _hash_pieces(pieces: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, pieces)), np.uint64
    ).reshape(-1, 2)


def _sum_segments(values: np.ndarray, segment_lengths: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(segment_lengths)])
