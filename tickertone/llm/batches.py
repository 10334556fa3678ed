"""Helpers for processing Arrow batches within a task in bounded-size chunks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: the distinct words, each occurrence's dictionary index and the word count per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of texts totalling at most ``max_bytes``. An oversized text gets its own slice."""
    return slice_by_size(np.diff(flatten_bytes(texts)[1]), max_bytes)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(len(indices))
    return indices


def split_words(
    data: np.ndarray,
    offsets: np.ndarray,
    in_word: np.ndarray,
    splits: np.ndarray | None = None,
) -> EncodedWords:
    """Dictionary-encode runs of bytes marked ``in_word`` as words. Each index in ``splits`` also starts a new word."""
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(data)]
    is_start[text_starts] = in_word[text_starts]
    if splits is not None:
        is_start[splits] = True
    word_bytes = data[in_word]
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    ).dictionary_encode()
    return EncodedWords(
        words.dictionary,
        words.indices.to_numpy(),
        np.diff(np.searchsorted(np.flatnonzero(is_start), offsets)),
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[np.ndarray]:
    """Regroup integer batches so that no key is split across chunks.

    The input must be sorted by its first column, the key. Each chunk has shape ``(num_columns, num_rows)``.
    """
    buffered, new_rows = [], 0
    for batch in batches:
        buffered.append(np.stack([column.to_numpy() for column in batch.columns]))
        new_rows += batch.num_rows
        if new_rows >= min_rows:
            rows = np.hstack(buffered)
            last_group_start = np.searchsorted(rows[0], rows[0, -1])
            yield rows[:, :last_group_start]
            buffered = [rows[:, last_group_start:]]
            new_rows = 0
    if buffered:
        yield np.hstack(buffered)
