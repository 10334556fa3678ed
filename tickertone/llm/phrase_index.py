"""A positional inverted index over a corpus, with phrase and proximity search.

The index is a Parquet table partitioned by document into size-bounded segments, which keeps posting lists short
even for the most frequent terms and avoids a shuffle at build time. Each row holds one term's posting list for
one segment. A search shuffles only the rows of the query terms. Within each segment it intersects their posting
lists, shifted by each term's offset in the phrase, in ascending order of term frequency.
"""

import math
import string
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm.batches import (
    to_binary_array,
    slice_by_size,
    lengths_to_offsets,
    split_words,
    flatten_bytes,
    concat_ranges,
    slice_texts,
)
from tickertone.llm.staging import (
    left_join_skewed,
    broadcast_if_small,
    text_or_empty,
    select_id_and_text,
)
from tickertone.runtime import materialize

# Terms are runs of digits, lowercase ASCII letters and non-ASCII characters, matched after lowercasing A-Z.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TERM_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0
    for byte in bytes(range(256)).lower()
)

# ``gaps`` holds a term's delta-encoded positions as little-endian 32-bit integers. Each segment also has a
# directory row, keyed by a sentinel term that cannot occur in text, which lists its documents in order.
_INDEX_SCHEMA = "segment long, term string, gaps binary, doc_ids array<long>, word_counts array<long>"
_DIRECTORY_TERM = ""
_CANDIDATES_PER_CHUNK = 1 << 20


def write_index(
    docs: DataFrame, path: str, *, segment_bytes: int = 8 << 20
) -> DataFrame:
    """Build a positional index of ``docs``, write it to the new directory ``path`` and return it."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in slice_texts(batch["text"], segment_bytes):
                yield _build_segment_rows(next(segment_ids), batch[row_slice])

    select_id_and_text(docs).mapInArrow(index_partition, _INDEX_SCHEMA).write.parquet(
        path, compression="zstd"
    )
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by :func:`write_index`. It can be reused across searches."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(path)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``n_words`` of every indexed row."""
    directories = index.filter(F.col("term") == _DIRECTORY_TERM)
    return directories.select(F.inline(F.arrays_zip("doc_ids", "word_counts"))).toDF(
        "doc_id", "n_words"
    )


def find_passages(
    index: DataFrame,
    items: DataFrame,
    *,
    window: int,
    slop: int = 0,
    block_words: int = 200_000,
) -> DataFrame:
    """Search for passages of each item's ``text``. Return ``doc_id``, ``item_id``, ``first_word`` and ``end_word``.

    A passage is any ``window`` consecutive words of an item, or the whole item if it is shorter. Items without
    words have no passages. A match requires the words in order, with at most ``slop`` intervening words in total.
    Overlapping matches of the same item are merged into one row. Word positions are zero-based and ``end_word``
    is exclusive. Items are searched in blocks of about ``block_words`` words.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    lowercase_text = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    terms = F.regexp_extract_all(lowercase_text, F.lit(TERM_PATTERN), 0)
    items = materialize(
        items.select(
            "item_id",
            terms.alias("terms"),
            F.monotonically_increasing_id().alias("item"),
        )
    )
    num_blocks = max(
        1, math.ceil((items.agg(F.sum(F.size("terms"))).first()[0] or 0) / block_words)
    )
    width = F.least(F.size("terms"), F.lit(window))
    item_blocks = items.withColumns(
        {"block": F.pmod(F.xxhash64("item"), F.lit(num_blocks)), "width": width}
    )
    query_terms = (
        item_blocks.select(
            "block", "item", "width", F.posexplode("terms").alias("offset", "term")
        )
        .groupBy("block", "term")
        .agg(F.collect_list(F.struct("item", "width", "offset")).alias("uses"))
        .unionByName(
            item_blocks.select(
                "block", F.lit(_DIRECTORY_TERM).alias("term")
            ).distinct(),
            allowMissingColumns=True,
        )
    )

    def search_segment(rows: pa.Table) -> pa.Table:
        return _search_segment(rows, slop)

    grouped_postings = index.join(broadcast_if_small(query_terms), "term").groupBy(
        "segment", "block"
    )
    spans = materialize(
        grouped_postings.applyInArrow(
            search_segment, "doc_id long, item long, first_word long, end_word long"
        )
    )
    spans_with_item_id = left_join_skewed(
        spans, items.select("item", "item_id"), "item", "doc_id"
    )
    return spans_with_item_id.select("doc_id", "item_id", "first_word", "end_word")


def _build_segment_rows(segment_id: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    data, byte_offsets = flatten_bytes(docs["text"])
    data = np.frombuffer(data.tobytes().translate(_TERM_BYTES), np.uint8)
    words = split_words(data, byte_offsets, data != 0)
    positions = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    ).astype("<u4")
    posting_offsets = lengths_to_offsets(np.bincount(words.codes))
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[posting_offsets[:-1]] = positions[posting_offsets[:-1]]

    def build_directory_column(values: np.ndarray) -> pa.Array:
        directory_entry = pa.array([values], pa.list_(pa.int64()))
        return pa.concat_arrays(
            [directory_entry, pa.nulls(len(words.distinct), directory_entry.type)]
        )

    return pa.record_batch(
        {
            "segment": np.full(len(words.distinct) + 1, segment_id),
            "term": pa.concat_arrays(
                [pa.array([_DIRECTORY_TERM]), words.distinct.cast(pa.string())]
            ),
            "gaps": to_binary_array(gaps, 4 * np.append(0, posting_offsets)).cast(
                pa.binary()
            ),
            "doc_ids": build_directory_column(docs["doc_id"].to_numpy()),
            "word_counts": build_directory_column(words.counts),
        }
    )


class _Postings:
    """Decoded posting lists for a subset of one segment's terms. A term's id is its row index."""

    def __init__(self, encoded_gaps: pa.Array):
        data, byte_offsets = flatten_bytes(encoded_gaps)
        self.starts = byte_offsets[:-1] // 4
        self.sizes = np.diff(byte_offsets) // 4
        prefix_sums = lengths_to_offsets(data.view("<u4"))
        self.positions = prefix_sums[1:] - np.repeat(
            prefix_sums[self.starts], self.sizes
        )
        keys = (
            np.repeat(np.arange(len(encoded_gaps)), self.sizes) << 32 | self.positions
        )
        self._keys = np.append(keys, (len(encoded_gaps) + 1) << 32)

    def distance_to(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance from each position to its term's next occurrence, or a value in the billions if none."""
        search_keys = term_ids << 32 | positions
        return self._keys[np.searchsorted(self._keys, search_keys)] - search_keys

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index in ``phrases``, start position and end position of every match."""
        offsets_by_frequency = np.argsort(self.sizes[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), offsets_by_frequency[:, 0]]
        phrase_idx = np.repeat(np.arange(len(phrases)), self.sizes[rarest_terms])
        start = (
            self.positions[
                concat_ranges(self.starts[rarest_terms], self.sizes[rarest_terms])
            ]
            - offsets_by_frequency[phrase_idx, 0]
        )
        phrase_idx = np.repeat(phrase_idx, slop + 1)
        start = (start[:, None] - np.arange(slop + 1)).ravel()
        phrase_idx = phrase_idx[start >= 0]
        start = start[start >= 0]
        for offsets in offsets_by_frequency.T[1:]:
            offset = offsets[phrase_idx]
            within_slop = (
                self.distance_to(phrases[phrase_idx, offset], start + offset) <= slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        # Every term is within slop of its expected position. Scan left to right to verify order and find the end.
        end = start
        for offset, term_ids in enumerate(phrases.T):
            end = end + self.distance_to(term_ids[phrase_idx], end) + 1
            is_match = end - start <= offset + 1 + (slop if offset else 0)
            phrase_idx = phrase_idx[is_match]
            start = start[is_match]
            end = end[is_match]
        return phrase_idx, start, end


def _search_segment(rows: pa.Table, slop: int) -> pa.Table:
    is_directory = pc.equal(rows["term"], _DIRECTORY_TERM)
    directory = rows.filter(is_directory)
    term_rows = rows.filter(pc.invert(is_directory))
    doc_ids = directory["doc_ids"][0].values.to_numpy()
    doc_offsets = lengths_to_offsets(directory["word_counts"][0].values.to_numpy())
    postings = _Postings(term_rows["gaps"].combine_chunks())
    matches = [np.empty((3, 0), np.int64)]
    for items, phrases in _find_candidate_phrases(term_rows["uses"].combine_chunks()):
        candidate_counts = postings.sizes[phrases].min(axis=1) * (slop + 1)
        for chunk in slice_by_size(candidate_counts, _CANDIDATES_PER_CHUNK):
            phrase_idx, start, end = postings.occurrences(phrases[chunk], slop)
            within_document = (
                end <= doc_offsets[np.searchsorted(doc_offsets, start, "right")]
            )
            matches.append(
                _merge_spans(
                    np.stack([items[chunk][phrase_idx], start, end])[:, within_document]
                )
            )
    item, start, end = _merge_spans(np.hstack(matches))
    doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
    return pa.table(
        {
            "doc_id": doc_ids[doc_idx],
            "item": item,
            "first_word": start - doc_offsets[doc_idx],
            "end_word": end - doc_offsets[doc_idx],
        }
    )


def _find_candidate_phrases(
    query_postings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each width, yield the items and term ids of the distinct passages whose terms all occur in the segment."""
    fields = [field.to_numpy() for field in query_postings.flatten().flatten()]
    columns = np.stack([*fields, pc.list_parent_indices(query_postings).to_numpy()])
    item, width, offset, term = columns[:, np.lexsort((columns[2], columns[0]))]
    for num_words in np.unique(width):
        first = np.flatnonzero(width == num_words)
        first = first[first + num_words <= len(item)]
        last = first + num_words - 1
        first = first[
            (item[last] == item[first])
            & (offset[last] - offset[first] == num_words - 1)
        ]
        distinct_phrases = np.unique(
            np.column_stack([item[first], term[first[:, None] + np.arange(num_words)]]),
            axis=0,
        )
        yield distinct_phrases[:, 0], distinct_phrases[:, 1:]


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge the overlapping spans of each item. The three array rows are item, start and end."""
    item, start, end = spans[:, np.lexsort((spans[1], spans[0]))]
    item_offsets = np.unique(item, return_inverse=True)[1] << 32
    running_max_end = np.maximum.accumulate(item_offsets + end)
    group_starts = np.flatnonzero(
        item_offsets + start >= np.append(0, running_max_end)[:-1]
    )
    return np.stack(
        [
            item[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )
