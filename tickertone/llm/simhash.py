"""Near-duplicate detection using SimHash fingerprints and a grid join on their segment popcounts.

The per-segment popcounts of a fingerprint map it to a point on an integer grid. Flipping one bit moves the
point by one step, so the Manhattan distance between two points is a lower bound on the fingerprints' Hamming
distance. Each point is replicated to all cells within half the maximum distance, so every candidate pair shares
a cell, where its exact Hamming distance is checked. Identical fingerprints are deduplicated first, and each cell
emits only enough edges to preserve connectivity, so the cost of a large duplicate group is linear in its size.
"""

from collections.abc import Iterator
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.batches import rebatch_by_key
from tickertone.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from tickertone.llm.staging import (
    left_join_skewed,
    select_id_and_text,
    exclude_documents,
)
from tickertone.runtime import materialize, stage

_HASH_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 16
_ROWS_PER_CHUNK = 200_000


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int = 32,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each document.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is
    the smallest id in the connected component. Texts with no words have fingerprint 0 and are matched as usual.
    Duplicate input rows are preserved.
    """
    fingerprints = select_id_and_text(docs).select(
        "doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")
    )
    return group_fingerprints(
        stage(fingerprints, "fingerprints"),
        max_distance=max_distance,
        segments=segments,
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the rows with the smallest id in each group from :func:`find_near_duplicate_groups`."""
    groups = find_near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    return exclude_documents(
        docs, groups.filter(F.col("doc_id") != F.col("component_id"))
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a SimHash fingerprint: the bits set in more than half of the XXH64 hashes of the word shingles.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text shorter than a shingle forms one shingle.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(value.as_py() or b"", shingle_words)
                for value in texts
            ],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def group_fingerprints(
    fingerprints: DataFrame, *, max_distance: int = 2, segments: int = 32
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    ``segments`` affects only performance. With 32, about 1 in 30 billion unrelated pairs is within Manhattan
    distance 2, and each point is replicated to about 49 cells. Use fewer segments for larger distances.
    """
    if segments not in (1, 2, 4, 8, 16, 32):
        raise ValueError("segments must be a power of two up to 32")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("rows")
        )
    )
    components = (
        nodes.join(
            connected_components(_build_edges(nodes, max_distance, segments)),
            "node",
            "left",
        )
        .filter(F.col("parent").isNotNull() | (F.col("rows") > 1))
        .select("fingerprint", F.coalesce("parent", "node").alias("component_id"))
    )
    return left_join_skewed(fingerprints, components, "fingerprint", "doc_id").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def segment_popcounts(fingerprints: np.ndarray, segments: int) -> np.ndarray:
    """Count the set bits in each equal-width segment, returning one row per fingerprint."""
    bits = np.unpackbits(np.ascontiguousarray(fingerprints, "<i8").view(np.uint8))
    return bits.reshape(len(fingerprints), segments, 64 // segments).sum(
        axis=2, dtype=np.int16
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED)), _SHINGLES_PER_CHUNK
    ):
        bit_counts += (
            np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _enumerate_grid_offsets(segments: int, radius: int) -> np.ndarray:
    """Return all grid offsets within Manhattan distance ``radius`` of the origin."""
    unit_offsets = np.vstack(
        [np.zeros(segments), np.eye(segments), -np.eye(segments)]
    ).astype(np.int16)
    offsets = unit_offsets[:1]
    for _ in range(radius):
        offsets = np.unique(
            (offsets[:, None] + unit_offsets).reshape(-1, segments), axis=0
        )
    return offsets


def _build_edges(nodes: DataFrame, max_distance: int, segments: int) -> DataFrame:
    """Build edges with the same connected components as the graph of all pairs within ``max_distance`` bits."""
    offsets = _enumerate_grid_offsets(segments, (max_distance + 1) // 2)
    grid_size = 64 // segments + 1
    strides = grid_size ** np.arange(segments)

    def replicate_to_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            node_ids = batch["node"].to_numpy()
            points = segment_popcounts(fingerprints, segments)
            in_bounds = np.empty((len(offsets), len(points)), bool)
            for mask, offset in zip(in_bounds, offsets):
                shifted = points[:, offset != 0] + offset[offset != 0]
                mask[:] = ((shifted >= 0) & (shifted < grid_size)).all(axis=1)
            offset_idx, row_idx = np.nonzero(in_bounds)
            cells = (points @ strides)[row_idx] + (offsets @ strides)[offset_idx]
            yield pa.record_batch(
                {
                    "cell": cells,
                    "fingerprint": fingerprints[row_idx],
                    "node": node_ids[row_idx],
                }
            )

    def build_cell_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, fingerprints, node_ids in rebatch_by_key(batches, _ROWS_PER_CHUNK):
            matches = [np.empty((2, 0), np.intp)]
            for pairs in _iter_same_cell_pairs(cells):
                left, right = (
                    segment_popcounts(fingerprints[indices], segments)
                    for indices in pairs
                )
                candidates = pairs[:, np.abs(left - right).sum(axis=1) <= max_distance]
                hamming_distances = segment_popcounts(
                    fingerprints[candidates[0]] ^ fingerprints[candidates[1]], 1
                )[:, 0]
                matches.append(candidates[:, hamming_distances <= max_distance])
            yield to_star_edges(*node_ids[np.hstack(matches)])

    replicas = nodes.select("fingerprint", "node").mapInArrow(
        replicate_to_cells, "cell long, fingerprint long, node long"
    )
    return (
        replicas.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(build_cell_edges, EDGE_SCHEMA)
    )


def _iter_same_cell_pairs(cells: np.ndarray) -> Iterator[np.ndarray]:
    """Yield index pairs of rows in the same cell, in order of increasing index gap. ``cells`` must be sorted."""
    left = np.flatnonzero(cells[:-1] == cells[1:])
    gap = 1
    while left.size:
        yield np.stack([left, left + gap])
        gap += 1
        left = left[left + gap < len(cells)]
        left = left[cells[left] == cells[left + gap]]
