"""Distance computation and pruning for the nearest-neighbour search. Runs in tasks, one bounded batch at a time.

The squared distance between two signals is the squared distance between their numeric features plus, if their
tickers differ, both tickers' *weights*. A ticker's weight is the square of its standardised indicator.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Matrix products lose floating-point precision, so every pruning comparison allows this tolerance.
_DISTANCE_TOLERANCE = 1e-9
_MAX_MATRIX_ELEMENTS = 2_000_000


@dataclass(frozen=True)
class Points:
    """A batch of signals with their ids, ticker indices and standardised feature vectors."""

    ids: np.ndarray
    tickers: np.ndarray
    vectors: np.ndarray

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch | pa.Table) -> "Points":
        """Read the columns ``point_id``, ``ticker_no`` and ``scaled`` of a non-empty batch."""
        table = pa.table(batch).combine_chunks()
        vectors = table["scaled"].chunk(0).flatten().to_numpy().reshape(len(batch), -1)
        return cls(table["point_id"].to_numpy(), table["ticker_no"].to_numpy(), vectors)


@dataclass(frozen=True)
class CellMap:
    """Spatial index that groups tickers into pools and partitions each pool into Voronoi cells around its pivots.

    Pools are sorted by weight. Cell ids are global; those of pool ``p`` start at ``first_cell[p]``.
    Each group of ``bundle`` consecutive cells in a pool is searched as a unit, identified by its first cell's id.
    """

    weights: np.ndarray
    ticker_sizes: np.ndarray
    pool_of_ticker: np.ndarray
    lightest_in_pool: np.ndarray
    first_cell: np.ndarray
    pivots: np.ndarray
    bundle: int

    def home_cells(self, points: Points) -> np.ndarray:
        """Assign each point to the cell of the nearest pivot in its ticker's pool."""
        return self._nearest_cells(points, self.pool_of_ticker[points.tickers])

    def start_cells(self, points: Points, k: int) -> np.ndarray:
        """Return each point's first cell to search: its home cell, unless its ticker has fewer than ``k`` points.

        Such points need neighbours from other tickers, so they start in the first pool, which has the lowest weights.
        """
        has_enough_points = self.ticker_sizes[points.tickers] >= k
        return self._nearest_cells(
            points, np.where(has_enough_points, self.pool_of_ticker[points.tickers], 0)
        )

    def crowded_cells(self, num_probes: int, tile_rows: int) -> list[int]:
        """Return all cells of pools that may not be covered by searching one tile in each of ``num_probes`` cells."""
        cell_counts = np.diff(self.first_cell)
        pool_sizes = np.bincount(self.pool_of_ticker, self.ticker_sizes)[
            : len(cell_counts)
        ]
        return np.flatnonzero(
            np.repeat(
                (cell_counts > num_probes) | (pool_sizes > tile_rows), cell_counts
            )
        ).tolist()

    def cells_in_reach(
        self, points: Points, limits: np.ndarray, k: int, num_probes: int | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (row, cell) pairs where the cell may hold a point within the row's squared-distance limit.

        Other pools are pruned when the ticker weights alone exceed the limit. A cell is pruned when the
        hyperplane separating its pivot from the row's nearest pivot is too far away.
        If ``num_probes`` is set, only the cells of that many nearest pivots per pool are considered. A row with no
        limit yet probes at least ``k`` cells, so that the pivots alone can fill its neighbour list.
        """
        query_pools = self.pool_of_ticker[points.tickers]
        query_weights = self.weights[points.tickers]
        limits = limits * (1 + _DISTANCE_TOLERANCE) + _DISTANCE_TOLERANCE
        candidate_pools = np.flatnonzero(
            self.lightest_in_pool <= (limits - query_weights).max()
        )
        for pool in np.union1d(query_pools, candidate_pools):
            sq_radii = limits - np.where(
                query_pools == pool, 0.0, query_weights + self.lightest_in_pool[pool]
            )
            pivots = self._pivots_of(pool)
            for rows in _chunk_rows(np.flatnonzero(sq_radii >= 0), len(pivots)):
                pivot_sq_dists = _squared_distances(points.vectors[rows], pivots)
                pivot_spacing = np.sqrt(
                    _squared_distances(pivots[pivot_sq_dists.argmin(axis=1)], pivots)
                    + _DISTANCE_TOLERANCE
                )
                sq_dist_gaps = pivot_sq_dists * (
                    1 - _DISTANCE_TOLERANCE
                ) - pivot_sq_dists.min(axis=1, keepdims=True)
                is_candidate = sq_dist_gaps / (2 * pivot_spacing) <= np.sqrt(
                    sq_radii[rows, None]
                )
                if num_probes:
                    is_candidate &= _k_smallest_mask(
                        pivot_sq_dists,
                        np.where(
                            np.isinf(sq_radii[rows]), max(num_probes, k), num_probes
                        ),
                    )
                hits, bundles = np.nonzero(
                    np.logical_or.reduceat(
                        is_candidate, range(0, len(pivots), self.bundle), axis=1
                    )
                )
                yield rows[hits], bundles * self.bundle + self.first_cell[pool]

    def nearest(self, queries: Points, candidates: Points, k: int) -> pa.Table:
        """Return each query's ``k`` nearest candidates by squared distance, breaking ties by lowest id.

        Candidates are shortlisted using a matrix product. Their distances are then recomputed from vector
        differences, so that identical vectors tie exactly.
        """
        results = []
        candidate_weights = self.weights[candidates.tickers]
        kth_index = min(k, len(candidates.ids)) - 1
        for rows in _chunk_rows(np.arange(len(queries.ids)), len(candidates.ids)):
            vectors = queries.vectors[rows]
            tickers = queries.tickers[rows, None]
            penalties = (tickers != candidates.tickers) * (
                self.weights[tickers] + candidate_weights
            )
            approx_sq_dists = (
                _squared_distances(vectors, candidates.vectors) + penalties
            )
            cutoffs = np.partition(approx_sq_dists, kth_index, axis=1)[:, kth_index]
            query_idx, candidate_idx = np.nonzero(
                approx_sq_dists
                <= (
                    cutoffs
                    + _DISTANCE_TOLERANCE * (1 + cutoffs + _squared_norms(vectors))
                )[:, None]
            )
            exact_sq_dists = (
                _squared_norms(vectors[query_idx] - candidates.vectors[candidate_idx])
                + penalties[query_idx, candidate_idx]
            )
            order = np.lexsort(
                (candidates.ids[candidate_idx], exact_sq_dists, query_idx)
            )
            top_k = order[
                np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
            ]
            pairs = {
                "point_id": queries.ids[rows][query_idx[top_k]],
                "neighbor_id": candidates.ids[candidate_idx[top_k]],
            }
            results.append(pa.table(pairs | {"squared": exact_sq_dists[top_k]}))
        return pa.concat_tables(results)

    def introductions(self, groups: pa.ListArray) -> Iterator[pa.RecordBatch]:
        """Self-join each small group of points and yield pairs that would improve the first point's neighbour list.

        Each point has its current neighbour ids in ``listed`` (the same length for all points) and an exclusive
        upper bound on the squared distance in ``limit``.
        """
        members = pa.RecordBatch.from_struct_array(groups.flatten())
        group_sizes = groups.value_lengths().to_numpy()
        points = Points.from_arrow(members)
        limits = members["limit"].to_numpy()
        neighbor_ids = members["listed"].flatten().to_numpy().reshape(len(members), -1)
        positions = np.arange(group_sizes.max())
        group_offsets = np.cumsum(group_sizes) - group_sizes
        for chunk in _chunk_rows(
            np.arange(len(group_offsets)), len(positions) ** 2 * points.vectors.shape[1]
        ):
            is_valid = positions < group_sizes[chunk, None]
            rows = group_offsets[chunk, None] + positions * is_valid
            approx_sq_dists = _squared_distances(
                points.vectors[rows], points.vectors[rows]
            )
            group_idx, query_idx, candidate_idx = np.nonzero(
                (approx_sq_dists < limits[rows][:, :, None])
                & is_valid[:, :, None]
                & is_valid[:, None, :]
            )
            query_idx = rows[group_idx, query_idx]
            candidate_idx = rows[group_idx, candidate_idx]
            is_new = (neighbor_ids[query_idx] != points.ids[candidate_idx, None]).all(
                axis=1
            )
            query_idx = query_idx[is_new]
            candidate_idx = candidate_idx[is_new]
            tickers = points.tickers[np.stack([query_idx, candidate_idx])]
            penalties = (tickers[0] != tickers[1]) * self.weights[tickers].sum(axis=0)
            exact_sq_dists = (
                _squared_norms(
                    points.vectors[query_idx] - points.vectors[candidate_idx]
                )
                + penalties
            )
            pairs = {
                "point_id": points.ids[query_idx],
                "neighbor_id": points.ids[candidate_idx],
                "squared": exact_sq_dists,
            }
            yield pa.record_batch(pairs).filter(
                pa.array(exact_sq_dists < limits[query_idx])
            )

    def _nearest_cells(self, points: Points, pools: np.ndarray) -> np.ndarray:
        cells = self.first_cell[pools]
        for pool in np.unique(pools):
            pivots = self._pivots_of(pool)
            for rows in _chunk_rows(np.flatnonzero(pools == pool), len(pivots)):
                nearest_pivots = _squared_distances(
                    points.vectors[rows], pivots
                ).argmin(axis=1)
                cells[rows] += nearest_pivots - nearest_pivots % self.bundle
        return cells

    def _pivots_of(self, pool: int) -> np.ndarray:
        return self.pivots[self.first_cell[pool] : self.first_cell[pool + 1]]


def _chunk_rows(rows: np.ndarray, elements_per_row: int) -> Iterator[np.ndarray]:
    """Split ``rows`` into chunks to bound the size of a matrix with ``elements_per_row`` columns."""
    chunk_size = max(1, _MAX_MATRIX_ELEMENTS // elements_per_row)
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )


def _k_smallest_mask(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a mask of the ``counts[i]`` smallest values in each row ``i``, including ties."""
    kth_indices = np.minimum(counts, values.shape[1]) - 1
    bounds = np.take_along_axis(
        np.partition(values, np.unique(kth_indices), axis=1),
        kth_indices[:, None],
        axis=1,
    )
    return values <= bounds * (1 + _DISTANCE_TOLERANCE) + _DISTANCE_TOLERANCE


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(axis=-1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norms = _squared_norms(left)[..., :, None] + _squared_norms(right)[..., None, :]
    return np.maximum(norms - 2 * left @ right.swapaxes(-1, -2), 0.0)
