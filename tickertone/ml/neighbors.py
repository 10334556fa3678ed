"""Nearest-neighbour search over standardised signals, without comparing all pairs.

Signals are partitioned into cells (see :mod:`tickertone.ml.cells`). Each query first searches one cell, which
gives an upper bound on the distance to its true neighbours. It then probes only the cells that could contain a
closer point. With many tickers a standardised indicator is large, so almost all other tickers are pruned
immediately; within a high-volume ticker, pivots prune the distant cells.

In high dimensions those bounds leave a fraction of a high-volume ticker's cells unpruned, so exact search is
quadratic in its row count. Approximate search does a fixed amount of work per signal instead: one tile in each of
a few cells, then NN-Descent passes that compare a signal's neighbours with each other. See Dong, Charikar and Li,
"Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures", WWW 2011.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tickertone.config import SEED
from tickertone.functions.numeric import hashed_choice, hashed_fraction
from tickertone.ml.cells import CellMap, Points
from tickertone.ml.scaling import Scaler
from tickertone.operators.joins import with_group_context
from tickertone.runtime import create_local_df, materialize
from tickertone.schemas import LONG, struct

NEIGHBORS = 5

# Number of cells to probe per pool: all that could contain a neighbour (exact), or the nearest few (approximate).
EXACT_PROBES = None
APPROXIMATE_PROBES = 4
# Approximate search keeps this multiple of the requested neighbours, as extra candidates improve recall.
_LIST_FACTOR = 5
# Refinement stops at the first pass that replaces at most this fraction of the requested neighbours.
_CONVERGENCE_THRESHOLD = 0.02

CELL_ROWS = 512
# Approximate cap on the number of cells, which keeps the cell map small enough to broadcast.
# Cells grow beyond CELL_ROWS once it is reached.
MAX_CELLS = 32_768
# Approximate number of queries, and of members, that a task compares at a time, regardless of cell size.
TILE_ROWS = 8192

_POINT_COLUMNS = ["point_id", "ticker_no", "scaled"]
_PAIRS_SCHEMA = pa.schema(
    {"point_id": pa.int64(), "neighbor_id": pa.int64(), "squared": pa.float64()}
)


def nearest_neighbors(
    rows: DataFrame,
    scaler: Scaler,
    count: int = NEIGHBORS,
    *,
    only: DataFrame | None = None,
    probes: int | None = EXACT_PROBES,
    cell_rows: int = CELL_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's ``count`` nearest other rows by Euclidean distance over all inputs.

    ``rows`` is the output of :meth:`Scaler.standardise`; ``only`` optionally limits the queries to its ``sample_id``
    values. Ties go to the lower id. Setting ``probes`` makes the search approximate: it may miss a few of the
    nearest neighbours, but the reported distances are always exact.
    """
    ticker_no = F.get(F.map_keys("indicators"), 0)
    points = rows.select(
        F.col("sample_id").alias("point_id"), ticker_no.alias("ticker_no"), "scaled"
    )
    # Among duplicate points only the first few can be neighbours, and they can all share one search.
    # That search also returns the point itself, so fetch one extra result.
    point_key = ["ticker_no", "scaled"]
    k = count + 1
    copy_no = F.row_number().over(Window.partitionBy(*point_key).orderBy("point_id"))
    candidates = materialize(
        points.withColumn("copy_no", copy_no).where(F.col("copy_no") <= k)
    )

    # Exact search probes so many cells of a high-volume ticker that routing to tile-sized bundles is cheaper.
    bundle = 1 if probes else max(1, tile_rows // cell_rows)
    index = _build_cell_map(candidates, scaler, cell_rows, bundle)
    # Broadcast only the cell map's arrays, since executors cannot import its class.
    cell_map = rows.sparkSession.sparkContext.broadcast(vars(index))
    members = materialize(_assign_cells(candidates, cell_map, k))
    queries = members.where(F.col("copy_no") == 1).select(
        *_POINT_COLUMNS, F.col("start_cell").alias("cell")
    )
    if only is not None:
        points = points.join(
            only.select(F.col("sample_id").alias("point_id")), "point_id", "left_semi"
        )
        # Approximate search cannot skip queries, since refinement uses every point's neighbour list.
        if not probes:
            queries = materialize(
                queries.join(
                    points.select(*point_key).distinct(), point_key, "left_semi"
                )
            )
    pairs = _search_cells(queries, members, cell_map, k, probes, tile_rows)
    if probes and (crowded_cell_ids := index.crowded_cells(probes, tile_rows)):
        cells = F.broadcast(
            create_local_df(rows.sparkSession, zip(crowded_cell_ids), struct(cell=LONG))
        )
        pairs = materialize(pairs)
        approx_queries = queries.join(cells, "cell", "left_semi")
        refined = _refine_neighbors(
            pairs.join(approx_queries, "point_id", "left_semi"), members, cell_map, k
        )
        pairs = pairs.join(approx_queries, "point_id", "left_anti").unionByName(refined)

    nearest = F.sort_array(F.collect_list(F.struct("squared", "neighbor_id")))
    neighbor_lists = (
        pairs.where(F.col("rank") <= k)
        .groupBy("point_id")
        .agg(nearest.alias("nearest"))
    )
    neighbors_by_key = queries.join(neighbor_lists, "point_id").select(
        *point_key, "nearest"
    )
    joined = with_group_context(
        points,
        point_key,
        "point_id",
        lambda keys: keys.join(neighbors_by_key, point_key),
    )
    neighbors = F.slice(
        F.filter("nearest", lambda entry: entry["neighbor_id"] != F.col("point_id")),
        1,
        count,
    )
    return joined.select("point_id", F.posexplode(neighbors)).select(
        F.col("point_id").alias("sample_id"),
        (F.col("pos") + 1).alias("neighbor_rank"),
        F.col("col.neighbor_id"),
        F.sqrt("col.squared").alias("distance"),
    )


def _search_cells(
    queries: DataFrame,
    members: DataFrame,
    cell_map: Broadcast,
    count: int,
    probes: int | None,
    tile_rows: int,
) -> DataFrame:
    """Rank each query's ``count`` nearest members in the probed cells, plus extra candidates if ``probes`` is set."""
    list_size = count * _LIST_FACTOR if probes else count

    def search(routed_queries: DataFrame) -> DataFrame:
        return _nearest_in_cell(
            routed_queries,
            members,
            cell_map,
            list_size,
            tile_rows,
            whole_cells=not probes,
        )

    initial_pairs = materialize(_top_k_pairs(search(queries), list_size))
    bounds = initial_pairs.groupBy("point_id").agg(_kth_squared_distance(count))
    # Routing is cheap, so it is not materialised: it runs once to size the tiles and again to fill them.
    probe_queries = _visits(
        materialize(queries.join(bounds, "point_id")), cell_map, count, probes
    )
    return _top_k_pairs(
        initial_pairs.drop("rank").unionByName(search(probe_queries)), list_size
    )


def _refine_neighbors(
    edges: DataFrame, members: DataFrame, cell_map: Broadcast, count: int
) -> DataFrame:
    """Refine the ranked ``edges`` with NN-Descent until the top ``count`` neighbours converge."""
    list_size = count * _LIST_FACTOR

    def run_local_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CellMap(**cell_map.value)
        for batch in filter(len, batches):
            yield from index.introductions(batch["circle"])

    edges = materialize(edges)
    while True:
        pairs = _build_neighborhoods(edges, members, list_size).mapInArrow(
            run_local_join, from_arrow_schema(_PAIRS_SCHEMA)
        )
        merged = (
            edges.select(*_PAIRS_SCHEMA.names, F.lit(False).alias("is_new"))
            .unionByName(pairs.withColumn("is_new", F.lit(True)))
            .groupBy("point_id", "neighbor_id")
            .agg(
                F.min("squared").alias("squared"), F.bool_and("is_new").alias("is_new")
            )
        )
        edges = materialize(_top_k_pairs(merged, list_size))
        replaced, total = (
            edges.where(F.col("rank") <= count)
            .agg(F.count_if("is_new"), F.count("*"))
            .first()
        )
        if replaced <= total * _CONVERGENCE_THRESHOLD:
            return edges.drop("is_new")


def _build_neighborhoods(edges: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Collect each point's neighbours and nearest reverse neighbours, at most ``2 * k`` in all, into ``circle``."""
    reverse = edges.select(
        F.col("neighbor_id").alias("point_id"),
        F.col("point_id").alias("neighbor_id"),
        "squared",
    )
    all_edges = edges.select(*_PAIRS_SCHEMA.names).unionByName(
        _top_k_pairs(reverse, k).drop("rank")
    )
    pairs = all_edges.select(
        F.col("point_id").alias("centre_id"), F.col("neighbor_id").alias("point_id")
    ).distinct()
    adjacency = edges.groupBy("point_id").agg(
        F.collect_list("neighbor_id").alias("listed"), _kth_squared_distance(k)
    )
    # Duplicates of a point have no neighbour list, so they get a distance bound of 0 and accept no candidates.
    padded = F.slice(
        F.concat(F.coalesce("listed", F.array()), F.array_repeat("point_id", k)), 1, k
    )
    neighbor = F.struct(
        *_POINT_COLUMNS, padded.alias("listed"), F.zeroifnull("limit").alias("limit")
    )
    neighbors = members.join(adjacency, "point_id", "left").select(
        "point_id", neighbor.alias("guest")
    )
    return (
        pairs.join(neighbors, "point_id")
        .groupBy("centre_id")
        .agg(F.collect_list("guest").alias("circle"))
    )


def _build_cell_map(
    points: DataFrame, scaler: Scaler, cell_rows: int, bundle: int
) -> CellMap:
    """Group small tickers of similar weight into single-cell pools, and sample pivots to partition large pools."""
    weights = np.square(scaler.indicator_heights)
    sizes = np.zeros(len(weights), dtype=np.int64)
    for ticker_no, size in points.groupBy("ticker_no").count().collect():
        sizes[ticker_no] = size
    cell_rows = max(cell_rows, int(sizes.sum()) // MAX_CELLS)

    by_weight = np.argsort(weights, kind="stable")
    by_weight = by_weight[sizes[by_weight] > 0]
    row_offsets = np.cumsum(sizes[by_weight]) - sizes[by_weight]
    _, pool_starts, pools = np.unique(
        row_offsets // cell_rows, return_index=True, return_inverse=True
    )
    pool_of_ticker = np.zeros(len(weights), dtype=np.int64)
    pool_of_ticker[by_weight] = pools
    is_large = np.bincount(pools, sizes[by_weight]) > 2 * cell_rows

    origin = [0.0] * len(scaler.features)
    pool_samples = [[] for _ in pool_starts]
    if is_large.any():
        for point in sorted(
            points.where(
                hashed_fraction(SEED, "pivot", "point_id") < 1 / cell_rows
            ).collect()
        ):
            pool_samples[pool_of_ticker[point.ticker_no]].append(point.scaled)
    pivots = [
        sample if large and sample else [origin]
        for sample, large in zip(pool_samples, is_large)
    ]
    return CellMap(
        weights=weights,
        ticker_sizes=sizes,
        pool_of_ticker=pool_of_ticker,
        lightest_in_pool=weights[by_weight[pool_starts]],
        first_cell=np.cumsum([0, *map(len, pivots)]),
        pivots=np.array([pivot for pool in pivots for pivot in pool]),
        bundle=bundle,
    )


def _assign_cells(points: DataFrame, cell_map: Broadcast, count: int) -> DataFrame:
    """Add the ``cell`` that each point belongs to and the ``start_cell`` where its search begins."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CellMap(**cell_map.value)
        for batch in filter(len, batches):
            batch_points = Points.from_arrow(batch)
            assigned = batch.append_column(
                "cell", pa.array(index.home_cells(batch_points))
            )
            yield assigned.append_column(
                "start_cell", pa.array(index.start_cells(batch_points, count))
            )

    return points.mapInArrow(
        assign, StructType([*points.schema, *struct(cell=LONG, start_cell=LONG)])
    )


def _visits(
    queries: DataFrame, cell_map: Broadcast, count: int, probes: int | None
) -> DataFrame:
    """Return one row per query and cell to probe, excluding the query's start cell."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CellMap(**cell_map.value)
        for batch in filter(len, batches):
            start_cells = batch["cell"].to_numpy()
            bounds = batch["limit"].to_numpy()
            for rows, cells in index.cells_in_reach(
                Points.from_arrow(batch), bounds, count, probes
            ):
                is_new = cells != start_cells[rows]
                yield batch.select(_POINT_COLUMNS).take(rows[is_new]).append_column(
                    "cell", pa.array(cells[is_new])
                )

    return queries.mapInArrow(route, queries.select(*_POINT_COLUMNS, "cell").schema)


def _nearest_in_cell(
    queries: DataFrame,
    members: DataFrame,
    cell_map: Broadcast,
    count: int,
    tile_rows: int,
    *,
    whole_cells: bool,
) -> DataFrame:
    """Find each query's nearest members within its ``cell``.

    Large cells are salted on both sides into tiles. Without ``whole_cells``, a query searches only one member bucket.
    """
    tagged = queries.selectExpr("cell", "true AS asks").unionByName(
        members.selectExpr("cell", "false AS asks")
    )
    # Safe to broadcast: with one row per cell, its size is bounded like the cell map's.
    bucket_counts = F.broadcast(
        tagged.groupBy("cell")
        .agg(
            F.ceil(F.count_if("asks") / tile_rows).alias("query_parts"),
            F.ceil(F.count_if(~F.col("asks")) / tile_rows).alias("member_parts"),
        )
        .where("query_parts > 0 AND member_parts > 0")
    )

    def salt(points: DataFrame, this_side: str, other_side: str) -> DataFrame:
        buckets = {
            this_side: hashed_choice(
                F.col(f"{this_side}_parts"), SEED, this_side, "point_id"
            ),
            other_side: F.explode(
                F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)
            ),
        }
        if not whole_cells:
            # In its own cell a point shares a bucket with itself and its duplicates; elsewhere its bucket varies by cell.
            buckets["member"] = hashed_choice(
                F.col("member_parts"), SEED, "member", "cell", "scaled"
            )
        # Both sides derive from the same DataFrame, so alias the columns to avoid ambiguous references.
        return points.join(bucket_counts, "cell").select(
            *[F.col(name).alias(name) for name in ("cell", *_POINT_COLUMNS)],
            *[bucket.alias(f"{side}_part") for side, bucket in buckets.items()],
        )

    def search_tile(query_table: pa.Table, member_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(member_table):
            return _PAIRS_SCHEMA.empty_table()
        return CellMap(**cell_map.value).nearest(
            Points.from_arrow(query_table), Points.from_arrow(member_table), count
        )

    keys = ["cell", "query_part", "member_part"]
    tiles = (
        salt(queries, "query", "member")
        .groupBy(*keys)
        .cogroup(salt(members, "member", "query").groupBy(*keys))
    )
    return tiles.applyInArrow(search_tile, from_arrow_schema(_PAIRS_SCHEMA))


def _top_k_pairs(pairs: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("point_id").orderBy("squared", "neighbor_id")
    )
    return pairs.withColumn("rank", rank).where(F.col("rank") <= count)


def _kth_squared_distance(count: int) -> Column:
    """Return the squared distance to a point's neighbour at rank ``count``, or infinity if it has fewer neighbours."""
    return F.min(
        F.when(F.col("rank") == count, F.col("squared")).otherwise(float("inf"))
    ).alias("limit")
