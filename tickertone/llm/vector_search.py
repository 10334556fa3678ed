"""Exact top-k inner product search, with one KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Blocks search the shards
in rounds that grow eightfold. Each query's k-th best score so far becomes its threshold for the next round,
which prunes bounding boxes that cannot beat it and filters out lower-scoring results before the shuffle.

Pruning works best on data with low intrinsic dimensionality. For uniformly distributed high-dimensional vectors,
nearly every leaf is scanned and the per-leaf matrix multiplications dominate the runtime.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.llm.kd_tree import (
    NO_SCORE,
    build_tree,
    serialize_tree,
    deserialize_tree,
    search_tree,
)
from tickertone.runtime import create_local_df, materialize, stage

_ROUND_GROWTH_FACTOR = 8


def quantise(vector: Column, scale: float) -> Column:
    """Multiply each component by ``scale`` and round down. Return null if any component is null or non-finite."""
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def find_top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    shard_rows: int = 16_384,
    block_rows: int = 2048,
    leaf_size: int = 256,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ties are broken by the smaller id, and a query never
    matches its own id. Rows with a null id or vector are dropped, duplicate ids keep only their smallest
    vector, and shorter vectors are zero-padded. The shard, block and leaf sizes affect only performance.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors, num_shards = _assign_partitions(vectors, shard_rows)
    queries, _ = _assign_partitions(queries, block_rows)
    queries = queries.withColumnRenamed("vec_id", "query_id")

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        tree = build_tree(
            shard["vec_id"].to_numpy(),
            _to_matrix(shard["vector"].combine_chunks()),
            leaf_size,
        )
        return pa.table({"shard": shard["part"][:1], "tree": [serialize_tree(tree)]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block in zip(batch["tree"], batch["block"]):
                query_ids, points, thresholds = block.values.flatten()
                query_ids = query_ids.to_numpy()
                thresholds = thresholds.fill_null(NO_SCORE).to_numpy()
                scores, vec_ids = search_tree(
                    deserialize_tree(tree.as_py()),
                    query_ids,
                    _to_matrix(points),
                    thresholds,
                    k,
                )
                hits = np.nonzero(scores > NO_SCORE)
                yield pa.record_batch(
                    {
                        "query_id": query_ids[hits[0]],
                        "vec_id": vec_ids[hits],
                        "score": scores[hits],
                    }
                )

    trees = materialize(
        vectors.groupBy("part").applyInArrow(
            build_shard_tree, "shard long, tree binary"
        )
    )
    top_k = create_local_df(
        vectors.sparkSession,
        [],
        StructType.fromDDL("query_id long, rank int, vec_id long, score long"),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    for first_offset, last_offset in _iter_search_rounds(num_shards):
        thresholds = top_k.filter(F.col("rank") == k).select("query_id", "score")
        # Stagger the blocks' starting shards so that even the first round is distributed across the cluster.
        probes = (
            queries.join(thresholds, "query_id", "left")
            .groupBy("part")
            .agg(F.collect_list(F.struct("query_id", "vector", "score")).alias("block"))
            .withColumn(
                "step", F.explode(F.sequence(F.lit(first_offset), F.lit(last_offset)))
            )
            .select(
                "block", ((F.col("part") + F.col("step")) % num_shards).alias("shard")
            )
        )
        candidates = probes.join(trees.hint("merge"), "shard").mapInArrow(
            search, "query_id long, vec_id long, score long"
        )
        ranked = candidates.unionByName(top_k.drop("rank")).select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        top_k = materialize(ranked.filter(F.col("rank") <= k))
    return top_k


def _assign_partitions(
    vectors: DataFrame, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Drop nulls, deduplicate by id and add a hash partition id, ``part``. Return the rows and the partition count."""
    valid_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    deduplicated = stage(
        valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors"
    )
    num_partitions = max(1, math.ceil(deduplicated.count() / rows_per_partition))
    return (
        deduplicated.withColumn(
            "part", F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
        ),
        num_partitions,
    )


def _iter_search_rounds(num_shards: int) -> Iterator[tuple[int, int]]:
    """Yield the first and last shard offset (inclusive) of each search round."""
    start = 0
    while start < num_shards:
        end = min(num_shards, max(1, start * _ROUND_GROWTH_FACTOR))
        yield start, end - 1
        start = end


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        vectors.flatten().fill_null(0).to_numpy()
    )
    return matrix
