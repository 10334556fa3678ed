import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import sort_rows, rows_of, table
from tickertone.llm import kd_tree
from tickertone.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tickertone.llm.vector_search import quantise, find_top_inner_products

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = [
            (-sum(map(math.prod, zip(vectors[query_id], v))), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_nearest_embeddings_matches_reference_sql(spark, larger_data_dir):
    embeddings = pq.read_table(f"{larger_data_dir}/embeddings.parquet")
    expected = run_sql(larger_data_dir, NEAREST_EMBEDDINGS_SQL, embeddings=embeddings)
    assert_same_rows(nearest_embeddings(spark, larger_data_dir), expected)


def test_sharded_search_handles_ties_duplicates_and_edge_cases(spark):
    rng = random.Random(13)
    vectors = {
        vec_id: [rng.randint(-3, 3) for _ in range(3)] if vec_id % 3 else [3, 2, 3]
        for vec_id in range(-50, 450)
    }
    vectors |= {
        500: [],
        505: [7],
        510: [0, 0, 0],
        515: [1, 1, 1, 90],
        520: [2**30 + 1, 2**30, 1],
        521: [2**30 + 1],
    }
    df = table(
        spark,
        [*vectors.items(), (0, vectors[0]), (600, None), (None, [9, 9, 9])],
        VECTOR_SCHEMA,
    )
    top_k_df = find_top_inner_products(
        df, df.filter("vec_id % 5 = 0"), 7, shard_rows=50, block_rows=30, leaf_size=4
    )
    assert rows_of(top_k_df) == sort_rows(
        brute_force_top_k(vectors, [vec_id for vec_id in vectors if vec_id % 5 == 0], 7)
    )


def test_search_handles_fewer_than_k_vectors(spark):
    df = table(spark, [(1, [1]), (2, [-2])], VECTOR_SCHEMA)
    assert rows_of(find_top_inner_products(df, df, 5)) == [(1, 1, 2, -2), (2, 1, 1, -2)]
    assert find_top_inner_products(df.limit(0), df, 5).count() == 0


def test_bounding_boxes_prune_most_nodes_in_low_dimensions(monkeypatch):
    points = np.random.default_rng(14).integers(-1000, 1000, (20_000, 3))
    tree = kd_tree.deserialize_tree(
        kd_tree.serialize_tree(kd_tree.build_tree(np.arange(len(points)), points, 16))
    )
    pushed_entries = []
    heappush = kd_tree.heapq.heappush
    monkeypatch.setattr(
        kd_tree.heapq,
        "heappush",
        lambda heap, entry: (pushed_entries.append(entry), heappush(heap, entry)),
    )
    scores, _ = kd_tree.search_tree(
        tree, np.array([-1]), np.array([[5, -3, 2]]), np.array([kd_tree.NO_SCORE]), 5
    )
    assert scores[0].tolist() == sorted(points @ [5, -3, 2], reverse=True)[:5]
    assert len(pushed_entries) < len(tree.low) / 20


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        (1, [0.5, -0.0001]),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (5, None),
        (6, []),
    ]
    quantised_df = table(spark, rows, "vec_id long, e array<float>").select(
        "vec_id", quantise(F.col("e"), 1024)
    )
    assert rows_of(quantised_df) == [
        (1, [512, -1]),
        (2, None),
        (3, None),
        (4, None),
        (5, None),
        (6, []),
    ]
