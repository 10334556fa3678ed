import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    generate_text,
    rows_of,
    read_sample_rows,
    table,
    drop_null_ids,
    with_edge_case_rows,
)
from tickertone.llm.mixing import apply_mix, plan_mix
from tickertone.llm.queries import plan_source_mix, source_mix

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    budget, targets = 1.5 * sum(source_sizes.values()), {}
    while weights:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * source_sizes[source]
        ]
        for source in capped_sources or allocations:
            targets[source] = min(allocations[source], 2 * source_sizes[source])
            budget -= targets[source]
            del weights[source]
    return targets


def assert_valid_mix_plan(plan, rows):
    word_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, text, _ in rows
    }
    source_sizes = Counter()
    plan_by_source = defaultdict(list)
    for doc_id, _, source in rows:
        source_sizes[source] += word_counts[doc_id]
    for row in plan:
        plan_by_source[row.source].append(row)
    assert sorted((row.doc_id, row.size) for row in plan) == sorted(
        (doc_id, word_counts[doc_id]) for doc_id, _, _ in rows
    )
    for source, target in compute_expected_targets(source_sizes).items():
        source_rows, epochs = plan_by_source[source], target // max(
            source_sizes[source], 1
        )
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(epochs <= row.copies <= min(epochs + 1, 2) for row in source_rows)
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_query_meets_all_source_targets(spark, data_dir):
    plan = source_mix(spark, data_dir).collect()
    assert_valid_mix_plan(
        plan, read_sample_rows(data_dir, "documents", "doc_id", "text", "source")
    )
    assert all(row.taken == row.size * row.copies for row in plan)


def test_handles_skewed_source_and_edge_cases_regardless_of_partitioning(
    spark, no_broadcasts
):
    rng = random.Random(19)
    sources = ["hot"] * 6 + [None, "", "Z", "é", "￿", "🚀"]
    rows = [
        (*row, rng.choice(sources))
        for row in with_edge_case_rows(
            [generate_text(rng, rng.randint(1, 900)) for _ in range(200)]
        )
    ]
    rows.append((5000, None, "wordless"))
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    plan = plan_source_mix(docs)
    assert_valid_mix_plan(plan.collect(), drop_null_ids(rows))
    assert rows_of(plan) == rows_of(
        plan_source_mix(table(spark, rows[::-1], DOCUMENT_SCHEMA).repartition(5))
    )


def test_mix_favours_high_quality_documents_and_applies_copy_counts(spark):
    docs = table(
        spark,
        [
            (doc_id, "word", "web" if doc_id < 2000 else "unlisted")
            for doc_id in range(2100)
        ],
        DOCUMENT_SCHEMA,
    )
    weights = table(
        spark, [("web", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    quality = F.when(F.col("doc_id") % 2 == 0, 0.9).otherwise(0.1)
    mixed_df = apply_mix(
        docs,
        plan_mix(
            docs, weights, budget_share=2200 / 2100, max_epochs=3, quality=quality
        ),
    )
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert (
        mixed_df.columns == docs.columns
        and set(copy_counts) == set(range(2000))
        and copy_counts.total() == 2200
    )
    assert sum(
        copy_counts[doc_id] == 2 for doc_id in range(0, 2000, 2)
    ) == pytest.approx(178, abs=15)


def test_empty_input(spark):
    empty_df = table(spark, [], DOCUMENT_SCHEMA)
    assert apply_mix(empty_df, plan_source_mix(empty_df)).count() == 0
