import random
import re

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    rows_of,
    table,
    drop_null_ids,
    with_edge_case_rows,
)
from tickertone.llm.decontamination import build_contamination_report, drop_contaminated
from tickertone.llm.phrase_index import TERM_PATTERN, find_passages, write_index
from tickertone.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination

ITEM_SCHEMA = "item_id string, text string"


def terms(text):
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def find_match_end(words, start, passage, slop):
    end, max_end = start, start + len(passage) + slop
    for term in passage:
        if term not in words[end:max_end]:
            return start
        end = words.index(term, end) + 1
    return end


def brute_force_contamination(rows, items, window, slop):
    tokenized = [(item_id, terms(text)) for item_id, text in items if terms(text)]
    passages = [
        (item_id, tokens[n : n + window])
        for item_id, tokens in tokenized
        for n in range(max(len(tokens) - window, 0) + 1)
    ]
    for doc_id, text in drop_null_ids(rows):
        words, matched_positions, matched_items = terms(text), set(), set()
        for item_id, passage in passages:
            starts = (
                [n for n, word in enumerate(words) if word == passage[0]]
                if passage[0] in words
                else []
            )
            positions = {
                pos
                for start in starts
                for pos in range(start, find_match_end(words, start, passage, slop))
            }
            matched_positions |= positions
            matched_items |= {item_id} if positions and item_id else set()
        yield doc_id, len(words), len(matched_positions), sorted(matched_items)


def test_query_matches_reference_sql(spark, data_dir):
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    }
    expected = run_sql(data_dir, BENCHMARK_CONTAMINATION_SQL, **tables)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, data_dir), expected)


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_match_brute_force(
    spark, tmp_path, no_broadcasts, slop
):
    rng = random.Random(12)

    def make_random_text(num_words):
        return "".join(
            rng.choice("aaabbcDeé") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    rows = with_edge_case_rows(
        [make_random_text(rng.randint(0, 60)) for _ in range(60)] + ["a " * 300]
    )
    items = [(f"i{n}", make_random_text(rng.randint(3, 9))) for n in range(12)]
    items += [
        items[0],
        ("run", "a " * 30),
        ("one", "ONE"),
        (None, "two words"),
        ("blank", "?!"),
        ("null", None),
    ]
    items += [("late", "w6645 w6646 w6647"), ("wide", EDGE_CASE_TEXTS[7])]
    index = write_index(
        documents(spark, rows), str(tmp_path / "index"), segment_bytes=900
    )
    report = build_contamination_report(
        index, table(spark, items, ITEM_SCHEMA), window=5, slop=slop
    )
    assert rows_of(report) == sort_rows(brute_force_contamination(rows, items, 5, slop))


def test_spans_merge_per_item_and_do_not_cross_documents(spark, tmp_path):
    docs = documents(
        spark, [(1, "x a b c d y a b"), (2, "c d a b c"), (3, "a b c")]
    ).coalesce(1)
    items = table(spark, [("p", "a b c d"), ("q", "d y"), ("r", "y x")], ITEM_SCHEMA)
    spans = find_passages(
        write_index(docs, str(tmp_path / "index")), items, window=3, block_words=2
    )
    assert rows_of(spans) == [
        (1, "p", 1, 5),
        (1, "q", 4, 6),
        (2, "p", 2, 5),
        (3, "p", 0, 3),
    ]


def test_drop_contaminated_preserves_clean_documents(spark):
    docs = documents(
        spark, [(1, "The quick fox"), (2, "a quick, brown FOX!"), (3, None)]
    )
    items = table(spark, [("i", "brown fox")], ITEM_SCHEMA)
    assert rows_of(drop_contaminated(docs, items)) == rows_of(
        docs.filter("doc_id != 2")
    )
    assert drop_contaminated(docs, items.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), items).count() == 0
