import random
import re

import pytest
import xxhash

from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    rows_of,
    read_sample_rows,
    table,
    drop_null_ids,
    with_edge_case_rows,
)
from tickertone.llm import components, simhash
from tickertone.llm.queries import simhash_groups


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def brute_force_groups(fingerprints, max_distance=2):
    group_ids = {}
    for root_id, root_bits in sorted(fingerprints):
        frontier = [] if root_bits in group_ids else [root_bits]
        while frontier:
            current = frontier.pop()
            neighbors = {
                other
                for _, other in fingerprints
                if other not in group_ids
                and (current ^ other).bit_count() <= max_distance
            }
            group_ids |= dict.fromkeys(neighbors, root_id)
            frontier += neighbors
    return [(doc_id, bits, group_ids[bits]) for doc_id, bits in fingerprints]


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def test_query_matches_brute_force(spark, data_dir):
    fingerprints = [
        (doc_id, fingerprint(text))
        for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, f"{bits:016x}", group_id)
        for doc_id, bits, group_id in brute_force_groups(fingerprints)
    ]
    assert rows_of(simhash_groups(spark, data_dir)) == sort_rows(expected)


def test_handles_edge_cases_and_skewed_duplicate_group(spark, no_broadcasts):
    rng = random.Random(7)
    base = generate_text(rng, 400)
    rows = with_edge_case_rows(
        [base] * 40
        + [f"{base} {n}" for n in range(20)]
        + [generate_text(rng, 30) for _ in range(40)]
    )
    expected = brute_force_groups(
        [(doc_id, fingerprint(text)) for doc_id, text in drop_null_ids(rows)]
    )
    docs = documents(spark, rows)
    assert rows_of(simhash.find_near_duplicate_groups(docs)) == sort_rows(
        (k, to_signed_int64(bits), g) for k, bits, g in expected
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert {row.doc_id for row in deduped_df.collect()} == {
        group_id for _, _, group_id in expected
    }


@pytest.mark.parametrize(("distance", "segments"), [(2, 32), (3, 8), (0, 16)])
def test_grouping_has_no_false_negatives_or_false_positives(spark, distance, segments):
    rng = random.Random(8)
    hashes = []
    for bits in (0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))):
        for _ in range(12):
            hashes.append(bits)
            bit_pos = rng.randrange(63)
            bits ^= rng.choice(
                [
                    3 << bit_pos,
                    sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))),
                ]
            )
    fingerprints = list(zip(rng.sample(range(10_000), len(hashes)), hashes))
    df = table(
        spark,
        [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints],
        "doc_id long, fingerprint long",
    )
    actual = simhash.group_fingerprints(df, max_distance=distance, segments=segments)
    assert rows_of(actual) == sort_rows(
        (k, to_signed_int64(bits), g)
        for k, bits, g in brute_force_groups(fingerprints, distance)
    )


def test_connected_components_maps_long_chain_to_smallest_node(spark):
    chain = random.Random(9).sample(range(5000), 400)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    components_df = components.connected_components(
        table(spark, edges, "node long, parent long")
    )
    assert rows_of(components_df) == sort_rows(
        (node, min(chain)) for node in chain if node != min(chain)
    )


def test_empty_input(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).count() == 0
