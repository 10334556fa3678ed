import random
import re
from fractions import Fraction

from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    sort_rows,
    rows_of,
    read_sample_rows,
    drop_null_ids,
    with_edge_case_rows,
)
from tickertone.llm import line_dedup
from tickertone.llm.line_dedup import remove_similar_lines
from tickertone.llm.queries import deduplicated_lines
from tickertone.runtime import stage


def brute_force_line_dedup(rows, threshold=Fraction(4, 5)):
    numerator, denominator = threshold.as_integer_ratio()
    seen_word_sets, results = [], {}
    for doc_id, text in sorted(dict(drop_null_ids(rows)).items()):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_no, line in enumerate(lines):
            if words := set(line.lower().encode().split()):
                if any(
                    len(words & seen) * (denominator + numerator)
                    >= (len(words) + len(seen)) * numerator
                    for seen in seen_word_sets
                ):
                    removed.append(line_no)
                seen_word_sets.append(words)
        deduped_text = text and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id] = (doc_id, deduped_text, len(lines), len(removed), removed)
    return sort_rows(results[doc_id] for doc_id, _ in drop_null_ids(rows))


def make_near_duplicate_texts(seed):
    """Generate texts from small edits to a few base lines, so many line pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(400)]
    base_lines = [
        rng.sample(vocabulary, size) for size in (1, 2, 4, 5, 5, 9, 10, 20, 40, 200)
    ]

    def make_mutated_line():
        words = list(rng.choice(base_lines))
        for _ in range(rng.randint(0, 1 + len(words) // 5)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 1)] = rng.sample(
                vocabulary, rng.randint(0, 1)
            )
        return rng.choice([" ", "\t", "  "]).join(
            word.upper() if rng.random() < 0.05 else word for word in words
        )

    return [
        "\n".join(make_mutated_line() for _ in range(rng.randint(1, 8)))
        for _ in range(150)
    ]


def test_query_matches_brute_force_without_python_udfs_and_reuses_postings_shuffle(
    spark, data_dir, monkeypatch
):
    plans = {}

    def stage_spy(df, purpose):
        df.collect()
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return stage(df, purpose)

    monkeypatch.setattr(line_dedup, "stage", stage_spy)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    expected = brute_force_line_dedup(
        read_sample_rows(data_dir, "documents", "doc_id", "text")
    )
    assert rows_of(deduplicated_lines(session, data_dir)) == expected
    assert not any(re.search("Python|Arrow|Pandas", plan) for plan in plans.values())
    assert re.search(
        r"ReusedExchange .*hashpartitioning\(token", plans["line-postings"]
    ), plans["line-postings"]


def test_near_threshold_lines_and_edge_cases_match_brute_force(spark):
    rows = with_edge_case_rows(
        [
            *make_near_duplicate_texts(10),
            "a b c d e\n\n\na b c d\r\nb c d\n \na b c d e\n",
        ]
    )
    assert rows_of(
        remove_similar_lines(documents(spark, rows), rarity_bits=8)
    ) == brute_force_line_dedup(rows)


def test_salted_hot_keys_without_broadcast_match_brute_force(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(line_dedup, "_CROWDED_POSTINGS", 10)
    monkeypatch.setattr(line_dedup, "_CROWD_SAMPLE", 0.5)
    monkeypatch.setattr(line_dedup, "_SALTS", 3)
    rows = list(enumerate(make_near_duplicate_texts(11)))
    actual = remove_similar_lines(documents(spark, rows), threshold=0.7, rarity_bits=2)
    assert rows_of(actual) == brute_force_line_dedup(rows, Fraction(7, 10))


def test_hash_collisions_do_not_merge_distinct_words(spark):
    words = spark.range(400_000).select(F.md5(F.col("id").cast("string")).alias("word"))
    hash_groups = words.groupBy(F.hash("word")).agg(
        F.collect_list("word").alias("words")
    )
    word_a, word_b = hash_groups.where(F.size("words") == 2).first().words
    rows = list(
        enumerate(
            [word_a, word_b, f"{word_a} {word_b} a b c", f"{word_b} {word_a} a b"]
        )
    )
    actual = rows_of(remove_similar_lines(documents(spark, rows), rarity_bits=4))
    assert actual == brute_force_line_dedup(rows) and [row[3] for row in actual] == [
        0,
        0,
        0,
        1,
    ]


def test_rarer_words_rank_first(spark):
    lines = documents(
        spark, [(1, "d c b a"), (2, "d c b"), (3, "d c"), (4, "d")]
    ).select(F.col("text").alias("line"))
    rank = line_dedup._build_rarity_ranker(lines, 12)
    ranks = list(
        spark.range(1)
        .select(*[rank(F.hash(F.lit(word))).alias(word) for word in "abcd"])
        .first()
    )
    assert ranks == sorted(set(ranks))


def test_empty_input(spark):
    assert remove_similar_lines(documents(spark, []), rarity_bits=2).count() == 0


def test_near_duplicates_matching_only_the_original_avoid_candidate_pair_explosion(
    spark, monkeypatch
):
    rng = random.Random(12)
    original = [f"w{n}" for n in range(60)]
    pair_counts = []
    real_verified = line_dedup._verified

    def verified_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return real_verified(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", verified_spy)
    common = [f"c{n}" for n in range(100)]
    near_duplicates = [
        rng.sample(original, 54) + rng.sample(common, 6) for _ in range(200)
    ]
    rows = list(enumerate(map(" ".join, [common * 300, original, *near_duplicates])))
    assert rows_of(
        remove_similar_lines(documents(spark, rows), rarity_bits=12)
    ) == brute_force_line_dedup(rows)
    assert sum(pair_counts) <= len(rows)


def test_long_line_is_not_shuffled_once_per_rare_word(spark, monkeypatch):
    payload_row_counts = []
    real_as_other = line_dedup._as_other

    def as_other_spy(df):
        if {"line", "words"} & set(df.columns):
            payload_row_counts.append(df.count())
        return real_as_other(df)

    monkeypatch.setattr(line_dedup, "_as_other", as_other_spy)
    rare = [f"w{n}" for n in range(1700)]
    common = [f"c{n}" for n in range(600)]
    fillers = [common + [f"f{i}x{n}" for n in range(300)] for i in range(3)]
    lines = [rare + common[:300], rare + common[300:], rare + common[:290], *fillers]
    rows = list(enumerate(map(" ".join, [*lines, common[::-1]])))
    actual = rows_of(remove_similar_lines(documents(spark, rows), rarity_bits=14))
    assert actual == brute_force_line_dedup(rows) and [
        row[3] for row in actual[:3]
    ] == [0, 0, 1]
    assert 0 < max(payload_row_counts) <= 2 * len(rows)
