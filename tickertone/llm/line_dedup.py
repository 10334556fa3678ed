"""Corpus-wide removal of near-duplicate lines, using only DataFrame functions.

This is an exact set-similarity join based on Xiao et al. (2008). With each line's words sorted by ascending
frequency, two similar lines must share a word among the first few (the prefix filter), have similar sizes
(the length filter) and have enough words remaining after the shared one (the positional filter). A parity
bitmap of the words prunes most remaining candidates before Jaccard similarity is verified on the actual words.

One earlier match is enough to remove a line, so clusters of similar lines are never expanded into all pairs:

1. Exact duplicates are reduced to their first occurrence.
2. A semi-join, which short-circuits on the first candidate, discards the many prefix postings that have none.
3. Each line is compared with its closest predecessor in salted partitions of its posting lists. This resolves
   all but the earliest lines of a large cluster.
4. Only unresolved lines scan their posting lists, in a semi-join that short-circuits on the first verified match.
   Lists with the same head (their earliest line) are merged, which avoids shuffling the text once per word.
"""

import string
from collections.abc import Callable
from contextlib import ExitStack
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm.staging import (
    left_join_skewed,
    drop_null_ids,
    broadcast_if_small,
    prevent_broadcast,
    hashed_uniform,
)
from tickertone.runtime import materialize, stage, stage_briefly

_LINE_KEY = ("doc_id", "line_no")
_OTHER_LINE_KEY = ("other_doc_id", "other_line_no")
_SUMMARY_COLUMNS = (*_LINE_KEY, "size", "all_bits", "half_bits")
_POSTING_COLUMNS = (*_SUMMARY_COLUMNS, "position")

_OTHER_WHITESPACE = "\t\v\f\r"
# A line with a longer prefix may differ from a match in so many words that 64 parity bits prune too little.
# Such lines get a second 64-bit bitmap that covers only half of the words.
_NARROW_PREFIX = 13
_SALTS = 64
# Hot tokens with more postings than this bypass the semi-join, which would put each posting list in one task.
# They are detected by sampling; this only affects routing, as all of them still go through the later steps.
_CROWDED_POSTINGS = 20_000
_CROWD_SAMPLE = 0.01


def remove_similar_lines(
    docs: DataFrame, *, threshold: float = 0.8, rarity_bits: int = 17
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines``, ``n_removed`` and ``removed_lines`` for each document.

    Lines are split on line feeds and numbered from 0. A line is removed if its set of lower-cased words has a
    Jaccard similarity of at least ``threshold`` with any earlier line (by ``doc_id``, then line number), even if
    that line is also removed. Blank lines are kept, and null text stays null and has no lines. Duplicate rows
    count as one document but are all returned. Word frequencies are counted in ``2 ** rarity_bits`` hash buckets,
    which only affects performance.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if not 1 <= rarity_bits <= 20:
        raise ValueError("rarity_bits must lie from 1 to 20")
    texts = drop_null_ids(docs).select("doc_id", "text")
    matches = _find_near_duplicate_lines(
        texts, Fraction(threshold).limit_denominator(1_000_000), rarity_bits
    )
    removed = broadcast_if_small(
        matches.groupBy("doc_id").agg(
            F.sort_array(F.collect_set("line_no")).alias("removed")
        )
    )
    split_docs = texts.join(removed, "doc_id", "left").withColumn(
        "lines", F.split("text", "\n")
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return split_docs.select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text"))
        .otherwise(deduped_text)
        .alias("text"),
        F.zeroifnull(F.array_size("lines")).alias("n_lines"),
        F.zeroifnull(F.array_size("removed")).alias("n_removed"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"),
    )


def _find_near_duplicate_lines(
    texts: DataFrame, threshold: Fraction, rarity_bits: int
) -> DataFrame:
    """Return the keys of lines that are similar to an earlier line."""
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(F.ltrim("line", F.lit(string.whitespace)) != "")
    digest = F.struct(
        F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")
    )
    with ExitStack() as stack:
        # Tokenisation is the most expensive step, so stage its result for both counting and ranking.
        with stage_briefly(
            lines.select(
                *_LINE_KEY, digest.alias("digest"), _hash_words().alias("hashes")
            )
        ) as hashed:
            rank = _build_rarity_ranker(hashed, rarity_bits, "hashes")
            summaries = stack.enter_context(
                stage_briefly(_summarise_lines(hashed, rank, threshold))
            )
        with_first = left_join_skewed(
            summaries, _find_first_duplicate_occurrences(summaries), "digest", "doc_id"
        )
        is_duplicate = F.coalesce(F.col("first") != F.struct(*_LINE_KEY), F.lit(False))
        duplicates = stage(
            with_first.filter(is_duplicate).select(*_LINE_KEY), "line-repeats"
        )
        postings = stage(
            _filter_candidate_postings(with_first.filter(~is_duplicate), threshold),
            "line-postings",
        )
    line_texts = stage(_get_line_texts(texts, postings), "line-texts")

    matched = materialize(
        _verified(
            _find_closest_predecessors(postings, threshold), line_texts, threshold
        )
    )
    unmatched = postings.join(broadcast_if_small(matched), list(_LINE_KEY), "left_anti")
    return duplicates.unionByName(matched).unionByName(
        _find_lines_with_earlier_match(unmatched, postings, line_texts, threshold)
    )


def _find_first_duplicate_occurrences(summaries: DataFrame) -> DataFrame:
    """Return the ``first`` line key for each ``digest`` that occurs more than once."""
    # Spark sorts by primitive columns much faster than by a struct.
    groups = summaries.groupBy("digest.a", "digest.b")
    duplicates = groups.agg(
        F.min(F.struct(*_LINE_KEY)).alias("first"), F.count("*").alias("rows")
    ).filter(F.col("rows") > 1)
    return duplicates.select(F.struct("a", "b").alias("digest"), "first")


def _split_line(column: str = "line") -> Column:
    """Split a line into lower-cased words. Leading, trailing or repeated whitespace produces empty strings."""
    line = F.col(column)
    # Splitting on a single character is far cheaper than on a regex, and few lines contain other whitespace.
    has_other_whitespace = reduce(or_, map(line.contains, _OTHER_WHITESPACE))
    normalised = F.when(
        has_other_whitespace, F.regexp_replace(line, f"[{_OTHER_WHITESPACE}]", " ")
    ).otherwise(line)
    return F.split(F.lower(normalised), " ")


def _hash_words() -> Column:
    """Hash each distinct word of ``line``."""
    return F.transform(
        F.array_remove(F.array_distinct(_split_line()), ""), lambda word: F.hash(word)
    )


def _build_rarity_ranker(
    lines: DataFrame, rarity_bits: int, hashes_col: str | None = None
) -> Callable[[Column], Column]:
    """Build a one-to-one mapping of word hashes that sorts words by ascending corpus frequency.

    A hash's leading bits identify its bucket. The mapping replaces them with the bucket's frequency rank.
    Words are read from ``line`` unless ``hashes_col`` names a column of precomputed hashes.
    """
    num_buckets = 1 << rarity_bits
    low_bits = 32 - rarity_bits
    words = lines.select(F.explode(hashes_col or _hash_words()).alias("word_hash"))
    counts = words.groupBy(
        F.shiftrightunsigned("word_hash", low_bits).alias("bucket")
    ).count()
    sorted_buckets = counts.agg(
        F.sort_array(F.collect_list(F.struct("count", "bucket")))["bucket"]
    ).first()[0]
    masks = [0] * num_buckets
    for rank, bucket in enumerate(sorted_buckets):
        masks[bucket] = ((bucket ^ rank) << low_bits) - 2**31
    mask_lookup = F.split(F.lit(",".join(map(str, masks))), ",").cast("array<int>")
    return lambda word_hash: word_hash.bitwiseXOR(
        F.get(mask_lookup, F.shiftrightunsigned(word_hash, low_bits))
    )


def _summarise_lines(
    hashed: DataFrame, rank: Callable[[Column], Column], threshold: Fraction
) -> DataFrame:
    """Compute the filter inputs for each line: digest, distinct word count, parity bitmaps and prefix.

    Words with the same hash keep separate entries, so a collision can add a candidate but never drop one.
    """

    def build_parity_bitmap(bit_value: Callable[[Column], Column]) -> Column:
        def flip_bit(bitmap: Column, word_hash: Column) -> Column:
            # shiftleft uses only the low six bits of the shift distance.
            return bitmap.bitwiseXOR(
                F.call_function(
                    "shiftleft", bit_value(word_hash).cast("long"), word_hash
                )
            )

        return F.aggregate("hashes", F.lit(0).cast("long"), flip_bit)

    size = F.size("hashes").cast("long")
    prefix_size = (
        F.floor(
            size * (threshold.denominator - threshold.numerator) / threshold.denominator
        )
        + 1
    )
    half_bits = build_parity_bitmap(
        lambda word_hash: F.shiftrightunsigned(word_hash, 31)
    )
    # Ranks are never null. Marking them non-nullable lets Spark sort them as primitive integers.
    ranked = F.sort_array(
        F.transform("hashes", lambda word_hash: F.coalesce(rank(word_hash), F.lit(0)))
    )
    return hashed.select(
        *_LINE_KEY,
        "digest",
        size.alias("size"),
        build_parity_bitmap(lambda _: F.lit(1)).alias("all_bits"),
        F.when(prefix_size > _NARROW_PREFIX, half_bits).alias("half_bits"),
        F.slice(ranked, 1, prefix_size.cast("int")).alias("prefix"),
    )


def _build_postings(summaries: DataFrame) -> DataFrame:
    return summaries.select(
        *_SUMMARY_COLUMNS, F.posexplode("prefix").alias("position", "token")
    )


def _filter_candidate_postings(summaries: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep postings for which another line with the same token passes the filters, plus all hot-token postings."""
    sample_counts = (
        _build_postings(summaries.filter(hashed_uniform(0, *_LINE_KEY) < _CROWD_SAMPLE))
        .groupBy("token")
        .count()
    )
    hot_keys = sample_counts.filter(F.col("count") > _CROWDED_POSTINGS * _CROWD_SAMPLE)
    hot_keys = broadcast_if_small(hot_keys.select(F.col("token").alias("crowded")))
    is_hot = F.col("token") == F.col("crowded")
    postings = _build_postings(summaries)
    non_skewed = postings.join(hot_keys, is_hot, "left_anti").repartition("token")
    # Aliases, unlike renamed columns, let both sides of the join reuse one shuffle.
    same = {
        name: F.col(f"own.{name}") == F.col(f"other.{name}")
        for name in ("token", *_LINE_KEY)
    }
    # Nearly all pairs fail bounds that depend only on the left line's size, so precompute them once per posting.
    (numerator, denominator), size = threshold.as_integer_ratio(), F.col("size")
    max_size = F.floor(size * denominator / numerator)
    bounds = {
        "smallest": F.floor(size * numerator / denominator),
        "largest": max_size,
        "slack": max_size - size,
    }
    # Nullable bounds would add null filters to only one side of the join, preventing shuffle reuse.
    left = non_skewed.withColumns(
        {name: F.zeroifnull(bound) for name, bound in bounds.items()}
    )
    hamming_distance = F.bit_count(
        F.col("own.all_bits").bitwiseXOR(F.col("other.all_bits"))
    )
    in_bounds = (hamming_distance <= F.col("slack")) & F.col("other.size").between(
        F.col("smallest"), F.col("largest")
    )
    is_candidate = (
        in_bounds
        & _passes_pair_filters(threshold, "own.", "other.")
        & ~(same["doc_id"] & same["line_no"])
    )
    candidates = left.alias("own").join(
        non_skewed.alias("other"), same["token"] & is_candidate, "left_semi"
    )
    return candidates.select(*postings.columns).unionByName(
        postings.join(hot_keys, is_hot, "left_semi")
    )


def _as_other(postings: DataFrame) -> DataFrame:
    return postings.withColumnsRenamed(
        {name: f"other_{name}" for name in postings.columns}
    )


def _symmetric_difference_lower_bound(left: str = "", right: str = "other_") -> Column:
    """Return a lower bound on the size of the symmetric difference of two lines' word sets."""
    all_xor, half_xor = (
        F.col(left + name).bitwiseXOR(F.col(right + name))
        for name in ("all_bits", "half_bits")
    )
    return F.bit_count(all_xor.bitwiseXOR(F.zeroifnull(half_xor))) + F.bit_count(
        F.zeroifnull(half_xor)
    )


def _passes_pair_filters(
    threshold: Fraction, left: str = "", right: str = "other_"
) -> Column:
    """Check the bitmap, length and positional filters on two postings with column prefixes ``left`` and ``right``.

    Similar lines always pass on their first shared word.
    """
    numerator, denominator = threshold.as_integer_ratio()
    size = F.col(left + "size")
    other_size = F.col(right + "size")
    remaining_words = F.least(
        size - F.col(left + "position"), other_size - F.col(right + "position")
    )
    return (
        (
            _symmetric_difference_lower_bound(left, right) * (denominator + numerator)
            <= (size + other_size) * (denominator - numerator)
        )
        & (
            F.least(size, other_size) * denominator
            >= F.greatest(size, other_size) * numerator
        )
        & (
            remaining_words * (denominator + numerator)
            >= (size + other_size) * numerator
        )
    )


def _filter_candidate_pairs(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep posting pairs that pass the filters and whose other line comes earlier."""
    return pairs.filter(_passes_pair_filters(threshold) & _other_is_earlier())


def _other_is_earlier() -> Column:
    doc_id = F.col("doc_id")
    other_doc_id = F.col("other_doc_id")
    return (other_doc_id < doc_id) | (
        (other_doc_id == doc_id) & (F.col("other_line_no") < F.col("line_no"))
    )


def _find_closest_predecessors(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each line with its closest immediate predecessor, by bitmap distance, across salted token partitions."""
    salt = F.pmod(F.xxhash64("token", *_LINE_KEY), F.lit(_SALTS))
    window = Window.partitionBy("token", "salt").orderBy(*_LINE_KEY)
    pairs = postings.withColumn("salt", salt).withColumns(
        {f"other_{c}": F.lag(c).over(window) for c in _POSTING_COLUMNS}
    )
    closest = F.min(
        F.struct(
            _symmetric_difference_lower_bound().alias("apart"),
            *_OTHER_LINE_KEY,
            "size",
            "other_size",
        )
    ).alias("closest")
    return (
        _filter_candidate_pairs(pairs, threshold)
        .groupBy(*_LINE_KEY)
        .agg(closest)
        .select(*_LINE_KEY, "closest.*")
    )


def _get_line_texts(texts: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Look up the ``line`` text for each key in ``line_keys``. Documents with no requested lines are not split."""
    line_numbers = broadcast_if_small(
        line_keys.groupBy("doc_id").agg(F.collect_set("line_no").alias("line_numbers"))
    )
    split_docs = texts.join(line_numbers, "doc_id").withColumn(
        "lines", F.split("text", "\n")
    )
    lines = split_docs.withColumn("line_no", F.explode("line_numbers")).withColumn(
        "line", F.get("lines", "line_no")
    )
    return lines.select(*_LINE_KEY, "line")


def _is_similar(threshold: Fraction) -> Column:
    numerator, denominator = threshold.as_integer_ratio()
    overlap = F.size(
        F.array_remove(F.array_intersect(_split_line(), _split_line("other_line")), "")
    ).cast("long")
    return (
        overlap * (denominator + numerator)
        >= (F.col("size") + F.col("other_size")) * numerator
    )


def _find_lines_with_earlier_match(
    probes: DataFrame, postings: DataFrame, lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the keys of lines in ``probes`` that have a verified earlier match, without materializing pairs.

    Both sides are pruned to postings that have a candidate before the line text is joined in.
    """
    may_match = _other_is_earlier() & _passes_pair_filters(threshold)
    is_candidate = (F.col("token") == F.col("other_token")) & may_match
    probes = materialize(
        probes.join(prevent_broadcast(_as_other(postings)), is_candidate, "left_semi")
    )
    candidates = _as_other(postings).join(
        prevent_broadcast(probes), is_candidate, "left_semi"
    )
    candidates = materialize(candidates.toDF(*postings.columns))
    heads = candidates.groupBy("token").agg(
        F.xxhash64(F.min(F.struct(*_LINE_KEY))).alias("head")
    )
    line_texts = lines.join(
        broadcast_if_small(
            probes.unionByName(candidates).select(*_LINE_KEY).distinct()
        ),
        list(_LINE_KEY),
    )

    def group_by_head(side: DataFrame) -> DataFrame:
        entries = side.join(prevent_broadcast(heads), "token").groupBy(
            *_SUMMARY_COLUMNS, "head"
        )
        entries = entries.agg(
            F.min("position").alias("position"), F.collect_set("token").alias("tokens")
        )
        return entries.join(prevent_broadcast(line_texts), list(_LINE_KEY))

    is_match = F.when(
        may_match & F.arrays_overlap("tokens", "other_tokens"), _is_similar(threshold)
    )
    same_head = F.col("head") == F.col("other_head")
    others = _as_other(group_by_head(candidates))
    return (
        group_by_head(probes)
        .join(prevent_broadcast(others), same_head & is_match, "left_semi")
        .select(*_LINE_KEY)
    )


def _verified(pairs: DataFrame, lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the keys of lines whose exact Jaccard similarity with their paired line meets ``threshold``."""
    joined = pairs.alias("pair")
    for side, key in (("own", _LINE_KEY), ("other", _OTHER_LINE_KEY)):
        join_condition = [
            F.col(f"pair.{pair_col}") == F.col(f"{side}.{line_col}")
            for pair_col, line_col in zip(key, _LINE_KEY)
        ]
        joined = joined.join(prevent_broadcast(lines).alias(side), join_condition)
    text_cols = F.col("own.line"), F.col("other.line").alias("other_line")
    return (
        joined.select("pair.*", *text_cols)
        .filter(_is_similar(threshold))
        .select(*_LINE_KEY)
        .distinct()
    )
