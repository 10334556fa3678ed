"""Predefined queries that run each corpus operator on its full input table in a data directory.

Queries that write files use a new directory under ``spark.checkpoint.dir``. The tokenizer is loaded from the
directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm.decontamination import build_contamination_report
from tickertone.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tickertone.llm.line_dedup import remove_similar_lines
from tickertone.llm.mixing import assign_cyclic_weights, plan_mix
from tickertone.llm.phrase_index import write_index
from tickertone.llm.quality import score_quality
from tickertone.llm.simhash import find_near_duplicate_groups
from tickertone.llm.token_files import read_token_files, write_token_files
from tickertone.llm.tokenizing import (
    BroadcastTokenizer,
    count_tokens,
    broadcast_tokenizer,
)
from tickertone.llm.vector_search import quantise, find_top_inner_products
from tickertone.llm.warc import read_records, resolve_revisits, write_archives
from tickertone.runtime import new_scratch_path
from tickertone.sources.tables import table_path

QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
LINE_SIMILARITY_THRESHOLD = 0.8
BENCHMARK_WINDOW = 10
VECTOR_SCALE = 1024
NUM_NEIGHBORS = 10
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT kind, id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY kind, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), passages AS (
    SELECT id::VARCHAR AS item, run FROM runs WHERE kind = 'item' AND len(run) = least(size, 10)
), hit_words AS (
    SELECT d.id, item, unnest(range(place, place + len(p.run))) AS word_no
    FROM runs d JOIN passages p ON d.word = p.run[1] AND d.run[:len(p.run)] = p.run WHERE kind = 'document'
), hits AS (
    SELECT id, count(DISTINCT word_no) AS words_hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS item_list
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(item_list, '')) AS items_sha256, words_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE kind = 'document'
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on positive labels with 20% of the documents held out."""
    is_holdout = _in_fold(0, 5)
    trusted_docs = read_corpus_table(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & ~is_holdout
    )
    scores, _ = score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        trusted_docs,
        learn_from=~is_holdout,
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id among its near-duplicates."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, token count and checksum."""
    return write_and_digest_tokens(read_corpus_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are near-duplicates of an earlier line in the corpus."""
    return remove_similar_lines(
        read_corpus_table(spark, data_dir, "documents"),
        threshold=LINE_SIMILARITY_THRESHOLD,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 25% of the documents held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, train_language_model(docs))
    return predictions.select(
        "doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items they match."""
    index = write_index(
        read_corpus_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "phrase-index"),
    )
    report = build_contamination_report(
        index, read_corpus_table(spark, data_dir, "benchmark"), window=BENCHMARK_WINDOW
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for each embedding whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return find_top_inner_products(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), NUM_NEIGHBORS
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(docs, _tokenizer(docs)).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix, including repeats."""
    sampled_words = F.col("size") * F.col("copies")
    plan = plan_source_mix(read_corpus_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives and read back each page's record."""
    path = new_scratch_path(spark, "web-archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), path)
    resolved = resolve_revisits(read_records(spark, path))
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the language identification model, excluding the holdout set."""
    return fit_language_model(docs.filter(~_is_language_holdout()))


def plan_source_mix(docs: DataFrame) -> DataFrame:
    """Plan the data mix using the default source weights, budget and epoch limit."""
    return plan_mix(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget_share=BUDGET_RATIO,
        max_epochs=MAX_EPOCHS,
    )


def write_and_digest_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write the documents' token files, and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    path = path or new_scratch_path(docs.sparkSession, "token-files")
    write_token_files(docs, path, _tokenizer(docs), end_id=EOS_TOKEN_ID)
    n_tokens = (F.length("ids") / 4).cast("long")
    tokens_df = read_token_files(docs.sparkSession, path)
    return tokens_df.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def _tokenizer(docs: DataFrame) -> BroadcastTokenizer:
    return broadcast_tokenizer(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _is_language_holdout() -> Column:
    return _in_fold(2, 4)


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold
