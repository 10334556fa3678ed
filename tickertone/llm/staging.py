"""Shared column expressions and helpers for joining lookup tables of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.runtime import materialize

# Broadcast threshold for lookup tables, measured as the total size of their rows serialized to JSON.
BROADCAST_BYTES = 32 << 20

_SALTS = 256


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop documents with a null ``doc_id``."""
    return docs.filter(F.col("doc_id").isNotNull())


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null text with an empty string."""
    return drop_null_ids(docs).select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table and hint a broadcast join if it fits the threshold, or a sort-merge join otherwise."""
    materialized = materialize(lookup)
    return (
        F.broadcast(materialized)
        if _fits_broadcast_threshold(materialized)
        else prevent_broadcast(materialized)
    )


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast. Use this for tables that grow with the corpus.

    Spark estimates a stored table's size from its files, which underestimates highly compressible near-duplicate rows.
    """
    return rows.hint("merge")


def left_join_skewed(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join ``rows``, which may be heavily skewed on ``key``, to a lookup table with one row per key.

    A small lookup is broadcast. Otherwise the rows are salted by a hash of ``salt_by``, and each lookup row is
    replicated only to the salts that occur for its key.
    """
    materialized = materialize(lookup)
    if _fits_broadcast_threshold(materialized):
        return rows.join(F.broadcast(materialized), key, "left")
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(_SALTS)))
    salted_lookup = (
        salted.select(key, "_salt")
        .distinct()
        .join(prevent_broadcast(materialized), key)
    )
    return salted.join(prevent_broadcast(salted_lookup), [key, "_salt"], "left").drop(
        "_salt"
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is null or appears in ``excluded``, leaving the columns unchanged."""
    excluded_ids = broadcast_if_small(
        excluded.select(F.col("doc_id").alias("unwanted_id"))
    )
    return drop_null_ids(docs).join(
        excluded_ids, F.col("doc_id") == excluded_ids["unwanted_id"], "left_anti"
    )


def hashed_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the columns and seed to a deterministic pseudo-random value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 12) + 0.5) / 2.0**52


def _fits_broadcast_threshold(df: DataFrame) -> bool:
    return (
        df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= BROADCAST_BYTES
