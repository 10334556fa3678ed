"""Detection and removal of training documents that contain benchmark passages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm.phrase_index import (
    find_passages,
    get_indexed_documents,
    write_index,
)
from tickertone.llm.staging import exclude_documents
from tickertone.runtime import new_scratch_path


def build_contamination_report(
    index: DataFrame, benchmark: DataFrame, *, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and the sorted matching ``item_ids`` for each indexed document.

    ``n_hit`` counts the words covered by any passage from :func:`find_passages`. Null text has no words, and
    duplicate documents each get a row. Duplicate benchmark items count once. Items with a null id contribute to
    ``n_hit`` but are omitted from ``item_ids``.
    """
    preceding = (
        Window.partitionBy("doc_id")
        .orderBy("first_word", "end_word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_word_count = F.col("end_word") - F.greatest(
        "first_word", F.max("end_word").over(preceding)
    )
    hits = (
        find_passages(index, benchmark, window=window, slop=slop)
        .withColumn("new_words", F.greatest(new_word_count, F.lit(0)))
        .groupBy("doc_id")
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    defaults = {
        "n_hit": F.zeroifnull("n_hit"),
        "item_ids": F.coalesce("item_ids", F.array()),
    }
    return (
        get_indexed_documents(index).join(hits, "doc_id", "left").withColumns(defaults)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that contain any benchmark passage."""
    index = write_index(docs, new_scratch_path(docs.sparkSession, "phrase-index"))
    passages = find_passages(index, benchmark, window=window, slop=slop)
    return exclude_documents(docs, passages.select("doc_id").distinct())
