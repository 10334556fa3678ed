"""Mix sources according to target weights, using only DataFrame functions.

Each source is assigned a target size. It contributes as many full epochs as fit, and the remainder is a
weighted sample without replacement (Efraimidis and Spirakis, 2006): each document gets an exponential random key
divided by its quality, and documents are taken in key order until the target is reached. The ordering is
range-partitioned, so large sources are spread over many tasks and the number of sources is unbounded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.staging import (
    left_join_skewed,
    drop_null_ids,
    broadcast_if_small,
    hashed_uniform,
)
from tickertone.operators.ordering import number_rows, running_totals
from tickertone.runtime import materialize, stage

# Ensures that even the lowest-quality document has a non-zero sampling probability.
_MIN_QUALITY = 0.01


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def prose_quality(text: Column) -> Column:
    """Return a cheap quality weight in [0, 1] that falls steeply with the share of ASCII capitals, digits and symbols."""
    return F.pow(
        F.try_divide(
            F.octet_length(F.regexp_replace(text, r"[!-`{-~]+", "")),
            F.octet_length(text),
        ),
        4,
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(),
        [F.col("source").asc_nulls_last()],
        "place",
        start=0,
    ).rows
    weight = F.array(*[F.lit(float(value)) for value in weights])[
        (F.col("place") % len(weights)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each document.

    A budget of ``budget_share`` times the corpus size is allocated to sources by their ``weights``. Each target is
    capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. Each source's output
    is within half a document of its target. ``size`` defaults to :func:`word_count` and ``quality`` to
    :func:`prose_quality`. Null is treated as a regular source, and sources with no positive weight or no words
    contribute nothing. Sampling ties are broken by ``doc_id``, and duplicate rows are each counted and sampled.
    """
    size = (
        word_count(F.col("text")) if size is None else F.zeroifnull(size).cast("long")
    )
    quality = F.greatest(
        prose_quality(F.col("text")) if quality is None else quality,
        F.lit(_MIN_QUALITY),
    )
    sample_key = -F.log(hashed_uniform(seed, "doc_id")) / quality
    doc_sizes = stage(
        drop_null_ids(docs).select(
            "doc_id", "source", size.alias("size"), sample_key.alias("key")
        ),
        "mix-sizes",
    )
    cumulative = running_totals(doc_sizes, ["source"], ["key", "doc_id"], ["size"])
    targets = _compute_source_targets(
        doc_sizes, weights, budget_share, max_epochs
    ).select(_null_safe_source_key(), "target")
    with_targets = left_join_skewed(
        cumulative.select("*", _null_safe_source_key()), targets, "source_key", "doc_id"
    )

    target = F.zeroifnull("target")
    epochs = F.zeroifnull(F.floor(F.try_divide(target, "size_total")))
    remainder = target - epochs * F.col("size_total")
    is_sampled = F.col("size_so_far") - F.col("size") / 2 < remainder
    return with_targets.select(
        "doc_id",
        "source",
        "size",
        F.col("size_total").alias("source_size"),
        target.alias("target"),
        (epochs + is_sampled.cast("int")).cast("int").alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its planned ``copies``. Rows that share an id all use the maximum for that id."""
    copies = broadcast_if_small(
        plan.filter(F.col("copies") > 0)
        .groupBy("doc_id")
        .agg(F.max("copies").alias("copies"))
    )
    with_copies = docs.select("doc_id", F.struct("*").alias("document")).join(
        copies, "doc_id"
    )
    return with_copies.select(
        "document", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("document.*")


def _null_safe_source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.struct("source").alias("source_key")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute the ``target`` size of each source with a positive weight by water-filling.

    Each target is the source's weight times a common level, up to its cap. Sources reach their caps in order of
    cap / weight. Assuming that exactly the sources before a given one are capped yields a lower bound on the level.
    The bound is tight for one source, so the level is the maximum of these bounds.
    """
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .select("*", _null_safe_source_key())
    )
    sources = materialize(sources.join(source_weights, "source_key", "left"))
    budget = budget_share * (sources.agg(F.sum("size")).first()[0] or 0)
    cap = F.col("size") * max_epochs
    weighted = sources.filter(F.col("weight") > 0).select(
        "source", "weight", cap.alias("cap"), (cap / F.col("weight")).alias("full_at")
    )
    totals = running_totals(weighted, [], ["full_at", "source"], ["cap", "weight"])
    capped_size = F.col("cap_so_far") - F.col("cap")
    uncapped_weight = F.col("weight_total") - F.col("weight_so_far") + F.col("weight")
    level = (
        totals.agg(F.max((budget - capped_size) / uncapped_weight)).first()[0] or 0.0
    )
    return weighted.select(
        "source",
        F.least(F.col("cap").cast("double"), F.col("weight") * level).alias("target"),
    )
