"""Mixing sources to target weights, with DataFrame operations only.

Each document gets a sort key by hashing its id. A source is repeated for as many full epochs as its
budget allows, and the remainder is filled from its documents in key order, to the exact word count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shoptrail.llm.corpus import deduplicate_by_id, text_or_empty, word_count
from shoptrail.llm.working import store
from shoptrail.operators.ranking import rank_all

# Keys are uniformly distributed, so their top bits range-partition even the largest source evenly without sampling.
_RANGE_BITS = 12
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return (doc_id, source, size) after `deduplicate_by_id`. `size` is the word count, or 0 for a NULL text."""
    return store(
        deduplicate_by_id(docs).select(
            "doc_id", "source", word_count(text_or_empty()).alias("size")
        ),
        "sizes",
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `pattern` round-robin to the sources in code point order, NULL last."""
    order = [isnull("source"), coalesce("source", lit(""))]
    ranked = rank_all(sizes.select("source").distinct(), [], order)
    weights = array(*(lit(float(weight)) for weight in pattern))
    return ranked.select(
        "source",
        get(weights, ((col("place") - 1) % len(pattern)).cast("int")).alias("weight"),
    )


def _join_by_source(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join on `source` and any extra `keys`, using null-safe equality."""
    aliases = {key: f"other_{key}" for key in ("source", *keys)}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )


def source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Return (source, source_size, target), allocating `share` of the total size across sources by weight.

    Each target is capped at `max_epochs` times the source size, and the excess is redistributed to the
    other sources by weight. A source without a positive weight gets a target of 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = store(
        _join_by_source(totals, weights).withColumn(
            "weight", greatest("weight", lit(0.0))
        ),
        "sources",
    )
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    # Water-filling: the words per unit of weight increase with each capped source. Iterate until no more are capped.
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "source", "source_size", least(weight * scale, cap).alias("target")
            )
        scale = next_scale


def _with_prefix_sum(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add `before`, the total size of the source's documents with lower keys, using a two-level prefix sum.

    Targets are joined to documents on (source, key_range) to avoid join skew from a hot source.
    """
    keyed = sizes.withColumn("key", xxhash64("doc_id", lit(seed)))
    keyed = keyed.withColumn("key_range", shiftright("key", 64 - _RANGE_BITS))

    def sum_preceding(*order_by: str, partition_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - col("size")

    totals = keyed.groupBy("source", "key_range").agg(F.sum("size").alias("size"))
    starts = totals.select(
        "source",
        "key_range",
        sum_preceding("key_range", partition_by=["source"]).alias("range_start"),
    )
    doc_offsets = keyed.withColumn(
        "before", sum_preceding("key", "doc_id", partition_by=["source", "key_range"])
    )
    doc_offsets = _join_by_source(
        doc_offsets, _join_by_source(starts, targets), "key_range"
    )
    return doc_offsets.withColumn("before", col("before") + col("range_start"))


def plan_mix(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Compute how much of each document to sample, as (doc_id, size, source_size, target, taken, source).

    `sizes` may be in words, as in `document_sizes`, or tokens. `taken` includes repeats and sums to
    each source's rounded target. The plan is deterministic for a given seed, regardless of partitioning.
    """
    doc_offsets = _with_prefix_sum(
        sizes, source_targets(sizes, weights, share, max_epochs), seed
    )
    doc_offsets = doc_offsets.withColumn("budget", F.round("target").cast("bigint"))
    full_epochs = expr("budget div greatest(source_size, 1)")
    partial_epoch_size = expr(
        "least(size, greatest(budget % greatest(source_size, 1) - before, 0))"
    )
    sampled_size = full_epochs * col("size") + partial_epoch_size
    return doc_offsets.select(
        "doc_id", "size", "source_size", "target", sampled_size.alias("taken"), "source"
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a word-based plan, returning one row per document per sampled epoch, with the columns of `docs`.

    The document that exhausts a source's budget is truncated after the last word that fits. Documents
    with no words consume no budget and are dropped.
    """
    rows = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    sampled = rows.join(
        plan.filter("taken > 0").select("doc_id", "size", "taken"), "doc_id"
    )
    epochs = sampled.withColumn(
        "left", explode(sequence("taken", lit(1), -col("size")))
    )
    truncated_text = array_join(
        F.slice(split("row.text", _WORD_END_PATTERN), 1, col("left").cast("int")), ""
    )
    text = when(col("left") < col("size"), truncated_text).otherwise(col("row.text"))
    return epochs.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
