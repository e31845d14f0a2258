"""Frequent category itemsets and sequences, mined with MLlib's PrefixSpan.

PrefixSpan only extends patterns that are already frequent, and supports a maximum pattern length.
FP-growth has no such limit, so a few bulk orders would make it enumerate all their subsets.
"""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from shoptrail.functions.behaviors import is_click, is_order
from shoptrail.functions.text import parse_id_list
from shoptrail.operators.ordering import in_order, session_place
from shoptrail.operators.skew import LookupTable, compute_num_partitions
from shoptrail.sources.workspace import materialize

# Maximum items in a projected database that PrefixSpan processes in one task; larger ones stay distributed.
_MAX_LOCAL_PROJ_DB_SIZE = 500_000


def _compute_min_support_count(total: int, min_support: float, min_count: int) -> int:
    return max(min_count, math.ceil(Fraction(str(min_support)) * total))


def _mine_sequential_patterns(
    sequences: DataFrame, min_freq: int, max_length: int
) -> DataFrame:
    """Return patterns found in at least `min_freq` of the materialized sequences, as flat `items` and `freq`."""
    sequence_count = sequences.count()
    if sequence_count < min_freq:
        return sequences.limit(0).selectExpr("flatten(sequence) as items", "0L as freq")
    # PrefixSpan rounds up when converting minSupport to a count, so set it just below the target.
    prefix_span = PrefixSpan(
        minSupport=(min_freq - 0.5) / sequence_count,
        maxPatternLength=max_length,
        maxLocalProjDBSize=_MAX_LOCAL_PROJ_DB_SIZE,
    )
    repartitioned = sequences.repartition(
        compute_num_partitions(sequences.sparkSession, sequence_count)
    )
    return prefix_span.findFrequentSequentialPatterns(repartitioned).selectExpr(
        "flatten(sequence) as items", "freq"
    )


def frequent_category_sets(
    actions: DataFrame,
    min_support: float = 0.002,
    min_count: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Mine frequent itemsets of up to `max_size` categories from orders."""
    baskets = actions.filter(is_order()).select(
        array_distinct(parse_id_list("order_category_ids")).alias("ids")
    )
    baskets = materialize(
        baskets.filter(size("ids") > 0).select(array("ids").alias("sequence")),
        "baskets",
    )
    total = baskets.count()
    return _mine_sequential_patterns(
        baskets, _compute_min_support_count(total, min_support, min_count), max_size
    ).select(
        array_join(sort_array("items").cast("array<string>"), ",").alias(
            "category_ids"
        ),
        size("items").alias("set_size"),
        col("freq").alias("basket_count"),
        try_divide("freq", lit(total)).alias("support"),
    )


def _compress_click_sequences(clicks: DataFrame) -> DataFrame:
    """Compress each session's click sequence so its maximum length depends only on its distinct categories.

    A new phase begins whenever the session clicks a category for the first time, and only the
    first and last click of each category in each phase are kept. This preserves every pattern of
    up to three categories: a match can always start at a first click, continue at the earliest
    matching click after that, and end at a last click.
    """
    first_clicks = clicks.groupBy("session_id", "category_id").agg(
        F.min("place").alias("place")
    )
    first_clicks = materialize(first_clicks, "category-debuts").withColumn(
        "is_click", lit(False)
    )
    events = first_clicks.unionByName(clicks.withColumn("is_click", lit(True)))
    ordered = in_order(events, ["session_id"], ["place", "is_click"])
    with_phase = ordered.with_earlier_max(
        "phase", when(~col("is_click"), col("place"))
    ).rows
    retained_clicks = (
        with_phase.filter("is_click")
        .groupBy("session_id", "category_id", "phase")
        .agg(array_distinct(array(F.min("place"), F.max("place"))).alias("places"))
        .select(
            "session_id",
            explode("places").alias("place"),
            array("category_id").alias("step"),
        )
    )
    sorted_steps = sort_array(collect_list(struct("place", "step")))["step"]
    sequences = retained_clicks.groupBy("session_id").agg(
        sorted_steps.alias("sequence")
    )
    return sequences.filter(size(array_distinct("sequence")) > 1).select("sequence")


def find_frequent_category_sequences(
    actions: DataFrame, min_support: float = 0.002, min_count: int = 5
) -> DataFrame:
    """Mine frequent sequences of two or three distinct categories from session clicks, allowing gaps."""
    clicks = actions.filter(is_click()).select(
        "session_id",
        col("click_category_id").alias("category_id"),
        session_place().alias("place"),
    )
    total = clicks.select("session_id").distinct().count()
    min_freq = _compute_min_support_count(total, min_support, min_count)
    session_counts = clicks.groupBy("category_id").agg(
        count_distinct("session_id").alias("sessions")
    )
    frequent_categories = LookupTable(
        session_counts.filter(col("sessions") >= min_freq), ["category_id"]
    )
    sequences = materialize(
        _compress_click_sequences(frequent_categories.join(clicks, "left_semi")),
        "click-outlines",
    )
    patterns = _mine_sequential_patterns(sequences, min_freq, 3).filter(
        "size(items) > 1 and items = array_distinct(items)"
    )
    return patterns.select(
        array_join(col("items").cast("array<string>"), ">").alias("journey"),
        size("items").alias("journey_length"),
        col("freq").alias("session_count"),
        try_divide("freq", lit(total)).alias("support"),
    )
