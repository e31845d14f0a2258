"""Split an ordered corpus into chunks of consecutive documents, each small enough for one Python UDF call."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    floor,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from shoptrail.llm.corpus import doc_id
from shoptrail.operators.skew import get_shuffle_partitions

# Per-row overhead added to the text size, so that a chunk of empty texts is also bounded.
_ROW_BYTES = 64
_MAX_RANGES = 2**15
_SAMPLES_PER_RANGE = 16


def _sample_range_bounds(
    df: DataFrame, key: str, size: Column, range_bytes: int
) -> list[int]:
    """Return boundary keys that split `df` into ranges of similar size, using deterministic hash-based sampling."""
    total_bytes = df.agg(F.sum(size)).first()[0] or 0
    bytes_per_sample = (
        max(range_bytes, total_bytes // _MAX_RANGES) // _SAMPLES_PER_RANGE + 1
    )
    n_samples = floor(
        (pmod(xxhash64(key), lit(bytes_per_sample)) + size) / bytes_per_sample
    )
    bounds, samples_in_range = [], 0
    for value, count in sorted(
        df.filter(n_samples > 0).select(key, n_samples).collect()
    ):
        if samples_in_range >= _SAMPLES_PER_RANGE:
            bounds.append(value)
            samples_in_range = 0
        samples_in_range += count
    return bounds


def _range_index(key: Column, bounds: Sequence[int]) -> Column:
    """Count the sorted `bounds` that are less than or equal to `key`, using binary search."""
    bounds_array = from_json(lit(str(list(bounds))), "array<bigint>")
    steps = array(
        *(lit(2**power) for power in reversed(range(len(bounds).bit_length() + 1)))
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)


def assign_chunks(docs: DataFrame, position: Column, chunk_bytes: int) -> DataFrame:
    """Assign each document to a chunk, returning (doc_id, text, position, range_no, stretch_no).

    The chunk key (range_no, stretch_no) increases with `position`, with ties broken by doc_id and text.
    `position` must be a non-null bigint. A chunk holds at most `chunk_bytes` of text plus one row. The
    texts are shuffled once, by range, and grouping by the chunk key needs no further shuffle. Unlike
    Spark's range partitioning, the boundaries depend only on the data.
    """
    # Compute sizes first so that sampling the bounds shuffles no text, even if `position` needs a shuffle.
    with_size = docs.withColumn(
        "_bytes", zeroifnull(octet_length("text")).cast("bigint") + _ROW_BYTES
    )
    df = with_size.select(doc_id(), "text", position.alias("position"), "_bytes")
    size = col("_bytes")
    bounds = _sample_range_bounds(df, "position", size, chunk_bytes * 3 // 4)
    range_window = Window.partitionBy("range_no").orderBy("position", "doc_id", "text")
    cumulative = range_window.rowsBetween(Window.unboundedPreceding, 0)
    with_range = df.withColumn("range_no", _range_index(col("position"), bounds))
    # Assign ranges to partitions round-robin, since hash partitioning on so few keys would cause skew.
    balanced = with_range.repartitionById(
        get_shuffle_partitions(docs.sparkSession), "range_no"
    )
    return balanced.withColumn(
        "stretch_no", floor((F.sum(size).over(cumulative) - size) / chunk_bytes)
    ).drop("_bytes")
