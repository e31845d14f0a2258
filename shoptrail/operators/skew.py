"""Data skew handling: hot key detection, partition sizing and salted joins."""

import copy
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from shoptrail.sources.workspace import materialize

SAMPLES_PER_PARTITION = 32
MAX_SAMPLE_ROWS = 2**18
# A key sampled this often accounts for roughly an eighth of an average shuffle partition, or more.
HOT_KEY_SAMPLES = 4
_ROWS_PER_TASK = 1_000_000
# This many full action rows take about 160 MB in a hash table or a sort.
_ROWS_IN_MEMORY = 500_000

BROADCAST_LIMIT_SETTING = "spark.shoptrail.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count for stages that AQE cannot resize.

    Uses one partition per core, or more for large inputs, capped at the configured shuffle partitions.
    """
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, rows // _ROWS_PER_TASK),
    )


def compute_memory_bounded_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count for an in-memory stage. It scales with the row count, regardless of session config."""
    return max(compute_num_partitions(spark, rows), -(-rows // _ROWS_IN_MEMORY))


def repartition_for_memory(
    rows: DataFrame, num_buffered_rows: int, *keys: str | Column
) -> DataFrame:
    """Repartition by key for a stage that holds `num_buffered_rows` rows in memory across all its tasks.

    Spark sizes tasks by compressed bytes, a poor predictor of the memory that a hash table or a sort needs.
    """
    return rows.repartition(
        compute_memory_bounded_partitions(rows.sparkSession, num_buffered_rows), *keys
    )


def get_max_sample_size(spark: SparkSession) -> int:
    """Return the sample size used for partitioning decisions. It scales with cluster size, not data size."""
    return (
        min(2 * SAMPLES_PER_PARTITION * get_shuffle_partitions(spark), MAX_SAMPLE_ROWS)
        - 1
    )


def sample_by_hash(rows: DataFrame, limit: int) -> DataFrame:
    """Return a uniform sample of at most `limit` rows from distinct input. It affects partitioning, never results.

    Sampling by hash is deterministic, so task retries and re-evaluations select the same rows.
    """
    stride = rows.agg(floor(F.count("*") * 2 / limit) + 1).scalar()
    row_hash = xxhash64(*rows.columns)
    return (
        rows.filter(pmod(row_hash, stride) == 0)
        .orderBy(row_hash, *rows.columns)
        .limit(limit)
    )


def explode_range(
    rows: DataFrame, name: str, end_col: str, keys: Sequence[str], stretch: int
) -> DataFrame:
    """Repeat each row with column `name` running from 1 to the value of `end_col`.

    Long ranges are distributed across tasks in chunks of `stretch` values. `keys` should uniquely identify a row.
    """
    chunk_starts = explode(expr(f"sequence(1, {end_col}, {stretch})"))
    return (
        rows.filter(col(end_col) > 0)
        .withColumn("_start", chunk_starts)
        .repartition(get_shuffle_partitions(rows.sparkSession), *keys, "_start")
        .withColumn(
            name,
            explode(
                expr(f"sequence(_start, least(_start + {stretch - 1}, {end_col}))")
            ),
        )
        .drop("_start")
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hot keys with their salt counts in `_salts`. The sample size bounds the number of keys."""
    sample_counts = (
        sample_by_hash(rows, get_max_sample_size(rows.sparkSession))
        .groupBy(*keys)
        .agg(F.count("*").alias("_salts"))
    )
    return sample_counts.filter(col("_salts") >= HOT_KEY_SAMPLES)


def aggregate_with_bounded_memory(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group and aggregate distinct rows by high-cardinality keys. The input is scanned more than once.

    When keys rarely repeat, map-side aggregation saves nothing and holds a whole input split in memory, so rows
    are repartitioned first. Only the few hot keys are aggregated map-side, so they do not overload a single task.
    """
    key_hash = xxhash64(*keys)
    hot_hashes = [
        row[0]
        for row in _find_hot_keys(
            rows.withColumn("_digest", key_hash).drop(*keys), ["_digest"]
        ).collect()
    ]
    non_hot_agg = (
        repartition_for_memory(
            rows.filter(~key_hash.isin(hot_hashes)), rows.count(), *keys
        )
        .groupBy(*keys)
        .agg(*aggregates)
    )
    return (
        non_hot_agg.unionByName(
            rows.filter(key_hash.isin(hot_hashes)).groupBy(*keys).agg(*aggregates)
        )
        if hot_hashes
        else non_hot_agg
    )


def _salt(
    skewed: DataFrame, other: DataFrame, hot_keys: DataFrame, name: str
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each hot-key row in `skewed`, and replicate the matching rows of `other` for every salt."""
    keys = hot_keys.drop("_salts").columns
    num_salts = coalesce("_salts", lit(1))

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.join(broadcast(hot_keys), keys, "left")
            .withColumn(name, salt)
            .drop("_salts")
        )

    row_salt = pmod(F.hash(*skewed.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return with_salt(skewed, row_salt), with_salt(other, all_salts)


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames of distinct rows, salting join keys that are hot on either or both sides."""
    left_hot_keys = _find_hot_keys(left, keys)
    right_hot_keys = _find_hot_keys(right, keys)
    left, right = _salt(left, right, left_hot_keys, "_row")
    right, left = _salt(right, left, right_hot_keys, "_column")
    return left.join(right, [*keys, "_row", "_column"]).drop("_row", "_column")


def _estimate_size_in_bytes(table: DataFrame) -> int:
    row_size = lit(8 * (len(table.columns) + 1))
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_size += coalesce(octet_length(field.name), lit(0))
        elif not isinstance(field.dataType, AtomicType):
            # A nested number takes eight bytes in memory and at least two characters in JSON.
            row_size += 4 * coalesce(octet_length(to_json(field.name)), lit(0))
    return table.agg(F.sum(row_size)).first()[0] or 0


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _is_small(table: DataFrame) -> bool:
    return _estimate_size_in_bytes(table) < get_broadcast_threshold(table.sparkSession)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast a materialized table if it is small. A large one is shuffled, so the join keys must not be skewed."""
    return broadcast(table) if _is_small(table) else table


class LookupTable:
    """A lookup table with few rows per key, for joining to data whose keys may be heavily skewed.

    The table is materialized and its size estimated once. If it is small, it is broadcast. Otherwise
    hot keys are salted across several tasks, and only their lookup rows are replicated.
    Set `stored` to skip materialization when the table is read directly from storage.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], stored: bool = False):
        self.keys = list(keys)
        self.table = table if stored else materialize(table, "lookup")
        self._is_small = _is_small(self.table)

    def derived(self, table: DataFrame, keys: Sequence[str]) -> Self:
        """Return a lookup on a derived table, reusing this one's size check. The derived table must not be larger."""
        lookup = copy.copy(self)
        lookup.table, lookup.keys = table, list(keys)
        return lookup

    def renamed(self, **renames: str) -> Self:
        """Return a copy of this lookup with the given columns renamed."""
        return self.derived(
            self.table.withColumnsRenamed(renames),
            [renames.get(key, key) for key in self.keys],
        )

    def join(
        self, rows: DataFrame, how: str = "inner", count: int | None = None
    ) -> DataFrame:
        """Join with `rows` on the left. Salts are hashed from all columns, so the rows should be distinct.

        Pass the row count as `count` to bound the number of rows that each task sorts.
        """
        if self._is_small:
            return rows.join(broadcast(self.table), self.keys, how)
        salted, replicated = _salt(
            rows, self.table, _find_hot_keys(rows, self.keys), "_salt"
        )
        if count is not None:
            salted, replicated = (
                repartition_for_memory(side, count, *self.keys, "_salt")
                for side in (salted, replicated)
            )
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")
