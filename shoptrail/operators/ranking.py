"""Ranking and top-N operators that avoid sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from shoptrail.operators.ordering import in_order
from shoptrail.schema import COUNT_COLUMNS
from shoptrail.sources.workspace import materialize


def popularity_sort_keys(tie_breaker: str) -> list[Column]:
    """Return ascending sort keys that rank by most clicks, then most orders, then most payments."""
    return [*(-col(name) for name in COUNT_COLUMNS), col(tie_breaker)]


def most_frequent_value(value_col: str, count_col: str) -> Column:
    """Return an aggregate that picks the non-NULL value with the highest count, or the smallest such value on a tie."""
    return min_by(
        value_col, when(col(value_col).isNotNull(), struct(-col(count_col), value_col))
    )


def get_top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows with their rank in `place`. Each task emits only its local top `n`."""
    top_n = df.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
    # With a single partition, the generated IDs are consecutive and start at 0.
    return top_n.select(
        (monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
    )


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `n` rows of each group with their rank in `rank_col`.

    Spark also applies the `row_number` limit before the shuffle (by default for `n` up to 1,000),
    so each task shuffles at most `n` rows per group, even for very large groups.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= n)


def rank_all(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], stored: bool = False
) -> DataFrame:
    """Add each row's rank within its group as a bigint `place`. Sort keys are ascending and must not tie.

    Set `stored` to skip materialization when the input is read directly from storage.
    """
    keyed = (df if stored else materialize(df, "ranking")).withColumn(
        "_rank_key", struct(*order)
    )
    return (
        in_order(keyed, keys, ["_rank_key"])
        .with_position("place")
        .rows.drop("_rank_key")
    )
