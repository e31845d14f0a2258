"""Check that segmented windows match standard windows and split skewed groups across segments."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, lead, row_number, when

from shoptrail.operators.ordering import SEGMENT_COLUMN, in_order
from shoptrail.operators.ranking import (
    most_frequent_value,
    rank_all,
    get_top_n_per_group,
    get_top_n,
)
from shoptrail.operators.skew import sample_by_hash
from tests.builders import assert_same_rows, collect_rows

# SQL expressions that derive each row's group key and time from `id`.
DISTRIBUTIONS = {
    "a third in one group": ("if(id % 3 = 0, -1, id % 400)", "hash(id) % 50"),
    "all in one group and one second": ("0L", "0"),
    "groups of one": ("id", "0"),
    "a huge group without a key": ("if(id % 2 = 0, null, id % 7)", "id % 5"),
}


def make_df_with_distribution(spark, distribution, num_rows):
    group_expr, time_expr = DISTRIBUTIONS[distribution]
    return spark.range(num_rows, numPartitions=5).selectExpr(
        f"{group_expr} as g", f"{time_expr} as t", "id", "hash(id, 1) % 4 as v"
    )


@pytest.mark.parametrize("size", [40, 6000])
@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_segmented_windows_match_standard_windows(spark, shape, size):
    df = make_df_with_distribution(spark, shape, size)
    window = Window.partitionBy("g").orderBy("t", "id")
    sparse_id = when(col("id") % 97 == 5, col("id"))
    expected = df.select(
        "*",
        lead("id").over(window),
        row_number().over(window) == 1,
        row_number().over(window),
        F.max(sparse_id).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    ordered = (
        in_order(df, ["g"], ["t", "id"])
        .with_next(next_id="id")
        .with_first_flag("is_first")
    )
    assert_same_rows(
        ordered.with_position("position").with_earlier_max("greatest", sparse_id).rows,
        expected,
    )


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_row_numbering_within_shuffle_matches_standard_windows(spark, shape):
    df = make_df_with_distribution(spark, shape, 6000)
    window = Window.partitionBy("g").orderBy("t", "id")
    expected = df.select("*", lead("id").over(window), row_number().over(window))
    assert_same_rows(
        in_order(df, ["g"], ["t", "id"]).numbered("position", next_id="id"), expected
    )


@pytest.mark.parametrize("kept", ["true", "v = 0", "id % 90 = 0"])
def test_runs_span_short_and_filtered_out_segments(spark, kept):
    df = make_df_with_distribution(spark, "a third in one group", 3000)
    expected_run = collect_list("id").over(
        Window.partitionBy("g").orderBy("t", "id").rowsBetween(0, 4)
    )
    actual = in_order(df, ["g"], ["t", "id"]).runs("run", "id", 5, among=expr(kept))
    assert_same_rows(actual, df.filter(kept).withColumn("run", expected_run))


@pytest.mark.parametrize(
    "shape", ["a third in one group", "all in one group and one second"]
)
def test_segment_size_is_bounded_under_skew(spark, shape):
    segment_counts = (
        in_order(make_df_with_distribution(spark, shape, 200_000), ["g"], ["t", "id"])
        .segmented.groupBy("g", SEGMENT_COLUMN)
        .count()
    )
    assert segment_counts.agg(F.max("count")).first()[0] < 200_000 / 25


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(500_000)
    sampled = collect_rows(sample_by_hash(df, 500))
    assert 125 < len(sampled) <= 500
    assert sampled == collect_rows(sample_by_hash(df.repartition(3), 500))


@pytest.mark.parametrize("keys", [[], ["g"]])
def test_rank_all_matches_row_number(spark, keys):
    df = make_df_with_distribution(spark, "a third in one group", 3000)
    order_by = [-col("v"), col("id")]
    expected = df.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    assert_same_rows(rank_all(df, keys, order_by), expected)


def test_top_n_breaks_ties_by_last_sort_key(spark):
    df = spark.createDataFrame(
        [("a", 5, 2), ("a", 5, 1), ("a", 9, 3), ("b", 1, 4)], "g string, n int, id int"
    )
    order_by = [desc("n"), col("id")]
    assert collect_rows(get_top_n(df, order_by, 2)) == [(1, "a", 9, 3), (2, "a", 5, 1)]
    assert_same_rows(
        get_top_n_per_group(df, ["g"], order_by, 2),
        [("a", 9, 3, 1), ("a", 5, 1, 2), ("b", 1, 4, 1)],
    )


def test_most_frequent_value_ignores_nulls_and_breaks_ties_by_smallest(spark):
    counts = spark.createDataFrame(
        [(None, 9), (7, 3), (4, 3), (1, 2)], "value int, n int"
    )
    assert counts.agg(most_frequent_value("value", "n")).first()[0] == 4
