import pytest
from pyspark.sql.functions import spark_partition_id

from shoptrail.operators.skew import (
    BROADCAST_LIMIT_SETTING,
    LookupTable,
    explode_range,
    salted_join,
)
from tests.builders import assert_same_rows


def make_skewed_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "case id % 3 when 0 then 6 when 1 then id % 500 end as key", "id"
    )


def get_max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_lookup_join_matches_plain_join(request, session, how):
    spark = request.getfixturevalue(session)
    df = make_skewed_df(spark, 3000)
    lookup_df = spark.range(0, 600, 3).selectExpr("id as key", "array(id) as payload")
    assert_same_rows(
        LookupTable(lookup_df, ["key"]).join(df, how), df.join(lookup_df, "key", how)
    )


def test_lookup_over_broadcast_limit_distributes_hot_key_across_partitions(
    spark_without_broadcasts,
):
    spark = spark_without_broadcasts.newSession()
    spark.conf.set(BROADCAST_LIMIT_SETTING, "100000")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    lookup_df = spark.range(500).selectExpr("id as key", "repeat('x', 1000) as payload")
    assert (
        get_max_partition_fraction(
            LookupTable(lookup_df, ["key"]).join(
                make_skewed_df(spark, 60_000).coalesce(1)
            )
        )
        < 0.25
    )


def test_salted_join_matches_plain_join_and_handles_skew_on_either_side(
    spark_without_broadcasts,
):
    spark = spark_without_broadcasts.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    left_df = spark.range(900).selectExpr(
        "case id % 3 when 0 then 5 when 1 then 2 else id end as key", "id as a"
    )
    right_df = spark.range(600).selectExpr(
        "case id % 3 when 0 then 5 when 1 then 8 else id end as key", "id as b"
    )
    joined_df = salted_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert get_max_partition_fraction(joined_df) < 0.2


def test_explode_range_distributes_large_range_across_partitions(spark):
    df = spark.createDataFrame(
        [("long", 10_001), ("short", 2), ("none", 0)], "name string, n int"
    )
    exploded_df = explode_range(df, "i", "n", ["name"], stretch=100)
    expected = [("long", 10_001, i) for i in range(1, 10_002)] + [
        ("short", 2, 1),
        ("short", 2, 2),
    ]
    assert_same_rows(exploded_df, expected)
    assert get_max_partition_fraction(exploded_df) < 0.3
