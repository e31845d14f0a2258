"""Test pair mining on groups with hundreds of millions of pairs, too many to enumerate in a test run."""

from shoptrail.operators.baskets import find_co_ordered_products
from shoptrail.operators.patterns import find_frequent_category_sequences
from shoptrail.operators.similarity import find_similar_products
from tests.builders import make_action, make_actions_df, assert_same_rows

LARGE_GROUP_SIZE = 40_000


def order(*product_ids):
    return make_action(order_product_ids=",".join(map(str, product_ids)))


def test_bulk_orders_generate_only_pairs_shared_with_other_orders(spark):
    rows = [
        order(*range(LARGE_GROUP_SIZE)),
        order(*range(LARGE_GROUP_SIZE - 2, 2 * LARGE_GROUP_SIZE)),
        order(5, 6),
    ]
    rows += [order(product_id) for product_id in range(LARGE_GROUP_SIZE)]
    pairs_df = find_co_ordered_products(make_actions_df(spark, rows)).select(
        "product_a", "product_b", "pair_count"
    )
    assert_same_rows(
        pairs_df, [(5, 6, 2), (LARGE_GROUP_SIZE - 2, LARGE_GROUP_SIZE - 1, 2)]
    )


def test_crawlers_clicking_every_product_generate_no_candidate_pairs(spark):
    crawler_df = spark.range(2 * LARGE_GROUP_SIZE).selectExpr(
        "concat('crawler', id % 2) as session_id", "id div 2"
    )
    single_click_df = spark.range(4 * LARGE_GROUP_SIZE).selectExpr(
        "string(id)", "id div 4"
    )
    co_click_df = spark.createDataFrame([("both", 7), ("both", 8)])
    clicks_df = (
        crawler_df.union(single_click_df)
        .union(co_click_df)
        .toDF("session_id", "click_product_id")
    )
    assert_same_rows(find_similar_products(clicks_df), [(7, 8, 3, 3 / 11)])


def test_finds_category_sequences_in_middle_of_large_session(spark):
    category_expr = (
        "case id when 150000 then 3 else id div 200000 + 1 end as click_category_id"
    )
    clicks_df = spark.range(300_000).selectExpr(
        "'crawler' as session_id", "'' as action_time", "id as seq", category_expr
    )
    sequences_df = find_frequent_category_sequences(clicks_df, min_count=1).select(
        "journey"
    )
    assert_same_rows(
        sequences_df, [("1>2",), ("1>3",), ("3>1",), ("3>2",), ("1>3>2",), ("3>1>2",)]
    )
