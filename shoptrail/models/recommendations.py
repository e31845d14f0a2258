"""Recommendations of products that a user has not clicked yet.

A product's score is the probability that the user visits its category, times the product's share
of that category's audience. The first factor is the user's session count per category, smoothed
with a prior from all users. Scores therefore follow popularity within each category, and across
all categories the user never visited. Candidates can thus be taken from the top of a few
popularity-ranked pools (the `shelf` column), without scoring each user against the whole catalogue.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr

from shoptrail.functions.behaviors import with_marker
from shoptrail.models.holdout import is_training
from shoptrail.operators.products import product_clicks
from shoptrail.operators.ranking import (
    most_frequent_value,
    rank_all,
    get_top_n_per_group,
)
from shoptrail.operators.skew import (
    LookupTable,
    aggregate_with_bounded_memory,
    explode_range,
    repartition_for_memory,
)
from shoptrail.operators.users import signed_in
from shoptrail.sources.workspace import materialize

# Each product belongs to its category's candidate pool and to the global pool, 'shop'.
_CANDIDATE_POOLS_EXPR = "explode(array(string(category), 'shop')) as shelf"
_RANKS_PER_TASK = 1000


def _build_product_category_lookup(clicks: DataFrame) -> LookupTable:
    """Map each product to its most frequently logged `category`."""
    counts = clicks.groupBy("product_id", "logged_category").agg(count("*").alias("n"))
    return LookupTable(
        counts.groupBy("product_id").agg(
            most_frequent_value("logged_category", "n").alias("category")
        ),
        ["product_id"],
    )


def _build_candidate_pools(seen_products: DataFrame) -> LookupTable:
    """Rank each pool's products by popularity, with their shares of the pool and global audiences."""
    popularity = seen_products.groupBy("product_id", "category").agg(
        count("*").alias("users")
    )
    pool_products = popularity.selectExpr("product_id", "users", _CANDIDATE_POOLS_EXPR)
    audiences = LookupTable(
        seen_products.selectExpr(_CANDIDATE_POOLS_EXPR)
        .groupBy("shelf")
        .agg(count("*").alias("audience")),
        ["shelf"],
    )
    global_audience = audiences.table.agg(F.max("audience")).scalar()
    ranked = audiences.join(
        rank_all(pool_products, ["shelf"], [-col("users"), col("product_id")])
    ).select(
        "shelf",
        "place",
        "product_id",
        expr("users / audience").alias("shelf_share"),
        (col("users") / global_audience).alias("shop_share"),
    )
    return LookupTable(ranked, ["shelf", "place"])


def recommend_products(
    actions: DataFrame, cutoff: str, n: int = 10, prior_visits: float = 20.0
) -> DataFrame:
    """Return the top `n` unseen products for each user with clicks before `cutoff`, trained on those clicks.

    The global popularity prior has the same weight as `prior_visits` of the user's own category visits.
    """
    clicks = product_clicks(signed_in(actions)).filter(is_training(cutoff))
    logged_category = with_marker("click_category_id").alias("logged_category")
    clicks = clicks.select(
        "seq", "user_id", "session_id", "product_id", logged_category
    )
    distinct_clicks = aggregate_with_bounded_memory(
        clicks, ["user_id", "session_id", "product_id"], count("*").alias("n")
    )
    clicks = materialize(
        _build_product_category_lookup(clicks).join(
            materialize(distinct_clicks.drop("n"), "distinct-clicks")
        ),
        "training-clicks",
    )
    seen_products = materialize(clicks.drop("session_id").distinct(), "seen-products")

    count_aggs = count_distinct("session_id").alias("visits"), count_distinct(
        "product_id"
    ).alias("products")
    user_category_counts = aggregate_with_bounded_memory(
        clicks, ["user_id", "category"], *count_aggs
    )
    # Fetch n more products than the user has clicked in each pool, which always covers its top n unseen ones.
    user_pools = (
        user_category_counts.selectExpr("*", _CANDIDATE_POOLS_EXPR)
        .groupBy("user_id", "shelf")
        .agg(F.sum("visits").alias("visits"), (F.sum("products") + n).alias("depth"))
    )
    user_pools = materialize(user_pools, "browsed-shelves")
    ranks = explode_range(
        user_pools, "place", "depth", ["user_id", "shelf"], _RANKS_PER_TASK
    )
    rank_count = user_pools.agg(F.sum("depth")).first()[0] or 0
    # A product is in at most two pools, so each (user, product) key has at most two rows.
    pool_candidates = repartition_for_memory(
        _build_candidate_pools(seen_products).join(ranks, count=rank_count),
        rank_count,
        "user_id",
        "product_id",
    )
    raw_score = expr(
        "if(shelf = 'shop', 0, visits) * shelf_share"
    ) + prior_visits * col("shop_share")
    candidates = (
        pool_candidates.groupBy("user_id", "product_id")
        .agg(F.max(raw_score).alias("appeal"))
        .join(seen_products, ["user_id", "product_id"], "left_anti")
    )
    top_products = get_top_n_per_group(
        candidates, ["user_id"], [desc("appeal"), col("product_id")], n
    )
    score = (col("appeal") / (col("visits") + prior_visits)).alias("score")
    return top_products.join(user_pools.filter("shelf = 'shop'"), "user_id").select(
        "user_id", "place", "product_id", score
    )
