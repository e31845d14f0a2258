"""Market basket analysis of products that are ordered together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    size,
    sort_array,
    struct,
)

from shoptrail.functions.behaviors import is_present
from shoptrail.functions.text import parse_id_list
from shoptrail.operators.skew import LookupTable, explode_range
from shoptrail.sources.workspace import materialize

# Up to this size a basket's products are paired directly, at a bounded cost per product.
MAX_SMALL_BASKET_SIZE = 32


def get_distinct_baskets(actions: DataFrame, field: str) -> DataFrame:
    """Return the distinct non-empty id sets in `field` as sorted `items`, with their frequency as `copies`."""
    items = sort_array(array_distinct(parse_id_list(field))).alias("items")
    baskets = actions.filter(is_present(field)).groupBy(items)
    return baskets.agg(F.min("seq").alias("basket"), count("*").alias("copies")).filter(
        size("items") > 0
    )


def _generate_product_pairs(groups: DataFrame) -> DataFrame:
    """Pair each of the first `leading` products in a group's `items` with every subsequent product."""
    return (
        explode_range(groups, "i", "leading", ["basket"], stretch=MAX_SMALL_BASKET_SIZE)
        .selectExpr(
            "basket",
            "copies",
            "items[i - 1] as one",
            "explode(slice(items, i + 1, size(items))) as other",
        )
        .selectExpr(
            "basket",
            "copies",
            "least(one, other) as product_a",
            "greatest(one, other) as product_b",
        )
    )


def _find_shared_product_groups(
    rare_entries: DataFrame, entries: DataFrame
) -> DataFrame:
    """Find the groups of rare products in each large basket that also co-occur in another basket."""
    other_entries = entries.selectExpr("product_id", "basket as other_basket")
    other_entries = LookupTable(
        rare_entries.select("product_id").distinct(), ["product_id"]
    ).join(other_entries, "left_semi")
    # The join also matches each basket with itself, which yields the group of all its rare products.
    overlaps = materialize(
        rare_entries.join(other_entries, "product_id")
        .groupBy("basket", "copies", "other_basket")
        .agg(sort_array(collect_list("product_id")).alias("items"))
        .filter(size("items") > 1)
        .selectExpr("basket", "copies", "items", "basket = other_basket as is_whole")
        .distinct(),
        "basket-overlaps",
    )
    # Use that full group instead when it generates fewer pairs than the overlaps combined.
    pairing_strategy = overlaps.groupBy("basket").agg(
        expr("sum(if(is_whole, -1, 1) * pow(size(items), 2)) > 0").alias("is_whole")
    )
    return overlaps.join(pairing_strategy, ["basket", "is_whole"]).withColumn(
        "leading", size("items")
    )


def find_co_ordered_products(actions: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return the product pairs that co-occur in at least `min_baskets` orders, with confidence and lift.

    A bulk order of n products generates n * n / 2 pairs, nearly all of which occur nowhere else, so
    each product in a large basket uses the cheaper of two exact strategies. If its basket count is
    at least this basket's size, it is paired directly within the basket. Otherwise it is joined to
    its few other baskets and paired only with the products that also co-occur with it there.
    """
    if min_baskets < 2:
        raise ValueError("min_baskets must be at least 2")
    baskets = materialize(get_distinct_baskets(actions, "order_product_ids"), "baskets")
    entries = baskets.select(
        "basket",
        "copies",
        size("items").alias("width"),
        explode("items").alias("product_id"),
    )
    counts = entries.groupBy("product_id").agg(F.sum("copies").alias("basket_count"))
    counts = LookupTable(
        counts.filter(col("basket_count") >= min_baskets), ["product_id"]
    )
    is_rare = expr(
        f"width > {MAX_SMALL_BASKET_SIZE} and copies = 1 and basket_count < width"
    )
    entries = materialize(
        counts.join(entries.filter("width > 1")).withColumn("is_rare", is_rare),
        "basket-entries",
    )

    baskets_common_first = entries.groupBy("basket", "copies").agg(
        sort_array(collect_list(struct("is_rare", "product_id")))["product_id"].alias(
            "items"
        ),
        count_if(~col("is_rare")).cast("int").alias("leading"),
    )
    rare_pairs = _generate_product_pairs(
        _find_shared_product_groups(entries.filter("is_rare"), entries)
    ).distinct()
    pairs = (
        _generate_product_pairs(baskets_common_first)
        .unionByName(rare_pairs)
        .groupBy("product_a", "product_b")
        .agg(F.sum("copies").alias("pair_count"))
        .filter(col("pair_count") >= min_baskets)
    )
    pairs = materialize(pairs, "product-pairs")
    for side in ("a", "b"):
        pairs = counts.renamed(
            product_id=f"product_{side}", basket_count=f"count_{side}"
        ).join(pairs)
    total_baskets = baskets.agg(F.sum("copies").cast("double")).scalar()
    return pairs.select(
        "product_a",
        "product_b",
        "pair_count",
        "count_a",
        "count_b",
        expr("pair_count / count_a").alias("confidence_ab"),
        expr("pair_count / count_b").alias("confidence_ba"),
        (col("pair_count") * total_baskets / expr("double(count_a) * count_b")).alias(
            "lift"
        ),
    )
