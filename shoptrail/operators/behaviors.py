"""Transformations that classify and filter actions by behaviour and explode their id lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    when,
)

from shoptrail.functions.behaviors import behavior as first_behavior
from shoptrail.functions.behaviors import is_present
from shoptrail.functions.text import split_id_list
from shoptrail.schema import BEHAVIOR_FIELDS


def classify(actions: DataFrame) -> DataFrame:
    """Add a `behavior` column with the action's first matching behaviour: click, order, payment or search."""
    return actions.withColumn("behavior", first_behavior())


def filter_by_behavior(actions: DataFrame, behavior: str) -> DataFrame:
    """Return the actions matching `behavior` ("click", "order" or "payment"), even if they also match others."""
    category_field, _ = BEHAVIOR_FIELDS[behavior]
    return actions.filter(is_present(category_field))


def build_behavior_feeds(actions: DataFrame) -> DataFrame:
    """Return one row per action and matching behaviour (`feed`), with its category and product ids as strings."""
    feed_structs = [
        struct(
            when(is_present(category_field), behavior).alias("feed"),
            col(category_field).cast("string").alias("category_ids"),
            col(product_field).cast("string").alias("product_ids"),
        )
        for behavior, (category_field, product_field) in BEHAVIOR_FIELDS.items()
    ]
    return actions.select("*", inline(array(*feed_structs))).filter(isnotnull("feed"))


def _behavior_categories_expr(behavior: str) -> Column:
    """Build a struct of the behaviour name and its category ids as strings, or NULL if the action does not match."""
    field, _ = BEHAVIOR_FIELDS[behavior]
    ids = (
        array(col(field).cast("string"))
        if behavior == "click"
        else split_id_list(field)
    )
    return when(
        is_present(field), struct(lit(behavior).alias("behavior"), ids.alias("ids"))
    )


def explode_behavior_categories(actions: DataFrame, behavior: str) -> DataFrame:
    """Explode the actions matching `behavior` into one row per category, adding `entry_no` and `category_id`."""
    entries = posexplode(_behavior_categories_expr(behavior)["ids"]).alias(
        "entry_no", "category_id"
    )
    return (
        filter_by_behavior(actions, behavior)
        .select("*", entries)
        .withColumn("entry_no", col("entry_no") + 1)
    )


def explode_category_events(
    actions: DataFrame, exclusive: bool = True, keep_others: bool = False
) -> DataFrame:
    """Return one row per click and per order or payment entry, adding `behavior`, `entry_no` and `category_id`.

    An action should match one behaviour. If it matches several, `exclusive` keeps only the first of
    click, order and payment; otherwise all are kept. With `keep_others`, an action without any
    category is retained as one row with a NULL `category_id`.
    """
    behavior_structs = [
        _behavior_categories_expr(behavior) for behavior in BEHAVIOR_FIELDS
    ]
    selected_behavior = (
        coalesce(*behavior_structs) if exclusive else explode(array(*behavior_structs))
    )
    explode_fn = posexplode_outer if keep_others else posexplode
    return (
        actions.withColumn("counted", selected_behavior)
        .select(
            *actions.columns,
            "counted.behavior",
            explode_fn("counted.ids").alias("entry_no", "category_id")
        )
        .withColumn("entry_no", col("entry_no") + 1)
    )


def purchase_entries(actions: DataFrame) -> DataFrame:
    """Return one row per order or payment entry, pairing category and product ids by position.

    Lists of different lengths cannot be paired reliably, so their `product_id` is NULL.
    """
    purchase_structs = [
        struct(
            lit(behavior).alias("behavior"),
            split_id_list(category_field).alias("categories"),
            split_id_list(product_field).alias("products"),
        )
        for behavior, (category_field, product_field) in BEHAVIOR_FIELDS.items()
        if behavior != "click"
    ]
    lengths_match = size("products") == size("categories")
    return (
        actions.select("seq", "user_id", inline(array(*purchase_structs)))
        .withColumn("products", when(lengths_match, col("products")).otherwise(array()))
        .select(
            "seq",
            "behavior",
            "user_id",
            posexplode(arrays_zip("categories", "products")),
        )
        .select(
            "seq",
            "behavior",
            (col("pos") + 1).alias("entry_no"),
            "user_id",
            col("col.categories").alias("category_id"),
            col("col.products").alias("product_id"),
        )
    )
