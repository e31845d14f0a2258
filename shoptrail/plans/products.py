"""Queries on products and their orders."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import baskets, orders, products, similarity
from shoptrail.sources.tables import read_actions, read_table


def hot_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per catalog category."""
    return products.category_top_products(
        read_actions(spark, data_dir), read_table(spark, data_dir, "products")
    )


def area_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 products by clicks per sales area, each with the city that contributed the most clicks."""
    cities = read_table(spark, data_dir, "cities")
    catalog = read_table(spark, data_dir, "products")
    return products.area_top_products(read_actions(spark, data_dir), cities, catalog)


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, with confidence and lift."""
    return baskets.find_co_ordered_products(read_actions(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar product pairs by the Jaccard similarity of the sessions that clicked them."""
    return similarity.find_similar_products(read_actions(spark, data_dir))


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders containing products that the user did not pay for within 24 hours."""
    return orders.unpaid_orders(read_actions(spark, data_dir))


def order_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each ordered product to the user's last click on it before the order."""
    return orders.attribute_orders_to_last_click(read_actions(spark, data_dir))
