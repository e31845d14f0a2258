"""Queries that filter, classify, explode and validate individual actions."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.exports import export_feeds
from shoptrail.operators import behaviors, quality
from shoptrail.sources.tables import read_actions, read_table, write_table
from shoptrail.sources.workspace import create_work_path


def classify_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every action as a click, order, payment or search."""
    return behaviors.classify(read_actions(spark, data_dir)).select(
        "seq", "session_id", "page_id", "behavior"
    )


def click_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category click actions."""
    return behaviors.filter_by_behavior(read_actions(spark, data_dir), "click")


def order_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order actions."""
    return behaviors.filter_by_behavior(read_actions(spark, data_dir), "order")


def payment_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment actions."""
    return behaviors.filter_by_behavior(read_actions(spark, data_dir), "payment")


def order_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each order into one row per entry in its category list."""
    return behaviors.explode_behavior_categories(read_actions(spark, data_dir), "order")


def payment_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each payment into one row per entry in its category list."""
    return behaviors.explode_behavior_categories(
        read_actions(spark, data_dir), "payment"
    )


def split_actions_by_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write separate feeds of clicks, orders and payments."""
    feeds = export_feeds(
        read_actions(spark, data_dir), create_work_path(spark, "feeds")
    )
    return feeds.select("seq", "feed", "session_id", "category_ids", "product_ids")


def category_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each category that an action clicked, ordered or paid for."""
    events = behaviors.explode_category_events(read_actions(spark, data_dir))
    return events.select("seq", "entry_no", "behavior", "category_id")


def purchase_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order or payment line item, with its category and product."""
    return behaviors.purchase_entries(read_actions(spark, data_dir))


def dedupe_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered actions and write the resulting table."""
    return write_table(
        quality.first_deliveries(read_actions(spark, data_dir)),
        create_work_path(spark, "deduplicated"),
    )


def action_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write actions that violate data quality rules to a review directory, and return the rules each one violates."""
    violations = write_table(
        quality.find_rule_violations(read_actions(spark, data_dir)),
        create_work_path(spark, "review"),
    )
    return violations.select("seq", "rule_name")


def late_action_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actions that arrived out of order within their session, and how late they were."""
    return quality.find_late_actions(read_actions(spark, data_dir))


def catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicked products that are missing from the catalog or listed under a different category."""
    return quality.catalog_mismatches(
        read_actions(spark, data_dir), read_table(spark, data_dir, "products")
    )
