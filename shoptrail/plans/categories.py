"""Queries that count and rank product categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.jobs.reports import write_category_report
from shoptrail.jobs.totals import CategoryTotals
from shoptrail.operators import categories, funnels, patterns
from shoptrail.schema import BEHAVIOR_FIELDS
from shoptrail.sources.tables import read_actions, read_table
from shoptrail.sources.workspace import materialize, create_work_path


def _count_by_behavior(actions: DataFrame) -> list[DataFrame]:
    return [
        categories.count_behavior_by_category(actions, behavior)
        for behavior in BEHAVIOR_FIELDS
    ]


def click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per category."""
    return categories.count_behavior_by_category(read_actions(spark, data_dir), "click")


def order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order entries per category."""
    return categories.count_behavior_by_category(read_actions(spark, data_dir), "order")


def payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payment entries per category."""
    return categories.count_behavior_by_category(
        read_actions(spark, data_dir), "payment"
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, orders and payments per category in a single pass."""
    return categories.category_counts(read_actions(spark, data_dir))


def join_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, orders and payments separately, then join the counts on category."""
    return categories.join_counts(*_count_by_behavior(read_actions(spark, data_dir)))


def union_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, orders and payments separately, then union the counts and sum by category."""
    return categories.sum_category_counts(
        *_count_by_behavior(read_actions(spark, data_dir))
    )


def sort_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories and look up their names."""
    return categories.rank_categories(
        category_counts(spark, data_dir), read_table(spark, data_dir, "categories")
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories in the action table."""
    return categories.top_categories(category_counts(spark, data_dir))


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text report of the top 10 categories in the action table."""
    ranking = materialize(top_categories(spark, data_dir), "ranking")
    return write_category_report(ranking, create_work_path(spark, "category-report"))


def merge_category_counts(
    spark: SparkSession, data_dir: str, recent_from: str = "2024-03-04"
) -> DataFrame:
    """Update stored totals incrementally: load older dates, then recent dates, then replay the recent batch."""
    actions = read_actions(spark, data_dir)
    is_recent = col("action_date") >= recent_from
    totals_table = CategoryTotals(spark, create_work_path(spark, "category-totals"))
    for date_filter in (~is_recent, is_recent, is_recent):
        totals_table.add_days(actions.filter(date_filter))
    return totals_table.totals()


def hot_categories_by_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories by distinct users per behavior, so repeated actions cannot skew the ranking."""
    ranking = categories.top_categories(
        categories.count_category_users(read_actions(spark, data_dir))
    )
    return ranking.withColumnsRenamed(
        {f"{behavior}_count": f"{behavior}_users" for behavior in BEHAVIOR_FIELDS}
    )


def hot_categories_without_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories after deduplicating actions and excluding crawler sessions."""
    return categories.get_clean_top_categories(read_actions(spark, data_dir))


def daily_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories per day, with their rank on the previous day."""
    return categories.get_daily_top_categories(read_actions(spark, data_dir))


def city_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories per city."""
    return categories.get_top_categories_by_city(
        read_actions(spark, data_dir), read_table(spark, data_dir, "cities")
    )


def hot_category_top_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sessions by click count for each of the top 10 categories."""
    return categories.get_top_category_sessions(read_actions(spark, data_dir))


def category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct sessions over a cube of date, area and category."""
    return categories.category_cube(
        read_actions(spark, data_dir), read_table(spark, data_dir, "cities")
    )


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's rolling 7-day click count with that of the preceding 7 days."""
    return categories.category_trend(read_actions(spark, data_dir))


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each stage of the click, order and payment funnel per category."""
    return funnels.category_funnel(read_actions(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of categories that are ordered together."""
    return patterns.frequent_category_sets(read_actions(spark, data_dir))


def frequent_category_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent sequences of two or three categories clicked within a session."""
    return patterns.find_frequent_category_sequences(read_actions(spark, data_dir))
