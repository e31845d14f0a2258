"""Approximate queries that accept a small, bounded error in exchange for low cost at scale."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import sketches
from shoptrail.sources.tables import read_actions, write_table
from shoptrail.sources.workspace import create_work_path


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and overall distinct users who clicked each category, from stored daily sketches."""
    daily_sketches = sketches.build_daily_reach_sketches(read_actions(spark, data_dir))
    return sketches.estimate_reach_from_sketches(
        write_table(daily_sketches, create_work_path(spark, "reach-sketches"))
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of categories."""
    return sketches.estimate_audience_overlap(read_actions(spark, data_dir))


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: products that account for at least 0.2% of all clicks."""
    return sketches.find_heavy_hitter_products(read_actions(spark, data_dir))


def approx_hop_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hop duration quantiles for each step of the main path."""
    return sketches.estimate_hop_time_quantiles(read_actions(spark, data_dir))
