"""Queries that train models on the action table. Predictions cover dates on or after `cutoff`."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models import (
    anomalies,
    embeddings,
    forecast,
    keywords,
    next_page,
    recommendations,
    segments,
    session_orders,
)
from shoptrail.sources.tables import read_actions

DEFAULT_CUTOFF = "2024-03-04"


def session_order_model(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict whether a session will place an order, based on its first three actions."""
    return session_orders.score_sessions(read_actions(spark, data_dir), cutoff)


def next_page_model(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict a visitor's next page from the session history."""
    return next_page.predict_next_pages(read_actions(spark, data_dir), cutoff)


def keyword_category_model(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the target category of a search keyword."""
    return keywords.predict_categories(read_actions(spark, data_dir), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend 10 unseen products to each user."""
    return recommendations.recommend_products(read_actions(spark, data_dir), cutoff)


def category_click_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each category's daily clicks over a 7-day horizon."""
    return forecast.forecast_clicks(read_actions(spark, data_dir), cutoff)


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their activity."""
    return segments.segment_users(read_actions(spark, data_dir))


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train product embeddings so that products browsed together have similar vectors."""
    return embeddings.product_embeddings(read_actions(spark, data_dir))


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each session from its action rate, page paths and behavior."""
    return anomalies.detect_anomalous_sessions(read_actions(spark, data_dir))
