"""Queries on page transitions (hops), conversion rates and funnels."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.backfill import split_loads_by_arrival
from shoptrail.jobs.hop_counts import HopCounts
from shoptrail.jobs.reports import write_conversion_report
from shoptrail.operators import conversion, funnels, hops
from shoptrail.sources.tables import read_actions, read_table
from shoptrail.sources.workspace import create_work_path


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's pages in time order, in chunks of up to 1,000."""
    return hops.session_paths(read_actions(spark, data_dir))


def session_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each action with the next action in its session."""
    return hops.session_hops(read_actions(spark, data_dir))


def path_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hops that match a step of the main path."""
    transitions = hops.get_page_transitions(read_actions(spark, data_dir))
    return hops.path_hops(transitions).select("session_id", "seq", *conversion.HOP_KEYS)


def path_page_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actions on the source page of any main path step."""
    return conversion.path_page_actions(read_actions(spark, data_dir))


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views of the source page of each main path step."""
    return conversion.page_views(path_page_actions(spark, data_dir))


def hop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hops by source and destination page."""
    return hops.hop_counts(hops.get_page_transitions(read_actions(spark, data_dir)))


def hop_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and conversion rate of every hop on the site."""
    return conversion.compute_site_hop_rates(read_actions(spark, data_dir))


def conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text report of main path conversion rates from the action table."""
    rates = conversion.compute_path_conversion(read_actions(spark, data_dir))
    return write_conversion_report(rates, create_work_path(spark, "conversion-report"))


def session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute path conversion, counting at most one conversion per session and step."""
    return conversion.compute_session_conversion(read_actions(spark, data_dir))


def incremental_hop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hop counts for an initial batch, update them with a second batch, then replay the second batch."""
    first_batch, second_batch = split_loads_by_arrival(read_actions(spark, data_dir), 2)
    counts_table = HopCounts(spark, create_work_path(spark, "hop-counts"))
    counts_table.add_load(first_batch, "first")
    initial_counts = counts_table.counts().withColumnRenamed("hop_count", "first_count")
    counts_table.add_load(second_batch, "second")
    counts_table.add_load(second_batch, "second")
    return initial_counts.join(
        counts_table.counts(), list(conversion.HOP_KEYS), "full"
    ).fillna(0)


def conversion_without_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute path conversion after deduplicating actions and excluding crawler sessions."""
    return conversion.compute_clean_path_conversion(read_actions(spark, data_dir))


def conversion_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute path conversion with 95% confidence intervals that treat sessions, not views, as independent."""
    return conversion.conversion_intervals(read_actions(spark, data_dir))


def conversion_ignoring_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute path conversion, counting consecutive actions on the same page as a single view."""
    return conversion.conversion_ignoring_reloads(read_actions(spark, data_dir))


def hot_category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute path conversion for the sessions that clicked each of the top 10 categories."""
    return conversion.compute_top_category_conversion(read_actions(spark, data_dir))


def stored_path_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion for each step of every path in the `page_paths` table."""
    page_paths = read_table(spark, data_dir, "page_paths")
    return conversion.compute_stored_path_conversion(
        read_actions(spark, data_dir), page_paths
    )


def daily_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily path conversion, flagging steps significantly below their trailing 7-day baseline."""
    return conversion.compute_daily_conversion(read_actions(spark, data_dir))


def area_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute path conversion per sales area, alongside the site-wide rate."""
    return conversion.compute_area_conversion(
        read_actions(spark, data_dir), read_table(spark, data_dir, "cities")
    )


def strict_path_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main path funnel, requiring consecutive steps starting from its first page."""
    return funnels.compute_strict_funnel(read_actions(spark, data_dir))


def ordered_path_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions that reach each main path step in order, allowing other pages in between."""
    return funnels.compute_ordered_funnel(read_actions(spark, data_dir))


def path_dropoff_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top destinations of visitors who drop off the main path."""
    return conversion.get_top_dropoff_destinations(read_actions(spark, data_dir))


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, entries, exits, bounces and dwell time per page."""
    return hops.page_engagement(read_actions(spark, data_dir))


def top_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 four-page sequences by session count."""
    return hops.get_top_page_sequences(read_actions(spark, data_dir))
