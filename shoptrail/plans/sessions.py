"""Session and user analytics queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shoptrail.jobs.backfill import split_loads_by_arrival
from shoptrail.jobs.totals import UserProfiles
from shoptrail.jobs.upkeep import DatePartitionedActions
from shoptrail.operators import search, sessions, users, visits
from shoptrail.sources.tables import read_actions, write_table
from shoptrail.sources.workspace import create_work_path


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the session summary table: user, entry and exit page, duration and counts per behaviour."""
    return write_table(
        sessions.session_summary(read_actions(spark, data_dir)),
        create_work_path(spark, "sessions"),
    )


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of sessions, actions and order rate by session length."""
    return sessions.compute_session_length_distribution(read_actions(spark, data_dir))


def crawler_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions flagged as crawlers by their action rate."""
    return sessions.crawler_sessions(read_actions(spark, data_dir))


def sample_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all actions for a deterministic 10% sample of sessions and return one row per sampled session."""
    sample_df = write_table(
        sessions.sample_sessions(read_actions(spark, data_dir)),
        create_work_path(spark, "sample"),
    )
    return sample_df.groupBy("session_id").agg(
        count("*").alias("action_count"), F.min("seq").alias("first_seq")
    )


def visits_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sessions into visits at inactivity gaps longer than 30 minutes."""
    return visits.split_sessions_into_visits(read_actions(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per hour."""
    return visits.compute_hourly_peak_sessions(read_actions(spark, data_dir))


def search_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search count, click-through rate and most-clicked category per keyword."""
    return search.search_click_through(read_actions(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active users and new users for each date."""
    return users.active_users(read_actions(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into cohorts by first active week and count active and ordering users per week."""
    return users.retention_cohorts(read_actions(spark, data_dir))


def upsert_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user profiles from an initial load, then upsert a second load twice to exercise idempotency."""
    first_load_df, second_load_df = split_loads_by_arrival(
        read_actions(spark, data_dir), 2
    )
    profile_store = UserProfiles(spark, create_work_path(spark, "user-profiles"))
    for load_df, load_name in (
        (first_load_df, "first"),
        (second_load_df, "second"),
        (second_load_df, "second"),
    ):
        profile_store.add_load(load_df, load_name)
    return profile_store.profiles()


def keyword_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a spelling correction table mapping rare keywords to much more frequent ones at edit distance 1."""
    return write_table(
        search.keyword_corrections(read_actions(spark, data_dir)),
        create_work_path(spark, "corrections"),
    )


def stitch_guest_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute guest actions to the logged-in user of the same session and write the result."""
    stitched_df = write_table(
        users.resolve_guest_user_ids(read_actions(spark, data_dir)),
        create_work_path(spark, "stitched"),
    )
    return stitched_df.select("seq", "session_id", "resolved_user_id", "resolved_from")


def erase_dormant_users(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-02-19"
) -> DataFrame:
    """Delete users last active before `cutoff` from a stored copy of the actions and return row counts by date."""
    table = DatePartitionedActions(spark, create_work_path(spark, "dated-actions"))
    table.add(read_actions(spark, data_dir))
    erased_counts_df, _ = table.erase_dormant(cutoff)
    retained_counts_df = (
        table.actions().groupBy("action_date").agg(count("*").alias("kept_count"))
    )
    return erased_counts_df.join(retained_counts_df, "action_date", "left").fillna(0)
