"""Activity metrics, retention cohorts and profiles for signed-in users."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from shoptrail.functions.behaviors import behavior_counts, is_order
from shoptrail.functions.times import action_day, week_start
from shoptrail.operators.ordering import SESSION_ORDER, in_order, session_place
from shoptrail.operators.sessions import parse_action_times
from shoptrail.operators.skew import LookupTable
from shoptrail.schema import NULL_TEXT_SENTINEL, COUNT_COLUMNS

WEEK_DAYS = 7
MONTH_DAYS = 30
ACTIVITY_COUNTS = ("search_count", *COUNT_COLUMNS)


def signed_in(actions: DataFrame) -> DataFrame:
    return actions.filter(isnotnull("user_id"))


def has_valid_session_id() -> Column:
    """Check that the session ID is not a missing-value placeholder, which unrelated users would share."""
    return ~col("session_id").isin("", NULL_TEXT_SENTINEL)


def resolve_guest_user_ids(actions: DataFrame) -> DataFrame:
    """Add `resolved_user_id` so that user-level analyses include guest actions before and between logins.

    `resolved_from` records the source of the ID, in order of precedence: the action's "own" user, the
    session's nearest "earlier" signed-in action, its nearest "later" one, or "none".
    """
    session_user_id = when(has_valid_session_id(), col("user_id"))
    login = when(session_user_id.isNotNull(), struct(*SESSION_ORDER, "user_id"))
    forward_filled = (
        in_order(actions, ["session_id"], SESSION_ORDER)
        .with_earlier_max("_login", login)
        .rows
    )
    first_users = actions.filter(session_user_id.isNotNull()).groupBy("session_id")
    first_users = first_users.agg(
        min_by("user_id", session_place()).alias("_first_user")
    )
    sources = {
        "own": col("user_id"),
        "earlier": col("_login.user_id"),
        "later": col("_first_user"),
    }
    resolved_from = coalesce(
        *(when(user.isNotNull(), name) for name, user in sources.items()), lit("none")
    )
    stitched = LookupTable(first_users, ["session_id"]).join(forward_filled, "left")
    return stitched.select(
        *actions.drop("resolved_user_id", "resolved_from").columns,
        coalesce(*sources.values()).alias("resolved_user_id"),
        resolved_from.alias("resolved_from"),
    )


def _get_user_active_days(actions: DataFrame) -> DataFrame:
    """Return one row per user and valid `day`, so per-user windows are bounded by the number of days."""
    dated_actions = (
        signed_in(actions).withColumn("day", action_day()).filter(isnotnull("day"))
    )
    return dated_actions.groupBy("user_id", "day").agg(
        bool_or(is_order()).alias("ordered")
    )


def active_users(actions: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active users, and new users, for every day with activity.

    On each date, a user is counted once, through their latest active day on or before that date.
    This reduces the rolling distinct counts to plain sums.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_to_next = datediff(lead("day").over(user_window), "day")
    activity_intervals = (
        _get_user_active_days(actions)
        .select(
            "day",
            least(days_to_next, lit(MONTH_DAYS)).alias("stands_for"),
            lag("day").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("day", "stands_for", "is_new")
        .agg(count("*").alias("users"))
    )
    days_since_active = col("age")

    def count_users_where(condition: Column) -> Column:
        return F.sum(when(condition, col("users")).otherwise(0))

    return (
        activity_intervals.withColumn(
            "age", explode(sequence(lit(0), col("stands_for") - 1))
        )
        .groupBy(date_add("day", days_since_active).cast("string").alias("action_date"))
        .agg(
            count_users_where(days_since_active == 0).alias("daily_users"),
            count_users_where(days_since_active < WEEK_DAYS).alias("weekly_users"),
            F.sum("users").alias("monthly_users"),
            count_users_where((days_since_active == 0) & col("is_new")).alias(
                "new_users"
            ),
        )
        .filter("daily_users > 0")
    )


def retention_cohorts(actions: DataFrame) -> DataFrame:
    """Group users into cohorts by first active week, and compute weekly retention and ordering users."""
    user_weeks = (
        _get_user_active_days(actions)
        .groupBy("user_id", week_start(col("day")).alias("week"))
        .agg(bool_or("ordered").alias("ordered"))
        .withColumn("cohort", F.min("week").over(Window.partitionBy("user_id")))
    )
    cohort_weeks = user_weeks.groupBy("cohort", "week").agg(
        count("*").alias("active_users"), count_if("ordered").alias("ordering_users")
    )
    # All members are active in the cohort's first week, so the maximum weekly count is the cohort size.
    with_cohort_size = cohort_weeks.withColumn(
        "cohort_size", F.max("active_users").over(Window.partitionBy("cohort"))
    )
    return with_cohort_size.select(
        col("cohort").cast("string").alias("cohort_week"),
        (datediff("week", "cohort") / WEEK_DAYS).cast("int").alias("week_no"),
        "cohort_size",
        "active_users",
        "ordering_users",
        (col("active_users") / col("cohort_size")).alias("retention"),
    )


def user_profiles(actions: DataFrame) -> DataFrame:
    """Build a mergeable profile per user. `last_seen` holds the latest known city and its timestamp."""
    timestamped_city = when(
        isnotnull("city_id"), struct("action_time", "seq", "city_id")
    )
    return (
        parse_action_times(signed_in(actions))
        .groupBy("user_id")
        .agg(
            F.min("action_time").alias("first_time"),
            F.max("action_time").alias("last_time"),
            F.max(timestamped_city).alias("last_seen"),
            *behavior_counts(),
        )
    )


def merge_profiles(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two `user_profiles` tables. The result does not depend on load order."""
    return (
        existing.unionByName(incoming)
        .groupBy("user_id")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.max("last_seen").alias("last_seen"),
            *(F.sum(name).alias(name) for name in ACTIVITY_COUNTS),
        )
    )
