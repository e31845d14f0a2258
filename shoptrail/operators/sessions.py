"""Session-level operators. A session consists of all actions with the same raw `session_id`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from shoptrail.functions.behaviors import behavior_counts, is_order
from shoptrail.functions.times import action_epoch_seconds, format_epoch_seconds
from shoptrail.operators.ordering import session_place
from shoptrail.operators.skew import LookupTable, aggregate_with_bounded_memory

# This many actions in one clock minute is too fast for a human user.
CRAWLER_ACTIONS_PER_MINUTE = 30


def parse_action_times(actions: DataFrame) -> DataFrame:
    """Parse action times into epoch seconds in `at`, dropping rows without a valid timestamp."""
    # Parsing inside a generator blocks predicate pushdown, which would parse each timestamp twice.
    return actions.withColumn("at", explode(array(action_epoch_seconds()))).filter(
        isnotnull("at")
    )


def session_summary(actions: DataFrame) -> DataFrame:
    """Return one row per session with its first known user, entry and exit pages, counts and duration."""
    sort_key = session_place()
    start, end = F.min("at"), F.max("at")
    return (
        actions.withColumn("at", action_epoch_seconds())
        .groupBy("session_id")
        .agg(
            min_by("user_id", when(isnotnull("user_id"), sort_key)).alias("user_id"),
            min_by("page_id", sort_key).alias("entry_page"),
            max_by("page_id", sort_key).alias("exit_page"),
            count("*").alias("action_count"),
            *behavior_counts(),
            format_epoch_seconds(start).alias("start_time"),
            format_epoch_seconds(end).alias("end_time"),
            (end - start).alias("duration_seconds"),
        )
    )


def compute_session_length_distribution(actions: DataFrame) -> DataFrame:
    """Compute session counts, action counts and order rate per power-of-two bucket of session length."""
    sessions = actions.groupBy("session_id").agg(
        count("*").alias("n"), bool_or(is_order()).alias("ordered")
    )
    buckets = sessions.groupBy(
        expr("shiftleft(1L, length(bin(n)) - 1)").alias("min_length")
    ).agg(
        count("*").alias("session_count"),
        F.sum("n").alias("action_count"),
        (count_if("ordered") / count("*")).alias("order_rate"),
    )

    def compute_share(count_col: str) -> Column:
        # An unpartitioned window is safe here: there is at most one bucket per bit of the session length.
        return col(count_col) / F.sum(count_col).over(Window.partitionBy())

    return buckets.select(
        "min_length",
        "session_count",
        "action_count",
        compute_share("session_count").alias("session_share"),
        compute_share("action_count").alias("action_share"),
        "order_rate",
    )


def detect_crawler_sessions(
    actions: DataFrame, rate_threshold: int = CRAWLER_ACTIONS_PER_MINUTE
) -> DataFrame:
    """Find sessions with at least `rate_threshold` actions in any clock minute, and their earliest peak minute."""
    # A valid timestamp has its minute as a prefix, so timestamps are parsed only once, when they are counted.
    minute = substring("action_time", 1, len("yyyy-MM-dd HH:mm")).alias("minute")
    action_minutes = actions.select("seq", "session_id", minute, "action_time")
    per_minute = aggregate_with_bounded_memory(
        action_minutes,
        ["session_id", "minute"],
        count(action_epoch_seconds()).alias("n"),
    )
    peak_minute = min_by("minute", struct(-col("n"), "minute"))
    return (
        per_minute.filter(col("n") >= max(rate_threshold, 1))
        .groupBy("session_id")
        .agg(
            F.max("n").alias("peak_count"),
            peak_minute.alias("peak_minute"),
            count("*").alias("fast_minutes"),
        )
    )


def crawler_sessions(
    actions: DataFrame, rate_threshold: int = CRAWLER_ACTIONS_PER_MINUTE
) -> DataFrame:
    """Extend `detect_crawler_sessions` with action and distinct page counts, over actions with a valid timestamp."""
    crawlers = LookupTable(
        detect_crawler_sessions(actions, rate_threshold), ["session_id"]
    )
    crawler_actions = parse_action_times(
        crawlers.join(actions.select("session_id", "seq", "page_id", "action_time"))
    )
    rate_cols = ("peak_count", "peak_minute", "fast_minutes")
    return (
        crawler_actions.groupBy("session_id", *rate_cols)
        .agg(
            count("*").alias("action_count"),
            count_distinct("page_id").alias("page_count"),
        )
        .select("session_id", "action_count", "page_count", *rate_cols)
    )


def sample_sessions(
    actions: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all actions of a fraction of sessions, sampled by ID hash so the sample is stable as the table grows."""
    num_buckets = 2**32
    hash_bucket = pmod(xxhash64("session_id", lit(seed)), lit(num_buckets))
    return actions.filter(hash_bucket < round(fraction * num_buckets))
