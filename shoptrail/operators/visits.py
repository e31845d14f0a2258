"""Sessionization of actions into visits, which end after an inactivity gap.

Actions in the same slot, a tumbling window as long as the gap, always belong to the same visit. These
operators first reduce each key's slot to one span with map-side aggregation. The rows then sorted per
session or user are bounded by the time range (48 a day for a 30-minute gap), regardless of action volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
)

from shoptrail.functions.times import window_start_seconds, format_epoch_seconds
from shoptrail.operators.sessions import parse_action_times

INACTIVITY_GAP_SECONDS = 1800
_SECONDS_PER_HOUR = 3600


def compute_activity_spans(
    actions: DataFrame,
    key_col: str,
    gap_seconds: int,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute the `first` and `last` action time, in epoch seconds, per key and `slot` of `gap_seconds`."""
    slot = window_start_seconds(col("at"), gap_seconds).alias("slot")
    return (
        parse_action_times(actions)
        .groupBy(key_col, slot)
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), *aggregates)
    )


def with_visit_no(spans: DataFrame, key_col: str, gap_seconds: int) -> DataFrame:
    """Assign each span a `visit_no` within its key. Spans may overlap or contain each other."""
    window = Window.partitionBy(key_col).orderBy("first", "last")
    previous_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_visit = coalesce(col("first") - previous_end > gap_seconds, lit(True))
    flagged = spans.withColumn("opens_visit", is_new_visit)
    return flagged.withColumn(
        "visit_no", F.sum(col("opens_visit").cast("int")).over(window)
    ).drop("opens_visit")


def split_sessions_into_visits(
    actions: DataFrame, gap_seconds: int = INACTIVITY_GAP_SECONDS
) -> DataFrame:
    """Split sessions into visits wherever consecutive actions are more than `gap_seconds` apart."""
    page_view = struct("at", "seq", "page_id")
    aggregates = [
        F.min(page_view).alias("entry"),
        F.max(page_view).alias("exit"),
        count("*").alias("n"),
    ]
    spans = compute_activity_spans(actions, "session_id", gap_seconds, aggregates)
    return (
        with_visit_no(spans, "session_id", gap_seconds)
        .groupBy("session_id", "visit_no")
        .agg(
            format_epoch_seconds(F.min("first")).alias("start_time"),
            format_epoch_seconds(F.max("last")).alias("end_time"),
            min_by("entry.page_id", "slot").alias("entry_page"),
            max_by("exit.page_id", "slot").alias("exit_page"),
            F.sum("n").alias("action_count"),
        )
    )


def compute_hourly_peak_sessions(
    actions: DataFrame, linger: int = INACTIVITY_GAP_SECONDS
) -> DataFrame:
    """Compute peak concurrent sessions, and when that peak was first reached, for each hour with actions.

    A session stays active for `linger` seconds after each action. Activity is clipped to slots of
    that length, so the sweep line runs independently per slot and needs no global running total.
    """
    if _SECONDS_PER_HOUR % linger:
        raise ValueError("linger must divide an hour")
    # A span keeps its session active from `first` to the end of the slot, and carries over into the next slot.
    active_intervals = (
        compute_activity_spans(actions, "session_id", linger)
        .selectExpr(
            "session_id",
            f"stack(2, slot, first, null, slot + {linger}, null, last + {linger}) as (slot, since, until)",
        )
        .groupBy("session_id", "slot")
        .agg(F.max("since").alias("since"), F.max("until").alias("until"))
    )
    deltas = active_intervals.selectExpr(
        "slot",
        """stack(3,
            since, 1, true,
            if(until is null, null, slot), 1, false,
            if(until is null, null, least(until, since)), -1, false) as (at, change, acted)""",
    )
    concurrency = (
        deltas.filter(isnotnull("at"))
        .groupBy("slot", "at")
        .agg(F.sum("change").alias("change"), bool_or("acted").alias("acted"))
        .withColumn(
            "active", F.sum("change").over(Window.partitionBy("slot").orderBy("at"))
        )
    )
    return (
        concurrency.groupBy(
            format_epoch_seconds(
                window_start_seconds(col("slot"), _SECONDS_PER_HOUR)
            ).alias("hour_start")
        )
        .agg(
            F.max("active").alias("peak_sessions"),
            format_epoch_seconds(min_by("at", struct(-col("active"), "at"))).alias(
                "peak_time"
            ),
            bool_or("acted").alias("acted"),
        )
        .filter("acted")
        .drop("acted")
    )
