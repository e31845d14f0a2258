"""Page transitions and navigation metrics.

A hop is a pair of consecutive actions in a session. Hops are always built from all of a session's
actions and filtered afterwards, so the page sequence 1, 9, 2 contains no hop from 1 to 2.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_distinct,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from shoptrail.functions.times import action_epoch_seconds, epoch_seconds
from shoptrail.operators.ordering import in_session_order
from shoptrail.operators.ranking import get_top_n
from shoptrail.schema import MAIN_PATH


def get_page_transitions(
    actions: DataFrame,
    *columns: str | Column,
    probe: DataFrame | None = None,
    count: int | None = None,
) -> DataFrame:
    """Return each action's page as `from_page` and the next page as `to_page` (NULL at session end).

    Pass the number of actions as `count` to bound the number of rows sorted per task.
    """
    ordered = in_session_order(
        actions, col("page_id").alias("from_page"), *columns, probe=probe
    )
    return ordered.with_next(count, to_page="from_page").rows


def session_hops(actions: DataFrame) -> DataFrame:
    """Return the numbered hops of each session; n actions produce n - 1 hops."""
    ordered = in_session_order(actions, col("page_id").alias("from_page"))
    transitions = ordered.numbered("hop_no", to_seq="seq", to_page="from_page")
    return transitions.filter(isnotnull("to_page")).select(
        "session_id",
        "hop_no",
        col("seq").alias("from_seq"),
        "to_seq",
        "from_page",
        "to_page",
    )


def session_paths(actions: DataFrame, chunk_size: int = 1000) -> DataFrame:
    """Collect each session's pages in order, split into numbered chunks to bound the row size."""
    steps = in_session_order(actions, "page_id").numbered("position")
    chunk_number = expr(f"(position - 1) div {chunk_size} + 1").alias("piece_no")
    pages = sort_array(collect_list(struct("position", "page_id")))["page_id"]
    return steps.groupBy("session_id", chunk_number).agg(pages.alias("pages"))


def is_path_hop(path: Sequence[int]) -> Column:
    """Return whether the transition goes from a path page directly to the next one. Never NULL."""
    conditions = (
        expr(f"from_page = {start:d} and to_page <=> {end:d}")
        for start, end in pairwise(path)
    )
    return reduce(or_, conditions, lit(False))


def path_hops(hops: DataFrame, path: Sequence[int] = MAIN_PATH) -> DataFrame:
    """Filter to hops that match a path step, whether or not the earlier steps were completed."""
    return hops.filter(is_path_hop(path))


def hop_counts(transitions: DataFrame) -> DataFrame:
    """Count the hops for each page pair."""
    hops = transitions.filter(isnotnull("to_page"))
    return hops.groupBy("from_page", "to_page").agg(F.count("*").alias("hop_count"))


def seconds_to_next() -> Column:
    """Return the seconds from `action_time` to `next_time`, or NULL if either cannot be parsed."""
    return epoch_seconds(col("next_time")) - action_epoch_seconds()


def page_engagement(actions: DataFrame, max_dwell_seconds: int = 1800) -> DataFrame:
    """Compute views, entries, exits, bounces and mean dwell time per page.

    Gaps longer than `max_dwell_seconds` are treated as inactivity and excluded from dwell time.
    """
    ordered = in_session_order(actions, "page_id").with_next(next_time="action_time")
    views = ordered.with_first_flag("is_entry").rows.withColumn(
        "gap", seconds_to_next()
    )
    is_exit = isnull("next_time")
    dwell_seconds = when(col("gap") <= max_dwell_seconds, col("gap"))
    entries = count_if("is_entry")
    bounces = count_if(col("is_entry") & is_exit)
    return views.groupBy("page_id").agg(
        F.count("*").alias("page_views"),
        count_distinct("session_id").alias("session_count"),
        entries.alias("entry_count"),
        count_if(is_exit).alias("exit_count"),
        bounces.alias("bounce_count"),
        try_divide(bounces, entries).alias("bounce_rate"),
        avg(dwell_seconds).alias("mean_dwell_seconds"),
    )


def get_top_page_sequences(
    actions: DataFrame, length: int = 4, n: int = 100
) -> DataFrame:
    """Return the top `n` sequences of `length` consecutive pages by session count, ignoring reloads."""
    ordered = in_session_order(actions, "page_id").with_next(next_page="page_id")
    runs = ordered.runs(
        "route", "page_id", length, among=expr("not page_id <=> next_page")
    )
    page_cols = [f"page_{step + 1}" for step in range(length)]
    sequence_counts = (
        runs.filter(size("route") == length)
        .groupBy(
            *(get("route", step).alias(name) for step, name in enumerate(page_cols))
        )
        .agg(
            count_distinct("session_id").alias("session_count"),
            F.count("*").alias("route_count"),
        )
    )
    return get_top_n(
        sequence_counts,
        [-col("session_count"), -col("route_count"), *map(col, page_cols)],
        n,
    )
