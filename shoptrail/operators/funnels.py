"""Funnel analysis: count the sessions that reach each step of a sequence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from shoptrail.functions.behaviors import is_click
from shoptrail.functions.text import parse_id_list
from shoptrail.operators.ordering import (
    SEGMENT_COLUMN,
    SESSION_ORDER,
    in_order,
    in_session_order,
    session_place,
)
from shoptrail.schema import MAIN_PATH

# Stages from the same action sort in reverse funnel order, so they never count as a progression.
_PAYMENT, _ORDER, _CLICK = range(3)


def _step_rate(metric: str, step: int) -> Column:
    rate = (
        try_divide(f"{metric}_{step}", f"{metric}_{step - 1}")
        if step > 1
        else lit(None)
    )
    return rate.cast("double").alias("step_rate")


def compute_strict_funnel(
    actions: DataFrame, path: Sequence[int] = MAIN_PATH
) -> DataFrame:
    """Count the runs and sessions that follow the path from its start to each step, with no actions in between."""
    steps = range(1, len(path) + 1)
    runs = in_session_order(actions, "page_id").runs("run", "page_id", len(path))

    def matches_path_prefix(step: int) -> Column:
        return F.slice("run", 1, step) == lit(list(path[:step])).cast("array<bigint>")

    per_session = (
        runs.filter(col("page_id") == path[0])
        .groupBy("session_id")
        .agg(
            *(
                count_if(matches_path_prefix(step)).alias(f"runs_{step}")
                for step in steps
            )
        )
    )
    totals = per_session.selectExpr(
        *(f"coalesce(sum(runs_{step}), 0) as runs_{step}" for step in steps),
        *(f"count_if(runs_{step} > 0) as sessions_{step}" for step in steps),
    )
    step_structs = [
        struct(
            lit(step), f"runs_{step}", f"sessions_{step}", _step_rate("runs", step)
        ).cast(
            "struct<step_no: int, run_count: bigint, session_count: bigint, step_rate: double>"
        )
        for step in steps
    ]
    return totals.select(inline(array(*step_structs)))


def count_steps_reached(
    actions: DataFrame, path: Sequence[int] = MAIN_PATH
) -> DataFrame:
    """Count the steps completed in order, allowing gaps, for each session that visits a path page.

    Segments are processed independently, without the session's earlier progress. Each one therefore
    records the lowest starting step from which it reaches each step, and the results are folded in order.
    """
    steps = range(1, len(path) + 1)
    ordered = in_session_order(
        actions.filter(col("page_id").isin(list(path))), "page_id"
    )
    preceding_window = ordered.segment_window.rowsBetween(Window.unboundedPreceding, -1)
    df = ordered.segmented
    for step, page in zip(steps, path, strict=True):
        min_start_step = (
            coalesce(F.min(f"from_{step - 1}").over(preceding_window), lit(step))
            if step > 1
            else lit(1)
        )
        df = df.withColumn(f"from_{step}", when(col("page_id") == page, min_start_step))
    per_segment = df.groupBy("session_id", SEGMENT_COLUMN).agg(
        array(*(F.min(f"from_{step}") for step in steps)).alias("lowest")
    )

    def merge_segment(reached: Column, min_start_steps: Column) -> Column:
        return greatest(
            reached,
            *(when(min_start_steps[step - 1] <= reached + 1, step) for step in steps),
        )

    sorted_segments = sort_array(collect_list(struct(SEGMENT_COLUMN, "lowest")))[
        "lowest"
    ]
    return per_segment.groupBy("session_id").agg(
        aggregate(sorted_segments, lit(0), merge_segment).alias("reached")
    )


def compute_ordered_funnel(
    actions: DataFrame, path: Sequence[int] = MAIN_PATH
) -> DataFrame:
    """Count the sessions that reach each path step in order, allowing other actions in between."""
    steps = range(1, len(path) + 1)
    totals = count_steps_reached(actions, path).selectExpr(
        *(f"count_if(reached >= {step}) as sessions_{step}" for step in steps)
    )
    step_structs = [
        struct(
            lit(step).alias("step_no"),
            col(f"sessions_{step}").alias("session_count"),
            _step_rate("sessions", step),
            try_divide(f"sessions_{step}", "sessions_1").alias("overall_rate"),
        )
        for step in steps
    ]
    return totals.select(inline(array(*step_structs)))


def category_funnel(actions: DataFrame) -> DataFrame:
    """Compute the session-level click -> order -> payment funnel for each clicked category."""
    ids_by_stage = array(
        array_distinct(parse_id_list("pay_category_ids")),
        array_distinct(parse_id_list("order_category_ids")),
        when(is_click(), array("click_category_id")),
    )
    events = actions.select(
        "session_id", *SESSION_ORDER, posexplode(ids_by_stage).alias("stage", "ids")
    )
    events = events.withColumn("category_id", explode("ids")).drop("ids")
    stage = col("stage")
    ordered = in_order(events, ["session_id", "category_id"], [*SESSION_ORDER, "stage"])
    per_session = (
        ordered.with_earlier_max("after_click", stage == _CLICK)
        .rows.groupBy("session_id", "category_id")
        .agg(
            bool_or(stage == _CLICK).alias("clicked"),
            F.min(when((stage == _ORDER) & col("after_click"), session_place())).alias(
                "first_order"
            ),
            F.max(when(stage == _PAYMENT, session_place())).alias("last_payment"),
        )
    )
    return (
        per_session.filter("clicked")
        .groupBy("category_id")
        .agg(
            count("*").alias("click_sessions"),
            count("first_order").alias("order_sessions"),
            count_if(col("first_order") < col("last_payment")).alias(
                "payment_sessions"
            ),
        )
        .withColumn("order_rate", try_divide("order_sessions", "click_sessions"))
        .withColumn("payment_rate", try_divide("payment_sessions", "order_sessions"))
    )
