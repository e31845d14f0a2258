"""Session anomaly scoring, to detect bots that stay below rate limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    max_by,
    size,
    struct,
    var_pop,
    var_samp,
    when,
)

from shoptrail.functions.behaviors import (
    is_click,
    is_order,
    is_payment,
    is_product_click,
    is_search,
)
from shoptrail.functions.times import action_epoch_seconds
from shoptrail.operators.conversion import HOP_KEYS
from shoptrail.operators.ordering import in_session_order
from shoptrail.operators.skew import LookupTable
from shoptrail.operators.visits import INACTIVITY_GAP_SECONDS
from shoptrail.sources.workspace import materialize

# SQL expressions evaluated per hop (page transition); NULL where a feature does not apply.
_FEATURES = {
    "speed": "-log1p(gap)",
    "steadiness": "double(abs(log1p(gap) - log1p(next_gap)) < 0.2)",
    "route rarity": "-log(takers)",
    "searching": "double(does.search)",
    "clicking": "double(does.click)",
    "ordering": "double(does.order)",
    "paying": "double(does.pay)",
    "repetition": "double(product = next_product)",
}


def _extract_hops(actions: DataFrame) -> DataFrame:
    product = when(is_product_click(), col("click_product_id")).alias("product")
    step = struct("page_id", action_epoch_seconds().alias("at"), product).alias("step")
    behaviors = {
        "search": is_search(),
        "click": is_click(),
        "order": is_order(),
        "pay": is_payment(),
    }
    behavior_flags = struct(
        *(condition.alias(name) for name, condition in behaviors.items())
    ).alias("does")
    step_windows = in_session_order(actions, step, behavior_flags).runs(
        "run", "step", 3
    )
    gaps = {"gap": "run[1].at - run[0].at", "next_gap": "get(run, 2).at - run[1].at"}
    return step_windows.filter(size("run") > 1).selectExpr(
        "session_id",
        "seq",
        "does",
        "run[0].page_id as from_page",
        "run[1].page_id as to_page",
        "run[0].product as product",
        "run[1].product as next_product",
        *(
            f"if({gap} <= {INACTIVITY_GAP_SECONDS}, {gap}, null) as {name}"
            for name, gap in gaps.items()
        ),
    )


def _count_sessions_per_hop(hops: DataFrame) -> LookupTable:
    """Count distinct sessions per hop, so a bot cannot make its route look common by repeating it."""
    return LookupTable(
        hops.groupBy(*HOP_KEYS).agg(count_distinct("session_id").alias("takers")),
        HOP_KEYS,
    )


def session_traits(actions: DataFrame) -> DataFrame:
    """Return the observation count (`n`), `mean` and `variance` per session and feature (`trait`)."""
    hops = materialize(_extract_hops(actions), "hops")
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in _FEATURES.items())
    values = (
        _count_sessions_per_hop(hops)
        .join(hops)
        .selectExpr(
            "session_id", f"stack({len(_FEATURES)}, {stack_args}) as (trait, x)"
        )
    )
    return (
        values.filter(isnotnull("x"))
        .groupBy("session_id", "trait")
        .agg(
            count("*").alias("n"),
            avg("x").alias("mean"),
            var_samp("x").alias("variance"),
        )
    )


def detect_anomalous_sessions(actions: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return each session's anomaly `score` and top contributing feature, flagging scores above `threshold`.

    Each feature's baseline (mean, within-session variance and between-session variance) is
    estimated with sessions weighted equally. Deviations are z-scores whose standard error depends
    on session length, so a few outlying actions are weak evidence and hundreds of slightly unusual
    ones are strong evidence. The score is the L2 norm of the z-scores.
    """
    feature_stats = materialize(session_traits(actions), "session-traits")
    within_var = coalesce(avg("variance"), lit(0.0))
    # Put a lower bound on the between-session variance, or length alone would make a session anomalous.
    between_var = greatest(
        var_pop("mean") - within_var * avg(1 / col("n")), 0.1 * var_pop("mean")
    )
    baseline = feature_stats.groupBy("trait").agg(
        avg("mean").alias("usual"),
        within_var.alias("within"),
        between_var.alias("across"),
    )
    z_score = F.expr(
        "coalesce(try_divide(mean - usual, sqrt(across + within / n)), 0D)"
    )
    reason = F.expr("concat(trait, if(deviation < 0, ' low', ' high'))")
    scores = (
        feature_stats.join(broadcast(baseline), "trait")
        .withColumn("deviation", z_score)
        .groupBy("session_id")
        .agg(
            F.expr("sqrt(sum(deviation * deviation)) as score"),
            max_by(reason, struct(F.abs("deviation"), "trait")).alias("main_reason"),
        )
    )
    sessions = actions.groupBy("session_id").agg(count("*").alias("action_count"))
    scored = sessions.join(scores, "session_id", "left").fillna({"score": 0.0})
    return scored.withColumn("is_unusual", col("score") > threshold)
