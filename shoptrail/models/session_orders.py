"""Order propensity scoring based on a session's first actions."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from shoptrail.functions.behaviors import behavior, is_order
from shoptrail.functions.times import action_epoch_seconds
from shoptrail.models.holdout import is_training
from shoptrail.operators.ordering import SESSION_ORDER
from shoptrail.operators.ranking import get_top_n_per_group
from shoptrail.sources.workspace import materialize

_NUM_HASHED_FEATURES = 2**14
# L2 regularisation strength, in equivalent sessions. Shrinks the coefficients of rare pages towards zero.
_PRIOR_STRENGTH = 10.0


def extract_session_prefixes(actions: DataFrame, prefix_length: int) -> DataFrame:
    """Return each session's first `prefix_length` actions as `steps`, with the label `ordered`.

    Only includes sessions that are longer than the prefix and have no order within it.
    """
    step = struct(
        "place",
        "action_date",
        "page_id",
        behavior().alias("behavior"),
        is_order().alias("orders"),
        isnotnull("user_id").alias("signed_in"),
        action_epoch_seconds().alias("at"),
    )
    # Each task shuffles only its first `prefix_length` actions per session, regardless of session length.
    first_actions = get_top_n_per_group(
        actions, ["session_id"], list(map(col, SESSION_ORDER)), prefix_length
    )
    prefixes = first_actions.groupBy("session_id").agg(
        sort_array(collect_list(step)).alias("steps")
    )
    outcomes = actions.groupBy("session_id").agg(
        count("*").alias("n"), bool_or(is_order()).alias("ordered")
    )
    return (
        prefixes.filter(~array_contains("steps.orders", True))
        .join(outcomes.filter(col("n") > prefix_length), "session_id")
        .selectExpr(
            "session_id", "ordered", "steps", "steps[0].action_date as action_date"
        )
    )


def _build_feature_columns(prefix_length: int) -> dict[str, Column]:
    last_index = prefix_length - 1
    feature_exprs = {
        "signed_in": f"steps[{last_index}].signed_in",
        "pace": f"floor(log2(1 + steps[{last_index}].at - steps[0].at))",
        **{
            f"page_{index}": f"steps[{index}].page_id" for index in range(prefix_length)
        },
        **{
            f"behavior_{index}": f"steps[{index}].behavior"
            for index in range(prefix_length)
        },
        **{
            f"hop_{index}": f"slice(steps.page_id, {index + 1}, 2)"
            for index in range(last_index)
        },
    }
    return {name: F.expr(f"string({expr})") for name, expr in feature_exprs.items()}


def score_sessions(
    actions: DataFrame, cutoff: str, prefix_length: int = 3
) -> DataFrame:
    """Fit a logistic regression on sessions that start before `cutoff`, and score the later ones."""
    features = _build_feature_columns(prefix_length)
    examples = materialize(
        extract_session_prefixes(actions, prefix_length)
        .withColumns(features)
        .drop("steps"),
        "openings",
    )
    training = examples.filter(is_training(cutoff)).withColumn(
        "label", col("ordered").cast("double")
    )
    holdout = examples.filter(~is_training(cutoff))
    session_count, positive_count = training.agg(
        count("*"), count_if("ordered")
    ).first()
    if positive_count in (0, session_count):
        return holdout.select(
            "session_id",
            "ordered",
            lit((positive_count + 1) / (session_count + 2)).alias("score"),
        )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        regParam=_PRIOR_STRENGTH / session_count,
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    scored = Pipeline(stages=[hasher, regression]).fit(training).transform(holdout)
    return scored.select(
        "session_id", "ordered", vector_to_array("probability")[1].alias("score")
    )
