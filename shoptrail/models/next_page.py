"""Next-page prediction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, struct

from shoptrail.models.holdout import is_training
from shoptrail.operators.ordering import SESSION_ORDER, in_session_order
from shoptrail.operators.ranking import most_frequent_value
from shoptrail.operators.skew import LookupTable
from shoptrail.sources.workspace import materialize

_TWO_PAGE_CONTEXT = ("trail", "from_page")


def _hops_with_history(actions: DataFrame) -> DataFrame:
    """Return each hop with its preceding page as `trail`, which is empty at the start of a session."""
    ordered = in_session_order(
        actions, "action_date", col("page_id").alias("from_page")
    )
    step = struct(*SESSION_ORDER, "from_page")
    steps = ordered.with_next(actual_page="from_page").with_earlier_max(
        "previous", step
    )
    return steps.rows.filter(isnotnull("actual_page")).selectExpr(
        "seq",
        "action_date",
        "coalesce(string(previous.from_page), '') as trail",
        "from_page",
        "actual_page",
    )


def _most_frequent_destinations(
    counts: DataFrame, context_cols: Sequence[str], output_col: str, min_hops: int = 1
) -> DataFrame:
    """Return the most frequent destination for each context seen at least `min_hops` times."""
    destination_counts = counts.groupBy(*context_cols, "actual_page").agg(
        F.sum("n").alias("n")
    )
    top_pages = destination_counts.groupBy(*context_cols).agg(
        most_frequent_value("actual_page", "n").alias(output_col),
        F.sum("n").alias("seen"),
    )
    return top_pages.filter(col("seen") >= min_hops).drop("seen")


def predict_next_pages(
    actions: DataFrame, cutoff: str, min_hops: int = 30
) -> DataFrame:
    """Train on hops before `cutoff`, and predict the destination of each later one.

    The model is a second-order Markov chain. If the last two pages were seen fewer than `min_hops`
    times, it backs off to the current page alone, then to the most frequent destination site-wide.
    """
    hops = materialize(_hops_with_history(actions), "hops")
    counts = (
        hops.filter(is_training(cutoff))
        .groupBy(*_TWO_PAGE_CONTEXT, "actual_page")
        .agg(count("*").alias("n"))
    )
    counts = materialize(counts, "hop-counts")
    second_order = LookupTable(
        _most_frequent_destinations(
            counts, _TWO_PAGE_CONTEXT, "by_two_pages", min_hops
        ),
        _TWO_PAGE_CONTEXT,
    )
    first_order = LookupTable(
        _most_frequent_destinations(counts, ["from_page"], "by_page"), ["from_page"]
    )
    holdout = first_order.join(
        second_order.join(hops.filter(~is_training(cutoff)), "left"), "left"
    )
    predicted = coalesce(
        "by_two_pages",
        "by_page",
        _most_frequent_destinations(counts, [], "by_site").scalar(),
    )
    return holdout.select(
        "seq", "from_page", "actual_page", predicted.alias("predicted_page")
    )
