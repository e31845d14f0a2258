"""Data quality checks on the action table: duplicates, rule violations, late arrivals and catalog mismatches."""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    regexp_count,
    when,
)

from shoptrail.functions.behaviors import (
    is_click,
    is_order,
    is_payment,
    is_present,
    is_product_click,
    is_search,
)
from shoptrail.functions.times import (
    action_epoch_seconds,
    date_text,
    format_epoch_seconds,
)
from shoptrail.operators.ordering import in_order
from shoptrail.operators.skew import aggregate_with_bounded_memory
from shoptrail.schema import BEHAVIOR_FIELDS, FIELDS, LIST_FIELDS, LIST_SEPARATOR

# Matches an invalid character or an empty entry. Matching the whole list would recurse once per entry.
_MALFORMED_LIST_PATTERN = r"[^0-9,]|(\A|,)(,|\z)"


def first_deliveries(actions: DataFrame) -> DataFrame:
    """Deduplicate actions, keeping the earliest `seq` and counting occurrences in `copy_count`."""
    deduped = aggregate_with_bounded_memory(
        actions, FIELDS, F.min("seq").alias("seq"), count("*").alias("copy_count")
    )
    return deduped.select("seq", *FIELDS, "copy_count")


def _has_list_length_mismatch(behavior: str) -> Column:
    category_separator_count, product_separator_count = (
        when(is_present(field), regexp_count(field, lit(LIST_SEPARATOR)))
        for field in BEHAVIOR_FIELDS[behavior]
    )
    return ~category_separator_count.eqNullSafe(product_separator_count)


def _build_violation_conditions() -> dict[str, Column]:
    behavior_count = reduce(
        add,
        (
            predicate().cast("int")
            for predicate in (is_search, is_click, is_order, is_payment)
        ),
    )
    has_valid_time = action_epoch_seconds().isNotNull()
    return {
        "no_behavior": behavior_count == 0,
        "several_behaviors": behavior_count > 1,
        "half_click": is_click() != is_product_click(),
        "bad_list": reduce(
            or_,
            (
                is_present(name) & col(name).rlike(_MALFORMED_LIST_PATTERN)
                for name in LIST_FIELDS
            ),
        ),
        "unpaired_lists": _has_list_length_mismatch("order")
        | _has_list_length_mismatch("payment"),
        "bad_time": ~has_valid_time,
        "date_mismatch": (date_text(col("action_time")) != col("action_date"))
        & has_valid_time,
    }


def find_rule_violations(actions: DataFrame) -> DataFrame:
    """Return one row per action and violated data quality rule, identified by `rule_name`."""
    rule_names = array(
        *(
            when(is_violated, name)
            for name, is_violated in _build_violation_conditions().items()
        )
    )
    return actions.withColumn("rule_name", explode(rule_names)).filter(
        isnotnull("rule_name")
    )


def find_late_actions(actions: DataFrame) -> DataFrame:
    """Return actions that arrived after a newer action in their session, with the event-time lag in seconds."""
    arrivals = in_order(
        actions.select("session_id", "seq", action_epoch_seconds().alias("at")),
        ["session_id"],
        ["seq"],
    )
    event_time = col("at")
    max_event_time = col("newest")
    late_actions = arrivals.with_earlier_max("newest", event_time).rows.filter(
        event_time < max_event_time
    )
    return late_actions.select(
        "seq",
        "session_id",
        format_epoch_seconds(event_time).alias("action_time"),
        format_epoch_seconds(max_event_time).alias("newest_time"),
        (max_event_time - event_time).alias("seconds_behind"),
    )


def catalog_mismatches(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Return clicked products that are missing from the catalog, uncategorized, or logged under another category."""
    click_counts = (
        actions.filter(is_click() & is_product_click())
        .withColumnsRenamed(
            {
                "click_product_id": "product_id",
                "click_category_id": "logged_category_id",
            }
        )
        .groupBy("product_id", "logged_category_id")
        .agg(count("*").alias("click_count"), F.min("seq").alias("first_seq"))
    )
    catalog = products.selectExpr(
        "product_id", "category_id as catalog_category_id", "true as listed"
    )
    problem = (
        when(isnull("listed"), "unknown_product")
        .when(isnull("catalog_category_id"), "no_category")
        .when(col("catalog_category_id") != col("logged_category_id"), "other_category")
    )
    return (
        click_counts.join(catalog, "product_id", "left")
        .withColumn("problem", problem)
        .filter(isnotnull("problem"))
        .select(
            "product_id",
            "logged_category_id",
            "catalog_category_id",
            "problem",
            "click_count",
            "first_seq",
        )
    )
