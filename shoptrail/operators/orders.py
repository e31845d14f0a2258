"""Match orders to the same user's payments and clicks by product and time, since no id links them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from shoptrail.functions.behaviors import is_present
from shoptrail.functions.text import parse_id_list
from shoptrail.functions.times import window_start_seconds, format_epoch_seconds
from shoptrail.operators.ordering import in_order
from shoptrail.operators.products import product_clicks
from shoptrail.operators.sessions import parse_action_times
from shoptrail.operators.skew import LookupTable
from shoptrail.operators.users import signed_in
from shoptrail.sources.workspace import materialize

PURCHASE_KEYS = ("user_id", "product_id")


def explode_product_ids(actions: DataFrame, field: str) -> DataFrame:
    """Return (user_id, product_id, at, seq) per distinct product in `field` for signed-in actions with a valid time."""
    product = explode(array_distinct(parse_id_list(field))).alias("product_id")
    return parse_action_times(signed_in(actions).filter(is_present(field))).select(
        "user_id", product, "at", "seq"
    )


def unpaid_orders(actions: DataFrame, grace_seconds: int = 86_400) -> DataFrame:
    """Return orders containing products that the user did not pay for within `grace_seconds`.

    Time is bucketed by the length of the grace period. Only the last payment in an order's bucket and
    the first in the next need checking, so each ordered product joins to one row instead of every payment.
    """
    time_bucket = window_start_seconds(col("at"), grace_seconds)
    payments = (
        explode_product_ids(actions, "pay_product_ids")
        .withColumn("slot", time_bucket)
        .selectExpr(
            *PURCHASE_KEYS,
            f"stack(2, slot, at, null, slot - {grace_seconds}, null, at) as (slot, own, next)",
        )
        .groupBy(*PURCHASE_KEYS, "slot")
        .agg(F.max("own").alias("last_in_slot"), F.min("next").alias("first_in_next"))
    )
    order_items = explode_product_ids(actions, "order_product_ids").withColumn(
        "slot", time_bucket
    )
    unpaid_product = expr(
        f"if(last_in_slot >= at or first_in_next <= at + {grace_seconds}, null, product_id)"
    )
    return (
        LookupTable(payments, [*PURCHASE_KEYS, "slot"])
        .join(order_items, "left")
        .groupBy("seq", "user_id", format_epoch_seconds(col("at")).alias("action_time"))
        .agg(
            count("*").cast("int").alias("product_count"),
            sort_array(collect_list(unpaid_product)).alias("unpaid_products"),
        )
        .filter(size("unpaid_products") > 0)
    )


def attribute_orders_to_last_click(actions: DataFrame) -> DataFrame:
    """Attribute each ordered product to the user's latest prior click on it, if any, across sessions."""
    order_items = explode_product_ids(actions, "order_product_ids")
    clicks = product_clicks(signed_in(actions)).select(
        *PURCHASE_KEYS, "action_time", "seq", "page_id"
    )
    # Most clicks are on products that the user never orders, so filter them out before sorting.
    candidate_clicks = LookupTable(
        order_items.select(*PURCHASE_KEYS).distinct(), PURCHASE_KEYS
    ).join(clicks, "left_semi")
    events = (
        parse_action_times(candidate_clicks)
        .drop("action_time")
        .withColumn("is_click", lit(True))
    )
    events = events.unionByName(
        order_items.withColumn("is_click", lit(False)), allowMissingColumns=True
    )
    # An order sorts before a click from the same action, so it is never attributed to that click.
    history = in_order(
        materialize(events, "purchase-history"),
        PURCHASE_KEYS,
        ["at", "seq", "is_click"],
    )
    click = when(col("is_click"), struct("at", "seq", "page_id"))
    attributed_orders = history.with_earlier_max("click", click).rows.filter(
        ~col("is_click")
    )
    return attributed_orders.selectExpr(
        "seq as order_seq",
        "product_id",
        "user_id",
        "click.seq as click_seq",
        "click.page_id as click_page",
        "at - click.at as seconds_before",
    )
