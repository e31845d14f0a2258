"""Streaming job that matches payments to orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from shoptrail.functions.times import (
    date_text,
    window_start_seconds,
    format_epoch_seconds,
)
from shoptrail.operators.orders import PURCHASE_KEYS, explode_product_ids
from shoptrail.operators.skew import salted_join
from shoptrail.sources.store import Commit
from shoptrail.sources.tables import rebalance_for_write, filter_matching_partitions
from shoptrail.streaming.base import StreamJob


class OrderPaymentMatchJob(StreamJob):
    """Matches each ordered product to the same user's payments for it within `max_wait` seconds.

    Orders and payments can arrive out of order and arbitrarily late, so a stream-stream join would
    need unbounded state. Both sides are instead persisted to a table partitioned by day, and each
    micro-batch reads only the partitions it touches.
    """

    def __init__(self, spark: SparkSession, folder: str, max_wait: int = 1800):
        super().__init__(spark, folder)
        self.max_wait = max_wait

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # With tumbling windows of `max_wait` seconds, a matching payment falls in its order's window or the next.
        window_start = window_start_seconds(col("at"), self.max_wait)
        orders = explode_product_ids(stream_df, "order_product_ids").select(
            "*",
            explode(array(window_start, window_start + self.max_wait)).alias("slot"),
            lit(True).alias("is_order"),
        )
        payments = explode_product_ids(stream_df, "pay_product_ids").withColumns(
            {"slot": window_start, "is_order": lit(False)}
        )
        return orders.unionByName(payments).withColumn(
            "day", date_text(format_epoch_seconds(col("slot")))
        )

    def update(self, batch_df: DataFrame, commit: Commit) -> None:
        new_events = commit.append(
            "purchases", rebalance_for_write(batch_df, ["day"]), ["day"]
        )
        existing_events = filter_matching_partitions(
            self.store.read("purchases", new_events.schema), new_events, "day"
        )
        new_order_matches = self._matches(
            new_events, new_events.unionByName(existing_events)
        )
        commit.append(
            "matches",
            new_order_matches.unionByName(self._matches(existing_events, new_events)),
        )

    def _matches(self, order_source: DataFrame, payment_source: DataFrame) -> DataFrame:
        join_keys = [*PURCHASE_KEYS, "slot"]
        orders = order_source.filter("is_order").selectExpr(
            *join_keys, "seq as order_seq", "at as ordered_at"
        )
        payments = payment_source.filter("not is_order").selectExpr(
            *join_keys, "seq as payment_seq", "at as paid_at"
        )
        return (
            salted_join(orders, payments, join_keys)
            .selectExpr(
                "order_seq",
                "payment_seq",
                "product_id",
                "user_id",
                "paid_at - ordered_at as seconds_to_pay",
            )
            .filter(col("seconds_to_pay").between(0, self.max_wait))
        )

    def result(self) -> DataFrame:
        return self.store.read("matches")
