"""Per-user streaming jobs: visit sessionization and click flood detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
)
from pyspark.sql.types import StructType

from shoptrail.functions.behaviors import is_order
from shoptrail.functions.times import format_epoch_seconds
from shoptrail.operators.products import product_clicks
from shoptrail.operators.skew import LookupTable
from shoptrail.operators.users import signed_in
from shoptrail.operators.visits import (
    INACTIVITY_GAP_SECONDS,
    compute_activity_spans,
    with_visit_no,
)
from shoptrail.sources.store import Commit, newest_versions
from shoptrail.sources.tables import rebalance_for_write, filter_matching_partitions
from shoptrail.sources.workspace import materialize
from shoptrail.streaming.base import StreamJob

_VISIT_KEY = ("user_id", "first")
_FLOOD_KEY = ("action_date", "user_id", "product_id")
_VISITS_SCHEMA = "user_id bigint, first bigint, last bigint, action_count bigint, order_count bigint, absorbed boolean, day bigint"


def _epoch_day(epoch_seconds: Column) -> Column:
    return floor(epoch_seconds / 86_400)


def _explode_spans_by_day(spans: DataFrame, margin_seconds: int = 0) -> DataFrame:
    """Return one row per span and `day` it overlaps, allowing `margin_seconds` on either side."""
    days = sequence(
        _epoch_day(col("first") - margin_seconds),
        _epoch_day(col("last") + margin_seconds),
    )
    return spans.withColumn("day", explode(days))


class UserVisitsJob(StreamJob):
    """Sessionizes each user's actions into visits, including open ones. A late action can merge two visits.

    A visit is written to every day partition it overlaps. Each micro-batch reads only the partitions
    within the inactivity gap (`pause` seconds) of its actions and upserts only the visits that changed.
    A visit that was merged into another is soft-deleted by setting `absorbed`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, pause: int = INACTIVITY_GAP_SECONDS
    ):
        super().__init__(spark, folder)
        self.pause = pause

    def update(self, batch_df: DataFrame, commit: Commit) -> None:
        agg_exprs = [
            count("*").alias("action_count"),
            count_if(is_order()).alias("order_count"),
        ]
        new_spans = compute_activity_spans(
            signed_in(batch_df), "user_id", self.pause, agg_exprs
        ).drop("slot")
        new_spans = materialize(
            new_spans.withColumn("absorbed", lit(False)), "arrived-spans"
        )
        batch_users = LookupTable(new_spans.select("user_id"), ["user_id"], stored=True)
        candidate_versions = filter_matching_partitions(
            self._versions(), _explode_spans_by_day(new_spans, self.pause), "day"
        )
        batch_user_versions = batch_users.join(candidate_versions, "left_semi").drop(
            "day"
        )
        existing_visits = newest_versions(batch_user_versions, _VISIT_KEY).filter(
            "not absorbed"
        )
        spans = existing_visits.withColumn("is_new", lit(False)).unionByName(
            new_spans.withColumn("is_new", lit(True))
        )
        visit_window = Window.partitionBy("user_id", "visit_no")
        merged_visits = with_visit_no(spans, "user_id", self.pause).select(
            *_VISIT_KEY,
            F.max("last").over(visit_window).alias("last"),
            F.sum("action_count").over(visit_window).alias("action_count"),
            F.sum("order_count").over(visit_window).alias("order_count"),
            (col("first") > F.min("first").over(visit_window)).alias("absorbed"),
            bool_or("is_new").over(visit_window).alias("changed"),
            "is_new",
        )
        changes = (
            merged_visits.filter("changed and not (is_new and absorbed)")
            .select(*new_spans.columns)
            .distinct()
        )
        commit.upsert(
            "visits",
            rebalance_for_write(_explode_spans_by_day(changes), ["day"]),
            [*_VISIT_KEY, "day"],
            ["day"],
        )

    def _versions(self) -> DataFrame:
        return self.store.versions("visits", StructType.fromDDL(_VISITS_SCHEMA))

    def result(self) -> DataFrame:
        start_day_versions = self._versions().filter(
            col("day") == _epoch_day(col("first"))
        )
        visits = newest_versions(start_day_versions, _VISIT_KEY).filter("not absorbed")
        return visits.select(
            "user_id",
            format_epoch_seconds(col("first")).alias("start_time"),
            format_epoch_seconds(col("last")).alias("end_time"),
            "action_count",
            "order_count",
        )


class ClickFloodJob(StreamJob):
    """Flags users who click the same product at least `min_clicks` times on the same date."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, min_clicks: int = 20):
        super().__init__(spark, folder)
        self.min_clicks = min_clicks

    def transform(self, stream_df: DataFrame) -> DataFrame:
        click_counts = (
            product_clicks(signed_in(stream_df))
            .groupBy(*_FLOOD_KEY)
            .agg(count("*").alias("click_count"))
        )
        return click_counts.filter(col("click_count") >= self.min_clicks)

    def update(self, batch_df: DataFrame, commit: Commit) -> None:
        commit.upsert("offenders", batch_df, _FLOOD_KEY)

    def result(self) -> DataFrame:
        return self.store.read_upserted("offenders", _FLOOD_KEY)
