"""Streaming category rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds, window
from pyspark.sql.types import StructType

from shoptrail.functions.times import date_text, format_epoch_seconds
from shoptrail.operators.categories import category_counts, top_categories
from shoptrail.operators.ranking import popularity_sort_keys, get_top_n_per_group
from shoptrail.operators.sessions import parse_action_times
from shoptrail.schema import COUNT_COLUMNS
from shoptrail.sources.store import Commit, newest_versions
from shoptrail.sources.tables import rebalance_for_write, filter_matching_partitions
from shoptrail.sources.workspace import materialize
from shoptrail.streaming.base import StreamJob

_RANKING_KEY = ("window_start", "place")
_RANKINGS_SCHEMA = (
    "window_start string, place int, category_id string, "
    "click_count bigint, order_count bigint, payment_count bigint, day string"
)


class HotCategoriesJob(StreamJob):
    """Publishes the top `n` categories since the stream started. Running counts are kept for all categories."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, n: int = 10):
        super().__init__(spark, folder)
        self.n = n

    def transform(self, stream: DataFrame) -> DataFrame:
        return category_counts(stream)

    def update(self, batch: DataFrame, commit: Commit) -> None:
        commit.replace("ranking", top_categories(batch, self.n))

    def result(self) -> DataFrame:
        return self.store.read("ranking")


class SlidingHotCategoriesJob(StreamJob):
    """Maintains the top `n` categories per sliding window, updating them for late-arriving actions."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int = 3,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, folder)
        self.n, self.length, self.slide = n, length, slide

    def transform(self, stream: DataFrame) -> DataFrame:
        counts_df = category_counts(
            parse_action_times(stream),
            [window(timestamp_seconds("at"), self.length, self.slide)],
        )
        window_start = format_epoch_seconds(unix_seconds("window.start")).alias(
            "window_start"
        )
        return counts_df.select(window_start, "category_id", *COUNT_COLUMNS)

    def update(self, batch: DataFrame, commit: Commit) -> None:
        updates_df = materialize(
            batch.withColumn("day", date_text(col("window_start"))), "changed-counts"
        )
        affected_df = filter_matching_partitions(
            self._versions(), updates_df, "day"
        ).join(updates_df, "window_start", "left_semi")
        # Counts never decrease, so the new top N can only come from the previous top N and the updated categories.
        candidates_df = (
            newest_versions(affected_df, _RANKING_KEY)
            .drop("place")
            .unionByName(updates_df)
            .groupBy("window_start", "day", "category_id")
            .agg(*(F.max(name).alias(name) for name in COUNT_COLUMNS))
        )
        top_n_df = get_top_n_per_group(
            candidates_df, ["window_start"], popularity_sort_keys("category_id"), self.n
        )
        commit.upsert(
            "rankings", rebalance_for_write(top_n_df, ["day"]), _RANKING_KEY, ["day"]
        )

    def _versions(self) -> DataFrame:
        return self.store.versions("rankings", StructType.fromDDL(_RANKINGS_SCHEMA))

    def result(self) -> DataFrame:
        return newest_versions(self._versions(), _RANKING_KEY).drop("day")
