"""Stored aggregates that are updated incrementally, without reprocessing earlier loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shoptrail.operators.categories import category_counts, sum_count_aggs
from shoptrail.operators.skew import LookupTable
from shoptrail.operators.users import ACTIVITY_COUNTS, merge_profiles, user_profiles
from shoptrail.schema import ACTIONS_SCHEMA
from shoptrail.sources.store import Store, newest_versions
from shoptrail.sources.tables import (
    rebalance_for_write,
    key_bucket,
    filter_matching_partitions,
)
from shoptrail.sources.workspace import materialize

_TOTALS_SCHEMA = "category_id string, click_count bigint, order_count bigint, payment_count bigint, date_count bigint"


class CategoryTotals:
    """Running counts per category. Each `action_date` is counted only once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder)

    def add_days(self, actions: DataFrame) -> None:
        """Merge daily counts into the totals, skipping dates already merged. Each date's data must be complete."""
        merged_dates = self.store.read("dates", actions.select("action_date").schema)
        new_actions = LookupTable(merged_dates, ["action_date"], stored=True).join(
            actions, "left_anti"
        )
        if new_actions.isEmpty():
            return
        with self.store.commit("days") as commit:
            daily = commit.append(
                "daily", category_counts(new_actions, ["action_date"])
            )
            combined = self.totals().unionByName(
                daily.drop("action_date").withColumn("date_count", lit(1))
            )
            aggs = [*sum_count_aggs(), F.sum("date_count").alias("date_count")]
            commit.replace("totals", combined.groupBy("category_id").agg(*aggs))
            commit.append("dates", new_actions.select("action_date").distinct())

    def totals(self) -> DataFrame:
        """Return each category's click, order and payment counts, and its number of active dates."""
        return self.store.read("totals", StructType.fromDDL(_TOTALS_SCHEMA))


class UserProfiles:
    """One activity profile per user. Loads are idempotent by name and touch only their own users' buckets."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder)

    def add_load(self, actions: DataFrame, load_name: str) -> None:
        """Upsert user profiles, unless a load with this name is already committed."""
        if self.store.has(load_name):
            return
        with self.store.commit(load_name) as commit:
            incoming = materialize(user_profiles(actions), "arrived-profiles")
            users = incoming.select("user_id", key_bucket("user_id"))
            versions = filter_matching_partitions(
                self._versions(), users, "bucket"
            ).join(users, "user_id", "left_semi")
            existing = newest_versions(versions.drop("bucket"), ["user_id"])
            updated = merge_profiles(existing, incoming).select(
                "*", key_bucket("user_id")
            )
            commit.upsert(
                "profiles",
                rebalance_for_write(updated, ["bucket"]),
                ["user_id"],
                ["bucket"],
            )

    def _versions(self) -> DataFrame:
        empty_profiles = user_profiles(
            self.store.spark.createDataFrame([], ACTIONS_SCHEMA)
        )
        return self.store.versions(
            "profiles", empty_profiles.select("*", key_bucket("user_id")).schema
        )

    def profiles(self) -> DataFrame:
        """Return each user's first and last action times, latest known city and behaviour counts."""
        last_city = col("last_seen.city_id").alias("last_city_id")
        latest = newest_versions(self._versions(), ["user_id"])
        return latest.select(
            "user_id", "first_time", "last_time", last_city, *ACTIVITY_COUNTS
        )
