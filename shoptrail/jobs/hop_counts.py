"""Incremental hop counts that stay exact when loads extend sessions or contain late-arriving actions.

A new action affects only the hops to and from adjacent actions. An adjacent action either has the
same date or is the session's first or last action on another date. Each load is therefore combined
with the stored steps of its own session-days and the stored boundary steps of those sessions' other
days. Hops in this subset are counted before and after adding the load. Spurious hops caused by gaps
in the subset appear in both counts and cancel out. Only the delta is written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from shoptrail.functions.times import date_text, day_partition
from shoptrail.operators.conversion import HOP_KEYS
from shoptrail.operators.hops import is_path_hop
from shoptrail.operators.ordering import SESSION_ORDER, in_order
from shoptrail.operators.skew import LookupTable
from shoptrail.sources.store import Commit, Store
from shoptrail.sources.tables import (
    rebalance_for_write,
    key_bucket,
    filter_matching_partitions,
)
from shoptrail.sources.workspace import materialize

_STEP_COLUMNS = ("session_id", *SESSION_ORDER, "from_page")
_SESSION_DAY_KEYS = ("session_id", "date_text")


def _extract_steps(actions: DataFrame) -> DataFrame:
    # Sessions are sorted by the timestamp string, so its prefix groups adjacent steps even if it is malformed.
    date = date_text(col("action_time"))
    steps = actions.withColumnRenamed("page_id", "from_page")
    return steps.select(
        *_STEP_COLUMNS, date.alias("date_text"), day_partition(date).alias("day")
    )


def _session_day_boundaries(steps: DataFrame) -> DataFrame:
    step = struct(*SESSION_ORDER, "from_page")
    boundaries = steps.groupBy(*_SESSION_DAY_KEYS).agg(
        array_distinct(array(F.min(step), F.max(step))).alias("ends")
    )
    return boundaries.select("*", key_bucket("session_id"))


def _sum_hop_deltas(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*HOP_KEYS)
        .agg(F.sum("hop_count").alias("hop_count"))
        .filter("hop_count != 0")
    )


class HopCounts:
    """Page transition counts across all loads. With a `path`, only hops along it and drop-offs are counted."""

    def __init__(
        self, spark: SparkSession, folder: str, path: Sequence[int] | None = None
    ):
        self.store = Store(spark, folder)
        self.path = path

    def add_load(self, actions: DataFrame, load_name: str) -> None:
        """Apply the load's hop count deltas, unless a load with this name is already committed."""
        if not self.store.has(load_name):
            with self.store.commit(load_name) as commit:
                self.update(actions, commit)

    def update(self, actions: DataFrame, commit: Commit) -> DataFrame:
        """Add the actions within a commit and return the new counts. Views with no counted hop have a NULL `to_page`."""
        new_steps = commit.append(
            "steps", rebalance_for_write(_extract_steps(actions), ["day"]), ["day"]
        )
        session_days = commit.append(
            "day_ends",
            rebalance_for_write(_session_day_boundaries(new_steps), ["bucket"]),
            ["bucket"],
        )
        signed_steps = new_steps.select(*_STEP_COLUMNS, lit(1).alias("sign"))
        if self.store.commit_count():
            before_and_after = self._neighbourhood(new_steps, session_days).withColumn(
                "sign", explode(lit([-1, 1]))
            )
            signed_steps = materialize(
                signed_steps.unionByName(before_and_after), "session-excerpts"
            )
        hops = (
            in_order(signed_steps, ["session_id", "sign"], SESSION_ORDER)
            .with_next(to_page="from_page")
            .rows
        )
        if self.path is not None:
            hops = hops.filter(col("from_page").isin(list(self.path[:-1])))
            hops = hops.withColumn(
                "to_page", when(is_path_hop(self.path), col("to_page"))
            )
        changes = commit.append(
            "moves",
            _sum_hop_deltas(hops.withColumnRenamed("sign", "hop_count")),
            fold=_sum_hop_deltas,
        )
        return _sum_hop_deltas(
            self.store.read("moves", changes.schema).unionByName(changes)
        )

    def _neighbourhood(
        self, new_steps: DataFrame, session_days: DataFrame
    ) -> DataFrame:
        """Return a subset of the stored steps that includes every new step's predecessor and successor."""
        stored_steps = filter_matching_partitions(
            self.store.read("steps", new_steps.schema), new_steps, "day"
        )
        affected_days = LookupTable(
            session_days.select(*_SESSION_DAY_KEYS), _SESSION_DAY_KEYS, stored=True
        )
        same_day_steps = affected_days.join(stored_steps, "left_semi")
        affected_sessions = affected_days.derived(
            session_days.select("session_id"), ["session_id"]
        )
        stored_boundaries = filter_matching_partitions(
            self.store.read("day_ends", session_days.schema), session_days, "bucket"
        )
        boundaries = affected_sessions.join(stored_boundaries, "left_semi")
        return (
            same_day_steps.select(*_STEP_COLUMNS)
            .unionByName(boundaries.select("session_id", inline("ends")))
            .distinct()
        )

    def counts(self) -> DataFrame:
        """Return the `hop_count` for every pair of pages that occurs as a hop."""
        return _sum_hop_deltas(self.store.read("moves").filter(isnotnull("to_page")))
