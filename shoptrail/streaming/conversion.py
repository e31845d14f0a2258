"""Streaming conversion rates for a page path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.hop_counts import HopCounts
from shoptrail.operators.conversion import compute_path_counts, with_conversion_rate
from shoptrail.schema import MAIN_PATH
from shoptrail.sources.store import Commit
from shoptrail.streaming.base import StreamJob


class PathConversionJob(StreamJob):
    """Publishes the path's conversion rates after every batch, exact for any order of arrival.

    Sessions never end and may be huge, so their steps are kept in tables, not as one state value each.
    """

    def __init__(
        self, spark: SparkSession, folder: str, path: Sequence[int] = MAIN_PATH
    ):
        super().__init__(spark, folder)
        self.path = path
        self.hop_counts = HopCounts(spark, folder, path)

    def update(self, batch: DataFrame, commit: Commit) -> None:
        transitions_df = self.hop_counts.update(batch, commit)
        commit.replace(
            "rates",
            with_conversion_rate(
                compute_path_counts(transitions_df, self.path, weight="hop_count")
            ),
        )

    def result(self) -> DataFrame:
        return self.store.read("rates")
