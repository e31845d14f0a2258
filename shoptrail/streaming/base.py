"""Shared sources, checkpointing and exactly-once sink for the streaming jobs.

No job sets a watermark. Actions arrive days late and some clocks are years ahead, so a watermark
would silently drop valid rows. State is therefore stored off-heap in RocksDB.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.parsing import get_valid_actions, parse_lines
from shoptrail.schema import ACTIONS_SCHEMA, FIELDS
from shoptrail.sources.store import Commit, Store
from shoptrail.sources.tables import create_landing_reader
from shoptrail.sources.textlog import stream_lines

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()
# Minimum number of subsequent batches a result stays readable for before its superseded files can expire.
_BATCHES_KEPT = 100


@contextmanager
def _override_query_settings(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily override the session config. A query copies it at startup, so it can then be restored."""
    with _SETTINGS_LOCK:
        overrides = {
            key: value
            for key, value in _STATE_DEFAULTS.items()
            if spark.conf.get(key, None) is None
        }
        if partitions:
            overrides["spark.sql.shuffle.partitions"] = str(partitions)
        original_settings = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def stream_actions(
    spark: SparkSession, landing: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream typed actions from Parquet files in a landing folder."""
    return create_landing_reader(spark, ACTIONS_SCHEMA, files_per_batch).parquet(
        landing
    )


def stream_log_actions(
    spark: SparkSession, landing: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream typed actions from text logs in a landing folder. Use `LogIngest` to retain malformed lines.

    Lines cannot be numbered in a streaming DataFrame, so the output lacks the `seq` column required
    for conversion and order matching.
    """
    lines_df = stream_lines(spark, landing, files_per_batch).withColumn(
        "seq", lit(None)
    )
    return get_valid_actions(parse_lines(lines_df)).select(*FIELDS)


class StreamJob(ABC):
    """Base class for streaming jobs that commit once per micro-batch and skip replayed batches.

    The checkpoint and results share one folder, and a restarted job resumes from the checkpoint.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.store = Store(spark, folder)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def update(self, batch: DataFrame, commit: Commit) -> None:
        """Write the changes from one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed micro-batch."""

    def start(
        self, stream: DataFrame, partitions: int | None = None, **trigger_options
    ) -> StreamingQuery:
        """Start the streaming query, passing `trigger_options` to `DataStreamWriter.trigger`.

        The number of state `partitions` is fixed on the first run and defaults to the session's
        number of shuffle partitions.
        """
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_once)
            .option("checkpointLocation", f"{self.store.root}/checkpoint")
        )
        with _override_query_settings(self.spark, partitions):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> None:
        """Process all available input, then stop."""
        self.start(stream, partitions, availableNow=True).awaitTermination()

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        label = f"batch {batch_id}"
        if self.store.has(label):
            # Spark only saves a batch's state when its rows are consumed, so write them to the noop sink.
            batch.write.format("noop").mode("append").save()
            return
        with self.store.commit(label) as commit:
            self.update(batch, commit)
        if batch_id and batch_id % _BATCHES_KEPT == 0:
            self.store.expire(states=_BATCHES_KEPT)
