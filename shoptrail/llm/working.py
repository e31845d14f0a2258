"""Helpers for materializing the intermediate tables of the corpus operators."""

import threading
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.tables import write_table
from shoptrail.sources.workspace import create_work_path, working_scope

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LOCK = threading.Lock()
_saved_cleanup_settings: dict[SparkSession, list[str]] = defaultdict(list)


def _write(rows: DataFrame, path: str) -> DataFrame:
    """Write with shuffle cleanup enabled, restoring the setting once no thread is writing through the session."""
    spark = rows.sparkSession
    with _LOCK:
        _saved_cleanup_settings[spark].append(spark.conf.get(_SHUFFLE_CLEANUP_SETTING))
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return write_table(rows, path)
    finally:
        with _LOCK:
            spark.conf.set(
                _SHUFFLE_CLEANUP_SETTING, _saved_cleanup_settings[spark].pop()
            )


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as an intermediate table in the shared directory and clean up its shuffle files.

    Materialized tables survive executor loss. They also let Spark split a skewed join, which it cannot
    do when one side comes directly from an aggregation.
    """
    return _write(rows, create_work_path(rows.sparkSession, label))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `compute` and delete the intermediate tables it created."""
    path = create_work_path(spark, label)
    with working_scope(spark):
        return _write(compute(), path)


def materialize_parts(
    spark: SparkSession, compute: Callable[[], Iterable[DataFrame]], label: str
) -> DataFrame:
    """Like `materialize_result`, but for a multi-part result. Only one part's shuffle files exist at a time."""
    path = create_work_path(spark, label)
    with working_scope(spark):
        return reduce(
            DataFrame.union,
            [_write(part, f"{path}/{index}") for index, part in enumerate(compute())],
        )
