"""Temporary tables on shared cluster storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.filesystem import (
    register_owned_path,
    folder_for_block,
    folder_until_exit,
    remove_if_owned,
)
from shoptrail.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folder = cache(folder_until_exit)
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the current scope's or the application's working folder, which is deleted on exit."""
    folder = _scope_folder.get() or _application_folder(spark, get_shared_folder(spark))
    return f"{folder}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def working_scope(spark: SparkSession) -> Iterator[None]:
    """Delete temporary tables created in this context on exit, so they do not accumulate in long-running jobs."""
    with folder_for_block(spark, get_shared_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to a temporary table and read it back, so it is computed only once.

    This truncates lineage like a checkpoint. It also enables downstream column pruning and gives
    the planner accurate size statistics.
    """
    return write_table(rows, create_work_path(rows.sparkSession, label))


class IterationCheckpoint:
    """Checkpoint table for an iterative computation. Each version is deleted once the next is written."""

    def __init__(self, label: str):
        self._label, self._path = label, None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write the next version, which may depend on the previous one, and read it back."""
        spark = rows.sparkSession
        previous_path, self._path = self._path, register_owned_path(
            spark, create_work_path(spark, self._label)
        )
        checkpoint_df = write_table(rows, self._path)
        if previous_path:
            remove_if_owned(spark, previous_path)
        return checkpoint_df
