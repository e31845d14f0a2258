"""Helpers for running Python functions on executors over size-bounded Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.sources.filesystem import folder_until_exit, write_file
from shoptrail.sources.workspace import get_shared_folder

# Approximate amount of text a task processes at a time. Its arrays use about 30 times as much memory.
SLICE_BYTES = 2**20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Output of a mapped function: one sequence of values per schema column, or an empty sequence for no rows.
Columns = Sequence[Sequence]

_LOCK = threading.Lock()
_shipped_to: set[str] = set()


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip file so they can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    sc = spark.sparkContext
    if sc.applicationId in _shipped_to or not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{folder_until_exit(spark, get_shared_folder(spark))}/{package_dir.name}-tasks.zip"
    write_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_to.add(sc.applicationId)


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    with _LOCK:
        _ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(4 * SLICE_BYTES))
    return to_arrow_schema(StructType.fromDDL(schema))


def _as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(
            list(columns) or [[]] * len(schema), schema, strict=True
        )
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty, evenly sized slices of about `SLICE_BYTES` of text."""
    for batch in filter(len, batches):
        split_points = []
        if "text" in batch.schema.names:
            end_offsets = np.cumsum(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
            )
            n_slices = max(1, round(end_offsets[-1] / SLICE_BYTES))
            split_points = np.searchsorted(
                end_offsets, np.arange(1, n_slices) * end_offsets[-1] // n_slices
            )
        for start, end in pairwise(sorted({0, *split_points, len(batch)})):
            yield batch.slice(start, end - start)


def map_tasks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` once per partition, passing it an iterator over the partition's batch slices."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_partition(batches):
        for columns in func(slice_batches(batches)):
            yield _as_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each batch slice of `df`."""
    return map_tasks(df, lambda slices: map(func, slices), schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_group(group):
        return pa.Table.from_batches([_as_batch(func(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_group_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Cogroup by `key` and apply `func` to each pair of groups. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_task(left.sparkSession, schema)

    def process_cogroup(left_group, right_group):
        batches = [
            _as_batch(columns, arrow_schema)
            for columns in func(left_group, right_group)
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_cogroup, schema)
    )
