"""Read and write the action log as text files.

A log path is a file, a folder or a glob. Each file is identified by its path relative to the log root: the
folder itself, the file's parent, or the folder above the glob's first wildcard. A log file can also be
a `log_file=NAME` partition of sequentially numbered part files, which allows parallel writes.
"""

import re
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    shiftleft,
    spark_partition_id,
    struct,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from shoptrail.sources.filesystem import glob_exists, is_folder, qualify_path
from shoptrail.sources.tables import create_landing_reader

LINES_SCHEMA = "seq struct<log_file: string, part: string, block: bigint, row: bigint>, log_file string, line string"
_TEXT_SCHEMA = "value string"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BYTE_ORDER_MARK = "\ufeff"


def _is_partitioned(spark: SparkSession, path: str) -> bool:
    return glob_exists(spark, f"{path}/log_file=*")


def _get_root_depth(spark: SparkSession, path: str) -> int:
    prefix, *glob_suffix = re.split(r"[*?\[{]", path, maxsplit=1)
    ends_below_root = bool(glob_suffix) or not is_folder(spark, path)
    absolute_path = urlsplit(
        qualify_path(spark, f"{prefix}any" if glob_suffix else path)
    ).path.rstrip("/")
    return absolute_path.count("/") - ends_below_root


def _log_file_column(files_df: DataFrame, path: str) -> Column:
    if "log_file" in files_df.columns:
        return coalesce("log_file", lit("")).alias("log_file")
    root_pattern = rf"\A[^/]*(?://[^/]*)?+(?:/[^/]+){{{_get_root_depth(files_df.sparkSession, path)}}}/"
    relative_path = regexp_replace("_metadata.file_path", root_pattern, "")
    return url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("log_file")


def _configure_log_reader(
    reader: DataFrameReader | DataStreamReader,
    spark: SparkSession,
    path: str,
    schema: str,
):
    if _is_partitioned(spark, path):
        return reader.schema(f"{schema}, log_file string")
    return reader.schema(schema).option("recursiveFileLookup", True)


def _with_file_metadata(text_df: DataFrame, path: str) -> DataFrame:
    # This goes into a sort key, so keep only the numbered prefix of names like part-00012-UUID.txt.
    part = (
        substring_index("_metadata.file_name", "-", 2)
        if "log_file" in text_df.columns
        else lit("")
    )
    return text_df.select(
        _log_file_column(text_df, path),
        part.alias("part"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )


def with_input_order(lines_df: DataFrame) -> DataFrame:
    """Build `seq`, a struct that sorts in input order, from each line's file metadata.

    Lines within a block get consecutive `seq.row` values, so numbering them requires no shuffle.
    """
    row_id = monotonically_increasing_id().alias("row")
    return lines_df.select(
        struct("log_file", "part", "block", row_id).alias("seq"), "log_file", "line"
    )


def read_lines(
    spark: SparkSession, path: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read the log as (seq, log_file, line). If `only` is given, only the named files are opened."""
    lines_df = _with_file_metadata(
        _configure_log_reader(spark.read, spark, path, _TEXT_SCHEMA).text(path), path
    )
    if only is not None:
        lines_df = lines_df.filter(col("log_file").isin(list(only)))
    return with_input_order(lines_df)


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the log as a file stream. Callers should apply `with_input_order` to each micro-batch."""
    reader = create_landing_reader(spark, _TEXT_SCHEMA, files_per_batch)
    return _with_file_metadata(
        _configure_log_reader(reader, spark, path, _TEXT_SCHEMA).text(path), path
    )


def list_log_files(spark: SparkSession, path: str) -> DataFrame:
    """List the names of the non-empty log files in a folder without reading their contents."""
    files_df = _configure_log_reader(
        spark.read.format("binaryFile"), spark, path, _BINARY_FILE_SCHEMA
    ).load(path)
    return files_df.select(_log_file_column(files_df, path)).distinct()


def _sort_and_escape_bom(archive_df: DataFrame) -> DataFrame:
    """Sort the lines and double any byte order mark that starts a part file, since readers strip the first one."""
    has_bom = col("line").startswith(_BYTE_ORDER_MARK)
    if archive_df.filter(has_bom).isEmpty():
        return archive_df.orderBy("log_file", "seq")
    first_lines_df = archive_df.groupBy("log_file").agg(
        F.min("seq").alias("seq"), lit(True).alias("starts_file")
    )
    lines_df = archive_df.join(first_lines_df, ["log_file", "seq"], "left").orderBy(
        "log_file", "seq"
    )
    is_first_in_partition = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    lines_df = lines_df.withColumn("starts_task", is_first_in_partition)
    extra_bom = when(
        has_bom & (col("starts_task") | col("starts_file")), _BYTE_ORDER_MARK
    )
    return lines_df.withColumn("line", concat_ws("", extra_bom, "line"))


def restore_log_files(archive_df: DataFrame, path: str) -> None:
    """Rebuild log files from archived (seq, log_file, line) rows and append them to a log folder."""
    lines_df = _sort_and_escape_bom(archive_df).select("log_file", "line")
    lines_df.write.mode("append").option("maxRecordsPerFile", 0).partitionBy(
        "log_file"
    ).text(path)


def write_lines(
    df: DataFrame, line_column: str, order: Sequence[str], path: str
) -> None:
    """Write one column to new UTF-8 text files, globally sorted by `order` when read in file name order."""
    df.orderBy(*order).select(line_column).write.text(path)
