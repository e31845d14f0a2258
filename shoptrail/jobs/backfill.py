"""Helpers for backfilling incremental jobs from archived tables."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shoptrail.operators.ranking import rank_all
from shoptrail.sources.textlog import restore_log_files
from shoptrail.sources.workspace import create_work_path


def restore_log(archive: DataFrame) -> str:
    """Restore archived log lines to text files in a working directory and return its path."""
    log_dir = create_work_path(archive.sparkSession, "log")
    restore_log_files(archive, log_dir)
    return log_dir


def split_loads_by_arrival(df: DataFrame, num_loads: int) -> list[DataFrame]:
    """Split the rows into `num_loads` consecutive loads, each covering an equal range of `seq`."""
    min_seq, max_seq = (
        bound or 0 for bound in df.agg(F.min("seq"), F.max("seq")).first()
    )
    upper_bounds = [
        min_seq + (max_seq - min_seq) * i // num_loads for i in range(1, num_loads + 1)
    ]
    later_loads = [
        df.filter((col("seq") > start) & (col("seq") <= end))
        for start, end in pairwise(upper_bounds)
    ]
    return [df.filter(col("seq") <= upper_bounds[0]), *later_loads]


def split_loads_by_file(archive: DataFrame, num_loads: int) -> list[DataFrame]:
    """Split whole files evenly into `num_loads` loads in file name order, rounding load boundaries down."""
    ranked_files = rank_all(
        archive.select("log_file").distinct(), [], [col("log_file")]
    )
    num_files = ranked_files.count()
    first_file_aggs = [
        F.min(when(col("place") > num_files * i // num_loads, col("log_file")))
        for i in range(num_loads)
    ]
    lower_bound_filters = [
        col("log_file") >= lit(name)
        for name in ranked_files.agg(*first_file_aggs).first()
    ]
    return [
        archive.filter(current & ~following)
        for current, following in pairwise([*lower_bound_filters, lit(False)])
    ]
