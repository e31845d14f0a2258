"""Jobs that export the action table in other formats."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from shoptrail.operators.behaviors import filter_by_behavior, build_behavior_feeds
from shoptrail.operators.parsing import format_lines
from shoptrail.schema import BEHAVIOR_FIELDS
from shoptrail.sources.filesystem import create_marker, exists
from shoptrail.sources.textlog import write_lines


def export_log(actions: DataFrame, output: str) -> DataFrame:
    """Write actions as text to `log`, in order of arrival, and those it cannot carry to `held_back`."""
    formatted = format_lines(actions)
    write_lines(formatted.filter(isnull("problem")), "line", ["seq"], f"{output}/log")
    formatted.filter(isnotnull("problem")).drop("line").write.parquet(
        f"{output}/held_back"
    )
    return formatted.select("seq", "line", "problem")


def export_feeds(actions: DataFrame, output: str) -> DataFrame:
    """Write the `feed=click`, `feed=order` and `feed=payment` partitions to a new directory and return their rows.

    Each feed is written separately because a partitioned write would sort every input split in memory.
    """
    spark = actions.sparkSession
    if exists(spark, output):
        raise FileExistsError(output)
    for behavior in BEHAVIOR_FIELDS:
        feed = build_behavior_feeds(filter_by_behavior(actions, behavior)).filter(
            col("feed") == behavior
        )
        feed.drop("feed").write.parquet(f"{output}/feed={behavior}")
    create_marker(spark, f"{output}/_SUCCESS")
    return spark.read.schema(build_behavior_feeds(actions).schema).parquet(output)
