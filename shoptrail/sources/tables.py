"""Parquet I/O for the shop's input tables and job outputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shoptrail.schema import ACTIONS_SCHEMA

# Input table schemas. Each table is stored in the data folder as NAME.parquet, either a file or a folder.
TABLE_SCHEMAS = {
    "visit_actions": ACTIONS_SCHEMA,
    "action_log": "seq bigint, log_file string, line string",
    "products": "product_id bigint, category_id bigint, product_name string",
    "categories": "category_id bigint, category_name string",
    "cities": "city_id bigint, city_name string, area string",
    "page_paths": "path_id bigint, path_name string, step_no bigint, page_id bigint",
}
# Number of hash buckets for persisted state. Changing it makes existing stores unreadable.
_NUM_KEY_BUCKETS = 128


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed actions table, the input to most analyses."""
    return read_table(spark, data_dir, "visit_actions")


def create_landing_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a streaming reader for files in a landing folder."""
    # By default Spark skips files over a week older than the newest one, which could drop a restored backlog.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back, failing if the path already exists."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns so that tasks do not each write a small file per outlier date.

    Adaptive query execution splits skewed partitions across multiple write tasks.
    """
    return rows.hint("rebalance", *partition_by)


def key_bucket(key: str) -> Column:
    """Hash the key into a `bucket` partition column so that small loads can use partition pruning."""
    return pmod(F.hash(key), lit(_NUM_KEY_BUCKETS)).alias("bucket")


def filter_matching_partitions(
    table_df: DataFrame, rows: DataFrame, partition_column: str
) -> DataFrame:
    """Filter a table to the partitions present in `rows`. The collect is bounded by the number of dates or buckets."""
    partition_values = [
        row[partition_column]
        for row in rows.select(partition_column).distinct().collect()
    ]
    return table_df.filter(table_df[partition_column].isin(partition_values))
