"""Queries on the text log. Its lines are archived in the `action_log` table and restored to files first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from shoptrail.jobs import exports, loading, reports
from shoptrail.jobs.backfill import split_loads_by_file, restore_log
from shoptrail.jobs.upkeep import DatePartitionedActions
from shoptrail.operators import parsing
from shoptrail.schema import FIELDS
from shoptrail.sources.tables import read_actions, read_table, write_table
from shoptrail.sources.textlog import read_lines, restore_log_files
from shoptrail.sources.workspace import create_work_path


def _restore_log_folder(spark: SparkSession, data_dir: str) -> str:
    return restore_log(read_table(spark, data_dir, "action_log"))


def hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the log's top 10 categories, ranked by clicks, then orders, then payments."""
    return reports.report_hot_categories(
        spark,
        _restore_log_folder(spark, data_dir),
        create_work_path(spark, "hot-categories"),
    )


def hot_categories_all_behaviors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the log's top 10 categories, counting each line toward every behavior it matches."""
    output_path = create_work_path(spark, "hot-categories")
    return reports.report_hot_categories(
        spark, _restore_log_folder(spark, data_dir), output_path, exclusive=False
    )


def hot_categories_from_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store partial counts per log file, then sum them and report the top 10 categories."""
    output_path = create_work_path(spark, "hot-categories")
    return reports.report_hot_categories_by_file(
        spark, _restore_log_folder(spark, data_dir), output_path
    )


def page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conversion rate of each main path step: the share of views followed directly by the next page."""
    return reports.report_page_conversion(
        spark,
        _restore_log_folder(spark, data_dir),
        create_work_path(spark, "conversion"),
    )


def read_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split log lines into string columns, keeping only lines with exactly 13 fields."""
    lines = read_lines(spark, _restore_log_folder(spark, data_dir))
    return parsing.get_valid_actions(parsing.split_lines(lines)).select(*FIELDS)


def parse_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log into a typed table partitioned by date, quarantining malformed lines."""
    return loading.load_log(
        spark, _restore_log_folder(spark, data_dir), create_work_path(spark, "actions")
    ).select(*FIELDS)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine archived lines that fail parsing, each with its rejection reason."""
    rejected = parsing.get_rejected_lines(
        parsing.parse_lines(read_table(spark, data_dir, "action_log"))
    )
    return write_table(rejected, create_work_path(spark, "quarantine"))


def validate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only fully valid log files and report the first malformed line of each rejected file."""
    return loading.load_valid_files(
        spark,
        _restore_log_folder(spark, data_dir),
        create_work_path(spark, "strict-load"),
    )


def resume_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log incrementally in three runs: one for each half of its files, then one with no new files."""
    landing_dir = create_work_path(spark, "landing")
    output_path = create_work_path(spark, "loaded-log")
    batches = split_loads_by_file(read_table(spark, data_dir, "action_log"), 2)
    for run_no, batch in enumerate(batches, start=1):
        restore_log_files(batch, landing_dir)
        loading.LogLoader(spark, output_path).load_new_files(landing_dir, run_no)
    loader = loading.LogLoader(spark, output_path)
    loader.load_new_files(landing_dir, len(batches) + 1)
    return loader.files()


def merge_log_into_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into a stored action table, replay the merge, and count existing and inserted rows by date."""
    table = loading.ActionTable(spark, create_work_path(spark, "action-table"))
    table.create(read_actions(spark, data_dir))
    for _ in range(2):
        table.merge(read_table(spark, data_dir, "action_log"))
    by_date = table.actions().groupBy("action_date")
    return by_date.agg(
        count_if(~col("merged_in")).alias("existing_count"),
        count_if("merged_in").alias("inserted_count"),
        count("*").alias("total_count"),
    )


def export_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the action table in the text log format, rejecting rows that cannot be serialized."""
    return exports.export_log(
        read_actions(spark, data_dir), create_work_path(spark, "export")
    )


def compact_action_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one data file per log file and date, compact them, and count actions and files per date partition."""
    table = DatePartitionedActions(spark, create_work_path(spark, "dated-actions"))
    table.add_log(read_table(spark, data_dir, "action_log"))
    table.compact()
    by_date = table.actions().select("*", "_metadata.file_path").groupBy("action_date")
    return by_date.agg(
        count_distinct("log_file").alias("log_file_count"),
        count("*").alias("action_count"),
        count_distinct("session_id").alias("session_count"),
        count_distinct("file_path").alias("file_count"),
    )
