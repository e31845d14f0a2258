"""Jobs that load the text log into typed tables.

The output is written in a single pass, with a small number of files per day. Valid actions go to
`outcome=loaded/action_day=DATE`, and malformed lines are quarantined unchanged in `outcome=rejected`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from shoptrail.functions.behaviors import with_marker
from shoptrail.functions.times import UNDATED, day_partition
from shoptrail.operators.parsing import (
    get_valid_actions,
    apply_error_policy,
    summarize_file_validation,
    is_rejected,
    parse_lines,
    get_rejected_lines,
)
from shoptrail.operators.ranking import rank_all
from shoptrail.operators.skew import (
    LookupTable,
    aggregate_with_bounded_memory,
    compute_memory_bounded_partitions,
)
from shoptrail.schema import ACTIONS_SCHEMA, FIELDS
from shoptrail.sources.store import Store
from shoptrail.sources.tables import (
    rebalance_for_write,
    filter_matching_partitions,
    write_table,
)
from shoptrail.sources.textlog import list_log_files, read_lines
from shoptrail.sources.workspace import materialize

DAY_COLUMN = "action_day"
LOG_PARTITIONS = ("outcome", DAY_COLUMN)
_FILE_RECORD_SCHEMA = (
    "log_file string, run_no int, loaded_count bigint, rejected_count bigint"
)
_MERGED_ACTIONS_SCHEMA = StructType(
    [
        *ACTIONS_SCHEMA,
        StructField("merged_in", BooleanType()),
        StructField(DAY_COLUMN, StringType()),
    ]
)


def with_day_partition(actions: DataFrame) -> DataFrame:
    """Add the day partition column, derived from `action_date`."""
    return actions.withColumn(DAY_COLUMN, day_partition(col("action_date")))


def classify_log_lines(lines: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Parse log lines and add the `LOG_PARTITIONS` columns. Only rejected lines keep their raw text."""
    rejected = is_rejected()
    return with_day_partition(
        apply_error_policy(parse_lines(lines), on_error)
    ).withColumns(
        {
            "outcome": when(rejected, "rejected").otherwise("loaded"),
            DAY_COLUMN: when(rejected, UNDATED).otherwise(col(DAY_COLUMN)),
            "line": when(rejected, col("line")),
        }
    )


def get_loaded_actions(loaded_log: DataFrame) -> DataFrame:
    """Return the typed actions from a loaded log."""
    return get_valid_actions(loaded_log.filter("outcome = 'loaded'"))


def get_quarantined_lines(loaded_log: DataFrame) -> DataFrame:
    """Return the quarantined lines from a loaded log."""
    return get_rejected_lines(loaded_log.filter("outcome = 'rejected'"))


def load_log(
    spark: SparkSession, log: str, output: str, on_error: str = "quarantine"
) -> DataFrame:
    """Load a text log into a new directory and return the stored actions."""
    classified = rebalance_for_write(
        classify_log_lines(read_lines(spark, log), on_error), LOG_PARTITIONS
    )
    return get_loaded_actions(write_table(classified, output, LOG_PARTITIONS))


def load_valid_files(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Load only the files in which every line parses, and return each file's validation result.

    All validation results are written to `files` before any action is written to `actions`.
    """
    lines = read_lines(spark, log)
    validation_results = write_table(
        summarize_file_validation(parse_lines(lines)), f"{output}/files"
    )
    valid_files = LookupTable(
        validation_results.filter("accepted").select("log_file"),
        ["log_file"],
        stored=True,
    )
    actions = with_day_partition(
        get_valid_actions(parse_lines(valid_files.join(lines, "left_semi")))
    )
    stored = write_table(
        rebalance_for_write(actions, [DAY_COLUMN]), f"{output}/actions", [DAY_COLUMN]
    )
    loaded_counts = stored.groupBy("log_file").agg(count("*").alias("loaded_count"))
    return validation_results.join(loaded_counts, "log_file", "left").fillna(
        {"loaded_count": 0}
    )


class LogLoader:
    """Loads each file in a landing directory exactly once, across any number of runs.

    A file's rows and its entry in the manifest of loaded files are committed atomically, so a run can
    safely stop at any point. Files must be complete when they land. They are identified by their path
    relative to the landing directory, so every run must use the same directory.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.store = Store(spark, folder)

    def load_new_files(
        self, landing_dir: str, run_no: int, files_per_commit: int = 10_000
    ) -> None:
        """Load all files missing from the manifest, committing in batches. Already loaded files are not opened."""
        landed_files = list_log_files(self.spark, landing_dir)
        while True:
            pending_files = landed_files.join(
                self.files(), "log_file", "left_anti"
            ).orderBy("log_file")
            names = [row.log_file for row in pending_files.take(files_per_commit)]
            if names:
                self._load(
                    landed_files.filter(col("log_file").isin(names)),
                    read_lines(self.spark, landing_dir, names),
                    run_no,
                )
            if len(names) < files_per_commit:
                return

    def _load(self, files: DataFrame, lines: DataFrame, run_no: int) -> None:
        with self.store.commit(f"run {run_no}") as commit:
            stored = commit.append(
                "log",
                rebalance_for_write(classify_log_lines(lines), LOG_PARTITIONS),
                LOG_PARTITIONS,
            )
            counts = stored.groupBy("log_file").agg(
                count_if(~is_rejected()).alias("loaded_count"),
                count_if(is_rejected()).alias("rejected_count"),
            )
            commit.append(
                "files",
                files.withColumn("run_no", lit(run_no))
                .join(counts, "log_file", "left")
                .fillna(0),
            )

    def files(self) -> DataFrame:
        """Return the manifest of loaded files."""
        return self.store.read("files", StructType.fromDDL(_FILE_RECORD_SCHEMA))

    def log(self) -> DataFrame:
        """Return all rows loaded so far; see `get_loaded_actions` and `get_quarantined_lines`."""
        return self.store.read("log")


class ActionTable:
    """A stored action table updated by insert-only merges of log lines."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder)

    def create(self, actions: DataFrame) -> None:
        """Create the table from existing actions with a bigint `seq`. Rows are stored as is, including duplicates."""
        if self.store.commit_count():
            raise FileExistsError(f"{self.store.root} already holds a table")
        rows = with_day_partition(actions.to(ACTIONS_SCHEMA)).withColumn(
            "merged_in", lit(False)
        )
        # Each write task sorts by day. Range partitioning bounds its rows, however large a day or input split is.
        repartitioned = rows.repartitionByRange(
            compute_memory_bounded_partitions(actions.sparkSession, actions.count()),
            DAY_COLUMN,
            "seq",
        )
        with self.store.commit("create") as commit:
            commit.append("actions", repartitioned, [DAY_COLUMN])

    def merge(self, lines: DataFrame) -> None:
        """Deduplicate the parsed actions, insert those not yet in the table, and quarantine new malformed lines."""
        with self.store.commit("merge") as commit:
            parsed = materialize(classify_log_lines(lines), "parsed-log")
            new_actions = materialize(
                self._missing(with_day_partition(get_loaded_actions(parsed))),
                "missing-actions",
            )
            if not new_actions.isEmpty():
                commit.append(
                    "actions",
                    with_day_partition(self._numbered(new_actions)),
                    [DAY_COLUMN],
                )
            rejected = get_quarantined_lines(parsed)
            already_rejected = (
                self.store.read("rejected", rejected.schema)
                .select("log_file", "line")
                .distinct()
            )
            commit.append(
                "rejected",
                LookupTable(already_rejected, already_rejected.columns).join(
                    rejected, "left_anti"
                ),
            )

    def _missing(self, incoming: DataFrame) -> DataFrame:
        """Return the distinct incoming actions not yet in the table, each with the `seq` of its first occurrence."""
        # Duplicate actions share a date, so only the day partitions present in the input are read.
        existing = filter_matching_partitions(self.actions(), incoming, DAY_COLUMN)
        existing = existing.select(
            col("seq").alias("held_seq"),
            *(with_marker(name).alias(name) for name in FIELDS),
        )
        combined = incoming.select("seq", *FIELDS).unionByName(
            existing, allowMissingColumns=True
        )
        # Unlike an anti join, an aggregation can collapse large numbers of duplicates before the shuffle.
        aggs = F.min("seq").alias("seq"), bool_or(isnull("seq")).alias("is_held")
        return aggregate_with_bounded_memory(combined, FIELDS, *aggs).filter(
            "not is_held"
        )

    def _numbered(self, new_actions: DataFrame) -> DataFrame:
        last_seq = self.actions().agg(zeroifnull(F.max("seq"))).scalar()
        ranked = rank_all(new_actions, [], [col("seq")], stored=True)
        return ranked.select(
            (last_seq + col("place")).alias("seq"),
            *FIELDS,
            lit(True).alias("merged_in"),
        )

    def actions(self) -> DataFrame:
        """Return the action table. Merged rows continue the `seq` numbering and have `merged_in` set."""
        return self.store.read("actions", _MERGED_ACTIONS_SCHEMA)

    def rejected(self) -> DataFrame:
        """Return the rejected lines from all merges."""
        return self.store.read("rejected")
