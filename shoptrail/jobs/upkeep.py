"""Maintenance jobs for a date-partitioned action table: file compaction and erasure of dormant accounts.

Both jobs rewrite whole date partitions and swap them in with one atomic commit, so an interruption
never loses or duplicates rows. Replaced files are then deleted if the current run wrote them. Files
from earlier runs are never deleted here: both jobs return their directories for the table owner to delete.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    isnull,
    lit,
    md5,
    sort_array,
    to_date,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from shoptrail.functions.times import UNDATED, action_day
from shoptrail.jobs.loading import DAY_COLUMN
from shoptrail.operators.parsing import (
    get_valid_actions,
    parse_lines,
    get_rejected_lines,
)
from shoptrail.operators.skew import LookupTable
from shoptrail.operators.users import has_valid_session_id, signed_in
from shoptrail.schema import ACTIONS_SCHEMA
from shoptrail.sources.store import Store
from shoptrail.sources.tables import rebalance_for_write
from shoptrail.sources.workspace import materialize

_STORED_SCHEMA = StructType(
    [
        *ACTIONS_SCHEMA,
        StructField("log_file", StringType()),
        StructField(DAY_COLUMN, StringType()),
    ]
)
_SCHEMA_WITH_BATCH = StructType([*_STORED_SCHEMA, StructField("batch", StringType())])
_PARTITION_COLUMNS = (DAY_COLUMN, "batch")


class DatePartitionedActions:
    """An action table in which each file holds a single raw `action_date` value, even an unparseable one."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder)

    def add(self, actions: DataFrame, rejected: DataFrame | None = None) -> None:
        """Append actions with a bigint `seq`, writing separate files per date and, if present, per `log_file`."""
        partition = when(action_day().isNotNull(), col("action_date"))
        partition = partition.otherwise(concat(lit(f"{UNDATED}-"), md5("action_date")))
        log_file = (
            col("log_file")
            if "log_file" in actions.columns
            else lit(None).cast("string")
        )
        rows = actions.withColumns(
            {
                DAY_COLUMN: partition,
                "log_file": log_file,
                "batch": F.hex(xxhash64(log_file)),
            }
        )
        with self.store.commit("add") as commit:
            commit.append(
                "actions",
                rebalance_for_write(
                    rows.select(_SCHEMA_WITH_BATCH.names), _PARTITION_COLUMNS
                ),
                _PARTITION_COLUMNS,
                fold=None,
            )
            if rejected is not None:
                commit.append("rejected", rejected)

    def add_log(self, archive: DataFrame) -> None:
        """Append the valid lines of an archive (seq, log_file, line) and quarantine the rest in `rejected`."""
        parsed = parse_lines(archive)
        self.add(get_valid_actions(parsed), get_rejected_lines(parsed))

    def actions(self) -> DataFrame:
        return self.store.read("actions", _SCHEMA_WITH_BATCH).drop("batch")

    def files(self) -> DataFrame:
        """Return the partition, path and `file_size` of each data file."""
        return (
            self.actions()
            .select(DAY_COLUMN, "_metadata.file_path", "_metadata.file_size")
            .distinct()
        )

    def _rewrite(self, rows: DataFrame, days: Sequence[str]) -> None:
        sorted_rows = rows.withColumn("batch", lit("all")).sortWithinPartitions(
            *_PARTITION_COLUMNS, "seq"
        )
        with self.store.commit("rewrite") as commit:
            commit.replace_partitions("actions", sorted_rows, _PARTITION_COLUMNS, days)

    def compact(self, target_bytes: int = 128 * 2**20) -> list[str]:
        """Compact each date until no two of its files total less than `target_bytes`. Other dates are untouched."""
        while True:
            plan = materialize(
                _plan_compaction(self.files(), target_bytes), "compaction"
            )
            num_files_by_day = dict(plan.select(DAY_COLUMN, "wanted").collect())
            if not num_files_by_day:
                return self.store.expire()
            rows = LookupTable(plan, [DAY_COLUMN], stored=True).join(
                self.actions().filter(col(DAY_COLUMN).isin(list(num_files_by_day)))
            )
            # Each task sorts exactly one output file. Hash partitioning by date would give some tasks several.
            partition_id = expr("int(first_file + pmod(hash(seq), wanted))")
            repartitioned = rows.repartitionById(
                sum(num_files_by_day.values()), partition_id
            )
            self._rewrite(
                repartitioned.drop("wanted", "first_file"), list(num_files_by_day)
            )

    def erase_dormant(self, cutoff: str) -> tuple[DataFrame, list[str]]:
        """Erase users whose last valid action date is before `cutoff`, along with guest actions in their sessions.

        Returns each date's `erased_user_count` and `erased_guest_count`, and the directories left to delete.
        """
        flagged = _with_erasure_flag(self.actions(), cutoff)
        is_guest = isnull("user_id")
        counts = flagged.groupBy(DAY_COLUMN, "action_date").agg(
            count_if(col("erased") & ~is_guest).alias("erased_user_count"),
            count_if(col("erased") & is_guest).alias("erased_guest_count"),
        )
        counts = materialize(counts, "erasures")
        if days := [
            row[DAY_COLUMN]
            for row in counts.filter(
                "erased_user_count + erased_guest_count > 0"
            ).collect()
        ]:
            retained = flagged.filter(
                col(DAY_COLUMN).isin(days) & ~col("erased")
            ).select(_STORED_SCHEMA.names)
            self._rewrite(rebalance_for_write(retained, [DAY_COLUMN]), days)
        return counts.drop(DAY_COLUMN), self.store.expire()


def _plan_compaction(files: DataFrame, target_bytes: int) -> DataFrame:
    """Return the dates to compact, each with its target file count and the global index of its first output file."""
    two_smallest = F.slice(sort_array(collect_list("file_size")), 1, 2).alias(
        "smallest"
    )
    day_stats = files.groupBy(DAY_COLUMN).agg(
        two_smallest, F.sum("file_size").alias("size"), count("*").alias("n")
    )
    # Merged rows may compress better than estimated. Each pass reduces the file count, so compaction terminates.
    target_file_count = expr(
        f"greatest(1, least(n - 1, size div {target_bytes:d}))"
    ).alias("wanted")
    plan = day_stats.filter(
        f"smallest[0] + get(smallest, 1) < {target_bytes:d}"
    ).select(DAY_COLUMN, target_file_count)
    # This unpartitioned window stays small because there is only one row per date.
    return plan.withColumn(
        "first_file", F.sum("wanted").over(Window.orderBy(DAY_COLUMN)) - col("wanted")
    )


def _with_erasure_flag(actions: DataFrame, cutoff: str) -> DataFrame:
    last_active = (
        signed_in(actions).groupBy("user_id").agg(F.max(action_day()).alias("last_day"))
    )
    dormant_users = LookupTable(
        last_active.filter(col("last_day") < to_date(lit(cutoff))), ["user_id"]
    )
    sessions = (
        dormant_users.join(actions.filter(has_valid_session_id()), "left_semi")
        .select("session_id")
        .distinct()
    )
    flagged = LookupTable(
        sessions.withColumn("is_theirs", lit(True)), ["session_id"]
    ).join(actions, "left")
    should_erase = expr(
        "last_day is not null or (user_id is null and is_theirs is not null)"
    )
    return dormant_users.join(flagged, "left").withColumn("erased", should_erase)
