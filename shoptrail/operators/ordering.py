"""Skew-tolerant window functions.

`Window.partitionBy("session_id")` sorts each session in one task, and a crawler session can account
for a third of the log. This module takes range boundaries from a bounded sample of the rows: hot
keys are split into consecutive segments at their sampled rows, and all other groups are left unsplit.
Windows run per segment in a single shuffle, and a small amount of state is propagated across
segment boundaries. Results are identical to those of a window over the whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shoptrail.operators.skew import (
    HOT_KEY_SAMPLES,
    repartition_for_memory,
    sample_by_hash,
    get_max_sample_size,
)

# 0 for an unsplit group; otherwise the 1-based segment number in the group's sort order.
SEGMENT_COLUMN = "_segment"
# True for a row at a range boundary, which is the first row of its segment.
_AT_BOUNDARY_COLUMN = "_at_cut"

SESSION_ORDER = ("action_time", "seq")


def session_place() -> Column:
    """Return the sort key that orders actions within a session."""
    return struct(*SESSION_ORDER)


def _with_range_boundaries(
    df: DataFrame,
    probe: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    max_samples: int,
) -> DataFrame:
    """Attach each hot key's sorted range boundaries to its rows, with at most `max_samples` across all keys."""
    hot_key_samples = (
        sample_by_hash(probe.select(*keys, *order), max_samples)
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct(*order))).alias("drawn"))
        .filter(size("drawn") >= HOT_KEY_SAMPLES)
    )
    # Skip the earliest sampled row so that the first segment is never empty.
    boundaries = hot_key_samples.select(
        *keys, F.slice("drawn", 2, size("drawn")).alias("_cuts")
    )
    if not keys:
        return df.withColumn("_cuts", boundaries.scalar())
    return df.join(broadcast(boundaries), list(keys), "left")


def _assign_segments(
    df: DataFrame, probe: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    max_samples = get_max_sample_size(df.sparkSession)
    with_boundaries = _with_range_boundaries(
        df, probe, keys, order, max_samples
    ).withColumns({"_place": struct(*order), "_passed": lit(0)})
    # The binary search is unrolled because a higher-order function would fall back from codegen and
    # copy the boundary array into every row.
    for bit in reversed(range(max_samples.bit_length())):
        search_step = (
            f"_passed + if(get(_cuts, _passed + {2**bit - 1}) <= _place, {2**bit}, 0)"
        )
        with_boundaries = with_boundaries.withColumn("_passed", expr(search_step))
    return with_boundaries.select(
        *df.columns,
        # A generator stops the optimizer from inlining the search expression, which doubles in size at each step.
        expr("explode(array(if(_cuts is null, 0, _passed + 1)))").alias(SEGMENT_COLUMN),
        expr("get(_cuts, _passed - 1) <=> _place").alias(_AT_BOUNDARY_COLUMN),
        col("_cuts").isNotNull().alias("_is_cut_up"),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in ascending order within their groups. Build one with `in_order` or `in_session_order`."""

    segmented: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        """The rows with any added columns, excluding the internal segment columns."""
        return self.segmented.drop(SEGMENT_COLUMN, _AT_BOUNDARY_COLUMN, "_is_cut_up")

    @property
    def segment_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SEGMENT_COLUMN).orderBy(*self.order)

    def with_next(
        self, row_count: int | None = None, /, **columns: str
    ) -> OrderedGroups:
        """Add a lead column for each `name=source` pair; NULL in the last row of a group.

        Pass `row_count` to bound the number of rows sorted per task.
        """
        df = self._overlapping()
        if row_count is not None:
            df = repartition_for_memory(df, row_count, *self.keys, SEGMENT_COLUMN)
        with_leads = df.withColumns(self._leads(columns))
        return replace(self, segmented=with_leads.filter("_lent = 0").drop("_lent"))

    def numbered(self, name: str, **columns: str) -> DataFrame:
        """Combine `with_next` and `with_position`, saving a scan by reusing the shuffle to count segment rows."""
        shuffled = (
            self._overlapping()
            .drop(_AT_BOUNDARY_COLUMN, "_is_cut_up")
            .repartition(*self.keys, SEGMENT_COLUMN)
        )
        # Spark reuses an exchange only if its consumers read the same rows and columns. The aggregation therefore
        # hashes every column, and collapses unsplit groups into one row instead of filtering them out.
        group_key = when(col(SEGMENT_COLUMN) > 0, struct(*self.keys))
        segment_counts = shuffled.groupBy(
            group_key.alias("_group"), col(SEGMENT_COLUMN).alias("_no")
        ).agg(
            count_if(col("_lent") == 0).alias("_rows"),
            F.max(F.hash(*shuffled.columns)).alias("_digest"),
        )
        preceding_window = (
            Window.partitionBy("_group")
            .orderBy("_no", "_digest")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = segment_counts.select(
            "_group", "_no", F.sum("_rows").over(preceding_window).alias("_carried")
        )
        window_cols = self._leads(columns) | {
            name: row_number().over(self.segment_window)
        }
        join_condition = group_key.eqNullSafe(col("_group")) & col(
            SEGMENT_COLUMN
        ).eqNullSafe(col("_no"))
        joined = (
            shuffled.withColumns(window_cols)
            .filter("_lent = 0")
            .join(broadcast(offsets), join_condition, "left")
        )
        return joined.withColumn(name, zeroifnull("_carried") + col(name)).select(
            *self.rows.columns, *window_cols
        )

    def with_first_flag(self, name: str) -> OrderedGroups:
        """Add a boolean column that flags the first row of each group."""
        is_first = (row_number().over(self.segment_window) == 1) & ~col(
            _AT_BOUNDARY_COLUMN
        )
        return replace(self, segmented=self.segmented.withColumn(name, is_first))

    def with_position(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within the group, as a bigint."""
        position = coalesce("_carried", lit(0)) + row_number().over(self.segment_window)
        with_offsets = self._with_carried(F.sum, lit(1))
        return replace(
            self, segmented=with_offsets.withColumn(name, position).drop("_carried")
        )

    def with_earlier_max(self, name: str, value: Column) -> OrderedGroups:
        """Add the running maximum of `value` within the group, excluding the current row and ignoring NULLs."""
        preceding_window = self.segment_window.rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_max = greatest("_carried", F.max(value).over(preceding_window))
        with_prior_max = self._with_carried(F.max, value)
        return replace(
            self,
            segmented=with_prior_max.withColumn(name, running_max).drop("_carried"),
        )

    def runs(
        self,
        name: str,
        value_col: str,
        length: int,
        among: Column | None = None,
        row_count: int | None = None,
    ) -> DataFrame:
        """Add an array of the non-NULL column `value_col` over a sliding window starting at each row.

        The array has `length` elements, or fewer near the end of the group. If `among` is given,
        rows are filtered by it first. See `repartition_for_memory` for `row_count`.
        """
        df = self.segmented if among is None else self.segmented.filter(among)
        # A run extends at most `length` rows into later segments, so only their leading rows are needed.
        split_rows = df.filter("_is_cut_up").withColumn(
            "_no", row_number().over(self.segment_window)
        )
        lookahead_window = (
            Window.partitionBy(*self.keys).orderBy(*self.order).rowsBetween(1, length)
        )
        lookaheads = (
            split_rows.filter(col("_no") <= length)
            .withColumn("_after", collect_list(value_col).over(lookahead_window))
            .groupBy(*self.keys, SEGMENT_COLUMN)
            .agg(max_by("_after", "_no").alias("_after"))
        )
        segment_values = array(
            col(value_col),
            *(lead(value_col, n).over(self.segment_window) for n in range(1, length)),
        )
        run = F.slice(
            concat(array_compact(segment_values), coalesce("_after", array())),
            1,
            length,
        )
        if row_count is not None:
            df = repartition_for_memory(df, row_count, *self.keys, SEGMENT_COLUMN)
        joined = df.join(broadcast(lookaheads), [*self.keys, SEGMENT_COLUMN], "left")
        return replace(self, segmented=joined.withColumn(name, run).drop("_after")).rows

    def _overlapping(self) -> DataFrame:
        """Copy each boundary row to the end of the previous segment, marking the copy with `_lent` = 1."""
        overlap_flag = explode(
            when(col(_AT_BOUNDARY_COLUMN), lit([0, 1])).otherwise(lit([0]))
        )
        return self.segmented.withColumn("_lent", overlap_flag).withColumn(
            SEGMENT_COLUMN, col(SEGMENT_COLUMN) - col("_lent")
        )

    def _leads(self, columns: dict[str, str]) -> dict[str, Column]:
        return {
            name: lead(source).over(self.segment_window)
            for name, source in columns.items()
        }

    def _with_carried(
        self, agg_func: Callable[[Column], Column], value: Column
    ) -> DataFrame:
        """Add the aggregate over the group's preceding segments by broadcasting one row per segment."""
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(SEGMENT_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggregates = (
            self.segmented.filter("_is_cut_up")
            .groupBy(*self.keys, SEGMENT_COLUMN)
            .agg(agg_func(value).alias("_total"))
            .select(
                *self.keys,
                SEGMENT_COLUMN,
                agg_func(col("_total")).over(preceding_window).alias("_carried"),
            )
        )
        return self.segmented.join(
            broadcast(prefix_aggregates), [*self.keys, SEGMENT_COLUMN], "left"
        )


def in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    probe: DataFrame | None = None,
) -> OrderedGroups:
    """Order the rows within each group defined by `keys`, or globally if there are no keys.

    `order` must uniquely identify the rows of a group. `df` is scanned more than once for counting
    and sampling, so `materialize` it first if it is expensive to compute. Alternatively, pass a
    random subset as `probe` to count and sample that instead.
    """
    return OrderedGroups(
        _assign_segments(df, df if probe is None else probe, keys, order),
        tuple(keys),
        tuple(order),
    )


def in_session_order(
    actions: DataFrame, *columns: str | Column, probe: DataFrame | None = None
) -> OrderedGroups:
    """Select the given columns and order each session's actions by timestamp string, then by arrival."""
    return in_order(
        actions.select("session_id", *SESSION_ORDER, *columns),
        ["session_id"],
        SESSION_ORDER,
        probe,
    )
