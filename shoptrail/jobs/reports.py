"""Report jobs over the text log: top categories and page conversion.

Each job scans the log once and writes `report` (the report text) and `rejected` (the quarantined lines)
to its output directory. With `on_error="fail"`, a malformed line fails the job before either is written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull, lit, pmod, struct, when

from shoptrail.functions.reports import format_category_line, format_conversion_line
from shoptrail.operators.behaviors import explode_category_events
from shoptrail.operators.categories import (
    event_count_aggs,
    sum_count_aggs,
    top_categories,
)
from shoptrail.operators.conversion import HOP_KEYS, compute_path_conversion
from shoptrail.operators.parsing import (
    REJECTION_COLUMNS,
    apply_error_policy,
    is_rejected,
    parse_lines,
    split_lines,
)
from shoptrail.schema import MAIN_PATH
from shoptrail.sources.tables import write_table
from shoptrail.sources.textlog import read_lines, write_lines
from shoptrail.sources.workspace import materialize, create_work_path

# Sample 1 in N actions into a separate partition to find split points for long sessions without a full scan.
_PROBE_STRIDE = 32


def write_category_report(
    ranking: DataFrame, path: str, style: str = "tuple"
) -> DataFrame:
    """Write one line per ranked category, in rank order. Returns the ranking with its `report_line`."""
    report = ranking.withColumn("report_line", format_category_line(style))
    write_lines(report, "report_line", ["place"], path)
    return report


def write_conversion_report(rates: DataFrame, path: str) -> DataFrame:
    """Write one line per hop. Returns the rates with their `report_line`."""
    report = materialize(
        rates.withColumn("report_line", format_conversion_line()), "rates"
    )
    write_lines(report, "report_line", HOP_KEYS, path)
    return report


def _with_rejection(validated: DataFrame, on_error: str) -> DataFrame:
    rejection = when(is_rejected(), struct(*REJECTION_COLUMNS))
    return apply_error_policy(validated, on_error).withColumn("rejection", rejection)


def _quarantine_rejected_rows(df: DataFrame, output: str) -> DataFrame:
    """Materialize the rows to avoid rescanning the log, write out the rejected ones and return the rest."""
    stored = materialize(df, "log-pass")
    stored.filter(isnotnull("rejection")).select("rejection.*").write.parquet(
        f"{output}/rejected"
    )
    return stored.filter(isnull("rejection.reason")).drop("rejection")


def _count_log(
    lines: DataFrame,
    output: str,
    group_keys: Sequence[str],
    exclusive: bool,
    on_error: str,
) -> DataFrame:
    # Each rejected line passes through the aggregation as its own group.
    events = explode_category_events(
        _with_rejection(split_lines(lines), on_error), exclusive, keep_others=True
    )
    counts = _quarantine_rejected_rows(
        events.groupBy(*group_keys, "category_id", "rejection").agg(
            *event_count_aggs()
        ),
        output,
    )
    return counts.filter(isnotnull("category_id"))


def report_hot_categories(
    spark: SparkSession,
    log: str,
    output: str,
    n: int = 10,
    exclusive: bool = True,
    on_error: str = "quarantine",
) -> DataFrame:
    """Report the top `n` categories. If `exclusive` is false, a line counts towards each of its behaviours."""
    counts = _count_log(read_lines(spark, log), output, [], exclusive, on_error)
    return write_category_report(top_categories(counts, n), f"{output}/report")


def report_hot_categories_by_file(
    spark: SparkSession,
    log: str,
    output: str,
    n: int = 10,
    exclusive: bool = True,
    on_error: str = "quarantine",
) -> DataFrame:
    """Write per-file counts to `partials`, then sum them and report the top `n` categories."""
    per_file = _count_log(
        read_lines(spark, log), output, ["log_file"], exclusive, on_error
    )
    partials = write_table(per_file, f"{output}/partials")
    totals = partials.groupBy("category_id").agg(
        *sum_count_aggs(), count("*").alias("file_count")
    )
    return write_category_report(
        top_categories(totals, n), f"{output}/report", style="record"
    )


def report_page_conversion(
    spark: SparkSession,
    log: str,
    output: str,
    path: Sequence[int] = MAIN_PATH,
    on_error: str = "quarantine",
) -> DataFrame:
    """Report the conversion rate of each step of the path."""
    parsed = _with_rejection(parse_lines(read_lines(spark, log)), on_error)
    is_sampled = pmod(F.hash("seq"), lit(_PROBE_STRIDE)) == 0
    kind = (
        when(is_rejected(), "rejected")
        .when(is_sampled, "drawn")
        .otherwise("other")
        .alias("kind")
    )
    steps = parsed.select(
        "session_id", "action_time", "seq", "page_id", "rejection", kind
    )
    stored = write_table(steps, create_work_path(spark, "log-pass"), ["kind"])
    stored.filter("kind = 'rejected'").select("rejection.*").write.parquet(
        f"{output}/rejected"
    )
    rates = compute_path_conversion(
        stored.filter("kind != 'rejected'"), path, probe=stored.filter("kind = 'drawn'")
    )
    return write_conversion_report(rates, f"{output}/report")
