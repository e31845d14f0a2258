"""Parse log lines into actions and serialize actions back to log lines.

The log has no quoting, so lines are split manually: a CSV reader would interpret quotes, and
would miss malformed lines whenever their columns are pruned.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    raise_error,
    size,
    when,
)

from shoptrail.functions.behaviors import with_marker
from shoptrail.functions.text import split_drop_trailing_empty, parse_strict_bigint
from shoptrail.schema import FIELD_SEPARATOR, FIELDS, NUMERIC_FIELDS, TEXT_FIELDS

REJECTION_COLUMNS = ("seq", "log_file", "line", "field_count", "reason", "bad_field")
ERROR_POLICIES = ("quarantine", "fail")


def is_rejected() -> Column:
    return col("reason").isNotNull()


def split_lines(lines: DataFrame) -> DataFrame:
    """Split lines (seq, log_file, line) into the 13 string fields, validating only the field count.

    Every line is returned with `REJECTION_COLUMNS`. Rejected lines have a reason and NULL fields.
    """
    # Splitting in a generator keeps later filters from being pushed down and re-evaluating the split.
    tokens = explode(array(split_drop_trailing_empty(col("line"), FIELD_SEPARATOR)))
    field_count = size("pieces")
    is_valid_count = field_count == len(FIELDS)
    reason = when(field_count < len(FIELDS), "too_few_fields").when(
        ~is_valid_count, "too_many_fields"
    )
    return lines.withColumn("pieces", tokens).select(
        "seq",
        "log_file",
        "line",
        field_count.alias("field_count"),
        reason.alias("reason"),
        lit(None).cast("string").alias("bad_field"),
        *(
            when(is_valid_count, get("pieces", position)).alias(name)
            for position, name in enumerate(FIELDS)
        ),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Apply `split_lines` and parse the numeric ids as bigints, also rejecting lines with an invalid id."""
    parsed = split_lines(lines).withColumns(
        {name: parse_strict_bigint(col(name)) for name in NUMERIC_FIELDS}
    )
    first_invalid_field = coalesce(
        *(when(isnull(name), name) for name in NUMERIC_FIELDS)
    )
    parsed = parsed.withColumn("bad_field", when(~is_rejected(), first_invalid_field))
    return parsed.withColumn(
        "reason", coalesce("reason", when(isnotnull("bad_field"), "bad_number"))
    )


def apply_error_policy(parsed_lines: DataFrame, on_error: str) -> DataFrame:
    """Apply `on_error` to rejected lines: "fail" raises at execution time and "quarantine" keeps them."""
    if on_error not in ERROR_POLICIES:
        raise ValueError(f"on_error must be one of {ERROR_POLICIES}, not {on_error!r}")
    if on_error == "quarantine":
        return parsed_lines
    message = format_string(
        "rejected log line (%s) in %s: %s", "reason", "log_file", "line"
    )
    # Run the check in a filter so that column pruning cannot remove it.
    return parsed_lines.filter(
        when(is_rejected(), raise_error(message)).otherwise(True)
    )


def get_valid_actions(parsed_lines: DataFrame) -> DataFrame:
    """Return the actions from valid lines, with their source file and position."""
    return parsed_lines.filter(~is_rejected()).select("seq", "log_file", *FIELDS)


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their rejection reasons."""
    return parsed_lines.filter(is_rejected()).select(*REJECTION_COLUMNS)


def summarize_file_validation(parsed_lines: DataFrame) -> DataFrame:
    """Return the line count, rejected count and first rejected line number for each text log file."""
    block_stats = parsed_lines.groupBy("log_file", "seq.part", "seq.block").agg(
        count("*").alias("line_count"),
        count("reason").alias("bad_count"),
        (F.min(when(is_rejected(), col("seq.row"))) - F.min("seq.row") + 1).alias(
            "first_bad"
        ),
    )
    # Derive line numbers from per-block counts so that no task has to process a whole file.
    file_window = Window.partitionBy("log_file").orderBy("part", "block")
    line_offset = F.sum("line_count").over(file_window) - col("line_count")
    return (
        block_stats.withColumn("first_bad", col("first_bad") + line_offset)
        .groupBy("log_file")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("bad_count").alias("bad_count"),
            F.min("first_bad").alias("first_bad_line"),
        )
        .withColumn("accepted", col("bad_count") == 0)
    )


def format_lines(actions: DataFrame) -> DataFrame:
    """Serialize each action to a log `line`, or set `problem` if the format cannot represent it."""
    text = concat_ws("", *TEXT_FIELDS)
    has_separator = (
        text.contains(FIELD_SEPARATOR) | text.contains("\r") | text.contains("\n")
    )
    problem = when(isnull("user_id") | isnull("city_id"), "missing_id").when(
        has_separator, "separator"
    )
    line = concat_ws(
        FIELD_SEPARATOR, *(with_marker(name).cast("string") for name in FIELDS)
    )
    return actions.withColumn("problem", problem).withColumn(
        "line", when(isnull("problem"), line)
    )
