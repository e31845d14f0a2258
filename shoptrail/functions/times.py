"""Dates and times of the log. They are text in UTC, whatever the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, pmod, substring, trunc, when

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

UNDATED = "undated"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_strict_date(text: Column) -> Column:
    """The date if the text is a real one written exactly `yyyy-MM-dd`, else NULL."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def epoch_seconds(text: Column) -> Column:
    """Seconds since 1970 if the text is a real time written exactly `yyyy-MM-dd HH:mm:ss`, else NULL."""
    moment = when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )
    return (moment - _epoch()).cast("bigint")


def format_epoch_seconds(seconds: Column) -> Column:
    """The inverse of `epoch_seconds`."""
    return (_epoch() + seconds.cast("interval second")).cast("string")


def date_text(time: Column) -> Column:
    """The characters that hold the date in a time as written, whether or not it is a real one."""
    return substring(time, 1, len("yyyy-MM-dd"))


def action_day() -> Column:
    """The action's date, or NULL if it cannot be read."""
    return parse_strict_date(col("action_date"))


def action_epoch_seconds() -> Column:
    """The action's time in seconds since 1970, or NULL if it cannot be read."""
    return epoch_seconds(col("action_time"))


def window_start_seconds(seconds: Column, length: int) -> Column:
    """The first second of the clock-aligned slot of `length` seconds that holds the moment."""
    return seconds - pmod(seconds, lit(length))


def week_start(day: Column) -> Column:
    """The Monday of the date's week."""
    return trunc(day, "week")


def day_partition(text: Column) -> Column:
    """The partition for a date as written. Unreadable dates share one, so junk makes no folders."""
    return when(parse_strict_date(text).isNotNull(), text).otherwise(UNDATED)
