"""String parsing helpers for log lines, id lists and search keywords."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    trim,
    when,
)

from shoptrail.functions.behaviors import is_present
from shoptrail.schema import LIST_SEPARATOR

_INTEGER = r"\A[+-]?[0-9]+\z"
_NUMERIC_ENTRY = r"(?<![^,])[0-9]{1,18}(?![^,])"


def split_drop_trailing_empty(text: Column, separator: str) -> Column:
    """Split on a single-character separator, dropping trailing empty strings."""
    # Trim only when needed: it costs as much as the split, and few rows require it.
    trimmed = when(text.endswith(separator), rtrim(text, lit(separator))).otherwise(
        text
    )
    return when(trimmed == "", array().cast("array<string>")).otherwise(
        split(trimmed, separator)
    )


def split_id_list(field: str) -> Column:
    """Split an id list into its raw string entries, or return NULL if the list is missing.

    `1,,2,` yields ["1", "", "2"]. A single comma yields [], and an empty string yields [""].
    """
    return when(col(field) == "", array(lit(""))).when(
        is_present(field), split_drop_trailing_empty(col(field), LIST_SEPARATOR)
    )


def parse_id_list(field: str) -> Column:
    """Extract the digit-only entries of an id list as bigints, or return NULL if the list is missing."""
    entries = regexp_extract_all(field, lit(_NUMERIC_ENTRY), 0)
    return when(is_present(field), entries.cast("array<bigint>"))


def parse_strict_bigint(text: Column) -> Column:
    """Parse optionally signed digits as a bigint, or return NULL. A plain cast would also accept padding."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def normalize_keyword(keyword: Column) -> Column:
    """Lowercase a search keyword, collapse whitespace to single spaces and trim it."""
    return trim(regexp_replace(lower(keyword), r"[ \t\r\n]+", " "))
