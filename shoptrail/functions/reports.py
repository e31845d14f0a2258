"""Column expressions that format text report lines."""

from pyspark.sql import Column
from pyspark.sql.functions import col, format_string

from shoptrail.schema import COUNT_COLUMNS

# Downstream consumers depend on these exact line formats.
CATEGORY_LINE_FORMATS = {
    "tuple": "(%s,(%s,%s,%s))",
    "record": "BehaviorCnt(%s,%s,%s,%s)",
}
CONVERSION_LINE_FORMAT = "Page %s - %s Conversion Rate is:%s"


def format_category_line(style: str = "tuple") -> Column:
    """Format a category and its click, order and payment counts using one of `CATEGORY_LINE_FORMATS`."""
    return format_string(CATEGORY_LINE_FORMATS[style], "category_id", *COUNT_COLUMNS)


def format_conversion_line() -> Column:
    """Format a page transition and its unrounded conversion rate."""
    rate = col("conversion_rate").cast("string")
    return format_string(CONVERSION_LINE_FORMAT, "from_page", "to_page", rate)
