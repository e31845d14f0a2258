"""Action schema and log format constants."""

from pyspark.sql.types import LongType, StringType, StructField, StructType

# Action fields, in the order they appear in a log line.
FIELDS = (
    "action_date",
    "user_id",
    "session_id",
    "page_id",
    "action_time",
    "search_keyword",
    "click_category_id",
    "click_product_id",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
    "city_id",
)
NUMERIC_FIELDS = (
    "user_id",
    "page_id",
    "click_category_id",
    "click_product_id",
    "city_id",
)
TEXT_FIELDS = tuple(name for name in FIELDS if name not in NUMERIC_FIELDS)
CLICK_FIELDS = ("click_category_id", "click_product_id")
LIST_FIELDS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)

# Log delimiters, and the sentinel values for fields that do not apply to an action.
FIELD_SEPARATOR = "_"
LIST_SEPARATOR = ","
NULL_ID_SENTINEL = -1
NULL_TEXT_SENTINEL = "null"

# Category and product fields for each product-related behaviour, in order of precedence.
BEHAVIOR_FIELDS = {
    "click": ("click_category_id", "click_product_id"),
    "order": ("order_category_ids", "order_product_ids"),
    "payment": ("pay_category_ids", "pay_product_ids"),
}
COUNT_COLUMNS = tuple(f"{behavior}_count" for behavior in BEHAVIOR_FIELDS)

# Default page path for the conversion funnel.
MAIN_PATH = (1, 2, 3, 4, 5, 6, 7)

# `seq` is a unique arrival sequence number that breaks ties between actions with the same timestamp.
ACTIONS_SCHEMA = StructType(
    [StructField("seq", LongType())]
    + [
        StructField(name, LongType() if name in NUMERIC_FIELDS else StringType())
        for name in FIELDS
    ]
)
