"""Column expressions that classify an action as a search, click, order or payment."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from shoptrail.schema import (
    NULL_ID_SENTINEL,
    NULL_TEXT_SENTINEL,
    CLICK_FIELDS,
    LIST_FIELDS,
)

_NULL_SENTINELS = {
    "search_keyword": NULL_TEXT_SENTINEL,
    **dict.fromkeys(CLICK_FIELDS, NULL_ID_SENTINEL),
    **dict.fromkeys(LIST_FIELDS, NULL_TEXT_SENTINEL),
}


def is_present(field: str) -> Column:
    """Return whether an optional field is neither NULL nor its null sentinel. The result is never NULL.

    The sentinel is passed as a string, which Spark casts to the column's type. The predicate therefore
    works on both typed actions and raw log fields, and is pushed down to Parquet scans.
    """
    return col(field).isNotNull() & (col(field) != str(_NULL_SENTINELS[field]))


def with_marker(field: str) -> Column:
    """Return the field in log format, replacing NULL with the sentinel if the field is optional."""
    return (
        coalesce(field, lit(_NULL_SENTINELS[field]))
        if field in _NULL_SENTINELS
        else col(field)
    )


def is_search() -> Column:
    return is_present("search_keyword")


def is_click() -> Column:
    return is_present("click_category_id")


def is_product_click() -> Column:
    return is_present("click_product_id")


def is_order() -> Column:
    return is_present("order_category_ids")


def is_payment() -> Column:
    return is_present("pay_category_ids")


def behavior() -> Column:
    """Return the action's first matching behavior (click, order, payment, search), or NULL if none match."""
    return (
        when(is_click(), "click")
        .when(is_order(), "order")
        .when(is_payment(), "payment")
        .when(is_search(), "search")
    )


def behavior_counts() -> list[Column]:
    """Return one count aggregate per behavior. An action counts toward every behavior it matches."""
    return [
        count_if(is_search()).alias("search_count"),
        count_if(is_click()).alias("click_count"),
        count_if(is_order()).alias("order_count"),
        count_if(is_payment()).alias("payment_count"),
    ]
