"""Predefined queries over a directory of the shop's tables.

Each public function in these modules takes `(spark, data_dir)` and returns a DataFrame. Queries that
write output or keep state use the application's working directory; call the underlying job to choose
another path. Where a query can be expressed in SQL, the `NAME_sql` module next to `NAME` holds its DuckDB equivalent.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans import (
    actions,
    categories,
    estimates,
    logs,
    models,
    pageflow,
    products,
    sessions,
)

MODULES = (logs, actions, categories, pageflow, sessions, products, estimates, models)


def get_query_catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
