"""Time-based split into training and holdout data."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def is_training(cutoff: str) -> Column:
    """Return whether `action_date` is before `cutoff`, the first holdout date, using string comparison."""
    return col("action_date") < cutoff
