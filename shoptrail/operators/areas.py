"""Mapping from cities to sales areas."""

from pyspark.sql import DataFrame

from shoptrail.operators.skew import LookupTable

UNKNOWN_AREA = "unknown"


def with_area(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add `area` by joining on `city_id`, using "unknown" if the city is NULL, unmatched or has no area."""
    area_lookup = LookupTable(
        cities.select("city_id", "area"), ["city_id"], stored=True
    )
    return area_lookup.join(df, "left").fillna({"area": UNKNOWN_AREA})
