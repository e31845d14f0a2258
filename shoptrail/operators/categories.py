"""Product category counts and rankings, ordered by clicks, then orders, then payments.

Categories are keyed by the raw logged string, so "01" and "1" are distinct. A "counts" table
has `category_id`, `click_count`, `order_count` and `payment_count`.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from shoptrail.functions.behaviors import is_click
from shoptrail.functions.times import action_day
from shoptrail.operators.areas import with_area
from shoptrail.operators.behaviors import (
    explode_behavior_categories,
    explode_category_events,
)
from shoptrail.operators.quality import first_deliveries
from shoptrail.operators.ranking import (
    popularity_sort_keys,
    rank_all,
    get_top_n_per_group,
    get_top_n,
)
from shoptrail.operators.sessions import detect_crawler_sessions
from shoptrail.operators.skew import LookupTable, repartition_for_memory
from shoptrail.operators.users import signed_in
from shoptrail.schema import BEHAVIOR_FIELDS, COUNT_COLUMNS
from shoptrail.sources.workspace import materialize


def event_count_aggs() -> list[Column]:
    """Return aggregate expressions that count a group's events by `behavior`."""
    return [
        count_if(col("behavior") == name).alias(f"{name}_count")
        for name in BEHAVIOR_FIELDS
    ]


def sum_count_aggs() -> list[Column]:
    """Return aggregate expressions that sum each count column, defaulting to 0."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in COUNT_COLUMNS]


def category_counts(
    actions: DataFrame, by: Sequence[str | Column] = (), exclusive: bool = True
) -> DataFrame:
    """Count clicks, orders and payments per category, in one scan and one shuffle of partial counts."""
    return (
        explode_category_events(actions, exclusive)
        .groupBy(*by, "category_id")
        .agg(*event_count_aggs())
    )


def count_behavior_by_category(actions: DataFrame, behavior: str) -> DataFrame:
    """Return one count per category, such as `order_count`, reading only that behaviour's column."""
    entries = explode_behavior_categories(actions, behavior)
    return entries.groupBy("category_id").agg(count("*").alias(f"{behavior}_count"))


def join_counts(clicks: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Full outer join the three per-behaviour tables on `category_id`, filling missing counts with 0."""
    joined = clicks.join(orders, "category_id", "full").join(
        payments, "category_id", "full"
    )
    return joined.fillna(0, list(COUNT_COLUMNS))


def sum_category_counts(*counts: DataFrame) -> DataFrame:
    """Union counts tables and sum them by category, treating missing count columns as 0."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), counts
    )
    return unioned.groupBy("category_id").agg(*sum_count_aggs())


def top_categories(counts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` categories with their ranks, breaking ties by id in string order."""
    return get_top_n(counts, popularity_sort_keys("category_id"), n)


def rank_categories(counts: DataFrame, categories: DataFrame) -> DataFrame:
    """Rank all categories and add their catalogue names where available."""
    names = categories.select(col("category_id").cast("string"), "category_name")
    ranked = rank_all(
        counts.join(names, "category_id", "left"),
        [],
        popularity_sort_keys("category_id"),
    )
    return ranked.select("place", "category_id", "category_name", *COUNT_COLUMNS)


def count_category_users(actions: DataFrame) -> DataFrame:
    """Return a counts table of distinct signed-in users per category and behaviour."""
    events = explode_category_events(signed_in(actions)).select(
        "category_id", "behavior", "user_id"
    )
    return events.distinct().groupBy("category_id").agg(*event_count_aggs())


def get_clean_top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` categories excluding duplicates and crawlers, with the number of clicks removed."""
    category_fields = [category_field for category_field, _ in BEHAVIOR_FIELDS.values()]
    deduplicated = first_deliveries(actions).select(
        "seq", "session_id", "action_time", *category_fields, "copy_count"
    )
    deduplicated = materialize(deduplicated, "first-deliveries")
    flagged = LookupTable(detect_crawler_sessions(deduplicated), ["session_id"]).join(
        deduplicated, "left", deduplicated.count()
    )
    is_human = isnull("peak_count")
    events = explode_category_events(flagged).select(
        "category_id",
        when(is_human, col("behavior")).alias("behavior"),
        when(
            col("behavior") == "click", col("copy_count") - is_human.cast("int")
        ).alias("removed"),
    )
    counts = events.groupBy("category_id").agg(
        *event_count_aggs(), zeroifnull(F.sum("removed")).alias("removed_clicks")
    )
    return top_categories(counts.filter(greatest(*COUNT_COLUMNS) > 0), n)


def get_daily_top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top `n` categories, with their ranks in the previous day's full ranking."""
    counts = category_counts(actions.filter(action_day().isNotNull()), ["action_date"])
    ranked = rank_all(counts, ["action_date"], popularity_sort_keys("category_id"))
    # A category has one row per day, so window partition size is bounded by the number of days.
    previous_day_window = (
        Window.partitionBy("category_id")
        .orderBy(unix_date(action_day()))
        .rangeBetween(-1, -1)
    )
    return (
        ranked.select(
            "action_date", col("place").cast("int"), "category_id", *COUNT_COLUMNS
        )
        .withColumn("previous_place", F.max("place").over(previous_day_window))
        .filter(col("place") <= n)
    )


def get_top_categories_by_city(
    actions: DataFrame, cities: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` categories for each city that appears in `actions`."""
    counts = category_counts(actions.filter(isnotnull("city_id")), ["city_id"])
    top_per_city = get_top_n_per_group(
        counts, ["city_id"], popularity_sort_keys("category_id"), n
    )
    enriched = top_per_city.join(cities, "city_id", "left")
    return enriched.select(
        "city_id", "city_name", "place", "category_id", *COUNT_COLUMNS
    )


def get_top_category_audiences(actions: DataFrame, n: int = 10) -> DataFrame:
    """Return the sessions that clicked each of the top `n` categories, with their `session_clicks`."""
    top_counts = top_categories(category_counts(actions), n).select(
        "place", "category_id", "click_count"
    )
    clicks = actions.filter(is_click()).withColumn(
        "category_id", col("click_category_id").cast("string")
    )
    return (
        clicks.join(broadcast(top_counts), "category_id")
        .groupBy(*top_counts.columns, "session_id")
        .agg(count("*").alias("session_clicks"))
    )


def get_top_category_sessions(
    actions: DataFrame, num_categories: int = 10, num_sessions: int = 10
) -> DataFrame:
    """Return the sessions with the most clicks in each top category, with their share of its clicks."""
    sort_keys = [desc("session_clicks"), col("session_id")]
    audiences = get_top_category_audiences(actions, num_categories)
    return get_top_n_per_group(
        audiences, ["category_id"], sort_keys, num_sessions, "session_place"
    ).select(
        col("place").alias("category_place"),
        "category_id",
        "session_place",
        "session_id",
        "session_clicks",
        (col("session_clicks") / col("click_count")).alias("click_share"),
    )


def category_cube(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Count events and distinct sessions by date, area and category, including all subtotals.

    `rollup_code` is a bitmask of the rolled-up dimensions: 4 for date, 2 for area and 1 for category.
    """
    dimensions = ("action_date", "area", "category_id")
    # Pre-aggregate per session to shrink the input before expanding it into eight grouping sets.
    session_keys = ("session_id", "action_date", "area")
    by_category = materialize(
        category_counts(with_area(actions, cities), session_keys), "session-categories"
    )
    session_totals = materialize(
        by_category.groupBy(*session_keys).agg(*sum_count_aggs()), "session-totals"
    )
    per_session = by_category.withColumn("rollup_code", lit(0)).unionByName(
        session_totals.withColumn("rollup_code", lit(1)), allowMissingColumns=True
    )
    # Rows per (session, category) are bounded by the number of dates and areas. Once partitioned by that key,
    # session subtotals need no further shuffle, and each represents one distinct session.
    rollup_codes = [0, 2, 4, 6]
    return (
        repartition_for_memory(
            per_session,
            len(rollup_codes) * per_session.count(),
            "session_id",
            "category_id",
        )
        .withColumn("summed_over", explode(lit(rollup_codes)))
        .groupBy(
            expr("rollup_code + summed_over as rollup_code"),
            expr("if(summed_over & 4 = 0, action_date, null) as action_date"),
            expr("if(summed_over & 2 = 0, area, null) as area"),
            "category_id",
            "session_id",
        )
        .agg(*sum_count_aggs())
        .groupBy("rollup_code", *dimensions)
        .agg(*sum_count_aggs(), count("session_id").alias("session_count"))
    )


def count_daily_category_clicks(actions: DataFrame) -> DataFrame:
    """Return `click_count` per numeric `category_id` and `day`, excluding invalid dates."""
    clicks = actions.filter(is_click() & action_day().isNotNull())
    category = col("click_category_id").alias("category_id")
    return clicks.groupBy(category, action_day().alias("day")).agg(
        count("*").alias("click_count")
    )


def category_trend(actions: DataFrame) -> DataFrame:
    """Return each category's rolling 7-day clicks and week-over-week ratio for every day with traffic."""
    daily_clicks = materialize(count_daily_category_clicks(actions), "daily-clicks")
    # The number of days bounds the size of this array and of each window partition below.
    traffic_days = daily_clicks.agg(collect_set("day")).scalar()
    date_spine = (
        daily_clicks.select("category_id")
        .distinct()
        .withColumn("day", explode(traffic_days))
    )
    zero_filled = daily_clicks.unionByName(date_spine.withColumn("click_count", lit(0)))
    category_window = Window.partitionBy("category_id").orderBy(unix_date("day"))
    return (
        zero_filled.groupBy("category_id", "day")
        .agg(F.sum("click_count").alias("click_count"))
        .select(
            "category_id",
            col("day").cast("string").alias("action_date"),
            "click_count",
            F.sum("click_count")
            .over(category_window.rangeBetween(-6, 0))
            .alias("week_clicks"),
            zeroifnull(
                F.sum("click_count").over(category_window.rangeBetween(-13, -7))
            ).alias("prior_week_clicks"),
        )
        .withColumn("week_ratio", try_divide("week_clicks", "prior_week_clicks"))
    )
