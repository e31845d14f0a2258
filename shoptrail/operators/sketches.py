"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from shoptrail.functions.behaviors import is_click
from shoptrail.functions.times import action_day, week_start
from shoptrail.operators.hops import path_hops, seconds_to_next
from shoptrail.operators.ordering import in_session_order
from shoptrail.operators.products import product_clicks
from shoptrail.operators.ranking import rank_all
from shoptrail.operators.skew import get_shuffle_partitions
from shoptrail.operators.users import signed_in
from shoptrail.schema import MAIN_PATH
from shoptrail.sources.workspace import materialize

# HyperLogLog with 2^14 registers: at most 16 KB, with a standard error of 0.8%.
_HLL_BITS = 14
# Theta sketches of 2^13 hashes: about 64 KB, with a standard error of 1.1%.
_THETA_BITS = 13
_SKETCHES_PER_TILE = 16
# The error of a frequent-items sketch is at most 3.5 / map size, as a fraction of the total count.
_MAP_SIZE_FACTOR = 3.5
_MERGE_GROUPS = 256


def _get_signed_in_clicks(actions: DataFrame) -> DataFrame:
    return (
        signed_in(actions)
        .filter(is_click())
        .withColumnRenamed("click_category_id", "category_id")
    )


def build_daily_reach_sketches(actions: DataFrame) -> DataFrame:
    """Aggregate signed-in clicks per category and day into an exact count and an HLL sketch of `users`."""
    clicks = (
        _get_signed_in_clicks(actions)
        .withColumn("day", action_day())
        .filter(isnotnull("day"))
    )
    return clicks.groupBy("category_id", "day").agg(
        count("*").alias("click_count"),
        hll_sketch_agg("user_id", _HLL_BITS).alias("users"),
    )


def estimate_reach_from_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct users per category from `build_daily_reach_sketches` output."""
    periods = daily_sketches.withColumn("week", week_start(col("day"))).selectExpr(
        "*",
        "stack(3, 'day', string(day), 'week', string(week), 'all', 'all') as (grain, period_start)",
    )
    return periods.groupBy("category_id", "grain", "period_start").agg(
        F.sum("click_count").alias("click_count"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
    )


def estimate_audience_overlap(actions: DataFrame) -> DataFrame:
    """Estimate, for each pair of categories, how many users clicked either and how many clicked both.

    Each category is reduced to one Theta sketch, which avoids a user-level self-join. The upper triangle of
    the pair matrix is split into tiles, and each tile receives only the sketches for its rows and columns.
    """
    sketch = theta_sketch_agg("user_id", _THETA_BITS).alias("users")
    sketches = materialize(
        _get_signed_in_clicks(actions).groupBy("category_id").agg(sketch),
        "audience-sketches",
    )
    ranked = rank_all(sketches, [], [col("category_id")], stored=True)
    banded = ranked.withColumn("band", expr(f"place div {_SKETCHES_PER_TILE}"))
    last_band = sketches.count() // _SKETCHES_PER_TILE
    tile_keys = ["band_a", "band_b"]
    num_partitions = get_shuffle_partitions(actions.sparkSession)
    left = banded.selectExpr(
        "category_id as category_a",
        "users as a",
        "band as band_a",
        f"explode(sequence(band, {last_band})) as band_b",
    )
    right = banded.selectExpr(
        "category_id as category_b",
        "users as b",
        "explode(sequence(0, band)) as band_a",
        "band as band_b",
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", _THETA_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        left.repartition(num_partitions, *tile_keys)
        .join(
            right.repartition(num_partitions, *tile_keys).hint("shuffle_hash"),
            tile_keys,
        )
        .filter("category_a < category_b")
        .select(
            "category_a",
            "category_b",
            union_size.alias("approx_either"),
            intersection_size.alias("approx_both"),
        )
        .withColumn("approx_both", least("approx_both", "approx_either"))
    )


def find_heavy_hitter_products(
    actions: DataFrame, min_share: float = 0.002, max_error: float = 0.0005
) -> DataFrame:
    """Find products with at least `min_share` of all clicks, without shuffling by product.

    Counts are off by at most `max_error` of all clicks, and no product below `min_share - 2 * max_error` is returned.
    """
    map_size = round(_MAP_SIZE_FACTOR / max_error)
    # Merge sketches in two stages so that the final task does not receive one per input split.
    partial_sketches = (
        product_clicks(actions)
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {map_size})").alias("sketch"),
            count("*").alias("n"),
        )
    )
    # Group by a constant so that empty input yields no group; Spark fails when combining zero sketches.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {map_size}), {map_size})"
        ).alias("estimates"),
        F.sum("n").alias("total_clicks"),
    )
    products = merged.select(
        inline("estimates").alias("product_id", "approx_clicks"), "total_clicks"
    )
    return products.filter(
        col("approx_clicks") >= col("total_clicks") * (min_share - max_error)
    )


def estimate_hop_time_quantiles(
    actions: DataFrame,
    path: Sequence[int] = MAIN_PATH,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate duration percentiles, in seconds, for each hop in the path, with a rank error of at most 0.01%."""
    ordered = in_session_order(actions, col("page_id").alias("from_page"))
    hops = path_hops(
        ordered.with_next(to_page="from_page", next_time="action_time").rows, path
    )
    quantiles = percentile_approx(
        "gap", [percentile / 100 for percentile in percentiles], accuracy=10_000
    )
    return (
        hops.withColumn("gap", seconds_to_next())
        .groupBy("from_page", "to_page")
        .agg(
            count("gap").alias("timed_hops"),
            *(
                quantiles[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(percentiles)
            ),
        )
        .filter("timed_hops > 0")
    )
