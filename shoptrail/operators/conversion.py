"""Single-hop conversion: the fraction of a page's views that are immediately followed by a given page.

Every action counts as a page view, including searches and the last action of a session.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_samp,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    unix_date,
    var_samp,
    when,
)

from shoptrail.functions.times import action_day
from shoptrail.operators.areas import with_area
from shoptrail.operators.categories import get_top_category_audiences
from shoptrail.operators.hops import hop_counts, is_path_hop, get_page_transitions
from shoptrail.operators.ordering import in_order
from shoptrail.operators.quality import first_deliveries
from shoptrail.operators.ranking import get_top_n_per_group
from shoptrail.operators.sessions import detect_crawler_sessions
from shoptrail.operators.skew import LookupTable
from shoptrail.schema import MAIN_PATH
from shoptrail.sources.workspace import materialize

HOP_KEYS = ("from_page", "to_page")


def path_page_actions(actions: DataFrame, path: Sequence[int] = MAIN_PATH) -> DataFrame:
    """Filter to actions on the source page of any path step."""
    return actions.filter(col("page_id").isin(list(path[:-1])))


def page_views(actions: DataFrame) -> DataFrame:
    """Count the actions on each page."""
    return actions.groupBy("page_id").agg(count("*").alias("page_views"))


def with_conversion_rate(counts: DataFrame, numerator: str = "hop_count") -> DataFrame:
    """Filter to hops with a positive count and add an unrounded `conversion_rate`."""
    observed_hops = counts.filter(col(numerator) > 0)
    return observed_hops.withColumn(
        "conversion_rate", col(numerator) / col("page_views")
    )


def compute_rates_from_counts(counts: DataFrame, views: DataFrame) -> DataFrame:
    """Compute conversion rates from `hop_counts` and `page_views` output. Missing view counts default to 1."""
    lookup = LookupTable(views.withColumnRenamed("page_id", "from_page"), ["from_page"])
    return with_conversion_rate(lookup.join(counts, "left").fillna({"page_views": 1}))


def compute_site_hop_rates(actions: DataFrame) -> DataFrame:
    """Compute the conversion rate of every page pair that occurs as a hop."""
    return compute_rates_from_counts(
        hop_counts(get_page_transitions(actions)), page_views(actions)
    )


def compute_path_counts(
    transitions: DataFrame,
    path: Sequence[int],
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute `hop_count` (possibly 0) and `page_views` for each path step whose source page was viewed.

    Each view is paired with the expected next page, so a single aggregation produces both counts.
    For pre-aggregated transitions, `weight` names the count column.
    """
    row_weight = col(weight) if weight else lit(1)
    hop_weight = when(col("to_page") == col("goal"), row_weight).otherwise(0)
    steps = [
        f"struct({start:d}L as start, {end:d}L as goal)"
        for start, end in sorted(set(pairwise(path)))
    ]
    if not steps:
        raise ValueError("a path needs at least two pages")
    return (
        transitions.filter(col("from_page").isin(list(path[:-1])))
        .select("*", inline(array(*map(expr, steps))))
        .filter("from_page = start")
        .groupBy(*group_cols, "from_page", "goal")
        .agg(
            F.sum(hop_weight).alias("hop_count"), F.sum(row_weight).alias("page_views")
        )
        .withColumnRenamed("goal", "to_page")
    )


def sum_path_counts(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Roll up `compute_path_counts` output to a coarser grouping."""
    sums = [F.sum(name).alias(name) for name in ("hop_count", "page_views")]
    return counts.groupBy(*group_cols, *HOP_KEYS).agg(*sums)


def compute_path_conversion(
    actions: DataFrame, path: Sequence[int] = MAIN_PATH, probe: DataFrame | None = None
) -> DataFrame:
    """Compute the conversion rate of each observed path step. See `in_order` for `probe`."""
    return with_conversion_rate(
        compute_path_counts(get_page_transitions(actions, probe=probe), path)
    )


def compute_session_conversion(
    actions: DataFrame, path: Sequence[int] = MAIN_PATH
) -> DataFrame:
    """Compute path conversion, counting at most one conversion per session and step."""
    per_session = compute_path_counts(
        get_page_transitions(actions), path, ["session_id"]
    )
    counts = per_session.groupBy(*HOP_KEYS).agg(
        count_if(col("hop_count") > 0).alias("session_count"),
        F.sum("page_views").alias("page_views"),
    )
    return with_conversion_rate(counts, "session_count")


def conversion_intervals(
    actions: DataFrame, path: Sequence[int] = MAIN_PATH, z: float = 1.96
) -> DataFrame:
    """Compute path conversion with a confidence interval of `z` standard errors.

    Views within a session are not independent, so this uses the standard error of a ratio estimator
    clustered by session. A step dominated by a single crawler therefore gets a wide interval.
    The interval is NULL if only one session viewed the page.
    """
    per_session = compute_path_counts(
        get_page_transitions(actions), path, ["session_id"]
    )
    hop_stats = per_session.groupBy(*HOP_KEYS).agg(
        F.sum("hop_count").alias("hop_count"),
        F.sum("page_views").alias("page_views"),
        count("*").alias("viewing_sessions"),
        var_samp("hop_count").alias("hop_variance"),
        var_samp("page_views").alias("view_variance"),
        covar_samp("hop_count", "page_views").alias("covariance"),
    )
    rate = col("conversion_rate")
    std_error = col("standard_error")
    residual_var = (
        col("hop_variance")
        - 2 * rate * col("covariance")
        + rate * rate * col("view_variance")
    )
    return (
        with_conversion_rate(hop_stats)
        .withColumn(
            "standard_error",
            sqrt(F.abs(residual_var) * col("viewing_sessions")) / col("page_views"),
        )
        .withColumn(
            "rate_low",
            when(std_error.isNotNull(), greatest(rate - z * std_error, lit(0.0))),
        )
        .withColumn(
            "rate_high",
            when(std_error.isNotNull(), least(rate + z * std_error, lit(1.0))),
        )
        .drop("hop_variance", "view_variance", "covariance")
    )


def conversion_ignoring_reloads(
    actions: DataFrame, path: Sequence[int] = MAIN_PATH
) -> DataFrame:
    """Compute path conversion, counting consecutive actions on the same page as a single view."""
    return with_conversion_rate(
        compute_path_counts(
            get_page_transitions(actions).filter("not from_page <=> to_page"), path
        )
    )


def compute_clean_path_conversion(
    actions: DataFrame, path: Sequence[int] = MAIN_PATH
) -> DataFrame:
    """Compute path conversion after deduplicating actions and excluding crawler sessions."""
    deduped = first_deliveries(actions).select(
        "session_id", "action_time", "seq", "page_id"
    )
    deduped = materialize(deduped, "first-deliveries")
    crawlers = LookupTable(
        detect_crawler_sessions(deduped).select("session_id"), ["session_id"]
    )
    row_count = deduped.count()
    transitions = get_page_transitions(
        crawlers.join(deduped, "left_anti", row_count), count=row_count
    )
    return with_conversion_rate(compute_path_counts(transitions, path))


def compute_top_category_conversion(
    actions: DataFrame, path: Sequence[int] = MAIN_PATH, n: int = 10
) -> DataFrame:
    """Compute path conversion for the sessions that clicked each of the top `n` categories."""
    per_session = compute_path_counts(
        get_page_transitions(actions), path, ["session_id"]
    )
    per_category = per_session.join(
        get_top_category_audiences(actions, n), "session_id"
    )
    return with_conversion_rate(sum_path_counts(per_category, ["place", "category_id"]))


def compute_stored_path_conversion(
    actions: DataFrame, page_paths: DataFrame
) -> DataFrame:
    """Compute conversion for every step of every path in a (path_id, step_no, page_id) table."""
    pages = page_paths.selectExpr("path_id", "step_no", "page_id as from_page")
    steps = LookupTable(
        in_order(pages, ["path_id"], ["step_no"]).with_next(to_page="from_page").rows,
        HOP_KEYS,
    )
    step_counts = hop_counts(steps.join(get_page_transitions(actions), "left_semi"))
    step_rates = steps.table.join(
        compute_rates_from_counts(step_counts, page_views(actions)), list(HOP_KEYS)
    )
    return step_rates.select(
        "path_id", "step_no", *HOP_KEYS, "hop_count", "page_views", "conversion_rate"
    )


def compute_daily_conversion(
    actions: DataFrame,
    path: Sequence[int] = MAIN_PATH,
    baseline_days: int = 7,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Compute daily path conversion, flagging rates significantly below the trailing baseline as `dropped`."""
    daily_counts = compute_path_counts(
        get_page_transitions(actions, "action_date"), path, ["action_date"]
    )
    baseline_window = (
        Window.partitionBy(*HOP_KEYS)
        .orderBy(unix_date(action_day()))
        .rangeBetween(-baseline_days, -1)
    )
    baseline = col("baseline_rate")
    margin = z_threshold * sqrt(baseline * (1 - baseline) / col("page_views"))
    return (
        daily_counts.filter(action_day().isNotNull())
        .withColumn("conversion_rate", col("hop_count") / col("page_views"))
        .withColumn(
            "baseline_rate",
            F.sum("hop_count").over(baseline_window)
            / F.sum("page_views").over(baseline_window),
        )
        .withColumn(
            "dropped", coalesce(baseline - col("conversion_rate") > margin, lit(False))
        )
    )


def compute_area_conversion(
    actions: DataFrame, cities: DataFrame, path: Sequence[int] = MAIN_PATH
) -> DataFrame:
    """Compute path conversion per sales area and site-wide. A hop is attributed to the area it starts in."""
    per_city = compute_path_counts(
        get_page_transitions(actions, "city_id"), path, ["city_id"]
    )
    per_area = sum_path_counts(with_area(per_city, cities), ["area"])
    site_window = Window.partitionBy(*HOP_KEYS)
    site_rate = F.sum("hop_count").over(site_window) / F.sum("page_views").over(
        site_window
    )
    area_rates = with_conversion_rate(per_area.withColumn("site_rate", site_rate))
    return area_rates.select(*per_area.columns, "conversion_rate", "site_rate")


def get_top_dropoff_destinations(
    actions: DataFrame, path: Sequence[int] = MAIN_PATH, n: int = 5
) -> DataFrame:
    """Return the top `n` drop-off destinations per path page. A NULL `to_page` means the session ended."""
    off_path = get_page_transitions(actions).filter(
        col("from_page").isin(list(path[:-1])) & ~is_path_hop(path)
    )
    dropoffs = materialize(
        off_path.groupBy(*HOP_KEYS).agg(count("*").alias("dropoff_count")), "dropoffs"
    )
    page_totals = dropoffs.groupBy("from_page").agg(
        F.sum("dropoff_count").alias("total")
    )
    sort_order = [desc("dropoff_count"), asc_nulls_first("to_page")]
    share = (col("dropoff_count") / col("total")).alias("dropoff_share")
    return (
        get_top_n_per_group(dropoffs, ["from_page"], sort_order, n)
        .join(broadcast(page_totals), "from_page")
        .select("from_page", "place", "to_page", "dropoff_count", share)
    )
