"""Product similarity by audience overlap, where an audience is the set of sessions that clicked a product.

This is an exact set-similarity join, with the size, prefix and position filters of PPJoin (Xiao et
al. 2008). A crawler is in nearly every audience, but one shared session cannot make two products
similar. Each product's largest sessions are therefore excluded from candidate generation and only
counted for candidates generated by smaller sessions. In a pair, `small` is the product with the smaller audience.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, least, lit

from shoptrail.operators.products import product_clicks
from shoptrail.operators.ranking import rank_all
from shoptrail.operators.skew import LookupTable, salted_join
from shoptrail.sources.workspace import materialize

# Sessions with at most this many products are self-joined directly, at a bounded cost per product.
MAX_SMALL_SESSION_SIZE = 32
# Prevents floating-point rounding from tightening the filters; the final threshold check is exact.
_TOLERANCE_FACTOR = 1 - 1e-9
_PAIR_COLUMNS = ("small", "large", "small_audience", "large_audience")


def _is_large_session() -> Column:
    return isnotnull("width")


def _build_product_audiences(actions: DataFrame, min_audience: int) -> DataFrame:
    """Return distinct (product_id, session_id) rows for products with at least `min_audience` sessions.

    `width` is the session's product count (NULL for small sessions), `audience` is the product's
    session count, and `wide` is its count of large sessions.
    """
    audiences = materialize(
        product_clicks(actions).select("product_id", "session_id").distinct(),
        "audiences",
    )
    session_sizes = audiences.groupBy("session_id").agg(count("*").alias("width"))
    audiences = LookupTable(
        session_sizes.filter(col("width") > MAX_SMALL_SESSION_SIZE), ["session_id"]
    ).join(audiences, "left")
    audience_sizes = audiences.groupBy("product_id").agg(
        count("*").alias("audience"), count("width").alias("wide")
    )
    eligible_products = LookupTable(
        audience_sizes.filter(col("audience") >= min_audience), ["product_id"]
    )
    return materialize(eligible_products.join(audiences), "sized-audiences")


def _alias_join_side(audiences: DataFrame, side: str, extra_col: str) -> DataFrame:
    alias_exprs = [
        f"product_id as {side}",
        f"audience as {side}_audience",
        f"{extra_col} as {side}_{extra_col}",
    ]
    return audiences.selectExpr("session_id", *alias_exprs)


def _min_required_overlap(threshold: float) -> Column:
    return expr("small_audience + large_audience") * (
        threshold / (1 + threshold) * _TOLERANCE_FACTOR
    )


def _passes_size_filter(threshold: float) -> Column:
    is_canonical_pair = expr(
        "small_audience < large_audience or small_audience = large_audience and small < large"
    )
    return is_canonical_pair & (
        col("small_audience") >= col("large_audience") * (threshold * _TOLERANCE_FACTOR)
    )


def _get_small_session_candidates(audiences: DataFrame, threshold: float) -> DataFrame:
    """Count `shared` small sessions per pair, keeping pairs that could reach the threshold with their large sessions."""
    small_sessions = audiences.filter(~_is_large_session())
    return (
        _alias_join_side(small_sessions, "small", "wide")
        .join(_alias_join_side(small_sessions, "large", "wide"), "session_id")
        .filter(_passes_size_filter(threshold))
        .groupBy(
            *_PAIR_COLUMNS, least("small_wide", "large_wide").alias("wide_at_most")
        )
        .agg(count("*").alias("shared"))
        .filter(expr("shared + wide_at_most") >= _min_required_overlap(threshold))
        .drop("wide_at_most")
    )


def _get_large_session_candidates(audiences: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs that could reach the threshold through large sessions alone.

    If two products share k large sessions, one of those ranks k-th or later by descending size for both.
    """
    largest_first = [-col("width"), col("session_id")]
    ranked = rank_all(
        audiences.filter(_is_large_session()),
        ["product_id"],
        largest_first,
        stored=True,
    )
    rank = col("place")
    audience_size = col("audience")
    large_prefix = materialize(
        ranked.filter(rank >= audience_size * (threshold * _TOLERANCE_FACTOR)),
        "proposing-sessions",
    )
    small_prefix = large_prefix.filter(
        rank >= audience_size * (2 * threshold / (1 + threshold) * _TOLERANCE_FACTOR)
    )
    pairs = salted_join(
        _alias_join_side(small_prefix, "small", "place"),
        _alias_join_side(large_prefix, "large", "place"),
        ["session_id"],
    )
    passes_position_filter = least(
        "small_place", "large_place"
    ) >= _min_required_overlap(threshold)
    return pairs.filter(_passes_size_filter(threshold) & passes_position_filter).select(
        *_PAIR_COLUMNS, lit(0).alias("shared")
    )


def _find_shared_large_sessions(
    candidates: DataFrame, audiences: DataFrame
) -> DataFrame:
    """Return one row for each large session that a candidate pair shares."""
    large_sessions = audiences.filter(_is_large_session())
    small_side = salted_join(
        candidates,
        large_sessions.selectExpr("product_id as small", "session_id"),
        ["small"],
    )
    large_side = large_sessions.selectExpr("product_id as large", "session_id")
    return small_side.join(large_side, ["large", "session_id"], "left_semi").select(
        *_PAIR_COLUMNS, lit(1).alias("shared")
    )


def find_similar_products(
    actions: DataFrame, threshold: float = 0.25, min_audience: int = 5
) -> DataFrame:
    """Find all pairs of products whose audiences have a Jaccard similarity of at least `threshold`."""
    audiences = _build_product_audiences(actions, min_audience)
    raw_candidates = _get_small_session_candidates(audiences, threshold).unionByName(
        _get_large_session_candidates(audiences, threshold)
    )
    candidates = materialize(
        raw_candidates.groupBy(*_PAIR_COLUMNS).agg(F.max("shared").alias("shared")),
        "candidates",
    )
    return (
        candidates.unionByName(_find_shared_large_sessions(candidates, audiences))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared_sessions"))
        .selectExpr(
            "least(small, large) as product_a",
            "greatest(small, large) as product_b",
            "shared_sessions",
            "shared_sessions / (small_audience + large_audience - shared_sessions) as similarity",
        )
        .filter(col("similarity") >= threshold)
    )
