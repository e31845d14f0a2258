"""Search click-through metrics and keyword typo correction."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_xor,
    col,
    count,
    count_distinct,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from shoptrail.functions.behaviors import is_click, is_search
from shoptrail.functions.text import normalize_keyword
from shoptrail.operators.ordering import in_session_order
from shoptrail.operators.ranking import most_frequent_value, rank_all
from shoptrail.sources.workspace import materialize


def get_search_outcomes(actions: DataFrame, *columns: str) -> DataFrame:
    """Return each search with `next_category`, the category clicked by the session's next action, or NULL."""
    clicked_category = when(is_click(), col("click_category_id")).alias("clicked")
    ordered = in_session_order(actions, "search_keyword", clicked_category, *columns)
    return (
        ordered.with_next(next_category="clicked")
        .rows.filter(is_search())
        .drop("clicked")
    )


def search_click_through(actions: DataFrame) -> DataFrame:
    """Compute search, session and click counts, click-through rate and top category per normalized keyword."""
    searches = get_search_outcomes(actions).withColumn(
        "keyword", normalize_keyword(col("search_keyword"))
    )
    # Compute both breakdowns in one pass. Each grouping set leaves the other's column NULL.
    grouping_sets = [["keyword", "session_id"], ["keyword", "next_category"]]
    breakdowns = (
        searches.filter(col("keyword") != "")
        .groupingSets(grouping_sets, "keyword", "session_id", "next_category")
        .agg(count("*").alias("n"))
    )
    search_count = F.sum(when(isnotnull("session_id"), col("n")))
    click_count = F.sum(when(isnotnull("next_category"), col("n")).otherwise(0))
    return breakdowns.groupBy("keyword").agg(
        search_count.alias("search_count"),
        count("session_id").alias("session_count"),
        click_count.alias("click_count"),
        (click_count / search_count).alias("click_rate"),
        most_frequent_value("next_category", "n").alias("top_category_id"),
    )


def _generate_typo_patterns(keywords: DataFrame) -> DataFrame:
    """Generate (place, pattern) rows by inserting a wildcard into each keyword or substituting it for a non-digit.

    Two keywords are one edit apart if and only if they share a pattern. A pattern is a 128-bit hash of
    the prefix before the wildcard, indexed from the start, and the suffix after it, indexed from the
    end. Cumulative XORs produce all of a keyword's patterns in time linear in its length.
    """
    characters = array_append(regexp_extract_all("keyword", lit("(?s)."), 0), "")
    exploded = keywords.select(
        "place",
        length("keyword").alias("length"),
        posexplode(characters).alias("at", "sign"),
    )
    prefix_window = (
        Window.partitionBy("place")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    full_window = prefix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def hash_pattern(keep_char: bool) -> Column:
        hashes = []
        for seed in (1, 2):
            forward_hash = xxhash64(lit(seed), "sign", "at")
            backward_hash = xxhash64(lit(seed), "sign", col("at") - col("length") - 1)
            terms = [
                bit_xor(forward_hash).over(prefix_window),
                forward_hash,
                *(
                    bit_xor(backward_hash).over(window)
                    for window in (full_window, prefix_window)
                ),
            ]
            hashes.append(
                reduce(
                    lambda left, right: left.bitwiseXOR(right),
                    [*terms, backward_hash] if keep_char else terms,
                )
            )
        return struct(*hashes)

    patterns = exploded.select(
        "place",
        "sign",
        hash_pattern(True).alias("before"),
        hash_pattern(False).alias("instead"),
    )
    unpivot_expr = (
        "stack(2, before, if(sign between '0' and '9', null, instead)) as pattern"
    )
    return patterns.selectExpr("place", unpivot_expr).dropna()


def keyword_corrections(actions: DataFrame, ratio: int = 5) -> DataFrame:
    """Suggest did-you-mean corrections: keywords at edit distance 1 with at least `ratio` times as many sessions.

    An edit inserts, deletes or replaces one non-digit character. Digits are excluded because "x12" and "x1" are
    different products. The most frequent correction is chosen, with ties broken lexicographically.
    Candidate pairs are never enumerated.
    """
    searches = actions.filter(is_search()).withColumn(
        "keyword", normalize_keyword(col("search_keyword"))
    )
    counts = (
        searches.filter("keyword != ''")
        .groupBy("keyword")
        .agg(count_distinct("session_id").alias("sessions"))
    )
    keywords = materialize(
        rank_all(counts, [], [-col("sessions"), col("keyword")]), "keywords"
    )
    # Window partitions are bounded: a pattern has at most one keyword per character that can match its wildcard.
    patterns = _generate_typo_patterns(keywords).withColumn(
        "best", F.min("place").over(Window.partitionBy("pattern"))
    )
    best_matches = (
        patterns.filter("best < place")
        .groupBy("place")
        .agg(F.min("best").alias("best"))
    )
    corrections = keywords.selectExpr(
        "place as best", "keyword as correction", "sessions as correction_sessions"
    )
    corrected = keywords.join(best_matches, "place").join(corrections, "best")
    return corrected.filter(
        col("correction_sessions") >= ratio * col("sessions")
    ).selectExpr(
        "keyword", "sessions as session_count", "correction", "correction_sessions"
    )
