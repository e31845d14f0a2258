"""Page transition graph metrics: PageRank, click depth and Markov chain order attribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from shoptrail.functions.behaviors import is_order
from shoptrail.graph.distances import shortest_distances
from shoptrail.graph.fixed_point import solve
from shoptrail.operators.hops import get_page_transitions
from shoptrail.operators.ordering import in_session_order
from shoptrail.operators.skew import LookupTable
from shoptrail.schema import MAIN_PATH
from shoptrail.sources.workspace import materialize

_WHOLE_SITE = -1


def _build_page_graph(actions: DataFrame) -> DataFrame:
    """Count `hops` per (node, target). Reloads and session exits get a NULL target, so every page is included."""
    transitions = get_page_transitions(actions).selectExpr(
        "from_page as node", "nullif(to_page, from_page) as target"
    )
    return materialize(
        transitions.groupBy("node", "target").agg(count("target").alias("hops")),
        "page-graph",
    )


def page_importance(actions: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each page's PageRank, using transitions between different pages as weighted edges."""
    graph = _build_page_graph(actions)
    endpoints = graph.selectExpr(
        "stack(2, node, hops, 0L, target, 0L, hops) as (node, outward, inward)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("outward").alias("out_hops"), F.sum("inward").alias("in_hops")
    )
    pages = LookupTable(degrees.filter(isnotnull("node")), ["node"])
    edges = pages.join(graph.filter("hops > 0")).withColumn(
        "weight", damping * expr("hops / out_hops")
    )
    # Redistributing the rank of dangling nodes uniformly only rescales the solution, so normalization covers it.
    ranks = solve(
        edges, pages.table.selectExpr("0 as system", "node", "1D as constant")
    )
    score = col("value") / ranks.agg(F.sum("value")).scalar()
    scored = pages.table.join(ranks, "node").select(
        "node", "out_hops", "in_hops", score.alias("score")
    )
    return scored.withColumnRenamed("node", "page_id")


def click_depth(actions: DataFrame, start_page: int = MAIN_PATH[0]) -> DataFrame:
    """Return each page's distance in observed hops from `start_page` and its lowest-id shortest-path predecessor."""
    graph = _build_page_graph(actions)
    edges = graph.filter("hops > 0").select("node", "target")
    depths = LookupTable(
        shortest_distances(graph.select("node").distinct(), edges, start_page), ["node"]
    )
    in_edges = depths.join(edges).filter(isnotnull("distance"))
    parents = in_edges.groupBy(col("target").alias("page_id")).agg(
        F.min(struct("distance", "node")).alias("via")
    )
    pages = depths.table.selectExpr("node as page_id", "int(distance) as depth")
    via_page = when(col("depth") > 0, col("via.node")).alias("via_page")
    return pages.join(parents, "page_id", "left").select("page_id", "depth", via_page)


def _build_first_order_chain(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build a Markov chain from sessions up to their first order, returning per-page counts and solver edges.

    Edges are reversed because a page's order probability depends on those of its successors.
    """
    sorted_actions = in_session_order(actions, "page_id", is_order().alias("orders"))
    steps = (
        sorted_actions.with_next(next_page="page_id")
        .with_first_flag("enters")
        .with_earlier_max("done", col("orders"))
    )
    transitions = (
        steps.rows.filter("done is not true")
        .groupBy("page_id", expr("if(orders, null, next_page) as next_page"))
        .agg(
            count("*").alias("n"),
            count_if("orders").alias("orders"),
            count_if("enters").alias("entries"),
        )
    )
    transitions = materialize(transitions, "page-moves")
    totals = transitions.groupBy("page_id").agg(
        F.sum("n").alias("move_count"),
        F.sum("orders").alias("order_count"),
        F.sum("entries").alias("entry_count"),
        expr("sum(if(next_page = page_id, 0, n))").alias("departures"),
    )
    pages = LookupTable(totals, ["page_id"])
    # Reloads only delay the outcome, so normalize probabilities over the transitions that leave the page.
    outgoing = pages.join(transitions.filter("next_page != page_id"))
    edges = outgoing.selectExpr(
        "next_page as node", "page_id as target", "n / departures as weight"
    )
    return (
        pages.table.selectExpr(
            "*", "page_id as node", "order_count / departures as constant"
        ),
        edges,
    )


def _solve_order_probabilities(edges: DataFrame, unknowns: DataFrame) -> DataFrame:
    solved = solve(edges, unknowns.select("system", "node", "constant"))
    return unknowns.join(solved, ["system", "node"]).withColumn(
        "chance", expr("least(greatest(value, 0D), 1D)")
    )


def order_probability(actions: DataFrame) -> DataFrame:
    """Compute the probability that a visitor on each page eventually orders, given the observed transitions."""
    pages, edges = _build_first_order_chain(actions)
    probabilities = _solve_order_probabilities(
        edges, pages.withColumn("system", lit(_WHOLE_SITE))
    )
    return probabilities.selectExpr(
        "page_id", "move_count", "order_count", "chance as order_probability"
    )


def removal_effect(actions: DataFrame, removed: Sequence[int] = MAIN_PATH) -> DataFrame:
    """For each given page, compute the relative drop in order probability if visitors left on reaching it."""
    pages, edges = _build_first_order_chain(actions)
    removed_pages = lit(list(removed)).cast("array<bigint>")
    # Solve the baseline and every page-removal scenario together, in the same iterations.
    scenarios = pages.withColumn(
        "system", explode(lit([_WHOLE_SITE, *range(len(removed))]))
    )
    unknowns = scenarios.filter(
        ~get(removed_pages, "system").eqNullSafe(col("page_id"))
    )
    totals = (
        _solve_order_probabilities(edges, unknowns)
        .groupBy("system")
        .agg(
            expr(
                "struct(sum(entry_count * chance) as orders, sum(entry_count) as sessions, count(*) as pages) as total"
            )
        )
    )
    # Removing an unvisited page changes nothing, so reuse the baseline to avoid floating-point differences.
    orders_without = (
        "if(totals[system].pages = site.pages, site.orders, totals[system].orders)"
    )
    return (
        totals.selectExpr(
            "map_from_entries(collect_list(struct(system, total))) as totals"
        )
        .select("totals", posexplode(removed_pages).alias("system", "page_id"))
        .withColumn("site", col("totals")[_WHOLE_SITE])
        .selectExpr(
            "page_id",
            "coalesce(site.orders / site.sessions, 0D) as base_probability",
            f"coalesce({orders_without} / site.sessions, 0D) as probability_without",
        )
        .withColumn(
            "probability_without", least("probability_without", "base_probability")
        )
        .withColumn(
            "removal_effect", 1 - try_divide("probability_without", "base_probability")
        )
    )
