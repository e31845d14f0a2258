"""Single-source shortest path distances, with no limit on path length."""

from collections.abc import Iterable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from shoptrail.graph.elimination import SHORTEST, eliminate, back_substitute
from shoptrail.operators.skew import LookupTable
from shoptrail.sources.workspace import IterationCheckpoint

# Breadth-first search covers most sites within this many levels. Beyond that, only long page chains remain.
_LEVELS_BEFORE_ELIMINATION = 8


def _relax_edges(state: DataFrame, frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Relax the outgoing edges of the nodes whose distances improved in the previous iteration."""
    candidates = (
        LookupTable(frontier, ["node"], stored=True)
        .join(edges)
        .selectExpr("target as node", "value + weight as offer")
    )
    return (
        state.unionByName(candidates, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            expr("least(min(value), min(offer)) as value"),
            expr("coalesce(min(offer) < min(value), count(offer) > 0) as improved"),
        )
    )


def _propagate_distances(
    distances: DataFrame, edges: DataFrame, iterations: Iterable[int]
) -> tuple[DataFrame, bool]:
    """Return the distances (node, value) after the given iterations, and whether they converged."""
    checkpoint = IterationCheckpoint("distances")
    state = checkpoint.replace(distances.withColumn("improved", lit(True)))
    for _ in iterations:
        frontier = state.filter("improved").drop("improved")
        if frontier.isEmpty():
            return state.drop("improved"), True
        state = checkpoint.replace(_relax_edges(state, frontier, edges))
    return state.drop("improved"), False


def shortest_distances(nodes: DataFrame, edges: DataFrame, source: int) -> DataFrame:
    """Return each `node` with its `distance` from `source` along edges (node, target), or NULL if unreachable.

    If breadth-first search does not finish quickly, chains are contracted into weighted edges and the
    search completes on the reduced graph. A chain of n nodes then takes about log n iterations.
    """
    edges = edges.selectExpr("node", "target", "1L as weight")
    initial_distances = nodes.filter(col("node") == source).selectExpr(
        "node", "0L as value"
    )
    distances, converged = _propagate_distances(
        initial_distances, edges, range(_LEVELS_BEFORE_ELIMINATION + 1)
    )
    if not converged:
        terms = edges.unionByName(
            distances.selectExpr("node as target", "value as weight"),
            allowMissingColumns=True,
        )
        terms, rounds = eliminate(terms.withColumn("system", lit(0)), SHORTEST)
        known_distances = terms.filter("node is null").selectExpr(
            "target as node", "weight as value"
        )
        distances, _ = _propagate_distances(
            known_distances, terms.filter("node is not null"), count()
        )
        distances = back_substitute(
            distances.withColumn("system", lit(0)), rounds, SHORTEST
        )
    return nodes.join(distances.selectExpr("node", "value as distance"), "node", "left")
