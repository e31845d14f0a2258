"""Elimination and back substitution of low-fill nodes in a system of equations over a graph.

Each iteration propagates a value by one edge, so a single scraper's page chain would determine the
iteration count for the whole site. Each elimination round instead selects an independent set of
low-fill nodes and substitutes their equations into those of their successors. A chain loses
a third of its nodes per round, regardless of traversal direction or page numbering.

Equations are stored as rows of terms (system, node, target, weight). A term with a NULL `node` is a constant.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shoptrail.sources.workspace import IterationCheckpoint, materialize

# For chains this short, iterating is faster than running more elimination rounds.
_SMALL_GRAPH_NODES = 8
_ROUNDS_PER_HALVING = 3
# Maximum net number of terms that eliminating a node may add. This allows nodes with three neighbors.
_MAX_FILL_IN = 3


@dataclass(frozen=True)
class Semiring:
    """Operations for evaluating a node: `extended` applies a term's weight to a value, `total` aggregates terms.

    `looped` is the closure: it maps a self-loop's weight (or NULL) to that of traversing it any number of times.
    """

    total: Callable[[Column], Column]
    extended: Callable[[Column, Column], Column]
    looped: Callable[[Column], Column]


LINEAR = Semiring(F.sum, mul, lambda weight: 1 / (1 - zeroifnull(weight)))
SHORTEST = Semiring(F.min, add, lambda weight: lit(0))


def _edge_endpoints(terms: DataFrame) -> DataFrame:
    edges = terms.filter("node != target")
    return edges.selectExpr(
        "system",
        "stack(2, node, target, false, target, node, true) as (node, other, is_inward)",
    )


def _find_low_fill_nodes(terms: DataFrame) -> DataFrame:
    in_deg = count_if("is_inward")
    out_deg = count_if(~col("is_inward"))
    fill_in = (
        _edge_endpoints(terms)
        .groupBy("system", "node")
        .agg((in_deg * out_deg - in_deg - out_deg).alias("fill"))
    )
    return fill_in.filter(col("fill") <= _MAX_FILL_IN).drop("fill")


def _select_independent_set(
    candidates: DataFrame, terms: DataFrame, seed: int
) -> DataFrame:
    """Select candidates with a lower random priority than all adjacent candidates, each with its `loop` weight."""

    def priority(column: str) -> Column:
        return struct(
            xxhash64(column, lit(seed)).alias("lot"), col(column).alias("node")
        )

    conflicts = (
        _edge_endpoints(terms)
        .filter(priority("node") < priority("other"))
        .join(candidates, ["system", "node"], "left_semi")
    )
    pivots = candidates.join(
        conflicts.selectExpr("system", "other as node").distinct(),
        ["system", "node"],
        "left_anti",
    )
    self_loops = terms.filter("node = target").selectExpr(
        "system", "node", "weight as loop"
    )
    return pivots.join(self_loops, ["system", "node"], "left")


def eliminate(
    terms: DataFrame, semiring: Semiring
) -> tuple[DataFrame, list[DataFrame]]:
    """Eliminate low-fill nodes, returning the remaining terms and the terms defining each round's eliminated nodes.

    The number of rounds is logarithmic. It affects only how much work is left for iteration, not the solution.
    """
    terms_checkpoint = IterationCheckpoint("terms")
    candidates_checkpoint = IterationCheckpoint("thin-nodes")
    pivots_checkpoint = IterationCheckpoint("chosen-nodes")
    terms = terms_checkpoint.replace(terms)
    rounds = []
    max_rounds = 0
    while True:
        candidates = candidates_checkpoint.replace(_find_low_fill_nodes(terms))
        candidate_count = candidates.count()
        max_rounds = max_rounds or _ROUNDS_PER_HALVING * candidate_count.bit_length()
        if candidate_count <= _SMALL_GRAPH_NODES or len(rounds) == max_rounds:
            return terms, rounds
        pivots = pivots_checkpoint.replace(
            _select_independent_set(candidates, terms, len(rounds))
        )
        pivot_targets = pivots.withColumnRenamed("node", "target")
        weight = semiring.extended(col("weight"), semiring.looped(col("loop"))).alias(
            "weight"
        )
        pivot_terms = terms.filter("not node <=> target").join(
            pivot_targets, ["system", "target"]
        )
        rounds.append(
            materialize(
                pivot_terms.select("system", "node", "target", weight), "definitions"
            )
        )

        remaining_terms = terms.join(pivot_targets, ["system", "target"], "left_anti")
        sources = rounds[-1].selectExpr(
            "system", "target as node", "node as source", "weight as before"
        )
        substituted = remaining_terms.join(sources, ["system", "node"]).withColumns(
            {
                "node": col("source"),
                "weight": semiring.extended(col("before"), col("weight")),
            }
        )
        unchanged = remaining_terms.join(pivots, ["system", "node"], "left_anti")
        merged = unchanged.unionByName(substituted.drop("source", "before")).groupBy(
            "system", "node", "target"
        )
        terms = terms_checkpoint.replace(
            merged.agg(semiring.total(col("weight")).alias("weight"))
        )


def back_substitute(
    values: DataFrame, rounds: Sequence[DataFrame], semiring: Semiring
) -> DataFrame:
    """Add (system, node, value) rows for eliminated nodes. Those unreachable from a constant may be NULL or missing."""
    checkpoint = IterationCheckpoint("values")
    for definitions in reversed(rounds):
        values = checkpoint.replace(values)
        term = when(isnull("node"), col("weight")).otherwise(
            semiring.extended(col("value"), col("weight"))
        )
        by_target = definitions.join(values, ["system", "node"], "left").groupBy(
            "system", "target"
        )
        solved = by_target.agg(semiring.total(term).alias("value")).withColumnRenamed(
            "target", "node"
        )
        values = values.unionByName(solved)
    return values
