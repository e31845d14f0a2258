"""Fixed-point solver for x = constant + edges * x, used for PageRank and absorption probabilities.

Plain iteration needs hundreds of passes over the edges, and far more when a crawler was stuck in a
loop. Instead, each cycle propagates the residual along the edges a few times and updates the solution
with the best linear combination of those vectors and recent corrections (LGMRES, Baker et al. 2005).
The vectors stay in Spark as DataFrame columns; only their inner products are collected to the driver.
"""

from collections.abc import Iterable
from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from shoptrail.graph.elimination import LINEAR, eliminate, back_substitute
from shoptrail.operators.skew import LookupTable, get_shuffle_partitions
from shoptrail.sources.workspace import IterationCheckpoint, materialize

# To limit skew, a node is salted across tasks if its out-degree exceeds both this and a per-task share of the edges.
MIN_LINKS_PER_SALT = 50_000
_PUSHES = 8
_REMEMBERED = 3
# Least-squares coefficients are used only if they improve on the smallest residual so far by this factor.
# Otherwise the cycle falls back to plain iteration, which preserves its convergence guarantee.
_REQUIRED_PROGRESS = 0.999
# Most sites converge well within this many cycles and avoid the cost of chain elimination.
_CYCLES_BEFORE_ELIMINATION = 12
_UNKNOWN = ("system", "node")

# Search directions, each paired with the residual reduction from a unit step in that direction.
_MEMORY = [(f"step{age}", f"effect{age}") for age in range(_REMEMBERED)]
_DIRECTIONS = [
    (f"error{i}", f"(error{i} - error{i + 1})") for i in range(_PUSHES)
] + _MEMORY
_MEMORY_COLUMNS = [name for pair in _MEMORY for name in pair]
_PLAIN_MIX = np.array([1.0] * _PUSHES + [0.0] * _REMEMBERED)


def _prepare(edges: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the propagation routes and the state with zeroed history, adding `salt` and `salts` if there is skew."""
    degrees = edges.groupBy(*_UNKNOWN).count()
    edge_count, max_degree = degrees.agg(F.sum("count"), F.max("count")).first()
    per_salt = max(
        MIN_LINKS_PER_SALT,
        (edge_count or 0) // (8 * get_shuffle_partitions(edges.sparkSession)),
    )
    # A zero-weight self-loop carries each node's columns through a propagation step without a second join.
    self_loops = state.selectExpr(
        *_UNKNOWN, "node as target", "0D as weight", "true as is_own"
    )
    if (max_degree or 0) > per_salt:
        hubs = degrees.filter(f"count > {per_salt}").selectExpr(
            *_UNKNOWN, f"int(ceil(count / {per_salt})) as salts"
        )
        hubs = LookupTable(hubs, _UNKNOWN)
        edges = hubs.join(edges, "left").selectExpr(
            *edges.columns, "pmod(hash(target), nvl(salts, 1)) as salt"
        )
        state = hubs.join(state, "left").fillna({"salts": 1})
        self_loops = self_loops.withColumn("salt", lit(0))
    routes = materialize(
        edges.withColumn("is_own", lit(False)).unionByName(self_loops), "routes"
    )
    return routes, state.withColumns(dict.fromkeys(_MEMORY_COLUMNS, lit(0.0)))


def _propagate_residual(state: DataFrame, routes: DataFrame) -> DataFrame:
    """Add columns `error1`, `error2`, etc., holding the residual `error0` after that many propagation steps."""
    is_salted = "salt" in routes.columns
    input_columns = ["salts", "error0"] if is_salted else ["error0"]
    passthrough_columns = list(input_columns)
    # Build a single SQL statement so Spark analyzes the plan once rather than after every step.
    query = f"SELECT system, node, {', '.join(passthrough_columns)} FROM {{state}}"
    for i in range(_PUSHES):
        senders = (
            f"SELECT *, explode(sequence(0, salts - 1)) AS salt FROM ({query})"
            if is_salted
            else query
        )
        passthrough_aggs = ", ".join(
            f"max(if(is_own, {name}, NULL)) AS {name}" for name in passthrough_columns
        )
        query = f"""
            SELECT /*+ SHUFFLE_HASH(senders) */
                system, target AS node, {passthrough_aggs}, sum(weight * error{i}) AS error{i + 1}
            FROM ({senders}) senders JOIN {{routes}} USING (system, node{", salt" if is_salted else ""})
            GROUP BY system, target HAVING bool_or(is_own)"""
        passthrough_columns.append(f"error{i + 1}")
    propagated = state.sparkSession.sql(query, state=state, routes=routes)
    return propagated.join(
        state.drop(*input_columns).hint("shuffle_hash"), list(_UNKNOWN)
    )


def _inner_products(state: DataFrame) -> dict[int, np.ndarray]:
    """Compute each system's Gram matrix of the residual and the search directions' residual reductions."""
    vectors = ["error0", *(effect for _, effect in _DIRECTIONS)]
    sums = ", ".join(
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(vectors, 2)
    )
    products = {}
    for system, upper_values in (
        state.groupBy("system").agg(F.expr(f"array({sums})")).collect()
    ):
        upper = np.zeros((len(vectors), len(vectors)))
        upper[np.triu_indices(len(vectors))] = upper_values
        products[system] = upper + np.triu(upper, 1).T
    return products


def _estimate_residual_norm(products: np.ndarray, coeffs: np.ndarray) -> float:
    """Return an upper estimate of the residual norm, allowing for rounding error in the inner products."""
    combination = np.append(1.0, -coeffs)
    rounding_error = 1e-15 * (np.abs(combination) @ np.sqrt(np.diag(products))) ** 2
    return float(
        np.sqrt(max(combination @ products @ combination, 0.0) + rounding_error)
    )


def _choose_coefficients(products: np.ndarray, min_residual: float) -> np.ndarray:
    norms = np.sqrt(np.diag(products)[1:])
    scale = np.divide(1.0, norms, out=np.zeros_like(norms), where=norms > 0)
    scaled = products[1:, 1:] * scale[:, None] * scale
    coeffs = scale * np.linalg.lstsq(scaled, scale * products[0, 1:], rcond=1e-13)[0]
    return (
        coeffs
        if _estimate_residual_norm(products, coeffs) < _REQUIRED_PROGRESS * min_residual
        else _PLAIN_MIX
    )


def _update_solution(
    state: DataFrame, system_coeffs: dict[int, np.ndarray]
) -> DataFrame:
    """Update each system's solution using its coefficients, and replace the oldest stored correction with this one."""
    literals = {
        system: ", ".join(f"{coeff:.17e}D" for coeff in coeffs)
        for system, coeffs in system_coeffs.items()
    }
    when_clauses = " ".join(
        f"when {system} then array({values})" for system, values in literals.items()
    )
    step = " + ".join(
        f"mix[{n}] * {direction}" for n, (direction, _) in enumerate(_DIRECTIONS)
    )
    effect = " + ".join(f"mix[{n}] * {expr}" for n, (_, expr) in enumerate(_DIRECTIONS))
    updates = dict(
        zip(_MEMORY_COLUMNS, [step, effect, *_MEMORY_COLUMNS[:-2]], strict=True)
    )
    updates |= {"value": f"value + ({step})", "error0": f"error0 - ({effect})"}
    next_state = state.withColumn("mix", F.expr(f"case system {when_clauses} end"))
    next_state = next_state.withColumns(
        {name: F.expr(expr) for name, expr in updates.items()}
    )
    return next_state.drop("mix", *(f"error{i + 1}" for i in range(_PUSHES)))


def _iterate(
    edges: DataFrame,
    constants: DataFrame,
    thresholds: dict[int, float],
    cycles: Iterable[int],
) -> tuple[DataFrame, bool]:
    """Return each unknown's `value` and residual `error0` after the given cycles, and whether all systems converged."""
    routes, state = _prepare(
        edges, constants.selectExpr(*_UNKNOWN, "0D as value", "constant as error0")
    )
    checkpoint = IterationCheckpoint("pushed-errors")
    min_residuals = {}
    for _ in cycles:
        state = checkpoint.replace(_propagate_residual(state, routes))
        system_coeffs, converged = {}, True
        for system, products in _inner_products(state).items():
            residual_norm = float(np.sqrt(products[0, 0]))
            min_residuals[system] = min(
                min_residuals.get(system, residual_norm), residual_norm
            )
            system_coeffs[system] = _choose_coefficients(
                products, min_residuals[system]
            )
            converged &= (
                _estimate_residual_norm(products, system_coeffs[system])
                <= thresholds[system]
            )
        if system_coeffs:
            state = _update_solution(state, system_coeffs)
        if converged:
            return state, True
    return state, False


def solve(
    edges: DataFrame, constants: DataFrame, tolerance: float = 1e-10
) -> DataFrame:
    """Solve value[target] = constant + sum(weight * value[node]) for the `value` of each (system, node).

    `edges` has columns (node, target, weight) and `constants` has (system, node, constant). A small number
    of systems with integer ids can share the edges; a node without a constant is fixed at 0 in that system.
    The weights must allow plain iteration to converge. Iteration stops only when the residual norm is
    at most `tolerance` times the norm of the constants. If convergence is slow, chains are
    eliminated from the residual equations.
    """
    squared_norms = (
        constants.groupBy("system").agg(F.expr("sum(constant * constant)")).collect()
    )
    thresholds = {
        system: tolerance * squared_norm**0.5 for system, squared_norm in squared_norms
    }
    systems = explode(lit(list(thresholds)).cast("array<int>")).alias("system")
    edges = materialize(edges.select(systems, "node", "target", "weight"), "links")
    state, converged = _iterate(
        edges, constants, thresholds, range(_CYCLES_BEFORE_ELIMINATION)
    )
    if converged:
        return state.select(*_UNKNOWN, "value")

    state = materialize(state.select(*_UNKNOWN, "value", "error0"), "estimate")
    residuals = state.selectExpr("system", "node as target", "error0 as weight")
    edges = edges.join(state, list(_UNKNOWN), "left_semi").join(
        residuals, ["system", "target"], "left_semi"
    )
    terms, rounds = eliminate(
        edges.unionByName(residuals, allowMissingColumns=True), LINEAR
    )
    reduced_constants = terms.filter("node is null").selectExpr(
        "system", "target as node", "weight as constant"
    )
    reduced_state, _ = _iterate(
        terms.filter("node is not null"), reduced_constants, thresholds, count()
    )
    corrections = back_substitute(
        reduced_state.select(*_UNKNOWN, "value"), rounds, LINEAR
    )
    return (
        state.drop("error0")
        .unionByName(corrections)
        .groupBy(*_UNKNOWN)
        .agg(F.sum("value").alias("value"))
    )
