"""Join-based connected components that scale to graphs with one node per corpus document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from shoptrail.llm.working import store

_LINKS_PER_TASK = 100_000


def _random_priority(column: str, iteration: int) -> Column:
    """Return a node's pseudorandom priority for the given iteration.

    Iteration 0 orders by node id instead, so a star centred on its smallest node converges in one pass.
    """
    priority = xxhash64(column, lit(iteration)) if iteration else lit(0)
    return struct(priority.alias("lot"), col(column).alias("node"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its group label, if it has one."""
    labeled = df.join(
        labels.select(col("node").alias(column), col("group").alias("joined")),
        column,
        "left",
    )
    return labeled.withColumn(column, coalesce("joined", column)).drop("joined")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` connected to another, with its component's smallest node as `component`.

    Edges are rows of (node, other). Each iteration labels every node with the node of minimum random
    priority among itself and its neighbours, then contracts the edges onto those labels. This shrinks
    any graph, even a chain, by a constant factor, and never collects a node's full adjacency list.
    """
    edges = store(edges.select("node", "other").filter("node != other"), "links")
    iterations = []
    while num_edges := edges.count():
        num_partitions = num_edges // _LINKS_PER_TASK + 1
        symmetric_edges = edges.selectExpr(
            "stack(2, node, other, other, node) as (node, other)"
        )
        min_priority = least(
            _random_priority("node", len(iterations)),
            F.min(_random_priority("other", len(iterations))),
        )
        labels = store(
            symmetric_edges.groupBy("node")
            .agg(min_priority["node"].alias("group"))
            .coalesce(num_partitions),
            "merges",
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "node", labels), "other", labels
        )
        edges = store(
            contracted.filter("node != other").distinct().coalesce(num_partitions),
            "links",
        )
        iterations.append((labels, num_partitions))
    if not iterations:
        return edges.select("node", col("other").alias("component"))
    members, num_partitions = iterations.pop()
    if not iterations:
        return members.withColumnRenamed("group", "component")
    for labels, num_partitions in reversed(iterations):
        members = store(
            _relabel_nodes(labels, "group", members).coalesce(num_partitions), "members"
        )
    component_ids = store(
        members.groupBy("group")
        .agg(F.min("node").alias("component"))
        .coalesce(num_partitions),
        "least",
    )
    return members.join(component_ids, "group").select("node", "component")
