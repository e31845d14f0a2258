"""Find accounts linked by shared sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, struct, xxhash64

from shoptrail.graph.contraction import both_ways, contract, final_groups
from shoptrail.operators.skew import LookupTable
from shoptrail.operators.users import has_valid_session_id, signed_in
from shoptrail.sources.workspace import materialize


def _random_priority(column: str, seed: int) -> Column:
    return struct(xxhash64(column, lit(seed)).alias("lot"), col(column).alias("node"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its component's minimum node id (`group_id`) and size (`group_size`).

    Uses randomized contraction: each node is assigned to the node with the lowest random priority among
    itself and its neighbors. Each iteration shrinks the graph by a constant factor, even along a chain.
    """
    merges = []
    edges = materialize(both_ways(edges.filter("node != target").distinct()), "links")
    while not edges.isEmpty():
        min_priority = least(
            _random_priority("node", len(merges)),
            F.min(_random_priority("target", len(merges))),
        )
        merges.append(
            LookupTable(
                edges.groupBy("node").agg(min_priority["node"].alias("group")), ["node"]
            )
        )
        edges = materialize(
            contract(edges, merges[-1]).filter("node != target"), "links"
        )
    return final_groups(nodes, merges)


def find_linked_accounts(actions: DataFrame) -> DataFrame:
    """Assign each user to a group of accounts connected transitively by shared sessions."""
    logins = materialize(
        signed_in(actions).select("session_id", "user_id").distinct(), "logins"
    )
    # Linking each user in a session to one anchor user connects them all without generating every pair.
    anchors = (
        logins.filter(has_valid_session_id())
        .groupBy("session_id")
        .agg(F.min("user_id").alias("anchor"), count("*").alias("users"))
        .filter("users > 1")
    )
    logins_with_anchor = LookupTable(anchors, ["session_id"]).join(logins)
    edges = logins_with_anchor.selectExpr(
        "user_id as node", "anchor as target", "1L as weight"
    )
    users = logins.selectExpr("user_id as node").distinct()
    return connected_components(users, edges).withColumnRenamed("node", "user_id")
