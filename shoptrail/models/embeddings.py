"""Product embeddings in which co-browsed products have similar vectors.

Each product is initialised with a random vector, then iteratively updated to the average of its
neighbours in the browsing graph. This is a random projection of short random-walk distributions
(as in FastRP, Chen et al. 2019). Unlike Word2Vec, whose whole model must fit in one process, it
needs only joins and aggregations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    expr,
    lit,
    sqrt,
    zip_with,
)

from shoptrail.graph.products import browsing_links, clicks_per_product
from shoptrail.graph.tiles import BAND_AXES, TiledGraph


def product_embeddings(
    actions: DataFrame,
    dimensions: int = 32,
    min_clicks: int = 5,
    window_size: int = 2,
    walk_length: int = 4,
) -> DataFrame:
    """Return a unit-length `embedding` for each product with at least `min_clicks` clicks."""
    clicks = clicks_per_product(actions)
    # Self-loops retain isolated products and stop a connected pair from just swapping vectors.
    edges = browsing_links(actions, window_size).unionByName(
        clicks.selectExpr("node", "node as target", "1L as weight")
    )
    graph = TiledGraph(edges, clicks, dimensions)
    axis_names = (
        f"concat('x', {BAND_AXES} * band + {axis})" for axis in range(BAND_AXES)
    )
    initial_values = ", ".join(
        f"xxhash64(node, {name}) / pow(2, 63)" for name in axis_names
    )
    vectors = graph.members
    sums = expr(f"flatten(transform(nodes, node -> array({initial_values}))) as sums")
    for step in range(walk_length):
        # Damp the first step by degree, so popular products, which most walks reach, do not make all vectors similar.
        # Later steps divide by the full degree, turning the previous step's sums into averages.
        vectors = graph.spread(vectors, sums, damping=1 if step else 0.5)
        sums = col("sums")
    return (
        graph.with_vectors(vectors, sums)
        .filter(col("click_count") >= min_clicks)
        .withColumn(
            "length", sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
        )
        .select(
            col("node").alias("product_id"),
            "click_count",
            zip_with(
                "vector", array_repeat("length", dimensions), lambda x, norm: x / norm
            ).alias("embedding"),
        )
    )
