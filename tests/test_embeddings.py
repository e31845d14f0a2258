"""The click events in these tests are synthetic."""

import random

import numpy as np
import pytest

from shoptrail.graph import tiles
from shoptrail.models.embeddings import product_embeddings
from tests.builders import make_action, make_actions_df

PRODUCTS, DIMENSIONS = 40, 6


@pytest.fixture(scope="module")
def visits():
    """Return the clicked product IDs for each session. The last product never co-occurs with another."""
    rng = random.Random(1)
    return [rng.choices(range(PRODUCTS - 1), k=6) for _ in range(50)] + [
        [PRODUCTS - 1] * 5
    ]


@pytest.fixture(scope="module")
def clicks(spark, visits):
    rows = [
        make_action(second, session_id=f"s{session_index}", click_product_id=product)
        for session_index, products in enumerate(visits)
        for second, product in enumerate(products)
    ]
    return make_actions_df(spark, rows)


def compute_dense_embeddings(spark, visits):
    weights = np.eye(PRODUCTS)
    for products in visits:
        edges = {
            edge
            for gap in (1, 2)
            for a, b in zip(products, products[gap:])
            if a != b
            for edge in ((a, b), (b, a))
        }
        for edge in edges:
            weights[edge] += 1
    initial_df = spark.range(PRODUCTS).selectExpr(
        *(f"xxhash64(id, 'x{axis}') / pow(2, 63)" for axis in range(DIMENSIONS))
    )
    degrees = weights.sum(axis=1, keepdims=True)
    vectors = np.linalg.matrix_power(weights / degrees, 4) @ (
        np.array(initial_df.collect()) / np.sqrt(degrees)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_embeddings_match_dense_reference_and_reuse_one_edge_shuffle(
    spark, visits, clicks, monkeypatch
):
    monkeypatch.setattr(tiles, "_BLOCK_NODES", 15)
    embeddings_df = product_embeddings(clicks, DIMENSIONS)
    rows = embeddings_df.collect()
    expected = compute_dense_embeddings(spark, visits)
    counts = np.bincount(np.concatenate(visits))
    assert sorted(row[:2] for row in rows) == [
        (product, n) for product, n in enumerate(counts) if n >= 5
    ]
    for product, _, embedding in rows:
        assert embedding == pytest.approx(expected[product], abs=1e-12)
    plan = embeddings_df._jdf.queryExecution().executedPlan().toString()
    assert (
        sum("ReusedExchange" in line and "tile#" in line for line in plan.splitlines())
        == 3
    )
