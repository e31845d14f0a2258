"""Check graph algorithms against dense linear algebra solutions and graphs with known results."""

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from shoptrail.graph import fixed_point
from shoptrail.graph.accounts import find_linked_accounts
from shoptrail.graph.pages import (
    click_depth,
    order_probability,
    page_importance,
    removal_effect,
)
from shoptrail.sources import workspace
from tests.awkward import generate_edge_case_actions
from tests.builders import (
    make_action,
    make_actions_df,
    assert_same_rows,
    is_order,
    numbered,
    group_by_session,
    make_session,
)

REMOVED_PAGES = (1, 2, 7, 404, 5350)


@pytest.fixture(scope="module")
def site():
    """Return the edge-case actions plus a dangling node, a closed cycle, a rarely exited cycle, a hub and long chains."""
    extra = (
        make_session("dead end", [1, 50])
        + make_session("loop", [60, 61] * 4)
        + make_session("trap", [70, 71] * 400)
    )
    extra += [make_action(9000, session_id="trap", page_id=70, order_category_ids="1")]
    extra += make_session(
        "hub", [page for spoke in range(1000, 2100) for page in (2, spoke)]
    )
    extra += make_session("chain", [3, *range(5000, 5700), 7]) + make_session(
        "ring", [*range(6000, 6300)] * 3 + [1]
    )
    return generate_edge_case_actions() + numbered(extra, first=2**41)


@pytest.fixture(scope="module")
def solved(background, spark, spark_without_broadcasts, site):
    """Yield a future of per-page results for each analysis, with the salting threshold lowered so the graph has hubs."""

    def collect_by_page(analysis, session, *args):
        return {
            page: metrics
            for page, *metrics in analysis(
                make_actions_df(session, site), *args
            ).collect()
        }

    runs = [
        (page_importance, spark),
        (order_probability, spark_without_broadcasts),
        (removal_effect, spark, REMOVED_PAGES),
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fixed_point, "MIN_LINKS_PER_SALT", 100)
        yield {run[0]: background.submit(collect_by_page, *run) for run in runs}


def compute_conversion_probabilities(sessions, removed_page=None):
    """Return (transitions, orders, conversion probability) per page, and the conversion probability at session start."""
    walks = [
        rows[: next((n + 1 for n, row in enumerate(rows) if is_order(row)), None)]
        for rows in sessions
    ]
    transitions = Counter(row["page_id"] for walk in walks for row in walk)
    orders = Counter(walk[-1]["page_id"] for walk in walks if is_order(walk[-1]))
    index = {page: n for n, page in enumerate(transitions)}
    coefficients = np.eye(len(index))
    for walk in walks:
        for src, dst in pairwise(row["page_id"] for row in walk):
            coefficients[index[src], index[dst]] -= (src != removed_page) / transitions[
                src
            ]
    probabilities = np.linalg.solve(
        coefficients,
        [(page != removed_page) * orders[page] / transitions[page] for page in index],
    )
    metrics_by_page = {
        page: (transitions[page], orders[page], probabilities[n])
        for page, n in index.items()
    }
    return metrics_by_page, np.mean(
        [metrics_by_page[walk[0]["page_id"]][2] for walk in walks]
    )


def test_page_importance_matches_stationary_distribution(solved, site):
    index = {page: n for n, page in enumerate({row["page_id"] for row in site})}
    hop_counts = np.zeros((len(index), len(index)))
    for rows in group_by_session(site).values():
        for src, dst in pairwise(row["page_id"] for row in rows):
            hop_counts[index[src], index[dst]] += src != dst
    out_degree = hop_counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, hop_counts / np.maximum(out_degree, 1), 1 / len(index)
    )
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transition_matrix.T,
        np.full(len(index), 0.15 / len(index)),
    )

    actual = solved[page_importance].result()
    assert actual.keys() == index.keys()
    for page, n in index.items():
        assert actual[page] == pytest.approx(
            [hop_counts[n].sum(), hop_counts[:, n].sum(), scores[n]], rel=1e-7
        )


def test_order_probability_matches_absorption_probability(solved, site):
    expected, _ = compute_conversion_probabilities(group_by_session(site).values())
    actual = solved[order_probability].result()
    assert actual.keys() == expected.keys()
    for page, metrics in expected.items():
        assert actual[page] == pytest.approx(metrics, abs=1e-7)
    assert [actual[page][2] for page in (50, 60, 61)] == [0, 0, 0]


def test_removal_effect_matches_exact_solution_for_each_removed_page(solved, site):
    sessions = group_by_session(site).values()
    _, baseline = compute_conversion_probabilities(sessions)
    actual = solved[removal_effect].result()
    for page in REMOVED_PAGES:
        _, after_removal = compute_conversion_probabilities(sessions, page)
        assert actual[page] == pytest.approx(
            [baseline, after_removal, 1 - after_removal / baseline], abs=1e-8
        )
    assert actual[404][2] == 0


def test_order_probability_without_hubs(spark):
    rows = make_session("buyer", [1, 2, 2, 1]) + [
        make_action(60, session_id="buyer", page_id=3, order_category_ids="7")
    ]
    rows += make_session("leaver", [2])
    expected = [(1, 2, 0, 2 / 3), (2, 3, 0, 1 / 3), (3, 1, 1, 1.0)]
    assert_same_rows(order_probability(make_actions_df(spark, rows)), expected)


def test_click_depth_finds_shortest_paths_in_long_chains(spark):
    rows = make_session("chain", [1, *range(100, 400)]) + make_session(
        "bypass", [1, *range(900, 920), 350]
    )
    rows += make_session("apart", [7, 8, 7, 1])
    expected = [
        (1, 0, None),
        (100, 1, 1),
        (900, 1, 1),
        (350, 21, 919),
        (7, None, None),
        (8, None, None),
    ]
    expected += [(page, page - 99, page - 1) for page in range(101, 350)]
    expected += [(page, page - 329, page - 1) for page in range(351, 400)]
    expected += [(page, page - 899, page - 1) for page in range(901, 920)]
    assert_same_rows(click_depth(make_actions_df(spark, rows)), expected)


def test_long_account_chain_forms_one_connected_component(spark):
    rows = [
        make_action(session_id=f"s{n}", user_id=n + offset)
        for n in range(500)
        for offset in (0, 1)
    ]
    rows += [
        make_action(session_id=placeholder_id, user_id=user)
        for placeholder_id in ("", "null")
        for user in (3, 900)
    ]
    expected = [(user, 0, 501) for user in range(501)] + [(900, 900, 1)]
    assert_same_rows(find_linked_accounts(make_actions_df(spark, rows)), expected)


def test_bidirectional_chains_converge_in_logarithmic_iterations(
    background, spark, monkeypatch
):
    ascending = range(10_000, 13_000)
    descending = range(23_000, 20_000, -1)
    rows = make_session("rising", [1, *ascending, *reversed(ascending)]) + make_session(
        "falling", [1, *descending, *reversed(descending)]
    )
    rows = numbered(
        rows
        + [make_action(10**5, session_id="rising", page_id=2, order_category_ids="1")]
    )
    written_paths = []
    original_write = workspace.write_table
    monkeypatch.setattr(
        workspace,
        "write_table",
        lambda df, path: written_paths.append(path) or original_write(df, path),
    )

    def collect_by_page(analysis):
        return {
            page: metrics
            for page, *metrics in analysis(make_actions_df(spark, rows)).collect()
        }

    probabilities, depths = background.map(
        collect_by_page, [order_probability, click_depth]
    )
    expected, _ = compute_conversion_probabilities(group_by_session(rows).values())
    assert probabilities == {
        page: pytest.approx(metrics, abs=1e-7) for page, metrics in expected.items()
    }
    for chain in (ascending, descending):
        assert [depths[page] for page in chain] == [
            [depth, parent] for depth, parent in enumerate([1, *chain[:-1]], start=1)
        ]

    write_counts = Counter(Path(path).name.rpartition("-")[0] for path in written_paths)
    assert max(
        write_counts["pushed-errors"],
        write_counts["distances"],
        write_counts["terms"] / 2,
    ) < 2 * np.log2(6000)
    retained = Counter(
        Path(path).name.rpartition("-")[0]
        for path in written_paths
        if Path(path.removeprefix("file:")).exists()
    )
    assert (
        max(
            retained["pushed-errors"],
            retained["distances"],
            retained["terms"],
            retained["values"],
        )
        <= 2
    )
