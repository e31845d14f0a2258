"""Compare funnels over non-default paths with per-session Python reference implementations."""

import pytest

from shoptrail.operators.funnels import count_steps_reached, compute_strict_funnel
from shoptrail.sources.tables import read_actions
from tests.awkward import generate_edge_case_actions
from tests.builders import assert_same_rows, group_by_session

PATHS = [[1, 1, 2], [3, 9, 3, -2, 9, 2**32 + 1, 3]]


@pytest.fixture(scope="module")
def trails():
    return {
        session: [row["page_id"] for row in rows]
        for session, rows in group_by_session(generate_edge_case_actions()).items()
    }


@pytest.mark.parametrize("path", PATHS)
def test_steps_reached_allows_intermediate_pages(spark, awkward_dir, trails, path):
    expected = []
    for session, pages in trails.items():
        steps_reached = 0
        for page in pages:
            steps_reached += steps_reached < len(path) and page == path[steps_reached]
        if set(pages) & set(path):
            expected.append((session, steps_reached))
    assert_same_rows(
        count_steps_reached(read_actions(spark, awkward_dir), path), expected
    )


@pytest.mark.parametrize("path", PATHS)
def test_strict_funnel_counts_overlapping_matches(spark, awkward_dir, trails, path):
    expected = []
    for step in range(1, len(path) + 1):
        match_counts = [
            sum(pages[n : n + step] == path[:step] for n in range(len(pages)))
            for pages in trails.values()
        ]
        expected.append((step, sum(match_counts), sum(map(bool, match_counts))))
    assert_same_rows(
        compute_strict_funnel(read_actions(spark, awkward_dir), path).drop("step_rate"),
        expected,
    )
