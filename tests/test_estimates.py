"""Compare estimates and samples with exact results. Generated inputs are large enough to exceed sketch capacity."""

import math

import pytest
from pyspark.sql.functions import col

from shoptrail.operators import sketches
from shoptrail.operators.sessions import sample_sessions
from shoptrail.plans import estimates, sessions
from shoptrail.plans.shared_sql import (
    SESSION_WINDOW,
    VALID_DATE_ACTIONS,
    ON_PATH,
    EPOCH_SECONDS,
    moves,
)
from shoptrail.sources.tables import read_actions
from tests.builders import connect_duckdb, collect_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_users(spark):
    """Generate one week of clicks where category c has 100,000 users, with IDs starting at 40,000 * c."""
    return spark.range(400_000).selectExpr(
        "id div 100000 as click_category_id",
        "id % 100000 + 40000 * click_category_id as user_id",
        "string(date '2024-03-04' + int(id % 7)) as action_date",
    )


def test_category_reach(spark, data_dir):
    exact = connect_duckdb(data_dir).execute(f"""
        SELECT click_category_id, grain, period, count(*), count(DISTINCT user_id) FROM (
            SELECT *, unnest(['day', 'week', 'all']) AS grain,
                unnest([d::VARCHAR, date_trunc('week', d)::DATE::VARCHAR, 'all']) AS period
            FROM {VALID_DATE_ACTIONS} WHERE click_category_id <> -1 AND user_id IS NOT NULL)
        GROUP BY ALL ORDER BY ALL""")
    actual = sorted(collect_rows(estimates.approx_category_reach(spark, data_dir)))
    for estimate, expected in zip(actual, exact.fetchall(), strict=True):
        assert estimate[:4] == expected[:4]
        assert estimate[4] == pytest.approx(expected[4], rel=0.05, abs=2)


def test_category_reach_of_large_audiences(many_users):
    for row in sketches.estimate_reach_from_sketches(
        sketches.build_daily_reach_sketches(many_users)
    ).collect():
        assert row.approx_users == pytest.approx(row.click_count, rel=0.03)


def test_audience_overlap(spark, data_dir):
    users_by_category = connect_duckdb(data_dir).execute("""
        SELECT click_category_id, list(user_id) FROM visit_actions
        WHERE click_category_id <> -1 AND user_id IS NOT NULL GROUP BY ALL""")
    audiences = {
        category: set(users) for category, users in users_by_category.fetchall()
    }
    actual = collect_rows(estimates.approx_audience_overlap(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (a, b) for a in audiences for b in audiences if a < b
    )
    for a, b, *approx_counts in actual:
        exact = [len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b])]
        assert approx_counts == pytest.approx(exact, abs=max(2, 0.05 * exact[0]))


def test_overlap_of_large_audiences(many_users):
    for a, b, union_size, intersection_size in sketches.estimate_audience_overlap(
        many_users
    ).collect():
        overlap = max(0, 100_000 - 40_000 * (b - a))
        assert [union_size, intersection_size] == pytest.approx(
            [200_000 - overlap, overlap], abs=0.04 * (200_000 - overlap)
        )


def assert_heavy_hitter_products(actions):
    clicks = dict(
        collect_rows(
            actions.filter("click_product_id != -1").groupBy("click_product_id").count()
        )
    )
    total = sum(clicks.values())
    actual = collect_rows(sketches.find_heavy_hitter_products(actions))
    assert {product for product, n in clicks.items() if n >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for product, estimate, reported_total in actual:
        assert reported_total == total and clicks[product] >= 0.001 * total
        assert abs(estimate - clicks[product]) <= 0.0005 * total


def test_heavy_hitter_products(spark, data_dir):
    assert_heavy_hitter_products(read_actions(spark, data_dir))


def test_heavy_hitter_products_with_long_tail(spark):
    product_expr = "case when id % 500 < 3 then id % 500 when id % 1100 = 7 then 7 else id end as click_product_id"
    assert_heavy_hitter_products(
        spark.range(400_000, numPartitions=16).selectExpr(product_expr)
    )


def test_hop_time_quantiles(spark, data_dir):
    exact = connect_duckdb(data_dir).execute(f"""
        SELECT from_page, to_page, list(gap) FROM (
            SELECT *, lead(t) OVER {SESSION_WINDOW} - t AS gap FROM (SELECT *, {EPOCH_SECONDS} AS t FROM {moves()}))
        WHERE {ON_PATH} AND gap IS NOT NULL GROUP BY ALL ORDER BY from_page""")
    actual = sorted(collect_rows(estimates.approx_hop_time_quantiles(spark, data_dir)))
    for row, (*hop, gaps) in zip(actual, exact.fetchall(), strict=True):
        assert list(row[:3]) == [*hop, len(gaps)]
        for value, quantile in zip(row[3:], (0.5, 0.9, 0.99), strict=True):
            assert value in gaps
            assert sum(gap < value for gap in gaps) <= (quantile + 0.005) * len(gaps)
            assert sum(gap <= value for gap in gaps) >= (quantile - 0.005) * len(gaps)


def test_sampling_keeps_ten_percent_of_sessions_intact(spark, data_dir):
    session_stats_sql = (
        "SELECT session_id, count(*), min(seq) FROM visit_actions GROUP BY ALL"
    )
    all_sessions = connect_duckdb(data_dir).execute(session_stats_sql).fetchall()
    sampled = collect_rows(sessions.sample_sessions(spark, data_dir))
    assert set(sampled) <= set(all_sessions)
    assert abs(len(sampled) - len(all_sessions) / 10) <= 1 + 1.2 * math.sqrt(
        len(all_sessions)
    )


def test_sampling_is_stable_as_table_grows(spark):
    ids = spark.range(2000).withColumn("session_id", col("id").cast("string"))
    initial_sample = collect_rows(sample_sessions(ids.limit(1000).repartition(3)))
    assert sorted(initial_sample) == [
        row for row in collect_rows(sample_sessions(ids)) if row[0] < 1000
    ]
