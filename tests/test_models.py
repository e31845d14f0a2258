"""Evaluate models against simple baselines on holdout days and check for data leakage from those days."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from shoptrail.models.anomalies import detect_anomalous_sessions
from shoptrail.models.forecast import forecast_clicks
from shoptrail.models.keywords import predict_categories
from shoptrail.models.next_page import predict_next_pages
from shoptrail.models.recommendations import recommend_products
from shoptrail.models.segments import FEATURE_COLUMNS, segment_users
from shoptrail.models.session_orders import score_sessions
from shoptrail.operators.sessions import detect_crawler_sessions
from shoptrail.plans import get_query_catalog, models
from shoptrail.sources.tables import read_actions
from tests.builders import (
    make_action,
    make_actions_df,
    assert_same_rows,
    is_order,
    numbered,
    collect_rows,
    group_by_session,
    make_session,
)

CUTOFF = models.DEFAULT_CUTOFF
HOLDOUT_OFFSET_SECONDS = 5 * 86_400


@pytest.fixture(scope="module", params=["sample", "awkward"])
def tables(request, background, spark, spark_without_broadcasts):
    """Return a model output getter, the dataset's actions, and whether they have enough signal to beat a baseline."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    is_sample = request.param == "sample"
    session = spark if is_sample else spark_without_broadcasts
    futures = {
        query: background.submit(
            lambda query: collect_rows(query(session, data_dir)), query
        )
        for query in get_query_catalog().values()
        if query.__module__ == models.__name__
    }
    rows = pq.read_table(f"{data_dir}/visit_actions.parquet").to_pylist()
    return lambda query: futures[query].result(), rows, is_sample


def is_training_row(row):
    return row["action_date"] < CUTOFF


def clicked(row, field):
    return row[field] not in (None, -1)


def get_consecutive_action_pairs(rows):
    return [
        pair
        for session in group_by_session(rows).values()
        for pair in pairwise(session)
    ]


def get_mode_by_key(pairs):
    counts_by_key = defaultdict(Counter)
    for key, value in pairs:
        counts_by_key[key][value] += 1
    return {
        key: min((-n, value) for value, n in counts.items())[1]
        for key, counts in counts_by_key.items()
    }


def test_session_scores_rank_converting_sessions_higher(tables):
    get_output, rows, is_sample = tables
    expected = [
        (session, any(map(is_order, actions)))
        for session, actions in group_by_session(rows).items()
        if len(actions) > 3
        and not any(map(is_order, actions[:3]))
        and not is_training_row(actions[0])
    ]
    actual = get_output(models.session_order_model)
    assert_same_rows([row[:2] for row in actual], expected)
    assert all(0 <= score <= 1 for *_, score in actual)
    if is_sample:
        positive_scores, negative_scores = (
            np.array([row[2] for row in actual if row[1] == label])
            for label in (True, False)
        )
        assert (
            np.sign(positive_scores[:, None] - negative_scores).mean() + 1
        ) / 2 > 0.55


def test_session_scores_meet_auc_threshold_without_label_leakage(spark, sample_dir):
    actions = read_actions(spark, str(Path(sample_dir).with_name("sf0.1")))
    actual = pd.DataFrame(
        collect_rows(score_sessions(actions, CUTOFF)),
        columns=["session", "ordered", "score"],
    )
    num_positives = actual.ordered.sum()
    assert (actual.score.rank()[actual.ordered].mean() - (num_positives + 1) / 2) / (
        len(actual) - num_positives
    ) >= 0.6

    def compute_scores(holdout_has_order):
        rows = []
        for i, (start, has_order) in enumerate(
            [(0, True), (0, False)] * 5
            + [(HOLDOUT_OFFSET_SECONDS, holdout_has_order)] * 20
        ):
            rows += make_session(f"s{i}", [1, 2, 3 + i % 2], start)
            rows.append(
                make_action(
                    start + 50,
                    session_id=f"s{i}",
                    order_category_ids="1" if has_order else "null",
                )
            )
        return score_sessions(make_actions_df(spark, rows), CUTOFF).drop("ordered")

    assert_same_rows(compute_scores(True), compute_scores(False))


def test_session_scores_fall_back_to_prior_with_single_class(spark):
    rows = make_session("past", [1, 2, 3, 4]) + make_session(
        "new", [1, 2, 3, 4], start=HOLDOUT_OFFSET_SECONDS
    )
    assert_same_rows(
        score_sessions(make_actions_df(spark, rows), CUTOFF), [("new", False, 1 / 3)]
    )


def test_next_page_predictions_match_or_beat_most_frequent_baseline(tables):
    get_output, rows, is_sample = tables
    hops = get_consecutive_action_pairs(rows)
    training = [
        (src["page_id"], dst["page_id"]) for src, dst in hops if is_training_row(src)
    ]
    actual = get_output(models.next_page_model)
    expected = [
        (src["seq"], src["page_id"], dst["page_id"])
        for src, dst in hops
        if not is_training_row(src)
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert {row[3] for row in actual} <= {destination for _, destination in training}
    if is_sample:
        baseline = get_mode_by_key(training)
        assert sum(row[2] == row[3] for row in actual) >= sum(
            row[2] == baseline.get(row[1]) for row in actual
        )


def test_next_page_uses_previous_page_without_holdout_leakage(spark):
    rows = (
        make_session("a", [1, 5, 2])
        + make_session("b", [3, 5, 4])
        + make_session("c", [3, 5, 8, 9, 8, 9], start=HOLDOUT_OFFSET_SECONDS)
    )
    actual = predict_next_pages(
        make_actions_df(spark, rows), CUTOFF, min_hops=1
    ).orderBy("seq")
    assert [row.predicted_page for row in actual.collect()] == [5, 4, 5, 5, 5]


def test_keyword_predictions_beat_exact_lookup(tables):
    get_output, rows, is_sample = tables
    examples = [
        (search, next_action["click_category_id"])
        for search, next_action in get_consecutive_action_pairs(rows)
        if search["search_keyword"] not in (None, "null")
        and clicked(next_action, "click_category_id")
    ]
    training = [
        (search["search_keyword"], category)
        for search, category in examples
        if is_training_row(search)
    ]
    expected = [
        (row["seq"], row["search_keyword"], category)
        for row, category in examples
        if not is_training_row(row)
    ]
    actual = get_output(models.keyword_category_model)
    assert_same_rows([row[:3] for row in actual], expected)
    assert {row[3] for row in actual} <= {category for _, category in training}
    if is_sample:
        baseline = get_mode_by_key(training)
        assert sum(row[2] == row[3] for row in actual) > 1.2 * sum(
            row[2] == baseline.get(row[1]) for row in actual
        )


def test_keyword_predictions_handle_long_keywords_and_typos(spark):
    searches = [("teapot", 1, 0), ("hammer", 2, 0), ("hammer", 2, 0)]
    searches += [
        (keyword, 9, HOLDOUT_OFFSET_SECONDS)
        for keyword in ("TEAPOTT", "x " * 3000 + "teapot", "")
    ]
    rows = [
        make_action(offset_seconds, session_id=f"s{n}", **fields)
        for n, (keyword, category, offset_seconds) in enumerate(searches)
        for fields in ({"search_keyword": keyword}, {"click_category_id": category})
    ]
    actual = predict_categories(make_actions_df(spark, rows), CUTOFF).orderBy("seq")
    assert [row.predicted_category for row in actual.collect()] == [1, 1, 2]


def test_recommendations_exclude_seen_products_and_beat_popularity_baseline(tables):
    get_output, rows, is_sample = tables
    seen = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    for row in rows:
        if clicked(row, "click_product_id") and row["user_id"] is not None:
            (seen if is_training_row(row) else holdout)[row["user_id"]].add(
                row["click_product_id"]
            )
    user_counts = Counter(product for products in seen.values() for product in products)
    popular_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    for user, *entry in sorted(get_output(models.product_recommendations)):
        recommended[user].append(entry)
    assert recommended.keys() == seen.keys()
    hits = baseline_hits = 0
    for user, entries in recommended.items():
        ranks, products, scores = zip(*entries, strict=True)
        unseen = [product for product in popular_products if product not in seen[user]]
        assert ranks == tuple(range(1, 11)) and len(set(products) & set(unseen)) == 10
        assert list(scores) == sorted(scores, reverse=True)
        hits += bool(holdout[user] & set(products))
        baseline_hits += bool(holdout[user] & set(unseen[:10]))
    assert hits > baseline_hits or not is_sample


def test_recommends_remaining_products_when_few_are_unseen(spark):
    rows = [
        make_action(user_id=1, click_product_id=product, click_category_id=None)
        for product in range(2500)
    ]
    rows += [
        make_action(user_id=2, click_product_id=product, click_category_id=4)
        for product in (0, 9000, 9001)
    ]
    rows += [make_action(HOLDOUT_OFFSET_SECONDS, user_id=3, click_product_id=9002)]
    actual = recommend_products(make_actions_df(spark, rows), CUTOFF).select(
        "user_id", "place", "product_id"
    )
    assert_same_rows(
        actual,
        [(1, 1, 9000), (1, 2, 9001)] + [(2, rank, rank) for rank in range(1, 11)],
    )


def test_segments_converge_with_low_within_cluster_variance(tables):
    get_output, rows, is_sample = tables
    users = pd.DataFrame(
        get_output(models.shopper_segments),
        columns=["user_id", *FEATURE_COLUMNS, "segment"],
    )
    session_counts = Counter(
        user
        for user, _ in {(row["user_id"], row["session_id"]) for row in rows}
        if user is not None
    )
    assert dict(zip(users.user_id, users.session_count, strict=True)) == session_counts
    assert sorted(users.segment.unique()) == [0, 1, 2, 3, 4]
    features = np.log1p(users[list(FEATURE_COLUMNS)].to_numpy())
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(users)), users.segment]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.97
    assert assigned_distances.sum() <= 0.35 * (features**2).sum() or not is_sample


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_user_profiles_get_separate_segments(spark, kinds):
    rows = [
        make_action(user_id=user, click_category_id=1)
        for user in range(2 * kinds)
        for _ in range(user % kinds + 1)
    ]
    actual = set(
        collect_rows(
            segment_users(make_actions_df(spark, rows)).select("click_count", "segment")
        )
    )
    assert len(actual) == len({segment for _, segment in actual}) == kinds


def test_forecast_beats_seasonal_naive_baseline(tables):
    get_output, rows, is_sample = tables
    clicks = Counter((row["click_category_id"], row["action_date"]) for row in rows)
    error = baseline_error = 0
    for category, day, actual, predicted in get_output(models.category_click_forecast):
        assert actual == clicks[category, day] and 0 <= predicted < len(rows)
        error += abs(predicted - actual)
        baseline_error += abs(clicks[category, str(np.datetime64(day) - 7)] - actual)
    assert error < baseline_error or not is_sample


@pytest.mark.parametrize("data_dir", ["sample_dir", "awkward_dir"])
def test_forecast_ignores_holdout_days(request, spark, data_dir):
    actions = read_actions(spark, request.getfixturevalue(data_dir))
    train_only_forecast = forecast_clicks(
        actions.where(col("action_date") < CUTOFF), CUTOFF
    )
    assert_same_rows(
        train_only_forecast.drop("actual_clicks"),
        forecast_clicks(actions, CUTOFF).drop("actual_clicks"),
    )


def test_product_embeddings_cluster_by_category(tables):
    get_output, rows, is_sample = tables
    clicks = [
        (row["click_product_id"], row["click_category_id"])
        for row in rows
        if clicked(row, "click_product_id")
    ]
    actual = get_output(models.product_embeddings)
    counts = Counter(product for product, _ in clicks)
    assert_same_rows(
        [row[:2] for row in actual],
        [(product, n) for product, n in counts.items() if n >= 5],
    )
    vectors = np.array([row[2] for row in actual])
    assert vectors.shape[1] == 32 and np.allclose(np.linalg.norm(vectors, axis=1), 1)
    if is_sample:
        category_by_product = get_mode_by_key(
            click for click in clicks if click[1] is not None
        )
        categories = np.array([category_by_product[row[0]] for row in actual])
        nearest = (vectors @ vectors.T - 3 * np.eye(len(actual))).argmax(axis=1)
        assert np.mean(categories[nearest] == categories) > 0.7


def test_anomaly_detection_scores_all_sessions_and_flags_crawler(tables):
    get_output, rows, is_sample = tables
    session_lengths = Counter(row["session_id"] for row in rows)
    actual = get_output(models.unusual_sessions)
    assert_same_rows([row[:2] for row in actual], list(session_lengths.items()))
    assert all(0 <= score < np.inf for _, _, score, *_ in actual)
    assert max(actual, key=lambda row: row[1])[-1] or not is_sample


def test_anomaly_detection_flags_slow_bots_missed_by_rate_rule(spark, sample_dir):
    rng = random.Random(3)
    bot_rows = make_session(
        "metronome", [rng.choice([1, 2, 3]) for _ in range(150)]
    ) + make_session("scanner", range(5000, 5150))
    for page in [1, 2, 3] * 50:
        bot_rows.append(
            make_action(
                rng.randrange(9000),
                session_id="flooder",
                page_id=page,
                click_product_id=7,
            )
        )
        bot_rows.append(
            make_action(
                rng.randrange(6000),
                session_id="orderer",
                page_id=page,
                order_category_ids="7",
            )
        )
    actions = read_actions(spark, sample_dir).unionByName(
        make_actions_df(spark, numbered(bot_rows, first=-1000))
    )
    bot_session_ids = {"metronome", "scanner", "flooder", "orderer"}
    assert bot_session_ids.isdisjoint(
        row.session_id for row in detect_crawler_sessions(actions).collect()
    )
    scored = {
        row.session_id: row for row in detect_anomalous_sessions(actions).collect()
    }
    assert len(scored) == actions.select("session_id").distinct().count()
    assert all(scored[session_id].is_unusual for session_id in bot_session_ids)
    assert scored["flooder"].main_reason == "repetition high"
    assert scored["orderer"].main_reason == "ordering high"
    assert np.mean([row.is_unusual for row in scored.values()]) < 0.02
